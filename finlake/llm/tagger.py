"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Windows of characters are tagged in large batches: two LSTMs read each window
in both directions, a linear layer scores the tags of each character and the
CRF's transitions join them. Training maximises the likelihood of labelled
windows by gradient steps.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
PAD, SPACE, DIGIT, LOWER, UPPER, OTHER = range(6)
SYMBOLS = 6 + len(_PUNCTUATION)

_SYMBOL_OF = np.full(256, OTHER, np.uint8)
_SYMBOL_OF[[9, 10, 11, 12, 13, 32]] = SPACE
_SYMBOL_OF[48:58], _SYMBOL_OF[65:91], _SYMBOL_OF[97:123] = DIGIT, UPPER, LOWER
_SYMBOL_OF[_PUNCTUATION] = np.arange(6, SYMBOLS)


def text_symbols(text: str) -> np.ndarray:
    """One symbol per code point: digits, letters by case, each ASCII mark, the rest."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _SYMBOL_OF[np.minimum(points, 255)]


def new_model(tags: int, seed: int = 5) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shape = {"emit": (2 * HIDDEN, tags), "emit_bias": (tags,), "move": (tags, tags)}
    for side in ("ahead", "back"):
        shape |= {f"{side}_in": (SYMBOLS, 4 * HIDDEN), f"{side}_state": (HIDDEN, 4 * HIDDEN), f"{side}_bias": (4 * HIDDEN,)}
    model = {name: rng.normal(0, 0.2, size).astype(np.float32) for name, size in shape.items()}
    for side in ("ahead", "back"):
        model[f"{side}_bias"][HIDDEN:2 * HIDDEN] += 1          # remember at first
    return model


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(model: dict, side: str, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (time, window, unit) of one LSTM over ``steps`` (time, window)."""
    state = cell = np.zeros((steps.shape[1], HIDDEN), np.float32)
    inputs, recurrent = model[f"{side}_in"] + model[f"{side}_bias"], model[f"{side}_state"]
    out = np.empty((*steps.shape, HIDDEN), np.float32)
    for at, symbols in enumerate(steps):
        gates = inputs[symbols] + state @ recurrent
        opened = _sigmoid(gates[:, :3 * HIDDEN])
        fresh = np.tanh(gates[:, 3 * HIDDEN:])
        before, cell = cell, opened[:, HIDDEN:2 * HIDDEN] * cell + opened[:, :HIDDEN] * fresh
        shown = np.tanh(cell)
        if trace is not None:
            trace.append((opened, fresh, before, shown, state))
        state = out[at] = opened[:, 2 * HIDDEN:] * shown
    return out


def _read_slope(model: dict, side: str, steps: np.ndarray, trace: list, slope: np.ndarray, total: dict) -> None:
    """Add the gradient of one LSTM, given that of its hidden states."""
    recurrent = model[f"{side}_state"]
    later, cell = np.zeros_like(slope[0]), np.zeros_like(slope[0])
    for at in range(len(steps) - 1, -1, -1):
        opened, fresh, before, shown, state = trace[at]
        let_in, keep, show = opened[:, :HIDDEN], opened[:, HIDDEN:2 * HIDDEN], opened[:, 2 * HIDDEN:]
        own = slope[at] + later
        cell = cell + own * show * (1 - shown ** 2)
        gates = np.concatenate([cell * fresh * let_in * (1 - let_in), cell * before * keep * (1 - keep),
                                own * shown * show * (1 - show), cell * let_in * (1 - fresh ** 2)], axis=1)
        cell = cell * keep
        later = gates @ recurrent.T
        total[f"{side}_state"] += state.T @ gates
        total[f"{side}_bias"] += gates.sum(axis=0)
        np.add.at(total[f"{side}_in"], steps[at], gates)


def emissions(model: dict, windows: np.ndarray) -> np.ndarray:
    """Tag scores (window, place, tag) for windows of symbols (window, place)."""
    steps = np.ascontiguousarray(windows.T)
    both = np.concatenate([_read(model, "ahead", steps), _read(model, "back", steps[::-1])[::-1]], axis=2)
    return (both @ model["emit"] + model["emit_bias"]).transpose(1, 0, 2)


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis=axis)) + top.squeeze(axis)


def _crf_slope(scores: np.ndarray, move: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the negative log likelihood of ``tags`` for scores (time, window, tag) and moves."""
    length, count, kinds = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for at in range(1, length):
        ahead[at] = scores[at] + _log_sum(ahead[at - 1][:, :, None] + move, 1)
    for at in range(length - 2, -1, -1):
        back[at] = _log_sum(move + (scores[at + 1] + back[at + 1])[:, None, :], 2)
    whole = _log_sum(ahead[-1], 1)
    slope = np.exp(ahead + back - whole[None, :, None])
    slope[np.arange(length)[:, None], np.arange(count), tags] -= 1
    pairs = np.exp(ahead[:-1, :, :, None] + move + (scores[1:] + back[1:])[:, :, None, :] - whole[None, :, None, None]).sum(axis=(0, 1))
    np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
    return slope / count, pairs / count


def train(windows: np.ndarray, tags: np.ndarray, kinds: int, passes: int = 8, batch: int = 64, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Learn from labelled windows: symbols and tags, both (window, place)."""
    model, rng = new_model(kinds), np.random.default_rng(3)
    speed, scale = ({name: np.zeros_like(value) for name, value in model.items()} for _ in range(2))
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for first in range(0, len(order), batch):
            part = order[first:first + batch]
            steps, target = np.ascontiguousarray(windows[part].T), tags[part].T
            traces: tuple[list, list] = [], []
            both = np.concatenate([_read(model, "ahead", steps, traces[0]), _read(model, "back", steps[::-1], traces[1])[::-1]], axis=2)
            slope, pairs = _crf_slope(both @ model["emit"] + model["emit_bias"], model["move"], target)
            total = {name: np.zeros_like(value) for name, value in model.items()}
            total |= {"emit": np.einsum("tbh,tbk->hk", both, slope), "emit_bias": slope.sum(axis=(0, 1)), "move": pairs}
            hidden = slope @ model["emit"].T
            _read_slope(model, "ahead", steps, traces[0], hidden[:, :, :HIDDEN], total)
            _read_slope(model, "back", steps[::-1], traces[1], hidden[::-1, :, HIDDEN:], total)
            norm = np.sqrt(sum(float((g ** 2).sum()) for g in total.values()))
            step += 1
            for name, gradient in total.items():
                gradient = gradient * min(1.0, 5 / max(norm, 1e-9))
                speed[name] = 0.9 * speed[name] + 0.1 * gradient
                scale[name] = 0.99 * scale[name] + 0.01 * gradient ** 2
                model[name] = (model[name] - rate * (speed[name] / (1 - 0.9 ** step))
                               / (np.sqrt(scale[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def best_tags(model: dict, scores: list[np.ndarray]) -> list[np.ndarray]:
    """The likeliest tag sequence for each of several (place, tag) score tables, found in step."""
    order = sorted(range(len(scores)), key=lambda n: -len(scores[n]))
    lengths = np.array([len(scores[n]) for n in order])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    flat, kinds = np.concatenate([scores[n] for n in order]), len(model["move"])
    came = np.zeros((len(flat), kinds), np.int8)
    best = flat[starts[:-1]].copy()
    for at in range(1, lengths[0]):
        active = int(np.searchsorted(-lengths, -at, side="left"))
        paths = best[:active, :, None] + model["move"]
        came[starts[:active] + at] = paths.argmax(axis=1)
        best[:active] = paths.max(axis=1) + flat[starts[:active] + at]
    tags = np.empty(len(flat), np.int8)
    last = best.argmax(axis=1)
    for at in range(lengths[0] - 1, -1, -1):
        active = int(np.searchsorted(-lengths, -at, side="left"))
        tags[starts[:active] + at] = last[:active]
        last[:active] = came[starts[:active] + at, last[:active]]
    found: list[np.ndarray] = [np.empty(0, np.int8)] * len(scores)
    for place, n in enumerate(order):
        found[n] = tags[starts[place]:starts[place + 1]]
    return found
