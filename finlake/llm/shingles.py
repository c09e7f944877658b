"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
CHUNK_BYTES = 1 << 19

_INSIDE = np.ones(256, bool)
_INSIDE[[32, 9, 10, 11, 12, 13]] = False
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
_CODES = np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64)[_FOLD]
_BASE = np.uint64(0xD1342543DE82EF95)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


def _powers(count: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(count - 1, 0), _BASE))])[:max(count, 1)]


def _word_hashes(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word (A-Z in lower case) and the text it is in."""
    inside = _INSIDE[raw]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    spans = np.diff(np.concatenate([starts, [len(raw)]]))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, spans)
    codes = _CODES[raw[starts[0]:]] * _powers(int(spans.max()))[place]
    codes[~inside[starts[0]:]] = 0
    return mixed(np.add.reduceat(codes, starts - starts[0])), np.searchsorted(ends, starts, side="right")


def shingle_sets(texts: list[str | None], words: int = WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For chunks of texts: number of the first, all sets in a row (each sorted), and where each starts.

    A text of fewer than ``words`` words is one shingle as a whole; a text
    without words has an empty set. A long text is a chunk of its own.
    """
    held, first, waiting = [], 0, 0
    for number, text in enumerate(texts):
        held.append((text or "").encode())
        waiting += len(held[-1])
        if waiting < CHUNK_BYTES and number < len(texts) - 1:
            continue
        ends = np.cumsum([len(own) + 1 for own in held])
        hashes, owner = _word_hashes(np.frombuffer(b"\n".join(held) + b"\n", np.uint8), ends)
        counts = np.bincount(owner, minlength=len(held))
        begin = np.cumsum(counts) - counts
        rolled = np.zeros(len(hashes), np.uint64)
        for step in range(words):
            rolled[:len(hashes) - step] += hashes[step:] * _powers(words)[step]
        whole = np.arange(len(hashes)) + words <= (begin + counts)[owner]
        short = np.flatnonzero((counts > 0) & (counts < words))
        for text_number in short:
            own = hashes[begin[text_number]:begin[text_number] + counts[text_number]]
            rolled[begin[text_number]] = (own * _powers(words)[:len(own)]).sum() + np.uint64(len(own))
        whole[begin[short]] = True
        values, owner = mixed(rolled[whole]), owner[whole]
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        fresh = np.ones(len(values), bool)
        fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        yield first, values[fresh], np.searchsorted(owner[fresh], np.arange(len(held) + 1))
        held, first, waiting = [], number + 1, 0
