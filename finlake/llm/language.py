"""Language identification by cross-parsing entropy.

Labelled text of each language is turned into a suffix automaton, which knows
every substring of it. A new text is parsed against each language into
phrases: the longest match from the current position, then the next phrase. A
phrase costs about log2(n) bits (a pointer into n characters of that
language), so the language with the fewest bits per character explains the
text best.

Only the transitions that exist are kept, packed into one array for all
languages, so that an alphabet of thousands of letters costs a few MB. Blocks of many texts walk the automata in step, a few
array operations for all blocks and languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
TRAIN_CHARS = 24_000     # labelled characters learned per language
PIECE_CHARS = 1_000      # most of them taken from one document
BLOCK_CHARS = 512        # each block of a text is parsed on its own
CHUNK_CHARS = 1 << 20    # characters handled at a time, whatever a text's length

_SPACE, _UNKNOWN = 0, 1  # symbols: any run of non-letters; a letter no language has
_FREE = -1               # owner of an empty slot
_CROWDED = 64            # transitions of a state that gets a stretch of its own


@dataclass(frozen=True)
class LanguageModel:
    """Transitions of all languages' automata, ready to broadcast."""

    languages: list[str]
    symbols: np.ndarray      # symbol of each code point
    base: np.ndarray         # a state's transition on a symbol is at base + symbol,
    owner: np.ndarray        # if the owner there is that state;
    target: np.ndarray       # this is the state it leads to
    restart: np.ndarray      # per language and symbol, the state after a new phrase's first symbol
    roots: np.ndarray        # root state of each language, which has no transitions here
    bits: np.ndarray         # bits per phrase


def _suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a symbol sequence; state 0 is the root."""
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = clone
                    at = link[at]
                link[target] = link[state] = clone
        last = state
    return moves


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _squeeze(symbols: np.ndarray) -> np.ndarray:
    """Which symbols stay when each run of non-letters becomes one."""
    keep = symbols != _SPACE
    keep[1:] |= symbols[:-1] != _SPACE
    return keep


def _pack(moves: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base, owner, target) of the given transitions, most of whose slots stay free.

    States with very many transitions get stretches of their own. The others
    draw places anywhere, those with more transitions first: a state whose slots
    are all free, and wanted by no other in that draw, stays there. The rest draw
    again, with more room if none could stay.
    """
    degree = np.array([len(out) for out in moves])
    codes = np.fromiter((code for out in moves for code in out), np.int64, degree.sum())
    targets = np.fromiter((to for out in moves for to in out.values()), np.int32, degree.sum())
    begins = np.cumsum(degree) - degree
    order = np.argsort(-degree, kind="stable")[:np.count_nonzero(degree)]
    crowded = np.count_nonzero(degree > _CROWDED)
    base, stretch = np.zeros(len(moves), np.int64), 0
    for state in order[:crowded]:
        own = codes[begins[state]:begins[state] + degree[state]]
        base[state] = stretch + width - own.min()
        stretch += own.max() - own.min() + 1
    room = max(3 * len(codes), stretch) + 2 * width
    owner, target = np.full(room, _FREE, np.int32), np.zeros(room, np.int32)
    draw, places, some = np.random.default_rng(0), base[order[:crowded]], order[:crowded]
    order = order[crowded:]
    while True:
        which = np.repeat(np.arange(len(some)), degree[some])
        entry = np.repeat(begins[some] - np.cumsum(degree[some]) + degree[some], degree[some]) + np.arange(len(which))
        slots = places[which] + codes[entry]
        alone = np.zeros(len(slots), bool)
        alone[np.unique(slots, return_index=True)[1]] = True
        placed = np.bincount(which, ~alone | (owner[slots] != _FREE), len(some)) == 0
        base[some[placed]] = places[placed]
        kept = placed[which]
        owner[slots[kept]], target[slots[kept]] = some[which[kept]], targets[entry[kept]]
        if len(some) and not placed.any():
            owner, target = np.concatenate([owner, np.full(width, _FREE, np.int32)]), np.concatenate([target, np.zeros(width, np.int32)])
        order = np.concatenate([some[~placed], order])
        if not len(order):
            return base, owner, target
        some = order[:max(1, len(owner) // (8 * degree[order[0]]))]
        order = order[len(some):]
        places = draw.integers(0, len(owner) - width, len(some))


def learn(samples: dict[str, str]) -> LanguageModel:
    """Build the model from one text per language."""
    languages = sorted(samples)
    alphabet = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
    width = len(alphabet) + 2
    symbols = np.zeros(0x110000, np.min_scalar_type(width))
    for point in range(0x110000):
        if chr(point).isalpha():
            symbols[point] = _UNKNOWN
    for number, letter in enumerate(alphabet, 2):
        symbols[ord(letter)] = number
        if len(letter.upper()) == 1:
            symbols[ord(letter.upper())] = number
    packs, restarts, roots, bits = [], [np.empty(0, np.int32)], [], []
    states = slots = 0
    for language in languages:
        codes = symbols[_code_points(samples[language])]
        codes = codes[_squeeze(codes)]
        moves = _suffix_automaton(codes.tolist())
        restart = np.full(width, states, np.int32)      # a symbol this language never has is a phrase of its own
        for code, state in moves[0].items():
            restart[code] = states + state
        base, owner, target = _pack([{}, *moves[1:]], width)
        packs.append((base + slots, np.where(owner == _FREE, _FREE, owner + states), target + states))
        restarts.append(restart)
        roots.append(states)
        bits.append(np.log2(max(len(codes), 2)))
        states, slots = states + len(moves), slots + len(owner)
    base, owner, target = (np.concatenate(part).astype(np.int32) for part in zip(*packs)) if packs else [np.empty(0, np.int32)] * 3
    return LanguageModel(languages, symbols, base, owner, target, np.concatenate(restarts), np.array(roots, np.int32), np.array(bits))


def _phrases(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases per (language, text) for texts at ``starts`` in ``codes``."""
    blocks = -(-lengths // BLOCK_CHARS)
    total = int(blocks.sum())
    grid, filled = np.zeros(total * BLOCK_CHARS, np.int32), np.zeros(total * BLOCK_CHARS, bool)
    first = np.concatenate([[0], np.cumsum(blocks)])[:-1]
    places = np.repeat(first * BLOCK_CHARS - starts, lengths) + np.arange(len(codes))
    grid[places], filled[places] = codes, True
    steps, live = (np.ascontiguousarray(part.reshape(total, BLOCK_CHARS).T) for part in (grid, filled))
    state = np.repeat(model.roots[:, None], total, axis=1)
    count = np.zeros_like(state)
    width = len(model.restart) // max(len(model.roots), 1)
    row = np.arange(len(model.roots), dtype=np.int32)[:, None] * width
    for symbols, counted in zip(steps, live):
        place = model.base.take(state) + symbols
        broken = model.owner.take(place) != state
        count += broken & counted
        state = np.where(broken, model.restart.take(row + symbols), model.target.take(place))
    sums = np.concatenate([np.zeros((len(model.roots), 1), np.int64), np.cumsum(count, axis=1)], axis=1)
    return sums[:, first + blocks] - sums[:, first]


def parse(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Bits per (text, language), and the letters and gaps counted in each text."""
    counts, seen = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), np.int64)
    letters = np.zeros(len(texts), bool)

    def flush(pieces: list[tuple[int, str]]) -> None:
        owner = np.array([number for number, _ in pieces])
        sizes = np.array([len(piece) for _, piece in pieces])
        codes = model.symbols[_code_points("".join(piece for _, piece in pieces))]
        which = np.repeat(np.arange(len(pieces)), sizes)
        np.logical_or.at(letters, owner, np.bincount(which, codes != _SPACE, len(pieces)) > 0)
        keep = _squeeze(codes)
        codes, lengths = codes[keep], np.bincount(which[keep], minlength=len(pieces))
        starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        np.add.at(counts, owner, _phrases(codes, starts, lengths, model).T)
        np.add.at(seen, owner, lengths)

    pieces, held = [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text), CHUNK_CHARS):
            pieces.append((number, text[at:at + CHUNK_CHARS]))
            held += len(pieces[-1][1])
            if held >= CHUNK_CHARS:
                flush(pieces)
                pieces, held = [], 0
    if pieces:
        flush(pieces)
    return counts * model.bits, np.where(letters, seen, 0)


def gather_samples(labelled: DataFrame, chars: int = TRAIN_CHARS) -> dict[str, str]:
    """A bounded, repeatable sample of text per value of ``lang``.

    Documents are chosen by a hash of their text, so copies count once, at a rate
    of the different texts that yields a few times ``chars``. No document dominates:
    each gives at most ``PIECE_CHARS``, from a place that its hash picks in the
    whole text. Only this sample reaches the driver.
    """
    known = labelled.filter("lang IS NOT NULL AND length(text) > 0").select("lang", "text")
    order = F.xxhash64("text")
    sizes = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.count_distinct(order).alias("n")).collect()}
    wanted = 6 * max(1, chars // PIECE_CHARS)
    rate = F.lit(0)
    for language, count in sizes.items():
        rate = F.when(F.col("lang") == language, F.lit(min(1_000_000, 1_000_000 * wanted // count + 1))).otherwise(rate)
    start = F.pmod(F.xxhash64("text", F.lit("piece")), F.greatest(F.length("text") - PIECE_CHARS + 1, F.lit(1))) + 1
    rows = (known.filter(F.pmod(order, F.lit(1_000_000)) < rate)
            .select("lang", F.substring("text", start.cast("int"), F.lit(PIECE_CHARS)).alias("piece"), order.alias("place"))
            .distinct().orderBy("lang", "place").collect())
    samples: dict[str, str] = {}
    for row in rows:
        text = samples.get(row["lang"], "")
        if len(text) < chars:
            samples[row["lang"]] = f"{text} {row['piece']}"
    return samples


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``has_letter`` for each whole text.

    The score is the chosen language's share of likelihood, 0 to 1. Null texts
    and texts without a letter get ``und`` and 0; ties go to the language that
    sorts first. With a model of no language every text gets ``und``, and only
    ``has_letter`` tells those with letters apart. An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, letter boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        bits, letters = parse([text or "" for text in texts], known)
        if not known.languages:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0, "letter": letters > 0})
        gap = bits - bits.min(axis=1, keepdims=True)
        score = 1 / np.exp2(-np.minimum(gap, 1000)).sum(axis=1)
        names = np.array(known.languages, object)[bits.argmin(axis=1)]
        return pd.DataFrame({"lang": np.where(letters > 0, names, UNDETERMINED), "score": np.where(letters > 0, score, 0.0),
                             "letter": letters > 0})

    found = docs.withColumn("_language", classify("text"))
    return (found.withColumn("lang_pred", F.col("_language.lang")).withColumn("lang_score", F.col("_language.score"))
            .withColumn("has_letter", F.col("_language.letter")).drop("_language"))
