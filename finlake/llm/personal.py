"""Find personal data: e-mail and IP addresses, card and phone numbers.

Patterns find the well-formed cases. From those labelled spans a
character-level BiLSTM-CRF learns what the four kinds look like in context,
and adds spans that the patterns miss: a phone number without its plus sign,
with or without brackets, or an address with one part too large. Card numbers
must pass their checksum all the same, as order numbers look like them.

Every such span holds a digit or an @, so only the text around those is
tagged. It is cut into overlapping windows; where they overlap, each character
takes the scores of the windows weighted by how far inside them it lies, and
one search over the whole stretch then settles the tags.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm import tagger
from finlake.llm.common import thinned

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96              # characters tagged at a time
STRIDE = WINDOW // 2
MARGIN = 24              # context on both sides of a digit or @
TRAIN_WINDOWS = 3_000    # labelled windows learned from, at most
BATCH_WINDOWS = 1_024

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right: around each @, the run before it and the domain after it."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """The well-formed spans of a text, by kind and start, in code points."""
    if not _CLUE.search(text):
        return []
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m.group().split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m.group())) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def _stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text within ``MARGIN`` of a digit or @, joined where they touch."""
    places = np.fromiter((m.start() for m in _CLUE.finditer(text)), np.int64)
    if not len(places):
        return []
    breaks = np.flatnonzero(np.diff(places) > 2 * MARGIN)
    first, last = places[np.concatenate([[0], breaks + 1])], places[np.concatenate([breaks, [len(places) - 1]])]
    return list(zip(np.maximum(first - MARGIN, 0).tolist(), np.minimum(last + MARGIN + 1, len(text)).tolist()))


def _windows(symbols: np.ndarray) -> np.ndarray:
    """Overlapping windows over a stretch, the last one padded."""
    count = max(1, -(-(len(symbols) - STRIDE) // STRIDE))
    padded = np.zeros((count + 1) * STRIDE, np.uint8)
    padded[:len(symbols)] = symbols
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def _loosened(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with its phone numbers as people also write them: no plus sign, every other one without brackets."""
    pieces, moved, done, shift = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if kind == "phone" and start >= done:
            number = text[start + 1:end]
            number = number if start % 2 else number.replace("(", "").replace(")", "")
            pieces += [text[done:start], number]
            moved.append((kind, start - shift, start - shift + len(number)))
            done, shift = end, shift + end - start - len(number)
        elif start >= done:
            moved.append((kind, start - shift, end - shift))
    return "".join([*pieces, text[done:]]), moved


def _labelled(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of symbols and tags, those around phone numbers once more with the numbers loosened."""
    spans = pattern_spans(text)
    variants = [(text, spans)]
    if any(kind == "phone" for kind, _, _ in spans):
        variants.append(_loosened(text, spans))
    for whole, known in variants:
        tags = np.zeros(len(whole), np.uint8)
        for kind, start, end in known:
            tags[start:end] = np.where(tags[start:end] == 0, KINDS.index(kind) + 1, tags[start:end])
        symbols = tagger.text_symbols(whole)
        for start, end in _stretches(whole):
            yield from zip(_windows(symbols[start:end]), _windows(tags[start:end]))


def learn(docs: DataFrame, windows: int = TRAIN_WINDOWS) -> dict[str, np.ndarray]:
    """Train the tagger on at most ``windows`` windows labelled by the patterns.

    They are chosen by a hash from all documents.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(symbols.tobytes(), tags.tobytes()) for text in batch.column(0).to_pylist() for symbols, tags in _labelled(text)]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()) for part in zip(*pairs)], ["symbols", "tags"])

    holders = docs.filter(F.col("text").rlike("[0-9@]")).select("text")
    rows = (thinned(holders, F.xxhash64("text"), windows).mapInArrow(label, "symbols binary, tags binary")
            .orderBy(F.xxhash64("symbols", "tags"), "symbols", "tags").limit(windows).collect())
    symbols = np.array([np.frombuffer(row["symbols"], np.uint8) for row in rows]).reshape(-1, WINDOW)
    tags = np.array([np.frombuffer(row["tags"], np.uint8) for row in rows]).reshape(-1, WINDOW)
    if not len(rows):
        return {}
    return tagger.train(symbols, tags.astype(np.int64), len(KINDS) + 1)


_INSIDE = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])[:, None] + np.float32(1)


def _plausible(kind: str, text: str) -> bool:
    """Whether an added span has what its kind needs at the least."""
    count = len(_digits(text))
    if kind == "email":
        return bool(re.fullmatch(r"\S+@\S+\.\S+", text))
    if kind == "ip":
        return bool(re.fullmatch(r"[0-9]+(\.[0-9]+){3}", text))
    return 13 <= count <= 19 and _luhn(_digits(text)) if kind == "card" else 9 <= count <= 15


def tag_spans(texts: list[str], model: dict) -> list[list[Span]]:
    """The spans the tagger finds in each text."""
    found: list[list[Span]] = [[] for _ in texts]
    parts = [(number, start, end) for number, text in enumerate(texts) for start, end in _stretches(text)]
    for first, last in _groups([end - start for _, start, end in parts]):
        group = parts[first:last]
        windows = [_windows(tagger.text_symbols(texts[number][start:end])) for number, start, end in group]
        scores = np.concatenate([tagger.emissions(model, part) for part in _slices(np.concatenate(windows))])
        merged, row = [], 0
        for (_, start, end), own in zip(group, windows):
            table, weight = np.zeros(((len(own) + 1) * STRIDE, scores.shape[2]), np.float32), np.zeros(((len(own) + 1) * STRIDE, 1), np.float32)
            for number in range(len(own)):
                place = slice(number * STRIDE, number * STRIDE + WINDOW)
                table[place] += scores[row + number] * _INSIDE
                weight[place] += _INSIDE
            merged.append((table / weight)[:end - start])
            row += len(own)
        for (number, start, _), tags in zip(group, tagger.best_tags(model, merged)):
            edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
            for low, high in zip(edges, edges[1:]):
                if tags[low]:
                    piece = texts[number][start + low:start + high]
                    low += len(piece) - len(piece.lstrip())
                    kind, piece = KINDS[tags[low] - 1], piece.strip().rstrip(".,;:")
                    low, high = int(start + low), int(start + low + len(piece))
                    cut = any(c.isdigit() for c in texts[number][max(low - 1, 0):low] + texts[number][high:high + 1])
                    if _plausible(kind, piece) and not cut:
                        found[number].append((kind, low, high))
    return found


def _groups(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of stretches that hold about ``BATCH_WINDOWS`` windows together."""
    first = held = 0
    for number, length in enumerate(lengths, 1):
        held += length // STRIDE + 1
        if held >= BATCH_WINDOWS or number == len(lengths):
            yield first, number
            first, held = number, 0


def _slices(windows: np.ndarray) -> Iterator[np.ndarray]:
    return (windows[at:at + BATCH_WINDOWS] for at in range(0, len(windows), BATCH_WINDOWS))


def _ordered(spans: list[Span]) -> list[dict]:
    return [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:]))]


def find_personal_data(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans``, both by kind and start.

    ``pattern_spans`` are the well-formed cases; ``spans`` adds what the tagger
    finds beside them, never overlapping one. Offsets count code points, ends
    are exclusive. Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"known {SPAN_TYPE}, every {SPAN_TYPE}")
    def search(texts: pd.Series) -> pd.DataFrame:
        whole = [text or "" for text in texts]
        known = [pattern_spans(text) for text in whole]
        added = tag_spans(whole, shared.value) if shared.value else [[]] * len(whole)
        every = [own + [new for new in more if all(new[2] <= start or end <= new[1] for _, start, end in own)] for own, more in zip(known, added)]
        return pd.DataFrame({"known": [_ordered(spans) for spans in known], "every": [_ordered(spans) for spans in every]})

    found = docs.withColumn("_found", search("text"))
    return found.withColumn("pattern_spans", F.col("_found.known")).withColumn("spans", F.col("_found.every")).drop("_found")
