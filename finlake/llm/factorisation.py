"""Factorisation machines over hashed features of texts.

A document is a set of features: hashed terms (each word, and its first bytes,
which inflected and compound forms share), structure statistics in steps (the
share of each punctuation mark, of capitals, of digits, of words equal to the
one before) and length metadata. The machine adds a weight per feature and a
product of low-rank vectors per pair of features. The sum over all pairs is
half of (sum of vectors) squared minus the sum of squares, so scoring takes
time linear in the number of features.

The model is learned from a bounded sample of labelled documents; every
document is then scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.llm.common import thinned

HASH_BITS = 22
STEM_BYTES = 4
TRAIN_DOCS = 10_000      # labelled documents learned from, at most
MAX_FEATURES = 1 << 13   # features that keep a weight
RANK = 4
CHUNK_BYTES = 1 << 21    # bytes of text handled at a time

_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint16)
_PLACES = 32
_CODES = np.random.default_rng(7).integers(1, 1 << 63, _PLACES * 256, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Machine:
    """Weights of the features in ``slots``; every other feature counts nothing."""

    slots: np.ndarray        # feature hash -> row of the weights, -1 if none
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _hashed(values: np.ndarray, kind: int) -> np.ndarray:
    mixed = (values.astype(np.uint64) + np.uint64(kind)) * _MIX
    return ((mixed ^ (mixed >> np.uint64(29))) * _MIX >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _steps(shares: np.ndarray) -> np.ndarray:
    """0 for nothing, then one step per doubling from 1/1024 on."""
    return np.where(shares > 0, np.clip(np.ceil(np.log2(np.maximum(shares, 1e-9) * 1024)), 0, 10) + 1, 0).astype(np.int64)


def _chunk_features(texts: list[bytes], sizes: np.ndarray, terms: bool, structure: bool) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) pairs of a few texts, words possibly repeated."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.cumsum([len(text) + 1 for text in texts])
    begins = ends - [len(text) + 1 for text in texts]
    inside = _WORD[raw]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    owner = np.searchsorted(ends, starts, side="right")
    documents, features = [], []
    words = np.empty(0, np.uint64)
    if len(starts):
        stops = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]])) + 1
        place = np.arange(len(raw)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(raw)]])))
        codes = np.where(inside, _CODES[np.minimum(place, _PLACES - 1) * 256 + _FOLD[raw]], 0)
        words = np.add.reduceat(codes, starts)
        if terms:
            stems = np.add.reduceat(np.where(place < STEM_BYTES, codes, 0), starts)
            longer = stops - starts > STEM_BYTES
            documents += [owner, owner[longer]]
            features += [_hashed(words, 1), _hashed(stems[longer], 2)]
    if structure:
        count = len(texts)
        length = np.maximum(np.diff(np.concatenate([[0], ends])) - 1, 1)
        text_of = np.repeat(np.arange(count), np.diff(np.concatenate([[0], ends])))
        marks = np.bincount(text_of * 256 + raw, minlength=count * 256).reshape(count, 256)
        marks[:, 10] -= 1                                  # the line break put after each text
        total = np.maximum(np.bincount(owner, minlength=count), 1)
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        shares = np.column_stack([
            marks[:, [b for b in range(1, 128) if not _WORD[b]]] / length[:, None],
            marks[:, 65:91].sum(axis=1) / length, marks[:, 48:58].sum(axis=1) / length, marks[:, 128:].sum(axis=1) / length,
            np.bincount(owner, again, count) / total])
        steps = np.column_stack([_steps(shares), np.log2(length).astype(np.int64), np.minimum(length // total, 40),
                                 np.log2(np.maximum(sizes, 1)).astype(np.int64)])
        documents.append(np.repeat(np.arange(count), steps.shape[1]))
        features.append(_hashed((np.arange(steps.shape[1]) * 64 + steps).ravel(), 3))
    return np.concatenate([*documents, np.empty(0, np.int64)]), np.concatenate([*features, np.empty(0, np.int64)])


def extract(texts: list[str | None], sizes: list[int | None], terms: bool, structure: bool,
            slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, feature) pairs, sorted; with ``slots``, only features that have one.

    Texts are taken in chunks of ``CHUNK_BYTES``; a longer one is a chunk of its own.
    """
    kept, held, first, waiting = [], [], 0, 0
    for number, text in enumerate(texts):
        held.append((text or "").encode())
        waiting += len(held[-1])
        if waiting < CHUNK_BYTES and number < len(texts) - 1:
            continue
        size = np.array([len(own) if n is None or n != n else n for own, n in zip(held, sizes[first:number + 1])], np.float64)
        documents, features = _chunk_features(held, size, terms, structure)
        if slots is not None:
            features = slots[features]
            documents, features = documents[features >= 0], features[features >= 0]
        kept.append(np.unique((documents + first) << 32 | features))
        held, first, waiting = [], number + 1, 0
    pairs = np.concatenate([*kept, np.empty(0, np.int64)])
    return pairs >> 32, pairs & 0xFFFFFFFF


def _interactions(factors: np.ndarray, rows: np.ndarray, columns: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per document the sum of its features' vectors, and the sum over pairs of their products."""
    sums, squares = np.zeros((count, factors.shape[1]), factors.dtype), np.zeros(count, factors.dtype)
    if len(rows):
        heads = np.flatnonzero(np.diff(rows, prepend=-1))
        own = factors[columns]
        sums[rows[heads]] = np.add.reduceat(own, heads)
        squares[rows[heads]] = np.add.reduceat((own ** 2).sum(axis=1), heads)
    return sums, ((sums ** 2).sum(axis=1) - squares) / 2


def predict(machine: Machine, rows: np.ndarray, columns: np.ndarray, count: int) -> np.ndarray:
    """The probability of label 1 for each document."""
    pairs = _interactions(machine.factors, rows, columns, count)[1]
    return _logistic(machine.bias + np.bincount(rows, machine.weights[columns], count) + pairs)


def _logistic(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, steps: int = 150, penalty: float = 2e-5) -> Machine:
    """Learn a machine from sorted (document, feature) pairs by full-batch gradient steps.

    Features whose frequency differs between the labels (chi-square) are kept,
    the clearest ``MAX_FEATURES`` of them. One label only gives that label's share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    size = 1 << HASH_BITS
    seen, ones = np.bincount(features, minlength=size), np.bincount(features, labels[rows], size)
    expected = seen * share
    clear = (ones - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9) / np.maximum(1 - seen / (len(labels) + 1), 1e-3)
    chosen = np.argsort(-np.where(seen >= 3, clear, 0), kind="stable")[:MAX_FEATURES]
    chosen = np.sort(chosen[(clear[chosen] > 12) & (seen[chosen] >= 3)])
    slots = np.full(size, -1, np.int32)
    slots[chosen] = np.arange(len(chosen))
    columns = slots[features]
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    order = np.argsort(columns, kind="stable")
    heads = np.flatnonzero(np.diff(columns[order], prepend=-1))
    rng = np.random.default_rng(11)
    state = [np.array([np.log(share / (1 - share))]), np.zeros(len(chosen)),
             rng.normal(0, 0.02, (len(chosen), RANK)).astype(np.float32)]
    speed, scale = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    for step in range(1, steps + 1 if len(chosen) else 1):
        bias, weights, factors = state
        sums, pairs = _interactions(factors, rows, columns, len(labels))
        error = (_logistic(bias[0] + np.bincount(rows, weights[columns], len(labels)) + pairs) - labels) / len(labels)
        each = error[rows].astype(np.float32)
        slope = [np.array([error.sum()]), np.bincount(columns, each, len(chosen)) + penalty * weights,
                 np.add.reduceat((each[:, None] * (sums[rows] - factors[columns]))[order], heads) + penalty * factors]
        for n, gradient in enumerate(slope):
            speed[n] = 0.9 * speed[n] + 0.1 * gradient
            scale[n] = 0.99 * scale[n] + 0.01 * gradient ** 2
            state[n] = state[n] - 0.05 * (speed[n] / (1 - 0.9 ** step)) / (np.sqrt(scale[n] / (1 - 0.99 ** step)) + 1e-8)
    return Machine(slots, float(state[0][0]), state[1].astype(np.float32), state[2].astype(np.float32))


def learn(docs: DataFrame, labels: DataFrame, label: str, terms: bool = True, structure: bool = True,
          max_docs: int = TRAIN_DOCS) -> Machine:
    """Learn ``label`` (0 or 1) of ``labels`` from the texts of ``docs`` with the same doc_id.

    At most ``max_docs`` labelled documents are used, chosen by a hash of
    their id; only their features reach the driver. Null labels are left out.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("target"))
    sample = (thinned(known, F.xxhash64("doc_id"), max_docs)
              .orderBy(F.xxhash64("doc_id"), "doc_id", "target").limit(max_docs))
    chosen = docs.select("doc_id", "text", _size(docs).alias("size")).join(F.broadcast(sample), "doc_id").drop("doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, targets = (batch.column(name).to_pylist() for name in ("text", "size", "target"))
            rows, features = extract(texts, sizes, terms, structure)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(targets, pa.int32()), pa.ListArray.from_arrays(offsets, features.astype(np.int32))], ["target", "features"])

    table = chosen.mapInArrow(describe, "target int, features array<int>").toArrow().combine_chunks()
    features = table.column("features").combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int32()))
    counts = features.value_lengths().to_numpy(zero_copy_only=False)
    return fit(np.repeat(np.arange(table.num_rows), counts), features.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
               table.column("target").to_numpy().astype(np.float64))


def _size(docs: DataFrame) -> Column:
    """The length metadata, where the table has it; what is no number counts as missing."""
    return F.col("n_chars").cast("string").try_cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")


def score(docs: DataFrame, machine: Machine, column: str, terms: bool = True, structure: bool = True) -> DataFrame:
    """``docs`` with ``column``, the probability of label 1 for each whole text.

    Null and empty texts are scored as texts without words; equal rows get
    equal scores; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def probability(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        known = shared.value
        rows, columns = extract(texts.tolist(), sizes.tolist(), terms, structure, known.slots)
        return pd.Series(predict(known, rows, columns, len(texts)))

    return docs.withColumn(column, probability(F.col("text"), _size(docs)))
