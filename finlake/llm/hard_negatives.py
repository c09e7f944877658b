"""Hard-negative mining by a secondary-sort shuffle.

For training on (anchor, positive, negative) triples: the negatives of a pair
are rows with another label whose score lies in a window below the positive's.

Scores travel as packed keys of anchor, descending score and id. Spark sorts
them within partitions, so an iterator meets each anchor's rows from the best
score down: a positive opens a window, and each later negative goes to the open
windows it fits. No anchor's rows are ever held together.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.llm.common import stored
from finlake.llm.vectors import BLOCK_ROWS, NOTHING, QUERY_ROWS, SCALE, best, packed, strips, tiles, whole_numbers

_KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
_UNPACK = struct.Struct(">QQBQ").unpack
_OFFSET = 1 << 63              # makes signed numbers sort as unsigned bytes
_ABSENT = -1                   # as a positive's score, a window that nothing fits


def _keys(anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, negative: bool) -> pa.RecordBatch:
    """Packed keys that sort by anchor, then score from high to low, positives before negatives, then id."""
    offset = np.uint64(_OFFSET)
    keys = np.empty(len(ids), _KEY)
    keys["anchor"], keys["id"] = anchors.astype(np.uint64) + offset, ids.astype(np.uint64) + offset
    keys["score"], keys["negative"] = offset - scores.astype(np.int64).astype(np.uint64), negative
    values = pa.FixedSizeBinaryArray.from_buffers(pa.binary(_KEY.itemsize), len(ids), [None, pa.py_buffer(keys.tobytes())])
    return pa.RecordBatch.from_arrays([values.cast(pa.binary())], ["key"])


def _open_windows(keys: Iterator[tuple[bytes, None]], negatives: int, low: int, high: int) -> Iterator[tuple]:
    anchor, windows = None, []
    for key, _ in keys:
        at, score, is_negative, other = _UNPACK(key)
        at, score, other = at - _OFFSET, _OFFSET - score, other - _OFFSET
        if at != anchor:
            anchor, windows = at, []
        if not is_negative:
            windows.append([other, score, 0])
            continue
        for window in windows:
            positive, top, taken = window
            if taken < negatives and low * top <= 100 * score <= high * top:
                window[2] += 1
                yield anchor, positive, taken + 1, other, top, score


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   vector_col: str = "embedding", scale: int = SCALE, query_rows: int = QUERY_ROWS,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Negatives for each of ``anchors`` and its ``positives`` best rows of the same ``label``.

    A score is the inner product of components floor(scale * x); higher scores
    come first, ties by smaller vec_id. Of the rows with another label, a pair
    gets the first ``negatives`` whose score is ``low`` to ``high`` percent of
    the positive's. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows with a null id, a null integer label, a null or empty vector, a null or
    non-finite component or a norm of 2**27 / scale or more take no part. Rows
    that repeat an id count once. Anchors without a positive, and pairs without
    a fitting negative, have no rows; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    label = F.col("label")
    candidates = packed(whole_numbers(vectors.filter(label.isNotNull()), vector_col, scale, label), block_rows, "negative-vectors")
    asked = whole_numbers(anchors.filter(label.isNotNull()), vector_col, scale, label)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strip in strips(batches):
            scores = strip.scores()
            scores[strip.facts[:, :1] != strip.other_facts[:, 0]] = NOTHING
            row, column = np.nonzero(best(scores, positives))
            yield pa.RecordBatch.from_arrays([pa.array(strip.ids[row]), pa.array(strip.other_ids[column]),
                                              pa.array(scores[row, column].astype(np.int64))], ["anchor", "id", "score"])

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    pairs = stored(tiles(packed(asked, query_rows, "anchors"), candidates).mapInArrow(near, "anchor long, id long, score long")
                   .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= positives), "positives")
    tops = pairs.groupBy(F.col("anchor").alias("vec_id")).agg(*(
        F.coalesce(F.max(F.when(F.col("rank") == rank, F.col("score"))), F.lit(_ABSENT)).alias(f"top{rank}")
        for rank in range(1, positives + 1)))
    windowed = asked.join(tops, "vec_id").select(
        "vec_id", "numbers", F.concat("facts", F.array(*(f"top{rank}" for rank in range(1, positives + 1)))).alias("facts"))

    def fitting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strip in strips(batches):
            scores = strip.scores()
            scores[strip.facts[:, :1] == strip.other_facts[:, 0]] = NOTHING
            kept, ranked = np.zeros(scores.shape, bool), np.sort(scores, axis=1)
            for top in strip.facts[:, 1:].T[:, :, None]:
                kept |= best(scores, negatives, (-(-low * top // 100), high * top // 100), ranked)
            row, column = np.nonzero(kept)
            yield _keys(strip.ids[row], scores[row, column], strip.other_ids[column], True)

    def opening(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, other, score = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("anchor", "id", "score"))
            yield _keys(anchor, score, other, False)

    found = tiles(packed(windowed, query_rows, "windowed-anchors"), candidates).mapInArrow(fitting, "key binary")
    keys = found.union(pairs.mapInArrow(opening, "key binary")).rdd.map(lambda row: (bytes(row.key), None))
    mined = keys.repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: zlib.crc32(key[:8])).mapPartitions(
        lambda part: _open_windows(part, negatives, low, high))
    return spark.createDataFrame(mined, "anchor_id long, positive_id long, rank int, negative_id long, "
                                        "positive_score long, negative_score long")
