"""Exact top-k search by inner product, with a three-phase uniform threshold.

The components of all vectors are dealt to a few lists; a score is the sum of
its parts in them.

1. Each list names its k best candidates per query in every block. Their whole
   scores are gathered, and the k-th best is a cutoff that the final k-th best
   score cannot fall below.
2. The cutoff goes back to the blocks beside its query. A candidate below an
   equal share of it in every list cannot reach it, so each list reports only
   the entries at or above that share.
3. Only for these entries the whole score is resolved, and the k best stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.llm.common import stored
from finlake.llm.vectors import BLOCK_ROWS, NOTHING, QUERY_ROWS, SCALE, Strip, best, packed, strips, tiles, whole_numbers

LISTS = 4

_FOUND = "query_id long, vec_id long, score long"


def _search(k: int, lists: int, named: Callable[[np.ndarray, Strip], np.ndarray]) -> Callable:
    """The k best of the candidates that ``named`` picks from any list, per query and block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strip in strips(batches):
            ends = np.linspace(0, strip.numbers.shape[1], min(lists, strip.numbers.shape[1]) + 1).astype(int)
            parts = [strip.scores(slice(*ends[at:at + 2])) for at in range(len(ends) - 1)]
            picked = np.zeros(strip.same.shape, bool)
            for part in parts:
                picked |= named(part, strip)
            row, column = np.nonzero(picked & ~strip.same)
            whole = np.full(picked.shape, NOTHING, parts[0].dtype)
            whole[row, column] = sum(part[row, column] for part in parts)
            row, column = np.nonzero(best(whole, k))
            yield pa.RecordBatch.from_arrays([pa.array(strip.ids[row]), pa.array(strip.other_ids[column]),
                                              pa.array(whole[row, column].astype(np.int64))], ["query_id", "vec_id", "score"])

    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, vector_col: str = "embedding", scale: int = SCALE,
                lists: int = LISTS, query_rows: int = QUERY_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for each of ``queries``.

    Each component x counts as floor(scale * x). Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller vec_id, and all candidates are
    returned if there are fewer than ``k``. A row is no candidate for its own
    id. Rows with a null id, a null or empty vector or a null or non-finite
    component take no part, nor do vectors with a norm of 2**27 / scale or more,
    whose scores could leave the range of a long. Vectors meet only those of
    their own length, rows that repeat an id count once, and an empty table
    gives an empty result.
    """
    candidates = packed(whole_numbers(vectors, vector_col, scale), block_rows, "top-k-vectors")
    asked = whole_numbers(queries, vector_col, scale)
    first = tiles(packed(asked, query_rows, "top-k-queries"), candidates).mapInArrow(
        _search(k, lists, lambda part, strip: best(part, k)), _FOUND)
    cutoffs = _ranked(first, k).groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).otherwise(NOTHING).alias("cutoff"))
    bounded = asked.join(stored(cutoffs, "top-k-cutoffs"), "vec_id").select("vec_id", "numbers", F.array("cutoff").alias("facts"))

    def sufficient(part: np.ndarray, strip: Strip) -> np.ndarray:
        return part >= strip.facts // min(lists, strip.numbers.shape[1])

    found = tiles(packed(bounded, query_rows, "top-k-bounded-queries"), candidates).mapInArrow(_search(k, lists, sufficient), _FOUND)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
