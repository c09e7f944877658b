"""Vectors of whole numbers in blocks, to score a set of queries against all rows.

Components become integers, so every inner product is exact and the same in
any order of summing. Rows are packed into blocks; a tile is one block of
queries with one block of candidates. The queries, the smaller side, are copied
to each stripe of candidates. Candidates are copied once per query block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.llm.common import stored

SCALE = 256
QUERY_ROWS = 16_384            # queries in a block
BLOCK_ROWS = 8192              # candidates in a block
STRIP_ROWS = 256               # queries whose scores are in memory at a time
NOTHING = -2 ** 63             # below every score, exact in all number types used

_PACKED = "block int, size int, ids binary, numbers binary, facts binary"


def whole_numbers(vectors: DataFrame, vector_col: str, scale: int, *facts: Column) -> DataFrame:
    """(vec_id, numbers, facts): each component x as floor(scale * x), and integers to keep beside them.

    Left out are rows without an id, with a null or empty vector, with a null or
    non-finite component, or so long that a score could leave the range of a long.
    """
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * scale)
    squares = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x)
    return (vectors.filter(F.col("vec_id").isNotNull() & (F.size(vector_col) > 0) & (squares < 2.0 ** 54))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(scaled, lambda x: F.floor(x)).cast("array<int>").alias("numbers"),
                    F.array(*(fact.cast("long") for fact in facts)).cast("array<long>").alias("facts")))


def packed(rows: DataFrame, block_rows: int, name: str) -> tuple[DataFrame, int]:
    """Rows of :func:`whole_numbers` in written blocks of about equal size, and the number of blocks.

    A block holds vectors of one length, by ascending id. Of rows that repeat an id, one stays.
    """

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        if group["vec_id"].duplicated().any():
            group = group.assign(order=[n.tobytes() for n in group["numbers"]]).sort_values(["vec_id", "order"]).drop_duplicates("vec_id")
        group = group.sort_values("vec_id")
        return pd.DataFrame({"block": [key[0]], "size": [key[1]], "ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                             "numbers": [np.stack(group["numbers"].to_numpy()).astype(np.int32).tobytes()],
                             "facts": [np.stack(group["facts"].to_numpy()).astype(np.int64).tobytes()]})

    blocks = max(1, -(-rows.count() // block_rows))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("size", F.size("numbers"))
    return stored(placed.groupBy("block", "size").applyInPandas(pack, _PACKED), name), blocks


def tiles(queries: tuple[DataFrame, int], candidates: tuple[DataFrame, int]) -> DataFrame:
    """Every block of queries with every block of candidates of the same vector length.

    At least 64 tasks share the tiles where there are as many blocks; from 1024
    blocks on, a task meets 16 of them, so that queries are copied less often.
    """
    (asked, rows), (blocks, columns) = queries, candidates
    stripes = min(columns, max(64, columns // 16))
    keys = ["asked", "stripe", "size"]
    left = asked.select(F.col("block").alias("asked"), "size", *(F.col(c).alias(f"q_{c}") for c in ("ids", "numbers", "facts")),
                        F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"))
    right = (blocks.withColumn("stripe", F.pmod("block", F.lit(stripes))).drop("block")
             .withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(rows - 1)))))
    return left.repartition(rows * stripes, *keys).join(right.repartition(rows * stripes, *keys), keys)


class Strip:
    """A few queries of a tile and all its candidates, with exact scores on request."""

    def __init__(self, ids: np.ndarray, numbers: np.ndarray, facts: np.ndarray, others: tuple[np.ndarray, np.ndarray, np.ndarray]):
        self.ids, self.numbers, self.facts = ids, numbers, facts
        self.other_ids, self.other_numbers, self.other_facts = others
        self.same = ids[:, None] == self.other_ids

    def scores(self, part: slice = slice(None)) -> np.ndarray:
        """Inner products over some of the components; a query's own row gets ``NOTHING``."""
        found = self.numbers[:, part] @ self.other_numbers[:, part].T
        found[self.same] = NOTHING
        return found


def strips(batches: Iterator[pa.RecordBatch]) -> Iterator[Strip]:
    """The tiles of a partition, a few queries at a time, in the fastest number type that keeps scores exact."""
    for batch in batches:
        for tile in batch.to_pylist():
            ids, other_ids = np.frombuffer(tile["q_ids"], np.int64), np.frombuffer(tile["ids"], np.int64)
            numbers = np.frombuffer(tile["q_numbers"], np.int32).reshape(len(ids), -1)
            others = np.frombuffer(tile["numbers"], np.int32).reshape(len(other_ids), -1)
            largest = np.abs(numbers).max() * float(np.abs(others).max()) * tile["size"]
            kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
            numbers, others = numbers.astype(kind), others.astype(kind)
            facts = np.frombuffer(tile["q_facts"], np.int64).reshape(len(ids), -1)
            held = other_ids, others, np.frombuffer(tile["facts"], np.int64).reshape(len(other_ids), -1)
            for at in range(0, len(ids), STRIP_ROWS):
                part = slice(at, at + STRIP_ROWS)
                yield Strip(ids[part], numbers[part], facts[part], held)


def best(scores: np.ndarray, k: int, window: tuple[np.ndarray, np.ndarray] | None = None, ranked: np.ndarray | None = None) -> np.ndarray:
    """Marks the ``k`` highest scores of each row; ties go to the smaller column.

    With ``window``, each row's lowest and highest score to choose from, it also
    needs ``ranked``, the scores sorted within rows, which serves any number of windows.
    """
    kept = scores > NOTHING
    if window:
        low, high = window
        below = scores <= high
        kept &= below & (scores >= low)
        edge = np.take_along_axis(ranked, np.maximum(np.count_nonzero(below, axis=1)[:, None] - k, 0), axis=1)
    elif scores.shape[1] <= k:
        return kept
    else:
        edge = np.partition(scores, -k, axis=1)[:, -k, None]
    kept &= scores >= edge
    tied = np.flatnonzero(np.count_nonzero(kept, axis=1) > k)
    level = kept[tied] & (scores[tied] == edge[tied])
    above = kept[tied] & ~level
    kept[tied] = above | (level & (level.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))
    return kept
