"""Nearest vectors by inner product, as a block matrix join.

Vectors are packed into blocks of a few thousand and kept twice: as int8 codes
with one scale per vector, and as they are. A tile multiplies the codes of a
query block with those of a candidate block. The quantisation error of each
product has a bound, so a pair whose best possible product is below the k-th
best certain one is out for sure. Only the survivors are computed from the
original vectors, in double precision, and each query's heap keeps the best.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.llm.common import stored

BLOCK_ROWS = 4096
STRIPE_BLOCKS = 64             # candidate blocks that one task meets a query block with
NEIGHBOURS = 20

_PARTS = ("size", "ids", "codes", "scales", "vectors")
_PACKED = "block int, size int, ids binary, codes binary, scales binary, vectors binary"


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows with a finite, non-zero vector, in single or double precision as given."""
    value = F.col(vector_col)
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    return vectors.filter(value.isNotNull() & F.forall(value, real) & F.exists(value, lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))


def _pack(rows: DataFrame, blocks: int) -> DataFrame:
    """One row per block of vectors of one length: ids, int8 codes, scales, originals."""

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        if group["vec_id"].duplicated().any():
            group = (group.assign(order=[v.tobytes() for v in group["vector"]]).sort_values(["vec_id", "order"])
                     .drop_duplicates("vec_id"))
        values = np.stack(group["vector"].to_numpy()).astype(np.float64)
        scales = np.abs(values).max(axis=1) / 127
        codes = np.rint(values / scales[:, None]).astype(np.int8)
        return pd.DataFrame({"block": [key[0]], "size": [key[1]], "ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                             "codes": [codes.tobytes()], "scales": [scales.tobytes()], "vectors": [values.tobytes()]})

    return (rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("size", F.size("vector"))
            .groupBy("block", "size").applyInPandas(pack, _PACKED))


class _Block:
    """A packed block as arrays, with what the error bound needs."""

    def __init__(self, size: int, ids: bytes, codes: bytes, scales: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors, np.float64).reshape(-1, size)
        self.codes = np.frombuffer(codes, np.int8).reshape(-1, size)
        self.scales = np.frombuffer(scales, np.float64)
        rounded = self.codes * self.scales[:, None]
        self.error = np.linalg.norm(self.vectors - rounded, axis=1)
        self.norm = np.linalg.norm(self.vectors, axis=1)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """int8 products summed exactly: in strips whose float32 sums stay below 2**24."""
    total = 0.0
    for at in range(0, left.shape[1], 1024):
        total = total + left[:, at:at + 1024].astype(np.float32) @ right[:, at:at + 1024].astype(np.float32).T
    return total


def _survivors(queries: _Block, others: _Block, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, candidate row, exact product) of pairs that can still be among the k best."""
    rough = _products(queries.codes, others.codes).astype(np.float64) * queries.scales[:, None] * others.scales
    slack = (np.outer(queries.error, others.norm) + np.outer(queries.norm + queries.error, others.error)) * (1 + 1e-9) + 1e-12 * np.outer(queries.norm, others.norm)
    self_pair = queries.ids[:, None] == others.ids
    sure = np.where(self_pair, -np.inf, rough - slack)
    if sure.shape[1] > k:
        floor = np.maximum(floor, np.partition(sure, -k, axis=1)[:, -k])
    row, column = np.nonzero((rough + slack >= floor[:, None]) & ~self_pair)
    exact = np.empty(len(row))
    for at in range(0, len(row), 1 << 16):
        part = slice(at, at + (1 << 16))
        exact[part] = (queries.vectors[row[part]] * others.vectors[column[part]]).sum(axis=1)
    return row, column, exact


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, vector_col: str = "embedding",
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Returns query_id, rank (from 1), vec_id and score (double precision, on the
    vectors as given); ties go to the smaller vec_id. A row is no neighbour of
    its own id. Vectors that are null, zero or hold a null or non-finite
    component take no part, and vectors are compared only with those of their
    own length. Rows that repeat an id count once. With fewer than ``k`` candidates all are returned. The result
    is exact: the error bound only skips pairs that cannot be in it.
    """
    candidates, asked = _usable(vectors, vector_col), _usable(queries, vector_col)
    rows, columns = (max(1, -(-side.count() // block_rows)) for side in (asked, candidates))
    stripes = -(-columns // STRIPE_BLOCKS)
    left = stored(_pack(asked, rows), "query-blocks").withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
    right = (stored(_pack(candidates, columns), "vector-blocks").withColumn("stripe", F.pmod("block", F.lit(stripes)))
             .drop("block").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(rows - 1)))))
    tiles = left.select("block", "stripe", "size", *(F.col(c).alias(f"q_{c}") for c in _PARTS[1:])).join(right, ["block", "stripe", "size"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for tile in batch.to_pylist():
                asked = _Block(tile["size"], *(tile[f"q_{c}"] for c in _PARTS[1:]))
                others = _Block(*(tile[c] for c in _PARTS))
                floor = np.array([h[-1][0] if len(h := best.get(q, ())) == k else -np.inf for q in asked.ids.tolist()])
                row, column, exact = _survivors(asked, others, k, floor)
                ends = np.searchsorted(row, np.arange(len(asked.ids) + 1))
                for number, query in enumerate(asked.ids.tolist()):
                    part = slice(ends[number], ends[number + 1])
                    found = zip(exact[part].tolist(), others.ids[column[part]].tolist())
                    best[query] = heapq.nsmallest(k, [*best.get(query, ()), *found], key=lambda pair: (-pair[0], pair[1]))
        rows = [(query, other, score) for query, heap in best.items() for score, other in heap]
        for at in range(0, len(rows), 10_000):
            query, other, score = zip(*rows[at:at + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(other, pa.int64()), pa.array(score, pa.float64())],
                                             ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tiles.mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
