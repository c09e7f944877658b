"""Stored tables that change by key: merges and deletes rewrite only the buckets they touch.

Rows lie in hash buckets, one partition each. A change reads and rewrites the
buckets of its keys; all others keep their files. Repeating a change finds
nothing to do and writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from finlake.operators.tables import delete_by_key, latest_per_key, upsert
from finlake.sources.parts import read_parts, replace_parts
from finlake.sources.tables import written

BUCKETS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with one row per ``keys``, which are never NULL; rows equal in ``bucket_by`` (default: the keys) share a bucket.

    Choose about as many buckets as there are gigabytes; the number must not change later.
    """

    path: str
    schema: StructType
    keys: tuple[str, ...]
    bucket_by: tuple[str, ...] = ()
    buckets: int = BUCKETS

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*(self.bucket_by or self.keys)), F.lit(self.buckets)).cast("int")

    def _stored(self, spark: SparkSession) -> DataFrame:
        return read_parts(spark, self.path, StructType([*self.schema.fields]).add("bucket", IntegerType()))

    def _touched(self, rows: DataFrame) -> set[int]:
        return {row.bucket for row in rows.select(self._bucket().alias("bucket")).distinct().collect()}

    def _write(self, rows: DataFrame, buckets: set[int]) -> None:
        replace_parts(rows.select(*self.schema.names).withColumn("bucket", self._bucket()).repartition(len(buckets), "bucket"),
                      self.path, "bucket", sorted(buckets))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark).drop("bucket")

    def replace(self, keys: DataFrame, rows: DataFrame | None = None) -> set[int]:
        """Take the rows of ``keys`` out and put ``rows`` in, which have such keys; returns the buckets rewritten.

        ``keys`` may hold some of the key columns, if they include ``bucket_by``.
        """
        names = [name for name in self.keys if name in keys.columns]
        stored = self._stored(keys.sparkSession)
        buckets = self._touched(keys)
        if rows is None:
            held = stored.filter(F.col("bucket").isin(buckets)).join(keys, names, "left_semi")
            buckets = {row.bucket for row in held.select("bucket").distinct().collect()}
        if buckets:
            kept = delete_by_key(stored.filter(F.col("bucket").isin(buckets)), keys, names).select(*self.schema.names)
            self._write(kept if rows is None else kept.union(rows.select(*self.schema.names)), buckets)
        return buckets

    def merge(self, changes: DataFrame, seq: list[str]) -> set[int]:
        """Insert or replace by key where a change comes after the stored row in ``seq``; returns the buckets rewritten.

        Of several changes to a key the last wins. A replaced row keeps its ``id``
        and ``created_at``; a new one gets an id above all others.
        """
        spark, keys = changes.sparkSession, list(self.keys)
        stored, latest = self._stored(spark), latest_per_key(changes, keys, seq)
        known = stored.filter(F.col("bucket").isin(self._touched(latest))).select(*keys, F.struct(*seq).alias("_known"))
        newer = F.col("_known").isNull() | (F.struct(*seq) > F.col("_known"))
        news = written(latest.join(known, keys, "left").filter(newer).drop("_known"), "changes")
        buckets = self._touched(news)
        if buckets:
            next_id = (stored.agg(F.max("id")).first()[0] or 0) + 1
            old = stored.filter(F.col("bucket").isin(buckets)).drop("bucket")
            self._write(upsert(old, news, keys, seq, next_id=next_id), buckets)
        return buckets
