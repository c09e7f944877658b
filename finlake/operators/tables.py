"""Table maintenance over immutable Parquet: ids, inserts, upserts, deletes, lookups.

Parquet tables cannot be updated in place, so each step returns the table's
new state as a DataFrame; a job writes that state to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.sources.tables import written


def assign_ids(df: DataFrame, column: str = "id", order_by: list[str] | None = None, start: int = 0) -> DataFrame:
    """Prepend a unique, never-NULL bigint surrogate key, from ``start`` up.

    Without ``order_by``, ``monotonically_increasing_id`` numbers rows inside
    each partition with the partition index in the upper bits: unique and
    increasing without a shuffle or a global sort. Values are not dense; write
    the result once (a re-read of the same input gives the same values).

    With ``order_by`` the ids follow that order, NULL first, without gaps; rows
    equal in it are numbered in any order.
    """
    if not order_by:
        return df.select((F.monotonically_increasing_id() + F.lit(start)).alias(column), *df.columns)
    placed = in_ranges(df, order_by)
    sizes = placed.groupBy("range_no").agg(F.count("*").alias("size"))
    before = sizes.selectExpr("range_no", "coalesce(sum(size) OVER (ORDER BY range_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before")
    return placed.join(F.broadcast(before), "range_no").select((F.col("before") + F.col("place") + F.lit(start)).alias(column), *df.columns)


def in_ranges(df: DataFrame, order_by: list[str]) -> DataFrame:
    """``df`` sorted and dealt to ranges, with ``range_no`` and the row's ``place`` (from 0) in its range.

    Every row of a range comes before every row of the next, so a running total
    needs one number per range and no global window. Ranges are cut between
    equal rows too: a value that fills a third of the table fills several
    ranges. The result is written once, which fixes each row's place.
    """
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    order = [*order_by, "_tie"]
    return written(tied.repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie").select(
        "*", F.spark_partition_id().alias("range_no"), F.expr("monotonically_increasing_id() & ((1L << 33) - 1)").alias("place")), "ranges")


def running_totals(df: DataFrame, group: list[str], order_by: list[str], totals: dict[str, str]) -> DataFrame:
    """``df`` with, per row, sums over its group's rows up to and including it.

    ``totals`` maps new columns to what they sum. Each range of
    :func:`in_ranges` adds up its own rows; what a group brings along from the
    ranges before is one row per range, so a group holding most of the table is
    summed by many tasks. NULLs in ``group`` are equal.
    """
    placed = in_ranges(df, [*group, *order_by])
    up_to = ", ".join(["range_no", *group])
    parts = placed.groupBy("range_no", *group).agg(*(F.expr(f"sum({value}) AS {name}") for name, value in totals.items()))
    earlier = f"OVER (PARTITION BY {', '.join(group)} ORDER BY range_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    brought = parts.selectExpr("range_no AS _range", *(f"{name} AS _{name}" for name in group), f"count(1) {earlier} AS _ranges",
                               *(f"sum({name}) {earlier} AS _{name}" for name in totals)).filter("_ranges > 0")
    same = " AND ".join(["range_no = _range", *(f"{name} <=> _{name}" for name in group)])
    own = placed.selectExpr("*", *(f"sum({value}) OVER (PARTITION BY {up_to} ORDER BY place ROWS UNBOUNDED PRECEDING) AS {name}"
                                   for name, value in totals.items()))
    return own.join(F.broadcast(brought), F.expr(same), "left").selectExpr(
        *df.columns, *(f"{name} + coalesce(_{name}, 0) AS {name}" for name in totals))


def insert_if_absent(spark: SparkSession, target: DataFrame, record: dict, key: str,
                     id_column: str | None = None, created_column: str | None = None) -> DataFrame:
    """Add ``record`` unless a row with exactly the same ``key`` value exists.

    Existing rows win and are never changed, so the step is idempotent. The
    existence test is a filtered count over the target (the filter reaches
    the Parquet scan) evaluated as a scalar subquery; no join or driver-side
    lookup is involved. A new row gets ``max(id) + 1`` and the current time.
    """
    present = target.filter(F.col(key) == F.lit(record[key])).agg(F.count(F.lit(1))).scalar()
    row = dict(record)
    columns = []
    for f in target.schema.fields:
        if f.name == id_column:
            columns.append((F.coalesce(target.agg(F.max(id_column)).scalar(), F.lit(0)) + 1)
                           .cast(f.dataType).alias(f.name))
        elif f.name == created_column:
            columns.append(F.current_timestamp().cast(f.dataType).alias(f.name))
        else:
            columns.append(F.lit(row.get(f.name)).cast(f.dataType).alias(f.name))
    candidate = spark.range(1).select(*columns).filter(present == 0)
    return target.unionByName(candidate)


def delete_by_key(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``keys_df`` (unknown keys are ignored)."""
    return target.join(keys_df.select(*keys).distinct(), keys, "left_anti").select(*target.columns)


def keyed_lookup(requests: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Each request with the matching table columns and ``found``."""
    marked = table.withColumn("_found", F.lit(True))
    joined = requests.join(marked, keys, "left")
    return joined.withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, by aggregation (skew-safe)."""
    payload = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*payload), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*")


def upsert(target: DataFrame, changes: DataFrame, keys: list[str], seq: list[str],
           keep: tuple[str, ...] = ("id", "created_at"), next_id: int | None = None) -> DataFrame:
    """Insert or replace rows by key; the latest change per key wins.

    A replaced row keeps the target's ``keep`` columns (surrogate id, creation
    time) and takes every other column from the change, NULLs included:
    whether the target had the key is a flag, not a ``coalesce`` of values. A new
    row without an id gets one from ``next_id`` up, by default above the
    target's largest.
    """
    latest = latest_per_key(changes, keys, seq)
    kept = [c for c in keep if c in target.columns]
    old = target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in kept],
                        F.lit(True).alias("_had"))
    merged = latest.join(old, keys, "left")
    types = {f.name: f.dataType for f in target.schema.fields}

    def new_value(c):
        if c in latest.columns:
            return F.col(c)
        if c == "id":
            first = F.lit(next_id) if next_id is not None else F.coalesce(target.agg(F.max("id")).scalar() + 1, F.lit(0))
            return first + F.monotonically_increasing_id()
        return F.lit(None).cast(types[c])

    replaced = merged.select(*[
        (F.when(F.col("_had"), F.col(f"_old_{c}")).otherwise(new_value(c)) if c in kept
         else new_value(c)).cast(types[c]).alias(c)
        for c in target.columns])
    untouched = target.join(latest.select(*keys), keys, "left_anti").select(*target.columns)
    return untouched.unionByName(replaced)
