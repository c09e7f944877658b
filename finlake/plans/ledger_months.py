"""The stored ledger by calendar month, in which late postings replace single months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finlake.operators.quality import check_constraints
from finlake.operators.tables import assign_ids
from finlake.schemas import LEDGER_BY_MONTH
from finlake.sources.parts import read_parts, replace_parts
from finlake.sources.tables import write_version, written

MONTH = "CAST(trunc(txn_date, 'MM') AS DATE)"


def read_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored ledger lines; a filter on ``month`` (its first day) reads only those months."""
    return read_parts(spark, f"{table_dir}/lines", LEDGER_BY_MONTH)


def reload_months(extract: DataFrame, table_dir: str, last_load: dt.datetime | None = None) -> DataFrame:
    """Replace the months in which ``extract`` has lines loaded at or after ``last_load`` (default: all months).

    Such a month gets all of the extract's accepted lines, with new ids in the
    order of their dates; the others keep their files. Broken lines go to
    ``quarantine`` with the rules they break. A run that stops leaves the ledger
    as it was and can be repeated.

    Returns per month of the ledger: month, reloaded, lines_before, lines_after, total_debit and total_credit.
    """
    spark = extract.sparkSession
    checked = check_constraints(extract, "general_ledger")
    late = F.expr("size(violations) = 0")
    if last_load is not None:
        late &= F.col("created_at") >= F.lit(last_load)
    found = Observation()
    seen = checked.observe(found, F.collect_set(F.when(late, F.expr(MONTH))).alias("months"))
    write_version(seen.filter("size(violations) > 0"), f"{table_dir}/quarantine")
    months = found.get["months"]
    replaced = F.col("month").isin(months)

    totals = F.count("*").alias("lines"), F.sum("debit").alias("total_debit"), F.sum("credit").alias("total_credit")
    before = written(read_ledger(spark, table_dir).groupBy("month").agg(*totals, F.max("id").alias("last_id")), "months")
    if months:
        lines = checked.filter("size(violations) = 0").withColumn("month", F.expr(MONTH)).drop("violations")
        next_id = (before.agg(F.max("last_id")).first()[0] or 0) + 1
        replace_parts(assign_ids(lines.filter(replaced), order_by=["txn_date"], start=next_id), f"{table_dir}/lines", "month", months)
    # The other months keep their files, so their totals still hold.
    after = before.filter(~replaced).drop("last_id").unionByName(
        read_ledger(spark, table_dir).filter(replaced).groupBy("month").agg(*totals))
    return after.join(before.select("month", F.col("lines").alias("lines_before")), "month", "left").select(
        F.date_format("month", "yyyy-MM").alias("month"), replaced.alias("reloaded"),
        F.coalesce("lines_before", F.lit(0)).alias("lines_before"), F.col("lines").alias("lines_after"), "total_debit", "total_credit")
