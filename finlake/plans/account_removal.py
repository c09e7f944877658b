"""Removing accounts together with what hangs on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.plans.keyed_table import KeyedTable
from finlake.sources.tables import read_current, write_version


def remove_accounts(requested: DataFrame, accounts: KeyedTable, keys: KeyedTable, audit_log: DataFrame, request_dir: str) -> DataFrame:
    """Remove the ``requested`` accounts (user_id) and their stored provider keys.

    An account that the audit log refers to is refused and keeps its keys. What
    is to be done is written to ``request_dir`` first; then keys go before their
    accounts, so that no key is ever left without one. After a stop, the same
    call with the same ``request_dir`` finishes what was decided, and once more
    it changes nothing.

    Returns per requested account that exists: user_id, outcome ('removed' or
    'refused'), keys_deleted and audit_rows.
    """
    spark = requested.sparkSession
    try:
        decided = read_current(spark, request_dir)
    except FileNotFoundError:
        asked = accounts.read(spark).select("user_id").join(requested.select("user_id"), "user_id", "left_semi")
        audited = audit_log.groupBy("user_id").agg(F.count("*").alias("audit_rows"))
        held = keys.read(spark).groupBy("user_id").agg(F.count("*").alias("held"))
        removed = F.col("audit_rows").isNull()
        decided = asked.join(audited, "user_id", "left").join(held, "user_id", "left").select(
            "user_id", F.when(removed, "removed").otherwise("refused").alias("outcome"),
            F.when(removed, F.coalesce("held", F.lit(0))).otherwise(0).cast("long").alias("keys_deleted"),
            F.coalesce("audit_rows", F.lit(0)).alias("audit_rows"))
        write_version(decided, request_dir)
        decided = read_current(spark, request_dir)
    gone = decided.filter("outcome = 'removed'").select("user_id")
    keys.replace(gone)
    accounts.replace(gone)
    return decided
