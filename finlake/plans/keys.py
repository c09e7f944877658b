"""Keeping the stored provider-key table in step with users' changes.

A run validates the changes it has not applied yet (by ``change_id``), encrypts
their keys and recomputes, from the change log, only the table rows they
touch. The changes join the log last: a restart after a stop finds them
missing there and applies them again, to the same end. Rejected changes are
written once with their reasons for review; those of an unknown user are tried
again, as the account may be created later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from finlake.operators.keys import checked_changes, encrypted_log, key_state
from finlake.plans.keyed_table import KeyedTable
from finlake.schemas import STORED_KEYS
from finlake.sources.tables import written


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def key_table(table_dir: str) -> KeyedTable:
    """The stored keys; a user's keys share a bucket."""
    return KeyedTable(f"{table_dir}/current", STORED_KEYS, ("user_id", "provider"), ("user_id",))


def sync_key_table(spark: SparkSession, changes: DataFrame, users: DataFrame, secret: str,
                   table_dir: str) -> DataFrame:
    """Apply new changes and return the current key table.

    Layout below ``table_dir``: ``change_log`` (encrypted, append-only),
    ``rejected`` (changes that failed validation, with reasons) and
    ``current`` (the key table, see :func:`key_table`).
    """
    log_path, rejected_path = f"{table_dir}/change_log", f"{table_dir}/rejected"
    logged, rejected_before = _read_or_none(spark, log_path), _read_or_none(spark, rejected_path)
    checked = checked_changes(changes, users)
    if logged is not None:
        checked = checked.join(logged.select("change_id"), "change_id", "left_anti")
    rejected = checked.filter(F.col("reject_reason").isNotNull())
    if rejected_before is not None:
        final = rejected_before.filter("reject_reason != 'unknown_user'").select("change_id")
        checked = checked.join(final, "change_id", "left_anti")
        rejected = rejected.join(rejected_before, ["change_id", "reject_reason"], "left_anti")
    rejected.select("change_id", "user_id", "provider", "action", "changed_at", "reject_reason") \
        .write.mode("append").parquet(rejected_path)
    news = written(encrypted_log(checked, secret), "key-changes")
    touched = news.select("user_id", "provider").distinct()
    log = news if logged is None else logged.select(*news.columns).union(news)
    table = key_table(table_dir)
    table.replace(touched, key_state(log.join(touched, ["user_id", "provider"], "left_semi")))
    news.write.mode("append").parquet(log_path)
    return table.read(spark)
