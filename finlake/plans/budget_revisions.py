"""The current budget plan: one row per department and quarter, kept up to date by revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.operators.budget import variance_columns
from finlake.operators.quality import check_constraints
from finlake.plans.keyed_table import KeyedTable
from finlake.schemas import BUDGET_PLAN

KEYS = ("fiscal_year", "dept", "quarter")

# When a revision was made; at equal times the higher figures count as later.
REVISION_ORDER = ("updated_at", "budget_usd", "forecast_usd", "actual_usd", "notes")


def merge_revisions(revisions: DataFrame, table_dir: str) -> DataFrame:
    """Merge budget rows into the plan table at ``table_dir`` and return the plan.

    Rows that break a rule of the budget table are left out. The last revision
    of a key gives its figures and notes, the first its ``created_at``. Revisions
    that the plan already holds, or that a later one has replaced, change nothing.
    """
    accepted = check_constraints(revisions, "budget_forecast").filter("size(violations) = 0").withColumn("updated_at", F.col("created_at"))
    folded = accepted.groupBy(*KEYS).agg(F.max(F.struct(*REVISION_ORDER)).alias("last"), F.min("created_at").alias("created_at"))
    plan = KeyedTable(table_dir, BUDGET_PLAN, KEYS)
    plan.merge(variance_columns(folded.select(*KEYS, "created_at", "last.*")), list(REVISION_ORDER))
    return plan.read(revisions.sparkSession)
