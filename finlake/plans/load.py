"""Loading finance extracts into validated tables.

For each extract: check every row against the table's constraints
(:mod:`finlake.operators.quality`), compute the budget's stored variance
columns, give each accepted row a surrogate id and replace the target table
whole. Broken rows either go to a quarantine table that lists the rules each
one breaks, or - in strict mode - fail the load before anything is written.
Tables are loaded independently: a failure in a later table leaves earlier
ones loaded, and a rerun on the same input gives the same tables (ids aside).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finlake.operators.budget import variance_columns
from finlake.operators.quality import check_constraints, normalize_nulls
from finlake.operators.tables import assign_ids, insert_if_absent
from finlake.sources.csv_ingest import conform_schema, csv_ingest
from finlake.sources.tables import new_version, write_version

# Column order of the loaded budget table: the stored variance columns sit
# after the money columns.
BUDGET_COLUMNS = ("fiscal_year", "dept", "quarter", "budget_usd", "forecast_usd", "actual_usd",
                  "variance_usd", "variance_pct", "notes", "created_at")

# What adds up to a table's loaded amount.
LOADED_AMOUNTS = {"general_ledger": "coalesce(debit, 0) + coalesce(credit, 0)", "budget_forecast": "actual_usd"}

# The administrator account seeded after a load. The password hash is a
# placeholder no password matches; operators set the real one.
DEFAULT_ADMIN = {"email": "admin@fpa.example", "hashed_password": "!",
                 "full_name": "Administrator", "role": "admin", "is_active": True}


class ConstraintViolation(Exception):
    """A strict load found rows that break the table's constraints."""


@dataclass(frozen=True)
class LoadResult:
    table: str
    target: str
    loaded_rows: int
    rejected_rows: int
    loaded_amount: Decimal | None = None


def accepted_rows(extract: DataFrame, table: str, counts: Observation) -> tuple[DataFrame, DataFrame]:
    """(rows to load, with ids and stored columns; rows to quarantine, with ``violations``).

    Writing the rows to load fills ``counts`` with ``loaded``, ``rejected`` and
    the loaded ``amount``, so that nothing has to be read again to count it.

    An extract typed by :func:`finlake.sources.csv_ingest.conform_schema`
    carries ``parse_errors``; a value that did not parse is reported as
    'parse:COLUMN' instead of the 'not_null:COLUMN' its NULL would raise.
    """
    checked = check_constraints(extract, table)
    if "parse_errors" in extract.columns:
        checked = checked.withColumn("violations", F.expr(
            "concat(parse_errors, array_except(violations, "
            "transform(parse_errors, e -> replace(e, 'parse:', 'not_null:'))))")).drop("parse_errors")
    broken = F.size("violations") > 0
    amount = F.expr(LOADED_AMOUNTS.get(table, "amount"))
    counted = checked.observe(counts, F.count_if(~broken).alias("loaded"), F.count_if(broken).alias("rejected"),
                              F.sum(F.when(~broken, amount)).alias("amount"))
    good = counted.filter(~broken).drop("violations")
    if table == "budget_forecast":
        good = variance_columns(good).select(*BUDGET_COLUMNS)
    return assign_ids(good), checked.filter(broken)


def load_table(extract: DataFrame, table: str, target: str, quarantine: str | None = None,
               strict: bool = False) -> LoadResult:
    """Validate ``extract`` and replace the table at ``target``.

    In strict mode the rows to reject are counted per rule first; any raises
    :class:`ConstraintViolation` with the per-rule counts; nothing is written.
    Otherwise accepted rows are written as a new version of ``target`` and
    broken rows, with their rule names, as a new version of ``quarantine``.
    The extract is read once more for these, unless it has none.
    """
    counts = Observation()
    good, bad = accepted_rows(extract, table, counts)
    if strict:
        broken = bad.select(F.explode("violations").alias("rule")).groupBy("rule") \
            .agg(F.count("*").alias("violating_rows")).orderBy("rule").collect()
        if broken:
            detail = ", ".join(f"{r.rule}: {r.violating_rows}" for r in broken)
            raise ConstraintViolation(f"{table}: {detail}")
    version = new_version()
    write_version(good, target, version)
    found = counts.get
    if quarantine and not strict:
        write_version(bad if found["rejected"] else bad.limit(0), quarantine, version)
    return LoadResult(table, target, found["loaded"], found["rejected"], found["amount"])


def seed_admin(spark: SparkSession, users: DataFrame, target: str,
               admin: dict | None = None) -> int:
    """Write the users table with the administrator added when its exact email is absent.

    Returns the number of rows written.
    """
    admin = dict(DEFAULT_ADMIN if admin is None else admin)
    seeded = insert_if_absent(spark, users, admin, key="email", id_column="user_id",
                              created_column="created_at")
    return spark.read.parquet(write_version(seeded, target)).count()


def load_finance_tables(spark: SparkSession, extracts: dict[str, DataFrame], users: DataFrame,
                        warehouse: str, strict: bool = False,
                        admin: dict | None = None) -> list[LoadResult]:
    """Load the five finance tables, then seed the administrator into ``app_users``.

    The tables are independent, so their loads are submitted as concurrent
    Spark jobs; each one commits or fails on its own, and a failure is raised
    once the others have finished (their tables stay loaded).
    """
    def load(item):
        table, extract = item
        return load_table(extract, table, f"{warehouse}/{table}", f"{warehouse}/_quarantine/{table}",
                          strict=strict)

    with ThreadPoolExecutor(max_workers=max(1, len(extracts))) as pool:
        futures = [pool.submit(load, item) for item in extracts.items()]
        wait(futures)
    results = [f.result() for f in futures]
    users_target = f"{warehouse}/app_users"
    results.append(LoadResult("app_users", users_target, seed_admin(spark, users, users_target, admin), 0))
    return results


def load_csv_tables(spark: SparkSession, files: dict[str, str], warehouse: str, strict: bool = False,
                    multi_line: bool = True) -> DataFrame:
    """Load finance tables from CSV files (table name -> path) and report rows and amounts.

    Columns are bound by header name, null tokens become NULL and values are
    typed; rows that break a rule, unreadable values included, go to quarantine
    or, in strict mode, fail their table's load. Files without quoted line breaks
    can be read with ``multi_line=False``, which splits a large one across tasks.
    Returns ``table_name, loaded_rows, rejected_rows, loaded_amount``.
    """
    report = []
    for table, path in files.items():
        typed = conform_schema(normalize_nulls(csv_ingest(spark, path, table, multi_line=multi_line)), table)
        result = load_table(typed, table, f"{warehouse}/{table}", f"{warehouse}/_quarantine/{table}", strict=strict)
        report.append((table, result.loaded_rows, result.rejected_rows, result.loaded_amount or Decimal(0)))
    return spark.createDataFrame(report, "table_name string, loaded_rows bigint, rejected_rows bigint, loaded_amount decimal(27,2)")


def load_report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """``table_name, loaded_rows, rejected_rows`` for a list of load results."""
    return spark.createDataFrame([(r.table, r.loaded_rows, r.rejected_rows) for r in results],
                                 "table_name string, loaded_rows bigint, rejected_rows bigint")
