"""Constraint checks, duplicate keys, null tokens and post-load profiles.

The loaded tables declare NOT NULL columns, maximum text lengths, money that
fits ``numeric(15,2)``, quarters 1..4 and a stored variance percentage that
fits ``numeric(8,4)``. Parquet enforces none of that, so each rule is a
Column predicate here and a row carries the names of every rule it breaks:

* ``not_null:COLUMN`` - the value is NULL (an empty string is not NULL);
* ``max_length:COLUMN`` - more characters than allowed, text taken as given;
* ``money_range:COLUMN`` - absolute value not below 10^13;
* ``quarter_range`` - quarter outside 1..4;
* ``variance_pct_range`` - the percentage, rounded to 4 places, not below 10000 in absolute value.

A NULL breaks only its ``not_null`` rule, never a length or range rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from finlake.functions import sqltext

MONEY_LIMIT = 10 ** 13
PCT_LIMIT = 10_000


@dataclass(frozen=True)
class TableRules:
    not_null: tuple[str, ...]
    max_length: dict[str, int]
    money: tuple[str, ...]
    quarter: bool = False
    variance_pct: bool = False


# The loaded tables' constraints, per table.
RULES: dict[str, TableRules] = {
    "general_ledger": TableRules(
        not_null=("gl_id", "txn_date", "account_number", "account_name", "debit", "credit",
                  "dept", "cost_center", "currency"),
        max_length={"gl_id": 20, "account_name": 100, "dept": 50, "cost_center": 20, "currency": 3},
        money=("debit", "credit")),
    "accounts_payable": TableRules(
        not_null=("ap_id", "vendor", "invoice_date", "due_date", "amount", "currency", "status"),
        max_length={"ap_id": 20, "vendor": 100, "currency": 3, "status": 20, "terms": 20},
        money=("amount",)),
    "accounts_receivable": TableRules(
        not_null=("ar_id", "customer", "invoice_date", "due_date", "amount", "currency", "status"),
        max_length={"ar_id": 20, "customer": 100, "currency": 3, "status": 20, "terms": 20},
        money=("amount",)),
    "budget_forecast": TableRules(
        not_null=("fiscal_year", "dept", "quarter", "budget_usd", "forecast_usd", "actual_usd"),
        max_length={"dept": 50},
        money=("budget_usd", "forecast_usd", "actual_usd"),
        quarter=True, variance_pct=True),
    "expense_claims": TableRules(
        not_null=("claim_id", "employee_id", "submit_date", "category", "amount", "currency", "status"),
        max_length={"claim_id": 20, "employee_id": 20, "category": 50, "currency": 3,
                    "status": 20, "approved_by": 50},
        money=("amount",)),
}


def rule_sql(table: str) -> list[tuple[str, str]]:
    """(rule name, SQL condition that is true when a row breaks it) for a table."""
    rules = RULES[table]
    checks = [(f"not_null:{c}", f"{c} IS NULL") for c in rules.not_null]
    checks += [(f"max_length:{c}", f"coalesce(char_length({c}) > {n}, false)")
               for c, n in rules.max_length.items()]
    checks += [(f"money_range:{c}", f"coalesce(abs({c}) >= {MONEY_LIMIT}, false)") for c in rules.money]
    if rules.quarter:
        checks.append(("quarter_range", "coalesce(quarter NOT BETWEEN 1 AND 4, false)"))
    if rules.variance_pct:
        pct = f"round({sqltext.pct_decimal('actual_usd', 'budget_usd')}, 4)"
        checks.append(("variance_usd_range", f"coalesce(abs(actual_usd - budget_usd) >= {MONEY_LIMIT}, false)"))
        checks.append(("variance_pct_range", f"coalesce(abs({pct}) >= {PCT_LIMIT}, false)"))
    return checks


def check_constraints(df: DataFrame, table: str) -> DataFrame:
    """Add ``violations``: the names of every rule the row breaks (empty when none)."""
    broken = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rule_sql(table))
    return df.withColumn("violations", F.expr(f"array_compact(array({broken}))"))


def violation_counts(df: DataFrame, table: str) -> DataFrame:
    """Rows breaking each rule: ``table_name, rule, violating_rows`` (rules with none absent).

    One conditional count per rule in a single global aggregate, unpivoted
    afterwards: the extract is read once and nothing but counts is shuffled.
    """
    checks = rule_sql(table)
    counts = df.agg(*[F.expr(f"count_if({cond}) AS c{i}") for i, (_, cond) in enumerate(checks)])
    pairs = ", ".join(f"named_struct('rule', '{name}', 'violating_rows', c{i})"
                      for i, (name, _) in enumerate(checks))
    return counts.selectExpr(f"'{table}' AS table_name", f"inline(array({pairs}))") \
        .filter("violating_rows > 0")


def normalize_nulls(df: DataFrame, tokens=("", "NaT")) -> DataFrame:
    """Exact null tokens become NULL in every string column; other columns untouched."""
    tokens = list(tokens)
    return df.select(*[
        F.when(~F.col(f.name).isin(tokens), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def duplicate_keys(df: DataFrame, keys: list[str], sums: dict[str, str] | None = None) -> DataFrame:
    """Key values held by two or more rows, with ``row_count`` and ``distinct_versions``.

    A row's version is a 128-bit hash of its column values and of which are
    NULL, so NULL equals NULL and differs from ''. Rows are first counted per
    (key, version) - exact copies fold inside each task and only the hash, never
    the row's long text, crosses the shuffle - and then per key. Rows with a NULL in the key are not key values and are left
    out. ``sums`` maps output names to columns summed over all rows.
    """
    sums = sums or {}
    present = df.filter(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    version = F.struct(F.xxhash64(missing, *df.columns), F.xxhash64(*reversed(df.columns), missing))
    aggs = [F.expr("count(1) AS n")] + [F.expr(f"sum({col}) AS _s_{name}") for name, col in sums.items()]
    versions = present.groupBy(*keys, version.alias("_version")).agg(*aggs)
    key_aggs = [F.expr("sum(n) AS row_count"), F.expr("count(1) AS distinct_versions")]
    key_aggs += [F.expr(f"CAST(sum(_s_{name}) AS DECIMAL(25,2)) AS {name}") for name in sums]
    return versions.groupBy(*keys).agg(*key_aggs).filter("row_count >= 2")


def catalog_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type, the table's row count and the column's NULL count.

    Each table costs one aggregate (a count plus one NULL count per column,
    read from the table's own schema), unpivoted with ``inline``.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(F.expr("count(1) AS row_count"),
                        *[F.expr(f"count_if(`{f.name}` IS NULL) AS n{i}") for i, f in enumerate(fields)])
        rows = ", ".join(f"named_struct('column_name', '{f.name}', 'data_type', '{f.dataType.simpleString()}', "
                         f"'null_count', n{i})" for i, f in enumerate(fields))
        parts.append(counts.selectExpr(f"'{name}' AS table_name", "row_count", f"inline(array({rows}))"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select("table_name", "column_name", "data_type", "row_count", "null_count")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table: ``tbl, cnt``."""
    parts = [df.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(name).alias("tbl"), "cnt")
             for name, df in tables.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def orphan_rows(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row."""
    keys = parent.select(on).distinct()
    return child.filter(F.col(on).isNotNull()).join(keys, on, "left_anti")


def orphan_user_references(key_changes: DataFrame, questions: DataFrame,
                           users: DataFrame) -> DataFrame:
    """References to accounts that do not exist, counted per (table, user_id).

    References are counted per user first, so only one row per referenced
    user meets the accounts table in the anti join.
    """
    refs = (key_changes.filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("table_name", F.lit("api_key_changes"))
            .unionByName(questions.filter(F.col("user_id") != 0)
                         .groupBy("user_id").agg(F.count(F.lit(1)).alias("row_count"))
                         .withColumn("table_name", F.lit("questions"))))
    orphans = orphan_rows(refs, users.select("user_id"), "user_id")
    return orphans.select("table_name", "user_id", "row_count")


# DuckDB statements stating what the reports above return.

NULL_TOKEN_CLEANUP_SQL = """
SELECT CASE WHEN ap_id IN ('', 'NaT') THEN NULL ELSE ap_id END AS ap_id,
       CASE WHEN vendor IN ('', 'NaT') THEN NULL ELSE vendor END AS vendor,
       invoice_date, due_date, amount,
       CASE WHEN currency IN ('', 'NaT') THEN NULL ELSE currency END AS currency,
       CASE WHEN status IN ('', 'NaT') THEN NULL ELSE status END AS status,
       paid_date,
       CASE WHEN terms IN ('', 'NaT') THEN NULL ELSE terms END AS terms,
       created_at
FROM accounts_payable
"""


DUPLICATE_INVOICE_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM accounts_payable WHERE ap_id IS NOT NULL GROUP BY ALL)
SELECT ap_id, sum(n) AS row_count, count(*) AS distinct_versions FROM v GROUP BY ap_id HAVING sum(n) >= 2
"""

GL_DUPLICATE_LINES_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM general_ledger WHERE gl_id IS NOT NULL GROUP BY ALL)
SELECT gl_id, sum(n) AS row_count, count(*) AS distinct_versions FROM v GROUP BY gl_id HAVING sum(n) >= 2
"""

BUDGET_DUPLICATE_ROWS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM budget_forecast
           WHERE fiscal_year IS NOT NULL AND dept IS NOT NULL AND quarter IS NOT NULL GROUP BY ALL)
SELECT fiscal_year, dept, quarter, sum(n) AS row_count, count(*) AS distinct_versions,
       CAST(sum(budget_usd * n) AS DECIMAL(25,2)) AS budget_sum
FROM v GROUP BY fiscal_year, dept, quarter HAVING sum(n) >= 2
"""

ORPHAN_USER_REFERENCES_SQL = """
SELECT 'api_key_changes' AS table_name, user_id, count(*) AS row_count FROM api_key_changes
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users) GROUP BY user_id
UNION ALL
SELECT 'questions', user_id, count(*) FROM questions
WHERE user_id <> 0 AND user_id NOT IN (SELECT user_id FROM app_users) GROUP BY user_id
"""


def _violations_sql(table: str) -> str:
    """DuckDB statement counting rule breaches of one extract, written from the rule table."""
    rules = RULES[table]
    parts = [(f"not_null:{c}", f"{c} IS NULL") for c in rules.not_null]
    parts += [(f"max_length:{c}", f"coalesce(length({c}) > {n}, false)") for c, n in rules.max_length.items()]
    parts += [(f"money_range:{c}", f"coalesce(abs({c}) >= {MONEY_LIMIT}, false)") for c in rules.money]
    if rules.quarter:
        parts.append(("quarter_range", "coalesce(quarter NOT BETWEEN 1 AND 4, false)"))
    if rules.variance_pct:
        parts.append(("variance_pct_range",
                      "coalesce(abs(round(CASE WHEN budget_usd <> 0 THEN (actual_usd - budget_usd) * 100 / budget_usd "
                      "ELSE 0 END, 4)) >= 10000, false)"))
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{name}' AS rule, count(*) AS violating_rows FROM {table} "
        f"WHERE {cond} HAVING count(*) > 0" for name, cond in parts)


CONSTRAINT_VIOLATION_REPORT_SQL = "\nUNION ALL\n".join(_violations_sql(t) for t in RULES)


def _profile_sql() -> str:
    """DuckDB statement profiling the five finance extracts, column by column in schema order."""
    from finlake.schemas import EXTRACTS, FINANCE_TABLES
    parts = []
    for table in FINANCE_TABLES:
        for field in EXTRACTS[table].fields:
            parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                         f"'{field.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE \"{field.name}\" IS NULL) AS null_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


CATALOG_PROFILE_SQL = _profile_sql()
