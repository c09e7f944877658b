"""Top-k digests of the finance tables handed to the question assistant.

Each digest is a grouped aggregate followed by ``orderBy(...).limit(k)``,
which Spark plans as a top-k (``TakeOrderedAndProject``): every task keeps
its best k candidates and only those are merged, so the cost is one scan and
the memory is k rows per task. Ties are broken by the remaining key columns,
ascending, so the rows kept by the limit never depend on the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.sqltext import pct_decimal, sum_money
from finlake.operators.expenses import mean_double


def budget_digest(budget: DataFrame, k: int = 100) -> DataFrame:
    """Budget rows of all years, newest first, variance percent to two places."""
    rows = budget.selectExpr(
        "dept", "quarter", "fiscal_year", "budget_usd", "actual_usd", "forecast_usd",
        "actual_usd - budget_usd AS variance_usd",
        f"CAST(round({pct_decimal('actual_usd', 'budget_usd')}, 2) AS DOUBLE) AS variance_pct")
    return rows.orderBy(F.desc("fiscal_year"), "dept", "quarter",
                        "budget_usd", "actual_usd", "forecast_usd").limit(k)


def gl_digest(ledger: DataFrame, k: int = 50) -> DataFrame:
    """Totals per (account name, department), highest signed net first."""
    grouped = ledger.groupBy("account_name", "dept").agg(
        F.expr(f"{sum_money('debit')} AS total_debit"), F.expr(f"{sum_money('credit')} AS total_credit"),
        F.expr("count(1) AS txn_count"))
    rows = grouped.selectExpr("account_name", "dept", "total_debit", "total_credit",
                              "total_credit - total_debit AS net", "txn_count")
    return rows.orderBy(F.desc_nulls_first("net"), F.asc_nulls_first("account_name"),
                        F.asc_nulls_first("dept")).limit(k)


def invoice_digest(invoices: DataFrame, party: str, k: int = 50) -> DataFrame:
    """Totals per (counterparty, status), paid invoices included, largest amount first."""
    grouped = invoices.groupBy(party, "status").agg(
        F.expr(f"{sum_money('amount')} AS total_amount"), F.expr("count(1) AS invoice_count"),
        F.expr("min(due_date) AS earliest_due"), F.expr("max(due_date) AS latest_due"))
    return grouped.orderBy(F.desc_nulls_first("total_amount"), F.asc_nulls_first(party),
                           F.asc_nulls_first("status")).limit(k)


def ap_digest(payables: DataFrame, k: int = 50) -> DataFrame:
    return invoice_digest(payables, "vendor", k)


def ar_digest(receivables: DataFrame, k: int = 50) -> DataFrame:
    return invoice_digest(receivables, "customer", k)


def expense_digest(claims: DataFrame, k: int = 50) -> DataFrame:
    """Totals per (category, status) with the unrounded mean amount."""
    grouped = claims.groupBy("category", "status").agg(
        F.expr("count(1) AS claim_count"), F.expr(f"{sum_money('amount')} AS total_amount"),
        mean_double("amount").alias("avg_amount"))
    return grouped.orderBy(F.desc_nulls_first("total_amount"), F.asc_nulls_first("category"),
                           F.asc_nulls_first("status")).limit(k)


# The order each digest returns its rows in, as SQL (the same order its
# top-k uses), so the rows can be numbered after the limit.
DIGEST_ORDER = {
    "budget_forecast": "fiscal_year DESC, dept, quarter, budget_usd, actual_usd, forecast_usd",
    "general_ledger": "net DESC NULLS FIRST, account_name ASC NULLS FIRST, dept ASC NULLS FIRST",
    "accounts_payable": "total_amount DESC NULLS FIRST, vendor ASC NULLS FIRST, status ASC NULLS FIRST",
    "accounts_receivable": "total_amount DESC NULLS FIRST, customer ASC NULLS FIRST, status ASC NULLS FIRST",
    "expense_claims": "total_amount DESC NULLS FIRST, category ASC NULLS FIRST, status ASC NULLS FIRST",
}

# Which digest summarises which table, for the question assistant.
DIGESTS = {
    "budget_forecast": budget_digest,
    "general_ledger": gl_digest,
    "accounts_payable": ap_digest,
    "accounts_receivable": ar_digest,
    "expense_claims": expense_digest,
}


# DuckDB statements stating what the digests above return with their default k.

BUDGET_DIGEST_SQL = """
SELECT dept, quarter, fiscal_year, budget_usd, actual_usd, forecast_usd, actual_usd - budget_usd AS variance_usd,
       CAST(CASE WHEN budget_usd <> 0 THEN round((actual_usd - budget_usd) * 100 / budget_usd, 2) ELSE 0 END AS DOUBLE)
         AS variance_pct
FROM budget_forecast
ORDER BY fiscal_year DESC, dept, quarter, budget_usd, actual_usd, forecast_usd NULLS FIRST
LIMIT 100
"""

GL_DIGEST_SQL = """
SELECT account_name, dept, CAST(sum(debit) AS DECIMAL(25,2)) AS total_debit, CAST(sum(credit) AS DECIMAL(25,2)) AS total_credit,
       CAST(sum(credit) AS DECIMAL(25,2)) - CAST(sum(debit) AS DECIMAL(25,2)) AS net, count(*) AS txn_count
FROM general_ledger GROUP BY account_name, dept
ORDER BY net DESC NULLS FIRST, account_name NULLS FIRST, dept NULLS FIRST LIMIT 50
"""


def _invoice_digest_sql(table: str, party: str) -> str:
    return f"""
SELECT {party}, status, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, count(*) AS invoice_count,
       min(due_date) AS earliest_due, max(due_date) AS latest_due
FROM {table} GROUP BY {party}, status
ORDER BY total_amount DESC NULLS FIRST, {party} NULLS FIRST, status NULLS FIRST LIMIT 50
"""


AP_DIGEST_SQL = _invoice_digest_sql("accounts_payable", "vendor")
AR_DIGEST_SQL = _invoice_digest_sql("accounts_receivable", "customer")

EXPENSE_DIGEST_SQL = """
SELECT category, status, count(*) AS claim_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       CAST(avg(amount) AS DOUBLE) AS avg_amount
FROM expense_claims GROUP BY category, status
ORDER BY total_amount DESC NULLS FIRST, category NULLS FIRST, status NULLS FIRST LIMIT 50
"""
