"""Expense claim summaries.

Categories and statuses are compared exactly as written ('Travel', 'travel'
and 'Travel ' are three categories; the empty status is a status). Rejected
claims count like any other, as on the dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.sqltext import sum0_money, sum_money
from finlake.session import run_dir


def _totals():
    return F.expr(f"{sum_money('amount')} AS total"), F.expr("count(1) AS claim_count")


def expenses_by_category(claims: DataFrame) -> DataFrame:
    return claims.groupBy("category").agg(*_totals()).orderBy(F.desc("total"))


def expenses_by_status(claims: DataFrame) -> DataFrame:
    return claims.groupBy("status").agg(*_totals()).orderBy(F.desc("total"))


def expense_summary(claims: DataFrame) -> DataFrame:
    """Category and status totals in one result, from one scan (grouping sets)."""
    grouped = claims.groupingSets([["category"], ["status"]], "category", "status") \
        .agg(*_totals(), F.expr("grouping_id() AS gid"))
    return grouped.selectExpr("CASE gid WHEN 1 THEN 'by_category' ELSE 'by_status' END AS section",
                              "CASE gid WHEN 1 THEN category ELSE status END AS key", "total", "claim_count")


PAID_AMOUNT = "CASE WHEN status = 'Paid' THEN amount END"
REJECTED_AMOUNT = "CASE WHEN status = 'Rejected' THEN amount END"


def employee_claim_totals(claims: DataFrame) -> DataFrame:
    """Per employee: claims, amounts submitted, paid and rejected, last submission."""
    return claims.groupBy("employee_id").agg(
        F.expr("count(1) AS claim_count"),
        F.expr(f"{sum0_money('amount')} AS submitted_amount"),
        F.expr(f"{sum0_money(PAID_AMOUNT)} AS paid_amount"),
        F.expr(f"{sum0_money(REJECTED_AMOUNT)} AS rejected_amount"),
        F.expr("max(submit_date) AS last_submit_date"))


def mean_double(c: str):
    """Mean of the non-NULL values as a double (sum / count, NULL when none)."""
    return F.expr(f"CASE WHEN count({c}) > 0 THEN CAST(sum({c}) AS DOUBLE) / count({c}) END")


def claims_above_category_average(claims: DataFrame) -> DataFrame:
    """Claims whose amount is strictly above the mean amount of their category.

    The comparison is exact (amount x count > sum), so no rounded mean decides
    a borderline claim. The per-category sums are written first, so the planner
    knows their true size and broadcasts them when small: the claims are then
    not shuffled by their few categories.
    """
    spark = claims.sparkSession
    stats_path = run_dir(spark, "category-sums")
    claims.groupBy("category").agg(F.expr("sum(amount) AS cat_sum"), F.expr("count(amount) AS cat_n")) \
        .coalesce(1).write.parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    joined = claims.select("claim_id", "employee_id", "category", "amount") \
        .filter("amount IS NOT NULL").join(stats, "category", "inner")
    return joined.filter("amount * cat_n > cat_sum").selectExpr(
        "claim_id", "employee_id", "category", "amount", "CAST(cat_sum AS DOUBLE) / cat_n AS category_avg")


def claims_paid_turnaround(claims: DataFrame) -> DataFrame:
    """Per category and submission month: paid claims and days from submission to payment."""
    paid = claims.filter("status = 'Paid' AND submit_date IS NOT NULL AND pay_date IS NOT NULL")
    return paid.groupBy("category", F.expr("trunc(submit_date, 'MM') AS m")).agg(
        F.expr("count(1) AS paid_count"), F.expr(f"{sum_money('amount')} AS paid_amount"),
        F.expr("avg(datediff(pay_date, submit_date)) AS avg_days"),
        F.expr("max(datediff(pay_date, submit_date)) AS max_days"),
    ).selectExpr("category", "date_format(m, 'yyyy-MM') AS month", "paid_count", "paid_amount",
                 "avg_days", "max_days")


# DuckDB statements stating what the reports above return.

EXPENSES_BY_CATEGORY_SQL = """
SELECT category, CAST(sum(amount) AS DECIMAL(25,2)) AS total, count(*) AS claim_count
FROM expense_claims GROUP BY category ORDER BY total DESC
"""

EXPENSES_BY_STATUS_SQL = """
SELECT status, CAST(sum(amount) AS DECIMAL(25,2)) AS total, count(*) AS claim_count
FROM expense_claims GROUP BY status ORDER BY total DESC
"""

EXPENSE_SUMMARY_REPORT_SQL = """
SELECT 'by_category' AS section, category AS key, CAST(sum(amount) AS DECIMAL(25,2)) AS total, count(*) AS claim_count
FROM expense_claims GROUP BY category
UNION ALL
SELECT 'by_status', status, CAST(sum(amount) AS DECIMAL(25,2)), count(*) FROM expense_claims GROUP BY status
"""

EMPLOYEE_CLAIM_TOTALS_SQL = """
SELECT employee_id, count(*) AS claim_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2)) AS submitted_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'Paid'), 0) AS DECIMAL(25,2)) AS paid_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'Rejected'), 0) AS DECIMAL(25,2)) AS rejected_amount,
       max(submit_date) AS last_submit_date
FROM expense_claims GROUP BY employee_id
"""

CLAIMS_ABOVE_CATEGORY_AVERAGE_SQL = """
WITH a AS (SELECT category, avg(amount) AS category_avg, sum(amount) AS s, count(amount) AS n
           FROM expense_claims GROUP BY category)
SELECT e.claim_id, e.employee_id, e.category, e.amount, CAST(a.category_avg AS DOUBLE) AS category_avg
FROM expense_claims e JOIN a ON e.category = a.category
WHERE e.amount * a.n > a.s
"""

CLAIMS_PAID_TURNAROUND_SQL = """
SELECT category, strftime(submit_date, '%Y-%m') AS month, count(*) AS paid_count,
       CAST(sum(amount) AS DECIMAL(25,2)) AS paid_amount, avg(pay_date - submit_date) AS avg_days,
       CAST(max(pay_date - submit_date) AS INTEGER) AS max_days
FROM expense_claims
WHERE status = 'Paid' AND submit_date IS NOT NULL AND pay_date IS NOT NULL
GROUP BY ALL
"""
