"""General ledger summaries.

Totals add debit and credit as booked: NULLs are skipped, repeated lines count
each time and currencies are added unconverted. ``net`` is credit minus debit
for every account, whatever its kind. Account names are grouped as written, so
an account booked under two names appears twice; reports keyed by number say
so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.sqltext import sum_money
from finlake.operators.quality import check_constraints, rule_sql
from finlake.operators.tables import running_totals
from finlake.sources.sinks import export_json


def _debit_credit():
    return (F.expr(f"{sum_money('debit')} AS total_debit"), F.expr(f"{sum_money('credit')} AS total_credit"))


NET = "total_credit - total_debit AS net"


def gl_by_account(ledger: DataFrame) -> DataFrame:
    """Debit, credit and net per account name, largest net first."""
    return (ledger.groupBy("account_name").agg(*_debit_credit())
            .selectExpr("account_name", "total_debit", "total_credit", NET)
            .orderBy(F.desc("net")))


def gl_by_dept(ledger: DataFrame) -> DataFrame:
    """Debit and credit per department, largest debit first."""
    return ledger.groupBy("dept").agg(*_debit_credit()).orderBy(F.desc("total_debit"))


def gl_monthly_trend(ledger: DataFrame) -> DataFrame:
    """Debit and credit per calendar month ('yyyy-MM'), oldest first; undated lines last.

    Lines are grouped by the month's first day and only the grouped rows are
    formatted as text.
    """
    months = ledger.groupBy(F.expr("trunc(txn_date, 'MM') AS m")).agg(*_debit_credit())
    return (months.selectExpr("date_format(m, 'yyyy-MM') AS month", "total_debit", "total_credit")
            .orderBy(F.asc_nulls_last("month")))


def gl_by_cost_center(ledger: DataFrame) -> DataFrame:
    """Debit, credit and net per (department, cost center)."""
    return (ledger.groupBy("dept", "cost_center").agg(*_debit_credit())
            .selectExpr("dept", "cost_center", "total_debit", "total_credit", NET))


def gl_summary(ledger: DataFrame) -> DataFrame:
    """Account, department and month totals in one result, from one scan.

    The three groupings are grouping sets of one aggregate: the ledger is read
    once and each line is expanded three ways inside the task before partial
    aggregation, so only grouped rows reach the shuffle.
    """
    lines = ledger.selectExpr("account_name", "dept", "trunc(txn_date, 'MM') AS m", "debit", "credit")
    grouped = lines.groupingSets([["account_name"], ["dept"], ["m"]], "account_name", "dept", "m") \
        .agg(*_debit_credit(), F.expr("grouping_id() AS gid"))
    return grouped.selectExpr(
        "CASE gid WHEN 3 THEN 'by_account' WHEN 5 THEN 'by_dept' ELSE 'monthly_trend' END AS section",
        "CASE gid WHEN 3 THEN account_name WHEN 5 THEN dept ELSE date_format(m, 'yyyy-MM') END AS key",
        "total_debit", "total_credit",
        "CAST(CASE WHEN gid = 3 THEN total_credit - total_debit END AS DECIMAL(26,2)) AS net")


def income_summary(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Revenue, expenses and net income per calendar quarter, classed by account number.

    The ledger is first reduced to one row per (account, year, quarter); only
    that aggregate meets the chart of accounts, so the join never shuffles
    ledger lines and its size is bounded by accounts x quarters.
    """
    per_account = (ledger.filter("txn_date IS NOT NULL")
                   .groupBy("account_number", F.expr("year(txn_date) AS year"),
                            F.expr("quarter(txn_date) AS quarter"))
                   .agg(F.expr("sum(coalesce(credit, 0) - coalesce(debit, 0)) AS cr_less_dr")))
    classes = chart.select("account_number", "account_class")
    classed = per_account.join(classes, "account_number", "inner") \
        .filter("account_class IN ('revenue', 'expense')")
    sums = classed.groupBy("year", "quarter").agg(
        F.expr("CAST(coalesce(sum(CASE WHEN account_class = 'revenue' THEN cr_less_dr END), 0) "
               "AS DECIMAL(26,2)) AS revenue"),
        F.expr("CAST(coalesce(sum(CASE WHEN account_class = 'expense' THEN -cr_less_dr END), 0) "
               "AS DECIMAL(26,2)) AS expenses"))
    return sums.selectExpr("year", "quarter", "revenue", "expenses", "revenue - expenses AS net_income")


def account_running_balance(ledger: DataFrame) -> DataFrame:
    """Each account's balance (debit minus credit) at the end of every day it has postings.

    Lines are first summed per (account, day); the running window then runs
    over days, so a busy account costs one row per day, not one per line.
    """
    days = (ledger.filter("txn_date IS NOT NULL").groupBy("account_number", "txn_date")
            .agg(F.expr(f"{sum_money('coalesce(debit, 0)')} AS day_debit"),
                 F.expr(f"{sum_money('coalesce(credit, 0)')} AS day_credit")))
    return days.selectExpr(
        "*", "CAST(sum(day_debit - day_credit) OVER (PARTITION BY account_number ORDER BY txn_date "
             "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(26,2)) AS balance")


def ledger_vs_budget_by_quarter(ledger: DataFrame, budget: DataFrame) -> DataFrame:
    """Ledger spend against the budget's stored actual per (year, quarter, dept).

    Both sides are aggregated before they meet; the full outer join keeps keys
    present on either side.
    """
    spend = (ledger.filter("txn_date IS NOT NULL")
             .groupBy(F.expr("year(txn_date) AS year"), F.expr("quarter(txn_date) AS quarter"), "dept")
             .agg(F.expr("CAST(sum(coalesce(debit, 0) - coalesce(credit, 0)) AS DECIMAL(26,2)) AS ledger_spend")))
    plan = (budget.groupBy(F.expr("fiscal_year AS year"), "quarter", "dept")
            .agg(F.expr(f"{sum_money('budget_usd')} AS budget_usd"),
                 F.expr(f"{sum_money('actual_usd')} AS actual_usd")))
    joined = spend.join(plan, ["year", "quarter", "dept"], "full_outer")
    return joined.selectExpr("year", "quarter", "dept", "ledger_spend", "budget_usd", "actual_usd",
                             "ledger_spend - actual_usd AS gap")


def ledger_json(ledger: DataFrame) -> DataFrame:
    """One JSON object per line, every column present (NULL as null), times in UTC."""
    return export_json(ledger)


def trial_balance(ledger: DataFrame) -> DataFrame:
    """Per account number and month with postings: opening balance, debits, credits, closing balance.

    Balances are debit minus credit (NULL as 0) over all earlier lines.
    Lines are summed per (account, month) first, so the running window covers
    one row per account and month - bounded by the calendar, however busy the
    account.
    """
    months = (ledger.filter("txn_date IS NOT NULL")
              .groupBy("account_number", F.expr("trunc(txn_date, 'MM') AS m"))
              .agg(F.expr(f"{sum_money('coalesce(debit, 0)')} AS period_debit"),
                   F.expr(f"{sum_money('coalesce(credit, 0)')} AS period_credit")))
    closing = ("CAST(sum(period_debit - period_credit) OVER (PARTITION BY account_number ORDER BY m "
               "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(26,2))")
    with_closing = months.selectExpr("account_number", "m", "period_debit", "period_credit",
                                     f"{closing} AS closing_balance")
    return with_closing.selectExpr(
        "account_number", "date_format(m, 'yyyy-MM') AS month",
        "closing_balance - (period_debit - period_credit) AS opening_balance",
        "period_debit", "period_credit", "closing_balance")


# DuckDB statements stating what the reports above return.

GL_BY_ACCOUNT_SQL = """
SELECT account_name, CAST(sum(debit) AS DECIMAL(25,2)) AS total_debit, CAST(sum(credit) AS DECIMAL(25,2)) AS total_credit,
       CAST(sum(credit) AS DECIMAL(25,2)) - CAST(sum(debit) AS DECIMAL(25,2)) AS net
FROM general_ledger GROUP BY account_name ORDER BY net DESC
"""

GL_BY_DEPT_SQL = """
SELECT dept, CAST(sum(debit) AS DECIMAL(25,2)) AS total_debit, CAST(sum(credit) AS DECIMAL(25,2)) AS total_credit
FROM general_ledger GROUP BY dept ORDER BY total_debit DESC
"""

GL_MONTHLY_TREND_SQL = """
SELECT strftime(txn_date, '%Y-%m') AS month, CAST(sum(debit) AS DECIMAL(25,2)) AS total_debit,
       CAST(sum(credit) AS DECIMAL(25,2)) AS total_credit
FROM general_ledger GROUP BY month ORDER BY month NULLS LAST
"""

GL_BY_COST_CENTER_SQL = """
SELECT dept, cost_center, CAST(sum(debit) AS DECIMAL(25,2)) AS total_debit, CAST(sum(credit) AS DECIMAL(25,2)) AS total_credit,
       CAST(sum(credit) AS DECIMAL(25,2)) - CAST(sum(debit) AS DECIMAL(25,2)) AS net
FROM general_ledger GROUP BY dept, cost_center
"""

GL_SUMMARY_REPORT_SQL = """
SELECT 'by_account' AS section, account_name AS key, CAST(sum(debit) AS DECIMAL(25,2)) AS total_debit,
       CAST(sum(credit) AS DECIMAL(25,2)) AS total_credit,
       CAST(sum(credit) AS DECIMAL(25,2)) - CAST(sum(debit) AS DECIMAL(25,2)) AS net
FROM general_ledger GROUP BY account_name
UNION ALL
SELECT 'by_dept', dept, CAST(sum(debit) AS DECIMAL(25,2)), CAST(sum(credit) AS DECIMAL(25,2)), NULL
FROM general_ledger GROUP BY dept
UNION ALL
SELECT 'monthly_trend', strftime(txn_date, '%Y-%m'), CAST(sum(debit) AS DECIMAL(25,2)), CAST(sum(credit) AS DECIMAL(25,2)), NULL
FROM general_ledger GROUP BY strftime(txn_date, '%Y-%m')
"""

INCOME_SUMMARY_SQL = """
WITH l AS (
  SELECT CAST(year(g.txn_date) AS INTEGER) AS year, CAST(quarter(g.txn_date) AS INTEGER) AS quarter, c.account_class,
         coalesce(g.credit, 0) - coalesce(g.debit, 0) AS cr_less_dr
  FROM general_ledger g JOIN chart_of_accounts c ON g.account_number = c.account_number
  WHERE g.txn_date IS NOT NULL AND c.account_class IN ('revenue', 'expense'))
SELECT year, quarter,
       CAST(coalesce(sum(cr_less_dr) FILTER (WHERE account_class = 'revenue'), 0) AS DECIMAL(26,2)) AS revenue,
       CAST(coalesce(sum(-cr_less_dr) FILTER (WHERE account_class = 'expense'), 0) AS DECIMAL(26,2)) AS expenses,
       CAST(coalesce(sum(cr_less_dr) FILTER (WHERE account_class = 'revenue'), 0)
            - coalesce(sum(-cr_less_dr) FILTER (WHERE account_class = 'expense'), 0) AS DECIMAL(27,2)) AS net_income
FROM l GROUP BY year, quarter
"""

ACCOUNT_RUNNING_BALANCE_SQL = """
WITH d AS (
  SELECT account_number, txn_date, CAST(sum(coalesce(debit, 0)) AS DECIMAL(25,2)) AS day_debit,
         CAST(sum(coalesce(credit, 0)) AS DECIMAL(25,2)) AS day_credit
  FROM general_ledger WHERE txn_date IS NOT NULL GROUP BY account_number, txn_date)
SELECT account_number, txn_date, day_debit, day_credit,
       CAST(sum(day_debit - day_credit) OVER (PARTITION BY account_number ORDER BY txn_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(26,2)) AS balance
FROM d
"""

LEDGER_VS_BUDGET_BY_QUARTER_SQL = """
WITH s AS (
  SELECT CAST(year(txn_date) AS INTEGER) AS year, CAST(quarter(txn_date) AS INTEGER) AS quarter, dept,
         CAST(sum(coalesce(debit, 0) - coalesce(credit, 0)) AS DECIMAL(26,2)) AS ledger_spend
  FROM general_ledger WHERE txn_date IS NOT NULL GROUP BY ALL),
b AS (
  SELECT fiscal_year AS year, quarter, dept, CAST(sum(budget_usd) AS DECIMAL(25,2)) AS budget_usd,
         CAST(sum(actual_usd) AS DECIMAL(25,2)) AS actual_usd
  FROM budget_forecast GROUP BY ALL)
SELECT coalesce(s.year, b.year) AS year, coalesce(s.quarter, b.quarter) AS quarter, coalesce(s.dept, b.dept) AS dept,
       s.ledger_spend, b.budget_usd, b.actual_usd, s.ledger_spend - b.actual_usd AS gap
FROM s FULL OUTER JOIN b ON s.year = b.year AND s.quarter = b.quarter AND s.dept = b.dept
"""

GL_TRIAL_BALANCE_SQL = """
WITH m AS (
  SELECT account_number, date_trunc('month', txn_date) AS m,
         CAST(sum(coalesce(debit, 0)) AS DECIMAL(25,2)) AS period_debit,
         CAST(sum(coalesce(credit, 0)) AS DECIMAL(25,2)) AS period_credit
  FROM general_ledger WHERE txn_date IS NOT NULL GROUP BY ALL),
c AS (
  SELECT *, CAST(sum(period_debit - period_credit) OVER (PARTITION BY account_number ORDER BY m
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(26,2)) AS closing_balance
  FROM m)
SELECT account_number, strftime(m, '%Y-%m') AS month, closing_balance - (period_debit - period_credit) AS opening_balance,
       period_debit, period_credit, closing_balance
FROM c
"""


def gl_by_name_in_force(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Totals per account and the name it bore on each line's transaction date.

    Lines are first summed per account and day, so a busy account meets its few
    name periods with one row a day. Of two entries with one start date the
    later ``period_id`` counts. Days before an account's first period, undated
    lines and unknown accounts have a NULL name.
    """
    starts = history.groupBy("account_number", "valid_from").agg(F.expr("max_by(account_name, period_id) AS name"))
    until = Window.partitionBy("account_number").orderBy("valid_from")
    periods = starts.withColumn("valid_to", F.lead("valid_from").over(until)).withColumnRenamed("account_number", "account")
    days = ledger.groupBy("account_number", "txn_date").agg(
        F.expr("coalesce(sum(debit), 0) AS d"), F.expr("coalesce(sum(credit), 0) AS c"), F.expr("count(1) AS n"))
    named = days.join(periods, (F.col("account_number") == F.col("account")) & (F.col("txn_date") >= F.col("valid_from"))
                      & (F.col("valid_to").isNull() | (F.col("txn_date") < F.col("valid_to"))), "left")
    return named.groupBy("account_number", F.col("name").alias("account_name")).agg(
        F.expr("CAST(sum(d) AS DECIMAL(25,2)) AS total_debit"), F.expr("CAST(sum(c) AS DECIMAL(25,2)) AS total_credit"),
        F.expr("CAST(sum(c) - sum(d) AS DECIMAL(26,2)) AS net"), F.expr("sum(n) AS line_count"))


GL_BY_NAME_IN_FORCE_SQL = """
WITH named AS (
  SELECT g.account_number, g.debit, g.credit,
         (SELECT h.account_name FROM account_history h WHERE h.account_number = g.account_number AND h.valid_from <= g.txn_date
          ORDER BY h.valid_from DESC, h.period_id DESC LIMIT 1) AS account_name
  FROM general_ledger g)
SELECT account_number, account_name, CAST(coalesce(sum(debit), 0) AS DECIMAL(25,2)) AS total_debit,
       CAST(coalesce(sum(credit), 0) AS DECIMAL(25,2)) AS total_credit,
       CAST(coalesce(sum(credit), 0) - coalesce(sum(debit), 0) AS DECIMAL(26,2)) AS net, count(*) AS line_count
FROM named GROUP BY 1, 2
"""


def gl_changes_after_close(ledger: DataFrame, close_days: int = 10) -> DataFrame:
    """Each month's totals as reported at its close, and what was posted later.

    A month closes at midnight UTC on the ``close_days``-th day of the next
    month; lines loaded from then on are late. One scan, one aggregate.
    """
    close = f"date_add(add_months(trunc(txn_date, 'MM'), 1), {int(close_days) - 1})"
    lines = ledger.filter("txn_date IS NOT NULL").selectExpr(
        "date_format(txn_date, 'yyyy-MM') AS month", "debit", "credit",
        f"unix_micros(created_at) >= unix_date({close}) * 86400000000L AS late")
    part = lambda column, late: F.expr(
        f"CAST(coalesce(sum({column}) FILTER (WHERE {'' if late else 'NOT '}late), 0) AS DECIMAL(25,2))"
    ).alias(f"{'late' if late else 'closed'}_{column}")
    return lines.groupBy("month").agg(part("debit", False), part("credit", False), F.expr("count_if(late) AS late_lines"),
                                      part("debit", True), part("credit", True))


GL_CHANGES_AFTER_CLOSE_SQL = """
WITH l AS (
  SELECT strftime(txn_date, '%Y-%m') AS month, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit,
         timezone('UTC', created_at) >= date_trunc('month', txn_date) + INTERVAL 1 MONTH + INTERVAL 9 DAY AS late
  FROM general_ledger WHERE txn_date IS NOT NULL)
SELECT month, CAST(sum(CASE WHEN late THEN 0 ELSE debit END) AS DECIMAL(25,2)) AS closed_debit,
       CAST(sum(CASE WHEN late THEN 0 ELSE credit END) AS DECIMAL(25,2)) AS closed_credit,
       count(*) FILTER (WHERE late) AS late_lines,
       CAST(sum(CASE WHEN late THEN debit ELSE 0 END) AS DECIMAL(25,2)) AS late_debit,
       CAST(sum(CASE WHEN late THEN credit ELSE 0 END) AS DECIMAL(25,2)) AS late_credit
FROM l GROUP BY month
"""


JOURNAL_ORDER = ["txn_date", "created_at", "gl_id", "account_number", "account_name", "dept", "cost_center", "description",
                 "currency", "debit", "credit"]


def journal_book(ledger: DataFrame) -> DataFrame:
    """Every accepted line in date order, numbered without gaps per year, with the year's totals carried forward.

    Lines that break a rule of the ledger table are left out; repeated lines
    count each time. Lines equal in every column are numbered in any order.
    """
    lines = check_constraints(ledger, "general_ledger").filter("size(violations) = 0").selectExpr("year(txn_date) AS year", *JOURNAL_ORDER)
    totals = running_totals(lines, ["year"], JOURNAL_ORDER, {"entry_no": "1L", "debit_to_date": "debit", "credit_to_date": "credit"})
    return totals.selectExpr("year", "entry_no", *JOURNAL_ORDER, "CAST(debit_to_date AS DECIMAL(25,2)) AS debit_to_date",
                             "CAST(credit_to_date AS DECIMAL(25,2)) AS credit_to_date")


_IN_JOURNAL_ORDER = ", ".join(f"{column} NULLS FIRST" for column in JOURNAL_ORDER)

JOURNAL_BOOK_SQL = f"""
SELECT year(txn_date)::INT AS year, row_number() OVER w AS entry_no, {', '.join(JOURNAL_ORDER)},
       (sum(debit) OVER w)::DECIMAL(25,2) AS debit_to_date, (sum(credit) OVER w)::DECIMAL(25,2) AS credit_to_date
FROM general_ledger
WHERE NOT ({' OR '.join(condition.replace('char_length', 'length') for _, condition in rule_sql('general_ledger'))})
WINDOW w AS (PARTITION BY year(txn_date) ORDER BY {_IN_JOURNAL_ORDER} ROWS UNBOUNDED PRECEDING)
"""


BALANCE_FIGURES = ("assets", "liabilities", "equity", "earnings", "unclassified")


def balance_sheet(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assets, liabilities, equity and accumulated earnings at every month end, and by how much the books don't balance.

    Lines are summed per month and account number before they meet the chart of
    accounts, then carried forward over the months. Lines whose account has no
    class, an unknown one or no entry count as unclassified; undated lines are
    left out.
    """
    monthly = ledger.filter("txn_date IS NOT NULL").groupBy(F.expr("trunc(txn_date, 'MM') AS first_day"), "account_number").agg(
        F.expr("sum(coalesce(debit, 0) - coalesce(credit, 0)) AS net"))
    figure = F.expr("""CASE account_class WHEN 'asset' THEN 'assets' WHEN 'liability' THEN 'liabilities' WHEN 'equity' THEN 'equity'
                       WHEN 'revenue' THEN 'earnings' WHEN 'expense' THEN 'earnings' ELSE 'unclassified' END""")
    classed = monthly.join(accounts.select("account_number", "account_class"), "account_number", "left").withColumn("figure", figure)
    sign = {"assets": "", "unclassified": ""}
    moved = classed.groupBy("first_day").agg(*(
        F.expr(f"coalesce({sign.get(name, '-')}sum(net) FILTER (WHERE figure = '{name}'), 0) AS {name}") for name in BALANCE_FIGURES))
    to_date = moved.selectExpr("date_format(first_day, 'yyyy-MM') AS month", *(
        f"CAST(sum({name}) OVER (ORDER BY first_day) AS DECIMAL(27,2)) AS {name}" for name in BALANCE_FIGURES))
    return to_date.selectExpr("*", "CAST(assets + unclassified - liabilities - equity - earnings AS DECIMAL(28,2)) AS difference")


BALANCE_SHEET_SQL = """
WITH lines AS (
  SELECT date_trunc('month', txn_date) AS m, coalesce(debit, 0) - coalesce(credit, 0) AS net, account_class AS class
  FROM general_ledger LEFT JOIN chart_of_accounts USING (account_number) WHERE txn_date IS NOT NULL),
months AS (SELECT DISTINCT m FROM lines),
sheet AS (
  SELECT strftime(months.m, '%Y-%m') AS month,
         coalesce(sum(net) FILTER (class = 'asset'), 0) AS assets,
         coalesce(-sum(net) FILTER (class = 'liability'), 0) AS liabilities,
         coalesce(-sum(net) FILTER (class = 'equity'), 0) AS equity,
         coalesce(-sum(net) FILTER (class IN ('revenue', 'expense')), 0) AS earnings,
         coalesce(sum(net) FILTER (coalesce(class, '') NOT IN ('asset', 'liability', 'equity', 'revenue', 'expense')), 0) AS unclassified,
         sum(net) AS difference
  FROM months JOIN lines ON lines.m <= months.m GROUP BY months.m)
SELECT * FROM sheet
"""
