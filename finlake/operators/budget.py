"""Budget reports: KPIs, budget versus actual, department rollups.

Actual spend is the ``actual_usd`` stored in the budget table (it is not
derived from the ledger). ``(fiscal_year, dept, quarter)`` is not a unique key:
revised and repeated rows are summed as they come, and departments are
compared exactly as written ('Ops' and 'ops ' are two departments).

Every report filters on ``fiscal_year`` first so the predicate reaches the
Parquet scan, and aggregates with Spark's two-phase hash aggregate, so a hot
department is combined inside each task before anything is shuffled.
Per-row arithmetic is written as SQL expressions (see
:mod:`finlake.functions.sqltext`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.sqltext import (money_kpi, pct_decimal, pct_double, rounded_pct, sum0_money,
                                       sum_money)

# The four KPI cards, in dashboard order.
KPI_LABELS = ("Total Actual Spend", "Total Budget", "Budget Variance", "Forecast Accuracy")

BVA_COLUMNS = ("dept", "quarter", "fiscal_year", "budget_usd", "actual_usd", "forecast_usd",
               "actual_usd - budget_usd AS variance_usd",
               f"{pct_double('actual_usd', 'budget_usd')} AS variance_pct")


def _year(budget: DataFrame, fiscal_year: int) -> DataFrame:
    return budget.filter(f"fiscal_year = {int(fiscal_year)}")


def variance_columns(budget: DataFrame) -> DataFrame:
    """Stored variance columns: dollars and percent of budget (4 places, 0 on a 0 budget)."""
    return budget.withColumns({
        "variance_usd": F.expr("CAST(actual_usd - budget_usd AS DECIMAL(15,2))"),
        "variance_pct": F.expr(f"CAST(round({pct_decimal('actual_usd', 'budget_usd')}, 4) AS DECIMAL(8,4))"),
    })


def budget_vs_actual(budget: DataFrame, fiscal_year: int) -> DataFrame:
    """One year's budget rows with variance; percentage unrounded; by dept, quarter."""
    return _year(budget, fiscal_year).selectExpr(*BVA_COLUMNS).orderBy("dept", "quarter")


def budget_totals(budget: DataFrame, fiscal_year: int) -> DataFrame:
    """Totals for one year: always exactly one row, zeros for an empty year."""
    totals = _year(budget, fiscal_year).agg(
        F.expr(f"{sum0_money('budget_usd')} AS total_budget"),
        F.expr(f"{sum0_money('actual_usd')} AS total_actual"),
        F.expr(f"{sum0_money('forecast_usd')} AS total_forecast"))
    return totals.selectExpr("*", "total_actual - total_budget AS total_variance")


def _kpi_rows(sums: DataFrame) -> DataFrame:
    """Four KPI rows from per-year sums ``A`` (actual), ``B``, ``F`` and ``P`` (prior actual)."""
    cards = [
        (KPI_LABELS[0], "A", rounded_pct("A", "P", 1, True)),
        (KPI_LABELS[1], "B", "CAST(0 AS DOUBLE)"),
        (KPI_LABELS[2], "A - B", rounded_pct("A", "B", 1, True)),
        (KPI_LABELS[3], "F", rounded_pct("A", "F", 1, True)),
    ]
    structs = ", ".join(
        f"named_struct('rank', {rank}, 'label', '{label}', 'value', CAST({value} AS DECIMAL(25,2)), "
        f"'change_pct', {change})" for rank, (label, value, change) in enumerate(cards))
    rows = sums.selectExpr("fiscal_year", f"inline(array({structs}))")
    return rows.selectExpr("fiscal_year", "rank", "label", "value", f"{money_kpi('value')} AS formatted_value",
                           "change_pct", "CAST(fiscal_year AS STRING) AS period")


def kpi_summary(budget: DataFrame, fiscal_year: int) -> DataFrame:
    """The four headline KPIs of a year, in card order.

    One scan reads the year and the year before and computes all sums as
    conditional aggregates, so the four cards cost one global aggregate.
    'Forecast Accuracy' is the forecast in dollars, with its gap to actual as
    the change, as the dashboard shows it.
    """
    y = int(fiscal_year)

    def this_year(col):
        return sum0_money(f"CASE WHEN fiscal_year = {y} THEN {col} END")

    sums = budget.filter(f"fiscal_year IN ({y}, {y - 1})").agg(
        F.expr(f"{this_year('actual_usd')} AS A"), F.expr(f"{this_year('budget_usd')} AS B"),
        F.expr(f"{this_year('forecast_usd')} AS F"),
        F.expr(f"{sum0_money(f'CASE WHEN fiscal_year = {y - 1} THEN actual_usd END')} AS P"))
    return _kpi_rows(sums.selectExpr(f"{y} AS fiscal_year", "*")).orderBy("rank").drop("rank", "fiscal_year")


def _yearly_actuals(budget: DataFrame) -> DataFrame:
    """Per fiscal year: sums of actual, budget and forecast."""
    return budget.groupBy("fiscal_year").agg(
        F.expr(f"{sum0_money('actual_usd')} AS A"), F.expr(f"{sum0_money('budget_usd')} AS B"),
        F.expr(f"{sum0_money('forecast_usd')} AS F"))


def _with_prior_year(years: DataFrame) -> DataFrame:
    """Attach the actual of exactly ``fiscal_year - 1`` (0 when that year is absent).

    The join runs on the per-year aggregate, never on budget rows, and a
    plain ``lag`` would be wrong across gaps between years.
    """
    prior = years.selectExpr("CAST(fiscal_year AS BIGINT) + 1 AS next_year", "A AS P")
    return years.join(prior, F.col("fiscal_year").cast("bigint") == F.col("next_year"), "left") \
        .selectExpr("fiscal_year", "A", "B", "F", "coalesce(P, CAST(0 AS DECIMAL(25,2))) AS P")


def kpi_cards(budget: DataFrame, fiscal_year: int) -> DataFrame:
    """The KPI rows as the cards show them: value text, signed change text and trend."""
    change = "CAST(change_pct AS DECIMAL(30,1))"
    return kpi_summary(budget, fiscal_year).selectExpr(
        "label", "formatted_value AS value_text",
        f"concat(if({change} > 0, '+', ''), CAST({change} AS STRING), '%') AS change_text",
        f"CASE WHEN {change} > 0 THEN 'up' WHEN {change} < 0 THEN 'down' ELSE 'flat' END AS trend")


def forecast_accuracy_by_dept(budget: DataFrame, fiscal_year: int, quarter: int) -> DataFrame:
    """Per department, how far forecasts lay from actual spend up to the last closed quarter.

    ``error_pct`` sums each quarter's absolute gap, ``bias_pct`` its signed gap
    (positive: forecasts too high), both as a share of absolute actual spend.
    Repeated rows of a quarter are summed first.
    """
    closed = budget.filter(f"quarter BETWEEN 1 AND 4 AND forecast_usd IS NOT NULL AND (fiscal_year < {int(fiscal_year)} "
                           f"OR fiscal_year = {int(fiscal_year)} AND quarter <= {int(quarter)})")
    quarters = closed.groupBy("dept", "fiscal_year", "quarter").agg(
        F.expr("sum(forecast_usd) AS f"), F.expr("sum(actual_usd) AS a"))
    share = "CASE WHEN sum(abs(a)) <> 0 THEN CAST({} AS DOUBLE) / CAST(sum(abs(a)) AS DOUBLE) * 100 ELSE 0.0D END"
    return quarters.groupBy("dept").agg(F.expr("count(1) AS quarters"), F.expr(share.format("sum(abs(f - a))")).alias("error_pct"),
                                        F.expr(share.format("sum(f - a)")).alias("bias_pct"))


FORECAST_ACCURACY_BY_DEPT_SQL = """
WITH q AS (SELECT dept, sum(forecast_usd) f, sum(actual_usd) a FROM budget_forecast
           WHERE quarter BETWEEN 1 AND 4 AND forecast_usd IS NOT NULL AND (fiscal_year, quarter) <= (2026, 2)
           GROUP BY dept, fiscal_year, quarter)
SELECT dept, count(*) AS quarters,
       CASE WHEN sum(abs(a)) = 0 THEN 0 ELSE CAST(sum(abs(f - a)) AS DOUBLE) / CAST(sum(abs(a)) AS DOUBLE) * 100 END AS error_pct,
       CASE WHEN sum(abs(a)) = 0 THEN 0 ELSE CAST(sum(f - a) AS DOUBLE) / CAST(sum(abs(a)) AS DOUBLE) * 100 END AS bias_pct
FROM q GROUP BY dept
"""


def kpi_summary_all_years(budget: DataFrame) -> DataFrame:
    """The four KPI rows for every fiscal year present."""
    return _kpi_rows(_with_prior_year(_yearly_actuals(budget))).drop("rank")


def yoy_change(budget: DataFrame) -> DataFrame:
    """Each year's actual spend against exactly the year before."""
    return _with_prior_year(_yearly_actuals(budget)).selectExpr(
        "fiscal_year", "A AS total_actual", "P AS prev_actual",
        f"{rounded_pct('A', 'P', 1, True)} AS change_pct")


def _dept_totals(budget: DataFrame, fiscal_year: int) -> DataFrame:
    return _year(budget, fiscal_year).groupBy("dept").agg(F.expr(f"{sum_money('actual_usd')} AS total"))


def dept_breakdown(budget: DataFrame, fiscal_year: int) -> DataFrame:
    """Actual spend per department for a year, largest first."""
    return _dept_totals(budget, fiscal_year).orderBy(F.desc("total"), "dept")


def dept_budget_rollup(budget: DataFrame, fiscal_year: int) -> DataFrame:
    """Budget, actual and forecast summed over a year's quarters per department."""
    return (_year(budget, fiscal_year).groupBy("dept")
            .agg(F.expr(f"{sum_money('budget_usd')} AS budget"), F.expr(f"{sum_money('actual_usd')} AS actual"),
                 F.expr(f"{sum_money('forecast_usd')} AS forecast"))
            .orderBy("dept"))


def dept_share(budget: DataFrame, fiscal_year: int) -> DataFrame:
    """Each department's share of the year's actual spend, with its pie label.

    The grand total is a scalar subquery over the per-department totals, so
    nothing is gathered into one partition and no join is needed.
    """
    depts = _dept_totals(budget, fiscal_year)
    grand = depts.agg(F.expr("sum(total) AS grand")).scalar()
    share = depts.withColumn("_grand", grand).selectExpr(
        "dept", "total",
        "CASE WHEN _grand <> 0 THEN CAST(total AS DOUBLE) / CAST(_grand AS DOUBLE) * 100.0 ELSE 0.0 END AS share_pct")
    return share.selectExpr("*", "concat(dept, ' ', CAST(CAST(round(share_pct, 0) AS BIGINT) AS STRING), '%') AS label")


def variance_labels(budget: DataFrame, fiscal_year: int) -> DataFrame:
    """Budget-versus-actual rows labelled as the variance table shows them.

    'Q1'; 'over' when the variance is zero or more, else 'under'; whole dollars
    of the absolute variance rounded half away from zero ('$1,485 under');
    the percentage to one place with '+' when not negative ('+0.0%').
    """
    magnitude = "CAST(CAST(round(CAST(abs(variance_pct) AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS STRING)"
    labelled = budget_vs_actual(budget, fiscal_year).selectExpr(
        "dept", "quarter", "variance_usd", "variance_pct",
        "concat('Q', CAST(quarter AS STRING)) AS quarter_label",
        "CASE WHEN variance_usd >= 0 THEN 'over' ELSE 'under' END AS direction",
        f"CASE WHEN variance_pct < 0 THEN concat('-', {magnitude}, '%') "
        f"ELSE concat('+', {magnitude}, '%') END AS pct_text")
    return labelled.selectExpr(
        "dept", "quarter", "variance_usd", "variance_pct", "quarter_label", "direction",
        "concat('$', format_number(round(abs(variance_usd), 0), 0), ' ', direction) AS variance_text",
        "pct_text")


def over_budget_depts(budget: DataFrame, fiscal_year: int, quarter: int) -> DataFrame:
    """Departments whose summed actual is strictly above their summed budget in a quarter."""
    sums = (budget.filter(f"fiscal_year = {int(fiscal_year)} AND quarter = {int(quarter)}")
            .groupBy("dept").agg(F.expr(f"{sum_money('budget_usd')} AS budget_usd"),
                                 F.expr(f"{sum_money('actual_usd')} AS actual_usd")))
    return sums.filter("actual_usd > budget_usd").selectExpr(
        "dept", "budget_usd", "actual_usd", "actual_usd - budget_usd AS variance_usd",
        f"{pct_double('actual_usd', 'budget_usd')} AS variance_pct")


def spend_rollup_by_year_dept(budget: DataFrame) -> DataFrame:
    """Actual and budget by year and department, with year subtotals and a grand total."""
    rolled = budget.rollup("fiscal_year", "dept").agg(
        F.expr(f"{sum_money('actual_usd')} AS actual_usd"), F.expr(f"{sum_money('budget_usd')} AS budget_usd"),
        F.expr("grouping_id() AS gid"))
    return rolled.selectExpr("CASE gid WHEN 0 THEN 'dept' WHEN 1 THEN 'year' ELSE 'all' END AS level",
                             "fiscal_year", "dept", "actual_usd", "budget_usd")


def dashboard_summary(budget: DataFrame, fiscal_year: int) -> DataFrame:
    """The dashboard's budget summary for a year as one nested row.

    ``kpis`` keeps card order, ``budget_vs_actual`` is sorted by dept then
    quarter and ``dept_breakdown`` by total, largest first. The lists are one
    year of a planning table (departments x quarters), not transaction data;
    the KPI aggregate is the single anchor row and the two lists join it as
    scalar subqueries.
    """
    bva_type = ("array<struct<dept:string,quarter:int,fiscal_year:int,budget_usd:decimal(15,2),"
                "actual_usd:decimal(15,2),forecast_usd:decimal(15,2),variance_usd:decimal(16,2),"
                "variance_pct:double>>")
    bva = _year(budget, fiscal_year).selectExpr(*BVA_COLUMNS).agg(F.expr(
        f"coalesce(sort_array(collect_list(struct(*))), CAST(array() AS {bva_type}))"))
    breakdown = _dept_totals(budget, fiscal_year).agg(F.expr(
        "coalesce(transform(sort_array(collect_list(struct(total, dept)), false), "
        "s -> named_struct('dept', s.dept, 'total', s.total)), "
        "CAST(array() AS array<struct<dept:string,total:decimal(25,2)>>))"))
    kpis = kpi_summary(budget, fiscal_year).agg(F.expr(
        "transform(sort_array(collect_list(struct(CASE label "
        + " ".join(f"WHEN '{label}' THEN {i}" for i, label in enumerate(KPI_LABELS))
        + " END AS rank, label, value, formatted_value, change_pct, period))), "
        "s -> named_struct('label', s.label, 'value', s.value, 'formatted_value', s.formatted_value, "
        "'change_pct', s.change_pct, 'period', s.period)) AS kpis"))
    return kpis.select("kpis", bva.scalar().alias("budget_vs_actual"),
                       breakdown.scalar().alias("dept_breakdown"))


def budget_forecast_drift(budget: DataFrame) -> DataFrame:
    """How far revisions moved the budget of each repeated (fiscal_year, dept, quarter) key.

    Keys whose rows carry two or more distinct ``budget_usd`` values: how many
    distinct values, the lowest and highest, their spread, and the budget of
    the most recently loaded row (latest ``created_at``; ties by the larger
    budget). One grouped aggregate; the distinct count is planned in two
    phases, so a much-revised key does not gather its rows in one task.
    """
    drift = budget.groupBy("fiscal_year", "dept", "quarter").agg(
        F.expr("count(DISTINCT budget_usd) AS budget_versions"),
        F.expr("min(budget_usd) AS min_budget"), F.expr("max(budget_usd) AS max_budget"),
        F.expr("max_by(budget_usd, struct(created_at, budget_usd)) AS latest_budget"))
    return drift.filter("budget_versions >= 2").selectExpr(
        "fiscal_year", "dept", "quarter", "budget_versions", "min_budget", "max_budget",
        "max_budget - min_budget AS spread", "latest_budget")


# DuckDB statements stating what the reports above return for fiscal year
# 2025 (quarter 2 for the over-budget report); the tests compare them.

KPI_SUMMARY_SQL = """
WITH s AS (
  SELECT coalesce(sum(actual_usd) FILTER (WHERE fiscal_year = 2025), 0) AS a,
         coalesce(sum(budget_usd) FILTER (WHERE fiscal_year = 2025), 0) AS b,
         coalesce(sum(forecast_usd) FILTER (WHERE fiscal_year = 2025), 0) AS f,
         coalesce(sum(actual_usd) FILTER (WHERE fiscal_year = 2024), 0) AS p
  FROM budget_forecast),
cards AS (
  SELECT 0 AS r, 'Total Actual Spend' AS label, a AS value,
         CASE WHEN p <> 0 THEN round_even((a - p) * 100 / p, 1) ELSE 0 END AS change_pct FROM s
  UNION ALL SELECT 1, 'Total Budget', b, 0 FROM s
  UNION ALL SELECT 2, 'Budget Variance', a - b,
         CASE WHEN b <> 0 THEN round_even((a - b) * 100 / b, 1) ELSE 0 END FROM s
  UNION ALL SELECT 3, 'Forecast Accuracy', f,
         CASE WHEN f <> 0 THEN round_even((a - f) * 100 / f, 1) ELSE 0 END FROM s)
SELECT label, CAST(value AS DECIMAL(25,2)) AS value,
       '$' || format('{:,}', CAST(round_even(value, 0) AS HUGEINT)) AS formatted_value,
       CAST(change_pct AS DOUBLE) AS change_pct, '2025' AS period
FROM cards ORDER BY r
"""

BUDGET_TOTALS_SQL = """
SELECT CAST(coalesce(sum(budget_usd), 0) AS DECIMAL(25,2)) AS total_budget,
       CAST(coalesce(sum(actual_usd), 0) AS DECIMAL(25,2)) AS total_actual,
       CAST(coalesce(sum(forecast_usd), 0) AS DECIMAL(25,2)) AS total_forecast,
       CAST(coalesce(sum(actual_usd), 0) - coalesce(sum(budget_usd), 0) AS DECIMAL(26,2)) AS total_variance
FROM budget_forecast WHERE fiscal_year = 2025
"""

BUDGET_VS_ACTUAL_SQL = """
SELECT dept, quarter, fiscal_year, budget_usd, actual_usd, forecast_usd,
       actual_usd - budget_usd AS variance_usd,
       CASE WHEN budget_usd <> 0 THEN CAST(actual_usd - budget_usd AS DOUBLE) / CAST(budget_usd AS DOUBLE) * 100
            ELSE 0 END AS variance_pct
FROM budget_forecast WHERE fiscal_year = 2025 ORDER BY dept, quarter
"""

DEPT_BREAKDOWN_SQL = """
SELECT dept, CAST(sum(actual_usd) AS DECIMAL(25,2)) AS total
FROM budget_forecast WHERE fiscal_year = 2025 GROUP BY dept ORDER BY total DESC
"""

DEPT_BUDGET_ROLLUP_SQL = """
SELECT dept, CAST(sum(budget_usd) AS DECIMAL(25,2)) AS budget, CAST(sum(actual_usd) AS DECIMAL(25,2)) AS actual,
       CAST(sum(forecast_usd) AS DECIMAL(25,2)) AS forecast
FROM budget_forecast WHERE fiscal_year = 2025 GROUP BY dept ORDER BY dept
"""

DEPT_SHARE_SQL = """
WITH d AS (SELECT dept, CAST(sum(actual_usd) AS DECIMAL(25,2)) AS total
           FROM budget_forecast WHERE fiscal_year = 2025 GROUP BY dept),
g AS (SELECT sum(total) AS grand FROM d)
SELECT dept, total,
       CASE WHEN grand <> 0 THEN CAST(total AS DOUBLE) / CAST(grand AS DOUBLE) * 100 ELSE 0 END AS share_pct,
       dept || ' ' || CAST(CAST(round(CASE WHEN grand <> 0 THEN CAST(total AS DOUBLE) / CAST(grand AS DOUBLE) * 100
                                           ELSE 0 END, 0) AS BIGINT) AS VARCHAR) || '%' AS label
FROM d, g
"""

YOY_CHANGE_SQL = """
WITH y AS (SELECT fiscal_year, CAST(sum(actual_usd) AS DECIMAL(25,2)) AS total_actual
           FROM budget_forecast GROUP BY fiscal_year)
SELECT y.fiscal_year, y.total_actual, CAST(coalesce(p.total_actual, 0) AS DECIMAL(25,2)) AS prev_actual,
       CAST(CASE WHEN coalesce(p.total_actual, 0) <> 0
            THEN round_even((y.total_actual - p.total_actual) * 100 / p.total_actual, 1) ELSE 0 END AS DOUBLE) AS change_pct
FROM y LEFT JOIN y AS p ON p.fiscal_year = y.fiscal_year - 1
"""

OVER_BUDGET_DEPTS_SQL = """
WITH d AS (SELECT dept, CAST(sum(budget_usd) AS DECIMAL(25,2)) AS budget_usd,
                  CAST(sum(actual_usd) AS DECIMAL(25,2)) AS actual_usd
           FROM budget_forecast WHERE fiscal_year = 2025 AND quarter = 2 GROUP BY dept)
SELECT dept, budget_usd, actual_usd, actual_usd - budget_usd AS variance_usd,
       CASE WHEN budget_usd <> 0 THEN CAST(actual_usd - budget_usd AS DOUBLE) / CAST(budget_usd AS DOUBLE) * 100
            ELSE 0 END AS variance_pct
FROM d WHERE actual_usd > budget_usd
"""

SPEND_ROLLUP_BY_YEAR_DEPT_SQL = """
SELECT CASE grouping(fiscal_year, dept) WHEN 0 THEN 'dept' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       fiscal_year, dept, CAST(sum(actual_usd) AS DECIMAL(25,2)) AS actual_usd,
       CAST(sum(budget_usd) AS DECIMAL(25,2)) AS budget_usd
FROM budget_forecast GROUP BY ROLLUP (fiscal_year, dept)
"""

KPI_SUMMARY_ALL_YEARS_SQL = """
WITH y AS (SELECT fiscal_year, coalesce(sum(actual_usd), 0) AS a, coalesce(sum(budget_usd), 0) AS b,
                  coalesce(sum(forecast_usd), 0) AS f
           FROM budget_forecast GROUP BY fiscal_year),
s AS (SELECT y.*, coalesce(p.a, 0) AS p FROM y LEFT JOIN y AS p ON p.fiscal_year = y.fiscal_year - 1),
cards AS (
  SELECT fiscal_year, 'Total Actual Spend' AS label, a AS value,
         CASE WHEN p <> 0 THEN round_even((a - p) * 100 / p, 1) ELSE 0 END AS change_pct FROM s
  UNION ALL SELECT fiscal_year, 'Total Budget', b, 0 FROM s
  UNION ALL SELECT fiscal_year, 'Budget Variance', a - b,
         CASE WHEN b <> 0 THEN round_even((a - b) * 100 / b, 1) ELSE 0 END FROM s
  UNION ALL SELECT fiscal_year, 'Forecast Accuracy', f,
         CASE WHEN f <> 0 THEN round_even((a - f) * 100 / f, 1) ELSE 0 END FROM s)
SELECT fiscal_year, label, CAST(value AS DECIMAL(25,2)) AS value,
       '$' || format('{:,}', CAST(round_even(value, 0) AS HUGEINT)) AS formatted_value,
       CAST(change_pct AS DOUBLE) AS change_pct, CAST(fiscal_year AS VARCHAR) AS period
FROM cards
"""

BUDGET_FORECAST_DRIFT_SQL = """
SELECT fiscal_year, dept, quarter, count(DISTINCT budget_usd) AS budget_versions, min(budget_usd) AS min_budget,
       max(budget_usd) AS max_budget, max(budget_usd) - min(budget_usd) AS spread,
       arg_max(budget_usd, (created_at, budget_usd)) AS latest_budget
FROM budget_forecast GROUP BY fiscal_year, dept, quarter
HAVING count(DISTINCT budget_usd) >= 2
"""


FORECAST_HISTORY = 8


def dept_spend_forecast(budget: DataFrame, fiscal_year: int, quarter: int) -> DataFrame:
    """Each active department's expected spend in the four quarters after the last closed one.

    The forecast is the median of its quarterly spend over the last two years: a
    past value wrong by a factor of 100 moves it by at most one place. A
    department is active with a row in the last four closed quarters.
    """
    last = 4 * int(fiscal_year) + int(quarter) - 1
    spend = budget.filter("quarter BETWEEN 1 AND 4").selectExpr("dept", "4 * fiscal_year + quarter - 1 AS at", "actual_usd") \
        .filter(f"at BETWEEN {last - FORECAST_HISTORY + 1} AND {last}").groupBy("dept", "at").agg(F.expr("coalesce(sum(actual_usd), 0) AS spend"))
    usual = spend.groupBy("dept").agg(F.expr("median(spend) AS usual"), F.expr("max(at) AS latest")).filter(f"latest > {last - 4}")
    return usual.selectExpr("dept", "usual", f"explode(sequence({last + 1}, {last + 4})) AS at").selectExpr(
        "dept", "CAST(at DIV 4 AS INT) AS fiscal_year", "CAST(at % 4 + 1 AS INT) AS quarter", "CAST(usual AS DECIMAL(17,2)) AS forecast_spend")
