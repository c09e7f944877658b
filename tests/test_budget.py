from decimal import Decimal

from finlake.operators import budget as B
from tests.rows import budget_rows, table


def test_kpi_summary_for_a_year(spark):
    rows = B.kpi_summary(table(spark, "budget_forecast", budget_rows()), 2025).collect()
    assert [r.label for r in rows] == list(B.KPI_LABELS)
    assert [r.value for r in rows] == [Decimal("3265.50"), Decimal("4500.00"), Decimal("-1234.50"),
                                       Decimal("2500.00")]
    assert [r.formatted_value for r in rows] == ["$3,266", "$4,500", "$-1,234", "$2,500"]
    assert [r.change_pct for r in rows] == [308.2, 0.0, -27.4, 30.6]
    assert {r.period for r in rows} == {"2025"}


def test_kpi_summary_edge_years(spark):
    budget = table(spark, "budget_forecast", budget_rows())
    first = B.kpi_summary(budget, 2024).collect()
    assert first[0].change_pct == 0.0
    after = B.kpi_summary(budget, 2026).collect()
    assert [r.formatted_value for r in after] == ["$0"] * 4
    assert after[0].change_pct == -100.0
    empty = B.kpi_summary(budget, 2030).collect()
    assert [(r.value, r.change_pct) for r in empty] == [(Decimal("0.00"), 0.0)] * 4


def test_kpi_all_years_matches_single_year(spark):
    budget = table(spark, "budget_forecast", budget_rows())
    every = {(r.fiscal_year, r.label): r for r in B.kpi_summary_all_years(budget).collect()}
    for year in (2024, 2025):
        for r in B.kpi_summary(budget, year).collect():
            other = every[(year, r.label)]
            assert (other.value, other.formatted_value, other.change_pct, other.period) == \
                (r.value, r.formatted_value, r.change_pct, r.period)


def test_budget_totals_always_one_row(spark):
    budget = table(spark, "budget_forecast", budget_rows())
    (row,) = B.budget_totals(budget, 2030).collect()
    assert tuple(row) == (Decimal("0.00"),) * 4
    (row,) = B.budget_totals(budget, 2025).collect()
    assert row.total_variance == Decimal("-1234.50")


def test_budget_vs_actual_zero_budget_and_order(spark):
    rows = B.budget_vs_actual(table(spark, "budget_forecast", budget_rows()), 2025).collect()
    assert [(r.dept, r.quarter) for r in rows] == [("Lab", 1), ("Lab", 2), ("Ops", 1), ("Ops", 2)]
    assert rows[0].variance_pct == -49.5 and rows[3].variance_pct == 0.0
    assert rows[2].variance_usd == Decimal("200.50")


def test_dept_share_and_labels(spark):
    rows = {r.dept: r for r in B.dept_share(table(spark, "budget_forecast", budget_rows()), 2025).collect()}
    assert rows["Lab"].label == "Lab 62%" and rows["Ops"].label == "Ops 38%"
    assert abs(rows["Lab"].share_pct + rows["Ops"].share_pct - 100.0) < 1e-9


def test_variance_labels(spark):
    rows = B.variance_labels(table(spark, "budget_forecast", budget_rows()), 2025).collect()
    got = [(r.quarter_label, r.direction, r.variance_text, r.pct_text) for r in rows]
    assert got == [("Q1", "under", "$1,485 under", "-49.5%"), ("Q2", "over", "$0 over", "+0.0%"),
                   ("Q1", "over", "$201 over", "+20.1%"), ("Q2", "over", "$50 over", "+0.0%")]


def test_yoy_uses_exactly_the_prior_year(spark):
    rows = table(spark, "budget_forecast", budget_rows()).collect()
    gap_year = [r.asDict() | {"fiscal_year": 2027} for r in rows if r.fiscal_year == 2025]
    budget = table(spark, "budget_forecast", [r.asDict() for r in rows] + gap_year)
    got = {r.fiscal_year: r for r in B.yoy_change(budget).collect()}
    assert got[2027].prev_actual == Decimal("0.00") and got[2027].change_pct == 0.0
    assert got[2025].change_pct == 308.2


def test_dashboard_summary_empty_year(spark):
    (row,) = B.dashboard_summary(table(spark, "budget_forecast", budget_rows()), 2030).collect()
    assert len(row.kpis) == 4 and row.budget_vs_actual == [] and row.dept_breakdown == []


def test_dashboard_summary_lists(spark):
    (row,) = B.dashboard_summary(table(spark, "budget_forecast", budget_rows()), 2025).collect()
    assert [k.label for k in row.kpis] == list(B.KPI_LABELS)
    assert [(r.dept, r.quarter) for r in row.budget_vs_actual] == [("Lab", 1), ("Lab", 2), ("Ops", 1), ("Ops", 2)]
    assert [(r.dept, r.total) for r in row.dept_breakdown] == [("Lab", Decimal("2015.00")), ("Ops", Decimal("1250.50"))]


def test_over_budget_and_rollup(spark):
    budget = table(spark, "budget_forecast", budget_rows())
    over = B.over_budget_depts(budget, 2025, 1).collect()
    assert [(r.dept, r.variance_usd) for r in over] == [("Ops", Decimal("200.50"))]
    rolled = B.spend_rollup_by_year_dept(budget).collect()
    (grand,) = [r for r in rolled if r.level == "all"]
    assert grand.actual_usd == Decimal("4065.50") and grand.fiscal_year is None
