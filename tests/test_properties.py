"""Property checks against plain-Python versions of the same rules."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from finlake.functions.money import format_change, format_money
from finlake.operators import aging as AG
from finlake.operators import budget as B
from tests.rows import TS, table

AS_OF = dt.date(2025, 6, 30)
STATUSES = ["Paid", "paid", "Paid ", "Open", None, "Partial"]


def python_bucket(status, due):
    if status == "Paid":
        return "Paid"
    if due is not None and due >= AS_OF:
        return "Current"
    late = None if due is None else (AS_OF - due).days
    if late is not None and late <= 30:
        return "1-30 days"
    if late is not None and late <= 60:
        return "31-60 days"
    if late is not None and late <= 90:
        return "61-90 days"
    return "90+ days"


invoice = st.tuples(st.sampled_from(STATUSES), st.one_of(st.none(), st.integers(-40, 200)),
                    st.one_of(st.none(), st.integers(-10_000, 10_000)))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(invoice, min_size=1, max_size=40))
def test_aging_matches_python(spark, rows):
    data = [{"ap_id": str(i), "vendor": "v", "invoice_date": AS_OF, "status": s,
             "due_date": None if late is None else AS_OF - dt.timedelta(days=late),
             "amount": None if cents is None else Decimal(cents) / 100, "created_at": TS}
            for i, (s, late, cents) in enumerate(rows)]
    got = {r.bucket: (r.total_amount, r["count"]) for r in AG.ap_aging(table(spark, "accounts_payable", data), AS_OF).collect()}
    want = {}
    for d in data:
        b = python_bucket(d["status"], d["due_date"])
        total, n = want.get(b, (None, 0))
        if d["amount"] is not None:
            total = (total or 0) + d["amount"]
        want[b] = (total, n + 1)
    assert got == want
    assert sum(n for _, n in got.values()) == len(rows)


money = st.integers(-500_000, 500_000).map(lambda c: Decimal(c) / 100)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from([2024, 2025]), money, money, money), min_size=1, max_size=12))
def test_kpis_match_python(spark, rows):
    data = [{"fiscal_year": y, "dept": "d", "quarter": 1, "budget_usd": b, "forecast_usd": f, "actual_usd": a,
             "created_at": TS} for y, b, f, a in rows]
    got = B.kpi_summary(table(spark, "budget_forecast", data), 2025).collect()

    def total(col, year):
        return sum((d[col] for d in data if d["fiscal_year"] == year), Decimal(0))

    def pct(x, y):
        return 0.0 if y == 0 else float(((x - y) * 100 / y).quantize(Decimal("0.1"), ROUND_HALF_EVEN))

    a, b, f, p = total("actual_usd", 2025), total("budget_usd", 2025), total("forecast_usd", 2025), total("actual_usd", 2024)
    assert [r.value for r in got] == [a, b, a - b, f]
    assert [r.change_pct for r in got] == [pct(a, p), 0.0, pct(a, b), pct(a, f)]
    whole = [v.quantize(Decimal(1), ROUND_HALF_EVEN) for v in (a, b, a - b, f)]
    assert [r.formatted_value for r in got] == [f"${int(w):,}".replace("$-", "$-") for w in whole]


def test_money_and_change_text(spark):
    df = spark.createDataFrame([(Decimal("-1234.50"), -0.04), (Decimal("12345.00"), 0.0), (Decimal("2.50"), 20.05)],
                               "v decimal(15,2), p double")
    rows = df.select(format_money("v", "kpi").alias("kpi"), format_money("v", "report").alias("report"),
                     format_money("v", "thousands").alias("k"),
                     format_change("p", plus_on_zero=False).alias("card"),
                     format_change("p", plus_on_zero=True).alias("table")).collect()
    assert [r.kpi for r in rows] == ["$-1,234", "$12,345", "$2"]
    assert [r.report for r in rows] == ["-$1,235", "$12,345", "$3"]
    assert [r.k for r in rows] == ["$-1k", "$12k", "$0k"]
    assert [(r.card.text, r.card.trend) for r in rows] == [("-0.0%", "down"), ("0.0%", "flat"), ("+20.1%", "up")]
    assert [r.table.text for r in rows] == ["-0.0%", "+0.0%", "+20.1%"]
