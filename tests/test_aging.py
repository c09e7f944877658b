import datetime as dt
from decimal import Decimal

from finlake.operators import aging as AG
from tests.rows import TS, table

AS_OF = dt.date(2025, 6, 30)

# (days late, status, amount, expected bucket)
EDGES = [(-1, "Open", 1, "Current"), (0, "Open", 2, "Current"), (1, "Open", 4, "1-30 days"),
         (30, "Partial", 8, "1-30 days"), (31, "Open", 16, "31-60 days"), (60, "Open", 32, "31-60 days"),
         (61, "Open", 64, "61-90 days"), (90, "Open", 128, "61-90 days"), (91, "Open", 256, "90+ days"),
         (200, "paid", 512, "90+ days"), (200, "Paid", 1024, "Paid")]


def invoices(spark, name="accounts_payable", party="vendor"):
    rows = [{f"{party}": f"V{i % 3}", "ap_id" if party == "vendor" else "ar_id": f"I{i}",
             "invoice_date": AS_OF, "due_date": AS_OF - dt.timedelta(days=late), "amount": Decimal(amount),
             "status": status, "currency": "USD", "created_at": TS}
            for i, (late, status, amount, _) in enumerate(EDGES)]
    rows.append({party: "V9", "invoice_date": AS_OF, "amount": Decimal(2048), "status": None,
                 "created_at": TS})
    return table(spark, name, rows)


def test_bucket_edges(spark):
    rows = AG.ap_aging_detail(invoices(spark), AS_OF).collect()
    got = {int(r.amount): r.bucket for r in rows}
    for _, _, amount, bucket in EDGES:
        assert got[amount] == bucket
    assert got[2048] == "90+ days"


def test_report_order_totals_and_law(spark):
    rows = AG.ap_aging(invoices(spark), AS_OF).collect()
    assert [r.bucket for r in rows] == ["Current", "1-30 days", "31-60 days", "61-90 days", "90+ days", "Paid"]
    assert [int(r.total_amount) for r in rows] == [3, 12, 48, 192, 256 + 512 + 2048, 1024]
    assert sum(r["count"] for r in rows) == len(EDGES) + 1


def test_receivables_use_collected(spark):
    rows = AG.ar_aging(invoices(spark, "accounts_receivable", "customer"), AS_OF).collect()
    assert rows[-1].bucket == "Collected"


def test_empty_input_gives_no_rows(spark):
    assert AG.ap_aging(invoices(spark).limit(0), AS_OF).collect() == []


def test_matrix_sums_to_report(spark):
    inv = invoices(spark)
    report = {r.bucket: r.total_amount for r in AG.ap_aging(inv, AS_OF).collect()}
    matrix = AG.aging_matrix(inv, "vendor", AS_OF).collect()
    for label, col in zip(AG.OPEN_BUCKETS + ("Paid",), AG.BUCKET_COLUMNS + ("paid",)):
        assert sum(r[col] for r in matrix) == report.get(label, Decimal(0))
    assert sum(r.open_total for r in matrix) == sum(v for k, v in report.items() if k != "Paid")


def test_month_ends_equal_reports_as_of_each_end(spark):
    inv = invoices(spark)
    got = AG.aging_month_ends(inv, dt.date(2025, 5, 31), dt.date(2025, 7, 31)).collect()
    ends = sorted({r.as_of for r in got})
    assert ends == [dt.date(2025, 5, 31), dt.date(2025, 6, 30), dt.date(2025, 7, 31)]
    for end in ends:
        expected = {(r.bucket, r.total_amount, r["count"]) for r in AG.ap_aging(inv, end).collect()}
        assert {(r.bucket, r.total_amount, r["count"]) for r in got if r.as_of == end} == expected


def test_overdue_vendors_counts_null_status_and_skips_null_due(spark):
    rows = AG.overdue_vendors(invoices(spark), AS_OF, k=10).collect()
    assert all(r.vendor != "V9" for r in rows)
    assert sum(r.overdue_count for r in rows) == 8


def test_month_ends_list():
    assert AG.month_ends(dt.date(2024, 1, 31), dt.date(2024, 3, 30)) == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]


def test_distinct_counterparties_exact_for_small_counts(spark):
    rows = [{"vendor": f"v{i % 57}", "ap_id": str(i), "invoice_date": dt.date(2025, 1, 5), "created_at": TS}
            for i in range(300)]
    rows += [{"vendor": f"w{i}", "ap_id": str(i), "invoice_date": dt.date(2025, 2, 5), "created_at": TS}
             for i in range(5000)]
    pay = table(spark, "accounts_payable", rows)
    rec = table(spark, "accounts_receivable", [{"customer": "c", "ar_id": "1",
                                                "invoice_date": dt.date(2025, 3, 1), "created_at": TS}])
    got = {r.month: r for r in AG.distinct_counterparties_approx(pay, rec).collect()}
    assert got["2025-01"].vendors_est == 57.0 and got["2025-01"].customers_est == 0.0
    assert abs(got["2025-02"].vendors_est - 5000) / 5000 < 0.05
    assert got["2025-03"].customers_est == 1.0 and got["2025-03"].vendors_est == 0.0


def test_vendors_billed_not_next_month(spark):
    rows = [{"vendor": v, "ap_id": "x", "invoice_date": d, "created_at": TS} for v, d in [
        ("a", dt.date(2025, 1, 3)), ("a", dt.date(2025, 2, 3)), ("b", dt.date(2025, 1, 9)),
        ("b", dt.date(2025, 1, 9)), ("a", dt.date(2025, 4, 1))]]
    got = sorted(tuple(r) for r in AG.vendors_billed_not_next_month(table(spark, "accounts_payable", rows)).collect())
    assert got == [("2025-01", "b"), ("2025-02", "a"), ("2025-04", "a")]
