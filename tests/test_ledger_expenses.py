import datetime as dt

from finlake.operators import expenses as EX
from finlake.operators import ledger as GL
from tests.rows import TS, D, table


def ledger(spark):
    rows = [(dt.date(2024, 12, 30), "Revenue", 4000, "Ops", 0, 100, "USD"),
            (dt.date(2025, 1, 2), "Revenue", 4000, "Lab", 10, 50, "EUR"),
            (dt.date(2025, 3, 31), "Rent", 6000, "Ops", 70, 0, "USD"),
            (None, "Rent", 6000, "Ops", None, 5, "USD")]
    return table(spark, "general_ledger", [
        {"gl_id": f"G{i}", "txn_date": d, "account_name": n, "account_number": a, "dept": dept,
         "debit": None if dr is None else D(dr), "credit": D(cr), "cost_center": "CC1",
         "currency": cur, "created_at": TS} for i, (d, n, a, dept, dr, cr, cur) in enumerate(rows)])


def test_account_dept_month(spark):
    gl = ledger(spark)
    assert [(r.account_name, r.net) for r in GL.gl_by_account(gl).collect()] == [("Revenue", D(140)), ("Rent", D(-65))]
    assert [(r.dept, r.total_debit, r.total_credit) for r in GL.gl_by_dept(gl).collect()] == \
        [("Ops", D(70), D(105)), ("Lab", D(10), D(50))]
    assert [r.month for r in GL.gl_monthly_trend(gl).collect()] == ["2024-12", "2025-01", "2025-03", None]


def test_summary_sections_agree(spark):
    rows = GL.gl_summary(ledger(spark)).collect()
    for section in ("by_account", "by_dept", "monthly_trend"):
        part = [r for r in rows if r.section == section]
        assert sum(r.total_debit or 0 for r in part) == D(80)
        assert sum(r.total_credit for r in part) == D(155)
        assert all((r.net is None) == (section != "by_account") for r in part)


def test_running_balance_matches_brute_force(spark):
    gl = ledger(spark)
    got = {(r.account_number, r.txn_date): r.balance for r in GL.account_running_balance(gl).collect()}
    lines = [r for r in gl.collect() if r.txn_date is not None]
    for (acct, day), balance in got.items():
        expected = sum((r.debit or 0) - (r.credit or 0) for r in lines
                       if r.account_number == acct and r.txn_date <= day)
        assert balance == expected
    assert len(got) == 3


def test_income_summary_classes(spark):
    chart = spark.createDataFrame([(4000, "Revenue", "revenue", True), (6000, "Rent", "expense", True)],
                                  "account_number int, account_name string, account_class string, is_active boolean")
    got = {(r.year, r.quarter): r for r in GL.income_summary(ledger(spark), chart).collect()}
    assert got[(2025, 1)].revenue == D(40) and got[(2025, 1)].expenses == D(70)
    assert got[(2025, 1)].net_income == D(-30) and got[(2024, 4)].expenses == D(0)


def test_ledger_json_keeps_nulls(spark):
    import json
    rows = [json.loads(r.json) for r in GL.ledger_json(ledger(spark)).collect()]
    assert list(rows[0]) == ledger(spark).columns
    assert rows[3]["txn_date"] is None and rows[3]["debit"] is None
    assert rows[0]["created_at"].endswith("Z")


def claims(spark):
    data = [("Travel", "Paid", 10.00), ("Travel", "Paid", 10.01), ("Travel", "Rejected", 5.00),
            ("Office", "Submitted", 30.00), ("Office", "", None)]
    return table(spark, "expense_claims", [
        {"claim_id": f"C{i}", "employee_id": "E1", "submit_date": dt.date(2025, 1, 1), "category": c,
         "status": s, "amount": None if a is None else D(a), "currency": "USD", "created_at": TS}
        for i, (c, s, a) in enumerate(data)])


def test_expense_reports(spark):
    cl = claims(spark)
    assert [(r.category, r.total, r.claim_count) for r in EX.expenses_by_category(cl).collect()] == \
        [("Office", D(30), 2), ("Travel", D("25.01"), 3)]
    summary = EX.expense_summary(cl).collect()
    assert sum(r.claim_count for r in summary if r.section == "by_status") == 5
    assert ("by_status", "") in {(r.section, r.key) for r in summary}
    from finlake.operators.digests import expense_digest
    travel_paid = [r for r in expense_digest(cl).collect() if (r.category, r.status) == ("Travel", "Paid")]
    assert abs(travel_paid[0].avg_amount - 10.005) < 1e-12


def test_claims_above_average_is_exact(spark):
    got = EX.claims_above_category_average(claims(spark)).collect()
    assert sorted((r.claim_id, r.category) for r in got) == [("C0", "Travel"), ("C1", "Travel")]
    totals = EX.employee_claim_totals(claims(spark)).collect()[0]
    assert (totals.paid_amount, totals.rejected_amount, totals.claim_count) == (D("20.01"), D(5), 5)


def test_trial_balance_reconciles_with_running_balance(spark):
    gl = ledger(spark)
    months = GL.trial_balance(gl).collect()
    days = GL.account_running_balance(gl).collect()
    for m in months:
        last = max((d for d in days if d.account_number == m.account_number
                    and d.txn_date.strftime("%Y-%m") <= m.month), key=lambda d: d.txn_date)
        assert m.closing_balance == last.balance
        assert m.opening_balance + m.period_debit - m.period_credit == m.closing_balance
