"""Stops, replacements and extreme values: nothing is lost, counted twice or left stale."""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from finlake.operators import aging, budget, expenses, keys, quality
from finlake.operators.ledger import gl_monthly_trend
from finlake.plans.keys import sync_key_table
from finlake.plans.load import ConstraintViolation, load_table
from finlake.plans.sql import ReadOnlyViolation, read_only_sql
from finlake.sources.csv_ingest import conform_schema, csv_ingest
from finlake.sources.tables import read_current, write_version
from finlake.streaming.ledger_trend import start_monthly_trend
from finlake.streaming.request_quota import read_request_quota, request_quota, start_request_quota
from tests.rows import TS, D, budget_rows, table


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def replay_last_batch(spark, rows, start):
    """Run a stream, then restart it from a checkpoint that misses its last commit."""
    work = folder()
    for part in rows:
        part.coalesce(1).write.mode("append").parquet(f"{work}/source")
    start(f"{work}/source", f"{work}/checkpoint", f"{work}/out").awaitTermination()
    last = max((n for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit()), key=int)
    shutil.copytree(f"{work}/checkpoint", f"{work}/crashed", ignore=lambda at, names: [
        n for n in names if at.endswith("commits") and last in n])
    start(f"{work}/source", f"{work}/crashed", f"{work}/out").awaitTermination()
    return f"{work}/out"


def test_streams_restart_after_a_crash(spark):
    line = {"gl_id": "g", "account_number": 1, "account_name": "a", "credit": D(0), "dept": "d",
            "cost_center": "c", "currency": "USD", "created_at": TS}
    lines = [table(spark, "general_ledger", [line | {"txn_date": dt.date(2025, m, 1), "debit": D(m)}]) for m in (1, 2, 1)]
    out = replay_last_batch(spark, lines, lambda *p: start_monthly_trend(spark, *p))
    whole = lines[0].union(lines[1]).union(lines[2])
    assert sorted(map(tuple, read_current(spark, out).collect())) == sorted(map(tuple, gl_monthly_trend(whole).collect()))

    asked = [table(spark, "questions", [{"question_id": i, "user_id": 1, "client_addr": "10.0.0.1", "received_at": TS,
                                         "query_text": "abc", "asked_at": TS} for i in ids]) for ids in (range(9), range(5, 13))]
    out = replay_last_batch(spark, asked, lambda *p: start_request_quota(spark, *p))
    want = request_quota(asked[0].union(asked[1])).collect()
    assert read_request_quota(spark, out).collect() == want and want[0].requests == 13


def test_an_empty_version_replaces_the_table(spark):
    target = f"{folder()}/t"
    write_version(spark.range(3), target)
    write_version(spark.range(0), target)
    assert read_current(spark, target).count() == 0


def test_last_key_deleted_and_late_account(spark):
    def change(number, user, action):
        key = "sk-made-up-key" if action == "put" else None     # invented for this test
        return table(spark, "api_key_changes", [{"change_id": number, "user_id": user, "provider": "openrouter", "action": action,
                                                 "api_key": key, "changed_at": TS + dt.timedelta(minutes=number)}])

    def users(*ids):
        return table(spark, "app_users", [{"user_id": i, "email": f"u{i}@example.com", "hashed_password": "x", "created_at": TS} for i in ids])
    work = folder()
    assert sync_key_table(spark, change(1, 1, "put"), users(1), "secret", work).count() == 1
    assert sync_key_table(spark, change(2, 1, "delete"), users(1), "secret", work).count() == 0
    for _ in range(2):
        assert sync_key_table(spark, change(3, 7, "put"), users(1), "secret", work).count() == 0
    assert spark.read.parquet(f"{work}/rejected").count() == 1
    assert sync_key_table(spark, change(3, 7, "put"), users(1, 7), "secret", work).first().user_id == 7


def test_strict_csv_load_counts_parse_errors(spark):
    path = f"{folder()}/payables.csv"
    with open(path, "w") as out:       # made up, the second row with a broken date
        out.write("ap_id,vendor,invoice_date,due_date,amount,currency,status,paid_date,terms,created_at\n"
                  "A1,V,2025-01-01,2025-02-01,5.00,USD,Paid,2025-01-09,Net 30,2025-01-01 00:00:00\n"
                  "A2,V,2025-01-01,2025-02-01,5.00,USD,Paid,2025-99-09,Net 30,2025-01-01 00:00:00\n")
    typed = conform_schema(csv_ingest(spark, path, "accounts_payable"), "accounts_payable")
    target = f"{folder()}/payables"
    with pytest.raises(ConstraintViolation, match="parse:paid_date"):
        load_table(typed, "accounts_payable", target, strict=True)
    assert not os.path.exists(target)


def test_overflowing_variance_is_quarantined(spark):
    rows = budget_rows()[:2] + [budget_rows()[0] | {"budget_usd": D(-9 * 10 ** 12), "actual_usd": D(9 * 10 ** 12)}]
    result = load_table(table(spark, "budget_forecast", rows), "budget_forecast", f"{folder()}/b")
    assert (result.loaded_rows, result.rejected_rows) == (2, 1)


def test_versions_names_and_years_are_exact(spark):
    line = {"gl_id": "g", "txn_date": dt.date(2025, 1, 1), "account_number": 1, "account_name": "a", "dept": "d", "cost_center": "c"}
    lines = table(spark, "general_ledger", [line | {"created_at": TS.replace(microsecond=us), "description": text}
                                            for us, text in ((1, None), (2, None), (2, ""), (2, None))])
    assert quality.duplicate_keys(lines, ["gl_id"]).first().distinct_versions == 3
    invoices = table(spark, "accounts_payable", [{"ap_id": str(n), "vendor": n, "invoice_date": dt.date(2025, 1, 1), "created_at": TS} for n in ("", "a", "b")])
    none = table(spark, "accounts_receivable", [])
    assert aging.distinct_counterparties_approx(invoices, none).first().vendors_est == 3
    years = table(spark, "budget_forecast", [budget_rows()[0] | {"fiscal_year": y} for y in (2147483646, 2147483647)])
    assert sorted(r.prev_actual for r in budget.yoy_change(years).collect()) == [D(0), D(800)]


def test_claims_are_not_shuffled_by_category(spark):
    claims = table(spark, "expense_claims", [{"claim_id": str(n), "employee_id": "e", "category": "Travel", "amount": D(n)} for n in range(5)])
    found = expenses.claims_above_category_average(claims)
    assert {r.claim_id for r in found.collect()} == {"3", "4"}
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("text", [
    "SELECT `reflect`('java.lang.System', 'nanoTime')", "SELECT reflect/**/('java.lang.System', 'nanoTime')",
    "SELECT * FROM other_view", "SELECT dept FROM budget_forecast WHERE quarter IN (SELECT id FROM other_view)",
    "SELECT TRANSFORM(dept) USING 'cat' FROM budget_forecast", "SELECT * FROM parquet.`/tmp/x`", "SELECT * FROM IDENTIFIER('other_view')"])
def test_sql_outside_the_tables_is_refused(spark, text):
    spark.range(1).createOrReplaceTempView("other_view")
    with pytest.raises(ReadOnlyViolation):
        read_only_sql(spark, text, {"budget_forecast": table(spark, "budget_forecast", budget_rows())})


@pytest.mark.parametrize("text, want", [
    ("SELECT dept, sum(actual_usd) OVER (PARTITION BY dept) s FROM budget_forecast WHERE fiscal_year = 2025 AND dept = 'Lab' LIMIT 1", ("Lab", D(2015))),
    ("SELECT count(*) FROM (SELECT dept FROM budget_forecast UNION SELECT 'New')", (3,)),
    ("SELECT count(*) FROM budget_forecast a JOIN budget_forecast b ON a.dept = b.dept AND a.fiscal_year = b.fiscal_year + 1", (2,)),
    ("SELECT count(*) FROM budget_forecast a WHERE EXISTS (SELECT 1 FROM budget_forecast b WHERE b.dept = a.dept AND b.quarter > a.quarter)", (3,))])
def test_sql_families(spark, text, want):
    assert tuple(read_only_sql(spark, text, {"budget_forecast": table(spark, "budget_forecast", budget_rows())}).first()) == want


def test_possible_duplicates_and_logins(spark):
    bill = {"amount": D(5), "currency": None, "created_at": TS}
    rows = [bill | {"ap_id": i, "vendor": v, "invoice_date": dt.date(2025, 1, d)}
            for i, v, d in (("A", "Acme", 1), ("A", "Acme", 1), ("B", " ACME\t", 8), ("C", "acme", 16), ("D", "acme", 17), ("E", "Other", 1))]
    found = sorted(tuple(r) for r in aging.possible_duplicate_invoices(table(spark, "accounts_payable", rows)).collect())
    assert found == [("acme", D(5), None, dt.date(2025, 1, 1), dt.date(2025, 1, 8), ["A", "B"], D(5)),
                     ("acme", D(5), None, dt.date(2025, 1, 16), dt.date(2025, 1, 17), ["C", "D"], D(5))]
    users = [(1, "a@x.com", True), (2, "A@x.com", True), (3, "B@x.com", True), (4, "no", True), (5, "c@x.com", None)]
    accounts = table(spark, "app_users", [{"user_id": i, "email": e, "is_active": a, "hashed_password": "x", "created_at": TS} for i, e, a in users])
    assert [(r.matched_user_id, r.outcome) for r in keys.account_login_check(accounts).orderBy("user_id").collect()] == [
        (1, "ok"), (1, "ok"), (None, "no_account"), (None, "invalid_email"), (5, "disabled")]


def test_kpi_cards(spark):
    cards = budget.kpi_cards(table(spark, "budget_forecast", budget_rows()), 2025).collect()
    assert len(cards) == 4 and all((c.trend == "up") == c.change_text.startswith("+") for c in cards)
    assert {(c.change_text, c.trend) for c in budget.kpi_cards(table(spark, "budget_forecast", []), 2025).collect()} == {("0.0%", "flat")}
