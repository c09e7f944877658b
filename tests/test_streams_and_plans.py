"""Streams equal their batch results after a stop and restart; plans have the intended shape."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from finlake import jobs
from finlake.operators.ledger import gl_monthly_trend
from finlake.sources.extracts import read_extract
from finlake.sources.tables import read_current
from finlake.streaming.ledger_trend import start_monthly_trend
from finlake.streaming.request_quota import read_request_quota, request_quota, start_request_quota
from tests.rows import TS, D, table


def run_in_two_parts(spark, parts, schema_name, start, read=None):
    """Feed ``parts`` as arriving files, stopping and restarting the stream halfway."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{work}/source"
    half = len(parts) // 2
    for group in (parts[:half], parts[half:]):
        for part in group:
            part.write.mode("append").parquet(src)
        start(src, f"{work}/checkpoint", f"{work}/out").awaitTermination()
    return (read or read_current)(spark, f"{work}/out")


def same_rows(a, b):
    key = str
    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_ledger_trend_stream_with_late_lines(spark):
    def lines(dates, debit):
        return table(spark, "general_ledger", [
            {"gl_id": "g", "txn_date": d, "account_number": 1, "account_name": "a", "debit": D(debit),
             "credit": D(0), "dept": "d", "cost_center": "c", "currency": "USD", "created_at": TS} for d in dates])
    parts = [lines([dt.date(2025, 3, 1), dt.date(2025, 3, 9)], 1), lines([dt.date(2025, 4, 1), None], 2),
             lines([dt.date(2024, 1, 5)], 4), lines([dt.date(2025, 3, 2), dt.date(2025, 3, 2)], 8)]
    out = run_in_two_parts(spark, parts, "general_ledger",
                           lambda src, ck, o: start_monthly_trend(spark, src, ck, o))
    whole = parts[0]
    for p in parts[1:]:
        whole = whole.unionByName(p)
    assert same_rows(out, gl_monthly_trend(whole))
    assert {r.month: r.total_debit for r in out.collect()}["2025-03"] == D(18)


def test_request_quota_stream_counts_each_question_once(spark):
    def asks(ids, minute, addr="10.0.0.1"):
        return table(spark, "questions", [
            {"question_id": i, "user_id": 1, "client_addr": addr, "received_at": TS, "query_text": "abc",
             "asked_at": dt.datetime(2025, 1, 1, 10, minute, 30)} for i in ids])
    parts = [asks(range(0, 8), 1), asks(range(8, 14), 1), asks(range(0, 3), 1), asks(range(20, 22), 0, "10.0.0.2")]
    out = run_in_two_parts(spark, parts, "questions",
                           lambda src, ck, o: start_request_quota(spark, src, ck, o),
                           read=read_request_quota)
    whole = parts[0]
    for p in parts[1:]:
        whole = whole.unionByName(p)
    assert same_rows(out, request_quota(whole, limit=10))
    got = {r.client_addr: (r.requests, r.over_limit) for r in out.collect()}
    assert got == {"10.0.0.1": (14, 4), "10.0.0.2": (2, 0)}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_push_filters(spark, sf0001):
    for name in ("kpi_summary", "ap_aging_report", "gl_summary_report", "expense_summary_report",
                 "budget_digest", "vendor_aging_matrix", "account_running_balance"):
        text = plan_text(getattr(jobs, name)(spark, sf0001))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEval" not in text, name
    kpi = getattr(jobs, "kpi_summary")(spark, sf0001)
    assert "PushedFilters: [IsNotNull(fiscal_year), In(fiscal_year" in plan_text(kpi) or \
        "fiscal_year" in plan_text(kpi).split("PushedFilters")[1][:200]


def test_one_scan_for_grouping_set_reports(spark, sf0001):
    for name in ("gl_summary_report", "expense_summary_report", "kpi_summary"):
        text = plan_text(getattr(jobs, name)(spark, sf0001))
        assert text.count("FileScan parquet") == 1, name


def test_digests_use_top_k(spark, sf0001):
    for name in ("budget_digest", "gl_digest", "ap_digest", "ar_digest", "expense_digest", "overdue_vendors"):
        assert "TakeOrderedAndProject" in plan_text(getattr(jobs, name)(spark, sf0001)), name


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.gl_by_dept(spark, sf0001))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "description" not in schema and "dept" in schema


def test_repartitioning_changes_no_result(spark, sf0001):
    budget = read_extract(spark, sf0001, "budget_forecast")
    from finlake.operators.budget import kpi_summary_all_years
    assert same_rows(kpi_summary_all_years(budget), kpi_summary_all_years(budget.repartition(7, "dept")))
    ledger = read_extract(spark, sf0001, "general_ledger")
    assert same_rows(gl_monthly_trend(ledger), gl_monthly_trend(ledger.repartition(5).withColumn("x", F.lit(1)).drop("x")))


def test_request_quota_counts_late_questions_and_repeats(spark):
    def asks(ids, hour, minute):
        return table(spark, "questions", [
            {"question_id": i, "user_id": 1, "client_addr": "10.0.0.9", "received_at": TS, "query_text": "abc",
             "asked_at": dt.datetime(2025, 1, 1, hour, minute, 10)} for i in ids])
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{work}/source"
    for part in (asks(range(0, 3), 10, 0), asks(range(3, 5), 12, 1), asks(range(0, 2), 10, 0), asks(range(5, 7), 10, 0)):
        part.write.mode("append").parquet(src)
    start_request_quota(spark, src, f"{work}/checkpoint", f"{work}/out").awaitTermination()
    got = {(r.window_start.minute, r.requests, r.over_limit) for r in read_request_quota(spark, f"{work}/out", limit=2).collect()}
    assert got == {(0, 5, 3), (1, 2, 0)}


def test_grouped_reports_combine_before_the_shuffle(spark, sf0001):
    for name in ("ap_aging_report", "vendor_aging_matrix", "gl_by_account", "gl_summary_report",
                 "expenses_by_category", "employee_claim_totals", "gl_duplicate_lines", "income_summary",
                 "account_running_balance", "vendors_billed_not_next_month", "orphan_user_references"):
        text = plan_text(getattr(jobs, name)(spark, sf0001))
        first_exchange = text.find("Exchange")
        assert first_exchange > 0, name
        assert "partial_" in text[first_exchange:], name


def test_a_vendor_with_a_third_of_the_invoices(spark):
    from finlake.operators import aging as AG
    as_of = dt.date(2025, 6, 30)
    rows = [{"ap_id": str(i), "vendor": "Hot Vendor" if i % 3 == 0 else f"v{i % 50}", "invoice_date": as_of,
             "due_date": as_of - dt.timedelta(days=i % 120), "amount": D(i % 97), "status": "Open" if i % 4 else "Paid",
             "created_at": TS} for i in range(3000)]
    df = table(spark, "accounts_payable", rows).repartition(8)
    matrix = {r.vendor: r for r in AG.aging_matrix(df, "vendor", as_of).collect()}
    hot = [r for r in rows if r["vendor"] == "Hot Vendor"]
    assert matrix["Hot Vendor"].invoice_count == len(hot) == 1000
    assert matrix["Hot Vendor"].open_total == sum(r["amount"] for r in hot if r["status"] != "Paid")
