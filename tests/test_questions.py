import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from finlake.operators import questions as QN
from finlake.plans.answering import answer_and_audit
from finlake.schemas import FINANCE_TABLES
from tests.rows import TS, budget_rows, table

IDEOGRAPHIC_SPACE = "　"


def questions(spark, rows):
    return table(spark, "questions", [
        {"question_id": i, "user_id": u, "client_addr": "10.0.0.1", "asked_at": TS, "received_at": TS,
         "query_text": q, "tables": t} for i, (u, q, t) in enumerate(rows)])


def test_screening_rules(spark):
    # Questions made up for the test, including deliberately hostile SQL fragments.
    texts = ["What is the budget variance for Lab?", "ab", "totals; drop table x", "totals; insert x",
             "   ", "x" * 501, "a -- b", "a /* b", "totals;DELETE\tfrom", "totals;" + IDEOGRAPHIC_SPACE + "update" + IDEOGRAPHIC_SPACE,
             "totals; drop", None, IDEOGRAPHIC_SPACE + " Budget?\t"]
    got = [(r.accepted, r.reject_reason, r.query_text)
           for r in QN.screen_questions(questions(spark, [(1, t, None) for t in texts])).collect()]
    assert got[0] == (True, None, "What is the budget variance for Lab?")
    assert got[1] == (False, "too_short", None)
    assert got[2][1] == "disallowed_pattern" and got[3][0] is True
    assert got[4] == (True, None, "")
    assert got[5][1] == "too_long" and got[6][1] == got[7][1] == got[8][1] == got[9][1] == "disallowed_pattern"
    assert got[10][0] is True and got[11][1] == "too_short"
    assert got[12] == (True, None, "Budget?")


def test_table_selection(spark):
    lists = [None, ["users"], [], ["general_ledger", "general_ledger"], ["expense_claims"] * 11,
             ["Budget_Forecast", "zz", "zz"]]
    rows = QN.check_table_selection(questions(spark, [(1, "abc", t) for t in lists])).collect()
    assert rows[0].tables == ["budget_forecast", "general_ledger", "expense_claims"] and rows[0].is_valid
    assert rows[1].reject_reason == "invalid_tables" and rows[1].invalid_tables == ["users"]
    assert rows[2].is_valid and rows[3].is_valid
    assert rows[4].reject_reason == "too_many_tables"
    assert rows[5].invalid_tables == ["Budget_Forecast", "zz"]


def context_for(spark, sizes):
    return spark.createDataFrame(
        [(name, n, [{"k": str(i)} for i in range(n)], None) for name, n in sizes.items()],
        "table_name string, record_count int, rows array<map<string,string>>, error string")


def test_fallback_sample_lines(spark):
    sizes = {"budget_forecast": 0, "general_ledger": 3, "expense_claims": 10, "accounts_payable": 11}
    context = context_for(spark, sizes)
    qs = questions(spark, [(1, " Spend? ", [t]) for t in sizes] + [(1, "Nothing?", [])]
                   + [(1, "Twice?", ["general_ledger", "budget_forecast", "general_ledger"])])
    rows = QN.fallback_summary(qs, context).orderBy("question_id").collect()
    bodies = [r.answer.split("\n\n", 2)[2] for r in rows]
    assert [b.count("\n  - ") for b in bodies[:4]] == [0, 3, 5, 0]
    assert bodies[0] == "**budget_forecast**: 0 records"
    assert bodies[1].split("\n")[1] == '  - {"k":"0"}'
    assert bodies[4] == "No data available."
    assert bodies[5].startswith("**general_ledger**: 3 records") and bodies[5].endswith("**budget_forecast**: 0 records")
    assert rows[0].answer.startswith("**Analysis for:** Spend?\n\n*No LLM API key configured.")


def finance(spark):
    budget = table(spark, "budget_forecast", budget_rows())
    return {name: (budget if name == "budget_forecast" else table(spark, name, [])) for name in FINANCE_TABLES}


def test_context_rows_are_text_in_digest_order(spark):
    ctx = {r.table_name: r for r in QN.build_context(spark, finance(spark), list(FINANCE_TABLES) + ["users"]).collect()}
    assert ctx["users"].record_count == 0 and ctx["users"].rows == []
    budget = ctx["budget_forecast"]
    assert budget.record_count == 5 and budget.error is None
    assert [r["fiscal_year"] for r in budget.rows] == ["2025"] * 4 + ["2024"]
    assert budget.rows[0]["budget_usd"] == "3000.00" and budget.rows[0]["variance_pct"] == "-49.50"
    context = QN.build_context(spark, finance(spark), ["budget_forecast"])
    (block,) = QN.context_blocks(context).collect()
    first = json.loads(block.block.split("\n")[1][4:])
    assert list(first) == ["dept", "quarter", "fiscal_year", "budget_usd", "actual_usd", "forecast_usd",
                           "variance_usd", "variance_pct"]


def test_answers_and_audit_once(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    qs = questions(spark, [(5, "How is Lab doing?", ["budget_forecast"]), (0, "Anonymous ask?", None),
                           (6, "x;drop table y", None), (7, "Ledger?", ["general_ledger"])])
    qs = qs.unionByName(qs.filter("question_id = 0"))
    log = f"{work}/log"
    answers = answer_and_audit(spark, qs, finance(spark), f"{work}/a", log).collect()
    assert len(answers) == 4
    by_id = {r.question_id: r for r in answers}
    assert by_id[2].answer is None and by_id[2].reject_reason == "disallowed_pattern"
    assert by_id[0].sources == ["PostgreSQL Database", "Data Summary (no LLM key)"]
    assert "**budget_forecast**: 5 records" in by_id[0].answer
    audit = spark.read.parquet(log).collect()
    assert sorted(r.question_id for r in audit) == [0, 3]
    answer_and_audit(spark, qs, finance(spark), f"{work}/b", log)
    assert spark.read.parquet(log).count() == 2


def test_prompts_hold_question_and_tables(spark):
    context = context_for(spark, {"general_ledger": 2, "budget_forecast": 1})
    qs = QN.screen_and_resolve(questions(spark, [(1, "Why? ", ["general_ledger", "general_ledger"])]))
    (row,) = QN.build_prompts(qs, context).collect()
    system, user = row.messages
    assert system.role == "system" and user.role == "user"
    text, data = user.content.split("\n\n" + QN.CONTEXT_HEADING + "\n")
    assert text == "Why?" and list(json.loads(data)) == ["general_ledger"]


def test_activity_by_user_day(spark):
    qs = questions(spark, [(1, "abc?", ["budget_forecast", "users"]), (1, "ab", None), (1, "abcd", None)])
    qs = qs.withColumn("asked_at", F.lit(dt.datetime(2025, 1, 1, 23, 59, 59)))
    (row,) = QN.activity_by_user_day(qs).collect()
    assert (row.asked, row.accepted, row.rejected) == (3, 1, 2)
    assert row.tables_used == ["budget_forecast", "expense_claims", "general_ledger"]
    assert row.day == dt.date(2025, 1, 1)


def test_context_keeps_each_digest_order(spark, sf001):
    from finlake.operators.digests import DIGESTS
    from finlake.sources.extracts import read_extract
    tables = {name: read_extract(spark, sf001, name) for name in FINANCE_TABLES}
    context = {r.table_name: r for r in QN.build_context(spark, tables).collect()}
    for name, digest in DIGESTS.items():
        rows = digest(tables[name]).collect()
        key = rows[0].__fields__[0]
        assert [str(r[key]) for r in rows] == [m[key] for m in context[name].rows], name
