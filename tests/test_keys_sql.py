import datetime as dt
import tempfile

import pytest

from finlake.functions.secrets import decrypt_column, encrypt_column, mask_column
from finlake.operators import keys as KY
from finlake.plans.keys import sync_key_table
from finlake.operators.questions import build_prompts
from finlake.plans.models import Request, RetryableError, answer_with_models, call_with_retries
from finlake.plans.sql import ReadOnlyViolation, read_only_sql, sql_batch
from tests.rows import TS, budget_rows, table

# Made-up keys and secrets for the tests; none is a real credential.
SECRET, OTHER = "test-secret-one", "test-secret-two"


def t(minute):
    return dt.datetime(2025, 1, 1, 0, minute)


def changes(spark, rows):
    return table(spark, "api_key_changes", [
        {"change_id": cid, "user_id": u, "provider": p, "action": a, "api_key": k, "model_preference": m,
         "changed_at": t(minute)} for cid, u, p, a, k, m, minute in rows])


def users(spark):
    return table(spark, "app_users", [{"user_id": i, "email": f"u{i}@example.com", "hashed_password": "x",
                                       "created_at": TS} for i in (1, 2)])


def test_validation_reasons(spark):
    rows = [(1, 1, " OpenRouter ", "put", " sk-abcdef", None, 1), (2, 1, "openai", "put", "sk-a", None, 1),
            (3, 1, "perplexity", "PUT", "pplx-a", None, 1), (4, 1, "perplexity", "put", None, None, 1),
            (5, 1, "perplexity", "put", "key-abc", None, 1), (6, 1, "perplexity", "put", "pplx-a", "m" * 101, 1),
            (7, 1, "", "delete", None, None, 1), (8, 1, "x" * 51, "put", "sk-a", None, 1),
            (9, 1, "perplexity", "delete", None, "", 1), (10, 1, "perplexity", "put", "PPLX-a", None, 1)]
    got = [r.reject_reason for r in KY.validate_key_records(changes(spark, rows)).collect()]
    assert got == [None, "invalid_provider", "invalid_action", "key_length", "key_prefix", "model_length",
                   "provider_length", "provider_length", None, "key_prefix"]


def test_sync_applies_changes_in_order(spark):
    rows = [(1, 1, "openrouter", "put", "sk-first-key", "m1", 1), (2, 1, "openrouter", "put", "sk-second-key", None, 2),
            (3, 1, "perplexity", "put", "pplx-abc", "m", 1), (4, 1, "perplexity", "delete", None, None, 3),
            (5, 1, "perplexity", "put", "pplx-again1", "n", 5), (6, 1, "Perplexity", "delete", None, None, 4),
            (7, 2, "openrouter", "delete", None, None, 1), (8, 99, "openrouter", "put", "sk-x1234", None, 1),
            (10, 2, "openrouter", "put", "sk-tie-b", None, 9), (9, 2, "openrouter", "put", "sk-tie-a", None, 9)]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = sync_key_table(spark, changes(spark, rows + rows[:2]), users(spark), SECRET, work)
    got = {(r.user_id, r.provider): r for r in state.collect()}
    assert set(got) == {(1, "openrouter"), (1, "perplexity"), (2, "openrouter")}
    first = got[(1, "openrouter")]
    assert (first.created_at, first.updated_at, first.model_preference) == (t(1), t(2), None)
    assert first.masked_key == "*" * 9 + "-key"
    assert got[(1, "perplexity")].created_at == t(5)
    assert got[(2, "openrouter")].masked_key == "****ie-b"
    plain = {r.provider: r.k for r in state.select("provider", decrypt_column("encrypted_key", SECRET).alias("k"))
             .filter("user_id = 1").collect()}
    assert plain == {"openrouter": "sk-second-key", "perplexity": "pplx-again1"}
    again = sync_key_table(spark, changes(spark, rows), users(spark), SECRET, work)
    assert again.count() == 3 and spark.read.parquet(f"{work}/change_log").count() == 9
    listing = {r.provider: r.masked_key for r in KY.key_listing(again, OTHER).collect()}
    assert set(listing.values()) == {KY.INVALID_KEY_MARK}


def test_masking_and_round_trip(spark):
    df = spark.createDataFrame([("ab",), ("abcd",), ("abcdef",)], "k string")
    got = [r.m for r in df.select(mask_column("k").alias("m")).collect()]
    assert got == ["****", "****", "**cdef"]
    enc = df.select("k", encrypt_column("k", SECRET).alias("e"))
    rows = enc.select("k", "e", decrypt_column("e", SECRET).alias("d"), decrypt_column("e", OTHER).alias("x"),
                      decrypt_column("k", SECRET).alias("junk")).collect()
    assert all(r.d == r.k and r.x is None and r.junk is None and "\n" not in r.e for r in rows)
    assert len({r.e for r in enc.union(enc).select(encrypt_column("k", SECRET).alias("e")).collect()}) == 6


def test_question_user_keys_matches_brute_force(spark):
    rows = [(1, 1, "openrouter", "put", "sk-aaaa1", None, 1), (2, 1, "openrouter", "delete", None, None, 3),
            (3, 1, "perplexity", "put", "pplx-bbbb", None, 2), (4, 2, "perplexity", "put", "pplx-cccc", None, 5)]
    qs = table(spark, "questions", [{"question_id": i, "user_id": u, "client_addr": "a", "asked_at": t(m),
                                      "received_at": t(m), "query_text": "abc"}
                                     for i, (u, m) in enumerate([(1, 0), (1, 1), (1, 2), (1, 3), (2, 4), (2, 5), (3, 9), (0, 9)])])
    checked = KY.checked_changes(changes(spark, rows), users(spark))
    got = {r.question_id: r.providers for r in KY.question_user_keys(qs, KY.applied_changes(checked)).collect()}
    assert got == {0: [], 1: ["openrouter"], 2: ["openrouter", "perplexity"], 3: ["perplexity"], 4: [],
                   5: ["perplexity"], 6: []}


def test_emails(spark):
    df = table(spark, "app_users", [{"user_id": i, "email": e, "hashed_password": "x", "created_at": TS}
                                    for i, e in enumerate(["no-at-sign", "a.b@host", " Kim@Example.com ", "a@b.c", "x@y"])])
    got = [(r.email_norm, r.is_valid) for r in KY.normalize_emails(df).orderBy("user_id").collect()]
    assert got == [(None, False), (None, False), ("kim@example.com", True), ("a@b.c", True), (None, False)]


def test_read_only_sql(spark):
    tables = {"budget_forecast": table(spark, "budget_forecast", budget_rows())}
    ok = read_only_sql(spark, "WITH y AS (SELECT fiscal_year, sum(actual_usd) s FROM budget_forecast GROUP BY 1) "
                              "SELECT * FROM y ORDER BY fiscal_year;", tables)
    assert [r.fiscal_year for r in ok.collect()] == [2024, 2025]
    for bad in ["DROP TABLE budget_forecast", "SELECT 1; SELECT 2", "INSERT INTO budget_forecast SELECT * FROM budget_forecast",
                "SELECT reflect('java.lang.System', 'exit', '0')", "SELECT * FROM parquet.`/etc`",
                "SET spark.sql.ansi.enabled=false", "WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x",
                "SELECT TRANSFORM(dept) USING 'cat' FROM budget_forecast"]:
        with pytest.raises(ReadOnlyViolation):
            read_only_sql(spark, bad, tables)


def test_sql_with_names_hold_only_in_their_scope(spark):
    tables = {"budget_forecast": table(spark, "budget_forecast", budget_rows())}
    spark.createDataFrame([("s",)], "secret string").createOrReplaceTempView("payroll")
    for bad in ["SELECT p.secret FROM payroll p WHERE NOT EXISTS (WITH payroll AS (SELECT 1 FROM budget_forecast WHERE dept = 'none') SELECT * FROM payroll)",
                "WITH payroll AS (SELECT * FROM payroll) SELECT * FROM payroll",
                "WITH a AS (SELECT * FROM payroll), payroll AS (SELECT 1) SELECT * FROM a",
                "SELECT * FROM (WITH payroll AS (SELECT 1 AS x) SELECT * FROM payroll) JOIN payroll"]:
        with pytest.raises(ReadOnlyViolation):
            read_only_sql(spark, bad, tables)
    for good, rows in [("WITH payroll AS (SELECT 1 AS x) SELECT * FROM payroll WHERE EXISTS (SELECT * FROM payroll)", [(1,)]),
                       ("WITH a AS (SELECT 1 AS x), b AS (SELECT x + 1 AS x FROM a) SELECT * FROM b", [(2,)]),
                       ("WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 3) SELECT max(i) FROM n", [(3,)]),
                       ("SELECT count(*) FROM budget_forecast b JOIN range(2021, 2030) y ON b.fiscal_year = y.id", [(len(budget_rows()),)]),
                       ("SELECT 1; /* a /* ; */ it's c */ -- done", [(1,)])]:
        assert list(map(tuple, read_only_sql(spark, good, tables).collect())) == rows
    spark.catalog.dropTempView("payroll")


def test_sql_keeps_the_callers_views(spark):
    tables = {"budget_forecast": table(spark, "budget_forecast", budget_rows())}
    spark.range(3).createOrReplaceTempView("budget_forecast")
    result = read_only_sql(spark, "SELECT fiscal_year FROM budget_forecast", tables)
    assert result.count() == len(budget_rows()) and spark.table("budget_forecast").columns == ["id"]
    assert read_only_sql(spark, "SELECT id FROM budget_forecast", {"budget_forecast": spark.table("budget_forecast")}).count() == 3
    spark.catalog.dropTempView("budget_forecast")
    read_only_sql(spark, "SELECT 1", tables)
    assert not spark.catalog.tableExists("budget_forecast")


def test_sql_batch(spark):
    tables = {"budget_forecast": table(spark, "budget_forecast", budget_rows())}
    count = len(budget_rows())
    statements = {"plain": ("SELECT * FROM budget_forecast", count), "spaced": ("/* a; b */ select\n*\tFROM Budget_Forecast ; -- done; \n", count),
                  "semicolon text": ("SELECT * FROM budget_forecast WHERE dept <> '; DROP TABLE x'", count),
                  "unknown column": ("SELECT nothing FROM budget_forecast", None), "no text": ("", None),
                  "hidden": ("SELECT 1 /* ; */ ; /**/ DROP TABLE budget_forecast", None), "outside": ("SELECT * FROM app_users", None)}
    got = {r.name: (r.accepted, r.row_count) for r in sql_batch(spark, {n: text for n, (text, _) in statements.items()}, tables).collect()}
    assert got == {name: (rows is not None, rows) for name, (_, rows) in statements.items()}


def test_retries():
    calls = []
    request = Request(1, "hi", [], "openrouter", "k", None)

    def flaky(request):
        calls.append(request.attempt)
        raise RetryableError("timeout")

    def broken(request):
        raise ValueError("refused")

    assert call_with_retries(flaky, request, sleep=lambda s: calls.append(s)) == (None, 3)
    assert calls == [0, 1.0, 1, 2.0, 2]
    assert call_with_retries(broken, request) == (None, 1)


def test_model_answers_and_fallback(spark):
    def echo(request):
        return None if request.provider == "openrouter" else f"{request.provider}:{request.key}:{request.messages[-1]['content']}"

    context = spark.createDataFrame([("budget_forecast", [{"dept": "Sales"}])], "table_name string, rows array<map<string,string>>")
    asked = spark.createDataFrame([(1, 1, "hi", ["budget_forecast", "other"], "summary"), (2, None, "yo", [], "summary")],
                                  "question_id long, user_id long, clean_text string, tables array<string>, answer string")
    qs = table(spark, "questions", [{"question_id": i, "user_id": u, "client_addr": "a", "asked_at": t(5), "received_at": t(5),
                                      "query_text": "abc"} for i, u in ((1, 1), (2, 0))])
    log = KY.encrypted_log(KY.checked_changes(changes(spark, [(1, 1, "openrouter", "put", "sk-user1", "m", 1),
                                                              (2, 1, "openrouter", "put", "sk-later", "m", 9)]), users(spark)), SECRET)
    keys = KY.keys_when_asked(qs, log, SECRET)
    assert [tuple(r) for r in keys.collect()] == [(1, "sk-user1", "m", None, None)]
    keyed = asked.join(keys, "question_id", "left")
    got = {r.question_id: r for r in answer_with_models(keyed, context, {"openrouter": echo, "perplexity": echo},
                                                         {"perplexity": ("pplx-server", None)}).collect()}
    sent = build_prompts(asked, context).collect()
    for row in sent:
        assert got[row.question_id].answer == f"perplexity:pplx-server:{row.messages[-1].content}"
    assert (got[1].source, got[1].calls, got[2].calls, got[2].user_id) == ("Perplexity Sonar", 2, 1, None)
    assert {(r.answer, r.calls) for r in answer_with_models(keyed, context).collect()} == {("summary", 0)}


def test_question_user_keys_across_days(spark):
    def at(day, minute):
        return dt.datetime(2025, 1, day, 0, minute)
    rows = [(1, 1, "openrouter", "put", "sk-aaaa1", None, at(1, 5)), (2, 1, "perplexity", "put", "pplx-bbbb", None, at(2, 5)),
            (3, 1, "openrouter", "delete", None, None, at(4, 0)), (4, 1, "openrouter", "put", "sk-cccc1", None, at(4, 0))]
    ch = table(spark, "api_key_changes", [
        {"change_id": cid, "user_id": u, "provider": p, "action": a, "api_key": k, "model_preference": m,
         "changed_at": ts} for cid, u, p, a, k, m, ts in rows])
    asks = [(1, at(1, 0)), (1, at(1, 5)), (1, at(3, 0)), (1, at(4, 0)), (1, at(9, 0)), (2, at(9, 0))]
    qs = table(spark, "questions", [{"question_id": i, "user_id": u, "client_addr": "a", "asked_at": ts,
                                      "received_at": ts, "query_text": "abc"} for i, (u, ts) in enumerate(asks)])
    checked = KY.checked_changes(ch, users(spark))
    got = {r.question_id: r.providers for r in KY.question_user_keys(qs, KY.applied_changes(checked)).collect()}
    both = ["openrouter", "perplexity"]
    assert got == {0: [], 1: ["openrouter"], 2: both, 3: both, 4: both, 5: []}


def test_read_only_sql_refuses_other_registered_views(spark, sf0001):
    from finlake.sources.extracts import read_extract
    spark.read.parquet(f"{sf0001}/orders.parquet").createOrReplaceTempView("not_finance")
    tables = {"budget_forecast": read_extract(spark, sf0001, "budget_forecast")}
    with pytest.raises(ReadOnlyViolation):
        read_only_sql(spark, "SELECT count(*) FROM not_finance", tables)
    assert read_only_sql(spark, "SELECT count(*) AS n FROM budget_forecast", tables).first().n > 0
