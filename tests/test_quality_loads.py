import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from finlake.operators import quality as QA
from finlake.operators.tables import assign_ids, delete_by_key, insert_if_absent, keyed_lookup, upsert
from finlake.plans import load as LD
from finlake.sources.tables import read_current
from tests.rows import TS, D, table


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def budget_extract(spark):
    def row(q, b, a, dept="Ops", f=1):
        return {"fiscal_year": 2025, "dept": dept, "quarter": q, "budget_usd": None if b is None else D(b),
                "forecast_usd": None if f is None else D(f), "actual_usd": D(a), "created_at": TS}
    return table(spark, "budget_forecast", [
        row(1, 100, 110), row(5, 100, 100), row(2, 1, 101), row(3, 1, 100.99), row(2, 0, 5),
        row(4, None, 5), row(1, 100, 100, dept="x" * 51, f=None), row(1, 100, 110)])


def test_budget_rules(spark):
    rows = QA.check_constraints(budget_extract(spark), "budget_forecast").collect()
    got = [sorted(r.violations) for r in rows]
    assert got[0] == [] and got[1] == ["quarter_range"]
    assert got[2] == ["variance_pct_range"] and got[3] == [] and got[4] == []
    assert got[5] == ["not_null:budget_usd"]
    assert got[6] == ["max_length:dept", "not_null:forecast_usd"]


def test_violation_counts_match_rows(spark):
    df = budget_extract(spark)
    counts = {r.rule: r.violating_rows for r in QA.violation_counts(df, "budget_forecast").collect()}
    assert counts == {"quarter_range": 1, "variance_pct_range": 1, "not_null:budget_usd": 1,
                      "max_length:dept": 1, "not_null:forecast_usd": 1}


def test_budget_load_quarantine_law_and_variance(spark):
    out = fresh_dir()
    result = LD.load_table(budget_extract(spark), "budget_forecast", f"{out}/b", f"{out}/q")
    assert result.loaded_rows + result.rejected_rows == 8 and result.rejected_rows == 4
    loaded = read_current(spark, f"{out}/b")
    assert loaded.columns[:1] == ["id"] and loaded.select("id").distinct().count() == 4
    pct = {(r.quarter, r.budget_usd): r.variance_pct for r in loaded.collect()}
    assert pct[(2, D(0))] == D("0.0000") and pct[(3, D(1))] == D("9999.0000")
    quarantined = read_current(spark, f"{out}/q")
    assert quarantined.filter(F.size("violations") == 0).count() == 0


def test_load_counts_rows_while_it_writes_them(spark):
    extract, read = budget_extract(spark), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def load(rows, quarantine, strict=False):
        before, out = read.value, fresh_dir()
        result = LD.load_table(rows.mapInArrow(counted, rows.schema), "budget_forecast", f"{out}/b", quarantine and f"{out}/q", strict)
        assert read_current(spark, f"{out}/b").count() == result.loaded_rows
        if quarantine:
            held = read_current(spark, f"{out}/q")
            assert held.count() == result.rejected_rows and held.columns == [*rows.columns, "violations"]
        return result.loaded_rows, result.rejected_rows, result.loaded_amount, read.value - before

    clean = extract.filter("quarter = 3")
    assert load(extract, quarantine=False) == (4, 4, D("325.99"), 8)
    assert load(extract, quarantine=True) == (4, 4, D("325.99"), 16)
    assert load(clean, quarantine=True) == (1, 0, D("100.99"), 1)
    assert load(clean, quarantine=False, strict=True) == (1, 0, D("100.99"), 2)
    assert load(extract.filter("false"), quarantine=True) == (0, 0, None, 0)


def test_strict_load_writes_nothing(spark):
    out = fresh_dir()
    with pytest.raises(LD.ConstraintViolation):
        LD.load_table(budget_extract(spark), "budget_forecast", f"{out}/b", strict=True)
    assert not os.path.exists(f"{out}/b")


def test_ledger_null_debit_is_a_violation(spark):
    gl = table(spark, "general_ledger", [
        {"gl_id": "G1", "txn_date": dt.date(2025, 1, 1), "account_number": 1, "account_name": "A",
         "debit": None, "credit": D(1), "dept": "d", "cost_center": "c", "currency": "EURO", "created_at": TS},
        {"gl_id": "G" * 21, "txn_date": dt.date(2025, 1, 1), "account_number": 1, "account_name": "A",
         "debit": D(1), "credit": D(0), "dept": "d", "cost_center": "c", "currency": "", "created_at": TS}])
    got = [sorted(r.violations) for r in QA.check_constraints(gl, "general_ledger").collect()]
    assert got == [["max_length:currency", "not_null:debit"], ["max_length:gl_id"]]


def test_duplicate_keys_versions(spark):
    base = {"ap_id": "A1", "vendor": "v", "invoice_date": dt.date(2025, 1, 1), "amount": D(1), "created_at": TS}
    rows = [base, base, base | {"amount": D(2)}, base | {"ap_id": "A2"}, base | {"ap_id": None}, base | {"ap_id": None}]
    got = [tuple(r) for r in QA.duplicate_keys(table(spark, "accounts_payable", rows), ["ap_id"]).collect()]
    assert got == [("A1", 3, 2)]


def test_null_tokens_are_exact(spark):
    rows = [{"ap_id": "", "vendor": "NaT", "terms": " NaT", "status": "nat", "currency": "NaT", "created_at": TS}]
    (r,) = QA.normalize_nulls(table(spark, "accounts_payable", rows)).collect()
    assert (r.ap_id, r.vendor, r.terms, r.status, r.currency) == (None, None, " NaT", "nat", None)


def test_catalog_profile(spark):
    df = table(spark, "accounts_payable", [{"ap_id": "", "created_at": TS}, {"ap_id": None, "created_at": TS}])
    rows = {r.column_name: r for r in QA.catalog_profile({"accounts_payable": df}).collect()}
    assert rows["ap_id"].null_count == 1 and rows["ap_id"].row_count == 2
    assert rows["amount"].data_type == "decimal(15,2)" and rows["created_at"].data_type == "timestamp"


def users(spark, emails):
    return table(spark, "app_users", [{"user_id": i + 1, "email": e, "hashed_password": "x", "created_at": TS}
                                      for i, e in enumerate(emails)])


def test_insert_if_absent_is_idempotent(spark):
    admin = dict(LD.DEFAULT_ADMIN)
    once = insert_if_absent(spark, users(spark, ["Admin@fpa.example", "b@x.io"]), admin, "email", "user_id", "created_at")
    rows = once.collect()
    assert len(rows) == 3 and rows[-1].user_id == 3 and rows[-1].is_active is True
    twice = insert_if_absent(spark, spark.createDataFrame(rows, once.schema),
                             admin, "email", "user_id", "created_at")
    assert twice.count() == 3
    assert insert_if_absent(spark, users(spark, ["admin@fpa.example"]), admin, "email", "user_id",
                            "created_at").count() == 1


def test_table_steps(spark):
    target = spark.createDataFrame([(1, "a", 10, TS), (2, "b", 20, TS)], "id long, k string, v int, created_at timestamp")
    changes = spark.createDataFrame([("b", 21, TS, 1), ("b", None, TS, 2), ("c", 30, TS, 1)],
                                    "k string, v int, created_at timestamp, seq int")
    got = sorted((tuple(r)[:3] for r in upsert(target, changes.drop("created_at"), ["k"], ["seq"]).collect()),
                 key=lambda t: t[1])
    assert [row[1:] for row in got] == [("a", 10), ("b", None), ("c", 30)]
    assert [row[0] for row in got[:2]] == [1, 2] and got[2][0] > 2
    once = upsert(target, changes.drop("created_at"), ["k"], ["seq"])
    twice = upsert(spark.createDataFrame(once.collect(), once.schema), changes.drop("created_at"), ["k"], ["seq"])
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))
    assert [r.k for r in delete_by_key(target, changes, ["k"]).collect()] == ["a"]
    found = {r.k: r.found for r in keyed_lookup(changes.select("k"), target, ["k"]).collect()}
    assert found == {"b": True, "c": False}
    ids = assign_ids(target.drop("id").repartition(2)).select("id").collect()
    assert len({r.id for r in ids}) == 2


def test_row_counts_of_every_table(spark, sf0001):
    from finlake import jobs
    counts = {r.tbl: r.cnt for r in jobs.table_row_counts(spark, sf0001).collect()}
    tables = ("general_ledger", "accounts_payable", "accounts_receivable", "budget_forecast", "expense_claims", "app_users")
    assert counts == {name: len(spark.read.parquet(f"{sf0001}/{name}.parquet").collect()) for name in tables}
