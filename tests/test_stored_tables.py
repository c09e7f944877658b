"""Stored tables that later runs change: only what a change touches is written anew, and stopped runs can be repeated."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from finlake import jobs
from finlake.operators.quality import check_constraints
from finlake.operators.tables import assign_ids, running_totals
from finlake.plans import account_removal, ledger_months
from finlake.plans.account_removal import remove_accounts
from finlake.plans.budget_revisions import KEYS, merge_revisions
from finlake.plans.keyed_table import KeyedTable
from finlake.plans.keys import key_table
from finlake.plans.ledger_months import read_ledger, reload_months
from finlake.schemas import APP_USERS, STORED_KEYS
from finlake.sources.extracts import read_extract
from finlake.sources.parts import part_folders
from finlake.sources.tables import read_current
from tests.rows import TS, D, table


def folder():
    return tempfile.mkdtemp(prefix="finlake-stored-")


def utc(*day):
    return dt.datetime(*day, tzinfo=dt.timezone.utc)


# --- ordered numbers ----------------------------------------------------------

def test_ids_follow_an_order_without_gaps_where_one_value_prevails(spark):
    values = [None] * 3 + [5] * 700 + list(range(300))
    rows = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    numbered = sorted((r.id, r.v) for r in assign_ids(rows, order_by=["v"], start=10).collect())
    assert [i for i, _ in numbered] == list(range(10, 10 + len(values)))
    assert [v for _, v in numbered] == sorted(values, key=lambda v: (v is not None, v))
    assert assign_ids(rows.filter("false"), order_by=["v"]).collect() == []


def test_running_totals_of_a_group_that_fills_several_ranges(spark):
    rows = [(None if i % 50 == 0 else "big" if i % 3 else f"g{i % 7}", i % 11, i) for i in range(900)]
    got = running_totals(spark.createDataFrame(rows, "g string, o int, v long").repartition(5), ["g"], ["o", "v"], {"total": "v", "n": "1L"})
    totals, want = {}, []
    for g, o, v in sorted(rows, key=lambda r: r[1:]):
        total, n = totals.get(g, (0, 0))
        totals[g] = total + v, n + 1
        want.append((g, o, v, *totals[g]))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


# --- ledger by month ----------------------------------------------------------

LAST_LOAD = utc(2026, 6, 1)


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return read_extract(spark, f"{data_dir}/odd", "general_ledger")


def test_reload_replaces_only_months_with_late_lines(spark, ledger):
    work = folder()
    reload_months(ledger.filter(F.col("created_at") < F.lit(LAST_LOAD)), work)
    before = part_folders(spark, f"{work}/lines")
    report = {r.month: r for r in reload_months(ledger, work, LAST_LOAD).collect()}
    after = part_folders(spark, f"{work}/lines")

    changed = {part[6:13] for part in after if after[part] != before.get(part)}
    assert changed == {month for month, r in report.items() if r.reloaded} and 0 < len(changed) < len(report)
    accepted = check_constraints(ledger, "general_ledger").filter("size(violations) = 0").drop("violations")
    stored = read_ledger(spark, work)
    assert stored.count() == accepted.count() == stored.select("id").distinct().count() == sum(r.lines_after for r in report.values())
    assert stored.select(*accepted.columns).exceptAll(accepted).count() == 0

    month = stored.filter("month = DATE '2026-05-01'")
    assert "PartitionFilters: [isnotnull(month" in month._jdf.queryExecution().toString()
    assert not any(r.reloaded for r in reload_months(ledger, work, utc(2040, 1, 1)).collect())
    assert part_folders(spark, f"{work}/lines") == after


def test_reload_reads_no_more_than_it_needs(spark, ledger):
    work, read = folder(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    ledger = ledger.filter("txn_date BETWEEN '2026-01-01' AND '2026-06-30'")
    reload_months(ledger.filter(F.col("created_at") < F.lit(LAST_LOAD)), work)
    report = reload_months(ledger.mapInArrow(counted, ledger.schema), work, LAST_LOAD)
    assert read.value <= 3 * ledger.count()     # once for the months and broken lines, twice to sort the new ones
    assert "PartitionFilters: [month" in report._jdf.queryExecution().toString()    # only replaced months are read again


def test_reload_of_odd_lines(spark, ledger):
    work = folder()
    assert reload_months(ledger.filter("false"), work).collect() == []
    undated = ledger.limit(50).withColumn("txn_date", F.lit(None).cast("date"))
    assert reload_months(undated, work).collect() == []
    assert read_current(spark, f"{work}/quarantine").count() == 50
    one = check_constraints(ledger, "general_ledger").filter("size(violations) = 0").drop("violations").limit(1)
    one = spark.createDataFrame(one.collect(), ledger.schema)
    (first,) = reload_months(one.union(one), work).collect()
    assert (first.reloaded, first.lines_before, first.lines_after) == (True, 0, 2)
    never_created = one.withColumn("created_at", F.lit(None).cast("timestamp"))
    (second,) = reload_months(never_created, work, LAST_LOAD).collect()
    assert (second.reloaded, second.lines_before, second.lines_after) == (False, 2, 2)
    assert (second.total_debit, second.total_credit) == (first.total_debit, first.total_credit)


def test_a_stopped_reload_leaves_the_ledger_as_it_was(spark, ledger, monkeypatch):
    work = folder()
    few = ledger.filter("txn_date BETWEEN '2026-01-01' AND '2026-06-30'")
    reload_months(few.filter(F.col("created_at") < F.lit(LAST_LOAD)), work)
    before = part_folders(spark, f"{work}/lines")
    whole = ledger_months.replace_parts

    def stopped(rows, *args):
        rows.write.partitionBy("month").parquet(f"{work}/lines/data/v=0")
        raise KeyboardInterrupt

    monkeypatch.setattr(ledger_months, "replace_parts", stopped)
    with pytest.raises(KeyboardInterrupt):
        reload_months(few, work, LAST_LOAD)
    assert part_folders(spark, f"{work}/lines") == before
    monkeypatch.setattr(ledger_months, "replace_parts", whole)
    reload_months(few, work, LAST_LOAD)
    assert read_ledger(spark, work).count() == check_constraints(few, "general_ledger").filter("size(violations) = 0").count()


# --- budget revisions ---------------------------------------------------------

def plain_plan(rows):
    """The plan by replaying accepted revisions one after the other."""
    plan = {}
    low = lambda value: (value is not None, value)
    for r in sorted(rows, key=lambda r: (r.created_at, r.budget_usd, r.forecast_usd, r.actual_usd, low(r.notes and r.notes.encode()))):
        key = tuple(r[k] for k in KEYS)
        plan[key] = (r.budget_usd, r.forecast_usd, r.actual_usd, r.notes, plan[key][4] if key in plan else r.created_at, r.created_at)
    return plan


def test_budget_revisions_in_one_run_and_in_several(spark, data_dir):
    revisions = read_extract(spark, f"{data_dir}/odd", "budget_forecast")
    accepted = check_constraints(revisions, "budget_forecast").filter("size(violations) = 0").collect()
    once, split = folder(), folder()
    for year in (2022, 2024):
        merge_revisions(revisions.filter(F.col("created_at") < F.lit(utc(year, 1, 1))), split)
    early = {tuple(r[k] for k in KEYS): r.id for r in merge_revisions(revisions.limit(0), split).collect()}
    for work in (once, split):
        found = merge_revisions(revisions, work).collect()
        assert {tuple(r[k] for k in KEYS): (r.budget_usd, r.forecast_usd, r.actual_usd, r.notes, r.created_at, r.updated_at)
                for r in found} == plain_plan(accepted)
        assert len({r.id for r in found}) == len(found) and all(r.variance_usd == r.actual_usd - r.budget_usd for r in found)
    assert early and all(r.id == early.get(tuple(r[k] for k in KEYS), r.id) for r in found)

    folders = part_folders(spark, split)
    assert merge_revisions(revisions, split).count() == len(found) and part_folders(spark, split) == folders
    revised = revisions.filter("dept = 'Engineering' AND fiscal_year = 2025 AND quarter = 2").limit(1).withColumn("created_at", F.lit(utc(2040, 1, 1)))
    merge_revisions(revised, split)
    assert sum(folders[part] != path for part, path in part_folders(spark, split).items()) == 1


# --- accounts and their keys --------------------------------------------------

def test_a_stopped_removal_is_finished_by_the_next_run(spark, monkeypatch):
    work = folder()
    users = table(spark, "app_users", [{"user_id": i, "email": f"u{i}@example.com", "hashed_password": "x", "created_at": TS} for i in range(1, 9)])
    accounts, keys = KeyedTable(f"{work}/users", APP_USERS, ("user_id",)), key_table(work)
    accounts.replace(users.select("user_id"), users)
    held = spark.createDataFrame([(i, p, "c", "m", None, TS, TS) for i in range(1, 9) for p in ("openrouter", "perplexity")], STORED_KEYS)
    keys.replace(held.select("user_id"), held)
    audit_log = spark.createDataFrame([(3,), (3,), (5,)], "user_id long")
    requested = spark.createDataFrame([(1,), (2,), (3,), (99,)], "user_id long")
    remove = lambda: sorted(map(tuple, remove_accounts(requested, accounts, keys, audit_log, f"{work}/request").collect()))

    whole = KeyedTable.replace

    def stops_at_accounts(self, *args):
        if self is accounts:
            raise KeyboardInterrupt
        return whole(self, *args)

    monkeypatch.setattr(account_removal.KeyedTable, "replace", stops_at_accounts)
    with pytest.raises(KeyboardInterrupt):
        remove()
    assert keys.read(spark).count() == 12 and accounts.read(spark).count() == 8
    monkeypatch.setattr(account_removal.KeyedTable, "replace", whole)
    for _ in range(2):
        assert remove() == [(1, "removed", 2, 0), (2, "removed", 2, 0), (3, "refused", 0, 2)]
        assert sorted(r.user_id for r in accounts.read(spark).collect()) == list(range(3, 9))
        assert sorted({r.user_id for r in keys.read(spark).collect()}) == list(range(3, 9))


# --- spend forecast -----------------------------------------------------------

def test_spend_forecast_beats_last_years_quarter(spark, sf001):
    spend = {(r.dept, r.t): r.s for r in read_extract(spark, sf001, "budget_forecast").filter("quarter BETWEEN 1 AND 4").groupBy(
        "dept", F.expr("4 * fiscal_year + quarter - 1 AS t")).agg(F.sum("actual_usd").alias("s")).collect()}
    for year, quarter in ((2024, 4), (2025, 2)):
        rows = jobs.dept_spend_forecast(spark, sf001, year, quarter).collect()
        last = 4 * year + quarter - 1
        assert {r.dept for r in rows} == {dept for dept, at in spend if last - 3 <= at <= last} and len(rows) == 4 * len({r.dept for r in rows})
        known = [(r.forecast_spend, spend[r.dept, t], spend[r.dept, t - 4]) for r in rows
                 if (r.dept, t := 4 * r.fiscal_year + r.quarter - 1) in spend and (r.dept, t - 4) in spend]
        assert known and sum(abs(f - s) for f, s, _ in known) <= sum(abs(p - s) for _, s, p in known)


def test_payment_run_credit_covers_the_oldest_invoices_first(spark):
    line = {"vendor": "V", "currency": None, "status": None, "invoice_date": dt.date(2026, 1, 1), "created_at": TS}
    rows = [line | {"ap_id": "a", "amount": D(10), "due_date": dt.date(2026, 2, 1)}, line | {"ap_id": "b", "amount": D(10), "due_date": dt.date(2026, 3, 1)},
            line | {"ap_id": "c", "amount": D(-15), "due_date": None}, line | {"ap_id": "d", "amount": D(-99), "status": "Void"},
            line | {"ap_id": "e", "amount": D(7), "due_date": dt.date(2027, 1, 1)}]
    from finlake.operators.settlement import vendor_payment_run
    paid = vendor_payment_run(table(spark, "accounts_payable", rows + rows[:2]), dt.date(2026, 7, 1), ("Paid", "Void")).collect()
    assert sorted((r.ap_id, r.credit_applied, r.to_pay) for r in paid) == [("a", D(10), D(0)), ("b", D(5), D(5))]
