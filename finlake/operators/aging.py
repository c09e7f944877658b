"""Payables and receivables aging, overdue vendors and counterparty reports.

Statuses are free text and only the exact value 'Paid' means settled; other
spellings ('paid', 'Paid ') age by due date like any open invoice. Amounts in
different currencies are added without conversion (there is no rate table):
filter by currency first, or use :func:`aging_by_currency`.

All reports are grouped aggregates: a vendor or customer that holds a large
share of the invoices is combined inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions import sqltext
from finlake.functions.sqltext import OPEN_BUCKETS

# Matrix column names for the open buckets, in report order.
BUCKET_COLUMNS = ("current", "d1_30", "d31_60", "d61_90", "d90_plus")


def settled_label(party: str) -> str:
    return "Collected" if party == "customer" else "Paid"


def _bucket(as_of, settled: str) -> str:
    return sqltext.aging_bucket("status", "due_date", sqltext.date_literal(as_of), settled)


def with_bucket(invoices: DataFrame, as_of, settled: str = "Paid") -> DataFrame:
    return invoices.withColumn("bucket", F.expr(_bucket(as_of, settled)))


def _bucket_totals():
    return F.expr(f"{sqltext.sum_money('amount')} AS total_amount"), F.expr("count(1) AS count")


def aging_report(invoices: DataFrame, as_of, settled: str = "Paid") -> DataFrame:
    """Amount and invoice count per aging bucket, in bucket order; empty buckets absent."""
    grouped = with_bucket(invoices, as_of, settled).groupBy("bucket").agg(*_bucket_totals())
    return grouped.orderBy(F.expr(sqltext.bucket_rank("bucket")))


def ap_aging(payables: DataFrame, as_of) -> DataFrame:
    return aging_report(payables, as_of, "Paid")


def ar_aging(receivables: DataFrame, as_of) -> DataFrame:
    return aging_report(receivables, as_of, "Collected")


def ap_aging_detail(payables: DataFrame, as_of) -> DataFrame:
    """Every invoice with its days late and bucket."""
    return payables.selectExpr(
        "ap_id", "vendor", "due_date", "amount", "currency", "status",
        f"datediff({sqltext.date_literal(as_of)}, due_date) AS days_late",
        f"{_bucket(as_of, 'Paid')} AS bucket")


def aging_by_currency(invoices: DataFrame, as_of, settled: str = "Paid") -> DataFrame:
    """Aging split by currency as written ('usd' and 'USD' differ; NULL is a group)."""
    return with_bucket(invoices, as_of, settled).groupBy("currency", "bucket").agg(*_bucket_totals())


def aging_matrix(invoices: DataFrame, party: str, as_of) -> DataFrame:
    """Per counterparty, the amount in each bucket, the open total and the invoice count.

    One pass of conditional sums: each bucket is a column, so the result has a
    fixed schema whatever buckets occur.
    """
    settled = settled_label(party)
    labels = OPEN_BUCKETS + (settled,)
    names = BUCKET_COLUMNS + (settled.lower(),)
    in_bucket = "CASE WHEN bucket = '{}' THEN amount END"
    aggs = [F.expr(f"{sqltext.sum0_money(in_bucket.format(label))} AS {name}") for label, name in zip(labels, names)]
    still_open = f"CASE WHEN bucket <> '{settled}' THEN amount END"
    aggs.append(F.expr(f"{sqltext.sum0_money(still_open)} AS open_total"))
    aggs.append(F.expr("count(1) AS invoice_count"))
    return with_bucket(invoices, as_of, settled).groupBy(party).agg(*aggs)


def overdue_vendors(payables: DataFrame, as_of, k: int = 10) -> DataFrame:
    """The k vendors with the most unpaid invoices past due (NULL status is unpaid)."""
    overdue = payables.filter(f"(status IS NULL OR status <> 'Paid') AND due_date < {sqltext.date_literal(as_of)}")
    per_vendor = overdue.groupBy("vendor").agg(
        F.expr("count(1) AS overdue_count"), F.expr(f"{sqltext.sum_money('amount')} AS overdue_amount"))
    return per_vendor.orderBy(F.desc("overdue_count"), F.desc("overdue_amount"), "vendor").limit(k)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Calendar month ends from the month of ``first`` through ``last``."""
    ends, year, month = [], first.year, first.month
    while True:
        nxt = dt.date(year + month // 12, month % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return ends
        ends.append(end)
        year, month = nxt.year, nxt.month


def aging_month_ends(payables: DataFrame, first: dt.date, last: dt.date,
                     settled: str = "Paid") -> DataFrame:
    """The aging report recomputed as of every month end in a range.

    A bucket depends only on (settled?, due_date) and the as-of date, so the
    invoices are first reduced to one row per (settled flag, due date) with
    their amount and count; only those rows, whose number is bounded by the
    calendar, fan out over the month ends.
    """
    ends = month_ends(first, last)
    if not ends:
        raise ValueError("the range holds no month end")
    per_due = payables.groupBy(F.expr("coalesce(status = 'Paid', false) AS settled"), "due_date").agg(
        F.expr("sum(amount) AS amount"), F.expr("count(1) AS n"))
    end_list = ", ".join(sqltext.date_literal(d) for d in ends)
    fanned = per_due.selectExpr("*", f"explode(array({end_list})) AS as_of")
    bucket = sqltext.aging_bucket("CASE WHEN settled THEN 'Paid' END", "due_date", "as_of", settled)
    return fanned.groupBy("as_of", F.expr(f"{bucket} AS bucket")).agg(
        F.expr(f"{sqltext.sum_money('amount')} AS total_amount"), F.expr("sum(n) AS count"))


def customers_without_open_invoices(receivables: DataFrame) -> DataFrame:
    """Customers all of whose invoices have status exactly 'Paid'."""
    per_customer = receivables.groupBy("customer").agg(
        F.expr("count(1) AS invoice_count"), F.expr(f"{sqltext.sum_money('amount')} AS total_amount"),
        F.expr("bool_and(coalesce(status = 'Paid', false)) AS all_paid"))
    return per_customer.filter("all_paid").drop("all_paid")


def vendors_billed_not_next_month(payables: DataFrame) -> DataFrame:
    """(month, vendor) pairs where the vendor invoiced that month and not the next one.

    One aggregate per vendor gathers the set of months it billed in - at most
    one entry per calendar month, however many invoices the vendor has (the
    set is deduplicated inside each task before the shuffle) - and the months
    whose following month is missing from the set are kept.
    """
    months = payables.filter("invoice_date IS NOT NULL").groupBy("vendor").agg(
        F.expr("collect_set(trunc(invoice_date, 'MM')) AS months"))
    gone = months.selectExpr(
        "vendor", "explode(filter(months, m -> NOT array_contains(months, add_months(m, 1)))) AS m")
    return gone.selectExpr("date_format(m, 'yyyy-MM') AS month", "vendor")


def distinct_counterparties_approx(payables: DataFrame, receivables: DataFrame,
                                   lg_k: int = 14) -> DataFrame:
    """Estimated distinct vendors and customers per invoice month.

    HyperLogLog sketches (``hll_sketch_agg``) are merged across tasks, so the
    estimate needs memory per month, not per counterparty. At ``lg_k=14`` the
    relative standard error is about 0.8%; small counts are held exactly in the
    sketch's list mode. Names get a prefix because a sketch skips empty strings.
    """
    def per_month(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.groupBy(F.expr("date_format(invoice_date, 'yyyy-MM') AS month")).agg(
            F.expr(f"CAST(hll_sketch_estimate(hll_sketch_agg(concat('=', {col}), {int(lg_k)})) AS DOUBLE) AS {name}"))

    joined = per_month(payables, "vendor", "vendors_est").join(
        per_month(receivables, "customer", "customers_est"), "month", "full_outer")
    return joined.selectExpr("month", "coalesce(vendors_est, 0.0) AS vendors_est",
                             "coalesce(customers_est, 0.0) AS customers_est")


def payment_timeliness(payables: DataFrame) -> DataFrame:
    """Per vendor: paid invoices, how many were paid after their due date, and mean days late.

    Considers invoices with status exactly 'Paid' and both ``paid_date`` and
    ``due_date`` set; days late is paid_date - due_date (negative when paid
    early). One grouped aggregate per vendor.
    """
    paid = payables.filter("status = 'Paid' AND paid_date IS NOT NULL AND due_date IS NOT NULL")
    per_vendor = paid.groupBy("vendor").agg(
        F.expr("count(1) AS paid_count"),
        F.expr("count_if(paid_date > due_date) AS paid_late_count"),
        F.expr("avg(datediff(paid_date, due_date)) AS avg_days_late"),
        F.expr("max(datediff(paid_date, due_date)) AS max_days_late"))
    return per_vendor.selectExpr("vendor", "paid_count", "paid_late_count",
                                 "CAST(paid_late_count AS DOUBLE) / paid_count AS late_share",
                                 "avg_days_late", "max_days_late")


# DuckDB statements stating what the reports above return as of 2026-06-30.

def _bucket_sql(settled: str) -> str:
    return f"""CASE WHEN status = 'Paid' THEN '{settled}'
            WHEN due_date >= DATE '2026-06-30' THEN 'Current'
            WHEN DATE '2026-06-30' - due_date <= 30 THEN '1-30 days'
            WHEN DATE '2026-06-30' - due_date <= 60 THEN '31-60 days'
            WHEN DATE '2026-06-30' - due_date <= 90 THEN '61-90 days'
            ELSE '90+ days' END"""


AP_AGING_REPORT_SQL = f"""
SELECT bucket, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, count(*) AS count
FROM (SELECT {_bucket_sql('Paid')} AS bucket, amount FROM accounts_payable)
GROUP BY bucket
ORDER BY list_position(['Current', '1-30 days', '31-60 days', '61-90 days', '90+ days', 'Paid'], bucket)
"""

AR_AGING_REPORT_SQL = f"""
SELECT bucket, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, count(*) AS count
FROM (SELECT {_bucket_sql('Collected')} AS bucket, amount FROM accounts_receivable)
GROUP BY bucket
ORDER BY list_position(['Current', '1-30 days', '31-60 days', '61-90 days', '90+ days', 'Collected'], bucket)
"""

AP_AGING_DETAIL_SQL = f"""
SELECT ap_id, vendor, due_date, amount, currency, status,
       CAST(DATE '2026-06-30' - due_date AS INTEGER) AS days_late, {_bucket_sql('Paid')} AS bucket
FROM accounts_payable
"""

AP_AGING_BY_CURRENCY_SQL = f"""
SELECT currency, bucket, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, count(*) AS count
FROM (SELECT currency, {_bucket_sql('Paid')} AS bucket, amount FROM accounts_payable)
GROUP BY currency, bucket
"""


def _matrix_sql(table: str, party: str, settled: str) -> str:
    cols = ", ".join(
        f"CAST(coalesce(sum(amount) FILTER (WHERE bucket = '{label}'), 0) AS DECIMAL(25,2)) AS {name}"
        for label, name in zip(OPEN_BUCKETS + (settled,), BUCKET_COLUMNS + (settled.lower(),)))
    return f"""
SELECT {party}, {cols},
       CAST(coalesce(sum(amount) FILTER (WHERE bucket <> '{settled}'), 0) AS DECIMAL(25,2)) AS open_total,
       count(*) AS invoice_count
FROM (SELECT {party}, amount, {_bucket_sql(settled)} AS bucket FROM {table})
GROUP BY {party}
"""


VENDOR_AGING_MATRIX_SQL = _matrix_sql("accounts_payable", "vendor", "Paid")
CUSTOMER_AGING_MATRIX_SQL = _matrix_sql("accounts_receivable", "customer", "Collected")

AP_AGING_MONTH_ENDS_SQL = """
WITH ends AS (SELECT CAST(last_day(m) AS DATE) AS as_of
              FROM range(DATE '2025-01-01', DATE '2026-06-02', INTERVAL 1 MONTH) t(m))
SELECT as_of, bucket, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, count(*) AS count
FROM (SELECT e.as_of, a.amount,
             CASE WHEN a.status = 'Paid' THEN 'Paid'
                  WHEN a.due_date >= e.as_of THEN 'Current'
                  WHEN e.as_of - a.due_date <= 30 THEN '1-30 days'
                  WHEN e.as_of - a.due_date <= 60 THEN '31-60 days'
                  WHEN e.as_of - a.due_date <= 90 THEN '61-90 days'
                  ELSE '90+ days' END AS bucket
      FROM accounts_payable a, ends e)
GROUP BY as_of, bucket
"""

OVERDUE_VENDORS_SQL = """
SELECT vendor, count(*) AS overdue_count, CAST(sum(amount) AS DECIMAL(25,2)) AS overdue_amount
FROM accounts_payable
WHERE (status IS NULL OR status <> 'Paid') AND due_date < DATE '2026-06-30'
GROUP BY vendor ORDER BY overdue_count DESC, overdue_amount DESC NULLS LAST, vendor LIMIT 10
"""

CUSTOMERS_WITHOUT_OPEN_INVOICES_SQL = """
SELECT customer, count(*) AS invoice_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
FROM accounts_receivable GROUP BY customer
HAVING bool_and(coalesce(status = 'Paid', false))
"""

VENDORS_BILLED_NOT_NEXT_MONTH_SQL = """
WITH p AS (SELECT DISTINCT date_trunc('month', invoice_date) AS m, vendor FROM accounts_payable)
SELECT strftime(m, '%Y-%m') AS month, vendor FROM p
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.vendor = p.vendor AND q.m = p.m + INTERVAL 1 MONTH)
"""

AP_PAYMENT_TIMELINESS_SQL = """
SELECT vendor, count(*) AS paid_count, count(*) FILTER (WHERE paid_date > due_date) AS paid_late_count,
       CAST(count(*) FILTER (WHERE paid_date > due_date) AS DOUBLE) / count(*) AS late_share,
       avg(paid_date - due_date) AS avg_days_late, CAST(max(paid_date - due_date) AS INTEGER) AS max_days_late
FROM accounts_payable
WHERE status = 'Paid' AND paid_date IS NOT NULL AND due_date IS NOT NULL
GROUP BY vendor
"""


def possible_duplicate_invoices(payables: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Invoices of one vendor, amount and currency billed close together under different ids.

    Invoices are first folded to one row per day, so a busy vendor's window is
    bounded by the calendar. A gap of more than ``max_gap_days`` starts a new
    group; groups with two or more ids are returned with the amount at risk.
    """
    same = ["vendor_norm", "amount", "currency"]
    days = (payables.filter("amount > 0")
            .selectExpr(f"lower({sqltext.strip_ws('vendor')}) AS vendor_norm", "amount", "currency", "invoice_date", "ap_id")
            .groupBy(*same, "invoice_date").agg(F.collect_set("ap_id").alias("ids")))
    by_date = Window.partitionBy(*same).orderBy("invoice_date")
    gap = F.datediff("invoice_date", F.lag("invoice_date").over(by_date)) > int(max_gap_days)
    groups = days.withColumn("apart", gap.cast("int")).withColumn("number", F.sum(F.coalesce("apart", F.lit(0))).over(by_date))
    found = groups.groupBy(*same, "number").agg(
        F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ap_ids"))
    return found.filter("size(ap_ids) > 1").selectExpr(
        *same, "first_date", "last_date", "ap_ids", "CAST(amount * (size(ap_ids) - 1) AS DECIMAL(25,2)) AS excess_amount")
