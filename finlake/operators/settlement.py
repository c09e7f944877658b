"""When invoices turn into cash, and whether they agree with the ledger.

An invoice is settled when its status is exactly 'Paid'. Both reports first
add up invoices by date inside each task, so what they shuffle grows with the
number of parties and days and not with the number of invoices, and a vendor
holding much of the table is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions import sqltext
from finlake.operators.tables import running_totals


def _expected_by_week(invoices: DataFrame, party: str, paid_on: str, as_of) -> DataFrame:
    """(week_start, amount) of one table's open invoices, each moved by its party's mean delay.

    The mean is rounded half away from zero in whole numbers. Invoices without
    a party have no past to learn from, so no delay.
    """
    settled = f"status <=> 'Paid' AND {paid_on} IS NOT NULL"
    opened = "NOT status <=> 'Paid' AND amount IS NOT NULL"
    by_day = invoices.filter("due_date IS NOT NULL").groupBy(party, "due_date").agg(
        F.expr(f"coalesce(sum(CASE WHEN {settled} THEN datediff({paid_on}, due_date) END), 0) AS days"),
        F.expr(f"count_if({settled}) AS settled"),
        F.expr(f"count_if({opened}) AS opened"),
        F.expr(f"sum(CASE WHEN {opened} THEN amount END) AS amount"))
    history = by_day.selectExpr("*", f"sum(days) OVER (PARTITION BY {party}) AS all_days",
                                f"sum(settled) OVER (PARTITION BY {party}) AS all_settled").filter("opened > 0")
    delay = (f"CASE WHEN {party} IS NULL OR all_settled = 0 THEN 0 "
             "ELSE sign(all_days) * ((2 * abs(all_days) + all_settled) div (2 * all_settled)) END")
    expected = f"greatest(date_add(due_date, CAST({delay} AS INT)), {sqltext.date_literal(as_of)})"
    return history.selectExpr(f"CAST(trunc({expected}, 'WEEK') AS DATE) AS week_start", "amount")


def cash_forecast(receivables: DataFrame, payables: DataFrame, as_of) -> DataFrame:
    """Cash expected in and out per week (from Monday) from all open invoices.

    An open invoice is expected on its due date plus the mean delay of its
    customer's or vendor's settled invoices, but not before ``as_of``. Invoices
    without an amount or a due date are left out. The running total is a window
    over one row a week.
    """
    money_in = _expected_by_week(receivables, "customer", "received_date", as_of).selectExpr(
        "week_start", "amount AS cash_in", "CAST(NULL AS DECIMAL(25,2)) AS cash_out")
    money_out = _expected_by_week(payables, "vendor", "paid_date", as_of).selectExpr(
        "week_start", "CAST(NULL AS DECIMAL(25,2)) AS cash_in", "amount AS cash_out")
    weeks = money_in.union(money_out).groupBy("week_start").agg(
        F.expr(f"{sqltext.sum0_money('cash_in')} AS cash_in"), F.expr(f"{sqltext.sum0_money('cash_out')} AS cash_out"))
    return weeks.selectExpr("*", "CAST(cash_in - cash_out AS DECIMAL(26,2)) AS net").selectExpr(
        "*", "CAST(sum(net) OVER (ORDER BY week_start) AS DECIMAL(27,2)) AS cumulative_net")


def _invoice_months(invoices: DataFrame, side: str, paid_on: str) -> DataFrame:
    """(side, month, billed, settled, posted): each invoice counts in its own month and in that of its settlement."""
    month = lambda day: f"date_format({day}, 'yyyy-MM')"
    pairs = invoices.groupBy(F.expr(f"{month('invoice_date')} AS billed_in"), F.expr("status <=> 'Paid' AS paid"),
                             F.expr(f"CASE WHEN status = 'Paid' THEN {month(paid_on)} END AS settled_in")).agg(F.sum("amount").alias("amount"))
    return pairs.selectExpr(f"""inline(filter(array(
        named_struct('side', '{side}', 'month', billed_in, 'billed', amount, 'settled', 0BD, 'posted', 0BD, 'kept', true),
        named_struct('side', '{side}', 'month', settled_in, 'billed', 0BD, 'settled', amount, 'posted', 0BD, 'kept', paid)),
        entry -> entry.kept))""").drop("kept")


def subledger_reconciliation(payables: DataFrame, receivables: DataFrame, ledger: DataFrame,
                             payables_account: int, receivables_account: int) -> DataFrame:
    """Per side and month, invoices billed and settled against their control account in the ledger.

    ``difference`` is what the month's invoices leave open and the ledger does
    not show; ``open_difference`` adds it up over the months, those without a
    date last.
    """
    lines = (ledger.filter(F.col("account_number").isin(payables_account, receivables_account))
             .groupBy("account_number", F.expr("date_format(txn_date, 'yyyy-MM') AS month"))
             .agg(F.expr("coalesce(sum(credit), 0) - coalesce(sum(debit), 0) AS owed")))
    posted = lines.selectExpr("month", f"""inline(filter(array(
        named_struct('side', 'payables', 'account', {int(payables_account)}, 'posted', owed),
        named_struct('side', 'receivables', 'account', {int(receivables_account)}, 'posted', -owed)),
        entry -> entry.account = account_number))""").selectExpr("side", "month", "0BD AS billed", "0BD AS settled", "posted")
    months = (_invoice_months(payables, "payables", "paid_date").union(_invoice_months(receivables, "receivables", "received_date"))
              .union(posted).groupBy("side", "month")
              .agg(F.expr(f"{sqltext.sum0_money('billed')} AS billed"), F.expr(f"{sqltext.sum0_money('settled')} AS settled"),
                   F.expr("CAST(coalesce(sum(posted), 0) AS DECIMAL(26,2)) AS posted")))
    return months.selectExpr("*", "CAST(billed - settled - posted AS DECIMAL(27,2)) AS difference").selectExpr(
        "*", "CAST(sum(difference) OVER (PARTITION BY side ORDER BY month NULLS LAST) AS DECIMAL(28,2)) AS open_difference")


# DuckDB statements stating what the reports return for 30 June 2026 and for
# the control accounts 2000 (payables) and 1100 (receivables).

CASH_FORECAST_SQL = """
WITH invoices AS (
  SELECT 'in' AS side, customer AS party, due_date, received_date AS paid_on, amount, status FROM accounts_receivable
  UNION ALL SELECT 'out', vendor, due_date, paid_date, amount, status FROM accounts_payable),
delays AS (
  SELECT side, party, CAST(round(avg(paid_on - due_date)) AS INTEGER) AS delay
  FROM invoices WHERE status = 'Paid' AND paid_on IS NOT NULL AND due_date IS NOT NULL GROUP BY side, party),
expected AS (
  SELECT side, amount, date_trunc('week', greatest(due_date + coalesce(delay, 0), DATE '2026-06-30')) AS week_start
  FROM invoices LEFT JOIN delays USING (side, party)
  WHERE status IS DISTINCT FROM 'Paid' AND amount IS NOT NULL AND due_date IS NOT NULL),
weeks AS (
  SELECT CAST(week_start AS DATE) AS week_start, coalesce(sum(amount) FILTER (WHERE side = 'in'), 0) AS cash_in,
         coalesce(sum(amount) FILTER (WHERE side = 'out'), 0) AS cash_out
  FROM expected GROUP BY 1)
SELECT week_start, cash_in, cash_out, cash_in - cash_out AS net,
       sum(cash_in - cash_out) OVER (ORDER BY week_start) AS cumulative_net
FROM weeks
"""

SUBLEDGER_RECONCILIATION_SQL = """
WITH figures AS (
  SELECT 'payables' AS side, invoice_date AS day, amount AS billed, 0 AS settled, 0 AS posted FROM accounts_payable
  UNION ALL SELECT 'payables', paid_date, 0, amount, 0 FROM accounts_payable WHERE status = 'Paid'
  UNION ALL SELECT 'payables', txn_date, 0, 0, coalesce(credit, 0) - coalesce(debit, 0)
            FROM general_ledger WHERE account_number = 2000
  UNION ALL SELECT 'receivables', invoice_date, amount, 0, 0 FROM accounts_receivable
  UNION ALL SELECT 'receivables', received_date, 0, amount, 0 FROM accounts_receivable WHERE status = 'Paid'
  UNION ALL SELECT 'receivables', txn_date, 0, 0, coalesce(debit, 0) - coalesce(credit, 0)
            FROM general_ledger WHERE account_number = 1100),
months AS (
  SELECT side, strftime(day, '%Y-%m') AS month, coalesce(sum(billed), 0) AS billed, coalesce(sum(settled), 0) AS settled,
         coalesce(sum(posted), 0) AS posted
  FROM figures GROUP BY 1, 2)
SELECT *, billed - settled - posted AS difference,
       sum(billed - settled - posted) OVER (PARTITION BY side ORDER BY month NULLS LAST) AS open_difference
FROM months
"""


PAYMENT_COLUMNS = ["ap_id", "vendor", "currency", "invoice_date", "due_date", "amount"]


def vendor_payment_run(payables: DataFrame, pay_by, closed: tuple[str, ...] = ("Paid",)) -> DataFrame:
    """The open vendor invoices due by a date, and what is left to pay after the vendor's credit notes.

    An invoice is open unless its status is exactly one of ``closed``. The open
    credit notes of a vendor in a currency cover its due invoices one after the
    other, oldest due date first. Rows equal in every column are one invoice
    loaded twice. Invoices without an amount or a due date are not due.
    """
    invoices = payables.filter(~F.coalesce(F.col("status").isin(*closed), F.lit(False))).dropDuplicates()
    credit = invoices.filter("amount < 0").groupBy(F.col("vendor").alias("_vendor"), F.col("currency").alias("_currency")).agg(
        F.expr("-sum(amount) AS credit"))
    due = invoices.filter(f"amount > 0 AND due_date <= {sqltext.date_literal(pay_by)}").select(*PAYMENT_COLUMNS)
    totals = running_totals(due, ["vendor", "currency"], ["due_date", "invoice_date", "ap_id", "amount"], {"due_to_date": "amount"})
    return totals.join(credit, F.expr("vendor <=> _vendor AND currency <=> _currency"), "left").selectExpr(
        *PAYMENT_COLUMNS, "CAST(greatest(0, least(amount, coalesce(credit, 0) - due_to_date + amount)) AS DECIMAL(15,2)) AS credit_applied") \
        .selectExpr("*", "CAST(amount - credit_applied AS DECIMAL(15,2)) AS to_pay")


VENDOR_PAYMENT_RUN_SQL = """
WITH invoices AS (SELECT DISTINCT * FROM accounts_payable WHERE coalesce(status NOT IN ('Paid', 'Void'), true)),
credit AS (SELECT vendor, currency, -sum(amount) AS credit FROM invoices WHERE amount < 0 GROUP BY ALL),
due AS (
  SELECT *, sum(amount) OVER (PARTITION BY vendor, currency ORDER BY due_date, invoice_date, ap_id, amount ROWS UNBOUNDED PRECEDING) AS to_date
  FROM invoices WHERE amount > 0 AND due_date <= DATE '2026-07-07'),
covered AS (
  SELECT due.*, greatest(0, least(amount, coalesce(credit, 0) - to_date + amount)) AS applied
  FROM due LEFT JOIN credit ON due.vendor IS NOT DISTINCT FROM credit.vendor AND due.currency IS NOT DISTINCT FROM credit.currency)
SELECT ap_id, vendor, currency, invoice_date, due_date, amount, applied::DECIMAL(15,2) AS credit_applied, (amount - applied)::DECIMAL(15,2) AS to_pay
FROM covered
"""
