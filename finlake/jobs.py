"""Named report jobs: each reads the extracts under a root folder and runs one report.

Every function takes ``(spark, root)`` where ``root`` holds one
``<table>.parquet`` per extract, plus keyword parameters with the defaults a
scheduled run uses, and returns a lazy DataFrame (jobs that write tables
return the table as written).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from finlake.operators import aging as AG
from finlake.operators import budget as B
from finlake.operators import digests as DG
from finlake.operators import expenses as EX
from finlake.operators import ledger as GL
from finlake.operators import quality as QA
from finlake.operators import keys as KY
from finlake.operators import questions as QN
from finlake.operators import settlement as ST
from finlake.plans import keys as KY_PLAN
from finlake.plans import answering as QA_PLAN
from finlake.plans import budget_revisions as BR
from finlake.plans import ledger_months as LM
from finlake.plans import load as LD
from finlake.plans import models as MD
from finlake.plans import sql as SQ
from finlake.schemas import FINANCE_TABLES
from finlake.session import run_dir
from finlake.sources.tables import read_current
from finlake.sources.extracts import read_extract

# Defaults of the scheduled runs: the dashboard's fiscal year and the close
# date the aging reports are run as of.
DEFAULT_FISCAL_YEAR = 2025
DEFAULT_AS_OF = dt.date(2026, 6, 30)
DEFAULT_QUARTER = 2


def _budget(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, root, "budget_forecast")


# --- budget -----------------------------------------------------------------

def kpi_summary(spark, root, fiscal_year: int = DEFAULT_FISCAL_YEAR):
    """The four dashboard KPI cards for a fiscal year."""
    return B.kpi_summary(_budget(spark, root), fiscal_year)


def kpi_cards(spark, root, fiscal_year: int = DEFAULT_FISCAL_YEAR):
    """The KPI cards as shown on screen: value text, signed change text and trend."""
    return B.kpi_cards(_budget(spark, root), fiscal_year)


def forecast_accuracy_by_dept(spark, root, fiscal_year: int = 2026, quarter: int = DEFAULT_QUARTER):
    """How closely each department's forecasts matched actual spend up to the last closed quarter."""
    return B.forecast_accuracy_by_dept(_budget(spark, root), fiscal_year, quarter)


def gl_by_name_in_force(spark, root):
    """Ledger totals per account under the name in force on each line's transaction date."""
    return GL.gl_by_name_in_force(_read(spark, root, "general_ledger"), _read(spark, root, "account_history"))


def gl_changes_after_close(spark, root, close_days: int = 10):
    """Each month's ledger totals at its close, and what late postings added since."""
    return GL.gl_changes_after_close(_read(spark, root, "general_ledger"), close_days)


def possible_duplicate_invoices(spark, root, max_gap_days: int = 7):
    """Vendor invoices probably billed twice under different ids, with the amount at risk."""
    return AG.possible_duplicate_invoices(_read(spark, root, "accounts_payable"), max_gap_days)


def account_login_check(spark, root):
    """Accounts whose owner cannot log in with the stored email, and why."""
    return KY.account_login_check(_read(spark, root, "app_users"))


def kpi_summary_all_years(spark, root):
    """The four KPI cards for every fiscal year in the budget."""
    return B.kpi_summary_all_years(_budget(spark, root))


def budget_totals(spark, root, fiscal_year: int = DEFAULT_FISCAL_YEAR):
    """Budget, actual, forecast and variance totals for a fiscal year (always one row)."""
    return B.budget_totals(_budget(spark, root), fiscal_year)


def budget_vs_actual(spark, root, fiscal_year: int = DEFAULT_FISCAL_YEAR):
    """A fiscal year's budget rows with dollar and percent variance, by department and quarter."""
    return B.budget_vs_actual(_budget(spark, root), fiscal_year)


def dept_breakdown(spark, root, fiscal_year: int = DEFAULT_FISCAL_YEAR):
    """Actual spend per department for a fiscal year, largest first."""
    return B.dept_breakdown(_budget(spark, root), fiscal_year)


def dept_budget_rollup(spark, root, fiscal_year: int = DEFAULT_FISCAL_YEAR):
    """Budget, actual and forecast per department for a fiscal year, as the budget chart shows them."""
    return B.dept_budget_rollup(_budget(spark, root), fiscal_year)


def dept_share(spark, root, fiscal_year: int = DEFAULT_FISCAL_YEAR):
    """Each department's share of a fiscal year's actual spend, with its pie label."""
    return B.dept_share(_budget(spark, root), fiscal_year)


def yoy_change(spark, root):
    """Each fiscal year's actual spend against exactly the year before."""
    return B.yoy_change(_budget(spark, root))


def variance_labels(spark, root, fiscal_year: int = DEFAULT_FISCAL_YEAR):
    """A fiscal year's budget rows labelled as the variance table shows them."""
    return B.variance_labels(_budget(spark, root), fiscal_year)


def over_budget_depts(spark, root, fiscal_year: int = DEFAULT_FISCAL_YEAR,
                      quarter: int = DEFAULT_QUARTER):
    """Departments whose actual spend is above budget in a fiscal year and quarter."""
    return B.over_budget_depts(_budget(spark, root), fiscal_year, quarter)


def spend_rollup_by_year_dept(spark, root):
    """Actual and budget by year and department with year subtotals and a grand total."""
    return B.spend_rollup_by_year_dept(_budget(spark, root))


def budget_forecast_drift(spark, root):
    """For repeated budget keys, how far revisions moved the budget."""
    return B.budget_forecast_drift(_budget(spark, root))


def dept_spend_forecast(spark, root, fiscal_year: int = DEFAULT_FISCAL_YEAR, quarter: int = DEFAULT_QUARTER):
    """Each active department's expected spend in the four quarters after the last closed one."""
    return B.dept_spend_forecast(_budget(spark, root), fiscal_year, quarter)


def dashboard_summary(spark, root, fiscal_year: int = DEFAULT_FISCAL_YEAR):
    """The dashboard's budget summary for a fiscal year as one nested row."""
    return B.dashboard_summary(_budget(spark, root), fiscal_year)


def _read(spark, root, name):
    return read_extract(spark, root, name)


# --- payables and receivables -----------------------------------------------

def ap_aging_report(spark, root, as_of: dt.date = DEFAULT_AS_OF):
    """Payables amount and count per aging bucket as of a date."""
    return AG.ap_aging(_read(spark, root, "accounts_payable"), as_of)


def ar_aging_report(spark, root, as_of: dt.date = DEFAULT_AS_OF):
    """Receivables amount and count per aging bucket as of a date."""
    return AG.ar_aging(_read(spark, root, "accounts_receivable"), as_of)


def ap_aging_detail(spark, root, as_of: dt.date = DEFAULT_AS_OF):
    """Every vendor invoice with its days late and aging bucket as of a date."""
    return AG.ap_aging_detail(_read(spark, root, "accounts_payable"), as_of)


def vendor_aging_matrix(spark, root, as_of: dt.date = DEFAULT_AS_OF):
    """Per vendor, amounts in each aging bucket and the open total."""
    return AG.aging_matrix(_read(spark, root, "accounts_payable"), "vendor", as_of)


def customer_aging_matrix(spark, root, as_of: dt.date = DEFAULT_AS_OF):
    """Per customer, amounts in each aging bucket and the total still to collect."""
    return AG.aging_matrix(_read(spark, root, "accounts_receivable"), "customer", as_of)


def ap_aging_by_currency(spark, root, as_of: dt.date = DEFAULT_AS_OF):
    """Payables aging split by invoice currency."""
    return AG.aging_by_currency(_read(spark, root, "accounts_payable"), as_of)


def ap_aging_month_ends(spark, root, first: dt.date = dt.date(2025, 1, 31),
                        last: dt.date = DEFAULT_AS_OF):
    """Payables aging recomputed as of every month end in a range."""
    return AG.aging_month_ends(_read(spark, root, "accounts_payable"), first, last)


def overdue_vendors(spark, root, as_of: dt.date = DEFAULT_AS_OF, k: int = 10):
    """The k vendors with the most unpaid invoices past due as of a date."""
    return AG.overdue_vendors(_read(spark, root, "accounts_payable"), as_of, k)


def customers_without_open_invoices(spark, root):
    """Customers all of whose invoices are paid."""
    return AG.customers_without_open_invoices(_read(spark, root, "accounts_receivable"))


def vendors_billed_not_next_month(spark, root):
    """Vendors that invoiced in a month and not in the next one."""
    return AG.vendors_billed_not_next_month(_read(spark, root, "accounts_payable"))


def ap_payment_timeliness(spark, root):
    """Per vendor, paid invoices, how many were paid late and the mean days late."""
    return AG.payment_timeliness(_read(spark, root, "accounts_payable"))


def distinct_counterparties_approx(spark, root):
    """Estimated distinct vendors and customers invoicing per month."""
    return AG.distinct_counterparties_approx(_read(spark, root, "accounts_payable"),
                                             _read(spark, root, "accounts_receivable"))


def cash_forecast(spark, root, as_of: dt.date = DEFAULT_AS_OF):
    """Cash expected in and out per week from all open invoices, by each party's past delay."""
    return ST.cash_forecast(_read(spark, root, "accounts_receivable"), _read(spark, root, "accounts_payable"), as_of)


def subledger_reconciliation(spark, root, payables_account: int = 2000, receivables_account: int = 1100):
    """Invoices against their control accounts in the ledger, month by month."""
    return ST.subledger_reconciliation(_read(spark, root, "accounts_payable"), _read(spark, root, "accounts_receivable"),
                                       _read(spark, root, "general_ledger"), payables_account, receivables_account)


def vendor_payment_run(spark, root, pay_by: dt.date = dt.date(2026, 7, 7), closed: tuple[str, ...] = ("Paid", "Void")):
    """Vendor invoices to pay by a date, and what is left to pay after the vendor's credit notes."""
    return ST.vendor_payment_run(_read(spark, root, "accounts_payable"), pay_by, closed)


# --- general ledger ---------------------------------------------------------

def gl_by_account(spark, root):
    """Ledger debit, credit and net per account name."""
    return GL.gl_by_account(_read(spark, root, "general_ledger"))


def gl_by_dept(spark, root):
    """Ledger debit and credit per department."""
    return GL.gl_by_dept(_read(spark, root, "general_ledger"))


def gl_monthly_trend(spark, root):
    """Ledger debit and credit per calendar month."""
    return GL.gl_monthly_trend(_read(spark, root, "general_ledger"))


def gl_by_cost_center(spark, root):
    """Ledger totals per department and cost center."""
    return GL.gl_by_cost_center(_read(spark, root, "general_ledger"))


def gl_summary_report(spark, root):
    """Ledger totals by account, department and month in one result."""
    return GL.gl_summary(_read(spark, root, "general_ledger"))


def income_summary(spark, root):
    """Revenue, expenses and net income per quarter, classed by the chart of accounts."""
    return GL.income_summary(_read(spark, root, "general_ledger"),
                             _read(spark, root, "chart_of_accounts"))


def gl_trial_balance(spark, root):
    """Per account number and month, opening balance, debits, credits and closing balance."""
    return GL.trial_balance(_read(spark, root, "general_ledger"))


def account_running_balance(spark, root):
    """Each account's running balance at the end of every day with postings."""
    return GL.account_running_balance(_read(spark, root, "general_ledger"))


def ledger_journal_book(spark, root):
    """Every accepted ledger line in date order, numbered per year, with totals carried forward."""
    return GL.journal_book(_read(spark, root, "general_ledger"))


def balance_sheet_by_month(spark, root):
    """Assets, liabilities, equity and earnings at every month end, and by how much the books don't balance."""
    return GL.balance_sheet(_read(spark, root, "general_ledger"), _read(spark, root, "chart_of_accounts"))


def ledger_vs_budget_by_quarter(spark, root):
    """Ledger spend against the budget's actual per year, quarter and department."""
    return GL.ledger_vs_budget_by_quarter(_read(spark, root, "general_ledger"),
                                          _read(spark, root, "budget_forecast"))


def ledger_json_export(spark, root):
    """Every ledger line as one JSON object with NULL fields kept."""
    return GL.ledger_json(_read(spark, root, "general_ledger"))


# --- expense claims ---------------------------------------------------------

def expenses_by_category(spark, root):
    """Expense claim totals and counts per category."""
    return EX.expenses_by_category(_read(spark, root, "expense_claims"))


def expenses_by_status(spark, root):
    """Expense claim totals and counts per status."""
    return EX.expenses_by_status(_read(spark, root, "expense_claims"))


def expense_summary_report(spark, root):
    """Expense totals by category and by status in one result."""
    return EX.expense_summary(_read(spark, root, "expense_claims"))


def employee_claim_totals(spark, root):
    """Per employee, claims and amounts submitted, paid and rejected."""
    return EX.employee_claim_totals(_read(spark, root, "expense_claims"))


def claims_above_category_average(spark, root):
    """Claims above the mean amount of their category."""
    return EX.claims_above_category_average(_read(spark, root, "expense_claims"))


def claims_paid_turnaround(spark, root):
    """Paid claims and days to payment per category and submission month."""
    return EX.claims_paid_turnaround(_read(spark, root, "expense_claims"))


# --- digests for the question assistant -------------------------------------

def budget_digest(spark, root, k: int = 100):
    """The budget rows the question assistant sees (top k, newest first)."""
    return DG.budget_digest(_read(spark, root, "budget_forecast"), k)


def gl_digest(spark, root, k: int = 50):
    """Ledger totals per account and department the question assistant sees (top k)."""
    return DG.gl_digest(_read(spark, root, "general_ledger"), k)


def ap_digest(spark, root, k: int = 50):
    """Payables totals per vendor and status the question assistant sees (top k)."""
    return DG.ap_digest(_read(spark, root, "accounts_payable"), k)


def ar_digest(spark, root, k: int = 50):
    """Receivables totals per customer and status the question assistant sees (top k)."""
    return DG.ar_digest(_read(spark, root, "accounts_receivable"), k)


def expense_digest(spark, root, k: int = 50):
    """Expense totals per category and status the question assistant sees (top k)."""
    return DG.expense_digest(_read(spark, root, "expense_claims"), k)


# --- loading and data quality -----------------------------------------------

def _load_one(spark, root, table, warehouse=None, strict=False):
    warehouse = warehouse or run_dir(spark, "warehouse")
    result = LD.load_table(_read(spark, root, table), table, f"{warehouse}/{table}",
                           f"{warehouse}/_quarantine/{table}", strict=strict)
    return read_current(spark, result.target)


def ledger_load(spark, root, warehouse: str | None = None, strict: bool = False):
    """Validate ledger lines, quarantine broken ones, give ids and write the ledger table."""
    return _load_one(spark, root, "general_ledger", warehouse, strict)


def payables_load(spark, root, warehouse: str | None = None, strict: bool = False):
    """Validate vendor invoices, quarantine broken ones, give ids and write the payables table."""
    return _load_one(spark, root, "accounts_payable", warehouse, strict)


def receivables_load(spark, root, warehouse: str | None = None, strict: bool = False):
    """Validate customer invoices, quarantine broken ones, give ids and write the receivables table."""
    return _load_one(spark, root, "accounts_receivable", warehouse, strict)


def budget_load(spark, root, warehouse: str | None = None, strict: bool = False):
    """Validate budget rows, add stored variance columns, give ids and write the budget table."""
    return _load_one(spark, root, "budget_forecast", warehouse, strict)


def claims_load(spark, root, warehouse: str | None = None, strict: bool = False):
    """Validate expense claims, quarantine broken ones, give ids and write the claims table."""
    return _load_one(spark, root, "expense_claims", warehouse, strict)


def ledger_month_reload(spark, root, table_dir: str | None = None, last_load: dt.datetime | None = None):
    """Replace the stored ledger's months that have lines loaded since the last load; line counts before and after."""
    return LM.reload_months(_read(spark, root, "general_ledger"), table_dir or run_dir(spark, "ledger"), last_load)


def budget_revisions_merge(spark, root, table_dir: str | None = None):
    """Merge budget revisions into the current plan, one row per department and quarter."""
    return BR.merge_revisions(_budget(spark, root), table_dir or run_dir(spark, "budget_plan"))


def finance_tables_load(spark, root, warehouse: str | None = None, strict: bool = False):
    """Load all five finance tables and seed the administrator; rows loaded and rejected per table."""
    warehouse = warehouse or run_dir(spark, "warehouse")
    extracts = {t: _read(spark, root, t) for t in FINANCE_TABLES}
    results = LD.load_finance_tables(spark, extracts, _read(spark, root, "app_users"),
                                     warehouse, strict=strict)
    return LD.load_report(spark, results)


def admin_account_seed(spark, root, warehouse: str | None = None, admin: dict | None = None):
    """Write the users table with the administrator added when its email is absent."""
    target = f"{warehouse or run_dir(spark, 'warehouse')}/app_users"
    LD.seed_admin(spark, _read(spark, root, "app_users"), target, admin)
    return read_current(spark, target)


def constraint_violation_report(spark, root):
    """Extract rows breaking each table constraint, per table and rule."""
    parts = [QA.violation_counts(_read(spark, root, t), t) for t in FINANCE_TABLES]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def catalog_profile(spark, root):
    """Every finance column with its type, the table's row count and the column's NULL count."""
    return QA.catalog_profile({t: _read(spark, root, t) for t in FINANCE_TABLES})


def table_row_counts(spark, root):
    """Row count of each finance table and the users table."""
    return QA.row_counts({t: _read(spark, root, t) for t in FINANCE_TABLES + ("app_users",)})


def null_token_cleanup(spark, root, tokens=("", "NaT")):
    """The payables extract with its null tokens turned into NULLs."""
    return QA.normalize_nulls(_read(spark, root, "accounts_payable"), tokens)


def duplicate_invoice_ids(spark, root):
    """Vendor invoice ids held by more than one row, with their distinct versions."""
    return QA.duplicate_keys(_read(spark, root, "accounts_payable"), ["ap_id"])


def gl_duplicate_lines(spark, root):
    """Ledger line ids held by more than one row, with their distinct versions."""
    return QA.duplicate_keys(_read(spark, root, "general_ledger"), ["gl_id"])


def budget_duplicate_rows(spark, root):
    """Budget keys held by more than one row, with versions and summed budget."""
    return QA.duplicate_keys(_read(spark, root, "budget_forecast"),
                             ["fiscal_year", "dept", "quarter"], {"budget_sum": "budget_usd"})


def orphan_user_references(spark, root):
    """User ids in key changes and questions that match no account."""
    return QA.orphan_user_references(_read(spark, root, "api_key_changes"),
                                     _read(spark, root, "questions"),
                                     _read(spark, root, "app_users"))


# --- questions --------------------------------------------------------------

def _finance(spark, root):
    return {t: _read(spark, root, t) for t in FINANCE_TABLES}


def screen_questions(spark, root):
    """Accept or reject each question's text and strip the accepted text."""
    return QN.screen_questions(_read(spark, root, "questions"))


def check_table_selection(spark, root):
    """Resolve and check the finance tables each question asks for."""
    return QN.check_table_selection(_read(spark, root, "questions"))


def build_context(spark, root, names=FINANCE_TABLES):
    """The digests turned into the rows of text the question assistant receives."""
    return QN.build_context(spark, _finance(spark, root), names)


def fallback_summary(spark, root):
    """The data-only answer for each accepted question."""
    work = run_dir(spark, "answers")
    context = QA_PLAN.write_context(spark, _finance(spark, root), f"{work}/context")
    return QN.fallback_summary(_read(spark, root, "questions"), context)


def question_answering_fallback(spark, root, log_path: str | None = None,
                                store_label: str = QN.DEFAULT_STORE_LABEL):
    """Answer every question from data summaries and append the audit log."""
    work = run_dir(spark, "answers")
    return QA_PLAN.answer_and_audit(spark, _read(spark, root, "questions"), _finance(spark, root),
                                    work, log_path or f"{work}/query_audit_log", store_label)


def audit_log_append(spark, root, log_path: str | None = None):
    """Answer every question from data summaries and return the audit log written."""
    work = run_dir(spark, "answers")
    log_path = log_path or f"{work}/query_audit_log"
    QA_PLAN.answer_and_audit(spark, _read(spark, root, "questions"), _finance(spark, root),
                             work, log_path)
    return spark.read.parquet(log_path)


def question_activity_by_user_day(spark, root):
    """Questions asked, accepted and rejected per user and day, with the tables used."""
    return QN.activity_by_user_day(_read(spark, root, "questions"))


# --- provider keys and accounts ---------------------------------------------

def key_secret(spark, secret: str | None = None) -> str:
    """The key-encryption secret: the argument, else ``spark.finlake.key_secret``.

    Local sessions without one use a fixed development secret; clusters must
    set it.
    """
    secret = secret or spark.conf.get("spark.finlake.key_secret", None)
    if secret:
        return secret
    if spark.sparkContext.master.startswith("local"):
        return "finlake-local-development-secret"
    raise RuntimeError("set spark.finlake.key_secret or pass a secret")


def validate_key_records(spark, root):
    """Each provider-key change with the first rule it breaks."""
    return KY.validate_key_records(_read(spark, root, "api_key_changes"))


def api_key_settings_sync(spark, root, secret: str | None = None, table_dir: str | None = None):
    """Apply provider-key changes and return the encrypted key table."""
    return KY_PLAN.sync_key_table(spark, _read(spark, root, "api_key_changes"),
                                  _read(spark, root, "app_users"), key_secret(spark, secret),
                                  table_dir or run_dir(spark, "api_keys"))


def api_key_listing(spark, root, secret: str | None = None, listing_secret: str | None = None,
                    table_dir: str | None = None):
    """Stored provider keys, masked, with an invalid marker where the secret does not decrypt them."""
    state = api_key_settings_sync(spark, root, secret, table_dir)
    return KY.key_listing(state, key_secret(spark, listing_secret or secret))


def question_user_keys(spark, root):
    """For each signed-in user's question, the providers with a stored key at that time."""
    checked = KY.checked_changes(_read(spark, root, "api_key_changes"), _read(spark, root, "app_users"))
    return KY.question_user_keys(_read(spark, root, "questions"), KY.applied_changes(checked))


def normalize_emails(spark, root):
    """Each account's email checked as the login form does, normalized when valid."""
    return KY.normalize_emails(_read(spark, root, "app_users"))


# --- prompts, hosted models and ad-hoc SQL ----------------------------------

def build_prompts(spark, root):
    """A system and a user message with its tables' data for each accepted question."""
    work = run_dir(spark, "prompts")
    context = QA_PLAN.write_context(spark, _finance(spark, root), f"{work}/context")
    accepted = QN.screen_and_resolve(_read(spark, root, "questions").dropDuplicates(["question_id"])) \
        .filter("accepted")
    return QN.build_prompts(accepted, context).select("question_id", "user_id", "tables", "messages")


def question_answering_with_models(spark, root, responders=None, server_keys=None, secret: str | None = None,
                                   log_path: str | None = None, retry_delays=MD.RETRY_DELAYS):
    """Answer every accepted question through the caller's responders, else from the data summaries.

    Without responders (the default) every answer is a data summary. Returns
    each answer with its source and the number of calls made for it.
    """
    work = run_dir(spark, "model_answers")
    secret = key_secret(spark, secret)
    questions = _read(spark, root, "questions")
    log = KY.encrypted_log(KY.checked_changes(_read(spark, root, "api_key_changes"), _read(spark, root, "app_users")), secret)
    context = QA_PLAN.write_context(spark, _finance(spark, root), f"{work}/context")
    accepted = QN.answer_questions(questions, context).filter("accepted").select(
        "question_id", "user_id", "accepted", "clean_text", "tables", "answer")
    with_keys = accepted.join(KY.keys_when_asked(questions, log, secret), "question_id", "left")
    MD.answer_with_models(with_keys, context, responders, server_keys, retry_delays).write.parquet(f"{work}/answers")
    answered = spark.read.parquet(f"{work}/answers")
    QA_PLAN.append_audit(spark, answered, log_path or f"{work}/query_audit_log")
    return answered.select("question_id", "user_id", "answer", "source", "calls")


# A caller's query run by the read-only SQL job when none is given: actual and
# budget spend by year and department with subtotals.
DEFAULT_SQL = """
SELECT fiscal_year, dept, sum(actual_usd) AS actual_usd, sum(budget_usd) AS budget_usd
FROM budget_forecast
GROUP BY ROLLUP (fiscal_year, dept)
"""


def read_only_sql(spark, root, sql: str = DEFAULT_SQL, args: dict | None = None):
    """Run a caller's read-only SQL query over the finance tables."""
    return SQ.read_only_sql(spark, sql, _finance(spark, root), args)


def sql_batch(spark, root, statements: dict[str, str]):
    """Run named read-only statements over the finance tables; report which were accepted and their row counts."""
    return SQ.sql_batch(spark, statements, _finance(spark, root))
