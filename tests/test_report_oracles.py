"""Every report with a DuckDB statement matches it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from finlake import jobs
from finlake.operators import aging, budget, digests, expenses, keys, ledger, quality, questions, settlement
from tests.compare import assert_same_rows

# (report job, DuckDB statement, result order is part of the answer)
CASES = {
    "kpi_summary": (jobs.kpi_summary, budget.KPI_SUMMARY_SQL, True),
    "budget_totals": (jobs.budget_totals, budget.BUDGET_TOTALS_SQL, True),
    "budget_forecast_drift": (jobs.budget_forecast_drift, budget.BUDGET_FORECAST_DRIFT_SQL, False),
    "kpi_summary_all_years": (jobs.kpi_summary_all_years, budget.KPI_SUMMARY_ALL_YEARS_SQL, False),
    "null_token_cleanup": (jobs.null_token_cleanup, quality.NULL_TOKEN_CLEANUP_SQL, False),
    "duplicate_invoice_ids": (jobs.duplicate_invoice_ids, quality.DUPLICATE_INVOICE_IDS_SQL, False),
    "gl_duplicate_lines": (jobs.gl_duplicate_lines, quality.GL_DUPLICATE_LINES_SQL, False),
    "budget_duplicate_rows": (jobs.budget_duplicate_rows, quality.BUDGET_DUPLICATE_ROWS_SQL, False),
    "orphan_user_references": (jobs.orphan_user_references, quality.ORPHAN_USER_REFERENCES_SQL, False),
    "check_table_selection": (jobs.check_table_selection, questions.CHECK_TABLE_SELECTION_SQL, False),
    "screen_questions": (jobs.screen_questions, questions.SCREEN_QUESTIONS_SQL, False),
    "question_activity_by_user_day": (jobs.question_activity_by_user_day,
                                      questions.QUESTION_ACTIVITY_BY_USER_DAY_SQL, False),
    "validate_key_records": (jobs.validate_key_records, keys.VALIDATE_KEY_RECORDS_SQL, False),
    "normalize_emails": (jobs.normalize_emails, keys.NORMALIZE_EMAILS_SQL, False),
    "catalog_profile": (jobs.catalog_profile, quality.CATALOG_PROFILE_SQL, False),
    "constraint_violation_report": (jobs.constraint_violation_report,
                                    quality.CONSTRAINT_VIOLATION_REPORT_SQL, False),
    "budget_vs_actual": (jobs.budget_vs_actual, budget.BUDGET_VS_ACTUAL_SQL, False),
    "dept_breakdown": (jobs.dept_breakdown, budget.DEPT_BREAKDOWN_SQL, False),
    "dept_budget_rollup": (jobs.dept_budget_rollup, budget.DEPT_BUDGET_ROLLUP_SQL, True),
    "dept_share": (jobs.dept_share, budget.DEPT_SHARE_SQL, False),
    "yoy_change": (jobs.yoy_change, budget.YOY_CHANGE_SQL, False),
    "over_budget_depts": (jobs.over_budget_depts, budget.OVER_BUDGET_DEPTS_SQL, False),
    "spend_rollup_by_year_dept": (jobs.spend_rollup_by_year_dept,
                                  budget.SPEND_ROLLUP_BY_YEAR_DEPT_SQL, False),
    "ap_aging_report": (jobs.ap_aging_report, aging.AP_AGING_REPORT_SQL, True),
    "ar_aging_report": (jobs.ar_aging_report, aging.AR_AGING_REPORT_SQL, True),
    "ap_aging_detail": (jobs.ap_aging_detail, aging.AP_AGING_DETAIL_SQL, False),
    "ap_aging_by_currency": (jobs.ap_aging_by_currency, aging.AP_AGING_BY_CURRENCY_SQL, False),
    "vendor_aging_matrix": (jobs.vendor_aging_matrix, aging.VENDOR_AGING_MATRIX_SQL, False),
    "customer_aging_matrix": (jobs.customer_aging_matrix, aging.CUSTOMER_AGING_MATRIX_SQL, False),
    "ap_aging_month_ends": (jobs.ap_aging_month_ends, aging.AP_AGING_MONTH_ENDS_SQL, False),
    "overdue_vendors": (jobs.overdue_vendors, aging.OVERDUE_VENDORS_SQL, True),
    "customers_without_open_invoices": (jobs.customers_without_open_invoices,
                                        aging.CUSTOMERS_WITHOUT_OPEN_INVOICES_SQL, False),
    "vendors_billed_not_next_month": (jobs.vendors_billed_not_next_month,
                                      aging.VENDORS_BILLED_NOT_NEXT_MONTH_SQL, False),
    "cash_forecast": (jobs.cash_forecast, settlement.CASH_FORECAST_SQL, False),
    "subledger_reconciliation": (jobs.subledger_reconciliation, settlement.SUBLEDGER_RECONCILIATION_SQL, False),
    "gl_by_name_in_force": (jobs.gl_by_name_in_force, ledger.GL_BY_NAME_IN_FORCE_SQL, False),
    "gl_changes_after_close": (jobs.gl_changes_after_close, ledger.GL_CHANGES_AFTER_CLOSE_SQL, False),
    "forecast_accuracy_by_dept": (jobs.forecast_accuracy_by_dept, budget.FORECAST_ACCURACY_BY_DEPT_SQL, False),
    "ledger_journal_book": (jobs.ledger_journal_book, ledger.JOURNAL_BOOK_SQL, False),
    "balance_sheet_by_month": (jobs.balance_sheet_by_month, ledger.BALANCE_SHEET_SQL, False),
    "vendor_payment_run": (jobs.vendor_payment_run, settlement.VENDOR_PAYMENT_RUN_SQL, False),
    "gl_by_account": (jobs.gl_by_account, ledger.GL_BY_ACCOUNT_SQL, False),
    "gl_by_dept": (jobs.gl_by_dept, ledger.GL_BY_DEPT_SQL, False),
    "gl_monthly_trend": (jobs.gl_monthly_trend, ledger.GL_MONTHLY_TREND_SQL, True),
    "gl_by_cost_center": (jobs.gl_by_cost_center, ledger.GL_BY_COST_CENTER_SQL, False),
    "gl_summary_report": (jobs.gl_summary_report, ledger.GL_SUMMARY_REPORT_SQL, False),
    "income_summary": (jobs.income_summary, ledger.INCOME_SUMMARY_SQL, False),
    "gl_trial_balance": (jobs.gl_trial_balance, ledger.GL_TRIAL_BALANCE_SQL, False),
    "ap_payment_timeliness": (jobs.ap_payment_timeliness, aging.AP_PAYMENT_TIMELINESS_SQL, False),
    "account_running_balance": (jobs.account_running_balance,
                                ledger.ACCOUNT_RUNNING_BALANCE_SQL, False),
    "ledger_vs_budget_by_quarter": (jobs.ledger_vs_budget_by_quarter,
                                    ledger.LEDGER_VS_BUDGET_BY_QUARTER_SQL, False),
    "expenses_by_category": (jobs.expenses_by_category, expenses.EXPENSES_BY_CATEGORY_SQL, False),
    "expenses_by_status": (jobs.expenses_by_status, expenses.EXPENSES_BY_STATUS_SQL, False),
    "expense_summary_report": (jobs.expense_summary_report,
                               expenses.EXPENSE_SUMMARY_REPORT_SQL, False),
    "employee_claim_totals": (jobs.employee_claim_totals, expenses.EMPLOYEE_CLAIM_TOTALS_SQL, False),
    "claims_above_category_average": (jobs.claims_above_category_average,
                                      expenses.CLAIMS_ABOVE_CATEGORY_AVERAGE_SQL, False),
    "claims_paid_turnaround": (jobs.claims_paid_turnaround, expenses.CLAIMS_PAID_TURNAROUND_SQL, False),
    "budget_digest": (jobs.budget_digest, digests.BUDGET_DIGEST_SQL, True),
    "gl_digest": (jobs.gl_digest, digests.GL_DIGEST_SQL, True),
    "ap_digest": (jobs.ap_digest, digests.AP_DIGEST_SQL, True),
    "ar_digest": (jobs.ar_digest, digests.AR_DIGEST_SQL, True),
    "expense_digest": (jobs.expense_digest, digests.EXPENSE_DIGEST_SQL, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=ordered)


@pytest.mark.parametrize("name", ["kpi_summary", "ap_aging_report", "gl_summary_report", "expense_digest",
                                  "ledger_vs_budget_by_quarter", "gl_duplicate_lines", "check_table_selection",
                                  "null_token_cleanup", "orphan_user_references", "budget_duplicate_rows",
                                  "screen_questions", "validate_key_records", "normalize_emails",
                                  "constraint_violation_report", "question_activity_by_user_day",
                                  "budget_forecast_drift", "ledger_journal_book", "balance_sheet_by_month", "vendor_payment_run"])
def test_matches_duckdb_on_odd_rows(spark, data_dir, name):
    job, sql, ordered = CASES[name]
    odd = f"{data_dir}/odd"
    assert_same_rows(job(spark, odd), sql, odd, ordered=ordered)
