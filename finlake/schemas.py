"""Declared schemas of the finance extracts and of the loaded tables.

Extracts are read with these schemas rather than inferred ones, so a file that
drifts (a column renamed or retyped) fails at the scan instead of producing a
silently different report. Money is ``decimal(15,2)`` throughout: sums stay
exact and come out as ``decimal(25,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

MONEY = DecimalType(15, 2)
PERCENT = DecimalType(8, 4)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GENERAL_LEDGER = _schema(
    ("gl_id", StringType()), ("txn_date", DateType()), ("account_number", IntegerType()),
    ("account_name", StringType()), ("debit", MONEY), ("credit", MONEY),
    ("dept", StringType()), ("cost_center", StringType()), ("description", StringType()),
    ("currency", StringType()), ("created_at", TimestampType()))

ACCOUNTS_PAYABLE = _schema(
    ("ap_id", StringType()), ("vendor", StringType()), ("invoice_date", DateType()),
    ("due_date", DateType()), ("amount", MONEY), ("currency", StringType()),
    ("status", StringType()), ("paid_date", DateType()), ("terms", StringType()),
    ("created_at", TimestampType()))

ACCOUNTS_RECEIVABLE = _schema(
    ("ar_id", StringType()), ("customer", StringType()), ("invoice_date", DateType()),
    ("due_date", DateType()), ("amount", MONEY), ("currency", StringType()),
    ("status", StringType()), ("received_date", DateType()), ("terms", StringType()),
    ("created_at", TimestampType()))

BUDGET_FORECAST = _schema(
    ("fiscal_year", IntegerType()), ("dept", StringType()), ("quarter", IntegerType()),
    ("budget_usd", MONEY), ("forecast_usd", MONEY), ("actual_usd", MONEY),
    ("notes", StringType()), ("created_at", TimestampType()))

EXPENSE_CLAIMS = _schema(
    ("claim_id", StringType()), ("employee_id", StringType()), ("submit_date", DateType()),
    ("category", StringType()), ("description", StringType()), ("amount", MONEY),
    ("currency", StringType()), ("status", StringType()), ("approved_by", StringType()),
    ("pay_date", DateType()), ("created_at", TimestampType()))

APP_USERS = _schema(
    ("user_id", LongType()), ("email", StringType()), ("hashed_password", StringType()),
    ("full_name", StringType()), ("role", StringType()), ("is_active", BooleanType()),
    ("created_at", TimestampType()))

API_KEY_CHANGES = _schema(
    ("change_id", LongType()), ("user_id", LongType()), ("provider", StringType()),
    ("action", StringType()), ("api_key", StringType()), ("model_preference", StringType()),
    ("changed_at", TimestampType()))

QUESTIONS = _schema(
    ("question_id", LongType()), ("user_id", LongType()), ("client_addr", StringType()),
    ("asked_at", TimestampType()), ("received_at", TimestampType()),
    ("query_text", StringType()), ("tables", ArrayType(StringType())))

CHART_OF_ACCOUNTS = _schema(
    ("account_number", IntegerType()), ("account_name", StringType()),
    ("account_class", StringType()), ("is_active", BooleanType()))

ACCOUNT_HISTORY = _schema(
    ("period_id", LongType()), ("account_number", IntegerType()), ("valid_from", DateType()),
    ("account_name", StringType()))

# Stored tables that later runs change in place of replacing them whole.
LEDGER_BY_MONTH = _schema(("id", LongType()), *((f.name, f.dataType) for f in GENERAL_LEDGER.fields), ("month", DateType()))

BUDGET_PLAN = _schema(
    ("id", LongType()), ("fiscal_year", IntegerType()), ("dept", StringType()), ("quarter", IntegerType()),
    ("budget_usd", MONEY), ("forecast_usd", MONEY), ("actual_usd", MONEY), ("variance_usd", MONEY),
    ("variance_pct", PERCENT), ("notes", StringType()), ("created_at", TimestampType()), ("updated_at", TimestampType()))

STORED_KEYS = _schema(
    ("user_id", LongType()), ("provider", StringType()), ("encrypted_key", StringType()), ("masked_key", StringType()),
    ("model_preference", StringType()), ("created_at", TimestampType()), ("updated_at", TimestampType()))

EXTRACTS: dict[str, StructType] = {
    "general_ledger": GENERAL_LEDGER,
    "accounts_payable": ACCOUNTS_PAYABLE,
    "accounts_receivable": ACCOUNTS_RECEIVABLE,
    "budget_forecast": BUDGET_FORECAST,
    "expense_claims": EXPENSE_CLAIMS,
    "app_users": APP_USERS,
    "api_key_changes": API_KEY_CHANGES,
    "questions": QUESTIONS,
    "chart_of_accounts": CHART_OF_ACCOUNTS,
    "account_history": ACCOUNT_HISTORY,
}

# The five tables the question assistant may read, in the order the
# reports list them.
FINANCE_TABLES = ("general_ledger", "accounts_payable", "accounts_receivable",
                  "budget_forecast", "expense_claims")

# Tables are questioned about budget, ledger and expenses when a question
# names no tables.
DEFAULT_QUESTION_TABLES = ("budget_forecast", "general_ledger", "expense_claims")
