"""Column expressions shared by the reports. All are built-in Spark
expressions, so they run inside whole-stage generated code."""

from finlake.functions.money import format_change, format_money
from finlake.functions.secrets import decrypt_column, encrypt_column, mask_column
from finlake.functions.text import month_text, strip_ws, utc_date

__all__ = ["format_change", "format_money", "decrypt_column", "encrypt_column", "mask_column", "month_text", "strip_ws", "utc_date"]
