"""SQL text of the shared expressions.

Building a Column through the DataFrame DSL costs one JVM round trip per
call; a whole expression written as SQL text and parsed once with
``F.expr`` costs one. Reports use these snippets for their per-row
arithmetic. Arguments are SQL expressions (usually column names).
"""

from __future__ import annotations

import datetime as dt
import re


def pct_decimal(value: str, base: str) -> str:
    """Exact decimal (value - base) / base * 100; 0 when base is 0."""
    return f"CASE WHEN {base} <> 0 THEN ({value} - {base}) * 100 / {base} ELSE 0 END"


def pct_double(value: str, base: str) -> str:
    """Unrounded percentage as a double; 0.0 when base is 0 or NULL."""
    return (f"CASE WHEN {base} <> 0 THEN CAST({value} - {base} AS DOUBLE) / CAST({base} AS DOUBLE) * 100.0 "
            f"ELSE 0.0 END")


def rounded_pct(value: str, base: str, places: int, half_even: bool) -> str:
    fn = "bround" if half_even else "round"
    return f"CAST({fn}({pct_decimal(value, base)}, {places}) AS DOUBLE)"


def money_kpi(value: str) -> str:
    """'$', whole dollars rounded half-even with thousands commas, sign after '$'."""
    return f"concat('$', format_number(CAST({value} AS DECIMAL(38,2)), 0))"


def sum_money(column: str) -> str:
    return f"CAST(sum({column}) AS DECIMAL(25,2))"


def sum0_money(expr: str) -> str:
    """A money sum that is 0 over no rows or only NULLs."""
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(25,2))"


def date_literal(d) -> str:
    """A date or 'yyyy-MM-dd' text as a DATE literal; other text is taken as an expression."""
    if isinstance(d, dt.date):
        return f"DATE '{d.isoformat()}'"
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", str(d)):
        return f"DATE '{d}'"
    return str(d)


# Aging buckets of open invoices in report order; the settled label ('Paid' for
# payables, 'Collected' for receivables) comes last.
OPEN_BUCKETS = ("Current", "1-30 days", "31-60 days", "61-90 days", "90+ days")


def aging_bucket(status: str, due_date: str, as_of: str, settled: str = "Paid") -> str:
    """First match: status exactly 'Paid' -> settled label; due on/after as_of -> 'Current';
    then days late up to 30, 60, 90; otherwise (and for NULL due dates) '90+ days'."""
    late = f"datediff({as_of}, {due_date})"
    return (f"CASE WHEN {status} = 'Paid' THEN '{settled}' "
            f"WHEN {due_date} >= {as_of} THEN 'Current' "
            f"WHEN {late} <= 30 THEN '1-30 days' WHEN {late} <= 60 THEN '31-60 days' "
            f"WHEN {late} <= 90 THEN '61-90 days' ELSE '90+ days' END")


def bucket_rank(bucket: str) -> str:
    """Position of a bucket in report order (the settled bucket last)."""
    ranks = " ".join(f"WHEN '{label}' THEN {rank}" for rank, label in enumerate(OPEN_BUCKETS))
    return f"CASE {bucket} {ranks} ELSE {len(OPEN_BUCKETS)} END"


def string_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# One white-space character: Unicode White_Space plus U+001C..U+001F, which
# Python's str.strip also removes.
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def strip_ws(column: str) -> str:
    """Remove Unicode white space from both ends."""
    return f"regexp_replace({column}, {string_literal(f'^{WS}+|{WS}+$')}, '')"
