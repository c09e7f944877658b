"""White space, UTC dates and month labels.

Spark's ``trim`` removes only spaces and ``\\s`` in Java regexes is ASCII-only.
Question text and form fields are stripped of every Unicode white-space
character instead (the ideographic space U+3000 included, and the four ASCII
information separators U+001C..U+001F that Python's ``str.strip`` also treats
as white space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from finlake.functions.sqltext import WS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space from both ends (NULL stays NULL)."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def month_text(d) -> Column:
    """A date's calendar month as 'yyyy-MM' text."""
    return F.date_format(_col(d), "yyyy-MM")
