"""Money and percent changes as dashboard text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_money(c, style: str = "kpi") -> Column:
    """Money as dashboard text.

    * ``kpi``: '$', whole dollars rounded half-even, thousands commas, the sign
      after the symbol: -1234.50 -> '$-1,234'.
    * ``report``: half away from zero, sign first: -1234.50 -> '-$1,235'.
    * ``thousands``: whole thousands with a 'k': 12345 -> '$12k'.
    """
    c = _col(c)
    if style == "kpi":
        return F.concat(F.lit("$"), F.format_number(c.cast("decimal(38,2)"), 0))
    if style == "report":
        whole = F.round(c.cast("decimal(38,2)"), 0)
        text = F.concat(F.lit("$"), F.format_number(F.abs(whole), 0))
        return F.when(whole < 0, F.concat(F.lit("-"), text)).otherwise(text)
    if style == "thousands":
        return F.concat(F.lit("$"), F.round(c.cast("decimal(38,2)") / 1000, 0).cast("decimal(38,0)")
                        .cast("string"), F.lit("k"))
    raise ValueError(f"unknown money style {style!r}")


def format_change(pct, plus_on_zero: bool) -> Column:
    """Signed percentage text to one place, and its trend.

    Returns a struct ``(text, trend)``: trend is 'up', 'flat' or 'down'. Zero is
    '0.0%' on KPI cards (``plus_on_zero=False``) and '+0.0%' in tables.
    A negative value that rounds to zero keeps its minus sign ('-0.0%').
    """
    pct = _col(pct).cast("decimal(38,8)")
    magnitude = F.round(F.abs(pct), 1).cast("decimal(38,1)").cast("string")
    positive_sign = F.lit("+") if plus_on_zero else F.when(pct > 0, F.lit("+")).otherwise(F.lit(""))
    text = F.when(pct < 0, F.concat(F.lit("-"), magnitude, F.lit("%"))) \
        .otherwise(F.concat(positive_sign, magnitude, F.lit("%")))
    trend = F.when(pct > 0, "up").when(pct < 0, "down").otherwise("flat")
    return F.struct(text.alias("text"), trend.alias("trend"))
