"""Small hand-built tables for unit tests, typed with the extract schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from finlake.schemas import EXTRACTS

TS = dt.datetime(2025, 7, 1, 12, 0, 0)


def table(spark, name, rows):
    """Rows given as dicts (missing columns are NULL) -> DataFrame with the extract schema."""
    schema = EXTRACTS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def budget_rows():
    """Budget rows with a zero budget, an empty following year and a prior year."""
    def row(year, dept, q, b, f, a):
        return {"fiscal_year": year, "dept": dept, "quarter": q, "budget_usd": D(b),
                "forecast_usd": D(f), "actual_usd": D(a), "created_at": TS}
    return [row(2024, "Ops", 1, 1000, 1000, 800), row(2025, "Lab", 1, 3000, 900, 1515),
            row(2025, "Lab", 2, 500, 500, 500), row(2025, "Ops", 1, 1000, 1100, 1200.50),
            row(2025, "Ops", 2, 0, 0, 50)]
