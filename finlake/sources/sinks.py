"""Writing results: JSON rows for downstream tools and table row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_json(df: DataFrame, as_strings: bool = False) -> DataFrame:
    """One JSON object per row, every column present (NULL as null), times in UTC.

    With ``as_strings`` every value is written as text first (NULL stays
    null), the form prompts use.
    """
    cols = [F.col(c).cast("string").alias(c) for c in df.columns] if as_strings else [F.col(c) for c in df.columns]
    options = {"ignoreNullFields": "false", "timeZone": "UTC",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"}
    return df.select(F.to_json(F.struct(*cols), options).alias("json"))
