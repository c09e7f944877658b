"""CSV extracts: read with a header, bind columns to a table, type them.

Steps a CSV load runs before the constraint checks:

1. :func:`csv_ingest` reads UTF-8 CSV with a header as text columns and binds
   them to the table's load columns by header name, ignoring case, spaces and
   underscores ('FiscalYear' binds to ``fiscal_year``); extra columns are
   dropped. Positional binding is an option for files whose headers are
   unknown. Doubled quotes are unescaped; quoted line breaks need
   ``multi_line=True``, which stops Spark from splitting a file across tasks.
2. :func:`finlake.operators.quality.normalize_nulls` turns null tokens into NULLs.
3. :func:`conform_schema` casts to the declared types (money rounded to cents,
   dates as 'yyyy-MM-dd') and fills defaults only for columns the file does
   not have; a value that does not parse becomes NULL and is listed in
   ``parse_errors`` so the load can reject it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType
from pyspark.sql.utils import AnalysisException

from finlake.schemas import EXTRACTS

# Defaults the tables declare, used only when the file has no such column.
DEFAULTS = {"debit": "0", "credit": "0", "currency": "USD"}


def _norm(name: str) -> str:
    return re.sub(r"[\s_]", "", name).lower()


def load_columns(table: str) -> list[str]:
    return [f.name for f in EXTRACTS[table].fields if f.name != "created_at"]


def csv_ingest(spark: SparkSession, path: str, table: str, bind: str = "name",
               multi_line: bool = False, skip_missing: bool = False) -> DataFrame | None:
    """Text columns of a CSV file bound to ``table``'s load columns.

    With ``skip_missing`` a path that does not exist gives ``None``.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
              .option("inferSchema", False).option("encoding", "UTF-8"))
    try:
        raw = reader.csv(path)
        raw.schema
    except AnalysisException as problem:
        if skip_missing and "PATH_NOT_FOUND" in str(problem):
            return None
        raise
    wanted = load_columns(table)
    if bind == "position":
        pairs = list(zip(raw.columns, wanted))
    elif bind == "name":
        by_norm = {_norm(c): c for c in raw.columns}
        pairs = [(by_norm[_norm(w)], w) for w in wanted if _norm(w) in by_norm]
    else:
        raise ValueError(f"unknown binding {bind!r}")
    return raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in pairs])


def conform_schema(df: DataFrame, table: str, loaded_at=None) -> DataFrame:
    """Cast text columns to ``table``'s declared types; fill defaults for absent columns.

    Adds ``parse_errors``: 'parse:COLUMN' for every non-NULL value that does
    not parse. An explicit NULL stays NULL - defaults apply to absent
    columns only.
    """
    present = set(df.columns)
    cols, errors = [], []
    for f in EXTRACTS[table].fields:
        if f.name not in present:
            if f.name == "created_at":
                value = F.lit(loaded_at).cast(TimestampType()) if loaded_at else F.current_timestamp()
            elif f.name in DEFAULTS:
                value = F.lit(DEFAULTS[f.name]).cast(f.dataType)
            else:
                value = F.lit(None).cast(f.dataType)
            cols.append(value.alias(f.name))
            continue
        raw = F.col(f.name)
        if isinstance(f.dataType, StringType):
            typed = raw
        elif isinstance(f.dataType, DateType):
            typed = F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).cast(DateType())
        else:
            typed = F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})")
        cols.append(typed.alias(f.name))
        if not isinstance(f.dataType, StringType):
            errors.append(F.when(raw.isNotNull() & typed.isNull(), F.lit(f"parse:{f.name}")))
    checks = F.array_compact(F.array(*errors)) if errors else F.array().cast("array<string>")
    return df.select(*cols, checks.alias("parse_errors"))
