"""Helpers the corpus operators share.

Operators take a DataFrame with ``doc_id`` and ``text`` and leave its other
columns alone; a column they add replaces one of the same name. A document is
one row: ``row_key`` tells rows apart even where an id is null or repeated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.session import run_dir
from finlake.sources.extracts import extract_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(extract_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs a re-read and not a recomputation.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for documents whose CRC-32 of the id's text falls in ``part`` of ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's id and text; equal rows share it, and their result."""
    return F.xxhash64(*[F.col(c) for c in columns or ("doc_id", "text")])


def thinned(rows: DataFrame, order: Column, wanted: int) -> DataFrame:
    """About twice ``wanted`` rows (or all, if fewer), chosen by the hash ``order``.

    Followed by an ordered limit, this gives a bounded, repeatable sample
    without every task sending its own first rows to the driver.
    """
    part = min(1.0, (2 * wanted + 100) / max(rows.count(), 1))
    return rows.filter(F.pmod(order, F.lit(1 << 40)) < int(part * (1 << 40)))
