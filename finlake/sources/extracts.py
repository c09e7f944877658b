"""Read finance extracts with their declared schemas.

An extract ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
Parquet files). Reads are lazy; Catalyst prunes the columns a report uses and
pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlake.schemas import EXTRACTS


def extract_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return spark.read.schema(EXTRACTS[name]).parquet(extract_path(root, name))
