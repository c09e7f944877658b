"""Tables in partitions that are read and replaced one by one.

A replacement writes the new partitions into a folder of its own,
``<table>/data/v=<version>/<column>=<value>``, and then a new version of
``<table>/index``, a short list of the folder that holds each partition now.
Readers follow the newest index, so they see all of a replacement or nothing of
it, and the files of every other partition stay as they are. One writer at a
time may change a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from finlake.sources.tables import VERSION_COLUMN, matching_paths, new_version, read_current, write_version


def part_folders(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The folder of each partition, by its ``column=value`` name; empty before the first write."""
    try:
        return {row.part: row.folder for row in read_current(spark, f"{table_dir}/index").collect()}
    except FileNotFoundError:
        return {}


def read_parts(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The table's current rows; ``schema`` includes the partition column, whose filters skip whole folders."""
    folders = part_folders(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{table_dir}/data").parquet(*folders.values())
    return rows.select(*schema.names)


def replace_parts(rows: DataFrame, table_dir: str, column: str, replaced: list) -> None:
    """Make ``rows`` the whole content of the partitions ``replaced``, which may end up without rows."""
    spark = rows.sparkSession
    folder = f"{table_dir}/data/{VERSION_COLUMN}={new_version()}"
    rows.write.partitionBy(column).parquet(folder)
    names = {f"{column}={value}" for value in replaced}
    folders = {part: path for part, path in part_folders(spark, table_dir).items() if part not in names}
    folders |= {path.rsplit("/", 1)[1]: path for path in matching_paths(spark, f"{folder}/{column}=*")}
    write_version(spark.createDataFrame(sorted(folders.items()), "part string, folder string").coalesce(1), f"{table_dir}/index")
