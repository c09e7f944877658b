"""Tables as immutable versions: replace a table without deleting anything.

Parquet folders have no transactions and an in-place overwrite first deletes
the old files, so a reader (or a crash) in between sees a partial table.
Here a table is a folder of versions, ``<table>/v=<version>``: a replacement
writes a new version folder and the table's current state is the newest
version whose write committed. Spark's commit protocol only moves files into
the version folder when the write job commits, so a failed write leaves no
visible version. Old versions stay until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from finlake.session import run_dir

VERSION_COLUMN = "v"


def new_version() -> str:
    """A version label that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, version: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; returns its folder."""
    path = f"{table_dir.rstrip('/')}/{VERSION_COLUMN}={version or new_version()}"
    df.write.parquet(path)
    return path


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match ``pattern``, on whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or ()]


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of the table at ``table_dir``, which may be empty.

    Versions are chosen by folder name and commit marker, so older ones are
    never opened, however many there are.
    """
    committed = matching_paths(spark, f"{table_dir.rstrip('/')}/{VERSION_COLUMN}=*/_SUCCESS")
    if not committed:
        raise FileNotFoundError(f"no committed version of {table_dir}")
    return spark.read.parquet(max(committed).rsplit("/", 1)[0])


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the session's shared folder and read back from there."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
