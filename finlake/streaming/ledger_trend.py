"""Monthly ledger totals kept current as ledger extract files arrive.

The stream reads new Parquet files with the ledger's declared schema and
keeps one running (debit, credit) total per calendar month in Spark's state
store. There is no watermark: a late line months older than what was seen
still lands in its own month, and the state is one row per month, bounded
by the calendar rather than by the data. Each micro-batch writes the complete
totals as the output table's next version, named by the batch id and the
attempt; a batch re-run after a stop writes a newer version of the same totals,
and the checkpoint makes sure no file is counted twice or skipped. Read the result
with :func:`finlake.sources.tables.read_current`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finlake.functions.text import month_text
from finlake.schemas import GENERAL_LEDGER
from finlake.sources.tables import new_version, write_version


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Running debit and credit per 'yyyy-MM' month (NULL month for undated lines)."""
    grouped = lines.groupBy(F.trunc("txn_date", "month").alias("m")).agg(
        F.sum("debit").cast("decimal(25,2)").alias("total_debit"),
        F.sum("credit").cast("decimal(25,2)").alias("total_credit"))
    return grouped.select(month_text("m").alias("month"), "total_debit", "total_credit")


def start_monthly_trend(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_path: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source_dir``; returns the running query."""
    lines = (spark.readStream.schema(GENERAL_LEDGER)
             .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, output_path, f"{batch_id:012d}-{new_version()}")

    writer = (monthly_totals(lines).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(replace_table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
