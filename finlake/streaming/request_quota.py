"""Questions per client address and clock minute, from the question stream.

Each question id counts once even when delivered twice, however late, so the
result equals the count over the whole table. Copies of a question share
``asked_at``: the ids counted so far are kept in a table partitioned by that
day, and a batch is compared only with the days it touches. The stream itself
holds no state, so its memory follows the batch and not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from finlake.functions.text import utc_date
from finlake.schemas import QUESTIONS
from finlake.sources.tables import new_version


def _over_limit(requests: str, limit: int):
    return F.greatest(F.col(requests) - F.lit(limit), F.lit(0)).cast("long").alias("over_limit")


def window_counts(questions: DataFrame, limit: int = 10, window: str = "1 minute") -> DataFrame:
    """``client_addr, window_start, requests, over_limit`` over distinct questions."""
    counts = questions.groupBy("client_addr", F.window("asked_at", window).alias("w")).count()
    return counts.select("client_addr", F.col("w.start").alias("window_start"),
                         F.col("count").alias("requests"), _over_limit("count", limit))


def request_quota(questions: DataFrame, limit: int = 10, window: str = "1 minute") -> DataFrame:
    """Batch form: the same counts over a table of questions."""
    return window_counts(questions.dropDuplicates(["question_id"]), limit, window)


def _not_counted(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """The batch's questions that no earlier batch has counted, with their ``day``."""
    questions = batch.dropDuplicates(["question_id"]).withColumn("day", utc_date("asked_at"))
    try:
        seen = batch.sparkSession.read.parquet(seen_path)
    except AnalysisException:
        return questions
    days = [row.day for row in questions.select("day").distinct().collect()]
    before = seen.filter(F.col("day").isin(days) & (F.col("batch") < batch_id))
    return questions.join(before.select("question_id"), "question_id", "left_anti")


def start_request_quota(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_path: str,
                        window: str = "1 minute", files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream; read its result with :func:`read_request_quota`.

    Each micro-batch adds its own counts under ``counts/batch=<id>``. A batch
    run again after a stop writes a new attempt, which replaces the earlier one
    for readers, and ignores the ids it had marked itself.
    """
    stream = spark.readStream.schema(QUESTIONS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def count(batch: DataFrame, batch_id: int) -> None:
        fresh = _not_counted(batch, batch_id, f"{output_path}/seen")
        window_counts(fresh, window=window).drop("over_limit").write.parquet(
            f"{output_path}/counts/batch={batch_id:012d}/attempt={new_version()}")
        (fresh.select("question_id", F.lit(batch_id).cast("long").alias("batch"), "day")
         .write.mode("append").partitionBy("day").parquet(f"{output_path}/seen"))

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(count)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_request_quota(spark: SparkSession, output_path: str, limit: int = 10) -> DataFrame:
    """Current counts per (client, window): the sum over batches, each by its newest attempt."""
    counts = spark.read.parquet(f"{output_path}/counts")
    newest = counts.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    sums = counts.join(newest, ["batch", "attempt"]).groupBy("client_addr", "window_start").agg(F.sum("requests").alias("requests"))
    return sums.select("client_addr", "window_start", "requests", _over_limit("requests", limit))
