"""Answering questions as they arrive and appending their audit rows exactly once.

The finance digests are computed once each time the stream starts and
written as that run's context (a new folder below ``work_dir``). Each micro-batch answers its questions from that context
and appends audit rows for questions the log does not hold yet. Because the
check reads the log itself, a batch that is replayed after a stop (its rows
already written, its progress not yet committed) finds its own rows and adds
nothing; a question delivered twice, in one batch or two, is logged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from finlake.operators.questions import answer_questions
from finlake.plans.answering import append_audit, write_context
from finlake.schemas import QUESTIONS
from finlake.sources.tables import new_version


def start_audit_stream(spark: SparkSession, source_dir: str, tables: dict[str, DataFrame],
                       work_dir: str, checkpoint_dir: str, log_path: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    context = write_context(spark, tables, f"{work_dir}/context-{new_version()}")
    stream = (spark.readStream.schema(QUESTIONS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        answers = answer_questions(batch, context).persist()
        append_audit(batch.sparkSession, answers, log_path)
        answers.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
