"""Answering a table of questions from the finance data, with an audit log.

Steps: screen each question and resolve its tables; compute the five digests
once and write them as the run's context; answer every accepted question from
that context; write the answers once; append one audit row per answered
question of a signed-in user, skipping questions the log already holds.

Writing the context and the answers cuts the lineage: a retried or restarted
step reads what was written instead of recomputing digests or calling
responders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from finlake.operators.questions import (DEFAULT_STORE_LABEL, answer_questions, audit_rows,
                                         build_context)
from finlake.schemas import FINANCE_TABLES

ANSWER_COLUMNS = ("question_id", "user_id", "accepted", "reject_reason", "tables", "answer", "sources")
AUDIT_COLUMNS = ("question_id", "user_id", "query_text", "tables_accessed", "response_summary",
                 "created_at")


def write_context(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Compute the digests once and keep them at ``path`` (a new folder) for the rest of the run."""
    build_context(spark, tables, FINANCE_TABLES).write.parquet(path)
    return spark.read.parquet(path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(log_path)
    except AnalysisException:
        return None


def append_audit(spark: SparkSession, answers: DataFrame, log_path: str) -> None:
    """Append audit rows for questions not yet in the log; existing rows never change.

    The log only grows, so it is never read whole: the lowest and highest
    question id of this run let Parquet statistics skip most of it, and what is
    left is narrowed to the question ids of this run (a semi join the planner can answer by
    broadcasting this run's ids when they are few), and only that small set
    meets the new rows.
    """
    rows = audit_rows(answers)
    existing = read_log(spark, log_path)
    if existing is not None:
        low, high = answers.agg(F.min("question_id"), F.max("question_id")).first()
        near = existing.select("question_id").filter(F.col("question_id").between(low, high))
        seen = near.join(rows.select("question_id"), "question_id", "left_semi")
        rows = rows.join(seen, "question_id", "left_anti")
    rows.select(*AUDIT_COLUMNS).write.mode("append").parquet(log_path)


def answer_and_audit(spark: SparkSession, questions: DataFrame, tables: dict[str, DataFrame],
                     work_dir: str, log_path: str,
                     store_label: str = DEFAULT_STORE_LABEL) -> DataFrame:
    """Answer every question without a model and append the audit log; returns the answers."""
    context = write_context(spark, tables, f"{work_dir}/context")
    answer_questions(questions, context, store_label).write.parquet(f"{work_dir}/answers")
    answers = spark.read.parquet(f"{work_dir}/answers")
    append_audit(spark, answers, log_path)
    return answers.select(*ANSWER_COLUMNS)
