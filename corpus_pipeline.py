"""From raw documents to clean training tokens, in five stages.

Each stage takes what the one before kept, as a written table, and returns the
documents it keeps; the last returns their tokens. Ids are expected to be
unique. Documents with a null id pass the stages like any other, and an empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm import bpe, contamination, language, lines, near_copies
from finlake.llm.common import read_table, stored


def bound_batches(spark: SparkSession, megabytes: int) -> None:
    """Hand Python workers at most about ``megabytes`` of text at a time.

    By default a batch is 10,000 rows, however long their texts. The setting
    stays in the session, as a stage's result is computed after it returns.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text has no letter, so no language, and give unlabelled ones the language found.

    Without any labels there is no language to learn: ``lang`` stays null then.
    """
    bound_batches(spark, 4)
    found = language.identify_languages(docs, language.learn(language.gather_samples(docs))).filter("has_letter")
    known = F.when(F.col("lang_pred") != language.UNDETERMINED, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", known)).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that many documents repeat out of all but the last of them."""
    return lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the largest id of each class of near copies.

    That is the one in which ``drop_boilerplate_lines`` leaves a line they share.
    """
    bound_batches(spark, 16)        # larger ones, as hashes that meet in a batch are not shuffled
    copies = stored(near_copies.near_copy_classes(docs).filter("component_id < doc_id").select("doc_id", "component_id"), "near-copies")
    last = copies.groupBy("component_id").agg(F.max("doc_id").alias("doc_id"))
    others = copies.select("doc_id").union(last.select("component_id")).join(last.select("doc_id"), "doc_id", "left_anti")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = contamination.find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.filter(~F.col("contaminated")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its exact text."""
    bound_batches(spark, 4)
    coded = bpe.decode_documents(bpe.encode_documents(docs))
    return coded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_boilerplate_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
