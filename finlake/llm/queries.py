"""Whole-table jobs: each applies one operator to its table with standard settings.

Every function takes the session and the folder of the tables and returns one
row per document (or per neighbour), with digests in place of long values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm import bpe, contamination, language, lines, near_copies, neighbours, personal, quality, repeats, top_k, toxicity
from finlake.llm.common import held_out, read_table


def _sha256(value) -> F.Column:
    return F.sha2(value, 256)


def documents_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    apart = held_out(F.col("doc_id"), 3, 1)
    scored = quality.score_quality(docs.select("doc_id", "text", "n_chars"), quality.learn_quality(docs, labels.filter(~apart)))
    return scored.select("doc_id", apart.alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def documents_by_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    apart = held_out(F.col("doc_id"), 4, 2)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text", "n_chars"), toxicity.learn_toxicity(docs, labels.filter(~apart)))
    return scored.select("doc_id", apart.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed per document because they occurred earlier, with a digest of those that stay."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", _sha256("kept").alias("kept_sha256"))


def documents_by_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, and its number of shingles."""
    return near_copies.near_copy_classes(read_table(spark, root, "documents"))


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document: counts and a digest of the well-formed spans, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.learn(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal.KINDS), _sha256(listed("pattern_spans")).alias("base_sha256"),
                        listed("spans").alias("spans"))


def documents_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    apart = held_out(F.col("doc_id"), 4, 2)
    model = language.learn(language.gather_samples(docs.filter(~apart)))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", apart.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines counted and dropped per document, with a digest of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def documents_with_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words found per document, and the items they come from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def top_scoring_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, root, "embeddings")
    return top_k.exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def documents_as_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's BPE ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.decode_documents(bpe.encode_documents(docs))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        _sha256(F.array_join("token_ids", " ")).alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"))
