"""Quality classifier: a factorisation machine over words, structure statistics and metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finlake.llm import factorisation

TRAIN_DOCS = 4_000       # structure tells quality apart after few examples


def learn_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAIN_DOCS) -> factorisation.Machine:
    """Learn from ``labels.quality`` (1: good) of at most ``max_docs`` documents."""
    return factorisation.learn(docs, labels, "quality", max_docs=max_docs)


def score_quality(docs: DataFrame, machine: factorisation.Machine) -> DataFrame:
    """``docs`` with ``quality``, the probability that a whole text is good (null and empty texts too)."""
    return factorisation.score(docs, machine, "quality")
