"""Toxicity classifier: a factorisation machine over hashed terms.

Pairs of terms have weights of their own, so an insult next to the mention of
a group can count for more than the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from finlake.llm import factorisation


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = factorisation.TRAIN_DOCS) -> factorisation.Machine:
    """Learn from ``labels.toxic`` (1: toxic) of at most ``max_docs`` documents."""
    return factorisation.learn(docs, labels, "toxic", structure=False, max_docs=max_docs)


def score_toxicity(docs: DataFrame, machine: factorisation.Machine) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a whole text is toxic (null and empty texts too)."""
    return factorisation.score(docs, machine, "toxicity", structure=False)
