"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm.common import stored

HUBS = 512      # no more nodes than this have their edges joined by broadcast


def _with_least(edges: DataFrame, rows: int) -> DataFrame:
    """``edges``, at most ``rows``, with ``low``, the smallest ``b`` of their ``a``.

    Nodes with over a 512th of all edges number at most 512. Their ``low`` is
    broadcast, and their edges stay spread over all tasks by a key of their own.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("edges"))
    hubs = F.broadcast(least.filter(F.col("edges") > rows // HUBS).select("a", F.col("low").alias("hub_low")))
    key = F.when(F.col("hub_low").isNull(), F.col("a")).otherwise(F.xxhash64("a", "b"))
    return edges.join(hubs, "a", "left").withColumn("key", key).join(least.select(F.col("a").alias("key"), "low"), "key", "left").select(
        "a", "b", F.coalesce("hub_low", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long), components named by their smallest node.

    Alternates two steps that keep the components and flatten them: every node
    hands its smallest neighbour to its larger ones, then to its smaller ones.
    The number of passes grows with the logarithm of the graph's size; each
    starts from a written table. An edge from a node to itself names it only.
    """
    nodes = edges.select("a").union(edges.select("b")).distinct()
    current = stored(edges.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "edges")
    measure = lambda: current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    state, before = measure(), None
    while state != before:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        spread = _with_least(both, 2 * state[0]).filter("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        joined = _with_least(spread, state[0])
        flat = joined.select(F.when(F.col("b") != F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("low").alias("b")).distinct()
        current = stored(flat, "edges")
        before, state = state, measure()
    return nodes.join(current.select(F.col("a"), F.col("b").alias("component")), "a", "left").select(
        F.col("a").alias("node"), F.coalesce("component", "a").alias("component"))
