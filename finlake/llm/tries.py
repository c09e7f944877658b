"""The prefix trie of conversations: which openings they share, and what sharing saves.

A turn becomes a step of 20 bytes, a digest of role and text and the text's
length, so that a conversation is a short byte string whatever its texts hold.
Equal conversations are counted as one string. The strings are sorted and dealt
to parts by range; sorted neighbours share their longest common prefix.

In each part a union-find takes these prefixes from the deepest up: two groups
that meet at a depth become children of one branching node there. A node whose
conversations run on into another part is only counted in part, so the parts
agree on a digest of its prefix, and an aggregate adds up what each one saw.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.llm.common import stored

STEP_BYTES = 20
PART_BYTES = 4 << 20           # steps sorted and joined in one task

_VALUES = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_FOREST = ("part int, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
           "ending string, node string, parent string, parent_conv_id long")


def conversation_steps(turns: DataFrame) -> DataFrame:
    """(conv_id, steps): each conversation's turns as hexadecimal steps, by ``turn``, null first.

    Null roles and texts count as empty. Turns that share a number are put in the
    order of their steps; rows without a conv_id belong to no conversation. Only
    digests are gathered, so a conversation takes some 100 bytes per turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    step = F.concat(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")), F.lpad(F.hex(F.length(text)), 8, "0"))
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(-2 ** 63)).alias("turn"), step.alias("step"))))
    return turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.getField("step").alias("steps"))


def _paths(conversations: DataFrame) -> DataFrame:
    return conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join("steps", "")).alias("path"))


def _shared(left: bytes | None, right: bytes | None) -> int:
    """How many first steps two paths share; -1 where one of them is missing."""
    if left is None or right is None:
        return -1
    depth, least = 0, min(len(left), len(right))
    while depth < least and left[depth:depth + STEP_BYTES] == right[depth:depth + STEP_BYTES]:
        depth += STEP_BYTES
    return depth // STEP_BYTES


def _prefix_keys(path: bytes, depth: int) -> list[str]:
    """A digest of each of the first prefixes of ``path``, from the empty one to ``depth`` steps."""
    digest = hashlib.md5()
    keys = [digest.hexdigest()]
    for at in range(0, depth * STEP_BYTES, STEP_BYTES):
        digest.update(path[at:at + STEP_BYTES])
        keys.append(digest.hexdigest())
    return keys


class _Forest:
    """Nodes over one part of the sorted paths, joined from the deepest shared prefix up.

    All sums count what this part adds: a node or child that the previous part's
    last path already holds is left to that part.
    """

    def __init__(self, paths: list[bytes], convs: list[int], counts: list[int], before: bytes | None, after: bytes | None):
        self.paths, last = paths, len(paths) - 1
        shared = [_shared(before, paths[0]), *(_shared(*paths[at:at + 2]) for at in range(last)), _shared(paths[-1], after)]
        self.seen, self.runs_on = shared[0], shared[-1]      # depths that the parts before and after have too
        self.first_keys, self.last_keys = _prefix_keys(paths[0], self.seen), _prefix_keys(paths[-1], self.runs_on)
        self.group = list(range(len(paths)))                 # union-find over the paths; a group's root is its first path
        self.end = list(range(len(paths)))
        self.conv, self.count = list(convs), list(counts)
        self.depth = [len(path) // STEP_BYTES for path in paths]
        self.leaves = [int(shared[at + 1] < depth) for at, depth in enumerate(self.depth)]
        self.saved, self.children = [0] * len(paths), [0] * len(paths)
        self.node = list(range(len(paths)))                  # each group's topmost node
        self.rows: list[tuple | None] = [None] * len(paths)
        self.parents = [-1] * len(paths)
        for at in sorted(range(1, len(paths)), key=lambda at: (-shared[at], at)):
            self._join(self._find(at - 1), at, shared[at])
        self._climb(0, 0)
        self._close(0)

    def _find(self, at: int) -> int:
        while self.group[at] != at:
            self.group[at] = at = self.group[self.group[at]]
        return at

    def _close(self, at: int) -> None:
        """Write a group's topmost node, which nothing more will join."""
        depth, old = self.depth[at], at == 0 and self.depth[at] <= self.seen
        if depth:
            step = self.paths[at][(depth - 1) * STEP_BYTES:depth * STEP_BYTES]
            self.saved[at] += (self.count[at] - (not old)) * int.from_bytes(step[16:], "big")
        key = (self.first_keys[depth] if old else
               self.last_keys[depth] if self.end[at] == len(self.paths) - 1 and depth <= self.runs_on else None)
        self.rows[self.node[at]] = (depth, self.conv[at], self.count[at], self.children[at], self.leaves[at], self.saved[at], key)

    def _climb(self, at: int, depth: int) -> None:
        """Give a group's topmost node its ancestors up to ``depth``."""
        while self.depth[at] > depth:
            self._close(at)
            self.parents[self.node[at]] = len(self.rows)
            self.node[at] = len(self.rows)
            self.rows.append(None)
            self.parents.append(-1)
            self.children[at] = int(at > 0 or self.depth[at] > self.seen)
            self.depth[at] -= 1

    def _join(self, left: int, right: int, depth: int) -> None:
        """Make two neighbouring groups branches of one node at the depth they share."""
        self._climb(left, depth)
        self._climb(right, depth + 1)
        self._close(right)
        self.parents[self.node[right]] = self.node[left]
        self.children[left] += 1
        self.group[right], self.end[left] = left, self.end[right]
        self.conv[left] = min(self.conv[left], self.conv[right])
        for sums in (self.count, self.leaves, self.saved):
            sums[left] += sums[right]


def _grow(paths: pd.DataFrame, bounds: pd.DataFrame) -> pd.DataFrame:
    """The forest of one part as rows; ``node`` and ``parent`` are set where other parts have them too."""
    paths = paths.sort_values("path")
    forest = _Forest(paths["path"].tolist(), paths["conv_id"].tolist(), paths["n_convs"].tolist(), *bounds[["before", "after"]].iloc[0])
    rows = pd.DataFrame(forest.rows, columns=["depth", *_VALUES, "node"])
    parents = np.array(forest.parents)
    above = rows.iloc[parents].reset_index(drop=True)
    endings = [hashlib.md5(path).hexdigest() for path in forest.paths] + [None] * (len(rows) - len(paths))
    return rows.assign(part=paths["part"].iloc[0], ending=endings, parent=above["node"].where(parents >= 0, None),
                       parent_conv_id=above["conv_id"].astype("Int64").where((parents >= 0) & above["node"].isna(), pd.NA))[
        [field.split()[0] for field in _FOREST.split(", ")]]


def prefix_trie(conversations: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per distinct opening of ``conversations`` (conv_id, steps), from the empty one down.

    conv_id is the smallest conversation that starts so, depth its number of
    turns, and parent_conv_id the conv_id of the opening one turn shorter (null
    at the root). n_convs counts the conversations, n_children the openings one
    turn longer, n_leaves those below that no conversation continues. saved_tokens
    is the text, in characters, that conversations below repeat. ending is set
    where a conversation ends, as in :func:`conversation_ends`.

    Each row is one conversation; one without turns belongs to the root alone,
    one without an id is left out. An empty table gives an empty trie.
    """
    copies = stored(_paths(conversations).groupBy("path").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "openings")
    size = copies.agg(F.sum(F.length("path"))).first()[0] or 0
    parted = stored(copies.repartitionByRange(size // part_bytes + 1, "path").withColumn("part", F.spark_partition_id()), "sorted-openings")
    by_part = Window.orderBy("part")
    bounds = parted.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "part", F.lag("last").over(by_part).alias("before"), F.lead("first").over(by_part).alias("after"))
    forests = stored(parted.groupBy("part").cogroup(bounds.groupBy("part")).applyInPandas(_grow, _FOREST), "forests")

    met = forests.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.max("ending").alias("ending"),
        *(F.sum(value).alias(value) for value in _VALUES[1:]))
    met = stored(met, "shared-nodes")
    names = met.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    by_name = forests.filter("node IS NOT NULL").select("part", F.col("node").alias("parent")).join(names, "parent")
    inner = forests.filter("node IS NULL")
    columns = ["conv_id", "depth", "parent_conv_id", *_VALUES[1:], "ending"]
    return (inner.filter("parent IS NULL").select(columns)
            .union(inner.filter("parent IS NOT NULL").drop("parent_conv_id").join(by_name, ["part", "parent"]).select(columns))
            .union(met.join(names, "parent", "left").select(columns)))


def conversation_ends(conversations: DataFrame) -> DataFrame:
    """(ending, conv_id): the node at which each conversation ends."""
    return _paths(conversations).select(F.md5("path").alias("ending"), "conv_id")


def end_digests(conversations: DataFrame) -> DataFrame:
    """(ending, ends_sha256): SHA-256 of the ids that end at a node, in ascending order, comma-joined.

    The ids stream through the hash in sorted order, so a node at which very
    many conversations end takes no more memory than any other.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending, running = None, None
        for batch in batches:
            done = []
            for key, pairs in groupby(zip(*(column.to_pylist() for column in batch.columns)), lambda pair: pair[0]):
                ids = ",".join(str(conv_id) for _, conv_id in pairs).encode()
                if key == ending:
                    running.update(b"," + ids)
                    continue
                if running:
                    done.append((ending, running.hexdigest()))
                ending, running = key, hashlib.sha256(ids)
            yield pa.RecordBatch.from_arrays([pa.array([pair[at] for pair in done], pa.string()) for at in (0, 1)], ["ending", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([ending]), pa.array([running.hexdigest()])], ["ending", "ends_sha256"])

    return (conversation_ends(conversations).repartition("ending").sortWithinPartitions("ending", "conv_id")
            .mapInArrow(digest, "ending string, ends_sha256 string"))
