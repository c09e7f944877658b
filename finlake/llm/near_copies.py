"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 75 %; the classes are the connected components.

Distances between unrelated texts are all close to 1, where pivots cannot tell
them apart, so documents first meet by content. Linked sets share many of
their smallest shingle hashes; documents without enough such partners have no
link and leave. Those that stay form groups by their rarest hashes, of which
linked sets share many too: what many texts repeat (a passage, a licence) comes
last, so it ties no groups together. A set also lets go of those it shares so
few with that no link can depend on them. Each group is joined
exactly in the metric space (``regions``), a large one in several tasks. Exact
copies count as one set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.llm.common import stored
from finlake.llm.components import connected_components
from finlake.llm.regions import link_sets
from finlake.llm.shingles import mixed, shingle_sets

PERCENT = 75
EXTRA = 0.1                    # share of its hashes a set must have in common, among the first ones
BUCKET_CHARS = 1 << 23         # characters of text whose hashes meet in one bucket
SLOTS = 1 << 22                # counters that tell common hashes from rare ones
BLOCK = 1 << 12                # counters that are added up together
SLICE = 512                    # sets worked on at a time

PART_HASHES = 1 << 22          # hashes of one group's sets joined in one task: 32 MB, as every further part repeats work
SHARED_SETS = 8                # sets of a larger group that all its parts have in common, about

_ENTRIES = "bucket int, hashes binary, owners binary, met boolean"


def _asked(sizes: np.ndarray) -> np.ndarray:
    """How many of its first hashes a set of each size shares at least with a linked set, whatever that one's size."""
    return np.ceil(sizes * EXTRA).astype(np.int64) * PERCENT // 100


def _first_hashes(values: np.ndarray, starts: np.ndarray, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each set's first hashes, among which linked sets must meet, and their sets' numbers.

    The smallest come first or, with ``levels``, the rarest.
    """
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    length = sizes * (100 - PERCENT) // 100 + np.ceil(sizes * EXTRA).astype(np.int64)
    if levels is not None:
        values = values[np.argsort(owner * 256 + levels[_slots(values)], kind="stable")]
    first = np.arange(len(values)) - starts[owner] < length[owner]
    return values[first], owner[first]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) & (SLOTS - 1)


def _meet(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by hash; also tells each group's first place and which entries share their hash."""
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    fresh = np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) != 0
    heads = np.flatnonzero(fresh)
    shared = np.repeat(np.diff(np.append(heads, len(hashes))) > 1, np.diff(np.append(heads, len(hashes))))
    return hashes, owners, heads, shared


def _entry_rows(hashes: np.ndarray, owners: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes, bool]]:
    """Sorted entries by bucket, a range of hashes."""
    edges = np.searchsorted(hashes, (np.arange(buckets, dtype=np.float64) * (2.0 ** 64 / buckets)).astype(np.uint64))
    for bucket, (at, end) in enumerate(zip(edges, [*edges[1:], len(hashes)])):
        if end > at:
            yield bucket, hashes[at:end].tobytes(), owners[at:end].tobytes(), False


def _batch(rows: list[tuple[int, bytes, bytes, bool]]) -> Iterator[pa.RecordBatch]:
    if rows:
        kinds = (pa.int32(), pa.binary(), pa.binary(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(part, kind) for part, kind in zip(zip(*rows), kinds)],
                                         ["bucket", "hashes", "owners", "met"])


def _in_blocks(blocks: int, keys: np.ndarray, *more: np.ndarray) -> Iterator[tuple]:
    """Equally long arrays dealt over ``blocks`` by the hash of ``keys``, one row a block."""
    block = (mixed(keys.view(np.uint64)) % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    edges = np.searchsorted(block[order], np.arange(blocks + 1))
    for number, (at, end) in enumerate(zip(edges, edges[1:])):
        if end > at:
            yield number, *(values[order[at:end]].tobytes() for values in (keys, *more))


def _partner_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """(row, partners): how many of a document's first hashes other documents have too.

    Hashes that meet inside a batch are settled there, and only one entry of
    each goes on, so a passage in a third of all documents is shuffled once per
    batch. A bucket hands on its counts in a few blocks, not one row a document.
    """
    blocks = 32 + buckets // 16

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts = [(part, first + own) for first, values, starts in shingle_sets(batch.column(1).to_pylist())
                     for part, own in [_first_hashes(values, starts)]]
            if not parts:
                continue
            hashes, owners, heads, shared = _meet(np.concatenate([p for p, _ in parts]), ids[np.concatenate([o for _, o in parts])])
            met, counts = np.unique(owners[shared], return_counts=True)
            rows = list(_entry_rows(hashes[heads], owners[heads], buckets))
            yield from _batch([*rows, ((number * 7919 + int(ids[0])) % buckets, counts.tobytes(), met.tobytes(), True)])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        read = lambda column, rows, kind: np.frombuffer(b"".join(group[column][rows]), kind)
        _, owners, _, shared = _meet(read("hashes", ~group["met"], np.uint64), read("owners", ~group["met"], np.int64))
        owners = np.concatenate([owners[shared], read("owners", group["met"], np.int64)])
        each = np.concatenate([np.ones(int(shared.sum()), np.int64), read("hashes", group["met"], np.int64)])
        return pd.DataFrame(_in_blocks(blocks, *_summed(owners, each)), columns=["block", "rows", "partners"])

    def total(group: pd.DataFrame) -> pd.DataFrame:
        rows, partners = _summed(*(np.frombuffer(b"".join(group[column]), np.int64) for column in ("rows", "partners")))
        return pd.DataFrame({"row": rows, "partners": partners})

    return (docs.select("_row", "text").mapInArrow(describe, _ENTRIES).groupBy("bucket").applyInPandas(count, "block int, rows binary, partners binary")
            .groupBy("block").applyInPandas(total, "row long, partners long"))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and the sum of each one's values."""
    found, places = np.unique(keys, return_inverse=True)
    return found, np.bincount(places, values, len(found)).astype(np.int64)


def _profiles(docs: DataFrame, partners: DataFrame) -> DataFrame:
    """(doc, size, node, members): each document's set size and digest, and the set if it may have links."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, count = batch.column(0), batch.column(2).to_numpy(zero_copy_only=False)
            known = set()
            for first, values, starts in shingle_sets(batch.column(1).to_pylist()):
                sizes = np.diff(starts)
                rows = []
                open_to = (count[first:first + len(sizes)] >= _asked(sizes)) & (sizes > 0)
                for number, size in enumerate(sizes.tolist()):
                    members = values[starts[number]:starts[number + 1]].tobytes()
                    node = hashlib.blake2b(members, digest_size=16).digest()
                    rows.append((size, node if size else None, members if open_to[number] and node not in known else None))
                    known.add(node)
                size, node, members = zip(*rows)
                yield pa.RecordBatch.from_arrays([ids.slice(first, len(rows)), pa.array(size, pa.int64()), pa.array(node, pa.binary()),
                                                  pa.array(members, pa.binary())], ["doc_id", "size", "node", "members"])

    joined = docs.join(partners, F.col("_row") == F.col("row"), "left").select("doc_id", "text", F.coalesce("partners", F.lit(0)).alias("partners"))
    return joined.mapInArrow(describe, "doc_id long, size long, node binary, members binary").withColumn("place", F.monotonically_increasing_id())


def _levels(nodes: DataFrame) -> bytes:
    """How common the hashes of each slot are, in quarter powers of two.

    Hashes that share a slot are counted together. That only changes the order
    in which sets are compared, so a fixed number of slots will do.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                hashes = np.frombuffer(b"".join(batch.column(0).slice(at, SLICE).to_pylist()), np.uint64)
                slots, more = np.unique(_slots(hashes), return_counts=True)
                counts[slots] += more.astype(np.uint32)
        blocks = counts.reshape(-1, BLOCK)
        for number in np.flatnonzero(blocks.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([blocks[number].tobytes()], pa.binary())], ["block", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.frombuffer(b"".join(group["counts"]), np.uint32).reshape(-1, BLOCK).sum(axis=0, dtype=np.float64)
        return pd.DataFrame({"block": group["block"][:1], "levels": [(4 * np.log2(counts + 1)).astype(np.uint8).tobytes()]})

    levels = np.zeros((SLOTS // BLOCK, BLOCK), np.uint8)
    added = nodes.select("members").mapInArrow(count, "block int, counts binary").groupBy("block").applyInPandas(add, "block int, levels binary")
    for row in added.toLocalIterator():
        levels[row["block"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.tobytes()


def _met_hashes(nodes: DataFrame, buckets: int) -> DataFrame:
    """(block, a, b, met): how many of its rarest hashes each set ``a`` shares with ``b``, the first set that has them.

    Two sets share hashes in many buckets, so a bucket hands on its counts in a
    few blocks; all those of a set are in the same one. What a set asks for is
    given as its edge to itself.
    """
    blocks = 32 + buckets // 16
    common = nodes.sparkSession.sparkContext.broadcast(_levels(nodes))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.frombuffer(common.value, np.uint8)
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(zero_copy_only=False), []
            for at in range(0, batch.num_rows, SLICE):
                sets = [np.frombuffer(own, np.uint64) for own in batch.column(1).slice(at, SLICE).to_pylist()]
                values, owner = _first_hashes(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(own) for own in sets])]), levels)
                parts.append((values, ids[at + owner]))
            if parts:
                hashes, owners, *_ = _meet(np.concatenate([p for p, _ in parts]), np.concatenate([o for _, o in parts]))
                asked = _asked(batch.column(2).to_numpy(zero_copy_only=False))
                yield from _batch([*_entry_rows(hashes, owners, buckets), (int(ids[0]) % buckets, asked.tobytes(), ids.tobytes(), True)])

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        read = lambda column, rows, kind: np.frombuffer(b"".join(group[column][rows]), kind)
        _, owners, heads, shared = _meet(read("hashes", ~group["met"], np.uint64), read("owners", ~group["met"], np.int64))
        first = np.repeat(owners[heads], np.diff(np.append(heads, len(owners))))
        met = pd.DataFrame({"a": owners[shared], "b": first[shared]}).query("a != b").groupby(["a", "b"], as_index=False).size()
        sets, asked = read("owners", group["met"], np.int64), read("hashes", group["met"], np.int64)
        columns = zip((met["a"], met["b"], met["size"]), (sets, sets, asked))
        return pd.DataFrame(_in_blocks(blocks, *(np.concatenate(pair) for pair in columns)), columns=["block", "a", "b", "met"])

    return nodes.select("id", "members", "size").mapInArrow(describe, _ENTRIES).groupBy("bucket").applyInPandas(connect, "block int, a binary, b binary, met binary")


def _meetings(nodes: DataFrame, buckets: int) -> DataFrame:
    """Edges (a, b) that connect all linked sets, each to the first set its rarest hashes meet in.

    A set drops the edges with the fewest common hashes while their sum stays
    below half of what it shares with any linked set. Two linked sets then keep
    at least one common hash, and so a common first set.
    """

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        edges = pd.DataFrame({column: np.frombuffer(b"".join(group[column]), np.int64) for column in ("a", "b", "met")})
        own = edges["a"] == edges["b"]
        asked = edges[own].drop_duplicates("a").set_index("a")["met"]
        edges = edges[~own].groupby(["a", "b"], as_index=False)["met"].sum().sort_values(["a", "met", "b"])
        return edges.loc[edges.groupby("a")["met"].cumsum() * 2 >= edges["a"].map(asked), ["a", "b"]]

    return _met_hashes(nodes, buckets).groupBy("block").applyInPandas(choose, "a long, b long")


_LINKED = "id long, node binary, root long, root_node binary, split boolean"


def _link(group: pd.DataFrame) -> pd.DataFrame:
    """Each set of a part with the first one it is connected with; equal ``known`` values are connected already."""
    group = group.drop_duplicates("node").sort_values("node", ignore_index=True)
    labels = link_sets([np.frombuffer(own, np.uint64) for own in group["members"]], PERCENT, group["known"].to_numpy())
    return pd.DataFrame({"id": group["id"], "node": group["node"], "root": group["id"].to_numpy()[labels],
                         "root_node": group["node"].to_numpy()[labels], "split": group["split"]})


def _blocks(size: str) -> Column:
    return F.ceil(F.col(size) / PART_HASHES).cast("int")


def _joined(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, root) for every set linked with another one: the sets of each group, joined exactly.

    A group of more than ``PART_HASHES`` hashes is dealt over several tasks. A
    few of its sets go to every part, so the parts of a dense group connect
    through them. Only sets still apart from the largest class then have links
    to look for, and meet all others block by block.
    """
    placed = nodes.join(groups.select(F.col("node").alias("id"), "component"), "id")
    weights = placed.groupBy("component").agg(F.sum("size").alias("weight"), F.count("*").alias("sets"))
    large = stored(weights.select("component", "sets", _blocks("weight").alias("parts")).filter("parts > 1"), "large-groups")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    shared = F.pmod(F.xxhash64("id", F.lit(1)), F.col("sets")) < SHARED_SETS
    dealt = placed.join(large, "component", "left").select(
        "component", "id", "node", "members", F.col("id").alias("known"), F.col("parts").isNotNull().alias("split"),
        F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).when(shared, every).otherwise(F.array(part))).alias("part"))
    linked = stored(dealt.groupBy("component", "part").applyInPandas(_link, _LINKED), "linked-sets")
    whole = linked.filter("NOT split AND node != root_node").select("node", F.col("root_node").alias("root"))
    if large.isEmpty():
        return whole

    links = linked.filter("split").select(F.col("id").alias("a"), F.col("root").alias("b"))
    known = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("known"))
    split = placed.join(large, "component").join(known, "id")
    classes = split.groupBy("component", "parts", "known").agg(F.sum("size").alias("weight"), F.count("*").alias("n"))
    apart = (classes.groupBy("component", "parts").agg(F.max_by("known", F.struct("n", "known")).alias("main"), F.sum("weight").alias("all"),
                                                       F.max_by("weight", F.struct("n", "known")).alias("most"))
             .withColumn("rest", F.col("all") - F.col("most")).select("component", "main", _blocks("rest").alias("blocks")).filter("blocks > 0"))
    apart = stored(apart, "groups-apart")
    if not apart.isEmpty():
        block = F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks")).cast("int")
        pair = lambda own, other: F.struct(own.alias("part"), other.alias("block"))
        own = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: pair(part, other))
        asked = F.when(F.col("known") != F.col("main"), F.transform(every, lambda other: pair(other, block))).otherwise(F.array().cast(
            "array<struct<part:int,block:int>>"))
        met = split.join(apart, "component").select("component", "id", "node", "members", "known", F.lit(True).alias("split"),
                                                    F.explode(F.array_distinct(F.concat(own, asked))).alias("at"))
        more = met.groupBy("component", "at").applyInPandas(_link, _LINKED).select(F.col("id").alias("a"), F.col("root").alias("b"))
        known = connected_components(links.union(more)).select(F.col("node").alias("id"), F.col("component").alias("known"))
    named = linked.filter("split").select("id", "node").distinct().join(known, "id")
    return whole.union(named.select("node", F.unhex(F.hex("known"))))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``.

    ``component_id`` is the smallest doc_id of the documents reachable by
    links. Texts of fewer than five words are one shingle as a whole; null
    texts and texts without words have no shingles and are linked with nothing.
    Rows that repeat an id are documents of their own; null ids count last.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("_row", F.coalesce("doc_id", F.xxhash64("text")))
    chars = keyed.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = int(chars // BUCKET_CHARS) + 8
    profiles = stored(_profiles(keyed, _partner_counts(keyed, buckets)), "set-profiles")
    sets = profiles.filter("members IS NOT NULL")
    chosen = sets.groupBy("node").agg(F.min("place").alias("place"))
    nodes = stored(sets.join(chosen, ["node", "place"], "left_semi").select(F.xxhash64("node").alias("id"), "node", "size", "members"), "distinct-sets")
    groups = connected_components(stored(_meetings(nodes, buckets), "meetings"))
    roots = _joined(nodes, groups)
    placed = profiles.select("doc_id", "size", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = stored(placed.select("doc_id", "size", "root"), "set-roots")
    least = placed.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
