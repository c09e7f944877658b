"""Remove text that already occurred: every byte of a 100-byte string seen earlier.

Sorting all suffixes of a corpus would shuffle each text a hundred times over.
So each 100-byte string is represented by an anchor inside it, the 20 bytes
with the smallest hash: equal strings have equal anchors, and neighbouring
strings mostly share theirs. A Bloom filter of anchors seen at least twice
tells which stretches can repeat at all. Only those are brought together, by
anchor, and their suffixes sorted (``suffixes``).

Where a widespread phrase begins or ends, each document's stretch also holds
text of its own, so one anchor could gather a different stretch from every
document. The strings of such crowded anchors are filtered and brought together
one by one, by a hash of all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm import lines
from finlake.llm.common import stored
from finlake.llm.suffixes import LENGTH, repeated_suffixes

ANCHOR = 20
CHOICES = LENGTH - ANCHOR + 1      # anchors to choose from in each string
BITS_PER_ANCHOR = 8
CHUNK_BYTES = 1 << 20
BUCKET_CHARS = 1 << 23             # characters of text whose stretches meet in one bucket
CROWD = 1 << 13                    # different stretches that may share an anchor
SAMPLED_CROWD = 64                 # how many of them a sample has to show
PIECE_BYTES = 1 << 13              # text is sampled in pieces of this size

_CODES = np.random.default_rng(23).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0xD1342543DE82EF95
_MIX = np.uint64(0xFF51AFD7ED558CCD)

_STRETCH = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("row", "<i8"), ("start", "<i8"), ("count", "<i8")])


def _anchor_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position, built by doubling."""
    power = lambda n: np.uint64(pow(_BASE, n, 1 << 64))
    one = _CODES[raw]
    two = one[:-1] * power(1) + one[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    sixteen = eight[:-8] * power(8) + eight[8:]
    whole = sixteen[:-4] * power(4) + four[16:]
    return (whole ^ (whole >> np.uint64(31))) * _MIX


def _stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor: anchor hash, text, first start in the text, number of starts."""
    ends = np.cumsum([len(text) for text in texts])
    raw = np.frombuffer(b"".join(texts), np.uint8)
    if len(raw) < LENGTH:
        return tuple(np.empty(0, kind) for kind in (np.uint64, np.int64, np.int64, np.int64))
    hashes = _anchor_hashes(raw)
    best = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)   # the leftmost of equal ones
    width = 1
    while 2 * width <= CHOICES:
        best, width = np.minimum(best[:-width], best[width:]), 2 * width
    best = np.minimum(best[:len(best) - (CHOICES - width)], best[CHOICES - width:])
    anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = ends - [len(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), ends - begins)[:len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= ends[owner]
    places, anchor, owner = np.flatnonzero(inside), anchor[inside], owner[inside]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    return hashes[anchor[first]], owner[first], places[first] - begins[owner[first]], np.diff(np.append(first, len(places)))


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    held, first, waiting = [], 0, 0
    for number, text in enumerate(texts):
        held.append((text or "").encode())
        waiting += len(held[-1])
        if waiting >= CHUNK_BYTES or number == len(texts) - 1:
            yield first, held
            held, first, waiting = [], number + 1, 0


def _cut_out(texts: list[bytes], owner: np.ndarray, start: np.ndarray, count: np.ndarray) -> list[bytes]:
    """The text of each stretch."""
    return [texts[o][s:s + c + LENGTH - 1] for o, s, c in zip(owner.tolist(), start.tolist(), count.tolist())]


def _strings(stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of the stretches: a hash of all its bytes, its stretch and its start there."""
    if not stretches:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = np.array([len(text) for text in stretches])
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(stretches)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = (np.cumsum(sizes) - sizes)[owner] + inner
    parts = _anchor_hashes(np.frombuffer(b"".join(stretches), np.uint8))
    whole = np.zeros(len(owner), np.uint64)
    for offset in range(0, LENGTH, ANCHOR):
        whole = (whole ^ (whole >> np.uint64(29))) * _MIX + parts[place + offset]
    return whole, owner, inner


def _crowded_anchors(docs: DataFrame) -> tuple[bytes, int, int]:
    """A filter of the anchors that more than about ``CROWD`` different stretches share, its bits, and how many strings those hold.

    They are judged by a sample of the text. Which anchors the filter holds affects
    only how strings are brought together, never the result, so its size is bounded.
    """
    part = min(1.0, SAMPLED_CROWD / CROWD)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = np.random.default_rng(29)
        for batch in batches:
            for _, texts in _chunks(batch.column(0).to_pylist()):
                pieces = [text[at:at + PIECE_BYTES + LENGTH - 1] for text in texts
                          for at in range(0, len(text), PIECE_BYTES) if chance.random() < part]
                anchor, *where = _stretches(pieces)
                kinds = [crc32(text) for text in _cut_out(pieces, *where)]
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(kinds, pa.int64()), pa.array(where[2])],
                                                 ["hash", "kind", "strings"])

    found = (docs.select("text").mapInArrow(find, "hash long, kind long, strings long")
             .groupBy("hash", "kind").agg(F.sum("strings").alias("strings"))
             .groupBy("hash").agg(F.count("*").alias("kinds"), F.sum("strings").alias("strings"))
             .filter(F.col("kinds") > CROWD * part))
    found = stored(found.select("hash", "strings"), "crowded-anchors")
    anchors, strings = found.agg(F.count("*"), F.coalesce(F.sum("strings"), F.lit(0))).first()
    bits = lines.filter_bits(anchors)
    return lines.twice_seen(found.select(F.explode(F.array("hash", "hash"))), bits), bits, int(strings / part)


def _apart(anchor: np.ndarray, crowded: Broadcast[bytes], bits: int) -> np.ndarray:
    """Which anchors the filter of crowded ones may hold."""
    return lines.in_filter(np.frombuffer(crowded.value, np.uint8), anchor.view(np.int64), bits)


def _hashes(docs: DataFrame, crowded: Broadcast[bytes], crowded_bits: int) -> DataFrame:
    """The anchor of each stretch or, if that is crowded, the hash of each of its strings."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _chunks(batch.column(0).to_pylist()):
                anchor, *where = _stretches(texts)
                apart = _apart(anchor, crowded, crowded_bits)
                single = _strings(_cut_out(texts, *(part[apart] for part in where)))[0]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([anchor[~apart], single]).view(np.int64))], ["hash"])

    return docs.select("text").mapInArrow(find, "hash long")


def _settle(records: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Of stretches in order: which to keep as first of their text, and which repeat an earlier one."""
    seen: dict[bytes, int] = {}
    keep, again = np.zeros(len(records), bool), np.zeros(len(records), bool)
    for number, text in enumerate(texts):
        first = seen.setdefault(text, number)
        keep[number] = first == number
        again[number] = not keep[number] and records[number] != records[first]
    return keep, again


def _joined(records: np.ndarray) -> np.ndarray:
    """Stretches in order, those that continue the one before joined to it."""
    follows = np.zeros(len(records), bool)
    follows[1:] = records["start"][1:] == (records["start"] + records["count"])[:-1]
    for name in ("doc", "row"):
        follows[1:] &= records[name][1:] == records[name][:-1]
    heads = np.flatnonzero(~follows)
    runs = records[heads]
    runs["count"] = np.add.reduceat(records["count"], heads)
    return runs


def _packed(records: np.ndarray, texts: list[bytes], buckets: int) -> Iterator[pa.RecordBatch]:
    """Stretches packed by bucket. Of equal ones only the first goes on; the others are settled."""
    keep, again = _settle(records, texts)
    bucket = (records["anchor"] % np.uint64(buckets)).astype(np.int64)
    order = np.flatnonzero(keep)[np.argsort(bucket[keep], kind="stable")]
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [(n, records[part].tobytes(), b"".join(texts[p] for p in part), False)
            for n in range(buckets) if len(part := order[edges[n]:edges[n + 1]])]
    if again.any():
        rows.append((int(bucket[0]), _joined(records[again]).tobytes(), b"", True))
    if rows:
        kinds = (pa.int32(), pa.binary(), pa.binary(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(part, kind) for part, kind in zip(zip(*rows), kinds)],
                                         ["bucket", "records", "texts", "settled"])


def _covered(records: np.ndarray) -> pd.DataFrame:
    """Runs of repeated starts as one row per document."""
    rows = pd.DataFrame({name: records[name] for name in ("doc", "row", "start", "count")})
    runs = rows.groupby(["doc", "row"])[["start", "count"]].apply(lambda own: own.to_numpy(np.int64).tobytes())
    return runs.rename("runs").reset_index() if len(rows) else pd.DataFrame({"doc": [], "row": [], "runs": []})


def _gathered(docs: DataFrame) -> DataFrame:
    """Stretches that may repeat, packed by the bucket in which equal strings meet."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    context = docs.sparkSession.sparkContext
    anchors, crowded_bits, strings = _crowded_anchors(docs)
    crowded = context.broadcast(anchors)
    bits = lines.filter_bits((2 * size // CHOICES + strings) * BITS_PER_ANCHOR // lines.BITS_PER_LINE)
    seen = context.broadcast(lines.twice_seen(_hashes(docs, crowded, crowded_bits), bits))
    buckets = int(size // BUCKET_CHARS) + 8

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(seen.value, np.uint8)
        for batch in batches:
            ids, keys = (batch.column(n).to_numpy(zero_copy_only=False) for n in (0, 1))
            order = np.lexsort((keys, ids))
            for first, raw in _chunks(batch.column(2).take(pa.array(order)).to_pylist()):
                anchor, owner, start, count = _stretches(raw)
                apart = _apart(anchor, crowded, crowded_bits)
                may = ~apart & lines.in_filter(known, anchor.view(np.int64), bits)
                single, stretch, inner = _strings(_cut_out(raw, owner[apart], start[apart], count[apart]))
                again = lines.in_filter(known, single.view(np.int64), bits)
                stretch = np.flatnonzero(apart)[stretch[again]]
                for anchor, owner, start, count in (
                        (anchor[may], owner[may], start[may], count[may]),
                        (single[again], owner[stretch], start[stretch] + inner[again], np.ones(len(stretch), np.int64))):
                    records = np.empty(len(anchor), _STRETCH)
                    place = order[first + owner]
                    for name, value in zip(_STRETCH.names, (anchor, ids[place], keys[place], start, count)):
                        records[name] = value
                    yield from _packed(records, _cut_out(raw, owner, start, count), buckets)

    return docs.select("_doc", "_row", "text").mapInArrow(gather, "bucket int, records binary, texts binary, settled boolean")


def _repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc, row, runs): the starts of strings that occurred earlier, as packed (start, count) pairs."""

    def sort(group: pd.DataFrame) -> pd.DataFrame:
        settled = np.frombuffer(b"".join(group["records"][group["settled"]]), _STRETCH)
        records = np.frombuffer(b"".join(group["records"][~group["settled"]]), _STRETCH)
        whole = b"".join(group["texts"][~group["settled"]])
        begins = np.cumsum(records["count"] + LENGTH - 1) - (records["count"] + LENGTH - 1)
        order = np.lexsort((records["start"], records["row"], records["doc"]))
        records, begins = records[order], begins[order]
        keep, again = _settle(records, [whole[b:b + c + LENGTH - 1] for b, c in zip(begins.tolist(), records["count"].tolist())])
        _, place, counts = np.unique(records["anchor"][keep], return_inverse=True, return_counts=True)
        left, left_begins = records[keep][counts[place] > 1], begins[keep][counts[place] > 1]
        sizes = left["count"]
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        owner = np.repeat(np.arange(len(left)), sizes)
        repeated = repeated_suffixes(np.frombuffer(whole, np.uint8), left_begins[owner] + inner)
        owner, inner = owner[repeated], inner[repeated]
        heads = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(inner, prepend=-2) != 1))
        partly = left[owner[heads]]
        partly["start"] += inner[heads]
        partly["count"] = np.diff(np.append(heads, len(owner)))
        return _covered(np.concatenate([settled, records[again], partly]))

    return _gathered(docs).groupBy("bucket").applyInPandas(sort, "doc long, row long, runs binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed).

    A byte goes if any 100-byte string covering it also starts earlier: in a
    document with a smaller id, or further left in its own. Texts are UTF-8;
    null is empty, and texts under 100 bytes stay whole. Rows that repeat an id
    with another text count as further documents; rows equal in both are one
    document and get one result. A null id comes first. An empty table stays empty.
    """
    keyed = docs.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))).withColumn("_row", F.xxhash64("text"))
    runs = _repeated_runs(keyed.select("_doc", "_row", "text")).groupBy(F.col("doc").alias("_run_doc"), F.col("row").alias("_run_row")).agg(
        F.collect_list("runs").alias("_runs"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, runs):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            if own is None:
                rows.append((raw.tobytes(), len(raw), 0, 0))
                continue
            pairs = np.frombuffer(b"".join(own), np.int64).reshape(-1, 2)
            edge = np.bincount(pairs[:, 0], minlength=len(raw) + 1) - np.bincount(pairs.sum(axis=1) + LENGTH - 1, minlength=len(raw) + 1)
            gone = np.cumsum(edge)[:len(raw)] > 0
            rows.append((raw[~gone].tobytes(), len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = keyed.join(runs, (F.col("_doc") == F.col("_run_doc")) & F.col("_row").eqNullSafe(F.col("_run_row")), "left")
    result = joined.withColumn("_cut", cut("text", "_runs"))
    for name in ("kept", "n_bytes", "n_removed", "n_spans"):
        result = result.withColumn(name, F.col(f"_cut.{name}"))
    return result.drop("_doc", "_row", "_run_doc", "_run_row", "_runs", "_cut")
