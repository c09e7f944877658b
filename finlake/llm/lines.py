"""Drop lines that many documents repeat, with two Bloom filters in front.

One filter remembers the hashes seen at least once, the other those seen at
least twice. Each task fills its own pair; merging two pairs also moves what
both have seen once into the second filter. Only lines the second filter
suspects are shuffled, to be counted exactly. A false suspicion costs a
shuffled row and never a wrong result, so the filter's size can be bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.llm.common import ascii_lower, stored

MIN_DOCS = 3
MIN_CHARS = 20
HOLDER_SHARES = 16       # tasks among which the documents of one line are dealt
BITS_PER_LINE = 16
MAX_FILTER_BITS = 1 << 30      # 128 MB, the most that is ever broadcast
BLOCK_BYTES = 1 << 14

_BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without outer blanks, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(_BLANKS)))


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def filter_bits(lines: int) -> int:
    """A power of two with room for ``lines`` hashes, up to the fixed bound."""
    return min(MAX_FILTER_BITS, max(BLOCK_BYTES * 8, 1 << int(lines * BITS_PER_LINE).bit_length()))


def _probes(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = hashes.view(np.uint64)
    return hashes & np.uint64(bits - 1), (hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) & np.uint64(bits - 1)


def _mark(bitmap: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def _marked(bitmap: np.ndarray, probes) -> np.ndarray:
    found = [bitmap[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8) & 1 for p in probes]
    return (found[0] & found[1]).astype(bool)


def in_filter(bitmap: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Which hashes a filter of ``bits`` bits may hold."""
    return _marked(bitmap, _probes(hashes, bits))


def _blocks(filters: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for number, (once, twice) in filters.items():
        yield pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int32()), "once": [once.tobytes()], "twice": [twice.tobytes()]})


def twice_seen(hashes: DataFrame, bits: int) -> bytes:
    """The filter of hashes found in at least two rows of ``hashes`` (one long column)."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            values, counts = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_counts=True)
            again = _marked(once, _probes(values, bits)) | (counts > 1)
            for probe in _probes(values[again], bits):
                _mark(twice, probe)
            for probe in _probes(values, bits):
                _mark(once, probe)
        rows = once.reshape(-1, BLOCK_BYTES), twice.reshape(-1, BLOCK_BYTES)
        yield from _blocks({int(n): (rows[0][n], rows[1][n]) for n in np.flatnonzero(rows[0].any(axis=1))})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for number, *pair in zip(*(column.to_pylist() for column in batch.columns)):
                once, twice = (np.frombuffer(part, np.uint8) for part in pair)
                if number in merged:
                    before = merged[number]
                    once, twice = before[0] | once, before[1] | twice | (before[0] & once)
                merged[number] = once, twice
        yield from _blocks(merged)

    kind = "block int, once binary, twice binary"
    merged = hashes.mapInArrow(fill, kind).repartition("block").mapInArrow(merge, kind)
    whole = np.zeros((bits // 8 // BLOCK_BYTES, BLOCK_BYTES), np.uint8)
    for row in merged.select("block", "twice").toLocalIterator():
        whole[row["block"]] = np.frombuffer(row["twice"], np.uint8)
    return whole.tobytes()


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with each widely repeated line kept only in the largest ``doc_id`` holding it.

    A line of at least ``min_chars`` characters (outer blanks aside) found in at
    least ``min_docs`` documents is dropped everywhere else. ``text`` is the
    rest, joined by line breaks; ``n_lines`` counts the lines before and
    ``n_dropped`` those dropped. Null and empty texts are one empty line and
    become "". Every row counts as a document; rows that share the largest id
    all keep the line, and a null id is smaller than any other. An empty table
    stays empty.
    """
    keys = F.array_distinct(F.filter(F.transform(text_lines(F.col("text")), line_key), lambda k: F.length(k) >= min_chars))
    lines = docs.select("doc_id", F.explode(keys).alias("line")).select("doc_id", "line", F.xxhash64("line").alias("hash"))
    total = docs.select(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 0
    bits = filter_bits(total)
    seen = docs.sparkSession.sparkContext.broadcast(twice_seen(lines.select("hash"), bits))

    @F.arrow_udf("boolean")
    def suspected(hashes: pa.Array) -> pa.Array:
        values = hashes.to_numpy(zero_copy_only=False)
        return pa.array(in_filter(np.frombuffer(seen.value, np.uint8), values, bits))

    repeats = stored(lines.filter(suspected("hash")).select("doc_id", F.unhex(F.md5("line")).alias("line")), "line-repeats")
    confirmed = (repeats.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
                 .filter(F.col("docs") >= min_docs).select("line", "keeper"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(HOLDER_SHARES))          # the holders of a common line meet it in several tasks
    shared = confirmed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOLDER_SHARES - 1))))
    drops = (repeats.withColumn("share", share).join(shared, ["line", "share"]).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("doc_id").alias("_owner")).agg(F.collect_set("line").alias("_drops")))
    split = (docs.join(drops, F.col("doc_id").eqNullSafe(F.col("_owner")), "left")
             .withColumn("_lines", text_lines(F.col("text"))))
    kept = F.when(F.col("_drops").isNull(), F.col("_lines")).otherwise(
        F.filter("_lines", lambda line: ~F.array_contains("_drops", F.unhex(F.md5(line_key(line))))))
    return (split.withColumn("_kept", kept)
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dropped", (F.size("_lines") - F.size("_kept")).cast("long"))
            .withColumn("text", F.array_join("_kept", "\n"))
            .drop("_owner", "_drops", "_lines", "_kept"))
