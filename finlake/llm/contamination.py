"""Find and mark benchmark passages in training documents.

Every run of 13 words of a benchmark item is a window (a shorter item is one
window as a whole). A hash set of all windows, one byte per slot and of bounded
size, goes to every task with the plan; each document's own windows are looked
up in it, and the few that hit are joined with the benchmark's windows by
their text. Everything is built from DataFrame functions, so it all runs
inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.llm.common import ascii_lower, row_key

WINDOW_WORDS = 13
SLOTS_PER_WINDOW = 64
MAX_SLOTS = 1 << 22            # 4 MB, the most the hash set ever takes
HIT_SHARE = 20                 # contaminated from one word in so many on

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BREAKS, -1), "")


def _with_window_hashes(words: DataFrame, sizes: list[int]) -> DataFrame:
    """``words`` with ``hash_<size>``: for each position of ``words``, a hash of the window starting there.

    Hashes of 2, 4 and 8 words are built from pairs of half their length, and
    any other length from two overlapping ones, so each costs a few steps a
    word whatever its length. Entries near the end, without a full window, mean
    nothing.
    """
    done = words.withColumn("hash_1", F.transform("words", lambda word: F.xxhash64(word)))

    def paired(frame: DataFrame, size: int, half: int) -> DataFrame:
        source = F.col(f"hash_{half}")
        return frame.withColumn(f"hash_{size}", F.transform(source, lambda value, at: F.xxhash64(value, F.get(source, at + (size - half)))))

    powers = [1 << n for n in range(1, max(sizes, default=1).bit_length())]
    for size in powers:
        done = paired(done, size, size // 2)
    for size in set(sizes) - {1, *powers}:
        done = paired(done, size, 1 << (size.bit_length() - 1))
    return done.drop(*(f"hash_{size}" for size in {1, *powers} - set(sizes)))


def _starts(words: Column, size: int) -> Column:
    """The positions, from 0, at which a window of ``size`` words starts."""
    return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))


def _window_text(words: Column, at: Column, size: int) -> Column:
    return F.array_join(F.transform(F.sequence(at, at + (size - 1)), lambda place: F.get(words, place)), " ")


def benchmark_windows(benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """One row (item_id, size, window, hash) per distinct window of each benchmark item."""
    items = benchmark.select("item_id", text_words(F.col("text")).alias("words")).filter("size(words) > 0")
    hashed = _with_window_hashes(items, list(range(1, words + 1)))

    def found(size: int) -> Column:
        starts = F.when((F.size("words") == size) | F.lit(size == words), _starts(F.col("words"), size))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda at: F.struct(
            F.lit(size).alias("size"), _window_text(F.col("words"), at, size).alias("window"), F.get(f"hash_{size}", at).alias("hash")))

    return hashed.select("item_id", F.explode(F.concat(*map(found, range(1, words + 1)))).alias("found")).select("item_id", "found.*").distinct()


def _hash_set(windows: DataFrame, slots: int) -> bytes:
    """``slots`` bytes, '1' where a window's hash falls and '0' elsewhere."""
    taken = windows.agg(F.array_sort(F.collect_set(F.pmod("hash", F.lit(slots)).cast("int"))).alias("taken"))
    gaps = F.transform("taken", lambda slot, n: F.concat(
        F.repeat(F.lit("0"), slot - F.when(n > 0, F.get("taken", n - 1)).otherwise(-1) - 1), F.lit("1")))
    return bytes(taken.select(F.rpad(F.array_join(gaps, ""), slots, "0").cast("binary")).first()[0])


def find_contamination(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the benchmark words found in each whole text.

    Adds ``n_words``, ``n_hit`` (words inside any benchmark window), ``items``
    (the sorted ids, as text, of items with a window in the document) and
    ``contaminated`` (hits are at least a twentieth of the words). Null and
    empty texts have no words and are clean, as is everything when the
    benchmark has no words. Equal rows get equal results.
    """
    windows = benchmark_windows(benchmark, words)
    found = windows.groupBy("size").agg(F.count("*").alias("n")).collect()     # a row per window length, 13 at most
    slots = min(MAX_SLOTS, max(1 << 12, 1 << (SLOTS_PER_WINDOW * sum(row["n"] for row in found)).bit_length()))
    sizes = [row["size"] for row in found]
    hash_set = F.lit(_hash_set(windows, slots))
    keyed = docs.withColumn("_row", row_key())
    hashed = _with_window_hashes(keyed.select("_row", text_words(F.col("text")).alias("words")), sizes)

    def suspects(size: int) -> Column:
        slot = lambda at: F.pmod(F.get(f"hash_{size}", at), F.lit(slots)).cast("int") + 1
        return F.transform(F.filter(_starts(F.col("words"), size), lambda at: F.substring(hash_set, slot(at), 1) == F.lit(b"1")),
                           lambda at: F.struct(at.alias("at"), F.lit(size).alias("size"), _window_text(F.col("words"), at, size).alias("window")))

    none = F.array().cast("array<struct<at:int,size:int,window:string>>")
    hits = (hashed.select("_row", F.explode(F.concat(none, *map(suspects, sizes))).alias("hit"))
            .select("_row", "hit.*").join(windows.drop("hash"), ["window", "size"])
            .groupBy("_row").agg(
                F.collect_set(F.struct("at", "size")).alias("runs"),
                F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("_items"))
            .select("_row", "_items", F.size(F.array_distinct(F.flatten(F.transform(
                "runs", lambda run: F.sequence(run["at"], run["at"] + run["size"] - 1))))).alias("_hit")))
    counted = (keyed.withColumn("n_words", F.size(text_words(F.col("text"))).cast("long")).join(hits, "_row", "left")
               .withColumn("n_hit", F.coalesce(F.col("_hit"), F.lit(0)).cast("long"))
               .withColumn("items", F.coalesce(F.col("_items"), F.array().cast("array<string>"))))
    return (counted.withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))
            .drop("_row", "_hit", "_items"))
