"""Vector search, negative mining and the conversation trie against plain versions.

Vectors and conversations are made up for the tests, odd rows included.
"""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from finlake.llm.hard_negatives import hard_negatives
from finlake.llm.top_k import exact_top_k
from finlake.llm.tries import conversation_steps, end_digests, prefix_trie
from finlake.llm.vectors import NOTHING, best

VECTORS = "vec_id long, embedding array<double>, label int, score string, rank string, numbers string"
NAN, INF = float("nan"), float("inf")


def vector_rows():
    """Random vectors, a third of them copies of one, and rows that take no part."""
    rng = np.random.default_rng(5)
    values = [list(map(float, rng.normal(0, 0.3, 7))) for _ in range(150)]
    rows = [(3 * at, values[0] if at % 3 == 0 else value, at % 4, "x", "y", "z") for at, value in enumerate(values)]
    rows += [rows[5], (1001, None, 1, *"xyz"), (1002, [], 1, *"xyz"), (1003, [0.1, None] * 3 + [0.2], 1, *"xyz"),
             (1004, [NAN] + [0.1] * 6, 2, *"xyz"), (1005, [-INF] + [0.1] * 6, 2, *"xyz"), (1006, [0.0] * 7, 2, *"xyz"),
             (1007, [0.5] * 7, None, *"xyz"), (1008, [1e300] * 7, 3, *"xyz"), (None, [0.5] * 7, 3, *"xyz"), (1009, [5000.25] * 7, 0, *"xyz")]
    return rows


def whole(rows, labelled=False):
    """id -> (integers, label) of the rows that take part."""
    return {key: (np.floor(np.array(vector) * 256).astype(np.int64), label) for key, vector, label, *_ in rows
            if key is not None and vector and all(x is not None and abs(x) < 1e6 for x in vector) and (label is not None or not labelled)}


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(vector_rows(), VECTORS).repartition(3)


@pytest.mark.parametrize("blocks", [(16_384, 8192), (20, 7)])
def test_exact_top_k(vectors, blocks):
    known = whole(vector_rows())
    want = []
    for query in (key for key in known if key % 2 == 0):
        scores = sorted((-int(known[query][0] @ vector), key) for key, (vector, _) in known.items() if key != query)
        want += [(query, rank, key, -score) for rank, (score, key) in enumerate(scores[:5], 1)]
    found = exact_top_k(vectors, vectors.filter("vec_id % 2 = 0"), query_rows=blocks[0], block_rows=blocks[1])
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_few_candidates_and_other_lengths(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.5]), (2, [-0.5, 0.25]), (3, [1.0]), (4, [2.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, exact_top_k(rows, rows).collect())) == [
        (1, 1, 2, -8192), (2, 1, 1, -8192), (3, 1, 4, 131072), (4, 1, 3, 131072)]


@pytest.mark.parametrize("kind", [np.float32, np.float64, np.int64])
@pytest.mark.parametrize("columns", [1, 5, 60])
def test_best_scores_of_a_window(kind, columns):
    rng = np.random.default_rng(7)
    for spread in (3, 40, 100_000):      # few different scores tie often
        scores = rng.integers(-spread, spread, (40, columns)).astype(kind)
        scores[rng.random(scores.shape) < 0.3] = NOTHING
        scores[0] = NOTHING
        low, high = np.sort(rng.integers(-spread, spread, (2, 40, 1)), axis=0)
        high[1] = low[1] - 1             # an empty window
        for window, (least, most) in ((None, (low * 0 - spread, low * 0 + spread)), ((low, high), (low, high))):
            want = np.zeros(scores.shape, bool)
            for row, marked in enumerate(want):
                fits = [at for at, score in enumerate(scores[row]) if least[row, 0] <= score <= most[row, 0]]
                marked[sorted(fits, key=lambda at: (-scores[row, at], at))[:5]] = True
            assert (best(scores, 5, window, np.sort(scores, axis=1)) == want).all()


@pytest.mark.parametrize("blocks", [(16_384, 8192), (20, 7)])
def test_hard_negatives(vectors, blocks):
    known = whole(vector_rows(), labelled=True)
    want = []
    for anchor in (key for key in known if key % 2 == 0):
        vector, label = known[anchor]
        scores = sorted((-int(vector @ other), key) for key, (other, _) in known.items() if key != anchor)
        for top, positive in [pair for pair in scores if known[pair[1]][1] == label][:5]:
            fits = [(score, key) for score, key in scores if known[key][1] != label and 30 * -top <= 100 * -score <= 90 * -top]
            want += [(anchor, positive, rank, key, -top, -score) for rank, (score, key) in enumerate(fits[:10], 1)]
    found = hard_negatives(vectors, vectors.filter("vec_id % 2 = 0"), query_rows=blocks[0], block_rows=blocks[1])
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_no_vectors(vectors):
    none = vectors.filter("false")
    assert exact_top_k(none, none).collect() == [] and hard_negatives(none, none).collect() == []
    assert exact_top_k(vectors, none).collect() == [] and hard_negatives(vectors, none).collect() == []


def conversations():
    """Made-up chats that share openings; copies, null and repeated turns, null roles and texts."""
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        length = 40 if conv == 7 else rng.randrange(1, 6)
        rows += [(conv, turn, "user" if turn % 2 == 0 else None, "same" if conv % 3 == 0 else rng.choice(["ab", "çd😀", None, ""]))
                 for turn in range(length)]
    return rows + [(61, None, "system", "first"), (61, 0, "user", "ab"), (61, 0, "user", "ab"), (None, 0, "user", "lost")]


def plain_trie(chats):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv in sorted(chats):
        for depth in range(len(chats[conv]) + 1):
            members[chats[conv][:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
            leaves[path[:depth]] += not children[path]
    return sorted((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children[path], leaves[path], saved[path],
                   ",".join(str(conv) for conv in convs if chats[conv] == path)) for path, convs in members.items())


@pytest.mark.parametrize("part_bytes", [1, 500, 4 << 20])
def test_prefix_trie(spark, part_bytes):
    rows = conversations()
    chats = defaultdict(tuple)
    for conv, turn, role, text in sorted((row for row in rows if row[0] is not None), key=lambda row: (row[0], -1 if row[1] is None else row[1])):
        chats[conv] += ((role or "", text or ""),)
    chats[99] = ()
    steps = conversation_steps(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3))
    steps = steps.union(spark.createDataFrame([(99, [])], steps.schema))
    digests = {row.ending: row.ends_sha256 for row in end_digests(steps).collect()}
    none = hashlib.sha256(b"").hexdigest()
    found = sorted((*row[:-1], digests.get(row.ending, none)) for row in prefix_trie(steps, part_bytes).collect())
    assert found == [(*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest()) for row in plain_trie(chats)]


def test_trie_of_nothing(spark):
    none = conversation_steps(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert prefix_trie(none).collect() == [] and end_digests(none).collect() == []
