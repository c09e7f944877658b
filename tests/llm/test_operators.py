"""Corpus operators against plain versions, on small texts made up for the tests, odd rows included."""

import pickle
import random
import re
import string
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from finlake.llm import (bpe, components, contamination, factorisation, language, lines, near_copies, neighbours, personal, quality,
                         regions, repeats, shingles, suffixes, tagger, toxicity)
from finlake.llm.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BLANKS = " \t\n\x0b\f\r"


def words(seed, count, size=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(size)}{rng.choice('abé')}" for _ in range(count))


def odd_texts():
    """Null, empty, blank and very long texts, exact and near copies, shared lines and passages."""
    base, passage = words(1, 80, 9999), words(2, 60, 9999)
    shared = "This line stands in MANY documents."
    near = base.split()
    return [None, "", "  \n\t ", "ab", base, base, " ".join(near[:40] + ["changed"] + near[41:]), " ".join(near[:60]), passage,
            f"{words(3, 30)} {passage} {words(4, 30)}", f"{words(5, 9)}\n {shared.upper()} \n{words(6, 9)}", f"{shared}\n{shared}", shared,
            words(7, 30_000, 10 ** 6), passage + passage, "aaaa" * 100, "A B c d", "a b C D"]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with clashing extra columns, over several partitions."""
    rows = [(number * 3, text, "x", b"y", 1) for number, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, line string, kept binary, n_lines int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def by_id(frame, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in frame.select("doc_id", *columns).collect()}


def test_repeated_lines(docs, empty):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = defaultdict(set)
    texts = {number * 3: text or "" for number, text in enumerate(odd_texts())}
    for number, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(number)
    want = {}
    for number, text in texts.items():
        rows = text.split("\n")
        kept = [r for r in rows if len(key(r)) < 20 or len(holders[key(r)]) < 3 or max(holders[key(r)]) == number]
        want[number] = ("\n".join(kept), len(rows), len(rows) - len(kept))
    assert by_id(lines.drop_repeated_lines(docs), "text", "n_lines", "n_dropped") == want
    assert sum(w[2] for w in want.values()) == 3
    assert lines.drop_repeated_lines(empty).count() == 0


def without_repeats(texts):
    """For each text, with thrice its number as id: what stays, the bytes removed and the runs removed."""
    seen, want = set(), {}
    for number, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            piece = raw[at:at + 100]
            gone[at:at + 100] |= piece in seen
            seen.add(piece)
        want[number * 3] = (bytes(np.frombuffer(raw, np.uint8)[~gone]), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))
    return want


def test_repeated_strings(docs, empty):
    got = by_id(repeats.remove_repeats(docs), "kept", "n_removed", "n_spans")
    assert {k: (bytes(v[0]), *v[1:]) for k, v in got.items()} == without_repeats(odd_texts())
    assert repeats.remove_repeats(empty).count() == 0


def test_widespread_passages_do_not_gather_every_document(spark, monkeypatch):
    """A passage and a short phrase stand in every text, each time between other words."""
    monkeypatch.setattr(repeats, "CROWD", 20)
    passage, phrase = words(1, 40, 9999), "a phrase of some fifty bytes that all of them share"
    texts = [f"{words(2 * n + 5, 30, 9999)} {passage} {words(2 * n + 6, 30, 9999)} {phrase} {words(n + 999, 30, 9999)}" for n in range(200)]
    docs = spark.createDataFrame([(3 * n, text) for n, text in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = by_id(repeats.remove_repeats(docs), "kept", "n_removed", "n_spans")
    assert {k: (bytes(v[0]), *v[1:]) for k, v in got.items()} == without_repeats(texts)

    meeting = defaultdict(set)
    for row in repeats._gathered(docs.selectExpr("doc_id _doc", "xxhash64(text) _row", "text")).filter("NOT settled").collect():
        at = 0
        for record in np.frombuffer(row["records"], repeats._STRETCH):
            end = at + int(record["count"]) + repeats.LENGTH - 1
            meeting[int(record["anchor"])].add(bytes(row["texts"][at:end]))
            at = end
    assert 0 < max(map(len, meeting.values())) <= 20


def test_suffix_sorting_finds_repeats():
    rng = np.random.default_rng(0)
    raw = np.concatenate([np.tile(rng.integers(97, 99, 300).astype(np.uint8), 3), rng.integers(97, 100, 500).astype(np.uint8)])
    starts = np.arange(len(raw) - 99)
    seen, want = set(), []
    for at in starts:
        want.append(raw[at:at + 100].tobytes() in seen)
        seen.add(raw[at:at + 100].tobytes())
    assert suffixes.repeated_suffixes(raw, starts).tolist() == want


def shingle_set(text):
    found = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return set() if not found else {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))}


@pytest.mark.parametrize("part_hashes", [near_copies.PART_HASHES, 150])
def test_near_copies(docs, empty, monkeypatch, part_hashes):
    monkeypatch.setattr(near_copies, "PART_HASHES", part_hashes)
    sets = {number * 3: shingle_set(text) for number, text in enumerate(odd_texts())}
    component = {number: number for number in sets}
    for one in sets:
        for other in sets:
            if one < other and sets[one] and 100 * len(sets[one] & sets[other]) >= 75 * len(sets[one] | sets[other]):
                old, new = component[other], component[one]
                component = {n: min(old, new) if c in (old, new) else c for n, c in component.items()}
    got = by_id(near_copies.near_copy_classes(docs), "n_shingles", "component_id")
    assert got == {number: (len(own), component[number]) for number, own in sets.items()}
    assert near_copies.near_copy_classes(empty).count() == 0


def test_a_common_passage_ties_no_groups_together(spark):
    """Pairs of near copies, all with the same passage, are compared pair by pair."""
    rng, passage = random.Random(5), " ".join(f"licence{n}" for n in range(24))
    own = [" ".join(f"own{rng.randrange(10 ** 9)}" for _ in range(40)) for _ in range(60)]
    texts = [text for one in own for text in (f"{one} {passage}", f"{one} {passage} again")]
    sets = [values.tobytes() for text in texts for _, values, _ in shingles.shingle_sets([text])]
    nodes = spark.createDataFrame(list(enumerate(sets)), "id long, members binary").withColumn("size", F.length("members") / 8)
    met = near_copies._meetings(nodes, 8).select("a", "b").distinct().collect()
    assert sorted(map(sorted, met)) == [[n, n + 1] for n in range(0, 120, 2)]


def test_sets_that_meet_in_many_buckets_take_few_rows(spark):
    """Copies share hashes in all buckets; the rows handed on don't grow with their number."""
    texts = [f"{words(0, 300, 9999)} ending{n}" for n in range(400)]
    sets = [values.tobytes() for _, values, starts in shingles.shingle_sets(texts) for values in np.split(values, starts[1:-1])]
    nodes = spark.createDataFrame(list(enumerate(sets)), "id long, members binary").withColumn("size", F.length("members") / 8)
    assert near_copies._met_hashes(nodes.limit(100), 16).count() <= 16 * 33
    assert near_copies._met_hashes(nodes, 16).count() <= 16 * 33
    met = near_copies._meetings(nodes, 16).collect()
    assert {row.a for row in met} == set(range(1, 400)) and {row.b for row in met if row.a == 399} == {0}


@pytest.mark.parametrize("changes", [2, 5, 9])
def test_large_groups_join_in_parts(spark, monkeypatch, changes):
    """Copies of a few texts with some words changed, in groups of many parts."""
    monkeypatch.setattr(near_copies, "PART_HASHES", 1000)
    rng, texts = random.Random(changes), []
    for number in range(120):
        own = words(number % 2, 120, 9999).split()
        for _ in range(rng.randint(0, changes)):
            own[rng.randrange(len(own))] = f"changed{rng.randrange(10 ** 6)}"
        texts.append(" ".join(own))
    sets, label = [shingle_set(text) for text in texts], list(range(len(texts)))
    for one in range(len(sets)):
        for other in range(one):
            if 100 * len(sets[one] & sets[other]) >= 75 * len(sets[one] | sets[other]) and label[one] != label[other]:
                low, high = sorted((label[one], label[other]))
                label = [low if n == high else n for n in label]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert by_id(near_copies.near_copy_classes(frame), "component_id") == {n: (own,) for n, own in enumerate(label)}


def test_regions_join_exactly(monkeypatch):
    rng = np.random.default_rng(4)

    def copies(count, size, share):
        base = rng.integers(1, 1 << 60, size)
        for _ in range(count):
            own = base.copy()
            changed = rng.choice(size, rng.integers(0, int(size * share) + 1), False)
            own[changed] = rng.integers(1, 1 << 60, len(changed))
            yield np.unique(own).astype(np.uint64)
    for limit in (2000, 0):
        monkeypatch.setattr(regions, "PAIRS_PER_SET", limit)
        sets = [own for size in (3, 20, 60) for own in copies(50, size, 0.3)]
        label = list(range(len(sets)))
        for one in range(len(sets)):
            for other in range(one):
                shared = len(np.intersect1d(sets[one], sets[other]))
                if 100 * shared >= 75 * (len(sets[one]) + len(sets[other]) - shared) and label[one] != label[other]:
                    low, high = sorted((label[one], label[other]))
                    label = [low if n == high else n for n in label]
        assert regions.link_sets(sets, 75).tolist() == label


def test_components(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(30)] + [(50, 40), (60, 60), (40, 45)], "a long, b long")
    want = {n: 0 for n in range(31)} | {40: 40, 45: 40, 50: 40, 60: 60}
    assert {r.node: r.component for r in connected_components(edges).collect()} == want


def test_components_around_hubs(spark, monkeypatch):
    """A third of all edges end at one node, so some nodes are hubs and most are not."""
    monkeypatch.setattr(components, "HUBS", 20)
    rng = np.random.default_rng(8)
    pairs = [*rng.integers(0, 1500, (500, 2)).tolist(), *([1501, n] for n in rng.integers(0, 1500, 250).tolist())]
    parent = list(range(1502))

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {node: root(node) for pair in pairs for node in pair}


def test_contamination(spark, docs, empty):
    items = [(1, words(2, 60, 9999)), (2, "ab"), (3, None), (4, "!!"), (5, "C, d")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    want = {}
    for number, text in enumerate(odd_texts()):
        own, hit, found = split(text), set(), set()
        for item, passage in items:
            other = split(passage)
            size = min(13, len(other))
            windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if other else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
        want[number * 3] = (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    columns = ("n_words", "n_hit", "items", "contaminated")
    assert by_id(contamination.find_contamination(docs, benchmark), *columns) == want
    assert contamination.find_contamination(empty, benchmark).count() == 0
    assert set(by_id(contamination.find_contamination(docs, benchmark.filter("false")), "n_hit").values()) == {(0,)}


def test_tokens(docs, empty):
    encoder = bpe.load_codec(bpe.rank_file())[0]
    got = by_id(bpe.decode_documents(bpe.encode_documents(docs)), "token_ids", "decoded")
    for number, text in enumerate(odd_texts()):
        assert got[number * 3][0] == encoder.encode_ordinary(text or "") and bytes(got[number * 3][1]) == (text or "").encode()
    assert bpe.encode_documents(empty).count() == 0


def test_joined_halves_equal_whole_texts():
    codec, rng = bpe.load_codec(bpe.rank_file()), random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choices(["'", "s", "re", " ", "  ", "\n", "ll", "1", "é", "　", "!", "\t", "日"], k=rng.randint(0, 50)))
        assert bpe.encode_text(text, codec, rng.choice([1, 4, 9])).tolist() == codec[0].encode_ordinary(text)


@pytest.mark.parametrize("block_rows", [4096, 7])
def test_neighbours(spark, block_rows):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 9)).astype(np.float32)
    vectors[7] = vectors[11]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(100, None), (101, [0.0] * 9), (102, [float("nan")] + [1.0] * 8), (103, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for row in neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 5, block_rows=block_rows).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    exact = vectors.astype(float)
    assert found == {q: [n for n in np.lexsort((np.arange(60), -(exact @ exact[q]))).tolist() if n != q][:5] for q in (0, 20, 40)}
    assert neighbours.nearest_neighbours(table, table.filter("false")).count() == 0
    assert neighbours.nearest_neighbours(table.filter("vec_id < 3"), table.filter("vec_id = 0")).count() == 2


def test_languages(spark, docs, empty):
    samples = {"xx": "the cat and the dog went over the hill " * 20, "yy": "der hund und die katze gingen zum berg " * 20}
    model = language.learn(samples)
    texts = ["The dog, and the CAT!", "Die Katze und der Hund", None, "", "12 34 --", "über"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(language.identify_languages(frame, model), "lang_pred", "lang_score")
    assert [got[n][0] for n in range(5)] == ["xx", "yy", "und", "und", "und"] and all(0 <= score <= 1 for _, score in got.values())
    assert language.identify_languages(empty, model).count() == 0
    assert {v[0] for v in by_id(language.identify_languages(docs, language.learn({})), "lang_pred").values()} == {"und"}
    labelled = spark.createDataFrame([("a b", "xx"), (None, "yy"), ("c", None)], "text string, lang string")
    assert set(language.gather_samples(labelled)) == {"xx"}


def plain_phrases(text, sample):
    """Longest matches one after the other, in blocks as the operator cuts them."""
    squeeze = lambda text: re.sub(r"\0+", "\0", "".join(c if c.isalpha() else "\0" for c in text.lower())).strip("\0")
    known, codes, count = squeeze(sample), squeeze(text), 0
    for at in range(0, len(codes), language.BLOCK_CHARS):
        block, start = codes[at:at + language.BLOCK_CHARS], 0
        while start < len(block):
            end = start + 1
            while end <= len(block) and block[start:end] in known:
                end += 1
            start, count = max(end - 1, start + 1), count + 1
    return count


def test_languages_with_thousands_of_letters():
    rng = random.Random(11)
    samples = {f"latin{n}": words(n, 3000, 300) for n in range(7)}
    for script in range(3):
        letters = [chr(0x3400 + 4000 * script + n) for n in range(3000)]
        samples[f"script{script}"] = "".join(rng.choice(letters[:40] + letters + [" "] * 300) for _ in range(language.TRAIN_CHARS))
    model = language.learn(samples)
    assert len(pickle.dumps(model)) < 50_000_000
    for text in [words(3, 200, 300), samples["script1"][50:900], "xyz" + samples["script2"][:30], "a"]:
        bits, _ = language.parse([text], model)
        assert np.rint(bits[0] / model.bits).tolist() == [plain_phrases(text, samples[name]) for name in model.languages]


def test_copies_do_not_crowd_out_a_language_sample(spark):
    texts = spark.createDataFrame([(words(n, 100), "xx") for n in range(300)], "text string, lang string")
    copies = spark.range(100_000).selectExpr("'the same text over and over' AS text", "'xx' AS lang")
    assert len(language.gather_samples(texts.union(copies))["xx"]) >= language.TRAIN_CHARS


def test_classifiers(spark, docs, empty):
    insult = lambda n: f"{words(n, 40)} blockhead {words(n + 999, 40)}" if n % 4 == 0 else words(n, 80)     # made up
    frame = spark.createDataFrame([(n, insult(n) if n % 3 else (words(n, 5) + " ") * 20) for n in range(600)], "doc_id long, text string")
    labels = spark.range(600).selectExpr("id AS doc_id", "int(id % 3 != 0) AS quality", "int(id % 4 = 0 AND id % 3 != 0) AS toxic")
    for learn, score, column in ((quality.learn_quality, quality.score_quality, "quality"), (toxicity.learn_toxicity, toxicity.score_toxicity, "toxicity")):
        machine = learn(frame, labels.filter("doc_id < 400"))
        scored = score(frame, machine).join(labels.withColumnRenamed("quality", "q").withColumnRenamed("toxic", "t"), "doc_id")
        wrong = scored.filter("doc_id >= 400").filter(F.expr(f"int({column} >= 0.5) != {'q' if column == 'quality' else 't'}"))
        assert wrong.count() <= 10
        assert all(0 <= value[0] <= 1 for value in by_id(score(docs, machine), column).values())
        assert score(empty, machine).count() == 0
        assert score(docs, learn(frame, labels.filter("false"))).filter(f"{column} = 0.5").count() == docs.count()


def test_pairs_by_the_sum_of_squares():
    factors = np.random.default_rng(1).normal(size=(5, 3))
    pairs = factorisation._interactions(factors, np.array([0, 0, 0, 2]), np.array([0, 2, 4, 1]), 3)[1]
    assert np.allclose(pairs, [sum(factors[a] @ factors[b] for a, b in ((0, 2), (0, 4), (2, 4))), 0, 0])


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m.group().split("."))) < 256]
    spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and personal._luhn(digits(m))]
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_patterns_of_personal_data():
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices(["a", "@", ".", "1", "25", "4242", "-", " ", "+", "(", "b.c", "é", "192.168.1.1"], k=rng.randint(0, 30)))
        assert personal.pattern_spans(text) == plain_spans(text)


def test_personal_data_tagger(spark, docs, empty):
    rng = random.Random(6)          # invented numbers and addresses
    number = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [(n, f"{words(n, 12)} {number()} {words(n + 1, 5)} user.{n}@mail{n % 9}.example.com {words(n + 2, 12)}") for n in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal.learn(frame)
    held = [f"{words(n, 9)} {number()} {words(n, 9)}" for n in range(1000, 1030)]
    tagged = personal.tag_spans(held, model)
    assert sum(plain_spans(text) == [s for s in own if s[0] == "phone"] for text, own in zip(held, tagged)) >= 27
    loose, found = [number()[1:].translate(str.maketrans("", "", "()" if n % 2 else "")) for n in range(60)], 0
    for n, text in enumerate(loose):         # phone numbers without plus signs, every other one without brackets
        whole = f"{words(n, 9)} {text} {words(n + 7, 9)}"
        start = whole.index(f" {text} ") + 1
        assert personal.pattern_spans(whole) == []
        found += personal.tag_spans([whole], model) == [[("phone", start, start + len(text))]]
    clean = [f"{words(n, 20)} order {rng.randrange(10 ** 15, 10 ** 16)} of {words(n, 20)}" for n in range(60)]
    added = sum(len(set(own) - set(personal.pattern_spans(text))) for text, own in zip(clean, personal.tag_spans(clean, model)))
    assert found >= 54 and added <= 3
    got = by_id(personal.find_personal_data(docs, model), "pattern_spans", "spans")
    assert all([tuple(s) for s in known] == plain_spans(text or "") and set(known) <= set(every)
               for text, (known, every) in zip(odd_texts(), (got[n * 3] for n in range(len(got)))))
    assert personal.learn(empty) == {} and personal.find_personal_data(empty, {}).count() == 0


def test_tagger_gradient():
    rng = np.random.default_rng(8)
    scores, move, tags = rng.normal(size=(6, 2, 3)), rng.normal(size=(3, 3)), rng.integers(0, 3, (6, 2))

    def loss(scores):
        ahead = scores[0]
        for step in scores[1:]:
            ahead = step + tagger._log_sum(ahead[:, :, None] + move, 1)
        path = scores[np.arange(6)[:, None], np.arange(2), tags].sum(axis=0) + move[tags[:-1], tags[1:]].sum(axis=0)
        return (tagger._log_sum(ahead, 1) - path).mean()
    slope = tagger._crf_slope(scores, move, tags)[0]
    changed = scores.copy()
    changed[3, 1, 2] += 1e-5
    assert np.isclose((loss(changed) - loss(scores)) / 1e-5, slope[3, 1, 2], atol=1e-4)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline
    texts = [t for t in odd_texts() if t is None or len(t) < 5000]
    spark.createDataFrame([(n, t, "xx", "s", len(t or "")) for n, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, words(2, 60, 9999))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.filter("NOT exact").count() == 0
    assert {r.doc_id for r in kept.collect()} == {3, 6, 7, 10, 11, 12, 14, 16}


def test_documents_without_language_labels_pass(spark):
    import corpus_pipeline
    rows = [(1, "some text", None), (2, "12 34", None), (3, None, None), (4, "über", None)]
    unlabelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()} == {1, 4}


def test_unlabelled_documents_get_the_language_found(spark):
    import corpus_pipeline
    texts = {"xx": "the cat and the dog went over the hill ", "yy": "der hund und die katze gingen zum berg "}
    rows = [(n, texts[lang] * 20, lang) for n, lang in enumerate(["xx", "yy"] * 9)] + [(90, "Die Katze und der Hund", None), (91, "the dog", "yy"), (92, "?", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = by_id(corpus_pipeline.keep_known_languages(spark, docs, ""), "lang")
    assert kept[90] == ("yy",) and kept[91] == ("yy",) and 92 not in kept and len(kept) == 20


def test_columns_named_as_the_operators_name_theirs(spark):
    rows = spark.createDataFrame([(1, words(1, 90), 7, "r", "many"), (2, words(1, 90), 8, "s", "12")],
                                 "doc_id long, text string, doc int, row string, n_chars string")
    assert by_id(repeats.remove_repeats(rows), "doc", "row", "n_spans") == {1: (7, "r", 0), 2: (8, "s", 1)}
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert quality.score_quality(rows, quality.learn_quality(rows, labels)).filter("quality BETWEEN 0 AND 1").count() == 2


def test_a_repeated_line_outlives_near_copies(spark):
    import corpus_pipeline
    line, body = "This line stands in three documents.", words(1, 80, 9999)
    texts = [f"{words(2, 30, 9999)}\n{line}", f"{body}\n{line}", f"{body}\n{line}", words(3, 30, 9999)]
    docs = spark.createDataFrame([(n, text, len(text)) for n, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, corpus_pipeline.drop_boilerplate_lines(spark, docs, ""), "").collect()
    assert {r.doc_id for r in kept} == {0, 2, 3} and sum(line in r.text for r in kept) == 1
