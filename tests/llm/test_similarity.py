"""Near copies, benchmark passages and vector search against brute force. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from opsight.llm import dart_minhash, decontamination, metric_search


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_matches_brute_force(spark):
    r = random.Random(4)
    make = lambda n: " - ".join(r.choice(["Aa", "b", "ç", "d9", "E", "f"]) for _ in range(n))
    docs = [(i, None if i % 9 == 0 else make(r.randrange(80))) for i in range(150)]
    items = [(i, None if i % 9 == 8 else make(r.choice([0, 3, 5, 7, 8, 12, 13, 14, 20]))) for i in range(50)]
    windows = {}
    for i, text in items:
        w = _words(text)
        size = min(13, len(w))
        for s in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[s:s + size]), set()).add(str(i))
    want = {}
    for i, text in docs:
        w = _words(text)
        hit, found = [False] * len(w), set()
        for size in {len(k) for k in windows}:
            for s in range(len(w) - size + 1):
                if names := windows.get(tuple(w[s:s + size])):
                    hit[s:s + size] = [True] * size
                    found |= names
        n = sum(hit)
        want[i] = (len(w), n, len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), n > 0 and 20 * n >= len(w))
    found = decontamination.find_contamination(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id long"),
        spark.createDataFrame(items, "item_id long, text string"))
    assert {r[0]: tuple(r)[1:] for r in decontamination.digest(found).collect()} == want


def test_contamination_with_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, "x")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_contamination(docs, none).collect()] == [(1, 2, 0, [], False)]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    elements = np.arange(1, 400, dtype=np.uint64)
    a = rng.random(399) * 3
    b = np.where(rng.random(399) < 0.7, a, rng.random(399) * 3)
    marks = dart_minhash.dart_signatures(np.concatenate([elements] * 2), np.concatenate([a, b]), np.array([0, 399, 798, 798]), 4096)
    assert abs((marks[0] == marks[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03
    assert (marks[2] == 2**32 - 1).all()


def test_near_duplicate_classes_match_all_pairs(spark):
    r = random.Random(3)
    word = lambda: f"w{r.randrange(500)}"
    texts = [[word() for _ in range(r.choice([3, 8, 60, 200]))] for _ in range(40)]
    for t in list(texts):
        for edits in (0, 1, 2, 6):
            copy = list(t)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = word()
            texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, " ")]
    sets = {i: {tuple(w[s:s + 5]) for s in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and 5 * len(a & b) >= 4 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    got = dart_minhash.near_duplicates(spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, head int").repartition(4))
    assert {r.doc_id: r.class_id for r in got.collect()} == {i: find(i) for i in sets}


def test_similar_sets_of_different_classes_always_meet(spark):
    """Many variants of one set, at every distance around the threshold, with odd sizes and two classes."""
    r = random.Random(5)
    base = list(range(60))
    sets = [set(base[:r.choice([50, 55, 60])]) - set(r.sample(base, r.randrange(9))) | {r.randrange(100, 400) for _ in range(r.randrange(12))}
            for _ in range(150)] + [{1}, {1}, {1, 2}, {1, 2, 3, 4}, {1, 2, 3, 4, 5}]
    of = [r.choice([0, 0, i]) for i in range(len(sets))]
    rows = [(i, len(s), of[i], x) for i, s in enumerate(sets) for x in s]
    got = {tuple(x) for x in dart_minhash.pairs_by_rare_shingles(
        spark.createDataFrame(rows, "head long, size long, class_id long, shingle long"), 0.8).collect()}
    apart = {(i, j) for i in range(len(sets)) for j in range(i) if of[i] != of[j]}
    similar = {(i, j) for i, j in apart if 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j])}
    assert len(similar) > 50 and similar <= got <= apart


def test_only_sets_that_share_a_band_with_another_class_are_unsettled(spark):
    """Band 1 holds two classes and single sets, band 2 one class only."""
    banded = spark.createDataFrame([(i, 10, 1) for i in range(3, 9)] + [(i, 10, 2) for i in range(5)], "head long, size long, band long")
    classes = spark.createDataFrame([(i, 0) for i in range(5)] + [(5, 5), (6, 5)], "node long, class_id long")
    got = {(r.head, r.class_id) for r in dart_minhash.unsettled(banded, classes).collect()}
    assert got == {(3, 0), (4, 0), (5, 5), (6, 5), (7, 7), (8, 8)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.class_id for r in dart_minhash.connected(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in np.vstack([rng.normal(0, 0.2, (700, 8)), np.ones((300, 8)), np.zeros((5, 8))])]
    rows = list(enumerate(vectors))
    odd = [(2000, None), (2001, [None] * 8), (2020, [float("nan")] * 8), (2040, [float("inf")] * 8), (2060, [])]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").select(
        "vec_id", metric_search.whole_numbers(F.col("embedding")).alias("vector"))
    got = metric_search.top_inner_products(frame, F.col("vec_id") % 20 == 0, shard_vectors=300).collect()
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(int)
    want = set()
    for q in range(0, len(rows), 20):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(rows)), -score)) if i != q][:20]
        want |= {(q, k + 1, int(i), int(score[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in got} == want


def test_search_with_few_candidates(spark):
    one = spark.createDataFrame([(0, [1, 2])], "vec_id long, vector array<long>")
    assert metric_search.top_inner_products(one, F.lit(True)).count() == 0
    assert metric_search.top_inner_products(one.limit(0), F.lit(True)).count() == 0
