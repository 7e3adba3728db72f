"""Passage removal against brute force. All texts are made up for the tests."""

import collections
import hashlib
import random

import numpy as np
import pytest

from opsight.llm import seed_extend, suffix_arrays

SCHEMA = "doc_id long, text string, piece string"  # a column name that the operators use themselves


def _texts(letters, joiner, n=150):
    r = random.Random(2)
    stock = [joiner.join(r.choice(letters) for _ in range(40)) for _ in range(10)]
    rows = [(i, None if i % 17 == 0 else joiner.join(r.choice(stock)[r.randrange(20):r.randrange(20, 60)] for _ in range(r.randrange(8))))
            for i in range(n)]
    return [*rows, (1000, joiner.join("a" * 300)), (1001, joiner.join("a" * 20)), (1002, ""), (1003, " \t\n")]


def _earlier_bytes(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        text = (text or "").encode()
        gone = [False] * (len(text) + 1)
        for s in range(len(text) - length + 1):
            if text[s:s + length] in seen:
                gone[s:s + length] = [True] * length
            seen.add(text[s:s + length])
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def _repeated_words(rows, length):
    words = {i: (t or "").encode().split() for i, t in rows}
    count = collections.Counter(tuple(w[s:s + length]) for w in words.values() for s in range(len(w) - length + 1))
    out = {}
    for i, w in words.items():
        gone = [False] * len(w)
        for s in range(len(w) - length + 1):
            if count[tuple(w[s:s + length])] > 1:
                gone[s:s + length] = [True] * length
        out[i] = (len(w), sum(gone), hashlib.sha256(b" ".join(x for x, g in zip(w, gone) if not g)).hexdigest())
    return out


@pytest.mark.parametrize("shard_bytes", [300, suffix_arrays.SHARD_BYTES])
def test_repeated_bytes_match_brute_force(spark, shard_bytes):
    rows = _texts("abé", "")
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    got = {r[0]: tuple(r)[1:] for r in suffix_arrays.digest(suffix_arrays.remove_repeats(docs, 12, shard_bytes=shard_bytes)).collect()}
    assert got == _earlier_bytes(rows, 12)


def test_a_phrase_of_many_documents_is_split_over_tasks(spark):
    r = random.Random(3)
    phrase = "".join(r.choice("abcdefgh") for _ in range(40))
    noise = lambda: "".join(r.choice("abcdefgh") for _ in range(60))
    rows = [(i, noise() + phrase + noise()) for i in range(400)]
    rows += [(400 + i, text[10:150] + "!") for i, text in rows[::7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    marks = suffix_arrays.marked_runs(suffix_arrays.keyed_text(docs), suffix_arrays.byte_symbols, 50, 32, True, crowd=5000)
    text = suffix_arrays.keyed_text(docs).join(marks, "doc_id")
    pieces = text.mapInArrow(suffix_arrays._pieces(50), "seed long, doc_id long, start int, stop int, content binary").filter("content is not null")
    sizes = pieces.selectExpr("seed", "length(content) n").groupBy("seed").sum("n").toDF("seed", "n").collect()
    assert max(r.n for r in sizes) <= 5000
    got = {r[0]: tuple(r)[1:] for r in suffix_arrays.digest(suffix_arrays.remove_repeats(docs, 50, shard_bytes=5000)).collect()}
    assert got == _earlier_bytes(rows, 50)


def test_whole_characters_stay_whole(spark):
    docs = spark.createDataFrame([(1, "é" * 30), (2, "x" + "é" * 30 + "y")], "doc_id long, text string")
    for row in suffix_arrays.remove_repeats(docs, 7, whole_characters=True).collect():
        row.kept.decode("utf-8")


def test_repeated_passages_match_brute_force(spark):
    r = random.Random(5)
    rows = [*_texts("abc", " "), *((2000 + i, " ".join(r.choice("abcdefgh") for _ in range(r.randrange(60)))) for i in range(150)),
            (3000, "c d e\tf g h i j k")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(5)
    got = {r[0]: tuple(r)[1:] for r in seed_extend.digest(seed_extend.remove_passages(docs, 5)).collect()}
    assert got == _repeated_words(rows, 5)


def test_rows_without_identifier_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    assert {r.n_removed for r in suffix_arrays.remove_repeats(docs).collect()} == {0}
    assert {r.n_removed for r in seed_extend.remove_passages(docs).collect()} == {0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_arrays.remove_repeats(docs).count() == 0
    assert seed_extend.remove_passages(docs).count() == 0


@pytest.mark.parametrize(("size", "letters"), [(0, 3), (1, 3), (50, 2), (500, 2), (3000, 4)])
def test_suffix_array_and_common_prefixes(size, letters):
    data = np.random.default_rng(size).integers(0, letters, size).astype(np.uint8)
    text = data.tobytes()
    order = suffix_arrays.suffix_array(data)
    assert [text[i:] for i in order] == sorted(text[i:] for i in range(size))
    prefixes = suffix_arrays.common_prefixes(data, order)
    for a, b, n in zip(order[:-1], order[1:], prefixes[1:]):
        assert text[a:a + n] == text[b:b + n] and text[a + n:a + n + 1] != text[b + n:b + n + 1]
