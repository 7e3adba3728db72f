"""The backtracking encoder against the tokenizers library, on both JSON vocabularies."""

import hashlib
import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from opsight.llm import bpe

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.fixture(scope="module", params=FILES)
def pair(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    with open(path, encoding="utf-8") as f:
        return bpe.Vocabulary(f.read()), Tokenizer.from_file(path)


def check(pair, text):
    ours, library = pair
    ids = library.encode(text, add_special_tokens=False).ids
    assert ours.encode(text) == ids, text[:80]
    assert ours.decode(np.array(ids, np.int64)) == library.decode(ids, skip_special_tokens=False)


def test_odd_texts(pair):
    for text in ["", " ", "\x85", "\x1c", "İΣ ΟΔΟΣ ǅ ﬁ ß", "é ́", "I'LL we've 's '", "12345", "日本語🙂🙂", "\x00�", "a</w>b",
                 "<|endoftext|>", "x<|endoftext|>y <|STARTOFTEXT|> <|startoftext|>z", "　two  spaces"]:
        check(pair, text)


def test_very_long_texts_and_words(pair):
    for text in ["a" * 50_001, "ab" * 50_000, "!?" * 30_000, "the cat sat. " * 20_000]:
        check(pair, text)


def test_random_texts(pair):
    rng = random.Random(5)
    for i in range(5000):
        letters = "aeinrsth " if i % 2 else "aaabbBé's.1 ütion"
        check(pair, "".join(rng.choice(letters) for _ in range(rng.randrange(40))))


def merged(word, rank):
    """Apply merge rules one by one, lowest rank and leftmost first."""
    while True:
        pairs = [(rank.get(p, 1 << 60), i) for i, p in enumerate(zip(word, word[1:]))]
        if not pairs or min(pairs)[0] == 1 << 60:
            return word
        i = min(pairs)[1]
        word = [*word[:i], word[i] + word[i + 1], *word[i + 2:]]


def test_small_vocabularies_against_plain_merging():
    """Random rules over two letters bring up ties, overlaps and tokens that no text can reach."""
    rng = random.Random(9)
    for _ in range(300):
        tokens, merges = ["a", "b"], []
        while len(merges) < 7:
            left, right = rng.choice(tokens), rng.choice(tokens)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append([left, right])
        encoder = bpe.WordEncoder({"vocab": {t: i for i, t in enumerate(tokens)}, "merges": merges})
        rank = {tuple(m): i for i, m in enumerate(merges)}
        for _ in range(40):
            word = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 14)))
            assert [tokens[i] for i in encoder(word)] == merged(list(word), rank), (merges, word)


def test_round_trip_digests(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    library = Tokenizer.from_file(path)
    rows = [(1, "Hello, World!", "x"), (1, "Hello, World!", "x"), (None, None, "x"), (3, "", "x"), (4, "one <|endoftext|> two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    vocabulary = bpe.load_vocabulary(spark, path)
    got = sorted(map(tuple, bpe.round_trip(docs, vocabulary).collect()), key=str)

    def digests(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        return len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))
    assert got == sorted([(d, *digests(t)) for d, t, _ in rows], key=str)
    assert bpe.round_trip(docs.limit(0), vocabulary).collect() == []


def test_unknown_decoders_are_refused():
    with pytest.raises(ValueError):
        bpe.text_decoder({"model": {"vocab": {"a": 0}}, "decoder": json.loads('{"type": "WordPiece"}')})
