"""The prefix trie against one built in memory.  All conversations are made up for the tests."""

import hashlib
import random
import re

from opsight.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, members=()):
    conversations = {c: [] for c in members}
    for conv, turn, role, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {n: 0 for n in nodes}
    for n in nodes:
        if n:
            children[n[:-1]] += 1
    saved, leaves = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    for n, convs in nodes.items():
        value = (len(convs) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        for depth in range(len(n) + 1):
            saved[n[:depth]] += value
            leaves[n[:depth]] += not children[n]
    return sorted((
        min(convs), len(n), min(nodes[n[:-1]]) if n else None, len(convs), children[n], leaves[n], saved[n],
        hashlib.sha256(",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(n)))).encode()).hexdigest())
        for n, convs in nodes.items())


def trie(spark, rows, members=None):
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA), members).collect()))


def test_random_conversations(spark):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["a", "b b", ""]), "x") for c in range(-40, 160) for t in range(rng.randrange(1, 7))]
    rng.shuffle(rows)
    assert trie(spark, rows) == expected(rows)


def test_heights_of_several_bands(spark):
    """Paths of over 300 turns need bands of bands."""
    rows = []
    for conv, (size, fork) in enumerate([(300, 300), (310, 290), (310, 17), (33, 16), (16, 0), (1, 1), (290, 290)]):
        rows += [(conv, t, "user", "same words" if t < fork else f"own {conv}", None) for t in range(size)]
    assert trie(spark, rows) == expected(rows)


def test_odd_rows_and_members_without_turns(spark):
    rows = [(1, None, None, None, None), (1, 0, "user", "one\x85two \t three", None), (2, None, "", "", None), (None, 1, "user", "lost", None),
            (3, 0, "user", "x" * 100_000, None), (3, 0, "user", "x" * 100_000, None), (4, 0, "u", "serx", None), (5, 0, "us", "erx", None)]
    members = spark.createDataFrame([(2,), (9,), (None,)], "conv_id long")
    assert trie(spark, rows, members) == expected(rows, [9])


def test_many_conversations_at_one_node(spark):
    rows = [(c * 7, 0, "user", "hello", None) for c in range(25_000)]
    assert trie(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert trie(spark, []) == []
