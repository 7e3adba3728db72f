"""The Merkle manifest against trees built whole in memory."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from opsight.llm import merkle_manifest as mm


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root, and per leaf the siblings before and after its node on every level."""
    paths = [[] for _ in leaves]
    nodes, below = list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for leaf in below[j]:
                    paths[leaf].append(("".join(nodes[run.start:j]), "".join(nodes[j + 1:run.stop])))
        below = [[leaf for j in run for leaf in below[j]] for run in runs]
        nodes = [sha("".join(nodes[j] for j in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2], r[3])):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([r[2] for r in g]) for g in groups.values()]
    root, upper = tree([t[0] for t in trees])
    out = []
    for members, (subroot, paths), above in zip(groups.values(), trees, upper, strict=True):
        for (key, _, leaf, claimed), path in zip(members, paths, strict=True):
            node = claimed
            for before, after in path + above:
                node = sha(before + node + after)
            out.append((key, leaf, subroot, root, sha("".join(a + b for a, b in path + above)), node, node == root))
    return out


def proved(spark, rows):
    df = spark.createDataFrame(rows, "key long, `group` string, leaf string, claimed string")
    got = mm.prove(df).select("key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()
    return sorted(map(tuple, got), key=str)


@pytest.mark.parametrize("sizes", [[1], [2, 1], [17, 16, 1, 300], [4097, 1, 5], [1] * 20])
def test_equals_trees_in_memory(spark, sizes):
    rng = random.Random(len(sizes))
    rows = []
    for g, size in enumerate(sizes):
        for i in range(size):
            leaf = sha(f"{g}/{i}")
            rows.append((rng.randrange(10**9), None if g == 1 else f"é{g}", leaf, sha("other") if i % 7 == 3 else leaf))
    rng.shuffle(rows)
    assert proved(spark, rows) == sorted(expected(rows), key=str)


def test_repeated_rows_and_null_keys(spark):
    leaf = sha("x")
    rows = [(None, "a", leaf, leaf), (3, "a", leaf, leaf), (3, "a", leaf, leaf), (3, "", sha("y"), leaf), (3, None, leaf, leaf)]
    got = proved(spark, rows)
    assert got == sorted(expected(rows), key=str)
    assert [r[-1] for r in got].count(False) == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], "key long, `group` string, leaf string, claimed string, tree string")
    assert mm.prove(empty).collect() == []


def test_row_digest_tells_null_from_text_and_one_field_from_two(spark):
    rows = spark.createDataFrame([(None, "ä"), ("-", "ä"), ("", "ä"), ("ä", None)], "a string, b string")
    got = [r[0] for r in rows.select(mm.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [sha("-2:ä"), sha("1:-2:ä"), sha("0:2:ä"), sha("2:ä-")]


def test_log_positions_address_every_node():
    for leaves in (1, 2, 15, 16, 17, 255, 256, 257, 600, 4095, 4096):
        log = mm.write_log([str(i) for i in range(leaves)], mm.BLOCK_LEVELS)
        nodes = [str(i) for i in range(leaves)]
        for level in range(mm.BLOCK_LEVELS + 1):
            assert [log[mm.log_position(level, i, leaves)] for i in range(len(nodes))] == nodes
            nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
