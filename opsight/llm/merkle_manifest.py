"""A Merkle tree over a collection: proofs that a row is part of it, unchanged.

Rows are the leaves of one tree per group (such as a source); the tops of these trees are the
leaves of one more tree, whose top stands for the whole collection.  Every 16 consecutive
nodes have a parent, the digest of their digests.

Builders work on aligned blocks of 4,096 nodes.  Each appends its nodes to a log as soon as
they are complete (postorder), so a node's place in the log follows from the sizes of
the subtrees before it, and a proof reads its siblings from the log without a search.
Blocks of any number of rows or levels are never held in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.llm.ordered import running_totals, spread, stored

FAN_OUT = 16
BLOCK_LEVELS = 3
BLOCK = FAN_OUT ** BLOCK_LEVELS


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes before it; a null is ``-``."""
    fields = [F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*fields), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(total: int) -> int:
    """How many levels a builder adds to a block in a tree of ``total`` nodes."""
    levels = 0
    while levels < BLOCK_LEVELS and FAN_OUT ** levels < total:
        levels += 1
    return levels


def write_log(leaves: list[str], levels: int) -> list[str]:
    """The digests of a block's nodes in the order in which they are complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves, 1):
        for level in range(levels + 1):
            log.append(node)
            runs[level].append(node)
            if level == levels or (i % FAN_OUT ** (level + 1) and i < len(leaves)):
                break
            node = digest("".join(runs[level]))
            runs[level] = []
    return log


def log_position(level: int, index: int, leaves: int) -> int:
    """Where the log of a block with so many leaves holds the ``index``-th node of a level.

    Up to its last leaf, every subtree that ended before it has added one node of its level.
    """
    last = min((index + 1) * FAN_OUT ** level, leaves) - 1
    return last + sum(last // FAN_OUT ** k for k in range(1, BLOCK_LEVELS)) + level


def siblings(log: list[str], leaves: int, levels: int) -> Iterator[list[tuple[str, str]]]:
    """For every leaf of a block, level by level, the digests before and after its own node in its run."""
    above: list[list[tuple[str, str]]] = [[]]
    for level in reversed(range(levels)):
        width = -(-leaves // FAN_OUT ** level)
        paths = []
        for first in range(0, width, FAN_OUT):
            run = [log[log_position(level, j, leaves)] for j in range(first, min(first + FAN_OUT, width))]
            higher = above[first // FAN_OUT]
            paths += [[("".join(run[:k]), "".join(run[k + 1:])), *higher] for k in range(len(run))]
        above = paths
    return iter(above)


_LOG = "tree string, block long, total long, log array<string>"
_PATH = "tree string, block long, before array<string>, after array<string>, subroot string, root string"
_PROOF = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def _append(group: pa.Table) -> pa.Table:
    group = group.sort_by("position")
    total = group["total"][0].as_py()
    log = write_log(group["digest"].to_pylist(), levels_above(total))
    return pa.table({"tree": group["tree"][:1], "block": group["block"][:1], "total": group["total"][:1],
                     "log": pa.array([log], pa.list_(pa.string()))})


def _leaves(block: int, total: int) -> int:
    return min(BLOCK, total - block * BLOCK)


def _descend(group: pa.Table) -> pa.Table:
    """Extend the path of a block's top to each of its leaves, which are tops of blocks below."""
    row = group.to_pylist()[0]
    size = _leaves(row["block"], row["total"])
    below = list(siblings(row["log"], size, levels_above(row["total"])))
    first = row["block"] * BLOCK
    return pa.table({
        "tree": pa.array([row["tree"]] * size), "block": pa.array(range(first, first + size), pa.int64()),
        "before": pa.array([[a for a, _ in p] + row["before"] for p in below], pa.list_(pa.string())),
        "after": pa.array([[b for _, b in p] + row["after"] for p in below], pa.list_(pa.string())),
        "subroot": pa.array([row["subroot"]] * size, pa.string()), "root": pa.array([row["root"]] * size, pa.string())})


def _prove(rows: pa.Table, logs: pa.Table) -> pa.Table:
    block = logs.to_pylist()[0]
    rows = rows.sort_by("position")
    higher = list(zip(block["before"], block["after"], strict=True))
    out = []
    paths = siblings(block["log"], _leaves(block["block"], block["total"]), levels_above(block["total"]))
    for key, leaf, claimed, path in zip(*(rows[c].to_pylist() for c in ("key", "digest", "claimed")), paths, strict=True):
        path += higher
        node = claimed
        for before, after in path:
            node = digest(before + node + after)
        out.append((key, leaf, block["subroot"], block["root"], digest("".join(a + b for a, b in path)), node))
    columns = list(zip(*out, strict=True))
    return pa.table([pa.array(c, pa.string()) for c in columns], [f.split()[0] for f in _PROOF.split(", ")])


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The logs of all trees, one table per round of blocks; in the last, each tree has one block.

    ``nodes`` hold ``tree``, ``position`` in it, ``total`` (its nodes) and ``digest``.
    """
    rounds = []
    while True:
        blocks = nodes.select("tree", "position", "total", "digest", F.expr(f"position div {BLOCK}").alias("block"))
        rounds.append(stored(blocks.groupBy("tree", "block").applyInArrow(_append, _LOG), "manifest-log"))
        if not rounds[-1].agg(F.max("block")).first()[0]:
            return rounds
        nodes = rounds[-1].select("tree", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"),
                                  F.element_at("log", -1).alias("digest"))


def _paths(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """From the path above each tree's top to those above all of its lowest blocks."""
    for logs in reversed(rounds[1:]):
        tops = logs.join(tops, ["tree", "block"]).groupBy("tree", "block").applyInArrow(_descend, _PATH)
    return tops


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    counted = running_totals(spread(rows.withColumn("one", F.lit(1)), ["tree"], order, name), ["tree"], order, ["one"])
    return counted.withColumn("position", F.col("running_one") - 1).withColumnRenamed("all_one", "total")


def prove(rows: DataFrame) -> DataFrame:
    """Build the manifest of a collection and check every row's claimed digest against it.

    ``rows`` hold ``key`` (its order within the group), ``group``, ``leaf`` (the digest that
    goes into the tree) and ``claimed`` (that of the copy to check); other columns are not
    used.  Returns ``key`` and ``leaf``, ``subroot`` (top of the group's tree), ``root``,
    ``proof_sha256`` (digest of all siblings up to the root, from left to right, level
    by level), ``folded_root`` (what the claimed digest and these siblings give) and
    ``verified``, whether that is the root.

    Groups are ordered by their UTF-8 bytes with null first, keys ascending with null
    first, equal keys by digest.  Repeated rows are leaves of their own.  A null digest
    counts as that of a null.  An empty table has no rows and no root.
    """
    key_type = rows.schema["key"].dataType.simpleString()
    nothing = row_digest(F.lit(None))
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")).alias("tree"), "key",
                         F.coalesce("leaf", nothing).alias("digest"), F.coalesce("claimed", nothing).alias("claimed"))
    leaves = stored(_numbered(leaves, ["key", "digest", "claimed"], "manifest-leaves"), "manifest-numbered")
    rounds = _grow(leaves)

    top = F.element_at("log", -1)
    groups = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), top.alias("digest"))
    groups = stored(_numbered(groups, ["group"], "manifest-groups"), "manifest-groups")
    upper = _grow(groups)
    none = F.array().cast("array<string>")
    above = upper[-1].select("tree", "block", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), top.alias("root"))
    for logs in reversed(upper):
        above = logs.join(above, ["tree", "block"]).groupBy("tree", "block").applyInArrow(_descend, _PATH)
    tops = groups.join(above.drop("tree", "subroot"), groups["position"] == above["block"]).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("block"), "before", "after", F.col("digest").alias("subroot"), "root")

    logs = rounds[0].join(_paths(rounds, tops), ["tree", "block"])
    lowest = leaves.select("tree", F.expr(f"position div {BLOCK}").alias("block"), "position", F.col("key").cast("string"), "digest", "claimed")
    proofs = lowest.groupBy("tree", "block").cogroup(logs.groupBy("tree", "block")).applyInArrow(_prove, _PROOF)
    return proofs.withColumn("key", F.col("key").cast(key_type)).withColumn("verified", F.col("folded_root") == F.col("root"))
