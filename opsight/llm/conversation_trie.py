"""The prefix trie of conversations: which turns they share from the start, and what a shared cache saves.

A node is a distinct sequence of first turns.  It is known by the smallest conversation that starts
with it and its depth, so the path of one conversation names all its ancestors.  Totals over
subtrees come from bands of 16 depths: inside a band, a node's value goes to its ancestors
there only; the tops of the bands form a trie a sixteenth as high, which is totalled the same
way, and its totals then enter the bands above.  A trie of any height takes few rounds, and no
node is copied more than 16 times in one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.llm.ordered import running_totals, spread, stored

BAND = 16
# A parent with more than this share of all nodes as children is looked up by broadcast, so at most that many are.
HOT_PARENTS = 10_000
IDS_PER_CHUNK = 10_000
_SUMS = ["sum1", "sum2", "sum3", "sum4"]


def _key(values: list[Column]) -> Column:
    return F.md5(F.concat_ws(",", *values))


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every conversation at every depth: ``node`` and ``parent`` keys, ``words`` of the last turn, and whether it ``ends``.

    A node's key is a sum over its turns of 128-bit digests of depth, role and text.  Sums can be
    continued from one part of a conversation to the next, so a very long one takes many tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256).alias("said"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"), F.lit(1).alias("one"))
    everyone = said.select("conv_id") if members is None else said.select("conv_id").union(members.select("conv_id").filter("conv_id is not null"))
    start = everyone.distinct().select("conv_id", F.lit(None).cast(said.schema["turn"].dataType).alias("turn"), F.lit(None).cast("string").alias("said"),
                                       F.lit(0).cast("long").alias("words"), F.lit(1).alias("one"))
    order = ["begun", "turn", "said"]
    rows = start.unionByName(said).withColumn("begun", F.col("said").isNotNull())
    placed = running_totals(spread(rows, ["conv_id"], order, "trie-turns"), ["conv_id"], order, ["one"])
    placed = placed.withColumn("depth", F.col("running_one") - 1).withColumn("ends", F.col("running_one") == F.col("all_one"))
    digest = F.md5(F.concat_ws(":", "depth", "said"))
    parts = [F.when(F.col("begun"), F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long")).otherwise(0).alias(c)
             for i, c in enumerate(_SUMS)]
    placed = stored(placed.select("conv_id", "_part", "depth", "words", "ends", *parts), "trie-depths")
    summed = running_totals(placed, ["conv_id"], ["depth"], _SUMS)
    return summed.select(
        "conv_id", "depth", _key([F.col(f"running_{c}") for c in _SUMS]).alias("node"),
        F.when(F.col("depth") > 0, _key([F.col(f"running_{c}") - F.col(c) for c in _SUMS])).alias("parent"), "words", "ends")


def subtree_totals(rows: DataFrame, height: int, values: list[str]) -> DataFrame:
    """Per node: the sum of ``values`` over its subtree, its smallest conversation and its depth.

    ``rows`` hold the path of every conversation (``conv_id``, ``depth``, ``node``), each node's own values
    on one of its rows and 0 on the others; no depth is over ``height``.
    """
    band = F.expr(f"depth div {BAND}")
    if height >= BAND:
        tops = rows.groupBy("conv_id", band.alias("depth")).agg(F.min_by("node", "depth").alias("node"), *[F.sum(v).alias(v) for v in values])
        below = stored(subtree_totals(tops, height // BAND, values), "trie-bands")
        handed_up = below.filter("depth > 0").select("conv_id", (F.col("depth") * BAND - 1).alias("depth"), F.lit(None).cast("string").alias("node"), *values)
        rows = rows.select("conv_id", "depth", "node", *values).unionByName(handed_up)
    paths = rows.groupBy("conv_id", band.alias("band")).agg(F.collect_list(F.struct("depth", "node", *values)).alias("path"))

    def from_here(node: Column) -> Column:
        lower = F.filter("path", lambda other: other["depth"] >= node["depth"])

        def total(value: str) -> Column:
            return F.aggregate(lower, F.lit(0).cast("long"), lambda done, other: done + other[value]).alias(value)
        return F.struct(node["node"].alias("node"), node["depth"].alias("depth"), *[total(v) for v in values])

    nodes = F.filter("path", lambda node: node["node"].isNotNull())
    return paths.select("conv_id", F.inline(F.transform(nodes, from_here))).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *[F.sum(v).alias(v) for v in values])


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over the texts of its chunks, which arrive in order; only the digest's state is kept."""
    def rows(found: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])

    node = state = None
    for batch in batches:
        done = []
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if key == node:
                state.update(b",")
            else:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256()
            state.update(ids.encode())
        yield rows(done)
    if node is not None:
        yield rows([(node, state.hexdigest())])


def ended_conversations(paths: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node, ascending and joined by commas."""
    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    chunks = paths.filter("ends").groupBy("node", F.expr(f"conv_id div {IDS_PER_CHUNK}").alias("chunk")).agg(F.concat_ws(",", ids).alias("ids"))
    return chunks.repartition("node").sortWithinPartitions("node", "chunk").mapInArrow(_hash_runs, "node string, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  Parents of very many nodes are joined by broadcast, so that no task gets all their children."""
    hot = F.col("n_children") * HOT_PARENTS > nodes.count()
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    few = F.broadcast(parents.filter(hot).drop("n_children"))
    others = nodes.join(few.select("parent"), "parent", "left_anti").join(parents.filter(~hot).drop("n_children"), "parent")
    root = nodes.filter("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return nodes.join(few, "parent").unionByName(others).unionByName(root)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id`` (the smallest that starts with the node's turns), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs`` that start with it, ``n_children``, ``n_leaves``
    in its subtree (a childless node is its own), ``saved_tokens`` (over the subtree, words of a
    node's last turn times the conversations after the first) and ``ends_sha256`` (see
    `ended_conversations`).

    Turns are ordered by ``turn``, null first, equal ones by a digest of what was said; a null role or text is
    empty, and repeated rows are turns of their own.  Rows without ``conv_id`` are left out.  ``members`` may name
    further conversations, which have no turns and end at the root.  Without any there are no nodes.
    """
    paths = stored(conversation_paths(turns, members), "trie-paths")
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("words").alias("words"),
        F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends")), "trie-nodes")
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
                       (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"))
    values = ["saved_tokens", "n_leaves"]
    weighted = paths.select("conv_id", "depth", "node").join(own, ["conv_id", "depth"], "left").fillna(0, values)
    height = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(weighted, height, values).select("node", *values)
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-counted")
    return _with_parents(counted).join(totals, "node").join(ended_conversations(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
