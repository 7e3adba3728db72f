"""Exact top-k inner-product search with M-trees.

Vectors are dealt over shards of bounded size; each shard is one tree of pages with a
centre, a covering radius and the distance to the parent's centre.  An extra coordinate
gives all vectors of a shard the same length, so the largest inner product becomes the
smallest distance and the triangle inequality applies.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE, FANOUT = 128, 16
SHARD_VECTORS, BLOCK_QUERIES = 8192, 512


class MTree:
    """An M-tree over rows of ``vectors`` (whole numbers held as floats), searched best first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        square = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = float(square.max(initial=0))
        points = np.column_stack([vectors, np.sqrt(np.maximum(0, self.reach - square))])
        self.order: list[np.ndarray] = []
        nodes: list[list] = []  # centre, radius, distance to the parent's centre, first child or row, one after the last, leaf
        rng = np.random.default_rng(len(ids))
        queue = [(np.arange(len(ids)), None)]
        filled, made = 0, 1
        for rows, parent in queue:
            p = points[rows]
            centre = p.mean(axis=0) if len(rows) else np.zeros(points.shape[1])
            away = np.linalg.norm(p - centre, axis=1)
            node = [centre, away.max(initial=0), 0 if parent is None else np.linalg.norm(centre - parent)]
            if len(rows) <= PAGE:
                nodes.append([*node, filled, filled + len(rows), 1])
                self.order.append(rows)
                filled += len(rows)
                continue
            pick = p[rng.choice(len(rows), FANOUT, replace=False)]
            near = np.argmin((pick * pick).sum(axis=1) - 2 * p @ pick.T, axis=1)
            if np.bincount(near, minlength=FANOUT).max() == len(rows):  # equal vectors: any even split will do
                near = np.arange(len(rows)) % FANOUT
            parts = [rows[near == i] for i in range(FANOUT) if (near == i).any()]
            nodes.append([*node, made, made + len(parts), 0])
            made += len(parts)
            queue.extend((part, centre) for part in parts)
        row = np.concatenate(self.order)
        self.ids, self.points = ids[row], points[row]
        self.centre = np.array([n[0] for n in nodes])
        self.radius, self.to_parent = np.array([n[1] for n in nodes]), np.array([n[2] for n in nodes])
        self.first, self.last, self.leaf = (np.array([n[i] for n in nodes], np.int64) for i in (3, 4, 5))
        self.to_centre = np.empty(len(ids))
        for i in np.flatnonzero(self.leaf):
            a, b = self.first[i], self.last[i]
            self.to_centre[a:b] = np.linalg.norm(self.points[a:b] - self.centre[i], axis=1)

    _FIELDS = ("ids", "points", "centre", "radius", "to_parent", "first", "last", "leaf", "to_centre", "reach")

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{f: getattr(self, f) for f in self._FIELDS})
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> MTree:
        tree = cls.__new__(cls)
        with np.load(io.BytesIO(data)) as arrays:
            for f in cls._FIELDS:
                setattr(tree, f, arrays[f])
        return tree

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows for each query, without rows of its ``own`` identifier: query, identifier, score.

        Pages are taken in the order of the smallest distance that any query of the block
        may still find there.  A page is read once, for those queries only whose bound it
        does not exceed.  Ties go to the smaller identifier.
        """
        n, m = len(self.ids), len(queries)
        order = np.argsort(-self.ids, kind="stable")
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)  # a score and a place make one number that also settles ties
        q = np.column_stack([queries, np.zeros(m)])
        square = np.einsum("ij,ij->i", q, q)
        top = square + float(self.reach)  # distance**2 = top - 2 * score
        slack = 1e-6 * (1 + np.sqrt(top))  # keeps rounding from hiding a tie
        none = np.iinfo(np.int64).min
        best = np.full((m, k), none)
        limit = np.full(m, np.inf)

        def far(who: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            c = self.centre[nodes]
            return np.sqrt(np.maximum(0, square[who, None] + np.einsum("ij,ij->i", c, c) - 2 * q[who] @ c.T))

        everyone = np.arange(m)
        heap = [(0.0, 0, everyone, np.zeros(m), far(everyone, np.zeros(1, np.int64))[:, 0])]
        while heap:
            _, node, who, low, away = heapq.heappop(heap)
            on = low <= limit[who]
            who, away = who[on], away[on]
            if not len(who):
                continue
            a, b = int(self.first[node]), int(self.last[node])
            room = limit[who, None] + slack[who, None]
            if self.leaf[node]:
                near = np.abs(away[:, None] - self.to_centre[a:b]) <= room
                rows = a + np.flatnonzero(near.any(axis=0))
                score = np.rint(queries[who] @ self.points[rows, :-1].T).astype(np.int64)
                key = np.where(self.ids[rows] == own[who, None], none, score * n + place[rows])
                key = np.concatenate([best[who], key], axis=1)
                best[who] = key = np.partition(key, key.shape[1] - k, axis=1)[:, -k:]
                worst = key.min(axis=1)
                limit[who] = np.where(worst == none, np.inf, np.sqrt(np.maximum(0, top[who] - 2 * (worst // n))) + slack[who])
            else:
                near = np.abs(away[:, None] - self.to_parent[a:b]) - self.radius[a:b] <= room
                nodes = a + np.flatnonzero(near.any(axis=0))
                away = far(who, nodes)
                low = np.maximum(0, away - self.radius[nodes] - slack[who, None])
                for i, child in enumerate(nodes.tolist()):
                    heapq.heappush(heap, (float(low[:, i].min()), child, who, low[:, i], away[:, i]))
        query, column = np.nonzero(best != none)
        key = best[query, column]
        return query, self.ids[order[key % n]], key // n


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by("vec_id")
    tree = MTree(table["vec_id"].to_numpy(), _matrix(table["vector"]))
    return pa.table({"size": table["size"][:1], "shard": table["shard"][:1], "tree": pa.array([tree.dump()], pa.binary())})


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, tree = None, None
        for batch in batches:
            for i in range(len(batch)):
                here = (batch["size"][i].as_py(), batch["shard"][i].as_py())
                if here != at:
                    at, tree = here, MTree.load(batch["tree"][i].as_py())
                own = batch["queries"][i].values
                ids, vectors = own.field("vec_id").to_numpy(), _matrix(own.field("vector"))
                query, vec_id, score = tree.search(ids, vectors, k)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(vec_id), pa.array(score)],
                                                 ["query_id", "vec_id", "score"])
    return run


def whole_numbers(embedding: Column, factor: int = 64) -> Column:
    """``floor(factor * x)`` of every component; null where the vector or a component is null or not finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner products: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); all are indexed and
    searched exactly.  Ties go to the smaller ``vec_id``; a query with fewer candidates
    gets them all.  Rows without identifier or vector, or with an empty vector, take no
    part, and vectors only meet others of their length.  Rows that repeat a ``vec_id``
    are candidates each on their own, but never for a query with that ``vec_id``.  Scores
    are exact below 2**49.

    Queries travel to the shards in blocks of bounded size, so a task holds one tree and
    one block; every shard answers with ``k`` rows at most, and these are merged.
    """
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), is_query.alias("ask"))
              .withColumn("size", F.size("vector")).filter("vec_id is not null and vector is not null and size > 0"))
    n, asked = usable.agg(F.count("*"), F.count_if("ask")).first()
    shards, blocks = max(1, -(-n // shard_vectors)), max(1, -(-asked // BLOCK_QUERIES))
    trees = (usable.select("vec_id", "vector", "size", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).alias("shard"))
             .groupBy("size", "shard").applyInArrow(_build, "size int, shard long, tree binary"))
    queries = (usable.filter("ask").groupBy("size", F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(blocks)).alias("block"))
               .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
               .select("size", "queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")))
    found = (queries.join(trees, ["size", "shard"]).select("size", "shard", "tree", "queries")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
