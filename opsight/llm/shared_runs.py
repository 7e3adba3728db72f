"""The first half of both substring de-duplications: which windows may repeat, and where.

Every window of ``window`` symbols is represented by its winnowed seed, so equal windows
meet under equal seeds.  Neighbouring windows with one seed travel as a single row that
carries a hash of all they cover.  Runs that are equal as a whole are settled by that
hash; only runs that share a seed but differ somewhere need their text compared, and
those are few.  A task first settles what repeats inside its own batches, so a passage
with very many copies reaches the shuffle once per batch, not once per copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.llm import textarrays as ta

_SEEDS = "seed long, piece long, doc_id long, start int, stop int, settled boolean, twin boolean"
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def byte_symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, bounds


def word_symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, stops, first = ta.words(data, bounds, ta.SPACE_SEPARATED)
    return ta.word_numbers(data, starts, stops), first


def keyed_text(docs: DataFrame) -> DataFrame:
    """Only the columns that matter, under fixed names and types."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def merged(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite spans of the same document that touch or overlap."""
    if len(doc) == 0:
        return doc, start, stop
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    lift = np.searchsorted(np.unique(doc), doc) * (int(stop.max()) + 2)
    reach = np.maximum.accumulate(stop + lift)
    new = np.append(True, (start + lift)[1:] > reach[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], (reach - lift)[last]


def _seed_rows(symbols: Symbols, window: int, k: int, keep_first: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid())
            ids = batch["doc_id"].to_numpy()
            doc, start, stop, seed, piece = ta.seeds(*symbols(*ta.binary_column(batch["text"])), window, k)
            doc = ids[doc]
            key = ta.mix(seed ^ ta.mix(piece, 3), 5)
            order = np.lexsort((start, doc, key))
            key, doc, start, stop, seed, piece = (x[order] for x in (key, doc, start, stop, seed, piece))
            head = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
            size = np.diff(np.append(head, len(key)))
            of = np.repeat(head, size)
            later = (doc != doc[of]) | (start != start[of])
            twin = np.zeros(len(key), bool)
            twin[of[later]] = True
            out = [(seed[~later], piece[~later], doc[~later], start[~later], stop[~later], twin[~later], False)]
            d, a, b = merged(doc[later], start[later], stop[later])
            spread = ta.mix(d.astype(np.uint64) ^ (a.astype(np.uint64) << np.uint64(40)), 11)
            out.append((spread, np.zeros(len(d), np.uint64), d, a, b, np.ones(len(d), bool), True))
            for s, p, d, a, b, t, settled in out:
                if len(d):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(s.view(np.int64)), pa.array(p.view(np.int64)), pa.array(d), pa.array(a.astype(np.int32)),
                         pa.array(b.astype(np.int32)), pa.array(np.full(len(d), settled)), pa.array(t)],
                        ["seed", "piece", "doc_id", "start", "stop", "settled", "twin"])
    return run


def marked_runs(docs: DataFrame, symbols: Symbols, window: int, k: int, keep_first: bool, crowd: int | None = None) -> DataFrame:
    """One row per document that has runs to remove or to compare, with the list ``marks`` of those runs.

    ``docs`` comes from `keyed_text`.  A mark counts windows: ``start`` is the first and
    ``stop`` the one after the last.  ``removed`` runs are settled: they repeat as a whole
    (with ``keep_first``, after an earlier occurrence).  ``compare`` marks one occurrence
    of each distinct run whose seed also leads other runs.  With ``crowd``, a seed whose
    runs to compare hold more symbols than that is given as zero.
    """
    rows = docs.mapInArrow(_seed_rows(symbols, window, k, keep_first), _SEEDS)
    same = Window.partitionBy("seed", "piece").orderBy("doc_id", "start")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("place", F.rank().over(same))
    if keep_first:
        again: Column = F.col("place") > 1
    else:
        rows = rows.withColumn("places", F.max("place").over(whole))
        again = F.col("twin") | (F.col("places") > 1)
    group = Window.partitionBy("seed")
    rows = rows.withColumn("mixed", F.min("piece").over(group) != F.max("piece").over(group))
    seed = F.col("seed")
    if crowd is not None:
        size = F.when(~F.col("settled") & (F.col("place") == 1), F.col("stop").cast("long") - F.col("start") + (window - 1))
        rows = rows.withColumn("crowded", F.coalesce(F.sum(size).over(group) > crowd, F.lit(False)))
        seed = F.when(F.col("crowded"), F.lit(0).cast("long")).otherwise(seed).alias("seed")
    return (rows.select("doc_id", seed, "start", "stop", (F.col("settled") | again).alias("removed"),
                        (~F.col("settled") & F.col("mixed") & (F.col("place") == 1)).alias("compare"))
            .filter("removed or compare")
            .groupBy("doc_id").agg(F.collect_list(F.struct("seed", "start", "stop", "removed", "compare")).alias("marks")))


def unpack(marks: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row and the fields of every mark in a batch; a row without marks has none."""
    if isinstance(marks, pa.ChunkedArray):
        marks = marks.combine_chunks()
    rows = np.repeat(np.arange(len(marks)), marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    flat = marks.flatten()
    return rows, {f.name: flat.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(flat.type)}
