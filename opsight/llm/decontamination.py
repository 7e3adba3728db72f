"""Finding benchmark passages in documents by winnowing.

Both sides keep the smallest ``GRAM_WORDS``-gram hash of every window, so a document and
an item that share a window share that fingerprint.  A bitmap of fixed size holds the
item fingerprints and lets almost every other document fingerprint go where the text is
read; what is left is extended to whole windows and joined with those of the items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm import textarrays as ta
from opsight.llm.shared_runs import keyed_text

GRAM_WORDS = 5
FILTER_BITS = 1 << 23  # one MiB, whatever the benchmark's size

_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def normal_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the lower-cased words: runs of ASCII letters and digits and of all non-ASCII characters."""
    data = _LOWER[data]
    starts, stops, first = ta.words(data, bounds, _ALNUM)
    return ta.word_numbers(data, starts, stops), first


def _windows(symbols: np.ndarray, bounds: np.ndarray, length: int, wanted: np.ndarray | None):
    """Document, start, fingerprint and hash of the windows of ``length`` words whose fingerprint is wanted."""
    doc, start, stop, seed, _ = ta.seeds(symbols, bounds, length, min(GRAM_WORDS, length))
    seed = ta.mix(seed, length)
    if wanted is not None:
        bit = seed & np.uint64(FILTER_BITS - 1)
        hit = (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        doc, start, stop, seed = doc[hit], start[hit], stop[hit], seed[hit]
    count = stop - start
    run = np.repeat(np.arange(len(count)), count)
    start = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    doc = doc[run]
    whole = ta.gram_hashes(symbols, length)[bounds[doc] + start] if len(doc) else np.empty(0, np.uint64)
    return doc, start, seed[run], whole


def _item_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, bounds = normal_words(*ta.binary_column(batch["text"]))
            size = np.minimum(np.diff(bounds), window)
            for length in np.unique(size[size > 0]).tolist():
                doc, _, seed, whole = _windows(symbols, bounds, length, None)
                own = size[doc] == length
                yield pa.RecordBatch.from_arrays(
                    [batch["item_id"].take(pa.array(doc[own])), pa.array(np.full(own.sum(), length, np.int32)),
                     pa.array(seed[own].view(np.int64)), pa.array(whole[own].view(np.int64))], ["item_id", "length", "seed", "whole"])
    return run


def _document_windows(lengths: list[int], wanted: np.ndarray):
    names = ["doc_id", "n_words", "length", "start", "seed", "whole"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            symbols, bounds = normal_words(*ta.binary_column(batch["text"]))
            n = len(ids)
            # A row for the document itself; its key matches no item and spreads such rows evenly.
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.diff(bounds)), pa.array(np.zeros(n, np.int32)), pa.nulls(n, pa.int32()),
                 pa.array(ids, pa.int64()), pa.array(np.zeros(n, np.int64))], names)
            for length in lengths:
                doc, start, seed, whole = _windows(symbols, bounds, length, wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[doc], pa.int64()), pa.nulls(len(doc), pa.int64()), pa.array(np.full(len(doc), length, np.int32)),
                     pa.array(start.astype(np.int32)), pa.array(seed.view(np.int64)), pa.array(whole.view(np.int64))], names)
    return run


def _fingerprint_filter(items: DataFrame) -> tuple[list[int], np.ndarray]:
    """The window lengths in use (13 at most) and the bitmap of all item fingerprints."""
    bit = F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1  # these functions count from one
    rows = items.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"), F.collect_set("length").alias("lengths")).collect()
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in rows:
        part = np.frombuffer(bytes(r.bits), np.uint8)
        at = (r.bucket - 1) * len(part)
        wanted[at:at + len(part)] = part
    return sorted({x for r in rows for x in r.lengths}), wanted


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """Count the words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or all of a shorter item.  A
    document is ``contaminated`` when at least one word in ``one_in`` is hit.  Returns
    ``doc_id``, ``n_words``, ``n_hit``, ``items`` (identifiers of the items found, sorted
    as strings) and ``contaminated``.

    A null text has no words.  Documents and items without an identifier take no part.
    Rows that repeat an identifier count as one item, and as one document when they
    repeat its text.  Other columns are ignored.
    """
    items = (benchmark.filter("item_id is not null")
             .select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
             .mapInArrow(_item_windows(window), "item_id string, length int, seed long, whole long").distinct())
    lengths, wanted = _fingerprint_filter(items)
    found = keyed_text(docs).filter("doc_id is not null").mapInArrow(
        _document_windows(lengths, wanted), "doc_id long, n_words long, length int, start int, seed long, whole long")
    hits = found.join(items, ["length", "seed", "whole"], "left").groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("item_id").isNotNull(), F.struct("start", (F.col("start") + F.col("length")).alias("stop")))).alias("spans"),
        F.collect_set("item_id").alias("items"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct((acc["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], acc["end"]))).alias("n"),
                                F.greatest(acc["end"], s["stop"]).alias("end")), lambda acc: acc["n"])
    return (hits.select("doc_id", "n_words", covered.alias("n_hit"), F.array_sort("items").alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))))


def digest(found: DataFrame) -> DataFrame:
    """The result of `find_contamination` with the count and a SHA-256 of the items in place of their list."""
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")
