"""Near-duplicate documents by DartMinHash signatures and banded joining.

A signature takes about ``k log k`` darts for a whole set instead of ``k`` hashes for
every element.  Bands of equal signature values bring likely pairs together, the exact
similarity of word shingles decides, and connected documents form one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.llm import textarrays as ta
from opsight.llm.shared_runs import keyed_text, word_symbols
from opsight.session import shared_dir

BANDS, BAND_ROWS = 32, 6


def dart_signatures(elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """A weighted MinHash signature of ``k`` values for each set ``elements[bounds[i]:bounds[i + 1]]``.

    Every element owns a fixed random stream of darts in the plane of weight and rank;
    a set is hit by the darts below the weight it gives the element.  Darts also carry a
    coordinate, and each coordinate keeps its dart of lowest rank.  Two sets agree at a
    coordinate with the probability of their weighted Jaccard similarity.  Only ranks low
    enough to fill all coordinates are thrown; a set with a gap is thrown at again, twice
    as far.  An empty set has all values 2**32 - 1.
    """
    n = len(bounds) - 1
    none = np.uint64(2**64 - 1)
    best = np.full(n * k, none)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    layers = np.ceil(weights).astype(np.int64)  # weight is cut into layers of one
    of = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(of)) - np.repeat(np.cumsum(layers) - layers, layers)
    owner, height = owner[of], np.minimum(1.0, weights[of] - layer)
    stream = ta.mix(elements[of] + layer.astype(np.uint64) * np.uint64(0xA0761D6478BD642F), 17)
    total = np.bincount(owner, np.ones(len(of)), n)
    mass = np.bincount(owner, height, n)
    reach = k * (np.log(k) + 3) / np.maximum(mass, 1e-9)
    todo = total > 0
    while todo.any():
        keep = todo[owner]
        who, high, s = owner[keep], height[keep], stream[keep]
        rank = np.zeros(len(s))
        best.reshape(n, k)[todo] = none
        turn = 0
        while len(s):
            turn += 1
            dart = ta.mix(s, 2 * turn)
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            near = rank <= reach[who]
            who, high, s, rank, dart = who[near], high[near], s[near], rank[near], ta.mix(dart[near], 1)
            at = who * k + ((dart >> np.uint64(32)) % np.uint64(k)).astype(np.int64)
            value = (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
            under = ta.mix(dart, 5).astype(np.float64) * 2.0**-64 < high
            np.minimum.at(best, at[under], value[under])
        todo &= (best.reshape(n, k) == none).any(axis=1)
        reach *= 2
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(n, k)


def shingle_sets(symbols: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each document; a shorter text is one shingle."""
    n = len(bounds) - 1
    length = np.diff(bounds)
    grams = ta.gram_hashes(symbols, size)
    doc = np.repeat(np.arange(n), length)
    at = np.flatnonzero(np.arange(len(symbols)) + size <= bounds[doc + 1]) if len(symbols) else np.empty(0, np.int64)
    short = np.flatnonzero((length > 0) & (length < size))
    doc = np.concatenate([doc[at], short])
    value = np.concatenate([grams[at], ta.span_hashes(symbols, bounds[short], bounds[short + 1])])
    key = ta.mix(value ^ ta.mix(doc.astype(np.uint64), 19), 23)
    _, first = np.unique(key, return_index=True)
    first = first[np.argsort(doc[first], kind="stable")]
    return value[first], np.searchsorted(doc[first], np.arange(n + 1))


def _signatures(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            step = max(1, min(len(whole), int(4_000_000 * len(whole) / max(1, whole["text"].nbytes))))
            for low in range(0, len(whole), step):  # bounds the memory of the dart arrays
                batch = whole.slice(low, step)
                values, bounds = shingle_sets(*word_symbols(*ta.binary_column(batch["text"])), size)
                marks = dart_signatures(values, np.ones(len(values)), bounds, bands * rows).astype(np.uint64)
                marks = marks.reshape(-1, bands, rows)
                band = np.tile(np.arange(bands, dtype=np.uint64), (len(batch), 1))
                for r in range(rows):
                    band = ta.mix(band ^ marks[:, :, r], 29 + r)
                sums = np.append(np.uint64(0), np.cumsum(ta.mix(values, 31)))
                full = np.diff(bounds) > 0
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * bands),
                                                 pa.array(band.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64), mask=~full),
                     pa.array(np.diff(bounds)), lists], ["doc_id", "content", "n_shingles", "bands"])
    return run


def _similar(size: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_sets(*word_symbols(*ta.binary_column(batch[c])), size) for c in ("text", "leader_text")]
            keys, sizes = [], []
            for values, bounds in sets:
                pair = np.repeat(np.arange(len(batch), dtype=np.uint64), np.diff(bounds))
                keys.append(ta.mix(values ^ ta.mix(pair, 19), 23))
                sizes.append(np.diff(bounds))
            pair = np.repeat(np.arange(len(batch)), sizes[0])
            common = np.bincount(pair[np.isin(keys[0], keys[1])], minlength=len(batch))
            # Compared as whole numbers, so that a similarity of exactly `least` counts.
            close = common * 1_000_000 >= (sizes[0] + sizes[1] - common) * round(least * 1_000_000)
            yield batch.select(["head", "leader"]).filter(pa.array(close))
    return run


def connected(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) the smallest node of its component: columns node, class_id.

    Each turn hangs all larger neighbours of a node on its smallest one, then the
    smaller ones, until nothing moves; the number of turns grows with the logarithm of
    the longest path.  Minima are taken before rows meet, so a node with very many links
    needs no special care.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("class_id")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        links = small.union(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()


def _alike(pairs: DataFrame, text: DataFrame, shingle: int, least: float) -> DataFrame:
    """The ``pairs`` (head, leader) whose texts have an exact shingle similarity of at least ``least``."""
    left = pairs.join(text.withColumnRenamed("doc_id", "head"), "head")
    both = left.join(text.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text")), "leader")
    return both.select("head", "leader", "text", "leader_text").mapInArrow(
        _similar(shingle, least), "head long, leader long").select(F.col("head").alias("a"), F.col("leader").alias("b"))


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = shingle_sets(*word_symbols(*ta.binary_column(batch["text"])), size)
            row = pa.array(np.repeat(np.arange(len(batch)), np.diff(bounds)))
            yield pa.RecordBatch.from_arrays(
                [batch["head"].take(row), batch["size"].take(row), batch["class_id"].take(row), pa.array(values.view(np.int64))],
                ["head", "size", "class_id", "shingle"])
    return run


def unsettled(banded: DataFrame, classes: DataFrame) -> DataFrame:
    """The sets that share a band with a set of another class: columns head, size, class_id."""
    placed = banded.join(classes.withColumnRenamed("node", "head"), "head", "left").withColumn(
        "class_id", F.coalesce("class_id", "head"))
    mixed = placed.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("low <> high")
    return placed.join(mixed, "band", "left_semi").select("head", "size", "class_id").distinct()


def pairs_by_rare_shingles(shingles: DataFrame, least: float) -> DataFrame:
    """Pairs of sets of different classes that can have a similarity of ``least``: columns head, leader.

    ``shingles`` has one row for each member of a set: head, size, class_id, shingle.  With
    all members ordered from rare to frequent, two similar sets have their first common
    member near the start of both, and the closer their sizes are, the nearer.  So each set
    offers its first members, as many as the size of the partner asks for, and only sets that
    meet there are paired.  No similar pair is lost, and sets that differ from a common
    original in words of their own do not meet.
    """
    step = 1.05  # sizes are compared in classes of 5 percent
    size_class = lambda size: F.floor(F.log(size) / np.log(step) + 1e-9)
    often = shingles.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    order = Window.partitionBy("head").orderBy(F.coalesce("n", F.lit(1)), "shingle")
    first = (shingles.join(often, "shingle", "left").withColumn("left_over", F.col("size") - F.row_number().over(order) + 1)
             .filter(F.col("n").isNotNull() & (F.col("left_over") >= F.col("size") * least - 1e-6)))
    offers = first.withColumn("own", size_class(F.col("size"))).withColumn("other", F.explode(F.sequence(
        size_class(F.greatest(F.lit(1.0), F.col("size") * least)), size_class(F.col("size") / least))))
    partner = F.greatest(F.col("size") * least, F.pow(F.lit(step), F.col("other")))
    offers = offers.filter(F.col("left_over") >= (F.col("size") + partner) * (least / (1 + least)) - 1e-3).select(
        "shingle", "own", "other", "head", "size", "class_id")
    # Offers met by one class only are finished, and the largest class is not paired with itself.
    offers = offers.select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    parts = offers.groupBy("shingle", "low", "high", "class_id").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("shingle", "low", "high").agg(
        F.count("*").alias("classes"), F.max_by("class_id", F.struct("n", "class_id")).alias("largest")).filter("classes > 1")
    offers = offers.join(mixed.drop("classes"), ["shingle", "low", "high"])
    few = offers.filter("class_id <> largest").select(
        "shingle", F.col("own").alias("other"), F.col("other").alias("own"),
        F.col("head").alias("a"), F.col("size").alias("a_size"), F.col("class_id").alias("a_class"))
    met = few.join(offers, ["shingle", "own", "other"]).filter(
        "a_class <> class_id and (class_id = largest or a > head)").filter(_fit(F.col("a_size"), F.col("size"), least))
    return met.select(F.greatest("a", "head").alias("head"), F.least("a", "head").alias("leader")).distinct()


def _fit(a: Column, b: Column, least: float) -> Column:
    """Sets of too different sizes cannot be similar enough, whatever they hold."""
    return F.least(a, b) * 1_000_000 >= F.greatest(a, b) * round(least * 1_000_000)


def near_duplicates(docs: DataFrame, shingle: int = 5, least: float = 0.8, bands: int = BANDS,
                    rows: int = BAND_ROWS) -> DataFrame:
    """Class of each document under word-shingle similarity: columns ``doc_id`` and ``class_id``.

    ``class_id`` is the smallest ``doc_id`` of the class; a document without near copies
    is its own class.  Documents with equal shingle sets are joined first and searched
    once.  In every band the other sets are compared with the first, which settles most
    groups of copies.  Sets that still share a band but no class then meet by their rarest
    shingles, which loses no similar pair, so the classes are at least those of comparing
    all pairs in every band.  A pair is linked when its
    exact Jaccard similarity is at least ``least``.  With the default bands, a pair at
    0.8 shares none with a probability of 6 in 100,000.

    Texts without words form no class with others.  A text of fewer than ``shingle``
    words is one shingle.  Rows without ``doc_id`` have no result; rows that repeat a
    ``doc_id`` and its text count as one document.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    text = keyed_text(docs)
    signed = text.filter("doc_id is not null").mapInArrow(
        _signatures(shingle, bands, rows), "doc_id long, content long, n_shingles long, bands array<long>").checkpoint()
    heads = signed.filter("content is not null").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("head"))
    members = signed.select("doc_id", "content", "n_shingles").join(heads, ["content", "n_shingles"], "left").select(
        "doc_id", F.coalesce("head", "doc_id").alias("head"))
    firsts = heads.join(signed.select(F.col("doc_id").alias("head"), "bands"), "head")
    banded = firsts.select("head", F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(
        F.min(F.struct("head", "size")).alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n")
    banded = banded.join(shared, "band").checkpoint()
    pairs = banded.filter("head <> leader.head").filter(_fit(F.col("size"), F.col("leader.size"), least))
    links = _alike(pairs.select("head", F.col("leader.head").alias("leader")).distinct(), text, shingle, least).checkpoint()
    rest = unsettled(banded, connected(links))
    rest = text.withColumnRenamed("doc_id", "head").join(rest, "head").checkpoint()
    pairs = pairs_by_rare_shingles(rest.mapInArrow(
        _shingles(shingle), "head long, size long, class_id long, shingle long"), least)
    more = _alike(pairs, rest.select(F.col("head").alias("doc_id"), "text"), shingle, least)
    classes = connected(links.union(more))
    return (members.join(classes.withColumnRenamed("node", "head"), "head", "left")
            .select("doc_id", F.coalesce("class_id", "head").alias("class_id")).distinct())
