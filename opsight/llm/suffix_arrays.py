"""Suffix arrays and common prefixes in NumPy, and exact removal of repeated byte strings.

`remove_repeats` deletes every byte covered by a string of ``length`` bytes that also
starts earlier in the collection.  Winnowed seeds (see `shared_runs`) bring equal strings
to the same shard; each shard sorts its suffixes and reads repeats off neighbours with a
long common prefix.  A seed with more text than one shard is split: its strings of
``length`` bytes go out one by one under their own hashes, so that only strings that can
be equal meet, in any task.  Where even one string fills a shard, later shards look their
strings up in the sorted earlier ones by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm import textarrays as ta
from opsight.llm.shared_runs import byte_symbols, keyed_text, marked_runs, merged, unpack

SHARD_BYTES = 2_000_000
SEED_BYTES = 32
SPLIT_WINDOWS = 200_000


def suffix_array(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in sorted order (Larsson and Sadakane).

    Suffixes are sorted by their first bytes, then groups that are still equal are
    refined by the rank of the suffix that begins where the compared part ends, which
    doubles the compared length each time.  Sorted groups are never touched again.  With
    ``depth``, refinement may stop once that many bytes are compared.
    """
    n = len(data)
    depth = n if depth is None else depth
    key = np.zeros(n, np.uint64)
    for i in range(7):
        key <<= np.uint64(9)
        key[:n - i] |= data[i:].astype(np.uint64) + np.uint64(1)
    order = np.argsort(key)
    key = key[order]
    at = np.arange(n)  # sorted places that are not final yet
    rank = np.empty(n, np.int64)
    compared = 7
    while len(at):
        new = np.append(True, key[1:] != key[:-1])
        head = at[np.flatnonzero(new)]
        size = np.diff(np.append(np.flatnonzero(new), len(at)))
        rank[order[at]] = np.repeat(head, size)
        at = at[np.repeat(size > 1, size)]
        if compared >= depth:
            break
        suffix = order[at]
        follow = suffix + compared
        key = (rank[suffix] << 32) | np.where(follow < n, rank[np.minimum(follow, n - 1)] + 1, 0)
        by = np.argsort(key)
        order[at], key = suffix[by], key[by]
        compared *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int | None = None) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it, up to ``most`` (Kasai).

    Going through the text from left to right, the common prefix shrinks by at most one
    from a position to the next, so each comparison starts where the last one ended.
    The text is cut into lanes that advance together, eight bytes at a comparison.  A
    prefix that reached ``most`` carries nothing over: where ``order`` compared no further,
    it may hold such suffixes in any order.
    """
    n = len(data)
    most = n if most is None else most
    if n == 0:
        return np.empty(0, np.int64)
    eight = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    eight = np.ascontiguousarray(eight).view("<u8").ravel()
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    lanes = max(1, min(4096, n // 64))
    steps = -(-n // lanes)
    begin = np.arange(lanes) * steps
    held = np.zeros(lanes, np.int64)
    out = np.zeros(n, np.int64)
    for t in range(steps):
        here = begin + t
        lane = np.flatnonzero(here < n)
        here = here[lane]
        other = before[here]
        held[lane] = np.where((other >= 0) & (held[lane] < most), np.maximum(held[lane] - 1, 0), 0)
        go = other >= 0
        lane, a, b = lane[go], here[go], other[go]
        room = np.minimum(n - np.maximum(a, b), most)
        h = held[lane]
        live = np.flatnonzero(h < room)
        while len(live):
            x = eight[a[live] + h[live]] ^ eight[b[live] + h[live]]
            equal = np.where(x == 0, 8, np.bitwise_count((x & (~x + np.uint64(1))) - np.uint64(1)) >> 3)
            h[live] += equal
            live = live[(equal == 8) & (h[live] < room[live])]
        held[lane] = h = np.minimum(h, room)
        out[a] = h
    return out[order]


def _strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(data, length)[starts].view(f"S{length}").ravel()


class _Shards:
    """Judges pieces of text that arrive by seed and then in document order, one shard at a time."""

    def __init__(self, length: int):
        self.length = length
        self.seed: int | None = None  # a seed that continues from the last shard, and its sorted strings so far
        self.sorted: list[np.ndarray] = []

    def judge(self, seed: np.ndarray, doc: np.ndarray, start: np.ndarray, data: np.ndarray, bounds: np.ndarray,
              more: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows that start earlier; ``more`` says that the last seed has further pieces."""
        count = np.diff(bounds) - self.length + 1
        piece = np.repeat(np.arange(len(count)), count)
        inside = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        window = bounds[piece] + inside
        order = suffix_array(data, self.length)
        group = np.empty(len(data), np.int64)
        group[order] = np.cumsum(common_prefixes(data, order, self.length) < self.length)
        label, first = np.unique(group[window], return_index=True)
        earlier = np.ones(len(window), bool)
        earlier[first] = False
        if self.seed is not None and seed[0] == self.seed:
            of = np.flatnonzero((seed[piece] == self.seed) & ~earlier)
            strings = _strings(data, window[of], self.length)
            for run in self.sorted:
                place = np.minimum(np.searchsorted(run, strings), len(run) - 1)
                earlier[of] |= run[place] == strings
        else:
            self.sorted = []
        self.seed = int(seed[-1]) if more else None
        if more:
            if seed[0] != seed[-1]:
                self.sorted = []
            of = np.flatnonzero((seed[piece] == seed[-1]) & ~earlier)
            if len(of):
                self.sorted.append(np.sort(_strings(data, window[of], self.length)))
        else:
            self.sorted = []
        at = start[piece[earlier]] + inside[earlier]
        return merged(doc[piece[earlier]], at, at + 1)


_SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])


def _spans(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
                                      schema=_SPANS)


def _single_strings(data: np.ndarray, at: np.ndarray, doc: np.ndarray, start: np.ndarray, length: int):
    """Hash, document, start and content of the first of each group of equal strings, and which others start later."""
    key = np.zeros(len(at), np.uint64)
    for i in range(length):
        key = key * np.uint64(0x9E3779B97F4A7C15) + data[at + i] + np.uint64(1)
    key = ta.mix(key, 17)
    order = np.lexsort((start, doc, key))
    key, at, doc, start = key[order], at[order], doc[order], start[order]
    strings = _strings(data, at, length)
    head = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    of = np.repeat(head, np.diff(np.append(head, len(key))))
    equal = strings == strings[of]
    later = equal & ((doc != doc[of]) | (start != start[of]))
    keep = ~equal
    keep[head] = True
    return key[keep].view(np.int64), doc[keep], start[keep], strings[keep], (doc[later], start[later])


def _pieces(length: int):
    """Cut the runs to compare out of their texts; pass on the runs already settled, merged."""
    names = ["seed", "doc_id", "start", "stop", "content"]

    def settled(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
        doc, start, stop = merged(doc, start, stop)
        spread = ta.mix(doc.astype(np.uint64), 13).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(spread), pa.array(doc), pa.array(start.astype(np.int32)),
                                           pa.array(stop.astype(np.int32)), pa.nulls(len(doc), pa.binary())], names)

    def split(data: np.ndarray, low: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = np.cumsum(count) // SPLIT_WINDOWS
        for p in np.unique(part):
            run = np.flatnonzero(part == p)
            of = np.repeat(run, count[run])
            inside = np.arange(len(of)) - np.repeat(np.cumsum(count[run]) - count[run], count[run])
            key, ids, at, strings, (later, later_at) = _single_strings(data, low[of] + inside, doc[of], start[of] + inside, length)
            offsets = pa.py_buffer((np.arange(len(key) + 1) * length).astype(np.int32))
            content = pa.Array.from_buffers(pa.binary(), len(key), [None, offsets, pa.py_buffer(strings.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids), pa.array(at.astype(np.int32)),
                                              pa.array((at + 1).astype(np.int32)), content], names)
            yield settled(later, later_at, later_at + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = ta.binary_column(batch["text"])
            ids = batch["doc_id"].fill_null(0).to_numpy()
            row, m = unpack(batch["marks"])
            if not len(row):
                continue
            gone, open_ = m["removed"].astype(bool), m["compare"].astype(bool)
            yield settled(ids[row[gone]], m["start"][gone].astype(np.int64), m["stop"][gone].astype(np.int64))
            crowded = open_ & (m["seed"] == 0)
            if crowded.any():
                begin = m["start"][crowded].astype(np.int64)
                yield from split(data, bounds[row[crowded]] + begin, ids[row[crowded]], begin, m["stop"][crowded] - begin)
                open_ &= ~crowded
            low = bounds[row[open_]] + m["start"][open_]
            high = bounds[row[open_]] + m["stop"][open_] - 1 + length
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(m["seed"][open_]), pa.array(ids[row[open_]]), pa.array(m["start"][open_]), pa.array(m["stop"][open_]),
                 pa.array([raw[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.binary())], names)
    return run


def _judge(length: int, shard_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, held, size = _Shards(length), [], 0

        def flush(rows: pa.Table, more: bool) -> pa.RecordBatch:
            data, bounds = ta.binary_column(rows["content"])
            return _spans(*shards.judge(*(rows[c].to_numpy() for c in ("seed", "doc_id", "start")), data, bounds, more))

        for batch in batches:
            settled = batch.filter(batch["content"].is_null())
            if len(settled):
                yield settled.select(["doc_id", "start", "stop"])
            batch = batch.filter(batch["content"].is_valid())
            step = 1024
            for low in range(0, len(batch), step):
                part = batch.slice(low, step)
                seeds = part["seed"].to_numpy()
                if size >= shard_bytes:
                    rows = pa.Table.from_batches(held)
                    last = rows["seed"][-1].as_py()
                    keep = int(np.searchsorted(rows["seed"].to_numpy(), last)) if seeds[0] == last else len(rows)
                    if keep == 0:  # a seed larger than a shard
                        yield flush(rows, True)
                        held, size = [], 0
                    else:
                        yield flush(rows.slice(0, keep), False)
                        held = rows.slice(keep).to_batches()
                        size = sum(b["content"].nbytes for b in held)
                held.append(part)
                size += part["content"].nbytes
        if held:
            yield flush(pa.Table.from_batches(held), False)
    return run


def repeated_spans(text: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per document with repeats: ``spans``, a list of runs of string starts (start, stop) that also start earlier."""
    marks = marked_runs(text, byte_symbols, length, min(SEED_BYTES, length), keep_first=True, crowd=shard_bytes)
    pieces = (text.join(marks, "doc_id", "left").select("doc_id", F.when(F.col("marks").isNotNull(), F.col("text")).alias("text"), "marks")
              .mapInArrow(_pieces(length), "seed long, doc_id long, start int, stop int, content binary"))
    spans = (pieces.repartition("seed").sortWithinPartitions("seed", "doc_id", "start")
             .mapInArrow(_judge(length, shard_bytes), "doc_id long, start int, stop int"))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _cut(length: int, whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, m = unpack(batch["spans"])
            row, start, stop = merged(row, m["start"].astype(np.int64), m["stop"].astype(np.int64) - 1 + length)
            first = np.searchsorted(row, np.arange(len(batch) + 1)).tolist()
            start, stop = start.tolist(), stop.tolist()
            rest, total, spans, texts = [], [], [], []
            for i, text in enumerate(batch["text"]):
                text = text.as_py() or b""
                low, high = first[i], first[i + 1]
                kept, at = [], 0
                for a, b in zip(start[low:high], stop[low:high], strict=True):
                    if whole_characters:  # a span that begins or ends inside a character leaves that character
                        while a < b and a < len(text) and text[a] & 0xC0 == 0x80:
                            a += 1
                        while b > a and b < len(text) and text[b] & 0xC0 == 0x80:
                            b -= 1
                    kept.append(text[at:a])
                    at = b
                kept.append(text[at:])
                kept = b"".join(kept)
                texts.append(kept)
                rest.append(len(text) - len(kept))
                total.append(len(text))
                spans.append(high - low)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(total, pa.int64()), pa.array(rest, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(texts, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 100, whole_characters: bool = False,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Delete every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one;
    repeats may overlap and are judged on the input.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal deleted runs) and ``kept``, the remaining bytes.
    With ``whole_characters``, characters that a run only touches stay whole.

    A null text is empty.  A row without ``doc_id`` neither counts as an occurrence nor
    loses text.  Rows that repeat a ``doc_id`` count as one document.  Other columns are
    ignored.
    """
    text = keyed_text(docs)
    spans = repeated_spans(text, length, shard_bytes)
    return text.join(spans, "doc_id", "left").mapInArrow(
        _cut(length, whole_characters), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def digest(cut: DataFrame) -> DataFrame:
    """The result of `remove_repeats` with a SHA-256 in place of the remaining bytes."""
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
