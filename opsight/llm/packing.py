"""Packing tokenised documents into sequences of fixed length by the sum-of-squares rule."""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Without two white-space characters in a row, the look-ahead changes nothing and costs much time.
SPLIT_SINGLE_SPACED = SPLIT.replace(r"|\s+(?!\S)", "")
_DOUBLE_SPACE = re.compile(r"\s\s")
# Dearer than any number of open sequences: a level that holds none is never chosen.
_EMPTY = 1 << 60


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def added_tokens(vocabulary: str) -> dict[str, int]:
    """The tokens outside the ranks that are found inside texts, from the tokenizer's JSON beside the rank file."""
    path = os.path.splitext(vocabulary)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f).get("added_tokens") or []}


def encoder(ranks: bytes, added: dict[str, int]):
    """A function from text to token ids, from the content of a rank file and the tokens added to it."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    exact = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens=added)
    single = tiktoken.Encoding("bytes-single-spaced", pat_str=SPLIT_SINGLE_SPACED, mergeable_ranks=table, special_tokens=added)
    return lambda text: (exact if _DOUBLE_SPACE.search(text) else single).encode(text, allowed_special="all")


class SumOfSquares:
    """Open sequences by fill level, and the rule that places a piece.

    A piece goes where the sum of the squared numbers of open sequences per level grows
    least, which keeps sequences of every level at hand for pieces to come.
    """

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.count = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[tuple[int, list]]] = {}

    def start(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, piece: tuple, size: int) -> tuple[int, list] | None:
        """Put a piece of ``size`` tokens into a sequence; returns the sequence if that fills it."""
        old, new = self.count[:self.capacity - size + 1], self.count[size:]
        growth = 2 * new + 1 - np.where(old > 0, 2 * old - 1, -_EMPTY)
        growth[-1] -= 2 * new[-1] + 1  # a full sequence is no longer open
        growth[0] = 2 * new[0] + 1 if size < self.capacity else 0
        level = len(growth) - 1 - int(np.argmin(growth[::-1]))
        if level:
            sequence = self.open[level].pop()
            self.count[level] -= 1
        else:
            sequence = (self.start(), [])
        sequence[1].append(piece)
        if level + size == self.capacity:
            return sequence
        self.open.setdefault(level + size, []).append(sequence)
        self.count[level + size] += 1
        return None

    def close(self) -> Iterator[tuple[int, list]]:
        """Empty the least filled sequences into the gaps of the fullest; at most one stays partly filled."""
        rest = [(level, *s) for level in sorted(self.open, reverse=True) for s in self.open[level]]
        low, high = 0, len(rest) - 1
        while low < high:
            level, number, pieces = rest[low]
            while level < self.capacity and low < high:
                donor_level, donor, given = rest[high]
                doc, start, ids, total = given.pop()
                take = min(len(ids), self.capacity - level)
                pieces.append((doc, start, ids[:take], total))
                if take < len(ids):
                    given.append((doc, start + take, ids[take:], total))
                level += take
                rest[high] = (donor_level - take, donor, given)
                if not given:
                    high -= 1
            rest[low] = (level, number, pieces)
            if level == self.capacity:
                yield number, pieces
                low += 1
        if low == high:
            yield rest[low][1], rest[low][2]
        self.open.clear()
        self.count[:] = 0


_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def _pack(vocabulary, capacity: int, end_id: int, with_tokens: bool):
    types = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_tokens
    names = [c.split()[0] for c in _PIECES.split(", ")] + ["tokens"] * with_tokens

    def rows(sequences: list[tuple[int, list]]) -> pa.RecordBatch:
        out = []
        for number, pieces in sequences:
            offset = 0
            for doc, start, ids, total in pieces:
                row = (doc, start, len(ids), zlib.crc32(ids.tobytes()), total, number, offset)
                out.append((*row, ids.view(np.int32)) if with_tokens else row)
                offset += len(ids)
        columns = list(zip(*out, strict=True)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(*vocabulary.value)
        # Numbers of different tasks never meet: the upper half is the partition.
        packer = SumOfSquares(capacity, TaskContext.get().partitionId() << 32)
        for batch in batches:
            full = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                total = len(ids)
                whole = total - total % capacity
                full += [(packer.start(), [(doc, at, ids[at:at + capacity], total)]) for at in range(0, whole, capacity)]
                if whole < total:
                    done = packer.place((doc, whole, ids[whole:].copy(), total), total - whole)
                    if done:
                        full.append(done)
                if len(full) >= 2000:
                    yield rows(full)
                    full = []
            if full:
                yield rows(full)
        yield rows(list(packer.close()))
    return run


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, end_id: int = 1,
                   with_tokens: bool = False) -> DataFrame:
    """Pack all documents, each closed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns a row for every piece: ``doc_id``, ``start`` (its document's tokens before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence; with ``with_tokens``
    also ``tokens``.  Documents longer than a sequence fill whole ones first; what is left
    is placed by `SumOfSquares`.  Each task packs its own documents and leaves at most one
    sequence partly filled.

    A null or empty text is only ``end_id``.  Repeated rows are packed each on its own;
    a null ``doc_id`` stays null.  ``vocabulary`` is a rank file, read once on the driver;
    the added tokens of a JSON of the same name beside it are single tokens in texts too.
    """
    path = vocabulary or default_vocabulary()
    with open(path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), added_tokens(path)))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _pack(shared, capacity, end_id, with_tokens), _PIECES + ", tokens array<int>" * with_tokens)
