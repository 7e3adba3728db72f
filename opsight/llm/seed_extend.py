"""Removal of word passages that occur more than once, by seed and extend.

Documents meet on winnowed seeds (see `shared_runs`).  A seed of ``SEED_WORDS`` words is
extended both ways: every split of the missing words between its left and its right side
gives one window of full length, and windows that agree between two occurrences are
repeats.  Neighbouring repeats unite into maximal ones.  Work grows with the occurrences
of a seed, never with pairs of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsight.llm import textarrays as ta
from opsight.llm.shared_runs import keyed_text, marked_runs, merged, unpack, word_symbols

SEED_WORDS = 12


def _extend(length: int):
    """A row for every extension of the seeds to compare; settled runs pass on, merged, without a window hash."""
    names = ["doc_id", "start", "stop", "seed", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, m = unpack(batch["marks"])
            if not len(row):
                continue
            ids = batch["doc_id"].fill_null(0).to_numpy()
            symbols, bounds = word_symbols(*ta.binary_column(batch["text"]))
            windows = ta.gram_hashes(symbols, length)
            gone, open_ = m["removed"].astype(bool), m["compare"].astype(bool)
            doc, start, stop = merged(ids[row[gone]], m["start"][gone].astype(np.int64), m["stop"][gone].astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)),
                                              pa.nulls(len(doc), pa.int64()), pa.nulls(len(doc), pa.int64())], names)
            count = (m["stop"] - m["start"])[open_]
            run_ = np.repeat(np.arange(len(count)), count)
            place = m["start"][open_][run_] + np.arange(len(run_)) - np.repeat(np.cumsum(count) - count, count)
            doc = row[open_][run_]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[doc]), pa.array(place.astype(np.int32)), pa.array((place + 1).astype(np.int32)),
                 pa.array(m["seed"][open_][run_]), pa.array(windows[bounds[doc] + place].view(np.int64))], names)
    return run


def repeated_passages(text: DataFrame, length: int = 35) -> DataFrame:
    """Per document with repeats: ``spans``, a list of runs of window starts (start, stop) that occur anywhere else."""
    marks = marked_runs(text, word_symbols, length, min(SEED_WORDS, length), keep_first=False)
    found = (text.join(marks, "doc_id", "left").select("doc_id", F.when(F.col("marks").isNotNull(), F.col("text")).alias("text"), "marks")
             .mapInArrow(_extend(length), "doc_id long, start int, stop int, seed long, content long"))
    # Settled runs get a key of their own, so that they spread evenly and stand alone.
    found = found.withColumn("meet", F.coalesce("content", F.xxhash64("doc_id", "start")))
    same = Window.partitionBy("meet", "seed")
    place = F.struct("doc_id", "start")
    repeated = (found.withColumn("elsewhere", F.min(place).over(same) != F.max(place).over(same))
                .filter("content is null or elsewhere"))
    return repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _keep(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, m = unpack(batch["spans"])
            row, start, stop = merged(row, m["start"].astype(np.int64), m["stop"].astype(np.int64) - 1 + length)
            first = np.searchsorted(row, np.arange(len(batch) + 1)).tolist()
            start, stop = start.tolist(), stop.tolist()
            total, gone, texts = [], [], []
            for i, text in enumerate(batch["text"]):
                words = (text.as_py() or b"").split()  # splits at exactly the six ASCII white-space bytes
                total.append(len(words))
                for j in reversed(range(first[i], first[i + 1])):
                    del words[start[j]:stop[j]]
                gone.append(total[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(texts, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])
    return run


def remove_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also occur anywhere else.

    Words are runs of anything but ASCII white space, compared as they are.  All
    occurrences of a repeated passage go, the first one too; they are judged on the
    input.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces (UTF-8).

    A null text has no words.  A row without ``doc_id`` neither counts as an occurrence
    nor loses words.  Rows that repeat a ``doc_id`` count as one document.  Other columns
    are ignored.
    """
    text = keyed_text(docs)
    return text.join(repeated_passages(text, length), "doc_id", "left").mapInArrow(
        _keep(length), "doc_id long, n_words long, n_removed long, kept binary")


def digest(kept: DataFrame) -> DataFrame:
    """The result of `remove_passages` with a SHA-256 in place of the remaining words."""
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
