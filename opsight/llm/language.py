"""Language identification: averaged hashed subword embeddings under a linear softmax.

The model is trained in NumPy by stochastic gradient descent on a bounded sample of
labelled documents.  Because it is linear, embeddings and softmax weights fold into one
small table of scores per subword, and a text of any length is judged by summing rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.llm import textarrays as ta

BUCKETS = 1 << 12
SAMPLE_DOCUMENTS = 1200  # about so many documents are used for training, in equal parts per language
UNKNOWN = "und"
HAS_LETTER = r"\p{L}"

# Letters in lower case; all other ASCII characters separate words.
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x61:0x7B] = _FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_BLOCK = 1 << 18


def _subwords(data: np.ndarray) -> np.ndarray:
    """Buckets of the 3-byte and 5-byte subwords that begin at each position; the text is followed by spaces."""
    x = _FOLD[np.append(data, np.full(4, 0x20, np.uint8))].astype(np.uint32)
    three = x[:-4] | x[1:-3] << np.uint32(8) | x[2:-2] << np.uint32(16)
    five = three * np.uint32(0x85EBCA6B) ^ (x[3:-1] | x[4:] << np.uint32(8)) * np.uint32(0xC2B2AE35)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.stack([three * np.uint32(0x9E3779B1) >> shift, (five ^ five >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> shift], axis=1)


def _shares(texts):
    """The share of each bucket among a text's subwords: a vector of fixed size for a text of any length."""
    import pandas as pd

    out = []
    for text in texts:
        data, counts = np.frombuffer(text, np.uint8), np.zeros(BUCKETS)
        for low in range(0, len(data), _BLOCK):
            counts += np.bincount(_subwords(data[low:low + _BLOCK]).ravel(), minlength=BUCKETS)
        out.append((counts / max(1.0, counts.sum())).astype(np.float32))
    return pd.Series(out)


@dataclass
class LanguageModel:
    """``table`` gives every subword's score per language, already divided by the temperature."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least: float  # calibrated: hardly any document of a known language scores below

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each language for each text of a batch."""
        sums = np.zeros((len(bounds) - 1, len(self.languages)))
        # Every text is cut at the same places as in training, whatever lies beside it in the batch.
        starts = [at for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True) for at in range(a, b, _BLOCK)]
        cuts = np.array([*starts, len(data)], np.int64)
        docs = np.searchsorted(bounds, cuts[:-1], "right") - 1
        first = 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(cuts, cuts[first] + _BLOCK, "right")) - 1)
            low, high = cuts[first], cuts[last]
            places = np.arange(high - low) + 4 * np.repeat(np.arange(last - first), np.diff(cuts[first:last + 1]))
            apart = np.full(high - low + 4 * (last - first), 0x20, np.uint8)
            apart[places] = data[low:high]
            rows = _subwords(apart)[places]
            part = self.table[rows[:, 0]] + self.table[rows[:, 1]]
            np.add.at(sums, docs[first:last], np.add.reduceat(part, cuts[first:last] - low, axis=0))
            first = last
        return _softmax(sums / np.maximum(1, 2 * np.diff(bounds))[:, None] + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(shares: np.ndarray, labels: np.ndarray, languages: list[str], size: int = 16, epochs: int = 30,
        rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Train embeddings and softmax weights; every fifth row only calibrates temperature and rejection."""
    rng = np.random.default_rng(seed)
    aside = np.arange(len(shares)) % 5 == 4
    scale = np.float32(np.sqrt(BUCKETS))  # shares are tiny; this gives their average a useful length
    learned, y = np.flatnonzero(~aside), np.eye(len(languages), dtype=np.float32)[labels[~aside]]
    emb = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    out, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(learned))
        for low in range(0, len(order), 32):
            rows = order[low:low + 32]
            x = shares[learned[rows]] * scale
            hidden = x @ emb
            error = (_softmax(hidden @ out + bias) - y[rows]) / len(rows)
            back = error @ out.T
            out -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            emb -= step * x.T @ back
    table = scale * emb @ out
    check = shares[aside] if aside.any() else shares
    truth = labels[aside] if aside.any() else labels
    logits = check @ table + bias
    pick = np.arange(len(truth)), truth
    warm = min(2.0 ** np.arange(-4, 5), key=lambda t: -np.log(_softmax(logits / t)[pick] + 1e-12).sum())
    best = _softmax(logits / warm).max(axis=1)
    return LanguageModel(languages, (table / warm).astype(np.float32), bias / warm, float(min(0.5, np.quantile(best, 0.002) / 2)))


def train(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from rows of ``doc_id``, ``text`` and ``lang``; rows without text, letters or language are skipped.

    A hash of ``doc_id`` draws about ``sample`` documents, in equal parts per language.
    Only their subword shares reach the driver, 16 kB for each document whatever its length.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER))
    counts = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / len(languages) / counts[k]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    rows = (usable.filter(draw < share[F.col("lang")])
            .select("doc_id", "lang", F.pandas_udf(_shares, "array<float>")(F.col("text").cast("binary")).alias("shares")).toArrow())
    shares = np.concatenate([c.flatten().to_numpy() for c in rows["shares"].chunks] or [np.empty(0, np.float32)]).reshape(-1, BUCKETS)
    labels = np.searchsorted(np.array(languages, object), np.array(rows["lang"].to_pylist(), object))
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")  # the same model however the rows were spread
    del rows
    return fit(shares[order], labels[order], languages)


def predicted(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for a text column.

    A null text or one without a letter is ``und`` with score 0.  ``accepted`` is false
    for those and where the score is below the model's calibrated least.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def judge(texts, letters):
        import pandas as pd

        known = letters.fillna(False).to_numpy(bool) & bool(model.languages)
        lang, score = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
        if known.any():
            p = model.scores(*ta.binary_column(pa.array(texts[known], pa.large_binary())))
            lang[known], score[known] = np.array(model.languages, object)[p.argmax(axis=1)], p.max(axis=1)
        return pd.DataFrame({"lang": lang, "score": score, "accepted": known & (score >= model.least)})

    return judge(text.cast("binary"), text.rlike(HAS_LETTER))


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents that are not held out and predict all: doc_id, held_out, lang_pred, score, accepted."""
    model = train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")
