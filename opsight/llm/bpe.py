"""Byte-pair encoding by backtracking over longest tokens, and decoding from one table of characters.

The merge rules of a vocabulary give every word one sequence of tokens.  Instead of replaying
merges, the encoder finds all tokens that occur in a word with an Aho-Corasick automaton,
takes the longest at each place, and goes back to a shorter one where two neighbours could
not have come about next to each other.  Whether they could depends on the two tokens
alone and is looked up in a table, so the work grows in proportion to the text.

Vocabularies are tokenizer JSON files with byte-level BPE models, with or without a suffix at
the ends of words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for the suffix at the end of a word; byte-level words hold no control characters.
WORD_END = "\n"
_SPACES_TO_ONE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_REMEMBERED_PIECES = 200_000
_TEXT_AT_ONCE = 1 << 24
_NEVER = 1 << 62


class Vocabulary:
    """Tokens and merge rules of a tokenizer's JSON text; tables for encoding are built at first use."""

    def __init__(self, text: str):
        self.text = text
        self._encode: TextEncoder | None = None
        self._decode: Callable[[np.ndarray], str] | None = None

    def __reduce__(self):
        return Vocabulary, (self.text,)

    @property
    def encode(self) -> TextEncoder:
        if self._encode is None:
            self._encode = TextEncoder(json.loads(self.text))
        return self._encode

    @property
    def decode(self) -> Callable[[np.ndarray], str]:
        if self._decode is None:
            self._decode = text_decoder(json.loads(self.text))
        return self._decode


class WordEncoder:
    """Exact merges of single words."""

    def __init__(self, model: dict):
        import ahocorasick

        suffix = model.get("end_of_word_suffix") or ""

        def form(token: str) -> str:
            return token[:-len(suffix)] + WORD_END if suffix and token.endswith(suffix) and token != suffix else token

        self.end = WORD_END if suffix else ""
        ids = {form(token): i for token, i in model["vocab"].items()}
        self.rank: dict[tuple[int, int], int] = {}
        # What a token was merged from, and by which rule; characters come before all rules.
        self.parts: dict[int, tuple[int, int]] = {}
        self.born = dict.fromkeys(ids.values(), -1)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[form(left)], ids[form(right)]
            merged = ids[form(left + right)]
            self.rank[pair] = rank
            if merged not in self.parts:
                self.parts[merged], self.born[merged] = pair, rank
        # Single characters need no search.
        self.characters = {token: (i, len(token)) for token, i in ids.items() if i not in self.parts}
        self.many = max(ids.values()) + 1
        self.compatible: dict[int, bool] = {}
        # Matches are pairs of a token and its length; next to each token, the longest one that it starts with.
        self.shorter: dict[int, tuple[int, int] | None] = {}
        self.matches = ahocorasick.Automaton()
        reachable: dict[int, bool] = {}
        for token, i in sorted(ids.items(), key=lambda t: self.born[t[1]]):
            single = len(token) == 1 or (len(token) == 2 and token[1] == WORD_END)
            reachable[i] = single if i not in self.parts else (
                all(reachable[p] for p in self.parts[i]) and self.meet(*self.parts[i], before=self.born[i]))
        # The automaton searches the branches of a node in the order in which they came; early merges are frequent ones.
        for token, i in sorted(ids.items(), key=lambda t: self.born[t[1]]):
            if i in self.parts and reachable[i]:
                self.matches.add_word(token, (i, len(token)))
        for token, i in ids.items():
            cut = next((token[:n] for n in range(len(token) - 1, 0, -1) if reachable.get(ids.get(token[:n], -1))), None)
            self.shorter[i] = None if cut is None else (ids[cut], len(cut))
        self.matches.make_automaton()

    def meet(self, left: int, right: int, before: int = _NEVER) -> bool:
        """Whether two tokens can stand side by side: no rule joins parts of both before each is complete.

        Rules apply in order of rank, each from left to right.  Going back in time from both
        complete tokens, the symbols at their border are split one by one, the younger first.
        """
        left_until = right_until = before
        while True:
            rank = self.rank.get((left, right))
            # Of two equal merges that share a symbol, the left one comes first.
            if rank is not None and rank < left_until and (rank < right_until or rank == right_until < before):
                return False
            if self.born[left] < 0 and self.born[right] < 0:
                return True
            if self.born[right] >= self.born[left]:
                right_until, right = self.born[right], self.parts[right][0]
            else:
                left_until, left = self.born[left], self.parts[left][1]

    def __call__(self, word: str) -> tuple[int, ...]:
        word += self.end
        size = len(word)
        longest = {last - match[1]: match for last, match in self.matches.iter(word)}
        compatible, shorter, single, many = self.compatible, self.shorter, self.single, self.many
        dead: set[int] = set()
        found: list[tuple[int, int]] = []
        at, previous = 0, -1
        match = longest.get(-1) or single(word, 0)
        while True:
            while match is not None:
                if previous < 0:
                    fits = True
                else:
                    pair = previous * many + match[0]
                    fits = compatible.get(pair)
                    if fits is None:
                        fits = compatible[pair] = self.meet(previous, match[0])
                if fits and (not dead or at + match[1] not in dead):
                    break
                match = shorter[match[0]]
            if match is not None:
                found.append(match)
                at += match[1]
                if at == size:
                    return tuple([token for token, _ in found])
                previous = match[0]
                match = longest.get(at - 1) or single(word, at)
            elif found:
                # Nothing fits here after the tokens so far: this place is no border.
                dead.add(at)
                match = found.pop()
                at -= match[1]
                previous = found[-1][0] if found else -1
                match = shorter[match[0]]
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")

    def single(self, word: str, at: int) -> tuple[int, int] | None:
        """The token of the one character at a place, with the end of the word if it follows."""
        last = word[at:at + 2]
        return self.characters.get(last if last.endswith(WORD_END) else word[at])


class TextEncoder:
    """Whole texts to ids, for a tokenizer's JSON content.

    Added tokens are single tokens wherever they occur in a text.  Normalisation and the split into
    words follow the file's own rules, as the tokenizers library applies them.
    """

    def __init__(self, tokenizer: dict):
        from tokenizers import Tokenizer

        self.word_ids = WordEncoder(tokenizer["model"])
        rules = Tokenizer.from_str(json.dumps({
            **tokenizer, "added_tokens": [], "truncation": None, "padding": None, "post_processor": None,
            "model": {**tokenizer["model"], "vocab": {}, "merges": []}}))
        self.normal = rules.normalizer.normalize_str if rules.normalizer else str
        self.split = rules.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in tokenizer.get("added_tokens") or []}
        self.around_special = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        # Where white space goes anyway, texts can be cut there and each different piece encoded once.
        self.cuts_at_spaces = not self.split(self.normal(" \t\r\n\v\f"))
        self.plain = ascii_splitter(tokenizer) if self.cuts_at_spaces else None
        self.frequent: dict[str, tuple[int, ...]] = {}

    def piece(self, piece: str) -> tuple[int, ...]:
        """The ids of a text without added tokens."""
        known = self.frequent.get(piece)
        if known is not None:
            return known
        words = self.plain(piece) if self.plain and piece.isascii() and piece.isprintable() else [w for w, _ in self.split(self.normal(piece))]
        return self.word_ids(words[0]) if len(words) == 1 else tuple([i for w in words for i in self.word_ids(w)])

    def __call__(self, text: str) -> list[int]:
        ids: list[int] = []
        for i, part in enumerate(re.split(f"({self.around_special})", text) if self.special else [text]):
            if i % 2:
                ids.append(self.special[part])
            else:
                for piece in part.split(" ") if self.cuts_at_spaces else [part]:
                    ids += self.piece(piece)
        return ids

    def all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of many texts; of pieces between white space, each different one is encoded once."""
        texts = texts.cast(pa.large_string()).fill_null("")
        hard = pc.match_substring_regex(texts, self.around_special) if self.special else pa.array([False] * len(texts))
        if not self.cuts_at_spaces or pc.any(hard).as_py():
            return pa.array([self(t) for t in texts.to_pylist()], pa.list_(pa.int32()))
        pieces = pc.ascii_split_whitespace(texts)
        bounds = pieces.offsets.to_numpy()
        coded = pieces.flatten().dictionary_encode()
        places = coded.indices.to_numpy()
        different = coded.dictionary.to_pylist()
        order = sorted(range(len(different)), key=different.__getitem__)  # neighbours use the same parts of the tables
        found: list[tuple[int, ...]] = [()] * len(different)
        for i in order:
            found[i] = self.piece(different[i])
        if len(self.frequent) < _REMEMBERED_PIECES:
            for i in np.flatnonzero(np.bincount(places, minlength=len(found)) > 1)[:_REMEMBERED_PIECES]:
                self.frequent[different[i]] = found[i]
        ids, sizes = gather(np.fromiter(chain.from_iterable(found), np.int32), offsets_of(map(len, found)), places)
        return pa.ListArray.from_arrays(pa.array(offsets_of(sizes)[bounds], pa.int32()), pa.array(ids))


def offsets_of(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.fromiter(sizes, np.int64))])


def gather(table: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries ``rows`` of a table one after another, cut out by their offsets; also their sizes."""
    starts = offsets[rows]
    sizes = offsets[rows + 1] - starts
    ends = np.cumsum(sizes)
    return table[np.arange(ends[-1] if len(rows) else 0) + np.repeat(starts - ends + sizes, sizes)], sizes


def ascii_splitter(tokenizer: dict) -> Callable[[str], list[str]] | None:
    """A quicker split of printable ASCII without white space, for files whose rules it can follow.

    There, normal forms change nothing, byte-level characters stand for themselves, and all engines
    agree on what a letter or digit is.
    """
    import regex

    normalizer, splitter = tokenizer.get("normalizer") or {}, tokenizer["pre_tokenizer"]
    steps = {n["type"] for n in normalizer.get("normalizers", [normalizer]) if n and n != _SPACES_TO_ONE}
    splits = splitter.get("pretokenizers") or []
    if not steps <= {"NFC", "Lowercase"} or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
        return None
    rule, byte_level = splits
    if not rule["invert"] or rule["behavior"] != "Removed" or byte_level["use_regex"] or byte_level["add_prefix_space"]:
        return None
    find = regex.compile(rule["pattern"]["Regex"]).findall
    return (lambda piece: find(piece.lower())) if "Lowercase" in steps else find


def text_decoder(tokenizer: dict) -> Callable[[np.ndarray], str]:
    """A function from ids to text: all tokens lie in one string, and each is cut out by its offsets.

    A tokenizer without a decoder gives its tokens as they are, with a space between two; the
    byte-level decoder turns them back into the bytes they stand for.
    """
    tokens = {i: t for t, i in tokenizer["model"]["vocab"].items()} | {t["id"]: t["content"] for t in tokenizer.get("added_tokens") or []}
    decoder = tokenizer.get("decoder")
    if decoder is not None and decoder["type"] != "ByteLevel":
        raise ValueError(f"no support for the decoder {decoder['type']}")
    byte_of = byte_alphabet()

    def spelled(token: str) -> bytes:
        if decoder is None:
            return token.encode() + b" "
        return bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()

    spellings = [spelled(tokens[i]) if i in tokens else b"" for i in range(max(tokens) + 1)]
    table = np.frombuffer(b"".join(spellings), np.uint8)
    offsets = offsets_of(map(len, spellings))

    def decode(ids: np.ndarray) -> str:
        text = gather(table, offsets, ids)[0].tobytes()
        return (text[:-1] if decoder is None else text).decode("utf-8", "replace")

    return decode


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, all others for the characters from U+0100 on.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(spark: SparkSession, path: str):
    """A tokenizer's JSON file, read on the driver and broadcast (its size is that of the vocabulary)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(Vocabulary(f.read()))


def _slices(column: pa.Array, bytes_of: int) -> Iterator[pa.Array]:
    """Parts of a column of about 16 MB, or one value."""
    rows = max(1, _TEXT_AT_ONCE * len(column) // max(bytes_of, 1))
    for at in range(0, len(column), rows):
        yield column.slice(at, rows)


def encoded(text: Column, vocabulary) -> Column:
    """The token ids of whole texts; a null or empty text has none."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        parts = [vocabulary.value.encode.all(part) for part in _slices(texts, texts.nbytes)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
    return ids(text.cast("string"))


def decoded(ids: Column, vocabulary) -> Column:
    """The text of token ids, special tokens included; null or no ids give an empty text."""
    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        decode = vocabulary.value.decode
        return pa.array([decode(row.values.to_numpy()) if row.is_valid else "" for row in rows], pa.string())
    return texts(ids)


def round_trip(docs: DataFrame, vocabulary) -> DataFrame:
    """Encode every document and decode the ids again; returns digests of both.

    ``ids_sha256`` is that of the decimal ids with a space between two, ``decoded_sha256`` that of the
    decoded text.  A null text is empty; repeated rows, null ``doc_id`` and empty tables pass through.
    """
    rows = docs.select("doc_id", encoded(F.col("text"), vocabulary).alias("ids"))
    rows = rows.select("doc_id", "ids", decoded(F.col("ids"), vocabulary).alias("decoded"))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
