"""NumPy views of many texts at once: word boundaries, rolling hashes and winnowed seeds.

A batch of texts is handled as one array of symbols (its bytes, or one 64-bit number
per word) with the bounds of every document in it, so the cost per symbol is a few
vector operations and no Python loop runs over characters or words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLOCK = 1 << 18  # symbols hashed at a time; keeps the temporaries in the cache


def binary_column(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary Arrow column, one after another, and the n + 1 bounds; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(column) == 0 or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers; different salts behave as independent hashes."""
    x = (x + _U((salt * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & (2**64 - 1)))
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_NUMBERS = mix(np.arange(256, dtype=_U), 7)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), kept for the next call."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(1 << max(10, n.bit_length()), base)
        known[0] = 1
        known = _POWERS[int(base)] = np.multiply.accumulate(known)
    return known[:n]


def span_hashes(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``symbols[start:stop]``, equal for equal contents anywhere."""
    sums = np.zeros(len(symbols) + 1, _U)
    np.cumsum(symbols * _powers(_BASE, len(symbols)), out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _powers(_INVERSE, len(symbols) + 1)[starts] + (stops - starts).astype(_U))


def words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of the maximal runs of word bytes, and the first word of each document (n + 1 bounds)."""
    n = len(data)
    if n == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = is_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    opens[edges] |= inside[edges]
    closes[edges - 1] |= inside[edges - 1]
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, stops, np.searchsorted(starts, bounds)


def word_numbers(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One 64-bit number for each word, equal for equal words."""
    out = np.empty(len(starts), _U)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(stops, low + _BLOCK, "right")))
        block = _BYTE_NUMBERS[data[low:int(stops[to - 1])]]
        out[at:to] = span_hashes(block, starts[at:to] - low, stops[at:to] - low)
        at = to
    return out


def gram_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of ``k`` symbols, by doubling the length."""
    if len(symbols) < k:
        return np.empty(0, _U)
    total, done, length, power = None, 0, 1, int(_BASE)
    part = symbols
    while True:
        if k & length:
            if total is None:
                total = part
            else:
                n = len(symbols) - done - length + 1
                total = total[:n] * _U(power) + part[done:done + n]
            done += length
        if done == k:
            return mix(total[:len(symbols) - k + 1], k)
        n = len(symbols) - 2 * length + 1
        part = part[:n] * _U(power) + part[length:length + n]
        power = power * power % (1 << 64)
        length *= 2


def _first_minimum(hashes: np.ndarray, w: int) -> np.ndarray:
    """For every run of ``w`` hashes, the index of its smallest (the first of equals)."""
    index_bits = _U(max(1, int(len(hashes)).bit_length()))
    low = (_U(1) << index_bits) - _U(1)
    best = (hashes & ~low) | np.arange(len(hashes), dtype=_U)
    length = 1
    while length * 2 <= w:
        best = np.minimum(best[:-length], best[length:])
        length *= 2
    if length < w:
        best = np.minimum(best[:len(hashes) - w + 1], best[w - length:])
    return (best & low).astype(np.int64)


def seeds(symbols: np.ndarray, bounds: np.ndarray, window: int, k: int):
    """Winnow every document: each window of ``window`` symbols gets the smallest ``k``-gram hash inside it.

    Neighbouring windows with the same choice form one run.  Returns for every run its
    document, its first window, the window after its last (both counted from the start
    of the document), the hash of the chosen gram and the hash of all symbols that the
    run's windows cover.  Equal windows always choose equal grams, in any document.
    """
    found = []
    numbers = _BYTE_NUMBERS if symbols.dtype == np.uint8 else None
    for low in range(0, max(0, len(symbols) - window + 1), _BLOCK):
        part = symbols[low:low + _BLOCK + window - 1]
        part = numbers[part] if numbers is not None else part
        grams = gram_hashes(part, k)
        chosen = _first_minimum(grams, window - k + 1)
        new = np.empty(len(chosen), bool)
        new[0] = True
        np.not_equal(chosen[1:], chosen[:-1], out=new[1:])
        edges = np.concatenate([bounds, bounds[1:] - window + 1]) - low
        new[edges[(edges > 0) & (edges < len(new))]] = True
        first = np.flatnonzero(new)
        after = np.append(first[1:], len(new))
        doc = np.searchsorted(bounds, first + low, "right") - 1
        whole = (doc < len(bounds) - 1)
        whole[whole] = first[whole] + low + window <= bounds[doc[whole] + 1]
        first, after, doc = first[whole], after[whole], doc[whole]
        found.append((doc, first + low - bounds[doc], after + low - bounds[doc], grams[chosen[first]],
                      span_hashes(part, first, after + window - 1)))
    if not found:
        none = np.empty(0, np.int64)
        return none, none, none, none.astype(_U), none.astype(_U)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


SPACE_SEPARATED = np.ones(256, bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False
