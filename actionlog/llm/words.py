"""Words and word n-grams of Arrow text columns as 64-bit hashes, computed for whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that separate words: the space and U+0009 to U+000D.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII byte but digits and lower-case letters; all other characters belong to words.
ASCII_PUNCTUATION = np.ones(256, bool)
ASCII_PUNCTUATION[0x80:] = False
ASCII_PUNCTUATION[ord("0") : ord("9") + 1] = False
ASCII_PUNCTUATION[ord("a") : ord("z") + 1] = False

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers, so that any bits of the result can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 1 << 23:
            _powers[base] = known
    return known[:n]


@dataclass
class Words:
    """Words of several texts, one after another.

    hashes: one 64-bit hash a word; first: for text i, its words are first[i] .. first[i + 1];
    start, end: byte offsets of each word in data.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets at which each begins; a null counts as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Splits each text at separator bytes and hashes its words; lower: A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    begins = np.zeros(len(data) + 1, bool)  # where a text begins, a word can't go on
    begins[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | begins[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | begins[1:])) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers_of(_BASE, len(data)), out=total[1:])
    hashes = mixed((total[end] - total[start]) * _powers_of(_BASE_INVERSE, len(data) + 1)[start])
    return Words(hashes, np.searchsorted(start, offsets), start, end, data)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of n consecutive words: one for each word at which a run can begin."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    power, span, step = hashes, 1, _STEP
    out, length = None, 0
    while True:
        if n & span:
            if out is None:
                out, length = power, span
            else:
                keep = len(hashes) - length - span + 1
                out = out[:keep] * np.uint64(step) + power[length : length + keep]
                length += span
        if span * 2 > n:
            return mixed(out)
        keep = len(power) - span
        power = power[:keep] * np.uint64(step) + power[span : span + keep]
        span, step = span * 2, step * step % (1 << 64)


def full_runs(first: np.ndarray, n: int, total: int) -> np.ndarray:
    """True for each of the total - n + 1 runs of n words that lies within one text."""
    inside = np.ones(max(total - n + 1, 0), bool)
    for k in range(1, n):
        at = first[1:-1] - k
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside


def slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about size bytes together; one longer text is a range of its own."""
    if not len(texts):
        return
    _, offsets = text_bytes(texts)
    lo = 0
    while lo < len(texts):
        hi = max(int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1, lo + 1)
        yield lo, min(hi, len(texts))
        lo = hi
