"""Words of Arrow text columns as 64-bit hashes, without a Python object per word.

A batch of texts is one UTF-8 buffer. Word bounds come from a table of the 256
byte values, and word hashes from a running polynomial sum over the buffer, so
the cost is a few numpy passes over the bytes. Only A-Z are lower-cased.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)

LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Digits, lower-case letters and every character beyond ASCII.
LETTERS_AND_DIGITS = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Everything but ASCII white space.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def running_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]`` that doesn't depend on where the run stands."""
    up, down = _powers(1 << max(12, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each text's 64-bit values, modulo 2**64."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


@dataclass
class Words:
    """Words of a batch: byte bounds in ``data``, hashes, and the first word of each text (one more entry at the end)."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text in which each word stands."""
        return np.repeat(np.arange(len(self)), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry at the end). Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def words_of(texts: pa.Array, within: np.ndarray = LETTERS_AND_DIGITS) -> Words:
    """Split texts into runs of the bytes that ``within`` marks."""
    data, text_starts = text_bytes(texts)
    firsts = text_starts[:-1]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    begin = 0
    while begin < len(data):
        end = _cut(data, firsts, within, begin)
        low = LOWER[data[begin:end]]
        inside = within[low]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        # Texts touch each other in the buffer: a word ends with its text.
        edge = firsts[np.searchsorted(firsts, begin, "right") : np.searchsorted(firsts, end)] - begin
        opens[edge] = inside[edge]
        closes[edge - 1] = inside[edge - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        found.append((starts + begin, ends + begin, running_hash(_BYTE_CODES[low], starts, ends)))
        begin = end
    starts, ends, hashes = (np.concatenate(x) for x in zip(*found))
    return Words(data, text_starts, starts, ends, hashes, np.searchsorted(starts, text_starts))


def _cut(data: np.ndarray, firsts: np.ndarray, within: np.ndarray, begin: int) -> int:
    """The end of the block from ``begin``: about BLOCK_BYTES on, never inside a word."""
    end = begin + BLOCK_BYTES
    while end < len(data):
        near = data[end - 1 : end + 4096]
        free = np.flatnonzero(~within[LOWER[near]])
        if len(free):
            return min(len(data), end + int(free[0]))
        text = np.searchsorted(firsts, end)
        if text < len(firsts) and firsts[text] <= end + 4096:
            return int(firsts[text])
        end += 4096
    return len(data)


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of single words, equal to those that ``words_of`` gives them."""
    return words_of(pa.array(words, pa.string())).hashes


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and the first run of each text (one more entry at the end).

    A text of fewer words, but not none, has its whole sequence as the only run.
    """
    counts = words.counts
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    ends = starts + np.repeat(np.minimum(counts, n), runs)
    return running_hash(words.hashes, starts, ends), first


def distinct_per_text(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, in a row, and where each text's begin (one more entry at the end)."""
    parts = [np.unique(values[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return np.concatenate([values[:0], *parts]), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)


def lists(values: pa.Array, first: np.ndarray) -> pa.Array:
    """An Arrow list column from values in a row and where each list begins."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), values)
