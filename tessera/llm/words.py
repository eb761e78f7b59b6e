"""Find and hash the words of many texts at once, with numpy over Arrow string columns.

Words are runs of bytes from a byte class. For classes whose non-ASCII bytes all belong to
words this equals splitting by code points, because UTF-8 never reuses ASCII bytes. Hashes
are 64 bits wide and depend only on the word, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

#: Bytes of words separated by white space (space, tab, line feed, \v, \f, carriage return).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words of digits, lower-case letters and any non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Bytes of lines.
NOT_NEWLINE = np.ones(256, bool)
NOT_NEWLINE[0x0A] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Texts(NamedTuple):
    """The bytes of several texts and where each begins; eight zero bytes follow the last."""

    data: np.ndarray
    offsets: np.ndarray

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


class Words(NamedTuple):
    """Words in reading order: text number, first and last byte (exclusive), and hash.

    ``first`` holds the index of each text's first word, and the number of words at its end.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column of about ``size`` bytes each, with their first row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(column):
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + size, side="right")))
        yield begin, column.slice(begin, end - begin)
        begin = end


def read_texts(column: pa.Array, lower: bool = False) -> Texts:
    """The bytes of a string column; null counts as empty. ``lower`` lower-cases A-Z."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.zeros(offsets[-1] - offsets[0] + 8, np.uint8)
    if len(data) > 8:
        data[:-8] = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return Texts(LOWER[data] if lower else data, offsets - offsets[0])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the bytes between ``start`` and ``end``, eight bytes at a time."""
    eight = np.ndarray(len(data) - 7, "<u8", buffer=data, strides=(1,))
    left = end - start
    out = mix(left.astype(np.uint64) ^ (eight[start] & _KEEP[np.minimum(left, 8)]) * np.uint64(0x9E3779B97F4A7C15))
    live, done = np.flatnonzero(left > 8), 8
    while len(live):
        chunk = eight[start[live] + done] & _KEEP[np.minimum(left[live] - done, 8)]
        out[live] = mix(out[live] * np.uint64(0x9E3779B97F4A7C15) + chunk)
        done += 8
        live = live[left[live] > done]
    return out


def find_words(texts: Texts, kind: np.ndarray) -> Words:
    """Every run of bytes of the class ``kind`` that lies within one text."""
    inside = kind[texts.data[:-8]]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, texts.offsets)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return Words(row, start, end, hash_spans(texts.data, start, end), first)


def grams(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` consecutive words of a text, and each run's first word."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.row[:n] == words.row[k - 1:])
    return _chain(words.hash, at, k), at


def _chain(hashes: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    out = hashes[at]
    for j in range(1, k):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[at + j])
    return out


def shingle_sets(words: Words, k: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``k``-word runs.

    A text with fewer words has its whole word sequence as its only element; a text without
    words has an empty set.
    """
    hashes, at = grams(words, k)
    borders = np.searchsorted(at, words.first)
    out = [np.unique(hashes[a:b]) for a, b in zip(borders[:-1], borders[1:])]
    count = np.diff(words.first)
    for row in np.flatnonzero((count > 0) & (count < k)):
        out[row] = _chain(words.hash, words.first[row:row + 1], int(count[row]))
    return out
