"""Reject malformed text by simple counts and by how well it compresses.

Natural prose compresses to a narrow band of ratios that depends on its length: text that
repeats itself compresses far better, random characters far worse. The zstandard ratio is
taken over the whole document and over chunks of fixed size, so a long document that is
mostly junk is caught even when the rest of it balances the total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import NOT_NEWLINE, NOT_SPACE, find_words, grams, mix, read_texts, slices

SYMBOLS = b"#*$%&|<>"
CHUNK_BYTES = 4096

#: Smallest and largest compressed share allowed for texts from so many bytes on. Both lie just
#: beside good prose. From 130 bytes on, base64 text lies above the largest.
BANDS = ((0, 0.0, np.inf), (100, 0.35, 1.1), (130, 0.35, 0.98), (160, 0.35, 0.93), (200, 0.4, 0.88), (300, 0.5, 0.81),
         (500, 0.5, 0.74), (700, 0.475, 0.69), (1000, 0.465, 0.65), (1400, 0.46, 0.65), (1700, 0.453, 0.65),
         (2000, 0.447, 0.58), (3000, 0.435, 0.58), (4096, 0.425, 0.54), (5500, 0.413, 0.54), (7500, 0.405, 0.54),
         (10_000, 0.395, 0.5), (15_000, 0.38, 0.5), (30_000, 0.33, 0.5), (100_000, 0.25, 0.5))

#: Texts wholly outside ASCII may compress so much better or worse than others: their scripts take
#: several bytes for each letter, or have more letters.
WIDE_ALLOWANCES = (0.15, 0.2)

FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, ratio double, odd_chunks double")


def judge_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, compression ratios and a verdict for every row.

    ``ratio`` is the whole text's compressed share (null without text) and ``odd_chunks`` the
    share of its bytes in chunks outside their band. A null text counts as empty and is rejected.
    Texts of any length are judged whole, repeated rows alike; other columns are ignored. No rows
    give no rows.
    """
    rows = docs.select(docs[id_column].alias(id_column), docs[text_column].alias("text"))
    kind = rows.schema[id_column].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.values()], [id_column, *found])

    return rows.mapInArrow(judge, f"`{id_column}` {kind}, {COLUMNS}")


def keep_well_formed(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows whose text passes, with all their columns."""
    return docs.where(F.arrow_udf(lambda texts: measure(texts)["kept"], "boolean")(docs[text_column]))


def measure(column: pa.Array) -> dict[str, pa.Array]:
    """The result columns of ``judge_texts`` for a column of texts."""
    parts = [_measure(part) for _, part in slices(column)] or [_measure(column)]
    return {name: pa.array(np.concatenate([p[name] for p in parts]), from_pandas=True) for name in parts[0]}


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    texts = read_texts(column)
    data = texts.data[:-8]
    words, lines = find_words(texts, NOT_SPACE), find_words(texts, NOT_NEWLINE)
    n_words = np.diff(words.first)
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    repeated = repeated_words(words)
    ratio, odd_chunks = _compression(texts)
    base_failed = (n_words < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
    sizes = np.diff(texts.offsets)
    low, high = _band(sizes, texts.sums(data >= 0x80) / np.maximum(sizes, 1))
    return {
        "n_words": n_words,
        "word_chars": texts.sums(NOT_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.sums(symbols[data]),
        "n_dup_lines": repeats(lines.row[filled], lines.hash[filled], len(n_words)),
        "n_repeat_words": repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & (ratio >= low) & (ratio <= high) & (odd_chunks < 0.5),
        "ratio": ratio,
        "odd_chunks": odd_chunks,
    }


def _of_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that also tell texts apart."""
    return mix(hashes ^ mix(row.astype(np.uint64)))


def repeats(row: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """How many elements of each text equal an earlier one."""
    _, kept = np.unique(_of_row(row, hashes), return_index=True)
    return np.bincount(row, minlength=n_rows) - np.bincount(row[kept], minlength=n_rows)


def repeated_words(words, window: int = 5) -> np.ndarray:
    """How many words of each text lie in a window found twice or more in that text."""
    hashes, at = grams(words, window)
    keys = _of_row(words.row[at], hashes)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words.hash), bool)
    if len(twice):
        found = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        for j in range(window):
            covered[found + j] = True
    return np.bincount(words.row[covered], minlength=len(words.first) - 1)


def _band(sizes: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The allowed ratios of texts of these sizes in bytes and shares of bytes outside ASCII."""
    level = np.searchsorted([b[0] for b in BANDS], sizes, side="right") - 1
    low, high = (np.array([band[side] for band in BANDS])[level] for side in (1, 2))
    return low - WIDE_ALLOWANCES[0] * wide, high + WIDE_ALLOWANCES[1] * wide


def _compression(texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's compressed share and the share of its bytes in chunks outside their band."""
    compress = zstandard.ZstdCompressor(level=3).compress
    data = memoryview(texts.data)
    sizes = np.diff(texts.offsets)
    ratio, odd = np.full(len(sizes), np.nan), np.zeros(len(sizes))
    for row in np.flatnonzero(sizes):
        begin, end = texts.offsets[row], texts.offsets[row + 1]
        ratio[row] = len(compress(data[begin:end])) / sizes[row]
        if sizes[row] > CHUNK_BYTES:
            chunks = [texts.data[a:min(a + CHUNK_BYTES, end)] for a in range(begin, end, CHUNK_BYTES)]
            length = np.array([len(c) for c in chunks])
            shares = np.array([len(compress(c)) for c in chunks]) / length
            low, high = _band(length, np.array([np.mean(c >= 0x80) for c in chunks]))
            odd[row] = np.average((shares < low) | (shares > high), weights=length)
    return ratio, odd
