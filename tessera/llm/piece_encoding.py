"""SentencePiece encoding and decoding of whole corpora with byte-pair vocabularies.

Each distinct word is encoded once. Its substrings up to the longest piece's length are
joined to the piece table; the matches are the edges of the word's lattice, which are grouped
by word and folded, best score first: an edge that spans exactly two neighbours merges them.
One pass is enough where no piece scores better than the pieces it is merged from; the few
words that hold one of the exceptions, such as long runs of spaces, and very long words are
merged one by one instead. A set of bits marks where pieces begin, so each step is a few
operations on a number.

Texts are split once, some megabytes at a time, and stored as the numbers of their words. They
stay where they are stored: only lists of distinct words leave them to be encoded, and only the
words' pieces come back, both packed by part of the texts and by group of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.llm.tables import stored_by
from tessera.llm.token_counts import merged_length
from tessera.llm.words import hash_spans, read_texts, slices
from tessera.session import bounded_broadcast

SPACE = "▁"

#: No piece reaches from a word into the next one: spaces begin words, line feeds stand alone.
WORDS = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")

#: Characters of the longest word whose piece borders fit in 64 bits.
FOLDED_LENGTH = 62

#: Bytes of the texts that share one list of distinct words; they are split some at a time.
PART_BYTES = 32 << 20

#: Texts decoded together.
DECODED_AT_ONCE = 250

#: Parts in which a word's numbers are collected into one row.
PARTS_PER_SHARE = 4096


class Pieces:
    """A vocabulary file's pieces: text, number and score; and the number of the byte 0."""

    def __init__(self, model: str):
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
        self.rows = [(vocabulary.id_to_piece(i), i, vocabulary.get_score(i)) for i in range(len(vocabulary))
                     if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)
                             or vocabulary.is_unused(i))]
        self.first_byte = vocabulary.piece_to_id("<0x00>")
        self.longest = max(len(piece) for piece, _, _ in self.rows)
        if vocabulary.piece_to_id("<0xFF>") != self.first_byte + 255:
            raise ValueError("the vocabulary has no pieces for single bytes")
        if any(len(WORDS.findall(piece)) != 1 for piece, _, _ in self.rows):
            raise ValueError("the vocabulary has pieces that reach across words")
        self.known = {piece: (-score, i) for piece, i, score in self.rows}
        early = sorted((piece for piece in self.known if not self.merges_last(piece)), key=len)
        #: Pieces that score better than their parts, without those that contain another one.
        self.early = [piece for i, piece in enumerate(early) if not any(other in piece for other in early[:i])]

    def table(self, spark: SparkSession) -> DataFrame:
        """The pieces with their numbers and scores."""
        return spark.createDataFrame(self.rows, "piece string, id int, score double")

    def merges_last(self, piece: str) -> bool:
        """Whether a piece, written alone, is merged after all the pieces that it is made of."""
        borders, costs = list(range(len(piece) + 1)), [float("-inf")]
        while len(borders) > 2:
            joins = [(self.known[part][0], i) for i in range(1, len(borders) - 1)
                     if (part := piece[borders[i - 1]:borders[i + 1]]) in self.known]
            if not joins:
                return True
            cost, at = min(joins)
            costs.append(cost)
            del borders[at]
        return len(costs) == 1 or costs[-1] > max(costs[:-1])

    def folds(self, words: pa.Array) -> np.ndarray:
        """Which words are encoded by one pass over their lattices."""
        folded = pc.utf8_length(words).to_numpy() <= FOLDED_LENGTH
        for piece in self.early:
            folded &= ~pc.match_substring(words, piece).to_numpy(zero_copy_only=False)
        return folded

    def encode_word(self, word: str) -> list[int]:
        """The pieces of one word, for words that cannot be folded."""
        known = self.known

        class Rules:
            def get(self, pair):
                joined = pair[0] + pair[1] if -1 not in pair else None
                return (known[joined][0], joined) if joined in known else None

        symbols = list(word)
        merged_length(symbols, Rules())
        return list(chain.from_iterable(
            [known[s][1]] if s in known else [self.first_byte + b for b in s.encode("utf-8")]
            for s in symbols if s != -1))


class WordList:
    """Numbers the distinct words of the texts added to it, in order of their first appearance."""

    def __init__(self):
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of distinct words by their sorted hashes, and which of them are new."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new |= at == len(self.hashes)
        numbers = np.empty(len(hashes), np.int64)
        numbers[~new] = self.numbers[at[~new]]
        numbers[new] = len(self.hashes) + np.arange(new.sum())
        self.hashes, self.numbers = (np.insert(old, at[new], added[new])
                                     for old, added in ((self.hashes, hashes), (self.numbers, numbers)))
        return numbers, new


def split_words(column: pa.Array, known: WordList) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The new words of some texts, their hashes and numbers; then the numbers of all words, and the texts' borders.

    Words are as the vocabulary sees them: spaces begin words, with one more in front of the text,
    and line feeds stand alone. Null and empty texts have no words. 64-bit hashes tell words apart.
    """
    column = pc.replace_substring(_valid(pc.fill_null(column, "")), SPACE, " ")
    texts = read_texts(pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, "")))
    data = texts.data[:-8]
    space, feed = data == 0x20, data == 0x0A
    begins = feed | space
    begins[1:] &= ~(space[1:] & space[:-1])
    begins[1:] |= feed[:-1]
    begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(data))
    hashes, first, place = np.unique(hash_spans(texts.data, start, end[:len(start)]), return_index=True, return_inverse=True)
    numbers, new = known.add(hashes)
    offsets = np.append(start, len(data))
    spans = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data))
    words = pc.replace_substring(spans.take(pa.array(first[new])).cast(pa.string()), " ", SPACE)
    return words, hashes[new], numbers[new], numbers[place], np.searchsorted(start, texts.offsets)


def _valid(column: pa.Array) -> pa.Array:
    """``column`` with bytes that aren't UTF-8 replaced."""
    try:
        column.validate(full=True)
        return column
    except pa.ArrowInvalid:
        return pa.array([t.as_buffer().to_pybytes().decode("utf-8", "replace") for t in column], pa.string())


def lists(values: np.ndarray, borders: np.ndarray) -> pa.ListArray:
    """Numbers as one column of lists, which lie between the borders."""
    return pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(values.astype(np.int32)))


def to_bytes(table: pa.Table) -> bytes:
    """A table with a column ``numbers`` of lists, compressed."""
    sink = pa.BufferOutputStream()
    parquet.write_table(table, sink, compression="zstd", use_dictionary=False, write_statistics=False,
                        column_encoding={"numbers.list.element": "BYTE_STREAM_SPLIT"})
    return sink.getvalue().to_pybytes()


def squeeze(numbers: np.ndarray) -> bytes:
    """Small numbers, compressed: first the lowest bytes of all, then the next ones."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def unsqueeze(packed: bytes) -> np.ndarray:
    """The numbers that ``squeeze`` compressed."""
    planes = pa.decompress(packed[4:], 4 * int.from_bytes(packed[:4], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def group_words(words: pa.Array, numbers: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, list[bytes]]:
    """Each group that has words, its words joined by spaces, and the steps between their ascending numbers."""
    order = np.argsort(groups, kind="stable")
    found, first = np.unique(groups[order], return_index=True)
    borders = np.append(first, len(order)).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(borders), words.take(pa.array(order))), " ")
    steps = [squeeze(np.diff(part, prepend=0)) for part in np.split(numbers[order], first[1:])] if len(order) else []
    return found, joined, steps


def pack_pieces(words: pa.Table) -> pa.Table:
    """For each part of the texts, the pieces of its words of one group: how many each word has, then their numbers."""
    parts, ids = words["parts"].combine_chunks(), words["ids"].combine_chunks()
    part, place = (column.to_numpy() for column in parts.flatten().flatten())
    order = np.lexsort((place, part))
    ids = ids.take(pa.array(np.repeat(np.arange(len(parts)), parts.value_lengths())[order]))
    sizes, values = ids.value_lengths().to_numpy(), ids.flatten().to_numpy()
    found, first = np.unique(part[order], return_index=True)
    borders, ends = np.append(first, len(order)), np.append(0, np.cumsum(sizes))
    packed = [squeeze(np.concatenate([sizes[a:b], values[ends[a]:ends[b]]])) for a, b in zip(borders[:-1], borders[1:])]
    return pa.table({"part": found, "group": pa.repeat(words["group"][0], len(found)), "pieces": pa.array(packed, pa.binary())})


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``ids``, the numbers of the word's pieces, to words that can be folded.

    ``parts`` is any array that goes with a word; ``group`` and ``share`` tell rows of one word apart.
    """
    spark = words.sparkSession
    key = ["group", "share", "word"]
    length = F.length("word")
    edges = (words
             .select(*key, "parts", F.explode(F.sequence(F.lit(0), length - 1)).alias("start"))
             .select(*key, "start", F.when(F.col("start") == 0, F.col("parts")).alias("parts"),
                     F.explode(F.sequence(F.lit(1), F.least(F.lit(pieces.longest), length - F.col("start")))).alias("size"))
             .withColumn("piece", F.expr("substring(word, start + 1, size)"))
             .join(bounded_broadcast(pieces.table(spark)), "piece", "left")
             .where("id IS NOT NULL OR size = 1"))
    edge = F.struct(
        (-F.col("score")).alias("cost"), "start", F.col("id"),
        F.expr("shiftleft(1L, start) | shiftleft(1L, start + size)").alias("ends"),
        F.expr("shiftleft(shiftleft(1L, size - 1) - 1, start + 1)").alias("inside"),
        F.when(F.col("id").isNull(), F.hex(F.encode("piece", "UTF-8"))).alias("bytes"))
    # The first character's edge alone carries the word's parts.
    parts = F.when((F.col("start") == 0) & (F.col("size") == 1), F.col("parts"))
    lattices = edges.groupBy(*key).agg(F.sort_array(F.collect_list(edge)).alias("edges"),
                                       F.first(parts, ignorenulls=True).alias("parts"))

    def merge(borders: Column, e: Column) -> Column:
        joins = (borders.bitwiseAND(e["ends"]) == e["ends"]) & (F.bit_count(borders.bitwiseAND(e["inside"])) == 1)
        return F.when(joins, borders.bitwiseAND(F.bitwise_not(e["inside"]))).otherwise(borders)

    everywhere = F.expr("shiftleft(1L, length(word) + 1) - 1")
    folded = lattices.withColumn("borders", F.aggregate("edges", everywhere, merge))
    chosen = F.filter("edges", lambda e: (F.col("borders").bitwiseAND(e["ends"]) == e["ends"])
                      & (F.col("borders").bitwiseAND(e["inside"]) == 0))
    in_order = F.array_sort(F.transform(chosen, lambda e: F.struct(e["start"], e["id"], e["bytes"])))
    by_bytes = lambda e: F.transform(
        F.sequence(F.lit(0), (F.length(e["bytes"]) / 2).cast("int") - 1),
        lambda i: F.conv(F.substring(e["bytes"], i * 2 + 1, F.lit(2)), 16, 10).cast("int") + pieces.first_byte)
    ids = F.flatten(F.transform(in_order, lambda e: F.when(e["id"].isNotNull(), F.array(e["id"])).otherwise(by_bytes(e))))

    return folded.select("group", "share", "parts", ids.alias("ids"))


def encode(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id and ``ids``, the numbers of its text's pieces, as the vocabulary's library gives them.

    Null and empty texts have no pieces, and texts of any length are encoded whole; repeated rows
    are encoded one by one; other columns are ignored. No rows give no rows.
    """
    kind = docs.select(docs[id_column]).schema[0].dataType.simpleString()
    # The cast lets the fields of an id that is a struct be null, as they are in the result.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_column].cast(kind).alias("id"),
                       docs[text_column].alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A word's edges take many times its own space, so tasks get fewer words than usual.
    n_groups = 8 * partitions

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each part of the texts, rows with the texts, and a row for each group of its distinct words."""
        listed, size = [], PART_BYTES
        for batch in batches:
            for begin, column in slices(batch.column(2)):
                if size >= PART_BYTES:
                    if listed:
                        yield list_words(part, listed)
                    part, known, listed, size = batch.column(0)[begin], WordList(), [], 0
                size += column.nbytes
                words, hashes, new, numbers, borders = split_words(column, known)
                folded = pieces.folds(words)
                texts = pa.table({"id": batch.column(1).slice(begin, len(column)), "numbers": lists(numbers, borders)})
                merged = [pieces.encode_word(word) for word in words.filter(pa.array(~folded)).to_pylist()]
                listed.append((words.filter(pa.array(folded)), new[folded], (hashes[folded] % np.uint64(n_groups)).astype(np.int32)))
                yield row_batch(pa.repeat(part, 1), texts=[to_bytes(texts)], merged=[new[~folded]], merged_ids=[merged])
        if listed:
            yield list_words(part, listed)

    def list_words(part: pa.Scalar, listed: list[tuple]) -> pa.RecordBatch:
        words, numbers, groups = zip(*listed)
        found, joined, steps = group_words(pa.concat_arrays(words), np.concatenate(numbers), np.concatenate(groups))
        return row_batch(pa.repeat(part, len(found)), group=found, words=joined, steps=steps)

    def row_batch(part: pa.Array, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [part, *(pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(part), f.type) for f in packed)],
            ["part", *(f.name for f in packed)])

    def join(texts: pa.Table, words: pa.Table) -> pa.Table:
        """Put the texts of one part together; its words were either folded or merged."""
        found = dict(zip(words["group"].to_pylist(), words["pieces"])) if words.num_rows else {}
        merged = texts["merged_ids"].combine_chunks().flatten()
        number, length, values = [texts["merged"].combine_chunks().flatten()], [merged.value_lengths()], [merged.flatten()]
        for group, steps in zip(texts["group"].to_pylist(), texts["steps"]):
            if group is not None:
                number.append(np.cumsum(unsqueeze(steps.as_py())))
                both = unsqueeze(found[group].as_py())
                length.append(both[:len(number[-1])])
                values.append(both[len(number[-1]):])
        number, length, values = map(np.concatenate, (number, length, values))
        starts, sizes = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
        starts[number], sizes[number] = np.cumsum(length, dtype=np.int64) - length, length
        encoded = []
        for packed_texts in texts["texts"].drop_null():
            rows = parquet.read_table(pa.BufferReader(packed_texts.as_buffer()), use_threads=False)
            column = rows["numbers"].combine_chunks()
            at = column.values.to_numpy()
            ends = np.cumsum(np.append(0, sizes[at]))
            joined = values[np.repeat(starts[at] - ends[:-1], sizes[at]) + np.arange(ends[-1])]
            encoded.append(pa.table({"id": rows["id"], "ids": lists(joined, ends[column.offsets.to_numpy()])}))
        return pa.concat_tables(encoded)

    pieces = Pieces(model)
    packed = [pa.field("group", pa.int32()), pa.field("words", pa.string()), pa.field("steps", pa.binary()),
              pa.field("texts", pa.binary()), pa.field("merged", pa.list_(pa.int32())),
              pa.field("merged_ids", pa.list_(pa.list_(pa.int32())))]
    # Stored, so that words and texts stay in agreement however often either is read.
    parts = stored_by(rows.mapInArrow(split, "part long, group int, words string, steps binary, texts binary, "
                                             "merged array<int>, merged_ids array<array<int>>"), "split-texts", "part", partitions)
    # A word found in very many parts is encoded once for each share of them, to keep rows small.
    shares = 1 + parts.where("texts IS NOT NULL").count() // PARTS_PER_SHARE
    owners = (parts.where("words IS NOT NULL")
              .select("part", "group", F.pmod(F.xxhash64("part"), F.lit(shares)).alias("share"), "words")
              .repartitionById(n_groups, F.col("group"))
              .select("part", "group", "share", F.posexplode(F.split("words", " ")).alias("place", "word"))
              .groupBy("group", "share", "word").agg(F.collect_list(F.struct("part", "place")).alias("parts")))
    encoded = encode_words(owners, pieces).groupBy("group", "share").applyInArrow(
        pack_pieces, "part long, group int, pieces binary")
    return parts.drop("words").groupBy("part").cogroup(encoded.groupBy("part")).applyInArrow(
        join, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add to every row the ``text`` that its ``ids`` stand for; no pieces give empty text."""
    pieces = Pieces(model)
    spelled = {i: piece.replace(SPACE, " ").encode("utf-8") for piece, i, _ in pieces.rows}
    spelled |= {pieces.first_byte + b: bytes([b]) for b in range(256)}
    table = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.binary())
    at = encoded.columns.index("ids")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), DECODED_AT_ONCE):
                part = batch.slice(begin, DECODED_AT_ONCE)
                ids = part.column(at)
                borders = pa.array(np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))).astype(np.int32))
                spellings = pa.ListArray.from_arrays(borders, table.take(ids.flatten()))
                # Every text begins with the space that encoding put in front of it.
                text = pc.utf8_slice_codeunits(_valid(pc.binary_join(spellings, b"").cast(pa.string(), safe=False)), 1)
                yield part.append_column("text", pc.if_else(ids.is_valid(), text, None))

    return encoded.mapInArrow(spell, StructType([*encoded.schema, StructField("text", StringType())]))
