"""Rank all documents for many search texts at once, sharing the work between the searches.

Searches have many terms in common. Pairs of terms that several searches hold are replaced by
shared sets, again and again, which gives a graph: searches are made of sets, and sets of smaller
sets and terms. For a block of documents the scores of each set are added up once, however many
searches use it. Each task keeps the best documents of every search, so only these are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.llm.words import ALPHANUMERIC, find_words, read_texts, slices

#: Searches handled in one pass over the documents; more of them take several passes.
SEARCHES_AT_ONCE = 1000

#: Documents whose scores are added up together.
BLOCK = 256

RANKED = "item_id {}, rank int, doc_id long, score long"


class SearchGraph(NamedTuple):
    """Searches as sums of shared sets.

    Entries 0 to ``len(terms)`` - 1 stand for terms. Each level adds one entry for each pair of
    earlier ones in it. ``parts`` lists the entries of all searches, one search after the other
    from the places ``first`` on.
    """

    terms: np.ndarray
    levels: list[np.ndarray]
    parts: np.ndarray
    first: np.ndarray

    def totals(self, scores: np.ndarray) -> np.ndarray:
        """Each search's total for every document, from the terms' scores (a row for each term)."""
        size = len(self.terms) + sum(map(len, self.levels))
        sums = np.empty((size, scores.shape[1]), np.int64)
        done = len(self.terms)
        np.take(scores, self.terms, axis=0, out=sums[:done])
        for pairs in self.levels:
            np.add(sums[pairs[:, 0]], sums[pairs[:, 1]], out=sums[done:done + len(pairs)])
            done += len(pairs)
        return np.add.reduceat(sums[self.parts], self.first, axis=0)


def share_terms(searches: list[list[int]]) -> SearchGraph:
    """Find what searches have in common; each is a list of term numbers, and none is empty.

    A term's second occurrence in a search counts as a term of its own. The entries of each search
    are ordered by how many searches hold them, so that common ones become neighbours. Pairs of
    neighbours that several searches hold are replaced, most frequent ones first, until no pair is
    left that two searches share.
    """
    seen = [Counter() for _ in searches]
    occurrences = []
    for counter, search in zip(seen, searches):
        occurrences.append([])
        for term in search:
            occurrences[-1].append((term, counter[term]))
            counter[term] += 1
    held = Counter(entry for search in occurrences for entry in search)
    number = {entry: i for i, entry in enumerate(sorted(held, key=lambda e: (-held[e], e)))}
    lists = [sorted(map(number.__getitem__, search)) for search in occurrences]
    levels, size = [], len(number)
    while True:
        uses = Counter(pair for entries in lists for pair in set(pairwise(entries)))
        made = {}
        for entries in lists:
            at = 0
            while at + 1 < len(entries):
                pair, after = tuple(entries[at:at + 2]), tuple(entries[at + 1:at + 3])
                if uses[pair] > 1 and uses[pair] >= uses.get(after, 0):
                    entries[at:at + 2] = [made.setdefault(pair, size + len(made))]
                at += 1
        if not made:
            break
        levels.append(np.array(list(made)))
        size += len(made)
    return SearchGraph(np.array([term for term, _ in number]), levels, np.concatenate(lists),
                       np.cumsum([0, *map(len, lists[:-1])]))


def rank_documents(docs: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each search, as item_id, rank, doc_id and score.

    ``docs`` has the columns ``doc_id`` (a whole number) and ``text``, ``searches`` has ``item_id``
    and ``text``; others are ignored. Terms are runs of letters, digits and non-ASCII characters,
    A-Z in lower case; 64-bit hashes stand for them. Scores are whole numbers: a term weighs more
    the fewer documents hold it, repeats in a document add less and less, and long documents are
    marked down. Equal scores rank by id. Whole texts of any length count. Documents that score
    nothing aren't ranked, so empty and null texts and empty tables give no rows. Documents
    without an id count in the statistics but aren't ranked; repeated rows, also of searches,
    rank one by one.
    """
    kind = searches.schema["item_id"].dataType.simpleString()
    rows = searches.select("item_id", "text").toLocalIterator()
    found = [_rank(docs, part, k, kind) for part in batched(rows, SEARCHES_AT_ONCE)]
    return reduce(DataFrame.unionAll, found or [docs.sparkSession.createDataFrame([], RANKED.format(kind))])


def _rank(docs: DataFrame, searches: tuple[Row, ...], k: int, kind: str) -> DataFrame:
    spark = docs.sparkSession
    words = find_words(read_texts(pa.array([s.text for s in searches], pa.string()), lower=True), ALPHANUMERIC)
    vocabulary, terms = np.unique(words.hash, return_inverse=True)
    filled = np.flatnonzero(np.diff(words.first))
    if not len(filled):
        return spark.createDataFrame([], RANKED.format(kind))
    graph = share_terms([terms[words.first[i]:words.first[i + 1]].tolist() for i in filled])
    held = stored(count_terms(docs, vocabulary), "term-counts")
    documents, length = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(t, 0) + 1)))
                        for t in range(len(vocabulary))])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), np.int64)  # search, document and score
        least = np.ones(len(filled), np.int64)  # what a document must score to be among the best
        for batch in batches:
            for scores, ids in _term_scores(batch, weights, documents, length):
                totals = graph.totals(scores)
                search, place = np.nonzero(totals >= least[:, None])
                kept = np.concatenate([kept, [search, ids[place], totals[search, place]]], axis=1)
                kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]
                rank = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
                least[kept[0, rank == k - 1]] = kept[2, rank == k - 1]
                kept = kept[:, rank < k]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in kept], ["search", "doc_id", "score"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(n, searches[i].item_id) for n, i in enumerate(filled.tolist())],
                                  f"search long, item_id {kind}")
    return (held.where("doc_id is not null").mapInArrow(best, "search long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "search").select("item_id", "rank", "doc_id", "score"))


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, ``n``, and how often it holds those of the vocabulary.

    ``vocabulary`` holds sorted hashes. ``terms`` are places in it and ``times`` their counts.
    Documents without terms are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in slices(batch.column(1)):
                words = find_words(read_texts(part, lower=True), ALPHANUMERIC)
                place = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
                known = vocabulary[place] == words.hash
                held, times = np.unique(words.row[known] * len(vocabulary) + place[known], return_counts=True)
                borders = pa.array(np.searchsorted(held, np.arange(len(part) + 1) * len(vocabulary)).astype(np.int32))
                n = np.diff(words.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(part)), pa.array(n),
                     pa.ListArray.from_arrays(borders, pa.array((held % len(vocabulary)).astype(np.int32))),
                     pa.ListArray.from_arrays(borders, pa.array(times.astype(np.int32)))],
                    ["doc_id", "n", "terms", "times"]).filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<int>")


def _term_scores(batch: pa.RecordBatch, weights: np.ndarray, documents: int,
                 length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of documents: a matrix of what each term adds to each document's score, and their ids."""
    ids, n = (batch.column(i).to_numpy() for i in range(2))
    borders = batch.column(2).offsets.to_numpy()
    terms, times = (batch.column(i).values.to_numpy().astype(np.int64) for i in (2, 3))
    marked_down = 25 + 75 * n * documents // length
    for begin in range(0, len(ids), BLOCK):
        end = min(begin + BLOCK, len(ids))
        place = np.repeat(np.arange(end - begin), np.diff(borders[begin:end + 1]))
        term, count = (x[borders[begin]:borders[end]] for x in (terms, times))
        scores = np.zeros((len(weights), end - begin), np.int64)
        scores[term, place] = weights[term] * (10**9 * count // (1000 * count + 8 * marked_down[begin:end][place]))
        yield scores, ids[begin:end]
