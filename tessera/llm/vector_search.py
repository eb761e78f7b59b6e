"""Exact nearest vectors by inner product, by columnar branch and bound.

Candidates lie in slabs with one column for each dimension. For a query, products are summed
up a few dimensions at a time. What the other dimensions can still add is bounded by the
lengths of both vectors' remainders, so candidates that can no longer reach the best scores
drop out after few columns, and later columns are read only for the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

#: Candidates in a slab, queries in a block, and dimensions summed up at a time.
SLAB = 4096
BLOCK = 4096
DIMENSIONS = 16

LARGEST = 2 ** 63 - 1


def whole_vectors(vectors: DataFrame, scale: float, id_column: str, vector_column: str) -> DataFrame:
    """Row number, id and components floor(scale * x); vectors with missing or endless ones left out."""
    vector = vectors[vector_column]
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.monotonically_increasing_id().alias("row"), vectors[id_column].cast("long").alias("id"),
                           F.when(vector.isNotNull() & usable, vector).alias("vector"))
            .where("vector IS NOT NULL")
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale))))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that satisfies ``is_query``.

    ``is_query`` is a condition on the column ``id``. Returns query_id, rank (from 1), vec_id
    and score. Components are first turned into whole numbers, so scores are exact; scores
    outside the range of long take its nearest end. Equal scores rank by smaller id, null
    last. A row never finds itself, but finds rows that repeat it. Vectors that are null or
    hold null or non-finite components take no part; shorter vectors are filled up with zeros.
    """
    rows = stored(whole_vectors(vectors, scale, id_column, vector_column), "vectors")
    queries = rows.where(is_query)
    slabs = max(1, -(-rows.count() // SLAB))
    blocks = max(1, -(-queries.count() // BLOCK))
    at = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("block", at(blocks)).withColumn("slab", every(slabs))
    offered = rows.withColumn("slab", at(slabs)).withColumn("block", every(blocks))
    schema = "query long, query_id long, row long, vec_id long, score long"
    found = asked.groupBy("slab", "block").cogroup(offered.groupBy("slab", "block")).applyInArrow(
        lambda some, slab: search(some, slab, k), schema)
    found = stored(found, "found")  # else a mere count would drop the vectors before the search
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def search(queries: pa.Table, slab: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best candidates of one slab."""
    if not all("vector" in side.column_names for side in (queries, slab)):  # a side without rows lacks them
        return pa.table({c: pa.array([], pa.int64()) for c in ("query", "query_id", "row", "vec_id", "score")})
    sizes = [int(pc.max(pc.list_value_length(t["vector"])).as_py() or 0) for t in (queries, slab)]
    asked, offered = _matrix(queries["vector"], max(sizes)), _matrix(slab["vector"], max(sizes))
    largest = [int(np.abs(m.astype(float)).max(initial=0)) for m in (asked, offered)]
    exact = largest[0] * largest[1] * max(sizes) < 2 ** 53
    pick = Slab(offered).scores if exact else lambda query, own, k: _plain_scores(offered, query, own)
    rows = slab["row"].to_numpy()
    ids = slab["id"].fill_null(LARGEST).to_numpy()
    order = np.argsort(rows)
    own = order[np.minimum(np.searchsorted(rows, queries["row"].to_numpy(), sorter=order), len(rows) - 1)] if len(rows) else []
    found, scores, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
    for query, row, place in zip(asked, queries["row"].to_numpy(), own):
        left, score = pick(query, place if rows[place] == row else -1, k)
        best = np.lexsort((rows[left], ids[left], -score))[:k]
        found.append(left[best])
        scores.append(score[best].astype(np.int64))
        counts.append(len(best))
    asker = pa.array(np.repeat(np.arange(len(counts)), counts))
    found = pa.array(np.concatenate(found))
    return pa.table({"query": queries["row"].take(asker), "query_id": queries["id"].take(asker),
                     "row": slab["row"].take(found), "vec_id": slab["id"].take(found),
                     "score": pa.array(np.concatenate(scores))})


def _plain_scores(offered: np.ndarray, query: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
    """All scores of a query with components too large for floating point."""
    left = np.delete(np.arange(len(offered)), own) if own >= 0 else np.arange(len(offered))
    scores = offered[left].astype(object) @ query.astype(object)
    return left, np.array([max(-LARGEST, min(LARGEST, int(s))) for s in scores], np.int64)


class Slab:
    """Candidates by dimension, and the length of each one's remainder after each block."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T, dtype=float)
        self.starts = list(range(0, len(self.columns), DIMENSIONS))
        self.rest = [np.sqrt((self.columns[s:] ** 2).sum(axis=0)) for s in [*self.starts[1:], len(self.columns)]]

    def scores(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that may be among the ``k`` best, with their scores."""
        query = query.astype(float)
        left = np.arange(self.columns.shape[1])
        score = np.zeros(len(left))
        if own >= 0:
            left, score = np.delete(left, own), score[1:]
        least = -np.inf
        for number, start in enumerate(self.starts):
            block = slice(start, start + DIMENSIONS)
            columns = self.columns[block] if len(left) == self.columns.shape[1] else self.columns[block, left]
            score = score + query[block] @ columns
            if len(left) <= k:
                continue
            if number == 0:  # the whole scores of the most promising candidates set the bar
                first = left[np.argpartition(-score, k - 1)[:k]]
                least = (query @ self.columns[:, first]).min()
            reach = score + self.rest[number][left] * np.sqrt((query[start + DIMENSIONS:] ** 2).sum())
            kept = reach >= least - 1e-6 * (1 + abs(least))
            left, score = left[kept], score[kept]
        return left, score
