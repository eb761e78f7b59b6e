"""Group texts that share most of their word n-grams: an exact Jaccard similarity join.

Two sets that are similar enough must share tokens among the first few of each, whatever the
order of tokens, so only these prefixes are compared. Tokens are ordered from rare to common:
a text whose prefix holds only tokens of its own has no partner and is done. The others may
lengthen their prefix by a few tokens; partners must then share as many tokens more. Each text
takes the length whose estimated cost, from the frequencies of its tokens, is least.

Texts with equal sets are one node from the start. A rare token's few holders are paired and
must share enough prefix tokens; holders of a common one are only put into one family. Within
families the whole sets are compared, in blocks of bounded size, and only the links that join
two groups leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.tables import stored
from tessera.llm.words import NOT_SPACE, find_words, mix, read_texts, shingle_sets, slices

#: Most extra tokens that a prefix may take, plus one.
MOST_NEEDED = 4

#: Cost of comparing two whole sets, in steps of counting one shared prefix token.
COMPARISON_COST = 8

#: Tokens held by more texts than this put them into one family instead of pairing them.
PAIRED_HOLDERS = 32

#: Texts of one family that a task compares with as many others.
BLOCK = 256


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Each row's id, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Texts are lower-cased (A-Z) and split at white space; a text's set holds its distinct runs
    of ``words`` words, or all its words as one run if there are fewer. Two texts are linked
    when their sets' intersection is at least ``percent`` hundredths of their union, and a
    group is all texts reachable by links. Null and blank texts are groups of their own. Rows
    that repeat an id are each grouped by their own text; other columns are ignored.
    """
    rows = stored(_sets(docs, words, percent, id_column, text_column), "shingles")
    links = _links(docs, rows, words, percent, text_column)
    roots = components(links)
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("least"))
    rooted = stored(nodes.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root")),
                    "nodes")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("nodes"))
    changed = stored(rooted.join(groups, "root").select("node", "component_id"), "groups")
    return rows.join(changed, "node", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80, text_column: str = "text") -> DataFrame:
    """One row of each group of similar texts, with all its columns.

    The first row of each group stays; null and blank texts all stay. No rows give no rows.
    """
    numbered = _numbered(docs)
    groups = similar_groups(numbered.select("row", f"doc.`{text_column}`"), words, percent, "row", text_column)
    dropped = stored(groups.where("row != component_id").select("row"), "dropped")
    return numbered.join(dropped, "row", "left_anti").select("doc.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, with a ``row`` that names it however often the rows are read.

    Rows of Parquet files are named by their file and place in it. Others are numbered and stored,
    because a second scan may split its input, and so number the rows, differently.
    """
    doc = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    try:
        return docs.select(place.alias("row"), doc)
    except AnalysisException:
        return stored(docs.select(F.monotonically_increasing_id().alias("row"), doc), "numbered")


def _sets(docs: DataFrame, words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Each text's node (equal sets, equal nodes), set size and the tokens its prefix can hold."""
    rows = docs.select(docs[id_column].alias("id"), F.xxhash64(docs[text_column]).alias("text_key"),
                       docs[text_column].alias("text"))
    border = counted_border(words, percent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in slices(batch.column(2)):
                sets = _shingles(part, words)
                size = np.array([len(s) for s in sets])
                counted = np.array([np.searchsorted(s, border) for s in sets])
                length = np.minimum(size, np.maximum(counted, size - -(-size * percent // 100) + MOST_NEEDED))
                tokens = [s[:n] for s, n in zip(sets, length)]
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(part)), batch.column(1).slice(begin, len(part)),
                     pa.array([_node(s) for s in sets], pa.int64()), pa.array(size.astype(np.int64)),
                     pa.array(counted.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tokens)))],
                    ["id", "text_key", "node", "n_shingles", "counted", "tokens"])

    return rows.mapInArrow(read, f"id {rows.schema['id'].dataType.simpleString()}, text_key long, node long, "
                                 "n_shingles long, counted long, tokens array<long>")


def counted_border(words: int, percent: int) -> int:
    """Tokens below this hash have their holders counted: enough of them to fill a prefix.

    Shorter runs are shared by chance more often, so more of them are counted. All others come
    after them in the order, so a set needs its other tokens only if it has few below the border.
    """
    return int(min(1.0, (100 - percent) / 100 + 0.4 / words) * (2 ** 64 - 1)) - 2 ** 63


def _shingles(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's shingles as sorted signed hashes."""
    found = shingle_sets(find_words(read_texts(column, lower=True), NOT_SPACE), words)
    return [np.sort(s.view(np.int64)) for s in found]


def _node(tokens: np.ndarray) -> int | None:
    """A hash of the whole set."""
    if not len(tokens):
        return None
    return int(mix(np.array([mix(tokens.view(np.uint64)).sum()]) + np.uint64(len(tokens))).view(np.int64)[0])


def _links(docs: DataFrame, rows: DataFrame, words: int, percent: int, text_column: str) -> DataFrame:
    """Links between nodes that connect every group of similar texts."""
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first(F.struct("text_key", "n_shingles", "counted")).alias("of"), F.first("tokens").alias("tokens"))
    prefixes = stored(_prefixes(nodes, rows, words, percent), "prefixes")
    families = components(_family_links(prefixes, percent))
    members = stored(prefixes.join(families.withColumnRenamed("root", "family"), "node"), "members")
    sizes = members.groupBy("family").count()
    members = members.join(sizes, "family").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))

    texts = docs.select(F.xxhash64(docs[text_column]).alias("text_key"), docs[text_column].alias("text"))
    texts = texts.join(members.select("text_key").distinct(), "text_key").groupBy("text_key").agg(F.first("text").alias("text"))
    whole = members.join(texts, "text_key").select("family", "blocks", "node", "needed", "prefix", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in slices(batch.column(5)):
                sets = pa.array(_shingles(part, words), pa.list_(pa.int64()))
                rest = batch.slice(begin, len(part))
                yield pa.RecordBatch.from_arrays([*rest.columns[:5], sets],
                                                 ["family", "blocks", "node", "needed", "prefix", "tokens"])

    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (whole.mapInArrow(read, "family long, blocks int, node long, needed int, prefix array<long>, tokens array<long>")
             .withColumn("block", block).withColumn("other", other)
             .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "node", "needed", "prefix", "tokens"))
    return cells.groupBy("family", "low", "high").applyInArrow(
        lambda cell: compare(cell, percent), "a long, b long")


def _prefixes(nodes: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """The prefixes of all nodes that may have a partner: tokens that other nodes hold too.

    ``needed`` is how many prefix tokens a partner must share, unless it needs fewer itself.
    """
    tokens = nodes.select("node", F.explode("tokens").alias("token"))
    border = F.lit(counted_border(words, percent))
    holders = tokens.where(F.col("token") < border).groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    common = tokens.where(F.col("token") < border).join(holders, "token").select("node", "holders", "token")
    uncounted = tokens.where(F.col("token") >= border).select("node", F.lit(2 ** 62).alias("holders"), "token")
    shared = common.unionByName(uncounted).groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("shared"),
        F.count(F.when(F.col("token") < border, 1)).alias("common"))
    sizes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min("text_key").alias("text_key"), F.first("n_shingles").alias("size"), F.first("counted").alias("counted"))
    least = F.ceil(F.col("size") * percent / 100)  # tokens that any partner shares
    own = F.col("counted") - F.col("common")  # they come first and have no other holder

    def length(needed: int) -> Column:
        return F.greatest(F.lit(0), F.col("size") - least + needed - own).cast("int")

    def cost(needed: int) -> Column:
        met = F.aggregate(F.slice("shared", 1, length(needed)), F.lit(0.0),
                          lambda total, t: total + F.least(t["holders"], F.lit(10 ** 6)))
        return F.when(least >= needed, F.struct((met * (1 + COMPARISON_COST / needed)).alias("cost"),
                                                F.lit(needed).alias("needed")))

    best = F.array_min(F.filter(F.array(*map(cost, range(1, MOST_NEEDED + 1))), lambda c: c.isNotNull()))
    return (shared.join(sizes, "node").where(length(1) > 0).withColumn("needed", best["needed"])
            .withColumn("prefix", F.slice("shared", 1, F.greatest(F.lit(0), F.col("size") - least + F.col("needed") - own).cast("int")))
            .select("node", "text_key", "size", "needed", F.transform("prefix", lambda t: t["token"]).alias("prefix")))


def _family_links(prefixes: DataFrame, percent: int) -> DataFrame:
    """Links that put all possible partners into one family."""
    held = prefixes.select(F.explode("prefix").alias("token"), "node", "needed", "size")
    tokens = held.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    held = stored(held.join(tokens, "token"), "held")
    rare = held.where(F.col("holders") <= PAIRED_HOLDERS)
    partners = rare.select("token", *(F.col(c).alias(f"other_{c}") for c in ("node", "needed", "size")))
    close = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    pairs = (rare.join(partners, "token").where((F.col("node") < F.col("other_node")) & close)
             .groupBy(F.col("node").alias("a"), F.col("other_node").alias("b"))
             .agg(F.count("*").alias("shared"), F.first(F.least("needed", "other_needed")).alias("needed"))
             .where("shared >= needed").select("a", "b"))
    # Partners differ by one size class at most, so each text joins its own and the next one.
    size_class = F.floor(F.log(F.col("size")) / (math.log(100 / percent) + 1e-9)) if percent < 100 else F.col("size")
    common = held.where(F.col("holders") > PAIRED_HOLDERS).select(
        "token", "node", F.explode(F.array(size_class, size_class + 1)).alias("class"))
    first = common.groupBy("token", "class").agg(F.min("node").alias("b"))
    stars = common.join(first, ["token", "class"]).select(F.col("node").alias("a"), "b")
    return pairs.unionByName(stars)


def compare(cell: pa.Table, percent: int) -> pa.Table:
    """Links between the cell's similar sets, without those inside a group already found."""
    node, needed = (cell.column(c).to_numpy() for c in ("node", "needed"))
    prefixes, sets = _Lists(cell.column("prefix")), _Lists(cell.column("tokens"))
    group = np.arange(len(node))
    links = []
    for i in range(len(node) - 1):
        small, large = np.minimum(sets.size, sets.size[i]), np.maximum(sets.size, sets.size[i])
        open_ = np.flatnonzero((group != group[i]) & (np.arange(len(node)) > i) & (100 * small >= percent * large))
        if len(open_):
            open_ = open_[prefixes.shared(i, open_) >= np.minimum(needed[open_], needed[i])]
        if len(open_):
            both = sets.shared(i, open_)
            for j in open_[100 * both >= percent * (sets.size[open_] + sets.size[i] - both)]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    links.append((node[i], node[j]))
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


class _Lists:
    """Several sets of tokens, numbered so that one can be marked and the others looked up."""

    def __init__(self, column: pa.ChunkedArray):
        lists = column.combine_chunks()
        self.size = lists.value_lengths().to_numpy().astype(np.int64)
        self.start = np.cumsum(self.size) - self.size
        tokens, self.number = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        self.marked = np.zeros(len(tokens), bool)

    def shared(self, i: int, others: np.ndarray) -> np.ndarray:
        """How many tokens of set ``i`` each of the other sets holds."""
        own = self.number[self.start[i]:self.start[i] + self.size[i]]
        self.marked[own] = True
        size = self.size[others]
        ends = np.cumsum(size)
        at = np.repeat(self.start[others] - ends + size, size) + np.arange(ends[-1])
        found = np.concatenate([[0], np.cumsum(self.marked[self.number[at]])])
        self.marked[own] = False
        return found[ends] - found[ends - size]
