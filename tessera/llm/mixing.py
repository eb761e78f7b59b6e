"""Mix the sources of a corpus to target weights by Pareto order sampling.

A source that is wanted r times over gives every document floor(r) certain copies. The rest
is a sample of fixed size in words: each document draws random odds, which are divided by its
odds of inclusion, and the documents with the smallest quotients are taken until the source's
target is met. Quotients come from a hash of the document's id, so reruns agree, and each
source's cut-off is one number, so documents are neither sorted nor shuffled to be chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"

#: Quotients are ordered as whole numbers of so many bits; the cut-off is found ten at a time.
RANK_BITS = 50
STEP_BITS = 10


def word_count(text: Column) -> Column:
    """Words separated by white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add each source's ``target``: its weight's part of ``share`` times all sizes.

    ``sources`` has a row for each source with its size and weight. No target exceeds ``most``
    times the source's size; what a full source cannot take is shared by the others by weight.
    """
    limit = F.col("size") * F.lit(float(most))
    order = Window.orderBy(F.col("size") / F.col("weight"), "source")
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    # Sources fill up in this order. The level is the amount for each unit of weight once all
    # earlier ones are full; it holds from the first source that it does not fill.
    return (sources
            .withColumn("limit", limit)
            .withColumn("level", (F.sum("size").over(everything) * F.lit(float(share))
                                  - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                              F.struct(F.col("size") / F.col("weight"), "source", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
            .drop("limit", "level"))


def draw(id_column: Column, text: Column) -> Column:
    """A document's random number between 0 and 1; documents without an id draw by text."""
    hashed = F.xxhash64(id_column, F.when(id_column.isNull(), text), F.lit("mix"))
    return (F.shiftrightunsigned(hashed, 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def longer_first(text: Column) -> Column:
    """A preference for long documents, which hold more context: the square root of their length."""
    return F.sqrt(F.greatest(F.length(text), F.lit(1)))


def rank(chance: Column, rest: Column, preference: Column) -> Column:
    """Place in the order of random odds divided by odds of inclusion, from 0 on.

    ``rest`` is the share of the source to take, and ``preference`` multiplies a document's
    odds of inclusion. The quotient q is stored as q / (1 + q), which keeps its order.
    """
    odds = chance / (1 - chance)
    inclusion = preference * rest / (1 - rest)
    return F.floor(odds / (odds + inclusion) * F.lit(float(1 << RANK_BITS)))


def cut_offs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: certain ``copies``, the ``rest`` to sample and the largest rank taken.

    The cut-off is narrowed down by sums over ever finer ranges of ranks, so no task ever sorts
    a source's documents: at most 1024 sums for each source, then the few documents left.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.select("source", "source_size", "target", F.floor(rate).alias("copies"),
                          (rate - F.floor(rate)).alias("rest"))
    need = F.col("rest") * F.col("source_size")
    state = plan.select("source", "rest", need.alias("need"), F.lit(0).cast("long").alias("range"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    by_source = Window.partitionBy("source").orderBy("rank")
    for shift in range(RANK_BITS - STEP_BITS, RANK_BITS - 3 * STEP_BITS, -STEP_BITS):
        state = stored(state, "cuts")
        sums = (_ranked(sizes, state, same)
                .where(F.shiftright("rank", shift + STEP_BITS) == F.col("range"))
                .groupBy("source", "rest", "need", F.shiftright("rank", shift).alias("rank"))
                .agg(F.sum("size").alias("size"))
                .withColumn("upto", F.sum("size").over(by_source)))
        state = (sums.where(F.col("upto") >= F.col("need"))
                 .groupBy("source", "rest")
                 .agg(F.min(F.struct("rank", (F.col("need") - F.col("upto") + F.col("size")).alias("need"))).alias("at"))
                 .select("source", "rest", "at.need", F.col("at.rank").alias("range")))
    state = stored(state, "cuts")
    near = (_ranked(sizes, state, same)
            .where(F.shiftright("rank", shift) == F.col("range"))
            .withColumn("upto", F.sum("size").over(by_source)))
    last = near.groupBy("source").agg(
        F.min(F.struct(F.abs(F.col("upto") - F.col("need")).alias("miss"), "rank")).alias("best"),
        F.first("need").alias("need"), F.min("rank").alias("first"))
    cut = F.when(F.col("best.miss") <= F.col("need"), F.col("best.rank")).otherwise(F.col("first") - 1)
    last = last.select(F.col("source").alias("cut_source"), cut.alias("cut"))
    return stored(plan.join(last, plan["source"].eqNullSafe(last["cut_source"]), "left")
                  .select("source", "source_size", "target", "copies", "rest",
                          F.coalesce("cut", F.lit(-1)).alias("cut")), "cuts")


def _ranked(sizes: DataFrame, state: DataFrame, same) -> DataFrame:
    """The sized documents of sources that still need some, with their ranks."""
    state = state.where("need > 0 AND rest > 0")
    return (sizes.where("size > 0").join(state, same(sizes, state))
            .select(state["source"], "rest", "need", "range", "size",
                    rank(F.col("chance"), F.col("rest"), F.col("preference")).alias("rank")))


def source_sizes(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Each source's size and weight; sources in code point order, null last, take turns."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(place, F.lit(len(weights))) + 1)
    return sizes.groupBy("source").agg(F.sum("size").alias("size")).withColumn("weight", weight)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                preference: Column | None = None) -> DataFrame:
    """How often each document goes into the mix.

    Returns id, ``size`` in words, ``copies``, and its source's ``source_size`` and ``target``.
    ``preference`` (positive, 1 if null) multiplies a document's odds of being sampled.
    A null source is a source of its own; documents without words are never sampled. Rows
    that repeat an id are taken or left together; other columns are ignored.
    """
    sized, plan = _plan(docs, weights, share, most, id_column, text_column, source_column, preference)
    joined = sized.join(plan, sized["source"].eqNullSafe(plan["source"]))
    return joined.select(sized["id"].alias(id_column), "size", "source_size", "target", _copies().alias("copies"))


def sample_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
               id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
               preference: Column | None = None) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, with all its columns."""
    _, plan = _plan(docs, weights, share, most, id_column, text_column, source_column, preference)
    whole = docs.select(F.struct(*docs.columns).alias("doc"), docs[source_column].alias("source"),
                        draw(docs[id_column], docs[text_column]).alias("chance"), _odds(preference).alias("preference"),
                        docs[text_column].rlike(WORD).cast("int").alias("size"))
    joined = whole.join(plan, whole["source"].eqNullSafe(plan["source"]))
    repeated = joined.select("doc", F.explode(F.array_repeat(F.lit(1), _copies().cast("int"))))
    return repeated.select("doc.*")


def _copies() -> Column:
    taken = (F.col("size") > 0) & (F.col("rest") > 0) & (
        rank(F.col("chance"), F.col("rest"), F.col("preference")) <= F.col("cut"))
    return F.col("copies") + F.coalesce(taken, F.lit(False)).cast("long")


def _odds(preference: Column | None) -> Column:
    return F.lit(1.0) if preference is None else F.coalesce(preference, F.lit(1.0))


def _plan(docs, weights, share, most, id_column, text_column, source_column, preference):
    sized = stored(docs.select(
        docs[id_column].alias("id"), docs[source_column].alias("source"), word_count(docs[text_column]).alias("size"),
        draw(docs[id_column], docs[text_column]).alias("chance"), _odds(preference).alias("preference")), "sizes")
    targets = source_targets(source_sizes(sized, weights), share, most).withColumnRenamed("size", "source_size")
    return sized, cut_offs(sized, stored(targets, "targets"))
