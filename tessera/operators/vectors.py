"""Vector operators: extremes of whole vectors, shards, ranges and running sequences.

Vectors come in two forms. The long form (vec_id, idx, value) suits vectors of any size,
even one holding most rows, because every aggregate over it is combined map-side before
the shuffle. The array form (vec_id, values) suits many short vectors; its extremes need
no shuffle at all.

Extremes ignore null and NaN; infinities count; no usable element gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import (array_biggest, array_smallest, decode_vector,
                                       encode_vector, finite_or_null)
from tessera.operators.skew import salted_join
from tessera.session import bounded_broadcast, fits_broadcast, materialize

POINT_KEY = ["vec_id", "idx"]


# ---------------------------------------------------------------- long form

def distinct_points(points: DataFrame) -> DataFrame:
    """One row per (vec_id, idx); repeated rows are identical copies."""
    return points.dropDuplicates(POINT_KEY)


def vector_sizes(points: DataFrame) -> DataFrame:
    """vec_id, n = number of distinct positions (points must already be distinct)."""
    return points.groupBy("vec_id").agg(F.count(F.lit(1)).alias("n"))


def extremes(points: DataFrame, value: str = "value", by: Sequence[str] = ("vec_id",),
             seed: tuple[float, float] | None = None) -> DataFrame:
    """Smallest and biggest value per group, in one aggregate.

    With ``seed=(lo, hi)`` the extremes start from those bounds, as a sequential scan
    seeded with them would report.
    """
    v = finite_or_null(F.col(value))
    lo, hi = F.min(v), F.max(v)
    if seed is not None:
        lo = F.least(F.lit(seed[0]).cast(points.schema[value].dataType), lo)
        hi = F.greatest(F.lit(seed[1]).cast(points.schema[value].dataType), hi)
    return points.groupBy(*by).agg(lo.alias("smallest"), hi.alias("biggest"))


def whole_vector_extremes(points: DataFrame) -> DataFrame:
    """vec_id, n, smallest, biggest over distinct positions."""
    v = finite_or_null(F.col("value"))
    return (distinct_points(points).groupBy("vec_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("smallest"), F.max(v).alias("biggest")))


def range_extremes(points: DataFrame, begin: int = 0, end: int = 5000) -> DataFrame:
    """Extremes over zero-based positions begin <= idx < end (the filter reaches the scan)."""
    inside = points.where((F.col("idx") >= begin) & (F.col("idx") < end))
    return extremes(inside)


def shard_of(idx: Column, n: Column, shards: int) -> Column:
    """Contiguous shard of a position: shard j covers [j*n div k, (j+1)*n div k)."""
    return F.floor(((idx + 1) * F.lit(shards) - 1) / n).cast("int")


def assign_shards(points: DataFrame, shards: int = 2, small: bool | None = None) -> DataFrame:
    """vec_id, idx, value, shard for distinct positions, cut into ``shards`` contiguous parts.

    The per-vector sizes are one row per vector; they are broadcast when that table is
    small, else joined by a shuffle in which vectors holding a large share of all positions
    are salted, so a vector holding most rows is spread over many tasks.
    """
    return _with_shards(distinct_points(points), points, shards, small)


def _with_shards(pts: DataFrame, points: DataFrame, shards: int, small: bool | None = None) -> DataFrame:
    """The rows of ``pts`` with their shards, by the vectors' distinct positions in ``points``."""
    # One row per vector, computed once: its size check and the join both read it.
    sizes = materialize(vector_sizes(points.select(*POINT_KEY).distinct()))
    if small is None:
        small = fits_broadcast(sizes)
    if small:
        joined = pts.join(F.broadcast(sizes), "vec_id")
    else:
        total = sizes.agg(F.sum("n")).first()[0] or 0
        hot = (sizes.where(F.col("n") * 1000 >= F.lit(total))
               .select("vec_id", (F.col("n") / F.lit(total)).alias("share")))
        joined = salted_join(pts, sizes, ["vec_id"], hot, salt_by="idx")
    return joined.select("vec_id", "idx", "value", shard_of(F.col("idx"), F.col("n"), shards).alias("shard"))


def shard_extremes(points: DataFrame, shards: int = 2) -> DataFrame:
    """vec_id, shard, smallest, biggest for every non-empty shard.

    Repeated rows do not change extremes, so only the sizes need distinct positions.
    """
    return extremes(_with_shards(points, points, shards), by=("vec_id", "shard"))


def two_shard_report(points: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    """Per vector: each half's extremes, then the merge of both (vec_id, s0_*, s1_*, all).

    ``partials`` may pass in already computed (published) two-shard extremes.
    """
    partial = shard_extremes(points, 2) if partials is None else partials
    wide = partial.groupBy("vec_id").agg(
        F.min(F.when(F.col("shard") == 0, F.col("smallest"))).alias("s0_smallest"),
        F.max(F.when(F.col("shard") == 0, F.col("biggest"))).alias("s0_biggest"),
        F.min(F.when(F.col("shard") >= 1, F.col("smallest"))).alias("s1_smallest"),
        F.max(F.when(F.col("shard") >= 1, F.col("biggest"))).alias("s1_biggest"),
        F.min("smallest").alias("smallest"), F.max("biggest").alias("biggest"))
    return wide


def sqrt_values(points: DataFrame) -> DataFrame:
    """Each distinct position with its value replaced by the square root, as FLOAT."""
    return distinct_points(points).select(
        "vec_id", "idx", F.sqrt(F.col("value").cast("double")).cast("float").alias("value"))


def points_to_arrays(points: DataFrame, chunk: int = 4096) -> DataFrame:
    """vec_id, values ordered by idx, each position once.

    Positions are first gathered into sorted chunks of ``chunk`` positions, in parallel
    even for a vector holding most rows; the final step only concatenates the chunks.
    """
    pts = distinct_points(points)
    chunks = (pts.groupBy("vec_id", F.floor(F.col("idx") / chunk).alias("_chunk"))
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("idx", "value"))), lambda e: e["value"]).alias("_part")))
    whole = (chunks.groupBy("vec_id")
             .agg(F.sort_array(F.collect_list(F.struct("_chunk", "_part"))).alias("_parts")))
    return whole.select("vec_id", F.flatten(F.transform("_parts", lambda p: p["_part"])).alias("values"))


def generate_vector(spark, end: int, begin: int = 0, center: int = 5, vec_id: int = 0,
                    dtype: str = "float") -> DataFrame:
    """Positions begin..end-1 of a generated vector, value = (idx - center) squared.

    The square is cast to ``dtype`` (FLOAT like a C float, DOUBLE like a JavaScript number);
    ``spark.range`` spreads the positions over the cluster for any length.
    """
    return spark.range(begin, end).select(
        F.lit(vec_id).cast("bigint").alias("vec_id"), F.col("id").alias("idx"),
        F.pow(F.col("id") - center, 2).cast(dtype).alias("value"))


# ---------------------------------------------------------------- array form

def sqrt_elements(values: Column, dtype: str = "double") -> Column:
    """Element-wise square root of an array, each root cast to ``dtype``."""
    return F.transform(values, lambda x: F.sqrt(x.cast("double")).cast(dtype))


def array_range_extremes(vectors: DataFrame, begin: int, end: int, values: str = "values",
                         keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """Extremes of each array's elements at zero-based positions [begin, end)."""
    part = F.slice(F.col(values), begin + 1, max(end - begin, 0))
    return vectors.select(*keep, array_smallest(part).alias("smallest"), array_biggest(part).alias("biggest"))


def extremes_reply(extremes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """A reply body 'biggest,smallest', the order a streaming consumer replies in."""
    return extremes.select(*keep, encode_vector(F.array(F.col("biggest").cast("double"),
                                                        F.col("smallest").cast("double"))).alias("body"))


def arrays_to_points(vectors: DataFrame, values: str = "values") -> DataFrame:
    """One row per element: vec_id, zero-based idx, value; empty and null arrays vanish."""
    return vectors.select("vec_id", F.posexplode(values).alias("idx", "value")) \
        .select("vec_id", F.col("idx").cast("bigint"), "value")


def array_extremes(vectors: DataFrame, values: str = "values", keep: Sequence[str] = ("vec_id",),
                   seed: tuple[float, float] | None = None) -> DataFrame:
    """Per row, smallest and biggest element of an array (no shuffle)."""
    lo, hi = array_smallest(F.col(values)), array_biggest(F.col(values))
    if seed is not None:
        element = vectors.schema[values].dataType.elementType
        lo = F.least(F.lit(seed[0]).cast(element), lo)
        hi = F.greatest(F.lit(seed[1]).cast(element), hi)
    return vectors.select(*keep, lo.alias("smallest"), hi.alias("biggest"))


def vectors_to_messages(vectors: DataFrame, values: str = "values") -> DataFrame:
    """vec_id, body: the elements as comma-separated text."""
    return vectors.select("vec_id", encode_vector(F.col(values)).alias("body"))


def messages_to_vectors(messages: DataFrame, body: str = "body",
                        keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """keep columns and values = decoded ARRAY<DOUBLE>; a null body gives no row."""
    return messages.where(F.col(body).isNotNull()) \
        .select(*keep, decode_vector(F.col(body)).alias("values"))


def item_report(messages: DataFrame, body: str = "body", keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """keep columns, items, bad_items (items that are not numbers) for non-null bodies."""
    decoded = messages_to_vectors(messages, body, keep)
    return decoded.select(*keep, F.size("values").cast("bigint").alias("items"),
                          F.size(F.filter("values", lambda x: x.isNull())).cast("bigint").alias("bad_items"))


# ---------------------------------------------------------------- running extremes

def running_extremes(rows: DataFrame, order: Sequence[str], smallest: str = "smallest",
                     biggest: str = "biggest", buckets: int | None = None,
                     seed: tuple[float, float] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Add running ``smallest`` and ``biggest`` over all earlier rows in ``order``.

    With ``by``, each group has running values of its own. ``order`` must be unique. A window without a partition would move every row into one
    task, so the rows are range-partitioned by ``order`` into buckets (ties of a hot value
    are split by the rest of the order): the running values are computed inside each
    bucket, then combined with the extremes of all earlier buckets (one row per bucket,
    broadcast).
    """
    spark = rows.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The bucket of a row comes from sampled range bounds; storing the bucketed rows once
    # makes every later read (the in-bucket windows and the per-bucket totals) agree on
    # them, even when a task is retried after an executor is lost.
    ranged = materialize(rows.repartitionByRange(n, *by, *order).withColumn("_bucket", F.spark_partition_id()))
    upto = Window.partitionBy("_bucket", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    local = (ranged.withColumn("_lo", F.min(smallest).over(upto))
             .withColumn("_hi", F.max(biggest).over(upto)))
    totals = ranged.groupBy("_bucket", *by).agg(F.min(smallest).alias("_blo"), F.max(biggest).alias("_bhi"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket and group in it: a group's window over them is a few hundred rows at most.
    prior = totals.select("_bucket", *by, F.min("_blo").over(before).alias("_plo"),
                          F.max("_bhi").over(before).alias("_phi"))
    joined = local.join(bounded_broadcast(prior) if by else F.broadcast(prior), ["_bucket", *by])
    lo = F.least(F.col("_lo"), F.col("_plo"))
    hi = F.greatest(F.col("_hi"), F.col("_phi"))
    if seed is not None:
        lo = F.least(F.lit(float(seed[0])), lo)
        hi = F.greatest(F.lit(float(seed[1])), hi)
    others = [c for c in rows.columns if c not in (smallest, biggest)]
    return joined.select(*others, lo.alias(smallest), hi.alias(biggest))
