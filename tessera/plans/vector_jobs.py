"""Batch vector jobs over ``vector_arrays``, ``vector_points`` and ``vector_messages``.

Array vectors are analysed row by row, long-form vectors with map-side-combined aggregates,
and vector messages are decoded from comma-separated text (see ``tessera.functions.numbers``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import array_biggest, array_smallest, decode_vector
from tessera.operators import vectors as V
from tessera.session import work_dir
from tessera.sources.tables import read_table


def _arrays(spark, data_dir):
    return read_table(spark, data_dir, "vector_arrays")


def _points(spark, data_dir):
    return read_table(spark, data_dir, "vector_points")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per msg_id; redelivered copies are identical (a hash distinct in batch)."""
    if messages.isStreaming:
        return messages.dropDuplicates(["msg_id"])
    return messages.distinct()


def _messages(spark, data_dir):
    return distinct_messages(read_table(spark, data_dir, "vector_messages"))


def message_extremes(messages: DataFrame, first_items: int | None = None) -> DataFrame:
    """msg_id, ts, channel, items, smallest, biggest per message; null body gives null extremes.

    ``first_items`` limits each message to its first items, as a consumer that reads only
    a fixed number of elements would.
    """
    decoded = messages.withColumn("_values", F.when(F.col("body").isNotNull(),
                                                    decode_vector(F.col("body"))))
    if first_items is not None:
        decoded = decoded.withColumn("_values", F.slice("_values", 1, first_items))
    return decoded.select("msg_id", "ts", "channel", F.size("_values").cast("bigint").alias("items"),
                          array_smallest(F.col("_values")).alias("smallest"),
                          array_biggest(F.col("_values")).alias("biggest"),
                          F.col("body").isNotNull().alias("has_body"))


# ---------------------------------------------------------------- array vectors

def submitted_vector_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and biggest element of every submitted vector."""
    return V.array_extremes(_arrays(spark, data_dir))


def seeded_extremes(spark: SparkSession, data_dir: str, lo: float = 1000.0, hi: float = -1.0) -> DataFrame:
    """Per-vector extremes started from the bounds (lo, hi)."""
    return V.array_extremes(_arrays(spark, data_dir), seed=(lo, hi))


def vectors_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every array vector as one comma-separated message body."""
    return V.vectors_to_messages(_arrays(spark, data_dir))


def arrays_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every array vector in long form."""
    return V.arrays_to_points(_arrays(spark, data_dir))


# ---------------------------------------------------------------- long-form vectors

def sqrt_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square roots of every element of the long-form vectors."""
    return V.sqrt_values(_points(spark, data_dir))


def assign_shards(spark: SparkSession, data_dir: str, shards: int = 2) -> DataFrame:
    """Every position with its contiguous shard."""
    return V.assign_shards(_points(spark, data_dir), shards)


def shard_extremes(spark: SparkSession, data_dir: str, shards: int = 2) -> DataFrame:
    """Extremes of each contiguous shard of each vector."""
    return V.shard_extremes(_points(spark, data_dir), shards)


def sharded_vector_extremes(spark: SparkSession, data_dir: str, partials_dir: str | None = None) -> DataFrame:
    """Each half's extremes and their merge, per vector.

    The partial extremes of every shard are published first (a table of vec_id, shard,
    smallest, biggest), and the merge reads them from there, as workers report their
    halves before the results are combined.
    """
    target = partials_dir or work_dir(spark, "shard-partials")
    V.shard_extremes(_points(spark, data_dir), 2).write.mode("errorifexists").parquet(target)
    partials = spark.read.schema("vec_id bigint, shard int, smallest float, biggest float").parquet(target)
    return V.two_shard_report(None, partials)


def whole_vector_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and extremes of each vector in one pass."""
    return V.whole_vector_extremes(_points(spark, data_dir))


def range_extremes(spark: SparkSession, data_dir: str, begin: int = 0, end: int = 5000) -> DataFrame:
    """Extremes of each vector within positions [begin, end)."""
    return V.range_extremes(_points(spark, data_dir), begin, end)


def vector_points_to_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each long-form vector gathered into one array ordered by position."""
    return V.points_to_arrays(_points(spark, data_dir))


# ---------------------------------------------------------------- vector messages

def messages_to_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message body decoded into an array of doubles."""
    return V.messages_to_vectors(_messages(spark, data_dir))


def message_vector_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and extremes of every message on its own."""
    return message_extremes(_messages(spark, data_dir)).where("has_body") \
        .select("msg_id", "items", "smallest", "biggest")


def vector_message_validation(spark: SparkSession, data_dir: str,
                              quarantine_dir: str | None = None) -> DataFrame:
    """Messages with items that are not numbers; also written to a quarantine table."""
    flagged = V.item_report(_messages(spark, data_dir)).where(F.col("bad_items") > 0)
    target = quarantine_dir or work_dir(spark, "vector-quarantine")
    flagged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("msg_id", "items", "bad_items")


def vector_extremes_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and extremes per channel."""
    per_message = message_extremes(_messages(spark, data_dir))
    return per_message.groupBy("channel").agg(
        F.count(F.lit(1)).alias("messages"), F.min("smallest").alias("smallest"),
        F.max("biggest").alias("biggest"))


def vector_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and message length (items): messages, and those with items that are
    not numbers, to spot senders that cut or garble vectors."""
    report = V.item_report(_messages(spark, data_dir), keep=("msg_id", "channel"))
    return (report.groupBy("channel", "items")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("bad_items") > 0, F.lit(1))).alias("with_bad_items")))


def running_extremes_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each message in (ts, msg_id) order, the extremes of everything received so far."""
    per_message = message_extremes(_messages(spark, data_dir)).select("msg_id", "ts", "smallest", "biggest")
    return V.running_extremes(per_message, ["ts", "msg_id"])


def zero_seeded_running_extremes(spark: SparkSession, data_dir: str, first_items: int = 100) -> DataFrame:
    """Running extremes from a (0, 0) state over the first items of each message."""
    per_message = (message_extremes(_messages(spark, data_dir), first_items=first_items)
                   .where("has_body").select("msg_id", "ts", "smallest", "biggest"))
    return V.running_extremes(per_message, ["ts", "msg_id"], seed=(0.0, 0.0)) \
        .select("msg_id", "smallest", "biggest")


# Reference SQL (DuckDB) for the vector jobs, used by the tests to check the Spark plans.
DECODED_SQL = r"""
WITH msg AS (SELECT DISTINCT msg_id, ts, channel, body FROM vector_messages),
dec AS (
  SELECT msg_id, ts, channel, body,
         CASE WHEN body IS NOT NULL THEN list_transform(string_split(body, ','), lambda x:
           CASE WHEN trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0.0::DOUBLE
                WHEN regexp_full_match(trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)
                WHEN trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('Infinity', '+Infinity')
                  THEN 'inf'::DOUBLE
                WHEN trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '-Infinity' THEN '-inf'::DOUBLE
                WHEN trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = 'NaN' THEN 'nan'::DOUBLE
           END) END AS v
  FROM msg),
ext AS (SELECT msg_id, ts, channel, body, len(v)::BIGINT AS items,
               list_min(list_filter(v, lambda x: NOT isnan(x))) AS smallest,
               list_max(list_filter(v, lambda x: NOT isnan(x))) AS biggest,
               list_min(list_filter(v[1:100], lambda x: NOT isnan(x))) AS smallest100,
               list_max(list_filter(v[1:100], lambda x: NOT isnan(x))) AS biggest100,
               v
        FROM dec)
"""

MESSAGES_TO_VECTORS_SQL = DECODED_SQL + "SELECT msg_id, v AS \"values\" FROM ext WHERE body IS NOT NULL"

MESSAGE_VECTOR_EXTREMES_SQL = DECODED_SQL + (
    "SELECT msg_id, items, smallest, biggest FROM ext WHERE body IS NOT NULL")

VECTOR_MESSAGE_VALIDATION_SQL = DECODED_SQL + """
SELECT msg_id, items, len(list_filter(v, lambda x: x IS NULL))::BIGINT AS bad_items
FROM ext WHERE body IS NOT NULL AND len(list_filter(v, lambda x: x IS NULL)) > 0"""

VECTOR_EXTREMES_BY_CHANNEL_SQL = DECODED_SQL + """
SELECT channel, count(*)::BIGINT AS messages, min(smallest) AS smallest, max(biggest) AS biggest
FROM ext GROUP BY channel"""

RUNNING_EXTREMES_PER_MESSAGE_SQL = DECODED_SQL + """
SELECT msg_id, ts,
       min(smallest) OVER w AS smallest, max(biggest) OVER w AS biggest
FROM ext WINDOW w AS (ORDER BY ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ZERO_SEEDED_RUNNING_EXTREMES_SQL = DECODED_SQL + """
SELECT msg_id,
       least(0.0, min(smallest100) OVER w) AS smallest, greatest(0.0, max(biggest100) OVER w) AS biggest
FROM ext WHERE body IS NOT NULL
WINDOW w AS (ORDER BY ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

STREAMING_VECTOR_EXTREMES_SQL = DECODED_SQL + """
SELECT min(smallest) AS smallest, max(biggest) AS biggest,
       count(*) FILTER (WHERE body IS NOT NULL)::BIGINT AS messages FROM ext"""

SUBMITTED_VECTOR_EXTREMES_SQL = """
SELECT vec_id, list_min(list_filter("values", lambda x: NOT isnan(x))) AS smallest,
       list_max(list_filter("values", lambda x: NOT isnan(x))) AS biggest
FROM vector_arrays"""

SEEDED_EXTREMES_SQL = """
SELECT vec_id, least(1000.0::FLOAT, coalesce(list_min(list_filter("values", lambda x: NOT isnan(x))), 1000.0::FLOAT)) AS smallest,
       greatest(-1.0::FLOAT, coalesce(list_max(list_filter("values", lambda x: NOT isnan(x))), -1.0::FLOAT)) AS biggest
FROM vector_arrays"""

ARRAYS_TO_POINTS_SQL = """
SELECT vec_id, idx, v AS value FROM (
  SELECT vec_id, (generate_subscripts("values", 1) - 1)::BIGINT AS idx, unnest("values") AS v
  FROM vector_arrays WHERE len("values") > 0)"""

_POINTS_SQL = """
WITH pts AS (SELECT DISTINCT vec_id, idx, value FROM vector_points),
sizes AS (SELECT vec_id, count(*)::BIGINT AS n FROM pts GROUP BY vec_id),
sharded AS (SELECT p.vec_id, p.idx, p.value, floor(((p.idx + 1) * 2 - 1) / s.n)::INTEGER AS shard
            FROM pts p JOIN sizes s USING (vec_id))
"""

SQRT_VALUES_SQL = _POINTS_SQL + "SELECT vec_id, idx, sqrt(value::DOUBLE)::FLOAT AS value FROM pts"

ASSIGN_SHARDS_SQL = _POINTS_SQL + "SELECT vec_id, idx, value, shard FROM sharded"

SHARD_EXTREMES_SQL = _POINTS_SQL + """
SELECT vec_id, shard, min(CASE WHEN NOT isnan(value) THEN value END) AS smallest,
       max(CASE WHEN NOT isnan(value) THEN value END) AS biggest
FROM sharded GROUP BY vec_id, shard"""

SHARDED_VECTOR_EXTREMES_SQL = _POINTS_SQL + """
SELECT vec_id,
       min(CASE WHEN shard = 0 AND NOT isnan(value) THEN value END) AS s0_smallest,
       max(CASE WHEN shard = 0 AND NOT isnan(value) THEN value END) AS s0_biggest,
       min(CASE WHEN shard = 1 AND NOT isnan(value) THEN value END) AS s1_smallest,
       max(CASE WHEN shard = 1 AND NOT isnan(value) THEN value END) AS s1_biggest,
       min(CASE WHEN NOT isnan(value) THEN value END) AS smallest,
       max(CASE WHEN NOT isnan(value) THEN value END) AS biggest
FROM sharded GROUP BY vec_id"""

WHOLE_VECTOR_EXTREMES_SQL = _POINTS_SQL + """
SELECT vec_id, count(*)::BIGINT AS n, min(CASE WHEN NOT isnan(value) THEN value END) AS smallest,
       max(CASE WHEN NOT isnan(value) THEN value END) AS biggest
FROM pts GROUP BY vec_id"""

RANGE_EXTREMES_SQL = _POINTS_SQL + """
SELECT vec_id, min(CASE WHEN NOT isnan(value) THEN value END) AS smallest,
       max(CASE WHEN NOT isnan(value) THEN value END) AS biggest
FROM pts WHERE idx >= 0 AND idx < 5000 GROUP BY vec_id"""

VECTOR_POINTS_TO_ARRAYS_SQL = _POINTS_SQL + """
SELECT vec_id, list(value ORDER BY idx) AS "values" FROM pts GROUP BY vec_id"""

VECTOR_LENGTH_HISTOGRAM_SQL = DECODED_SQL + """
SELECT channel, items, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE len(list_filter(v, lambda x: x IS NULL)) > 0)::BIGINT AS with_bad_items
FROM ext WHERE body IS NOT NULL GROUP BY channel, items"""
