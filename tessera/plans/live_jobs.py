"""Streaming jobs whose input must arrive in order of time, or in several batches.

Stored tables are replayed in waves (see ``tessera.sources.replay``). After each wave the stream
runs until it has consumed everything and stops, and it starts again from its checkpoint for the
next one, so every job also shows that a restart loses and repeats nothing. On live sources, start
the streams of ``tessera.streaming`` directly. Results are returned as batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tessera.plans.stream_jobs import VECTOR_MESSAGE_SCHEMA, finish
from tessera.plans.text_jobs import WORDS_SQL
from tessera.plans.vector_jobs import DECODED_SQL
from tessera.session import work_dir
from tessera.sources.batches import stored_batches
from tessera.sources.records import RECORD_SCHEMA
from tessera.sources.replay import landed_waves
from tessera.sources.tables import read_table, stream_table
from tessera.streaming import hourly_words, request_outcomes, vector_replies, word_report

CALL_SCHEMA = StructType([StructField("correlation_id", StringType()), StructField("reply_to", StringType()),
                          StructField("ts", TimestampType()), StructField("body", StringType())])


def windowed_word_counts(spark: SparkSession, data_dir: str, lateness_seconds: int = 7200, waves: int = 3) -> DataFrame:
    """Occurrences of each word per UTC hour of writing, without records that came too late.

    Late records are set aside in a table beside the counts.
    """
    base = work_dir(spark, "hourly-words")
    records = {"timed_records": read_table(spark, data_dir, "timed_records")}
    for _ in landed_waves(records, "arrived_at", f"{base}/landed", waves):
        stream = stream_table(spark, f"{base}/landed", "timed_records", hourly_words.TIMED_RECORD_SCHEMA)
        finish(hourly_words.start_hourly_word_counts(stream, f"{base}/counts", f"{base}/late", f"{base}/checkpoint",
                                                     lateness_seconds))
    return hourly_words.read_hourly_counts(spark, f"{base}/counts")


def vector_extremes_replies(spark: SparkSession, data_dir: str, waves: int = 3) -> DataFrame:
    """A reply to each vector message: the biggest and smallest number of its channel so far."""
    base = work_dir(spark, "vector-replies")
    messages = {"vector_messages": read_table(spark, data_dir, "vector_messages")}
    for _ in landed_waves(messages, "ts", f"{base}/landed", waves):
        stream = stream_table(spark, f"{base}/landed", "vector_messages", VECTOR_MESSAGE_SCHEMA)
        finish(vector_replies.start_extremes_replies(stream, f"{base}/log", f"{base}/checkpoint"))
    return vector_replies.read_replies(spark, f"{base}/log")


def rpc_request_timeouts(spark: SparkSession, data_dir: str, timeout_seconds: int = 25, waves: int = 3) -> DataFrame:
    """Each request's outcome: answered by its first reply in time, or timed out."""
    base = work_dir(spark, "request-outcomes")
    tables = {name: read_table(spark, data_dir, name) for name in ("rpc_requests", "rpc_replies")}
    for _ in landed_waves(tables, "ts", f"{base}/landed", waves):
        events = request_outcomes.request_events(*(stream_table(spark, f"{base}/landed", name, CALL_SCHEMA) for name in tables))
        finish(request_outcomes.start_request_outcomes(events, f"{base}/outcomes", f"{base}/checkpoint", timeout_seconds))
    ended = request_outcomes.read_outcomes(spark, f"{base}/outcomes")
    return ended.unionByName(request_outcomes.end_of_stream(spark, f"{base}/outcomes", timeout_seconds))


def word_count_publish(spark: SparkSession, data_dir: str, topics: tuple[str, ...] | None = None,
                       target_topic: str = "word-counts", waves: int = 3) -> DataFrame:
    """The newest count published for each word, as keyed records of ``target_topic``."""
    base = work_dir(spark, "word-count-log")
    for stream in _record_waves(spark, data_dir, base, waves):
        finish(word_report.start_word_count_publishing(stream, f"{base}/log", f"{base}/checkpoint", target_topic, topics))
    return word_report.read_newest_records(spark, f"{base}/log")


def word_report_replacement(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Totals of every word report still stored after several batches: only the newest one."""
    base = work_dir(spark, "current-report")
    list(landed_waves({"line_records": read_table(spark, data_dir, "line_records")}, "timestamp", f"{base}/landed", batches))
    files = len(spark.read.parquet(f"{base}/landed/line_records.parquet").inputFiles())
    stream = stream_table(spark, f"{base}/landed", "line_records", RECORD_SCHEMA, -(-files // batches))
    finish(word_report.start_current_word_report(stream, f"{base}/report", f"{base}/checkpoint"))
    stored = stored_batches(spark, f"{base}/report", "word string, count long")
    return stored.groupBy("batch_id", "attempt").agg(
        F.sum("count").alias("total"), F.count("word").alias("distinct_words")).drop("batch_id", "attempt")


def _record_waves(spark: SparkSession, data_dir: str, base: str, waves: int):
    records = {"line_records": read_table(spark, data_dir, "line_records")}
    for _ in landed_waves(records, "timestamp", f"{base}/landed", waves):
        yield stream_table(spark, f"{base}/landed", "line_records", RECORD_SCHEMA)


# Reference SQL (DuckDB) for these jobs, used by the tests to check them.
WINDOWED_WORD_COUNTS_SQL = r"""
WITH rec AS (SELECT DISTINCT record_id, written_at, arrived_at, value FROM timed_records),
txt AS (SELECT date_trunc('hour', written_at) AS window_start, try(decode(value)) AS text FROM rec
        WHERE value IS NOT NULL AND arrived_at < date_trunc('hour', written_at) + INTERVAL 3 HOURS),
tok AS (SELECT window_start, unnest(string_split(replace(text, chr(10), ' '), ' ')) AS token FROM txt WHERE text IS NOT NULL)
SELECT window_start, lower(regexp_replace(replace(translate(token, '.,:"''();', ''), 'İ', 'i' || chr(775)),
                                          '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS word, count(*)::BIGINT AS "count"
FROM tok GROUP BY ALL"""

# The text of a reply is left out: its digits may differ, but each item reads back as its number.
VECTOR_EXTREMES_REPLIES_SQL = DECODED_SQL + """,
running AS (SELECT msg_id, channel, body, max(biggest) OVER w AS biggest, min(smallest) OVER w AS smallest
            FROM ext WINDOW w AS (PARTITION BY channel ORDER BY ts, msg_id))
SELECT msg_id, channel, biggest, smallest FROM running WHERE body IS NOT NULL"""

RPC_REQUEST_TIMEOUTS_SQL = """
WITH calls AS (SELECT DISTINCT correlation_id, reply_to, ts FROM rpc_requests),
ended AS (SELECT c.correlation_id, c.reply_to, c.ts AS sent_at, min(r.ts) AS replied_at
          FROM calls c LEFT JOIN rpc_replies r ON r.correlation_id = c.correlation_id AND r.reply_to = c.reply_to
           AND r.ts BETWEEN c.ts AND c.ts + INTERVAL 25 SECONDS GROUP BY ALL)
SELECT correlation_id, reply_to, sent_at, CASE WHEN replied_at IS NULL THEN 'timed_out' ELSE 'answered' END AS outcome,
       coalesce(replied_at, sent_at + INTERVAL 25 SECONDS) AS ended_at FROM ended"""

WORD_COUNT_PUBLISH_SQL = WORDS_SQL + """
SELECT 'word-counts' AS topic, encode(word) AS key, encode(count(*)::VARCHAR) AS value FROM words GROUP BY word"""

WORD_REPORT_REPLACEMENT_SQL = WORDS_SQL + """
SELECT count(*)::BIGINT AS total, count(DISTINCT word)::BIGINT AS distinct_words FROM words"""
