"""Batch request/reply jobs over ``rpc_requests`` and ``rpc_replies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import rpc as P
from tessera.session import work_dir
from tessera.sources.tables import read_table


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "rpc_requests")


def _replies(spark, data_dir):
    return read_table(spark, data_dir, "rpc_replies")


def rpc_fibonacci_answers(spark: SparkSession, data_dir: str, reply_log: str | None = None) -> DataFrame:
    """Answer every request with fib(n) and emit the answers to the requesters' reply queues.

    The answers are stored once; the reply messages (reply queue as channel, correlation
    id, the result as text) are appended from them to a reply log, range-partitioned by
    queue so a requester's reader skips other queues' files. Reply queues grow with the
    number of requesters, so they are not folder partitions. Returns the stored answers.
    """
    target = reply_log or work_dir(spark, "rpc-answers")
    P.answer_requests(_requests(spark, data_dir)).write.mode("errorifexists").parquet(f"{target}/answers")
    answers = spark.read.parquet(f"{target}/answers")
    replies = reply_messages(answers)
    (replies.repartitionByRange("channel").sortWithinPartitions("channel", "correlation_id")
     .write.mode("append").parquet(f"{target}/replies"))
    return answers.select("correlation_id", "reply_to", "body", "n", "result")


def reply_messages(answers: DataFrame) -> DataFrame:
    """The answers as reply messages: channel (the reply queue), correlation_id, body."""
    return answers.select(F.col("reply_to").alias("channel"), "correlation_id",
                          F.col("result").cast("string").alias("body"))


def rpc_reply_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests paired with every reply on their own queue carrying their id."""
    return P.correlate(_requests(spark, data_dir), _replies(spark, data_dir))


def rpc_pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests still waiting for a reply."""
    return P.pending(_requests(spark, data_dir), _replies(spark, data_dir))


def rpc_round_trip_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from each answered request to its first reply."""
    return P.round_trip_latency(_requests(spark, data_dir), _replies(spark, data_dir))


def rpc_daily_service_report(spark: SparkSession, data_dir: str, timeout_seconds: int = 25) -> DataFrame:
    """How well requests were answered each day: in time, late or never, and how fast."""
    return P.daily_service(_requests(spark, data_dir), _replies(spark, data_dir), timeout_seconds * 1_000_000)


def rpc_peak_load(spark: SparkSession, data_dir: str, timeout_seconds: int = 25) -> DataFrame:
    """The most requests that waited for an answer at the same time each day, and when."""
    return P.peak_load(_requests(spark, data_dir), _replies(spark, data_dir), timeout_seconds * 1_000_000)


def rpc_orphan_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies that match no request, with the reason."""
    return P.orphan_replies(_requests(spark, data_dir), _replies(spark, data_dir))


def rpc_duplicate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests answered more than once."""
    return P.duplicate_replies(_requests(spark, data_dir), _replies(spark, data_dir))


def rpc_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests sent more than once: attempts, first and last send time, and whether any
    reply on their own queue arrived (retries of answered requests waste work)."""
    requests = _requests(spark, data_dir)
    retried = (requests.groupBy(*P.NAME)
               .agg(F.count(F.lit(1)).alias("attempts"), F.min("ts").alias("first_ts"),
                    F.max("ts").alias("last_ts"))
               .where(F.col("attempts") > 1))
    answered = _replies(spark, data_dir).select(*P.NAME).distinct().withColumn("answered", F.lit(True))
    return (retried.join(answered, P.NAME, "left")
            .select(*P.NAME, "attempts", "first_ts", "last_ts",
                    F.coalesce("answered", F.lit(False)).alias("answered")))


# Reference SQL (DuckDB) for the request/reply jobs, used by the tests.
_REQ_SQL = """
WITH req AS (SELECT correlation_id, reply_to, min(ts) AS first_ts, count(*)::BIGINT AS attempts
             FROM rpc_requests GROUP BY correlation_id, reply_to)
"""

RPC_FIBONACCI_ANSWERS_SQL = r"""
WITH RECURSIVE fib(n, a, b) AS (
  SELECT 0, 0::HUGEINT, 1::HUGEINT
  UNION ALL SELECT n + 1, b, a + b FROM fib WHERE n < 92),
req AS (SELECT DISTINCT correlation_id, reply_to, body FROM rpc_requests),
parsed AS (SELECT *, TRY_CAST(regexp_extract(body, '^[ \t\n\r\x0B\f]*([+-]?[0-9]+)', 1) AS BIGINT) AS n FROM req)
SELECT p.correlation_id, p.reply_to, p.body, p.n, f.a::BIGINT AS result
FROM parsed p LEFT JOIN fib f ON f.n = p.n"""

RPC_REPLY_CORRELATION_SQL = _REQ_SQL + """
SELECT q.correlation_id, q.reply_to, q.first_ts AS request_ts, r.ts AS reply_ts, r.body AS reply_body
FROM req q JOIN rpc_replies r USING (correlation_id, reply_to)"""

RPC_PENDING_REQUESTS_SQL = _REQ_SQL + """
SELECT q.correlation_id, q.reply_to, q.first_ts, q.attempts FROM req q
WHERE NOT EXISTS (SELECT 1 FROM rpc_replies r WHERE r.correlation_id = q.correlation_id AND r.reply_to = q.reply_to)"""

RPC_ROUND_TRIP_LATENCY_SQL = _REQ_SQL + """
SELECT q.correlation_id, q.reply_to, (epoch_us(min(r.ts)) - epoch_us(q.first_ts))::BIGINT AS latency_us,
       count(*)::BIGINT AS replies
FROM req q JOIN rpc_replies r USING (correlation_id, reply_to) GROUP BY q.correlation_id, q.reply_to, q.first_ts"""

RPC_DAILY_SERVICE_REPORT_SQL = _REQ_SQL + """,
timed AS (SELECT q.first_ts::DATE AS day, epoch_us(min(r.ts)) - epoch_us(q.first_ts) AS us
          FROM req q LEFT JOIN rpc_replies r USING (correlation_id, reply_to)
          GROUP BY q.correlation_id, q.reply_to, q.first_ts),
days AS (SELECT day, count(*) AS requests, count(*) FILTER (us <= 25000000) AS in_time,
                count(*) FILTER (us > 25000000) AS late, count(*) FILTER (us IS NULL) AS unanswered,
                list_sort(list(us) FILTER (us IS NOT NULL)) AS sorted FROM timed GROUP BY day)
SELECT day, requests, in_time, late, unanswered, sorted[(len(sorted) + 1) // 2] AS median_us,
       sorted[(len(sorted) * 95 + 99) // 100] AS p95_us FROM days"""

RPC_PEAK_LOAD_SQL = """
WITH call AS (SELECT DISTINCT correlation_id, reply_to, ts FROM rpc_requests),
wait AS (SELECT c.ts AS a, least(c.ts + INTERVAL 25 SECOND, min(r.ts)) AS b
         FROM call c LEFT JOIN rpc_replies r
           ON r.correlation_id = c.correlation_id AND r.reply_to = c.reply_to AND r.ts >= c.ts
         GROUP BY c.correlation_id, c.reply_to, c.ts),
moment AS (SELECT a AS m FROM wait UNION SELECT date_trunc('day', b) FROM wait WHERE date_trunc('day', b) > a),
load AS (SELECT m, count(*) AS n FROM moment JOIN wait ON a <= m AND m < b GROUP BY m)
SELECT m::DATE AS day, max(n)::BIGINT AS peak, arg_min(m, (-n, m)) AS peak_at FROM load GROUP BY 1"""

RPC_ORPHAN_REPLIES_SQL = _REQ_SQL + """
SELECT r.correlation_id, r.reply_to, r.ts, r.body,
       CASE WHEN EXISTS (SELECT 1 FROM req q WHERE q.correlation_id = r.correlation_id)
            THEN 'wrong_queue' ELSE 'unknown_id' END AS reason
FROM rpc_replies r
WHERE NOT EXISTS (SELECT 1 FROM req q WHERE q.correlation_id = r.correlation_id AND q.reply_to = r.reply_to)"""

RPC_DUPLICATE_REPLIES_SQL = _REQ_SQL + """
SELECT q.correlation_id, q.reply_to, count(*)::BIGINT AS replies, min(r.ts) AS first_reply_ts,
       max(r.ts) AS last_reply_ts
FROM req q JOIN rpc_replies r USING (correlation_id, reply_to)
GROUP BY q.correlation_id, q.reply_to HAVING count(*) >= 2"""

RPC_RETRY_REPORT_SQL = """
SELECT q.correlation_id, q.reply_to, count(*)::BIGINT AS attempts, min(q.ts) AS first_ts, max(q.ts) AS last_ts,
       EXISTS (SELECT 1 FROM rpc_replies r WHERE r.correlation_id = q.correlation_id AND r.reply_to = q.reply_to)
         AS answered
FROM rpc_requests q GROUP BY q.correlation_id, q.reply_to HAVING count(*) > 1"""
