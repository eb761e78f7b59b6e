"""Follow requests and their replies live, and end every request as answered or timed out.

Requests and replies are one stream of events in the order of their times. A batch ends the
requests that a reply answers, and those whose time is up by the newest event seen. It stores
the outcomes together with the events that matter later: the requests still waiting, and those
events that share the newest time, because others of the same time may follow in the next batch.
So requests that have ended leave nothing behind, and a restart goes on from the last stored batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import materialize
from tessera.sources.batches import latest_committed_batch, read_batch, read_committed, write_batch_once

IDS = ["correlation_id", "reply_to"]

EVENTS = "correlation_id string, reply_to string, ts timestamp, is_reply boolean"

#: An event without an outcome is carried into the next batch.
LEDGER = EVENTS + ", outcome string, ended_at timestamp"

OUTCOME_COLUMNS = [*IDS, "ts AS sent_at", "outcome", "ended_at"]


def request_events(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Requests and replies as one table or stream of events."""
    rows = lambda table, is_reply: table.select(*IDS, "ts", F.lit(is_reply).alias("is_reply"))
    return rows(requests, False).unionByName(rows(replies, True))


def settle(events: DataFrame, timeout_seconds: int, now: int | None = None) -> DataFrame:
    """Every request with its outcome so far (null: still waiting) and the time it ended.

    A request that was repeated with the same ids and time is one request. The earliest reply with
    its ids answers it, if sent within the timeout. ``now`` is a row with the newest time seen;
    without it the events are complete, and unanswered requests have timed out.
    """
    calls = events.where("NOT is_reply").select(*IDS, "ts").distinct()
    replies = events.where("is_reply").select(*IDS, F.col("ts").alias("replied_at"))
    limit = F.col("ts") + F.make_dt_interval(secs=F.lit(timeout_seconds))
    in_time = F.min(F.when((F.col("replied_at") >= F.col("ts")) & (F.col("replied_at") <= limit), F.col("replied_at")))
    first = calls.join(replies, IDS, "left").groupBy(*IDS, "ts").agg(in_time.alias("replied_at"))
    over = F.lit(True) if now is None else F.unix_micros(limit) < now
    outcome = F.when(F.col("replied_at").isNotNull(), "answered").when(over, "timed_out")
    return first.select(*IDS, "ts", outcome.alias("outcome"),
                        F.when(outcome.isNotNull(), F.coalesce("replied_at", limit)).alias("ended_at"))


def start_request_outcomes(events: DataFrame, out_dir: str, checkpoint: str, timeout_seconds: int = 25,
                           trigger: dict | None = None) -> StreamingQuery:
    """End each request of an event stream (see ``request_events``) that arrives in order of ``ts``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = latest_committed_batch(spark, out_dir)
        if last is not None and last >= batch_id:
            return
        if last is not None:
            batch = batch.unionByName(waiting_events(spark, out_dir, last))
        batch = materialize(batch)
        now = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        if now is None:
            return
        is_newest = F.unix_micros("ts") == now
        settled = settle(batch.where(F.col("is_reply") | ~is_newest), timeout_seconds, now)
        ledger = settled.withColumn("is_reply", F.lit(False)).unionByName(batch.where(is_newest), allowMissingColumns=True)
        write_batch_once(ledger, out_dir, batch_id)

    return (events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def waiting_events(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """The events that a batch left for later: waiting requests, and all events of the newest time."""
    return read_batch(spark, out_dir, batch_id, LEDGER).where("outcome IS NULL").drop("outcome", "ended_at")


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """correlation_id, reply_to, sent_at, outcome and ended_at of every request that has ended."""
    return read_committed(spark, out_dir, LEDGER).where("outcome IS NOT NULL").selectExpr(*OUTCOME_COLUMNS)


def end_of_stream(spark: SparkSession, out_dir: str, timeout_seconds: int = 25) -> DataFrame:
    """The outcomes of the requests still waiting, if no more events follow."""
    last = latest_committed_batch(spark, out_dir)
    rest = spark.createDataFrame([], EVENTS) if last is None else waiting_events(spark, out_dir, last)
    return settle(rest, timeout_seconds).selectExpr(*OUTCOME_COLUMNS)
