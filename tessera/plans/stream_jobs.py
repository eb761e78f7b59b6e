"""Streaming jobs: each reads a table folder as a stream of files and runs to completion.

Every job checkpoints into a fresh folder under the session's checkpoint root (or the
folders given), runs with an available-now trigger, and returns its published result as a
batch DataFrame. ``max_files_per_trigger`` bounds how many landed files one micro-batch
takes, to keep batches (and their state updates) a steady size. Jobs marked "restarts"
stop after consuming everything and start again from their checkpoint before reading
back, which must neither lose nor repeat anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tessera.operators import words as W
from tessera.session import work_dir
from tessera.sources.batches import latest_committed_batch, read_batch, read_committed
from tessera.sources.console import keep_preview
from tessera.sources.message_log import MESSAGE_SCHEMA, append_messages, read_messages
from tessera.sources.records import RECORD_SCHEMA
from tessera.sources.snapshots import read_report_metrics, read_snapshot
from tessera.sources.tables import read_table, stream_table
from tessera.streaming import delivery as D
from tessera.streaming import word_report as WR
from tessera.streaming.extremes import start_stream_extremes

VECTOR_MESSAGE_SCHEMA = StructType([
    StructField("msg_id", LongType()), StructField("ts", TimestampType()),
    StructField("channel", StringType()), StructField("body", StringType())])


def _records(spark, data_dir, max_files=None):
    return stream_table(spark, data_dir, "line_records", RECORD_SCHEMA, max_files)


def _broker(spark, data_dir, max_files=None):
    return stream_table(spark, data_dir, "broker_messages", MESSAGE_SCHEMA, max_files)


def _folders(spark, name, report_dir, checkpoint):
    base = work_dir(spark, name)
    return report_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"


def finish(query) -> None:
    """Wait until a query has consumed all its input; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- text

def stream_word_count_report(spark: SparkSession, data_dir: str, report_dir: str | None = None,
                             checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Cumulative word counts of the record stream, read from the latest complete snapshot.

    Records that cannot become lines go to a quarantine table ``<report>-quarantine``,
    kept by a second stream over the same records.
    """
    report, cp = _folders(spark, "word-report", report_dir, checkpoint)
    finish(WR.start_record_quarantine(_records(spark, data_dir, max_files_per_trigger),
                                       f"{report}-quarantine", f"{cp}-quarantine"))
    finish(WR.start_word_count_report(_records(spark, data_dir, max_files_per_trigger), report, cp))
    return read_snapshot(spark, report)


def word_report_snapshot_read(spark: SparkSession, data_dir: str, report_dir: str | None = None,
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The word-count report after a stop and a restart of its writer (restarts)."""
    report, cp = _folders(spark, "word-report", report_dir, checkpoint)
    for _ in range(2):
        finish(WR.start_word_count_report(_records(spark, data_dir, max_files_per_trigger), report, cp))
    return read_snapshot(spark, report)


def stream_word_metrics_report(spark: SparkSession, data_dir: str, report_dir: str | None = None,
                               checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The cumulative word metrics, from the labelled row of the last batch (restarts)."""
    report, cp = _folders(spark, "word-metrics", report_dir, checkpoint)
    for _ in range(2):
        finish(WR.start_word_metrics_report(_records(spark, data_dir, max_files_per_trigger), report, cp))
    schema = ", ".join(f"{c} long" for c in W.METRIC_COLUMNS)
    last = latest_committed_batch(spark, report)
    if last is None:
        return spark.createDataFrame([(0,) * 7], schema)
    return read_batch(spark, report, last, "started_at timestamp, reported_at timestamp, " + schema) \
        .select(*W.METRIC_COLUMNS)


def socket_word_count_report(spark: SparkSession, data_dir: str, report_dir: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Word counts and total of a plain line stream (the decoded values only)."""
    report, cp = _folders(spark, "line-report", report_dir, checkpoint)
    lines = WR.record_lines(_records(spark, data_dir)).select(F.col("text").alias("line"))
    finish(WR.start_counts_report(WR.stream_word_counts(lines, "line"), report, cp))
    metrics = read_report_metrics(spark, report).select("total")
    return _with_total(read_snapshot(spark, report), metrics)


def _with_total(counts: DataFrame, metrics: DataFrame) -> DataFrame:
    row = metrics.first()
    total = 0 if row is None else row["total"]
    return counts.select("word", "count", F.lit(total).cast("bigint").alias("total"))


def console_preview(spark: SparkSession, data_dir: str, rows: int = 20, out_dir: str | None = None,
                    checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Print the most frequent words so far after each batch; return what was printed last."""
    out, cp = _folders(spark, "console", out_dir, checkpoint)
    counts = WR.stream_word_counts(WR.record_lines(_records(spark, data_dir, max_files_per_trigger)))
    finish(keep_preview(counts, lambda batch: W.top_words(batch, rows), out, cp))
    schema = "rank int, word string, count long"
    last = latest_committed_batch(spark, out)
    return spark.createDataFrame([], schema) if last is None else read_batch(spark, out, last, schema).orderBy("rank")


# ---------------------------------------------------------------- vectors

def streaming_vector_extremes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Smallest and biggest number of all vector messages, kept as streaming state (restarts)."""
    out, cp = _folders(spark, "vector-extremes", out_dir, checkpoint)
    for _ in range(2):
        messages = stream_table(spark, data_dir, "vector_messages", VECTOR_MESSAGE_SCHEMA)
        finish(start_stream_extremes(messages, out, cp))
    schema = "smallest double, biggest double, messages long"
    last = latest_committed_batch(spark, out)
    if last is None:
        return spark.createDataFrame([(None, None, 0)], schema)
    return read_batch(spark, out, last, schema)


# ---------------------------------------------------------------- messages

DELIVERY_SCHEMA = "msg_id bigint, subscriber string, ts timestamp, routing_key string, body string"


def _delivery_job(spark, data_dir, mode, channel, out_dir, checkpoint, max_files=None) -> DataFrame:
    out, cp = _folders(spark, f"{mode}-deliveries", out_dir, checkpoint)
    bindings = read_table(spark, data_dir, "bindings")
    spans = read_table(spark, data_dir, "subscriptions")
    for _ in range(2):
        finish(D.start_deliveries(_broker(spark, data_dir, max_files), bindings, spans, mode, channel, out, cp))
    return read_committed(spark, out, DELIVERY_SCHEMA).select(*D.DELIVERY_COLUMNS)


def fanout_log_delivery(spark: SparkSession, data_dir: str, channel: str = "logs",
                        out_dir: str | None = None, checkpoint: str | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log's fanout channel to every bound subscriber (restarts)."""
    return _delivery_job(spark, data_dir, "fanout", channel, out_dir, checkpoint, max_files_per_trigger)


def direct_log_delivery(spark: SparkSession, data_dir: str, channel: str = "direct_logs",
                        out_dir: str | None = None, checkpoint: str | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log's direct channel to subscribers bound with the message's key (restarts)."""
    return _delivery_job(spark, data_dir, "direct", channel, out_dir, checkpoint, max_files_per_trigger)


def topic_log_delivery(spark: SparkSession, data_dir: str, channel: str = "topic_logs",
                       out_dir: str | None = None, checkpoint: str | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log's topic channel to subscribers whose patterns match (restarts)."""
    return _delivery_job(spark, data_dir, "topic", channel, out_dir, checkpoint, max_files_per_trigger)


def message_log_append(spark: SparkSession, data_dir: str, log_dir: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Append every logged message to a channel-partitioned log and read it back (restarts)."""
    log, cp = _folders(spark, "message-log", log_dir, checkpoint)
    for _ in range(2):
        finish(append_messages(_broker(spark, data_dir), log, cp))
    return read_messages(spark, log)


def queue_consume(spark: SparkSession, data_dir: str, channel: str = "task_queue",
                  out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Consume one queue of the log, each message once, across a restart."""
    out, cp = _folders(spark, f"queue-{channel}", out_dir, checkpoint)
    for _ in range(2):
        finish(D.append_stream(D.consume_queue(_broker(spark, data_dir), channel), out, cp))
    return spark.read.schema("msg_id bigint, ts timestamp, routing_key string, body string").parquet(out)
