"""Streaming word reports: cumulative word counts and word metrics over a record stream.

The record stream has the Kafka record shape (see ``tessera.sources.records``); replayed
records are dropped by their name, so the counts are exact however often the source
repeats a record. Counts are kept in the state store (complete mode), checkpointed, and
published as snapshots after each batch (see ``tessera.sources.snapshots``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import words as W
from tessera.session import materialize
from tessera.sources.batches import Replacement, read_committed, write_batch_once
from tessera.sources.records import as_keyed_records, rejected_records, valid_texts
from tessera.sources.snapshots import snapshot_writer

AVAILABLE_NOW = {"availableNow": True}


def record_lines(records: DataFrame) -> DataFrame:
    """Distinct, decodable records as text (topic, partition, offset, text); works on streams."""
    return valid_texts(records)


def start_record_quarantine(records: DataFrame, quarantine_dir: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Append every distinct record that cannot become lines (null or not UTF-8) to a
    quarantine table, with its reason; the file sink's commit log keeps it exactly-once."""
    return (rejected_records(records).writeStream.format("parquet").outputMode("append")
            .option("path", quarantine_dir).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def stream_word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """word, count: cumulative counts of every word (use complete or update mode)."""
    return W.word_counts(W.words(texts, text_col))


def stream_word_metrics(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One cumulative row of the seven word metrics (a global aggregate of one state row)."""
    return W.word_metrics(W.words(texts, text_col))


def start_word_count_report(records: DataFrame, report_dir: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Count words of a record stream and publish a snapshot after every non-empty batch."""
    counts = stream_word_counts(record_lines(records))
    return start_counts_report(counts, report_dir, checkpoint, trigger)


def start_counts_report(counts: DataFrame, report_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Publish a running (word, count) aggregate as snapshots."""
    started_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return (counts.writeStream.outputMode("complete")
            .foreachBatch(snapshot_writer(report_dir, started_at))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def metrics_writer(report_dir: str, started_at: dt.datetime):
    """A ``foreachBatch`` function appending one labelled metrics row per non-empty batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        row = batch.select(F.lit(started_at).cast("timestamp").alias("started_at"),
                           F.current_timestamp().alias("reported_at"), *W.METRIC_COLUMNS)
        write_batch_once(row.coalesce(1), report_dir, batch_id)
    return write


def start_word_metrics_report(records: DataFrame, report_dir: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keep the cumulative word metrics and write a labelled row after every batch."""
    started_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    metrics = stream_word_metrics(record_lines(records))
    return (metrics.writeStream.outputMode("complete")
            .foreachBatch(metrics_writer(report_dir, started_at))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def changes_writer(changes_dir: str):
    """A ``foreachBatch`` function storing only the words whose count changed in a batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.select("word", "count"), changes_dir, batch_id)
    return write


def start_word_count_changes(records: DataFrame, changes_dir: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Update-mode word counts: each batch stores only the words it changed.

    For vocabularies too large to rewrite after every batch; the current counts are the
    newest change of each word (see ``read_latest_counts``).
    """
    counts = stream_word_counts(record_lines(records))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(changes_writer(changes_dir))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def read_latest_counts(spark, changes_dir: str) -> DataFrame:
    """word, count: the newest stored change of every word."""
    changes = read_committed(spark, changes_dir, "word string, count long")
    return changes.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def start_word_count_publishing(records: DataFrame, log_dir: str, checkpoint: str, target_topic: str = "word-counts",
                                topics: tuple[str, ...] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish each word's running count as a keyed record whenever a batch changes it.

    Only records of ``topics`` are read (default: all). The key is the word and the value its
    count, both as text. The records are stored in ``log_dir``;
    ``tessera.sources.kafka.publish_word_counts`` sends the same rows to a Kafka broker.
    """
    if topics is not None:
        records = records.where(F.col("topic").isin(*topics))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(as_keyed_records(batch, target_topic), log_dir, batch_id)

    return (stream_word_counts(record_lines(records)).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def read_newest_records(spark, log_dir: str) -> DataFrame:
    """topic, key, value: the newest published record of every key."""
    published = read_committed(spark, log_dir, "topic string, key binary, value binary")
    return published.groupBy("topic", "key").agg(F.max_by("value", "batch_id").alias("value"))


def start_current_word_report(records: DataFrame, report_dir: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keep one report of all word counts, replaced after every batch that has words."""
    replace = Replacement(report_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = materialize(batch.select("word", "count"))
        if not counts.isEmpty():
            replace(counts, batch_id)

    return (stream_word_counts(record_lines(records)).writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())
