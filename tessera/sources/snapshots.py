"""Snapshot reports written after every micro-batch, and reading the latest complete one.

Layout under a report folder (see ``tessera.sources.batches`` for the write-once folders)::

    counts/   the full word-count table after each batch
    metrics/  one row per batch: started_at, reported_at, interval and the word metrics

The metrics row is written after the counts are committed, so a snapshot is complete
exactly when its metrics row is committed; readers take the highest such batch and never
see a half-written table. A batch replayed after a failure finds its metrics committed and
is skipped, or reuses its already committed counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.words import metrics_from_counts
from tessera.sources.batches import (attempt_rows, is_committed, latest_committed_batch, read_batch,
                                     run_through, write_batch_once)

COUNTS_SCHEMA = "word string, count long"
METRICS_SCHEMA = ("total long, starts_s long, starts_p long, starts_r long, "
                  "len_6 long, len_8 long, len_11 long")
REPORT_SCHEMA = "started_at timestamp, reported_at timestamp, " + METRICS_SCHEMA + ", interval string"

# How a report labels the monitored interval, day first: 09/01/27 15:49:21.
LABEL_FORMAT = "dd/MM/yy HH:mm:ss"


def interval_label(start, end):
    """'<start> - <end>' in the report's label format."""
    return F.concat_ws(" - ", F.date_format(start, LABEL_FORMAT), F.date_format(end, LABEL_FORMAT))


def snapshot_writer(report_dir: str, started_at: dt.datetime):
    """A ``foreachBatch`` function writing the counts, then the metrics row, of each batch.

    Empty batches write no report.
    """
    counts_dir, metrics_dir = f"{report_dir}/counts", f"{report_dir}/metrics"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, metrics_dir, batch_id):
            run_through(batch)
            return
        attempt = write_batch_once(batch.select("word", "count"), counts_dir, batch_id)
        # One small job: the metrics of the stored counts (every count is at least 1, so a
        # zero total means an empty batch, which gets no report).
        counts = attempt_rows(spark, counts_dir, batch_id, attempt, COUNTS_SCHEMA)
        values = metrics_from_counts(counts).first().asDict()
        if values["total"] == 0:
            return
        row = spark.createDataFrame([values], METRICS_SCHEMA).select(
            F.lit(started_at).cast("timestamp").alias("started_at"),
            F.current_timestamp().alias("reported_at"), "*")
        row = row.withColumn("interval", interval_label(F.col("started_at"), F.col("reported_at")))
        write_batch_once(row.coalesce(1), metrics_dir, batch_id)
    return write


def latest_complete_batch(spark: SparkSession, report_dir: str) -> int | None:
    """The highest batch id whose metrics row is committed, or None."""
    return latest_committed_batch(spark, f"{report_dir}/metrics")


def read_snapshot(spark: SparkSession, report_dir: str) -> DataFrame:
    """word, count of the latest complete snapshot (empty when none is complete)."""
    batch_id = latest_complete_batch(spark, report_dir)
    if batch_id is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return read_batch(spark, f"{report_dir}/counts", batch_id, COUNTS_SCHEMA)


def read_report_metrics(spark: SparkSession, report_dir: str) -> DataFrame:
    """The metrics row of the latest complete snapshot."""
    batch_id = latest_complete_batch(spark, report_dir)
    if batch_id is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return read_batch(spark, f"{report_dir}/metrics", batch_id, REPORT_SCHEMA)
