"""Word counts for each hour of writing, over a stream of records that may come late.

Every record names the hour it was written in. A record that arrives later than the allowed
lateness after the end of its hour is set aside, so an hour's counts are final from then on. The
rule looks only at the record's own two times, so batch sizes and the order within a batch
change nothing. Each batch stores what it adds to the counts; the stream itself remembers no
counts, only the names of the records that arrived last, to drop replayed ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StructField, StructType, TimestampType

from tessera.operators.words import word_counts, words
from tessera.session import materialize
from tessera.sources.batches import read_committed, write_batch_once
from tessera.sources.records import utf8_text

TIMED_RECORD_SCHEMA = StructType([
    StructField("record_id", LongType()), StructField("written_at", TimestampType()),
    StructField("arrived_at", TimestampType()), StructField("value", BinaryType())])

HOUR = 3_600_000_000


def utc_hour(ts: Column) -> Column:
    """The start of a timestamp's hour, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR)))


def is_late(lateness_seconds: int) -> Column:
    """Whether a record arrived ``lateness_seconds`` or longer after the end of its hour."""
    closed = F.unix_micros(utc_hour(F.col("written_at"))) + F.lit(HOUR + lateness_seconds * 1_000_000)
    return F.unix_micros("arrived_at") >= closed


def start_hourly_word_counts(records: DataFrame, counts_dir: str, late_dir: str, checkpoint: str,
                             lateness_seconds: int = 7200, disorder: str = "1 second",
                             trigger: dict | None = None) -> StreamingQuery:
    """Count the words of timed records by hour, and set late records aside in ``late_dir``.

    ``records`` arrive in order of ``arrived_at``; one that comes after a record of an earlier
    batch that arrived more than ``disorder`` later is lost, so allow for what the source does.
    """
    distinct = records.withWatermark("arrived_at", disorder).dropDuplicates(["record_id", "arrived_at"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.withColumn("late", is_late(lateness_seconds)))
        write_batch_once(batch.where("late").drop("late"), late_dir, batch_id)
        texts = batch.where("NOT late").select(utc_hour(F.col("written_at")).alias("window_start"),
                                               utf8_text(F.col("value")).alias("text"))
        added = word_counts(words(texts, keep=["window_start"]), by=["window_start"])
        write_batch_once(added, counts_dir, batch_id)

    return (distinct.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_hourly_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """window_start, word, count: what all batches counted so far."""
    added = read_committed(spark, counts_dir, "window_start timestamp, word string, count long")
    return added.groupBy("window_start", "word").agg(F.sum("count").alias("count"))


def read_late_records(spark: SparkSession, late_dir: str) -> DataFrame:
    """The records that were set aside."""
    schema = "record_id long, written_at timestamp, arrived_at timestamp, value binary"
    return read_committed(spark, late_dir, schema).drop("batch_id")
