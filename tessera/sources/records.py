"""Text records in the shape a Kafka source delivers them, and their decoding into lines.

A record is named by (topic, partition, offset); a replayed record repeats that name as an
identical row. ``value`` holds the UTF-8 bytes of one line of text, or is null (tombstone).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record name; replayed copies are identical, so any copy will do.

    In batch this is a hash distinct over the (already projected) columns, which needs no
    sort; a stream deduplicates by the name in its state store.
    """
    if records.isStreaming:
        return records.dropDuplicates(RECORD_KEY)
    return records.distinct()


def utf8_text(value: Column) -> Column:
    """The value as text, or null when it is null or not well-formed UTF-8.

    Overlong forms, surrogates and truncated sequences are rejected. The bytes are never
    repaired, so a valid value decodes to exactly its own text.
    """
    as_string = value.cast("string")
    return F.when(F.is_valid_utf8(as_string), as_string)


def rejection_reason(value: Column) -> Column:
    """'null_value' or 'invalid_utf8' for records that cannot become lines, else null."""
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(~F.is_valid_utf8(value.cast("string")), F.lit("invalid_utf8")))


def decode_records(records: DataFrame) -> DataFrame:
    """topic, partition, offset, ts, line: one row per distinct record, line null if unusable."""
    return (distinct_records(records.select(*RECORD_KEY, "timestamp", "value"))
            .select("topic", "partition", "offset",
                    F.col("timestamp").alias("ts"),
                    utf8_text(F.col("value")).alias("line")))


def valid_texts(records: DataFrame, dedupe: bool = True, extra: list[str] | None = None) -> DataFrame:
    """Distinct records whose value is usable text: topic, partition, offset, text.

    ``extra`` record columns (such as timestamp) are carried along.
    """
    extra = list(extra or [])
    rows = records.select(*RECORD_KEY, *extra, "value")
    rows = distinct_records(rows) if dedupe else rows
    return (rows.select("topic", "partition", "offset", *extra,
                        utf8_text(F.col("value")).alias("text"))
            .where(F.col("text").isNotNull()))


def rejected_records(records: DataFrame) -> DataFrame:
    """topic, partition, offset, reason for each distinct record that cannot become lines."""
    rejected = (records.select(*RECORD_KEY, rejection_reason(F.col("value")).alias("reason"))
                .where(F.col("reason").isNotNull()))
    return distinct_records(rejected)  # a stream remembers only the names of rejected records


def replayed_records(records: DataFrame) -> DataFrame:
    """Records delivered more than once: copies, and whether all copies agree in content."""
    content = F.struct("key", "value", "timestamp", "timestampType")
    return (records.groupBy(*RECORD_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(content).alias("_lo"), F.max(content).alias("_hi"))
            .where(F.col("copies") > 1)
            .select(*RECORD_KEY, "copies",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content")))


def as_kafka_records(lines: DataFrame, topic: str, line_col: str = "line") -> DataFrame:
    """Unkeyed records for a target topic: topic, key (null), value (the UTF-8 bytes)."""
    return lines.select(F.lit(topic).alias("topic"),
                        F.lit(None).cast("binary").alias("key"),
                        F.encode(F.col(line_col), "UTF-8").alias("value"))


def as_keyed_records(counts: DataFrame, topic: str) -> DataFrame:
    """Word counts as records: topic, key (the word) and value (its count in decimal digits)."""
    return counts.select(F.lit(topic).alias("topic"), F.encode("word", "UTF-8").alias("key"),
                         F.encode(F.col("count").cast("string"), "UTF-8").alias("value"))
