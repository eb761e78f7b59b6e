"""Kafka records in and out (needs the spark-sql-kafka connector on the classpath).

The readers and writers only shape columns; everything downstream is the same code that
runs over the ``line_records`` table, which holds records in exactly this shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.records import as_kafka_records, as_keyed_records


def kafka_records(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                  **options: str) -> DataFrame:
    """A stream of records (key, value, topic, partition, offset, timestamp, timestampType)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def kafka_lines(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                **options: str) -> DataFrame:
    """A stream of text lines (``line``) from a topic's record values.

    The value is cast, never decoded strictly, so one malformed record cannot stop the
    stream; use ``tessera.sources.records.valid_texts`` on the records to quarantine those.
    """
    records = kafka_records(spark, servers, topic, starting_offsets, **options)
    return records.selectExpr("CAST(value AS STRING) AS line")


def publish_lines(lines: DataFrame, servers: str, topic: str, checkpoint: str | None = None,
                  line_col: str = "line") -> StreamingQuery | None:
    """Send each line as an unkeyed UTF-8 record to ``topic`` (batch or stream)."""
    records = as_kafka_records(lines, topic, line_col).drop("topic")
    if records.isStreaming:
        return (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def publish_word_counts(counts: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Send the changed counts of a running (word, count) aggregate to ``topic``, keyed by word."""
    return (as_keyed_records(counts, topic).drop("topic").writeStream.format("kafka").outputMode("update")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
