"""A durable message log: messages appended to Parquet, partitioned by channel.

Each channel is a folder, so a consumer of one queue reads only its own files (partition
pruning). A streaming writer keeps a commit log next to the data, and readers of the
folder see only committed files: a restarted writer never adds a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType,
                               TimestampType)

MESSAGE_SCHEMA = StructType([
    StructField("msg_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("channel", StringType()),
    StructField("routing_key", StringType()),
    StructField("body", StringType()),
    StructField("redelivered", BooleanType()),
])


def append_messages(messages: DataFrame, path: str, checkpoint: str | None = None,
                    trigger: dict | None = None) -> StreamingQuery | None:
    """Append messages to the log; a stream needs a checkpoint and returns its query."""
    if messages.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming append needs a checkpoint location")
        writer = (messages.writeStream.format("parquet").partitionBy("channel")
                  .option("path", path).option("checkpointLocation", checkpoint)
                  .outputMode("append"))
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()
    messages.write.mode("append").partitionBy("channel").parquet(path)
    return None


def read_messages(spark: SparkSession, path: str, channel: str | None = None) -> DataFrame:
    """The log (or one channel of it) in the message schema's column order."""
    log = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    if channel is not None:
        log = log.where(F.col("channel") == channel)
    return log.select(*[f.name for f in MESSAGE_SCHEMA.fields])


def stream_messages(spark: SparkSession, path: str, channel: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream of newly committed files, optionally one channel only."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    log = reader.parquet(path)
    if channel is not None:
        log = log.where(F.col("channel") == channel)
    return log
