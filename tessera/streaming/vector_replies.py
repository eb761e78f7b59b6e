"""Reply to every vector message with the extremes that its channel has received so far.

A batch's messages get running extremes in order of their times. These start from what the last
batch left: each batch stores, together with its replies, one row for each channel with the
extremes up to its end. Both are stored in one step, so a restart finds them in agreement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.numbers import array_biggest, array_smallest, decode_vector, encode_vector
from tessera.operators.vectors import running_extremes
from tessera.session import bounded_broadcast, materialize
from tessera.sources.batches import latest_committed_batch, read_batch, read_committed, write_batch_once

REPLY_CHANNEL = "vec_out"

#: Rows without a msg_id carry a channel's extremes into the next batch.
REPLIES = "msg_id long, channel string, body string, biggest double, smallest double"


def start_extremes_replies(messages: DataFrame, log_dir: str, checkpoint: str, reply_channel: str = REPLY_CHANNEL,
                           disorder: str = "1 second", trigger: dict | None = None) -> StreamingQuery:
    """Publish one reply for each message with a body to ``reply_channel`` of the log.

    A reply's body is the biggest and the smallest number, in this order. ``messages`` arrive in
    order of ``ts``; one that comes after a message of an earlier batch that was sent more than
    ``disorder`` later is lost. Redelivered messages get no second reply.
    """
    distinct = messages.withWatermark("ts", disorder).dropDuplicates(["msg_id", "ts"])
    out_dir = f"{log_dir}/{reply_channel}"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        numbers = decode_vector(F.col("body"))
        own = materialize(batch.where("body IS NOT NULL").select(
            "msg_id", "ts", "channel", array_smallest(numbers).alias("smallest"), array_biggest(numbers).alias("biggest")))
        last = latest_committed_batch(spark, out_dir)
        if last is not None and last >= batch_id:
            return
        columns = ["channel", "biggest", "smallest"]
        carried = (spark.createDataFrame([], REPLIES) if last is None
                   else read_batch(spark, out_dir, last, REPLIES)).where("msg_id IS NULL").select(*columns)
        earlier = carried.select("channel", F.col("biggest").alias("_hi"), F.col("smallest").alias("_lo"))
        running = (running_extremes(own, ["ts", "msg_id"], by=["channel"]).join(bounded_broadcast(earlier), "channel", "left")
                   .select("msg_id", "channel", F.greatest("biggest", "_hi").alias("biggest"),
                           F.least("smallest", "_lo").alias("smallest")))
        replies = running.withColumn("body", encode_vector(F.array("biggest", "smallest")))
        totals = own.select(*columns).unionByName(carried).groupBy("channel").agg(
            F.max("biggest").alias("biggest"), F.min("smallest").alias("smallest"))
        write_batch_once(replies.unionByName(totals, allowMissingColumns=True), out_dir, batch_id)

    return (distinct.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_replies(spark: SparkSession, log_dir: str, reply_channel: str = REPLY_CHANNEL) -> DataFrame:
    """msg_id and channel of the message replied to, the reply's body, and its numbers."""
    rows = read_committed(spark, f"{log_dir}/{reply_channel}", REPLIES).where("msg_id IS NOT NULL")
    return rows.select("msg_id", "channel", "body", "biggest", "smallest")
