"""Streaming delivery of logged messages to subscribers, and consuming one queue.

Redelivered copies are dropped in the state store. ``stream_deliveries``
routes it with stream-static joins (any sink can take the result); ``start_deliveries``
routes each micro-batch with the batch routing code instead, so topic patterns are tested
once per distinct key of the batch, and writes each batch once (see
``tessera.sources.batches``), so a replayed batch or a restart delivers nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import routing as R
from tessera.session import fits_broadcast, materialize
from tessera.sources.batches import write_batch_once

DELIVERY_COLUMNS = ["msg_id", "subscriber", "ts", "routing_key", "body"]


def stream_deliveries(messages: DataFrame, bindings: DataFrame, subscriptions: DataFrame,
                      mode: str, channel: str) -> DataFrame:
    """Deliveries of one channel's messages by ``mode`` ('fanout', 'direct' or 'topic')."""
    msgs = R.published_messages(messages.where(F.col("channel") == channel))
    if mode == "fanout":
        routed = R.route_fanout(msgs, bindings)
    elif mode == "direct":
        routed = R.route_direct(msgs.withColumn("routing_key", F.coalesce("routing_key", F.lit(R.DIRECT_DEFAULT_KEY))),
                                bindings)
    elif mode == "topic":
        routed = R.route_topic_per_message(
            msgs.withColumn("routing_key", F.coalesce("routing_key", F.lit(R.TOPIC_DEFAULT_KEY))), bindings)
    else:
        raise ValueError(f"unknown routing mode {mode!r}")
    return R.within_subscription(routed, subscriptions).select(*DELIVERY_COLUMNS)


def _with_default_key(messages: DataFrame, mode: str) -> DataFrame:
    if mode == "direct":
        return messages.withColumn("routing_key", F.coalesce("routing_key", F.lit(R.DIRECT_DEFAULT_KEY)))
    if mode == "topic":
        return messages.withColumn("routing_key", F.coalesce("routing_key", F.lit(R.TOPIC_DEFAULT_KEY)))
    return messages


def route_batch(messages: DataFrame, bindings: DataFrame, subscriptions: DataFrame, mode: str,
                small_bindings: bool | None = None, small_spans: bool | None = None) -> DataFrame:
    """Deliveries of a batch of messages (defaults applied) by ``mode``, while bound."""
    if mode == "fanout":
        routed = R.route_fanout(messages, bindings, small_bindings)
    elif mode == "direct":
        routed = R.route_direct(messages, bindings, small_bindings)
    elif mode == "topic":
        routed = R.route_topic(messages, bindings, small=small_bindings)
    else:
        raise ValueError(f"unknown routing mode {mode!r}")
    return R.within_subscription(routed, subscriptions, small=small_spans).select(*DELIVERY_COLUMNS)


def start_deliveries(messages: DataFrame, bindings: DataFrame, subscriptions: DataFrame, mode: str,
                     channel: str, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Route one channel's message stream batch by batch into write-once folders of ``out_dir``."""
    small_bindings = fits_broadcast(bindings)
    small_spans = fits_broadcast(subscriptions)
    msgs = _with_default_key(R.published_messages(messages.where(F.col("channel") == channel)), mode)

    def write(batch: DataFrame, batch_id: int) -> None:
        if mode == "topic":  # reads the batch for its keys and for its messages
            batch = materialize(batch)
        deliveries = route_batch(batch, bindings, subscriptions, mode, small_bindings, small_spans)
        write_batch_once(deliveries, out_dir, batch_id)

    return (msgs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def append_stream(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once commits."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def consume_queue(messages: DataFrame, channel: str) -> DataFrame:
    """One channel's messages, each once: msg_id, ts, routing_key, body."""
    return (R.published_messages(messages.where(F.col("channel") == channel))
            .select("msg_id", "ts", "routing_key", "body"))
