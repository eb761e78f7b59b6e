"""Streaming extremes of vector messages: the smallest and biggest number seen so far.

Messages are deduplicated by msg_id in the state store, decoded and reduced to one
running (smallest, biggest, messages) row, published after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.numbers import array_biggest, array_smallest, decode_vector
from tessera.sources.batches import write_batch_once


def stream_extremes(messages: DataFrame, by: tuple[str, ...] = (),
                    seed: tuple[float, float] | None = None, first_items: int | None = None) -> DataFrame:
    """smallest, biggest over all decoded numbers and messages = distinct non-null bodies.

    ``seed=(lo, hi)`` starts the state from those bounds and ``first_items`` reads only the
    first items of each message, as a consumer with a fixed buffer would.
    """
    distinct = messages.dropDuplicates(["msg_id"])
    values = F.when(F.col("body").isNotNull(), decode_vector(F.col("body")))
    if first_items is not None:
        values = F.slice(values, 1, first_items)
    per_message = distinct.select(*by, array_smallest(values).alias("_lo"), array_biggest(values).alias("_hi"),
                                  F.col("body").isNotNull().alias("_has"))
    state = per_message.groupBy(*by).agg(
        F.min("_lo").alias("smallest"), F.max("_hi").alias("biggest"),
        F.count(F.when(F.col("_has"), F.lit(1))).cast("bigint").alias("messages"))
    if seed is None:
        return state
    return state.select(*by, F.least(F.lit(float(seed[0])), "smallest").alias("smallest"),
                        F.greatest(F.lit(float(seed[1])), "biggest").alias("biggest"), "messages")


def extremes_writer(out_dir: str):
    """Publish the current extremes after each batch (write-once, one folder per batch)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.coalesce(1), out_dir, batch_id)
    return write


def start_stream_extremes(messages: DataFrame, out_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    return (stream_extremes(messages).writeStream.outputMode("complete")
            .foreachBatch(extremes_writer(out_dir)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
