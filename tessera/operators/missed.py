"""Find the messages that subscribers missed while their queues were unbound.

A subscriber's binding times cut its past into gaps: from the moment its queue was last bound to
the moment it is bound again. Gaps don't overlap, so a message lies in one gap at most, and the
gap tells when the message can be delivered. The gaps are a small table made from the spans alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.routing import route_by_kind
from tessera.session import bounded_broadcast


def unbound_gaps(subscriptions: DataFrame) -> DataFrame:
    """subscriber, gap_start (included), replay_at (excluded): when its queue was unbound between spans.

    A span of no length binds nothing, but ends a gap and begins another.
    """
    never = F.timestamp_micros(F.lit(2 ** 63 - 1))
    starts = subscriptions.groupBy("subscriber", "bound_at").agg(F.max(F.coalesce("unbound_at", never)).alias("until"))
    in_order = Window.partitionBy("subscriber").orderBy("bound_at")
    bound_until = F.max("until").over(in_order)
    first = F.min("bound_at").over(in_order) + F.expr("INTERVAL '0.000001' SECOND")
    return starts.select(
        "subscriber", F.greatest("bound_at", bound_until, first).alias("gap_start"),
        F.lead("bound_at").over(in_order).alias("replay_at")).where("gap_start < replay_at")


def missed_messages(messages: DataFrame, bindings: DataFrame, exchanges: DataFrame, subscriptions: DataFrame,
                    keys: DataFrame | None = None) -> DataFrame:
    """Each message with each subscriber that missed it: ``replay_at`` is when its queue is bound again.

    Messages are routed by their channel's kind (see ``route_by_kind``, also for ``keys``). One is
    missed if the subscriber's queue was unbound at ``ts``, but bound at some time before and after.
    """
    routed = route_by_kind(messages.withColumn("published_key", F.col("routing_key")), bindings, exchanges, keys)
    gaps = bounded_broadcast(unbound_gaps(subscriptions))
    in_gap = (F.col("gap_start") <= F.col("ts")) & (F.col("ts") < F.col("replay_at"))
    return (routed.withColumn("routing_key", F.col("published_key")).alias("m")
            .join(gaps.alias("g"), (F.col("m.subscriber") == F.col("g.subscriber")) & in_gap)
            .select("m.subscriber", "replay_at", *(f"m.{c}" for c in messages.columns)))
