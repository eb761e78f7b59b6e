"""Extremes of the vector messages within many time spans at once.

Span borders cut the time into segments whose messages belong to the same spans. Messages are
reduced to one row for each segment. Segments are then joined into blocks of 2, 4, 8 and so on,
so that any span is made of a few blocks of each size. A span reads these blocks, not the
messages or segments within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.routing import live_spans, segment_starts
from tessera.session import materialize

SPAN = ["subscriber", "bound_at", "unbound_at"]


def span_extremes(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """For each distinct span the messages received in it, their extremes, and who brought these first.

    ``messages`` has msg_id, ts, smallest and biggest (null for a message without numbers). A span
    holds the messages from ``bound_at`` on and before ``unbound_at`` (null: no end).
    """
    spans = subscriptions.select(*SPAN).distinct()
    brings = lambda value: F.when(F.col(value).isNotNull(), F.struct(
        (F.lit(0.0) + F.col(value) * (1 if value == "smallest" else -1)).alias("value"), F.col("sent").alias("ts"), "msg_id"))
    summary = [F.sum("received").alias("received"), F.min("low").alias("low"), F.min("high").alias("high")]
    found = (segment_starts(messages.withColumn("sent", F.col("ts")), subscriptions)
             .select("ts", F.lit(1).alias("received"), brings("smallest").alias("low"), brings("biggest").alias("high")))
    borders = live_spans(spans).select(F.explode(F.array("bound_at", "unbound_at")).alias("ts")).where("ts IS NOT NULL")
    # One row for each border and day: the only table that a single task sees whole.
    segments = materialize(found.groupBy("ts").agg(*summary).unionByName(borders.distinct(), allowMissingColumns=True)
                           .groupBy("ts").agg(*summary).withColumn("place", F.row_number().over(Window.orderBy("ts")).cast("long")))
    last = segments.agg(F.max("place")).first()[0] or 0
    level = F.explode(F.sequence(F.lit(0), F.lit(last.bit_length()))).alias("level")
    blocks = (segments.where("received > 0").select("*", level)
              .groupBy("level", F.expr("shiftright(place, level)").alias("block")).agg(*summary))
    places = segments.select("ts", "place")
    ends = (live_spans(spans).join(places.toDF("bound_at", "begin"), "bound_at")
            .join(places.toDF("unbound_at", "end"), "unbound_at", "left")
            .select(*SPAN, "begin", F.coalesce("end", F.lit(last + 1).cast("long")).alias("end"), level))
    used = _covering_blocks(ends).join(blocks, ["level", "block"]).groupBy(*SPAN).agg(*summary)
    return (spans.alias("s").join(used.alias("f"), [F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")) for c in SPAN], "left")
            .select(*(f"s.{c}" for c in SPAN), F.coalesce("received", F.lit(0)).cast("long").alias("received"),
                    F.col("low.value").alias("smallest"), F.col("low.msg_id").alias("smallest_id"),
                    (F.lit(0.0) - F.col("high.value")).alias("biggest"), F.col("high.msg_id").alias("biggest_id")))


def _covering_blocks(ends: DataFrame) -> DataFrame:
    """The fewest blocks that cover the places from ``begin`` to ``end`` (excluded): two of each ``level`` at most."""
    first, after = F.expr("shiftright(begin + shiftleft(1L, level) - 1, level)"), F.expr("shiftright(end, level)")
    edges = F.array(F.when(first % 2 == 1, first), F.when(after % 2 == 1, after - 1))
    return ends.where(first < after).select(*SPAN, "level", F.explode(F.array_compact(edges)).alias("block"))
