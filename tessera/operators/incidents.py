"""Grouping events that follow each other closely into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _merge_runs(runs: DataFrame, by: list[str], gap_us: int) -> DataFrame:
    """Join runs of the same ``by`` that start at most ``gap_us`` after the one before ended."""
    in_order = Window.partitionBy(*by).orderBy("started_at", "ended_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    numbered = (runs.withColumn("_new", F.when(pause <= gap_us, 0).otherwise(1))
                .withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return numbered.groupBy(*by, "_run").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                             F.sum("messages").alias("messages")).drop("_run")


def incidents(events: DataFrame, key: str, gap_us: int) -> DataFrame:
    """``key``, started_at, ended_at, messages: longest runs of events at most ``gap_us`` apart.

    Runs are found within each day first and then joined across midnight, so a key that holds
    most events is spread over as many tasks as it has days.
    """
    instants = events.groupBy(key, F.col("ts").alias("started_at")).agg(F.count(F.lit(1)).alias("messages"))
    daily = _merge_runs(instants.withColumn("ended_at", F.col("started_at")).withColumn("_day", F.to_date("started_at")),
                        [key, "_day"], gap_us)
    return _merge_runs(daily.drop("_day"), [key], gap_us)
