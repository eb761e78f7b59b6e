"""Task queue workload: a task costs one second of simulated work per dot in its body."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def task_cost(body: Column) -> Column:
    """Number of '.' (U+002E) characters anywhere in the body; null for a null body."""
    return (F.length(body) - F.length(F.replace(body, F.lit("."), F.lit("")))).cast("bigint")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def with_costs(tasks: DataFrame, body: str = "body") -> DataFrame:
    return tasks.withColumn("cost_seconds", task_cost(F.col(body)))


def workload_by_day(tasks: DataFrame) -> DataFrame:
    """day, tasks, total_cost_seconds (0 if all null), max_cost_seconds per UTC day."""
    costed = with_costs(tasks)
    return (costed.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("tasks"),
                 F.coalesce(F.sum("cost_seconds"), F.lit(0)).cast("bigint").alias("total_cost_seconds"),
                 F.max("cost_seconds").alias("max_cost_seconds")))
