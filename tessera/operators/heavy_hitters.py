"""Approximate heavy hitters with Spark's frequency sketch.

Each task sketches its own words and the sketches are merged, so one small row per task is
shuffled whatever the size of the vocabulary.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(word_rows: DataFrame, share: float = 0.001,
                  max_error_share: float = 0.0005) -> DataFrame:
    """word, count_estimate for every word whose count is at least ``share`` of all tokens.

    No word below half the share is reported, and every estimate is within
    ``max_error_share`` of all tokens of the true count: the sketch's error is at most 3.5
    divided by the number of words it can track.
    """
    error = min(share / 4.0, max_error_share / 2.0)
    tracked = 1 << math.ceil(math.log2(3.5 / error / 0.75))
    sketched = word_rows.agg(
        F.count("word").alias("total"),
        F.expr(f"approx_top_k(word, {math.ceil(2 / share)}, {tracked})").alias("top"))
    return (sketched.select("total", F.inline("top"))
            .where(F.col("count") >= (share - error) * F.col("total"))
            .select(F.col("item").alias("word"), F.col("count").alias("count_estimate")))
