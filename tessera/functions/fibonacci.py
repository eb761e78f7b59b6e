"""Parsing request arguments and the Fibonacci numbers that fit in a BIGINT."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# fib(92) is the largest Fibonacci number that fits in a signed 64-bit integer.
LARGEST_EXACT_N = 92

# Optional ASCII white space, an optional sign, then the first run of ASCII digits.
LEADING_INTEGER = r"^[ \t\n\r\x0B\f]*([+-]?[0-9]+)"


def leading_integer(body: Column) -> Column:
    """The body's leading integer as BIGINT; null when there is none or it overflows."""
    return F.regexp_extract(body, LEADING_INTEGER, 1).try_cast("bigint")


def fibonacci_table(spark: SparkSession, largest: int = LARGEST_EXACT_N) -> DataFrame:
    """n, result for 0 <= n <= largest, computed by iteration inside Spark.

    The iteration carries (fib(i), fib(i + 1)); the second one may overflow on the last
    step, which try_add turns into a null that is never read.
    """
    state = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(1).cast("bigint").alias("b"))
    steps = F.array_repeat(F.lit(0), F.col("id").cast("int"))
    fib = F.aggregate(steps, state,
                      lambda acc, _: F.struct(acc["b"].alias("a"), F.try_add(acc["a"], acc["b"]).alias("b")),
                      lambda acc: acc["a"])
    return spark.range(0, largest + 1).select(F.col("id").alias("n"), fib.alias("result"))
