"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with its ``root``, the smallest node of its component.

    ``links`` has two columns, ``a`` and ``b``, of one orderable type. Every round hangs all
    neighbours of a node on the smallest of them, first the larger and then the smaller ones,
    so the number of rounds grows with the logarithm of the component's size and the number
    of links never grows. Rounds are stored tables, so a lost executor costs one round.
    """
    links = stored(_downward(links), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                           .unionByName(least.select("a", F.col("m").alias("b"))))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(_downward(larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                                 .unionByName(least.select("a", F.col("m").alias("b")))), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
