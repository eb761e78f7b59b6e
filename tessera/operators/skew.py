"""Equi-joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third of the
rows makes one task do a third of the work. ``salted_join`` spreads the rows of hot keys
over several sub-keys on the big side (by a hash of a stable row column, so a retried
task places rows the same way) and copies the matching small-side rows to every sub-key.
Only hot keys are salted; the hot-key table is bounded by construction (a key is hot only
when it holds at least 1/``max_hot`` of the rows, so there are at most ``max_hot``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: Parts that all rows together would fill, for each shuffle partition.
PARTS_PER_PARTITION = 4


def hot_keys(rows: DataFrame, keys: Sequence[str], max_hot: int = 1000) -> DataFrame:
    """The keys holding at least 1/max_hot of all rows (at most max_hot), and their ``share``.

    Counting is a map-side-combined aggregate; the threshold comes from the same counts,
    which are stored once in the checkpoint folder.
    """
    # Stored once: the total and the hot keys both read it without recomputing ``rows``.
    counts = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    return counts.where((F.col("_rows") * max_hot >= F.lit(total)) & (F.lit(total) > 0)).select(
        *keys, (F.col("_rows") / F.lit(total)).alias("share"))


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], hot: DataFrame,
                salt_by: str, salts: int | None = None, how: str = "inner") -> DataFrame:
    """Join ``big`` and ``small`` on ``keys``, splitting each hot key into parts.

    ``hot`` lists the hot keys and their share of ``big`` (a bounded table, broadcast). A key
    gets as many parts as fit its share when all rows fill PARTS_PER_PARTITION parts for each
    shuffle partition, or ``salts`` parts if given. ``salt_by`` is a column of ``big`` whose
    hash picks a row's part.
    """
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = F.lit(salts) if salts else F.ceil(F.col("share") * PARTS_PER_PARTITION * partitions)
    marks = F.broadcast(hot.groupBy(*keys).agg(F.max(parts).cast("int").alias("_parts")))
    big_salted = (big.join(marks, list(keys), "left")
                  .withColumn("_salt", F.when(F.col("_parts").isNotNull(), F.pmod(F.xxhash64(salt_by), F.col("_parts")))
                              .otherwise(F.lit(0)).cast("int"))
                  .drop("_parts"))
    copies = F.when(F.col("_parts").isNotNull(), F.sequence(F.lit(0), F.col("_parts") - 1)).otherwise(F.array(F.lit(0)))
    small_salted = (small.join(marks, list(keys), "left")
                    .withColumn("_salt", F.explode(copies)).drop("_parts"))
    return big_salted.join(small_salted, [*keys, "_salt"], how).drop("_salt")
