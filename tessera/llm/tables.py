"""Reading input tables, storing intermediate ones, and expressions that several operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir

#: Most buckets that Spark gives a table.
MOST_BUCKETS = 100_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder: a Parquet file or a folder of parts."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it from there.

    Later uses neither recompute it nor lose it with an executor, and Spark knows its size
    when it chooses how to join it.
    """
    path = f"{work_dir(df.sparkSession, name)}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, column: str, buckets: int) -> DataFrame:
    """Like ``stored``, with equal values of ``column`` in one of some buckets of files.

    Grouping by the column then reads each bucket in one task, and the rows aren't shuffled.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    (df.write.bucketBy(min(buckets, MOST_BUCKETS), column).option("path", path).option("compression", "zstd")
     .saveAsTable(table))
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the session forgets the name; the files stay
    return rows


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    plain = F.char_length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
