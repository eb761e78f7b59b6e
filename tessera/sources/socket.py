"""Plain text lines from a TCP socket, one row per line (``value STRING``).

The socket source cannot replay what it has read, so it suits demonstrations; production
jobs read a replayable source such as Kafka or a landing folder instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .load().withColumnRenamed("value", "line"))
