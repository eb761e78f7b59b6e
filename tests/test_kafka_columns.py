"""Kafka jobs without a broker: what they ask Spark's reader for and the columns they hand on."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from tessera.sources.kafka import kafka_lines
from tessera.sources.records import RECORD_SCHEMA, as_kafka_records, as_keyed_records
from tessera.sources.socket import socket_lines


class Reader:
    """Stands in for ``spark.readStream``: keeps the options and loads the rows given."""

    def __init__(self, rows):
        self.rows, self.kind, self.options = rows, None, {}

    def format(self, kind):
        self.kind = kind
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.rows


def test_lines_from_topic_values(spark):
    values = [b"two words", None, "é".encode(), b"\xff"]
    rows = spark.createDataFrame([(None, v, "lines", 0, i, None, 0) for i, v in enumerate(values)], RECORD_SCHEMA)
    reader = Reader(rows)
    lines = kafka_lines(SimpleNamespace(readStream=reader), "broker:9092", "lines", maxOffsetsPerTrigger="100")
    assert reader.kind == "kafka" and reader.options == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "lines", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100"}
    assert lines.columns == ["line"]
    got = [r.line for r in lines.select(F.col("line").cast("binary").alias("line")).collect()]
    assert got == values


def test_lines_from_a_socket(spark):
    reader = Reader(spark.createDataFrame([("a line",)], "value string"))
    lines = socket_lines(SimpleNamespace(readStream=reader), "localhost", 9999)
    assert reader.kind == "socket" and reader.options == {"host": "localhost", "port": "9999"}
    assert [tuple(r) for r in lines.collect()] == [("a line",)] and lines.columns == ["line"]


def test_records_to_publish(spark):
    lines = spark.createDataFrame([("é",), ("",), (None,)], "line string")
    assert [tuple(r) for r in as_kafka_records(lines, "out").collect()] == [
        ("out", None, "é".encode()), ("out", None, b""), ("out", None, None)]
    counts = spark.createDataFrame([("é", 12)], "word string, count long")
    assert [tuple(r) for r in as_keyed_records(counts, "out").collect()] == [("out", "é".encode(), b"12")]
