"""Write-once outputs of micro-batches.

A micro-batch may run again after a failure. Instead of replacing what an earlier attempt
wrote, every attempt writes a fresh folder ``<base>/batch_id=N/attempt=<id>`` and, once
that write has committed, an empty marker file ``<base>/_commits/batch_id=N/attempt=<id>``.
Readers take one committed attempt per batch, so a half-written attempt is never read. Nothing
is deleted, except by ``Replacement``, which keeps only the newest batch. Markers are listed,
not read by a job: there is one per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import BROADCAST_ROW_LIMIT, broadcast_if

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _markers(spark: SparkSession, base: str, batch: str = "*") -> list[tuple[int, str]]:
    fs, pattern = _fs(spark, f"{base}/{COMMITS}/batch_id={batch}/attempt=*")
    found = fs.globStatus(pattern) or []
    out = []
    for status in found:
        path = status.getPath()
        attempt = path.getName().split("=", 1)[1]
        batch_id = int(path.getParent().getName().split("=", 1)[1])
        out.append((batch_id, attempt))
    return out


def is_committed(spark: SparkSession, base: str, batch_id: int) -> bool:
    """Whether some attempt of the batch finished writing and was marked."""
    return bool(_markers(spark, base, str(batch_id)))


def committed_attempt(spark: SparkSession, base: str, batch_id: int) -> str | None:
    """The attempt read for a batch (the smallest committed one), or None."""
    attempts = [a for _, a in _markers(spark, base, str(batch_id))]
    return min(attempts) if attempts else None


def run_through(rows: DataFrame) -> None:
    """Compute a batch without storing it.

    A stream that runs a stored batch again after a crash must still bring its state up to date.
    """
    rows.write.format("noop").mode("overwrite").save()


def write_batch_once(rows: DataFrame, base: str, batch_id: int) -> str:
    """Write a batch's rows unless an attempt of it is committed; returns the attempt read."""
    spark = rows.sparkSession
    done = committed_attempt(spark, base, batch_id)
    if done is not None:
        run_through(rows)
        return done
    attempt = "a" + uuid.uuid4().hex
    rows.write.mode("errorifexists").parquet(f"{base}/batch_id={batch_id}/attempt={attempt}")
    fs, marker = _fs(spark, f"{base}/{COMMITS}/batch_id={batch_id}/attempt={attempt}")
    fs.create(marker, False).close()
    return committed_attempt(spark, base, batch_id)


def committed_attempts(spark: SparkSession, base: str) -> DataFrame:
    """batch_id, attempt: one committed attempt per batch (empty when none is committed)."""
    chosen: dict[int, str] = {}
    for batch_id, attempt in _markers(spark, base):
        chosen[batch_id] = min(attempt, chosen.get(batch_id, attempt))
    return spark.createDataFrame(sorted(chosen.items()), "batch_id long, attempt string")


def read_committed(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """The rows of every committed batch, with batch_id; ``schema`` names the row columns."""
    commits = committed_attempts(spark, base)
    full = f"{schema}, batch_id long, attempt string"
    if commits.isEmpty():
        return spark.createDataFrame([], full).drop("attempt")
    rows = spark.read.schema(full).parquet(base)
    # One row per batch, counted on the driver already: broadcast while under the limit.
    small = commits.count() <= BROADCAST_ROW_LIMIT
    return rows.join(broadcast_if(commits, small), ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest_committed_batch(spark: SparkSession, base: str) -> int | None:
    """The highest committed batch id, or None."""
    ids = [batch_id for batch_id, _ in _markers(spark, base)]
    return max(ids) if ids else None


def read_batch(spark: SparkSession, base: str, batch_id: int, schema: str) -> DataFrame:
    """The rows of one committed batch (empty if it is not committed)."""
    attempt = committed_attempt(spark, base, batch_id)
    if attempt is None:
        return spark.createDataFrame([], schema)
    return attempt_rows(spark, base, batch_id, attempt, schema)


def attempt_rows(spark: SparkSession, base: str, batch_id: int, attempt: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{base}/batch_id={batch_id}/attempt={attempt}")


class Replacement:
    """Keeps one stored batch: each new one replaces the one before.

    An old batch is removed once the new one is committed, its marker first, so readers that look
    for the newest marker always find a complete batch. Only what this object wrote is removed; a
    batch that an earlier process left stays stored, though readers no longer use it.
    """

    def __init__(self, base: str):
        self.base = base
        self.written: list[tuple[int, str]] = []

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as the current batch."""
        spark = rows.sparkSession
        known = {attempt for _, attempt in _markers(spark, self.base, str(batch_id))}
        current = (batch_id, write_batch_once(rows, self.base, batch_id))
        for place in self.written:
            if place != current:
                self._remove(spark, *place)
        self.written = [current] if current[1] not in known or current in self.written else []

    def _remove(self, spark: SparkSession, batch_id: int, attempt: str) -> None:
        for folder in (f"{self.base}/{COMMITS}/batch_id={batch_id}", f"{self.base}/batch_id={batch_id}"):
            fs, path = _fs(spark, f"{folder}/attempt={attempt}")
            fs.delete(path, True)
            if not fs.listStatus(path.getParent()):
                fs.delete(path.getParent(), False)


def stored_batches(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """The rows of everything stored under ``base``, committed or not, with batch_id and attempt."""
    full = f"{schema}, batch_id long, attempt string"
    fs, pattern = _fs(spark, f"{base}/batch_id=*/attempt=*")
    if not fs.globStatus(pattern):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(base)
