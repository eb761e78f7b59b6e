"""Write-once micro-batch folders: replays add nothing and half-written attempts stay unread."""

from __future__ import annotations

from tessera.session import work_dir
from tessera.sources.batches import (is_committed, latest_committed_batch, read_batch, read_committed,
                                     write_batch_once)


def test_replayed_batches_are_read_once(spark):
    base = work_dir(spark, "batches")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    first = write_batch_once(rows, base, 0)
    assert write_batch_once(rows, base, 0) == first
    assert is_committed(spark, base, 0) and not is_committed(spark, base, 1)
    # A second attempt that committed after a crash, and one that never committed.
    rows.write.parquet(f"{base}/batch_id=0/attempt=azz")
    open_marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/_commits/batch_id=0/attempt=azz")
    open_marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(open_marker, False).close()
    rows.write.parquet(f"{base}/batch_id=1/attempt=aunfinished")
    got = read_committed(spark, base, "k long, v string").collect()
    assert sorted((r.k, r.v, r.batch_id) for r in got) == [(1, "a", 0), (2, "b", 0)]
    assert latest_committed_batch(spark, base) == 0
    assert read_batch(spark, base, 1, "k long, v string").count() == 0


def test_nothing_committed_reads_empty(spark):
    base = work_dir(spark, "empty-batches")
    assert read_committed(spark, base, "k long").count() == 0
    assert latest_committed_batch(spark, base) is None
