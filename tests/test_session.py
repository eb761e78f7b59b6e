"""Session helpers: partition sizing, size-checked broadcasts and working folders."""

from __future__ import annotations

from tessera.session import bounded_broadcast, checkpoint_root, cluster_conf, fits_broadcast, work_dir


def test_cluster_conf_scales_with_input():
    small = cluster_conf(8)
    big = cluster_conf(4000, 100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert big["spark.sql.shuffle.partitions"] == str((100 << 40) // (256 << 20))
    assert big["spark.sql.files.maxPartitionBytes"] == "128m"


def test_broadcast_only_under_the_limit(spark):
    rows = spark.range(10)
    assert fits_broadcast(rows, limit=10) and not fits_broadcast(rows, limit=9)
    hinted = bounded_broadcast(rows, limit=10)
    joined = spark.range(100).join(hinted, "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert bounded_broadcast(rows, limit=9) is rows


def test_work_dirs_are_fresh_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
