"""Salted joins give the same rows as plain joins, and hot keys are found."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import routing as R
from tessera.operators.skew import hot_keys, salted_join
from tessera.plans import message_jobs as M
from tests.compare import assert_same_rows


def test_hot_key_holding_a_third_is_salted(spark):
    # Made-up rows: key 'hot' holds a third of them.
    big = spark.range(9000).select(F.col("id").alias("msg_id"),
                                   F.when(F.col("id") % 3 == 0, F.lit("hot"))
                                   .otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("key"))
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), ("zz", "d")], "key string, sub string")
    hot = hot_keys(big.select("key"), ["key"], max_hot=10)
    assert [r.key for r in hot.collect()] == ["hot"]
    salted = salted_join(big, small, ["key"], hot, salt_by="msg_id", salts=8)
    assert_same_rows(salted.select("msg_id", "key", "sub").collect(),
                     big.join(small, "key").select("msg_id", "key", "sub").collect())


def test_routing_fallbacks_equal_broadcast_routing(spark, data_dir):
    msgs = M._messages(spark, data_dir)
    binds = M._bindings(spark, data_dir)
    cols = ["msg_id", "subscriber"]
    assert_same_rows(R.route_fanout(msgs, binds, small=False).select(*cols).collect(),
                     R.route_fanout(msgs, binds, small=True).select(*cols).collect())
    assert_same_rows(R.route_direct(msgs, binds, small=False).select(*cols).collect(),
                     R.route_direct(msgs, binds, small=True).select(*cols).collect())
    assert_same_rows(R.route_topic(msgs, binds, routes_small=False).select(*cols).collect(),
                     R.route_topic(msgs, binds, routes_small=True).select(*cols).collect())


def test_shard_fallback_equals_broadcast(spark, data_dir):
    from tessera.operators import vectors as V
    points = spark.read.parquet(f"{data_dir}/vector_points.parquet")
    assert_same_rows(V.assign_shards(points, 2, small=False).collect(),
                     V.assign_shards(points, 2, small=True).collect())
