"""Vector jobs against their reference SQL, hand-made vectors and round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.numbers import decode_vector
from tessera.operators import vectors as V
from tessera.plans import vector_jobs as J
from tests.compare import assert_same_rows

ORACLES = [
    (J.submitted_vector_extremes, J.SUBMITTED_VECTOR_EXTREMES_SQL),
    (J.seeded_extremes, J.SEEDED_EXTREMES_SQL),
    (J.arrays_to_points, J.ARRAYS_TO_POINTS_SQL),
    (J.sqrt_values, J.SQRT_VALUES_SQL),
    (J.assign_shards, J.ASSIGN_SHARDS_SQL),
    (J.shard_extremes, J.SHARD_EXTREMES_SQL),
    (J.sharded_vector_extremes, J.SHARDED_VECTOR_EXTREMES_SQL),
    (J.whole_vector_extremes, J.WHOLE_VECTOR_EXTREMES_SQL),
    (J.range_extremes, J.RANGE_EXTREMES_SQL),
    (J.vector_points_to_arrays, J.VECTOR_POINTS_TO_ARRAYS_SQL),
    (J.messages_to_vectors, J.MESSAGES_TO_VECTORS_SQL),
    (J.message_vector_extremes, J.MESSAGE_VECTOR_EXTREMES_SQL),
    (J.vector_message_validation, J.VECTOR_MESSAGE_VALIDATION_SQL),
    (J.vector_extremes_by_channel, J.VECTOR_EXTREMES_BY_CHANNEL_SQL),
    (J.running_extremes_per_message, J.RUNNING_EXTREMES_PER_MESSAGE_SQL),
    (J.zero_seeded_running_extremes, J.ZERO_SEEDED_RUNNING_EXTREMES_SQL),
    (J.vector_length_histogram, J.VECTOR_LENGTH_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir).collect(), duck.execute(sql).fetchall())


def _vectors(spark, rows):
    def as_floats(v):
        return None if v is None else [None if x is None else float(x) for x in v]
    return spark.createDataFrame([(i, as_floats(v)) for i, v in enumerate(rows)],
                                 "vec_id long, values array<double>")


def test_array_extremes_edge_cases(spark):
    nan = float("nan")
    rows = [[1, 5, 14, 8], [1, nan, 3], [nan, 1, 3], [], None, [None, 2.0], [float("inf"), -1.0]]
    got = [(r.smallest, r.biggest) for r in V.array_extremes(_vectors(spark, rows)).orderBy("vec_id").collect()]
    assert got == [(1, 14), (1, 3), (1, 3), (None, None), (None, None), (2, 2), (-1, float("inf"))]


def test_seeded_extremes(spark):
    rows = [[1, 5, 14, 8], [2000, 3000], [-7, -3], []]
    got = [(r.smallest, r.biggest) for r in
           V.array_extremes(_vectors(spark, rows), seed=(1000, -1)).orderBy("vec_id").collect()]
    assert got == [(1, 14), (1000, 3000), (-7, -1), (1000, -1)]
    zero = V.array_extremes(_vectors(spark, rows[:1]), seed=(0, 0)).collect()[0]
    assert (zero.smallest, zero.biggest) == (0, 14)


def test_range_extremes_of_slice(spark):
    pts = V.arrays_to_points(_vectors(spark, [[1, 5, 14, 8]]))
    got = V.range_extremes(pts, 1, 3).collect()[0]
    assert (got.smallest, got.biggest) == (5, 14)


@pytest.mark.parametrize("n,overall,shard0,shard1", [
    (10, (0, 5), (1, 5), (0, 4)),
    (100, (0, 94), (0, 44), (45, 94)),
    (10000, (0, 9994), (0, 4994), (4995, 9994)),
    (13, (0, 7), (0, 5), (1, 7)),
])
def test_generated_vector_shards(spark, n, overall, shard0, shard1):
    # positions 0..n-1 with value (i - 5) squared, then the element-wise root.
    pts = (spark.range(n).select(F.lit(1).cast("long").alias("vec_id"), F.col("id").alias("idx"),
                                 F.pow(F.col("id") - 5, 2).cast("float").alias("value")))
    rooted = V.sqrt_values(pts)
    report = V.two_shard_report(rooted).collect()[0]
    assert (report.smallest, report.biggest) == overall
    assert (report.s0_smallest, report.s0_biggest) == shard0
    assert (report.s1_smallest, report.s1_biggest) == shard1


@pytest.mark.parametrize("n,k", [(1, 2), (2, 2), (7, 3), (13, 2), (59, 8)])
def test_shard_formula_is_contiguous(spark, n, k):
    pts = spark.range(n).select(F.lit(1).cast("long").alias("vec_id"), F.col("id").alias("idx"),
                                F.col("id").cast("float").alias("value"))
    got = {r.idx: r.shard for r in V.assign_shards(pts, k).collect()}
    for j in range(k):
        for i in range(j * n // k, (j + 1) * n // k):
            assert got[i] == j


def test_messages_decode(spark):
    # Made-up message bodies, some with deliberately malformed items.
    bodies = ["1,5,14,8", "3,x,2", "-2,20", "1,,x, 2 ,1e3", "", "5,", "0x10,1d,NaN,Infinity,-Infinity,1e400",
              "١,+.5,5.,\t7\n", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "msg_id long, body string")
    got = {r.msg_id: r["values"] for r in V.messages_to_vectors(df).collect()}
    inf = float("inf")
    assert got[0] == [1, 5, 14, 8] and got[1] == [3, None, 2] and got[2] == [-2, 20]
    assert got[3] == [1, 0, None, 2, 1000] and got[4] == [0] and got[5] == [5, 0]
    assert got[6][:2] == [None, None] and math.isnan(got[6][2]) and got[6][3:] == [inf, -inf, inf]
    assert got[7] == [None, 0.5, 5.0, 7.0] and 8 not in got


def test_export_then_decode_is_identity(spark, data_dir):
    arrays = J._arrays(spark, data_dir)
    back = V.messages_to_vectors(V.vectors_to_messages(arrays).withColumnRenamed("vec_id", "msg_id"))
    joined = arrays.join(back.withColumnRenamed("msg_id", "vec_id"), "vec_id", "left")
    pairs = joined.select(F.col("vec_id"), arrays["values"].alias("a"), back["values"].alias("b")).collect()
    for r in pairs:
        if r.a is None:
            assert r.b is None
            continue
        assert len(r.a) == len(r.b)
        for x, y in zip(r.a, r.b):
            if x is None or math.isnan(x):
                assert math.isnan(y)
            else:
                assert float(x) == y


def test_points_arrays_round_trip(spark, data_dir):
    arrays = J._arrays(spark, data_dir).where(F.size("values") > 0)
    back = V.points_to_arrays(V.arrays_to_points(arrays), chunk=7)
    left = {r.vec_id: [("nan" if v is not None and math.isnan(v) else v) for v in r["values"]]
            for r in arrays.collect()}
    right = {r.vec_id: [("nan" if v is not None and math.isnan(v) else v) for v in r["values"]]
             for r in back.collect()}
    assert left == right


def test_running_extremes_match_single_window(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, rnd.randrange(50), rnd.choice([None, rnd.uniform(-100, 100)]),) for i in range(500)]
    df = spark.createDataFrame(rows, "msg_id long, t long, v double").select(
        "msg_id", "t", F.col("v").alias("smallest"), F.col("v").alias("biggest"),
        F.concat(F.lit("tag"), F.col("msg_id")).alias("tag"))
    result = V.running_extremes(df, ["t", "msg_id"], buckets=5)
    got = {r.msg_id: (r.smallest, r.biggest) for r in result.collect()}
    # Carrying extra columns must not change the buckets either branch sees.
    assert result.where(F.col("tag") != F.concat(F.lit("tag"), F.col("msg_id"))).count() == 0
    lo = hi = None
    for msg_id, t, v in sorted(rows, key=lambda r: (r[1], r[0])):
        if v is not None:
            lo = v if lo is None else min(lo, v)
            hi = v if hi is None else max(hi, v)
        assert got[msg_id] == (lo, hi)


def test_decode_vector_column(spark):
    df = spark.createDataFrame([("1,2",)], "b string")
    assert df.select(decode_vector(F.col("b")).alias("v")).collect()[0].v == [1.0, 2.0]


def test_generated_vector_and_array_forms(spark):
    gen = V.generate_vector(spark, 10)
    assert [r.value for r in gen.orderBy("idx").collect()] == [25, 16, 9, 4, 1, 0, 1, 4, 9, 16]
    arrays = V.points_to_arrays(gen)
    rooted = arrays.select("vec_id", V.sqrt_elements(F.col("values")).alias("values"))
    assert rooted.collect()[0]["values"] == [5, 4, 3, 2, 1, 0, 1, 2, 3, 4]
    part = V.array_range_extremes(_vectors(spark, [[1, 5, 14, 8]]), 1, 3).collect()[0]
    assert (part.smallest, part.biggest) == (5, 14)
    reply = V.extremes_reply(spark.createDataFrame([(1.0, 14.0)], "smallest double, biggest double"))
    assert reply.collect()[0].body == "14.0,1.0"
