"""Request/reply jobs against their reference SQL and hand-made requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.fibonacci import fibonacci_table, leading_integer
from tessera.operators import rpc as P
from tessera.plans import rpc_jobs as J
from tests.compare import assert_same_rows

ORACLES = [
    (J.rpc_fibonacci_answers, J.RPC_FIBONACCI_ANSWERS_SQL),
    (J.rpc_reply_correlation, J.RPC_REPLY_CORRELATION_SQL),
    (J.rpc_pending_requests, J.RPC_PENDING_REQUESTS_SQL),
    (J.rpc_round_trip_latency, J.RPC_ROUND_TRIP_LATENCY_SQL),
    (J.rpc_daily_service_report, J.RPC_DAILY_SERVICE_REPORT_SQL),
    (J.rpc_peak_load, J.RPC_PEAK_LOAD_SQL),
    (J.rpc_orphan_replies, J.RPC_ORPHAN_REPLIES_SQL),
    (J.rpc_duplicate_replies, J.RPC_DUPLICATE_REPLIES_SQL),
    (J.rpc_retry_report, J.RPC_RETRY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir).collect(), duck.execute(sql).fetchall())


def test_fibonacci_values(spark):
    got = {r.n: r.result for r in fibonacci_table(spark).collect()}
    a, b = 0, 1
    for n in range(93):
        assert got[n] == a
        a, b = b, a + b
    assert got[92] == 7540113804746346429


@pytest.mark.parametrize("body,result", [
    ("30", 832040), ("0", 0), ("1", 1), ("7x", 13), ("3.9", 2), (" 12", 144), ("+5", 5), ("0x1f", 0),
    ("1e2", 1), ("92", 7540113804746346429), ("93", None), ("-1", None), ("x", None), ("", None),
    (None, None), ("١٢", None), ("99999999999999999999", None)])
def test_answers(spark, body, result):
    req = spark.createDataFrame([("c", "q", body)], "correlation_id string, reply_to string, body string")
    assert P.answer_requests(req).collect()[0].result == result


def test_correlation_and_pending(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 2)
    reqs = spark.createDataFrame([("c1", "q1", t, "1"), ("c2", "q1", t, "2")],
                                 "correlation_id string, reply_to string, ts timestamp, body string")
    reps = spark.createDataFrame([("c1", "q1", t, "1"), ("c2", "q2", t, "1"), ("c9", "q1", t, "5")],
                                 "correlation_id string, reply_to string, ts timestamp, body string")
    assert [r.correlation_id for r in P.correlate(reqs, reps).collect()] == ["c1"]
    assert [r.correlation_id for r in P.pending(reqs, reps).collect()] == ["c2"]
    orphans = {r.correlation_id: r.reason for r in P.orphan_replies(reqs, reps).collect()}
    assert orphans == {"c2": "wrong_queue", "c9": "unknown_id"}


def test_leading_integer_column(spark):
    df = spark.createDataFrame([(" -7y",)], "b string")
    assert df.select(leading_integer(F.col("b")).alias("n")).collect()[0].n == -7


def test_answers_are_emitted_to_reply_queues(spark, data_dir):
    from tessera.session import work_dir
    target = work_dir(spark, "replies-check")
    answers = J.rpc_fibonacci_answers(spark, data_dir, reply_log=target)
    replies = spark.read.parquet(f"{target}/replies")
    want = answers.select(F.col("reply_to").alias("channel"), "correlation_id",
                          F.col("result").cast("string").alias("body"))
    assert_same_rows(replies.select("channel", "correlation_id", "body").collect(), want.collect())


def test_stable_correlation_ids(spark):
    rows = [("q1", "30", 1), ("q1", "30", 2), ("q1", None, 3), ("q1", "", 4), ("q2", "30", 5)]
    df = spark.createDataFrame(rows, "reply_to string, body string, attempt long")
    ids = {r.attempt: r.cid for r in df.select("attempt", P.stable_correlation_id("reply_to", "body").alias("cid"))
           .collect()}
    assert ids[1] == ids[2] and len({ids[1], ids[3], ids[4], ids[5]}) == 4 and len(ids[1]) == 64


def test_peak_load(spark):
    import datetime as dt
    at = lambda s: dt.datetime(2026, 3, 2, 23, 59, 30, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    schema = "correlation_id string, reply_to string, ts timestamp"
    sent = [("a", 0), ("a", 0), ("b", 5), ("c", 10), ("d", 10), ("e", 20), ("f", 20), ("g", 90000)]
    got = [("a", 5), ("b", 4), ("b", 10), ("d", 10), ("g", 90000)]
    requests = spark.createDataFrame([(name, "q", at(s)) for name, s in sent], schema)
    replies = spark.createDataFrame([(name, "q", at(s)) for name, s in got], schema)
    rows = P.peak_load(requests, replies, 25_000_000).orderBy("day").collect()
    # c, e and f wait from second 20 on, beyond midnight at second 30.
    assert [(str(r.day), r.peak, r.peak_at.timestamp()) for r in rows] == [
        ("2026-03-02", 3, at(20).timestamp()), ("2026-03-03", 3, at(30).timestamp())]
    assert P.peak_load(requests.limit(0), replies, 25_000_000).count() == 0
