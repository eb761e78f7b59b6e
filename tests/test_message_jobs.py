"""Message routing jobs against their reference SQL and hand-made messages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import routing as R
from tessera.plans import message_jobs as M
from tests.compare import assert_same_rows

ORACLES = [
    (M.missed_message_replay, M.MISSED_MESSAGE_REPLAY_SQL),
    (M.subscription_span_extremes, M.SUBSCRIPTION_SPAN_EXTREMES_SQL),
    (M.message_defaults, M.MESSAGE_DEFAULTS_SQL),
    (M.critical_log_incidents, M.CRITICAL_LOG_INCIDENTS_SQL),
    (M.route_fanout, M.ROUTE_FANOUT_SQL),
    (M.route_direct, M.ROUTE_DIRECT_SQL),
    (M.route_topic, M.ROUTE_TOPIC_SQL),
    (M.topic_pattern_matches, M.TOPIC_PATTERN_MATCHES_SQL),
    (M.fanout_deliveries, M.FANOUT_LOG_DELIVERY_SQL),
    (M.direct_deliveries, M.DIRECT_LOG_DELIVERY_SQL),
    (M.topic_deliveries, M.TOPIC_LOG_DELIVERY_SQL),
    (M.route_by_exchange_kind, M.ROUTE_BY_EXCHANGE_KIND_SQL),
    (M.subscriber_delivery_counts, M.SUBSCRIBER_DELIVERY_COUNTS_SQL),
    (M.undelivered_messages, M.UNDELIVERED_MESSAGES_SQL),
    (M.subscriber_bound_message_counts, M.SUBSCRIBER_BOUND_MESSAGE_COUNTS_SQL),
    (M.task_costs, M.TASK_COSTS_SQL),
    (M.task_workload_by_day, M.TASK_WORKLOAD_BY_DAY_SQL),
    (M.subscriber_vector_extremes, M.SUBSCRIBER_VECTOR_EXTREMES_SQL),
    (M.late_messages, M.LATE_MESSAGES_SQL),
    (M.channel_hourly_traffic, M.CHANNEL_HOURLY_TRAFFIC_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir).collect(), duck.execute(sql).fetchall())


START = dt.datetime(2026, 3, 2, 0, 0, 0)
KEYS = ["info", "error", "kern.critical", "kern.disk.critical", "kern", "anonymous.info", "", "ERROR"]


def _messages(spark):
    rows = [(i + 1, START + dt.timedelta(seconds=i + 1), "x", k, f"body {i}") for i, k in enumerate(KEYS)]
    return spark.createDataFrame(rows, "msg_id long, ts timestamp, channel string, routing_key string, body string")


def _bindings(spark, keys):
    return spark.createDataFrame([("s", "x", k) for k in keys], "subscriber string, channel string, binding_key string")


def _ids(df):
    return sorted(r.msg_id for r in df.collect())


def test_fanout_ignores_keys(spark):
    assert _ids(R.route_fanout(_messages(spark), _bindings(spark, ["a", "a"]))) == list(range(1, 9))


@pytest.mark.parametrize("keys,expected", [(["info", "warning", "error"], [1, 2]), (["error", "error"], [2])])
def test_direct_routing(spark, keys, expected):
    assert _ids(R.route_direct(_messages(spark), _bindings(spark, keys))) == expected


@pytest.mark.parametrize("keys,expected", [
    (["kern.*", "*.critical"], [3]),
    (["kern.#"], [3, 4, 5]),
    (["#"], list(range(1, 9))),
    (["*"], [1, 2, 5, 8]),
    (["#.critical"], [3, 4]),
])
def test_topic_routing(spark, keys, expected):
    assert _ids(R.route_topic(_messages(spark), _bindings(spark, keys))) == expected
    assert _ids(R.route_topic_per_message(_messages(spark), _bindings(spark, keys))) == expected


def _spans(spark, spans):
    rows = [("s", START + dt.timedelta(seconds=a), None if b is None else START + dt.timedelta(seconds=b))
            for a, b in spans]
    return spark.createDataFrame(rows, "subscriber string, bound_at timestamp, unbound_at timestamp")


@pytest.mark.parametrize("spans,expected", [([(3, 6), (5, 7)], [3, 4, 5, 6]), ([(7, None)], [7, 8]),
                                            ([(4, 4)], [])])
def test_binding_lifetime(spark, spans, expected):
    routed = R.route_fanout(_messages(spark), _bindings(spark, ["k"]))
    assert _ids(R.within_subscription(routed, _spans(spark, spans))) == expected
    counts = R.bound_message_counts(_messages(spark), _spans(spark, spans)).collect()
    assert [(r.messages, r.spans) for r in counts] == [(len(expected), len(spans))]


def test_bound_messages_at_borders_and_far_in_the_future(spark):
    spans = _spans(spark, [(3, 6), (6, 7), (90_000, None)])
    at = [START + dt.timedelta(seconds=s) for s in (2, 3, 6, 7, 90_000)] + [dt.datetime(9000, 1, 1), None]
    messages = spark.createDataFrame(list(enumerate(at)), "msg_id long, ts timestamp")
    assert [(r.messages, r.spans) for r in R.bound_message_counts(messages, spans).collect()] == [(4, 3)]


def test_ids_used_again_name_other_messages(spark):
    rows = [(1, START, "c", "k", None), (1, START, "c", "k", None), (1, START, "c", "k", "x")]
    messages = spark.createDataFrame(rows, "msg_id long, ts timestamp, channel string, routing_key string, body string")
    assert sorted(r.body or "" for r in R.published_messages(messages).collect()) == ["", "x"]


def test_merged_spans(spark):
    got = R.merged_spans(_spans(spark, [(1, 3), (2, 5), (5, 6), (8, 9), (10, None), (12, 13), (4, 4)])) \
        .orderBy("start").collect()
    secs = [((r.start - START).seconds, None if r.end is None else (r.end - START).seconds) for r in got]
    assert secs == [(1, 6), (8, 9), (10, None)]


def test_defaults(spark):
    df = spark.createDataFrame([(1, None, None, "direct"), (2, "", "", "direct"), (3, "error", "x", "direct"),
                                (4, None, "y", "topic"), (5, None, " ", "fanout")],
                               "msg_id long, routing_key string, body string, kind string")
    got = [(r.routing_key, r.body) for r in R.with_defaults(df).orderBy("msg_id").collect()]
    assert got == [("info", "Hello World!"), ("", "Hello World!"), ("error", "x"),
                   ("anonymous.info", "y"), (None, " ")]


def test_task_costs(spark):
    from tessera.operators.tasks import task_cost
    df = spark.createDataFrame([("Hello World!",), ("task...",), ("v1.2",), (None,)], "body string")
    assert [r.c for r in df.select(task_cost(F.col("body")).alias("c")).collect()] == [0, 3, 1, None]


def test_topic_routing_agrees_with_word_matcher(spark, data_dir):
    def match(p, k):
        pw, kw = (p.split(".") if p else []), (k.split(".") if k else [])

        def m(i, j):
            if i == len(pw):
                return j == len(kw)
            if pw[i] == "#":
                return any(m(i + 1, jj) for jj in range(j, len(kw) + 1))
            return j < len(kw) and pw[i] in ("*", kw[j]) and m(i + 1, j + 1)
        return m(0, 0)
    got = {(r.subscriber, r.binding_key, r.routing_key) for r in M.topic_pattern_matches(spark, data_dir).collect()}
    msgs = M._messages(spark, data_dir).select("channel", "routing_key").where("routing_key is not null").distinct()
    binds = M._bindings(spark, data_dir).distinct().collect()
    keys = msgs.collect()
    want = {(b.subscriber, b.binding_key, k.routing_key) for b in binds for k in keys
            if b.channel == k.channel and match(b.binding_key, k.routing_key)}
    assert got == want


def _word_match(pattern, key):
    pw, kw = (pattern.split(".") if pattern else []), (key.split(".") if key else [])

    def m(i, j):
        if i == len(pw):
            return j == len(kw)
        if pw[i] == "#":
            return any(m(i + 1, jj) for jj in range(j, len(kw) + 1))
        return j < len(kw) and pw[i] in ("*", kw[j]) and m(i + 1, j + 1)
    return m(0, 0)


def test_topic_patterns_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tessera.functions.topics import pattern_regex, topic_matches

    pattern_words = st.sampled_from(["a", "b", "*", "#", "", "##", "a$", "(b)"])
    key_words = st.sampled_from(["a", "b", "", "c", "a$", "(b)", "*"])
    patterns = st.lists(pattern_words, max_size=4).map(".".join)
    keys = st.lists(key_words, max_size=5).map(".".join)
    cases = []

    @settings(max_examples=300, deadline=None, database=None)
    @given(patterns, keys)
    def collect(p, k):
        cases.append((p, k))
    collect()
    df = spark.createDataFrame(cases, "p string, k string")
    got = df.select("p", "k", topic_matches(F.col("k"), pattern_regex(F.col("p"))).alias("m")).collect()
    assert [(r.p, r.k) for r in got if r.m != _word_match(r.p, r.k)] == []
