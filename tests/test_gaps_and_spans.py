"""Missed messages, extremes of spans and next words, against plain-Python versions over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from tessera.operators.missed import missed_messages
from tessera.operators.span_extremes import span_extremes
from tessera.operators.words import next_words

START = dt.datetime(2026, 3, 2)


def at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def made_spans(rand, subscribers=6):
    spans = []
    for s in range(subscribers):
        for _ in range(rand.randint(1, 7)):
            begin = rand.randint(0, 4000)
            spans.append((f"s{s}", begin, rand.choice([None, begin, begin + rand.randint(1, 900), begin + 60])))
    return spans + spans[:3]


def test_missed_messages_equal_checking_every_span(spark):
    rand = random.Random(1)
    spans = made_spans(rand)
    messages = [(i, rand.randint(0, 4200), rand.choice(["fan", "dir", "other"]), rand.choice([None, "info", "x"]), "b")
                for i in range(400)] + [(1000 + i, b, "fan", None, None) for i, (_, b, _) in enumerate(spans)]
    bindings = [(f"s{s}", "fan", "") for s in range(6)] + [("s1", "dir", "info"), ("s2", "dir", "x"), ("s2", "dir", "x")]
    want = Counter()
    for i, ts, channel, key, body in messages:
        for s in {b[0] for b in bindings if b[1] == channel and (channel == "fan" or b[2] == (key or "info"))}:
            own = [(b, u) for n, b, u in spans if n == s]
            if not any(b <= ts and (u is None or ts < u) for b, u in own) and any(b < ts for b, _ in own):
                after = [b for b, _ in own if b > ts]
                if after:
                    want[s, at(min(after)), i, key] += 1
    table = spark.createDataFrame([(i, at(t), c, k, b) for i, t, c, k, b in messages],
                                  "msg_id long, ts timestamp, channel string, routing_key string, body string")
    got = missed_messages(table, spark.createDataFrame(bindings, "subscriber string, channel string, binding_key string"),
                          spark.createDataFrame([("fan", "fanout"), ("dir", "direct")], "channel string, kind string"),
                          spark.createDataFrame([(s, at(b), at(u)) for s, b, u in spans],
                                                "subscriber string, bound_at timestamp, unbound_at timestamp"))
    local = got.selectExpr("subscriber", "CAST(replay_at AS timestamp_ntz)", "msg_id", "routing_key")
    assert want and Counter(tuple(r) for r in local.collect()) == want


def test_span_extremes_equal_scanning_every_span(spark):
    rand = random.Random(2)
    spans = made_spans(rand, 12)
    messages = [(i, rand.randint(0, 4200), *rand.choice([(None, None), (-0.0, 0.0), (rand.randint(-5, 0), rand.randint(0, 5))]))
                for i in range(500)]
    want = set()
    for s, b, u in set(spans):
        held = [m for m in messages if b <= m[1] and (u is None or m[1] < u)]
        low = min(((m[2], m[1], m[0]) for m in held if m[2] is not None), default=(None,) * 3)
        high = min(((-m[3], m[1], m[0]) for m in held if m[3] is not None), default=(None,) * 3)
        want.add((s, at(b), at(u), len(held), low[0], low[2], None if high[0] is None else -high[0], high[2]))
    table = spark.createDataFrame([(i, at(t), *(v if v is None else float(v) for v in (lo, hi))) for i, t, lo, hi in messages],
                                  "msg_id long, ts timestamp, smallest double, biggest double")
    subscriptions = spark.createDataFrame([(s, at(b), at(u)) for s, b, u in spans],
                                          "subscriber string, bound_at timestamp, unbound_at timestamp")
    got = span_extremes(table, subscriptions).selectExpr(
        "subscriber", "CAST(bound_at AS timestamp_ntz)", "CAST(unbound_at AS timestamp_ntz)", "received", "smallest", "smallest_id",
        "biggest", "biggest_id")
    assert {tuple(r) for r in got.collect()} == want
    assert span_extremes(table, subscriptions.limit(0)).count() == 0
    assert {r.received for r in span_extremes(table.limit(0), subscriptions).collect()} == {0}


def test_next_words_of_typed_lines(spark):
    texts = [("the cat  saw the dog\nthe cat ran",), ("The, cat; ... the end",), ("the",), ("",), (None,), ("a b a b a c",)]
    got = {(r.word, r.rank): (r.next_word, r["count"]) for r in next_words(spark.createDataFrame(texts, "text string"), 2).collect()}
    assert got == {("the", 1): ("cat", 3), ("the", 2): ("dog", 1), ("cat", 1): ("ran", 1), ("cat", 2): ("saw", 1),
                   ("saw", 1): ("the", 1), ("a", 1): ("b", 2), ("a", 2): ("c", 1), ("b", 1): ("a", 2)}


def test_a_frequent_first_word_is_ranked_in_many_tasks(spark):
    texts = spark.range(20_000).selectExpr("concat('de w', id % 5000) AS text")
    plan = next_words(texts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2
