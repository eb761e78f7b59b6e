"""Streams over rows in order of time: equal to their reference SQL however the input is cut, across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import live_jobs as L
from tessera.plans import text_jobs as T
from tessera.session import work_dir
from tessera.sources import batches
from tessera.sources.records import RECORD_SCHEMA
from tessera.sources.replay import landed_waves
from tessera.sources.snapshots import read_snapshot
from tessera.sources.tables import read_table, stream_table
from tessera.streaming import hourly_words, request_outcomes, vector_replies, word_report
from tests.compare import assert_same_rows
from tests.conftest import _data_root, duck_for

JOBS = [
    (L.windowed_word_counts, L.WINDOWED_WORD_COUNTS_SQL),
    (L.rpc_request_timeouts, L.RPC_REQUEST_TIMEOUTS_SQL),
    (L.word_count_publish, L.WORD_COUNT_PUBLISH_SQL),
    (L.word_report_replacement, L.WORD_REPORT_REPLACEMENT_SQL),
    (L.vector_extremes_replies, L.VECTOR_EXTREMES_REPLIES_SQL),
]

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql(spark, folder, job, sql):
    path = os.path.join(_data_root(), folder)
    rows = job(spark, path)
    if job is L.vector_extremes_replies:
        read_back = F.expr("transform(split(body, ','), x -> nullif(CAST(x AS double), double('NaN')))")
        assert rows.where(~read_back.eqNullSafe(F.array("biggest", "smallest"))).isEmpty()
        rows = rows.drop("body")
    assert_same_rows(rows.collect(), duck_for(path).execute(sql).fetchall())


@pytest.mark.parametrize("job", [L.windowed_word_counts, L.rpc_request_timeouts, L.vector_extremes_replies],
                         ids=lambda job: job.__name__)
def test_batch_sizes_and_row_order_change_nothing(spark, data_dir, job):
    shuffled = work_dir(spark, "shuffled")
    for name in ("timed_records", "rpc_requests", "rpc_replies", "vector_messages"):
        read_table(spark, data_dir, name).orderBy(F.rand(1)).repartition(3).write.parquet(f"{shuffled}/{name}.parquet")
    assert_same_rows(job(spark, shuffled, waves=7).collect(), job(spark, data_dir, waves=1).collect())


def _run_again(checkpoint):
    """Make the last batch run again, as after a crash just before the stream noted its end."""
    folder = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max((f for f in os.listdir(folder) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(folder, name))


def test_hours_are_closed_and_keep_no_state(spark, data_dir):
    base = work_dir(spark, "closed-hours")
    records = read_table(spark, data_dir, "timed_records")
    for wave in landed_waves({"timed_records": records}, "arrived_at", base, 4):
        query = hourly_words.start_hourly_word_counts(
            stream_table(spark, base, "timed_records", hourly_words.TIMED_RECORD_SCHEMA),
            f"{base}/counts", f"{base}/late", f"{base}/checkpoint")
        query.awaitTermination()
        newest = spark.read.parquet(f"{base}/timed_records.parquet").agg(F.max("arrived_at")).first()[0]
        last_second = records.where(F.col("arrived_at") >= F.lit(newest) - F.expr("INTERVAL 1 SECOND")).distinct().count()
        state = query.lastProgress["stateOperators"][0]["numRowsTotal"]
        assert state <= last_second + 1
        if wave == 2:
            _run_again(f"{base}/checkpoint")
    late = records.distinct().where(hourly_words.is_late(7200))
    assert late.count() > 0
    assert_same_rows(hourly_words.read_late_records(spark, f"{base}/late").collect(), late.collect())
    assert_same_rows(hourly_words.read_hourly_counts(spark, f"{base}/counts").collect(),
                     L.windowed_word_counts(spark, data_dir, waves=1).collect())


def test_batches_that_run_again_repeat_nothing(spark, data_dir):
    messages, records = read_table(spark, data_dir, "vector_messages"), read_table(spark, data_dir, "line_records")
    base = work_dir(spark, "run-again")
    waves = landed_waves({"vector_messages": messages}, "ts", base)
    for _ in waves:
        vector_replies.start_extremes_replies(stream_table(spark, base, "vector_messages", L.VECTOR_MESSAGE_SCHEMA),
                                              f"{base}/log", f"{base}/replies-cp").awaitTermination()
        _run_again(f"{base}/replies-cp")
    assert_same_rows(vector_replies.read_replies(spark, f"{base}/log").collect(),
                     L.vector_extremes_replies(spark, data_dir, waves=1).collect())
    for _ in landed_waves({"line_records": records}, "timestamp", base):
        stream = stream_table(spark, base, "line_records", RECORD_SCHEMA)
        word_report.start_word_count_publishing(stream, f"{base}/counts", f"{base}/counts-cp").awaitTermination()
        word_report.start_word_count_report(stream, f"{base}/report", f"{base}/report-cp").awaitTermination()
        _run_again(f"{base}/counts-cp")
        _run_again(f"{base}/report-cp")
    want = T.word_counts(spark, data_dir).collect()
    published = word_report.read_newest_records(spark, f"{base}/counts").selectExpr("string(key)", "bigint(string(value))")
    assert_same_rows(published.collect(), want)
    assert_same_rows(read_snapshot(spark, f"{base}/report").collect(), want)


def test_published_counts_of_chosen_topics(spark, data_dir):
    rows = L.word_count_publish(spark, data_dir, topics=("words-in",), target_topic="seen", waves=2)
    counts = T.word_counts_by_topic(spark, data_dir).where("topic = 'words-in'").select("word", "count")
    assert {r.topic for r in rows.collect()} == {"seen"}
    assert_same_rows(rows.selectExpr("string(key)", "bigint(string(value))").collect(), counts.collect())


def test_requests_end_while_the_stream_runs(spark):
    # Made-up calls: a is answered at once, b on another queue, c late, d at the last moment, e is sent
    # twice and answered twice; f is still open when the wave ends.
    calls = [("a", "q", at(0)), ("b", "q", at(1)), ("c", "q", at(2)), ("d", "q", at(3)), ("e", "q", at(4)), ("e", "q", at(4)),
             ("e", "q", at(20)), ("f", "q", at(50))]
    replies = [("a", "q", at(0)), ("b", "p", at(2)), ("c", "q", at(28)), ("d", "q", at(28)), ("e", "q", at(21)), ("e", "q", at(22)),
               ("x", "q", at(60))]
    schema = "correlation_id string, reply_to string, ts timestamp"
    tables = {"calls": spark.createDataFrame(calls, schema), "replies": spark.createDataFrame(replies, schema)}
    base = work_dir(spark, "calls")
    for _ in landed_waves(tables, "ts", base, 4):
        events = request_outcomes.request_events(*(stream_table(spark, base, name, L.CALL_SCHEMA) for name in tables))
        request_outcomes.start_request_outcomes(events, f"{base}/out", f"{base}/cp").awaitTermination()
        _run_again(f"{base}/cp")
    seconds = lambda ts: round((ts.replace(tzinfo=dt.timezone.utc) - START).total_seconds())
    ended = request_outcomes.read_outcomes(spark, f"{base}/out").select(
        "correlation_id", F.unix_seconds("sent_at"), "outcome", F.unix_seconds("ended_at")).collect()
    zero = int(START.timestamp())
    assert sorted((i, sent - zero, outcome, end - zero) for i, sent, outcome, end in ended) == [
        ("a", 0, "answered", 0), ("b", 1, "timed_out", 26), ("c", 2, "timed_out", 27), ("d", 3, "answered", 28),
        ("e", 4, "answered", 21), ("e", 20, "answered", 21)]
    waiting = request_outcomes.waiting_events(spark, f"{base}/out", batches.latest_committed_batch(spark, f"{base}/out"))
    assert sorted(r.correlation_id for r in waiting.collect()) == ["f", "x"]
    rest = request_outcomes.end_of_stream(spark, f"{base}/out").collect()
    assert [(r.correlation_id, r.outcome) for r in rest] == [("f", "timed_out")]


def test_readers_always_find_one_complete_report(spark, monkeypatch):
    base = work_dir(spark, "replaced")
    table = lambda n: spark.createDataFrame([(f"w{i}", n) for i in range(n)], "word string, count long")
    newest = lambda: batches.read_batch(spark, base, batches.latest_committed_batch(spark, base), "word string, count long")
    seen = []
    remove = batches.Replacement._remove

    def look_and_remove(self, *place):
        seen.append(newest().count())
        remove(self, *place)
        seen.append(newest().count())

    monkeypatch.setattr(batches.Replacement, "_remove", look_and_remove)
    other = batches.Replacement(base)
    other(table(9), 0)  # made by another process, so it isn't removed
    replace = batches.Replacement(base)
    for batch_id in (1, 2, 2, 3):
        replace(table(batch_id), batch_id)
        assert newest().count() == batch_id
    assert seen == [2, 2, 3, 3]
    left = batches.stored_batches(spark, base, "word string, count long").groupBy("batch_id").count().collect()
    assert sorted(tuple(r) for r in left) == [(0, 9), (3, 3)]
    assert batches.stored_batches(spark, f"{base}/nothing", "word string").count() == 0


def test_tables_without_rows(spark, data_dir):
    empty = work_dir(spark, "empty")
    for name in ("timed_records", "rpc_requests", "rpc_replies", "vector_messages", "line_records"):
        read_table(spark, data_dir, name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    for job, _ in JOBS:
        assert job(spark, empty).count() == 0
