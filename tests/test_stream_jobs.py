"""Streaming jobs: equal to their batch counterparts, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import message_jobs as M
from tessera.plans import stream_jobs as S
from tessera.plans import text_jobs as T
from tessera.plans import vector_jobs as V
from tessera.sources.batches import write_batch_once
from tessera.sources.snapshots import read_snapshot
from tests.compare import assert_same_rows


def test_word_count_report_equals_batch(spark, data_dir):
    assert_same_rows(S.stream_word_count_report(spark, data_dir).collect(),
                     T.word_counts(spark, data_dir).collect())


def test_snapshot_read_after_restart_equals_batch(spark, data_dir):
    assert_same_rows(S.word_report_snapshot_read(spark, data_dir).collect(),
                     T.word_counts(spark, data_dir).collect())


def test_metrics_report_equals_batch(spark, data_dir):
    assert_same_rows(S.stream_word_metrics_report(spark, data_dir).collect(),
                     T.word_metrics(spark, data_dir).collect())


def test_socket_report_total_is_sum(spark, data_dir):
    rows = S.socket_word_count_report(spark, data_dir).collect()
    assert {r.total for r in rows} == {sum(r["count"] for r in rows)}
    assert_same_rows([(r.word, r["count"]) for r in rows], T.word_counts(spark, data_dir).collect())


def test_vector_extremes_stream(spark, data_dir, duck):
    assert_same_rows(S.streaming_vector_extremes(spark, data_dir).collect(),
                     duck.execute(V.STREAMING_VECTOR_EXTREMES_SQL).fetchall())
    last = V.running_extremes_per_message(spark, data_dir).orderBy(F.col("ts").desc(), F.col("msg_id").desc()).first()
    got = S.streaming_vector_extremes(spark, data_dir).first()
    assert (got.smallest, got.biggest) == (last.smallest, last.biggest)


def test_deliveries_equal_batch(spark, data_dir):
    for stream_job, batch_job in [(S.fanout_log_delivery, M.fanout_deliveries),
                                  (S.direct_log_delivery, M.direct_deliveries),
                                  (S.topic_log_delivery, M.topic_deliveries)]:
        assert_same_rows(stream_job(spark, data_dir).collect(), batch_job(spark, data_dir).collect())


def test_message_log_keeps_every_row(spark, data_dir):
    original = spark.read.parquet(os.path.join(data_dir, "broker_messages.parquet"))
    assert_same_rows(S.message_log_append(spark, data_dir).collect(), original.collect())


def test_queue_consume(spark, data_dir):
    want = (M._messages(spark, data_dir).where(F.col("channel") == "task_queue")
            .select("msg_id", "ts", "routing_key", "body"))
    assert_same_rows(S.queue_consume(spark, data_dir).collect(), want.collect())


def _land(folder, name, part, rows):
    """Drop one file of made-up records into a landing folder."""
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    table = pa.Table.from_pylist([
        {"key": None, "value": v, "topic": "words-in", "partition": 0, "offset": o, "timestamp": t,
         "timestampType": 0} for o, v in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}-{part}.parquet"))


def test_many_batches_and_restart_equal_one_batch(spark, scratch):
    import tempfile
    from tessera.session import work_dir
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    # Made-up records: a replayed record (offset 2), a tombstone and a malformed value.
    waves = [[(1, b"Spark, spark; (Python) runs."), (2, b'streams  "parallel" programming!')],
             [(2, b'streams  "parallel" programming!'), (3, b""), (4, None), (5, b"\xc0\xaf")],
             [(6, "Re-run: it's SPARK ... distributed \nAção\tok RÁPIDO".encode())]]
    report, cp = work_dir(spark, "report"), work_dir(spark, "cp")
    for i, wave in enumerate(waves):
        _land(landing, "line_records", i, wave)
        S.word_report_snapshot_read(spark, landing, report, cp)
    got = {r.word: r["count"] for r in read_snapshot(spark, report).collect()}
    assert got == {"": 4, "spark": 3, "python": 1, "runs": 1, "streams": 1, "parallel": 1,
                   "programming!": 1, "re-run": 1, "its": 1, "distributed": 1, "ação\tok": 1, "rápido": 1}
    # Counts without a committed metrics row, and an attempt that never committed, are never read.
    ghost = spark.createDataFrame([("ghost", 1)], "word string, count long")
    write_batch_once(ghost, f"{report}/counts", 99)
    ghost.write.parquet(f"{report}/counts/batch_id=100/attempt=aunfinished")
    assert "ghost" not in {r.word for r in read_snapshot(spark, report).collect()}
    metrics = S.stream_word_metrics_report(spark, landing)
    assert tuple(metrics.first()) == (17, 4, 3, 3, 3, 1, 1)


def _land_messages(folder, part, rows):
    """Drop one file of made-up broker messages into a landing folder."""
    schema = pa.schema([("msg_id", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("channel", pa.string()),
                        ("routing_key", pa.string()), ("body", pa.string()), ("redelivered", pa.bool_())])
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    table = pa.Table.from_pylist([
        {"msg_id": i, "ts": t + dt.timedelta(seconds=i), "channel": c, "routing_key": k, "body": b,
         "redelivered": r} for i, c, k, b, r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, f"broker_messages-{part}.parquet"))


def _land_vectors(folder, part, rows):
    """Drop one file of made-up vector messages into a landing folder."""
    schema = pa.schema([("msg_id", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("channel", pa.string()),
                        ("body", pa.string())])
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    table = pa.Table.from_pylist([{"msg_id": i, "ts": t + dt.timedelta(seconds=i), "channel": "vec_in", "body": b}
                                  for i, b in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, f"vector_messages-{part}.parquet"))


def test_queue_consumer_resumes_without_repeats(spark, scratch):
    import tempfile
    from tessera.session import work_dir
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    out, cp = work_dir(spark, "queue"), work_dir(spark, "queue-cp")
    waves = [[(1, "task_queue", "task_queue", "a.", False), (2, "logs", None, "x", False)],
             [(1, "task_queue", "task_queue", "a.", True), (3, "task_queue", "task_queue", "b..", False)],
             [(4, "task_queue", "task_queue", None, False)]]
    for i, wave in enumerate(waves):
        _land_messages(landing, i, wave)
        got = S.queue_consume(spark, landing, out_dir=out, checkpoint=cp)
    assert sorted(r.msg_id for r in got.collect()) == [1, 3, 4]


def test_consumer_tells_messages_apart_without_keeping_bodies(spark, scratch):
    """An id used again for other content (made up here) is another message; null and empty differ."""
    import tempfile
    from tessera.session import work_dir
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    out, cp = work_dir(spark, "queue"), work_dir(spark, "queue-cp")
    bodies = ["long body " * 500, None, "", "long body " * 500, None, "other"]
    for i, body in enumerate(bodies):
        _land_messages(landing, i, [(1, "task_queue", None if i < 5 else "", body, i > 2)])
    got = S.queue_consume(spark, landing, out_dir=out, checkpoint=cp)
    assert sorted(r.body or repr(r.body) for r in got.collect()) == sorted(["long body " * 500, "None", "''", "other"])
    state = spark.read.format("statestore").load(cp).select("key.*")
    assert state.columns == ["msg_id", "content"] and state.count() == 4
    assert {len(r.content) for r in state.collect()} == {32}


@pytest.mark.parametrize("mode", ["direct", "topic"])
def test_routed_streams_resume_over_many_batches(spark, scratch, data_dir, mode):
    """Real messages landed in waves that overlap; each wave is a restart with one file a batch."""
    import shutil
    import tempfile
    from tessera.session import work_dir
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    for name in ("bindings", "subscriptions"):
        shutil.copy(os.path.join(data_dir, f"{name}.parquet"), landing)
    messages = pq.read_table(os.path.join(data_dir, "broker_messages.parquet"), filters=[("channel", "=", f"{mode}_logs")])
    stream, batch = {"direct": (S.direct_log_delivery, M.direct_deliveries),
                     "topic": (S.topic_log_delivery, M.topic_deliveries)}[mode]
    out, cp = work_dir(spark, mode), work_dir(spark, f"{mode}-cp")
    for wave in range(2):
        for part in (0, 1):
            rows = messages.slice(150 * (2 * wave + part), 200)
            pq.write_table(rows, os.path.join(landing, f"broker_messages-{wave}{part}.parquet"))
        got = stream(spark, landing, out_dir=out, checkpoint=cp, max_files_per_trigger=1)
    assert got.count() > 0
    assert_same_rows(got.collect(), batch(spark, landing).collect())


def test_console_preview_returns_what_it_printed(spark, scratch, data_dir, capsys):
    import tempfile
    from tessera.session import work_dir
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    records = pq.read_table(os.path.join(data_dir, "line_records.parquet"))
    half = len(records) // 2
    out, cp = work_dir(spark, "console"), work_dir(spark, "console-cp")
    for part, rows in enumerate((records.slice(0, half), records.slice(half))):
        pq.write_table(rows, os.path.join(landing, f"line_records-{part}.parquet"))
        got = [tuple(r) for r in S.console_preview(spark, landing, rows=7, out_dir=out, checkpoint=cp).collect()]
        assert got == [tuple(r) for r in T.top_words(spark, landing).orderBy("rank").limit(7).collect()]
        printed = capsys.readouterr().out
        assert all(f"|{rank}" in printed and f"|{word}" in printed for rank, word, _ in got)


def test_vector_stream_over_many_batches(spark, scratch):
    import tempfile
    from tessera.session import work_dir
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    out, cp = work_dir(spark, "vex"), work_dir(spark, "vex-cp")
    waves = [[(1, "1,5,14,8")], [(2, "3,x,2"), (1, "1,5,14,8")], [(3, "-2,20"), (4, None)]]
    expected = [(1, 14, 1), (1, 14, 2), (-2, 20, 3)]
    for i, wave in enumerate(waves):
        _land_vectors(landing, i, wave)
        got = S.streaming_vector_extremes(spark, landing, out_dir=out, checkpoint=cp).first()
        assert (got.smallest, got.biggest, got.messages) == expected[i]


def test_update_mode_changes_equal_batch(spark, data_dir):
    from tessera.session import work_dir
    from tessera.sources.records import RECORD_SCHEMA
    from tessera.sources.tables import stream_table
    from tessera.streaming import word_report as WR
    changes, cp = work_dir(spark, "changes"), work_dir(spark, "changes-cp")
    WR.start_word_count_changes(stream_table(spark, data_dir, "line_records", RECORD_SCHEMA), changes, cp) \
        .awaitTermination()
    assert_same_rows(WR.read_latest_counts(spark, changes).collect(), T.word_counts(spark, data_dir).collect())


def test_seeded_stream_extremes_and_console(spark, scratch):
    import tempfile
    from tessera.session import work_dir
    from tessera.sources.console import preview
    from tessera.sources.tables import stream_table
    from tessera.streaming.extremes import stream_extremes
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    _land_vectors(landing, 0, [(1, "1,5,14,8"), (2, "3,x,2")])
    stream = stream_table(spark, landing, "vector_messages", S.VECTOR_MESSAGE_SCHEMA)
    query = preview(stream_extremes(stream, seed=(0.0, 0.0)), "complete", rows=5,
                    checkpoint=work_dir(spark, "console-cp"), trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None
    sink = (stream_extremes(stream_table(spark, landing, "vector_messages", S.VECTOR_MESSAGE_SCHEMA), seed=(0.0, 0.0))
            .writeStream.format("memory").queryName("seeded_extremes_check").outputMode("complete")
            .trigger(availableNow=True).start())
    sink.awaitTermination()
    row = spark.sql("SELECT * FROM seeded_extremes_check").first()
    assert (row.smallest, row.biggest, row.messages) == (0.0, 14.0, 2)


def test_delivery_stream_resumes_across_waves(spark, scratch, data_dir):
    import shutil
    import tempfile
    from tessera.session import work_dir
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    for name in ("bindings", "subscriptions"):
        shutil.copy(os.path.join(data_dir, f"{name}.parquet"), landing)
    out, cp = work_dir(spark, "fanout"), work_dir(spark, "fanout-cp")
    ts = [(m.msg_id, m.ts) for m in spark.read.parquet(os.path.join(data_dir, "broker_messages.parquet"))
          .where("channel = 'logs'").orderBy("msg_id").limit(6).collect()]
    waves = [[(i, "logs", "", f"made-up body {i}", False) for i, _ in ts[:3]],
             [(i, "logs", "", f"made-up body {i}", False) for i, _ in ts[2:]]]
    for n, wave in enumerate(waves):
        schema = pa.schema([("msg_id", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("channel", pa.string()),
                            ("routing_key", pa.string()), ("body", pa.string()), ("redelivered", pa.bool_())])
        stamp = dict(ts)
        rows = [{"msg_id": i, "ts": stamp[i], "channel": c, "routing_key": k, "body": b, "redelivered": r}
                for i, c, k, b, r in wave]
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(landing, f"broker_messages-{n}.parquet"))
        got = S.fanout_log_delivery(spark, landing, out_dir=out, checkpoint=cp, max_files_per_trigger=1)
    want = M.fanout_deliveries(spark, landing)
    assert_same_rows(got.collect(), want.collect())
    assert got.count() == got.select("msg_id", "subscriber").distinct().count()


def test_stream_static_deliveries_equal_batch(spark, data_dir):
    from tessera.sources.message_log import MESSAGE_SCHEMA
    from tessera.sources.tables import read_table, stream_table
    from tessera.streaming import delivery as D
    stream = stream_table(spark, data_dir, "broker_messages", MESSAGE_SCHEMA)
    routed = D.stream_deliveries(stream, read_table(spark, data_dir, "bindings"),
                                 read_table(spark, data_dir, "subscriptions"), "topic", "topic_logs")
    query = (routed.writeStream.format("memory").queryName("topic_deliveries_check").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert_same_rows(spark.sql("SELECT * FROM topic_deliveries_check").collect(),
                     M.topic_deliveries(spark, data_dir).collect())


def test_one_file_per_batch_equals_one_batch(spark, scratch):
    import tempfile
    from tessera.session import work_dir
    from tessera.sources.records import RECORD_SCHEMA
    from tessera.sources.snapshots import latest_complete_batch
    from tessera.sources.tables import stream_table
    from tessera.streaming import word_report as WR
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    # Made-up records spread over three files, one of them replaying an earlier record.
    _land(landing, "line_records", 0, [(1, b"a b"), (2, b"B  c")])
    _land(landing, "line_records", 1, [(2, b"B  c"), (3, b"a.")])
    _land(landing, "line_records", 2, [(4, "Ωμέγα ΟΔΟΣ".encode())])
    report, cp = work_dir(spark, "multi"), work_dir(spark, "multi-cp")
    query = WR.start_word_count_report(stream_table(spark, landing, "line_records", RECORD_SCHEMA,
                                                    max_files_per_trigger=1), report, cp)
    query.awaitTermination()
    assert latest_complete_batch(spark, report) == 2
    got = {r.word: r["count"] for r in read_snapshot(spark, report).collect()}
    assert got == {"a": 2, "b": 2, "": 1, "c": 1, "ωμέγα": 1, "οδος": 1}


def test_word_report_quarantines_unusable_records(spark, data_dir):
    from tessera.session import work_dir
    report, cp = work_dir(spark, "qreport"), work_dir(spark, "qreport-cp")
    S.stream_word_count_report(spark, data_dir, report_dir=report, checkpoint=cp)
    quarantined = spark.read.parquet(f"{report}-quarantine").select("topic", "partition", "offset", "reason")
    assert_same_rows(quarantined.collect(), T.line_record_validation(spark, data_dir).collect())
