"""Plan shapes that matter at scale: pruning, pushdown, broadcasts and no Python in the hot path."""

from __future__ import annotations

import pytest

from tessera.plans import message_jobs as M
from tessera.plans import text_jobs as T
from tessera.plans import vector_jobs as V

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [T.word_counts, T.word_metrics_by_topic, T.top_words, V.sharded_vector_extremes,
                                 V.running_extremes_per_message, M.route_by_exchange_kind, M.topic_deliveries,
                                 M.subscriber_bound_message_counts])
def test_no_python_evaluation(spark, data_dir, job):
    plan = plan_of(job(spark, data_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(T.word_counts(spark, data_dir))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_range_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(V.range_extremes(spark, data_dir))
    assert "PushedFilters: [IsNotNull(idx), GreaterThanOrEqual(idx,0), LessThan(idx,5000)" in plan


@pytest.mark.parametrize("job", [M.route_by_exchange_kind, M.fanout_deliveries, M.direct_deliveries,
                                 M.topic_deliveries, M.undelivered_messages])
def test_routing_broadcasts_small_sides(spark, data_dir, job):
    plan = plan_of(job(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_metrics_shuffle_one_row_per_task(spark, data_dir):
    # A global aggregate: partial rows only, no exchange keyed by word.
    plan = plan_of(T.word_metrics(spark, data_dir))
    assert "hashpartitioning(word" not in plan


def test_running_extremes_have_no_unpartitioned_window_over_messages(spark, data_dir):
    plan = plan_of(V.running_extremes_per_message(spark, data_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    for line in windows:
        assert "windowspecdefinition(_bucket" in line


def test_topic_patterns_never_run_on_the_message_side(spark, data_dir):
    # Patterns are matched against distinct keys in a stored table; the message pipeline only
    # equi-joins with it.
    plan = plan_of(M.route_topic(spark, data_dir))
    assert "RLIKE" not in plan and "BroadcastHashJoin" in plan
