"""Plan shape: no Python in the plans, no nested-loop joins, filters pushed to the scans."""

from __future__ import annotations

import pytest

from retentia.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


REPORTS = [
    "events_per_account", "events_per_day_all_types", "daily_summary_all_types", "daily_outliers_all_types",
    "silent_periods_all_types", "count_metrics_all_types", "common_count_metrics", "metric_coverage",
    "metric_stats_all_metrics", "current_dataset", "dataset_stats", "integrity_check", "dedupe_actions",
    "load_summary", "stale_metric_audit", "stale_metric_keys_after_load", "type_first_last_seen",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_nested_loops(spark, tables, name):
    text = plan_text(getattr(reports, name)(spark, tables["sf0.001"]))
    for node in PYTHON_NODES + ("BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in text, (name, node)


def test_count_metric_filters_reach_the_scan(spark, tables):
    text = plan_text(reports.count_metric(spark, tables["sf0.001"]))
    scan = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("event_type_id" in line and "event_time" in line for line in scan), scan


def test_period_filter_reaches_the_scan(spark, tables):
    text = plan_text(reports.events_per_account(spark, tables["sf0.001"]))
    assert any("PushedFilters" in line and "GreaterThanOrEqual(event_time" in line for line in text.splitlines())


def test_projection_is_pruned(spark, tables):
    text = plan_text(reports.account_count(spark, tables["sf0.001"]))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("additional_data" not in s and "product_id" not in s for s in schemas)


def test_latest_time_filter_reaches_the_scan(spark, tables):
    text = plan_text(reports.latest_metrics(spark, tables["sf0.001"]))
    assert any("PushedFilters" in line and "EqualTo(metric_time" in line for line in text.splitlines())
