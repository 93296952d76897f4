"""Zoneless times give the same results whatever the session time zone."""

from __future__ import annotations

import pytest

from retentia.plans import reports

QUERIES = ["events_per_day", "count_metric", "current_dataset", "metric_stats_over_time", "normalize_actions", "silent_periods"]


@pytest.mark.parametrize("name", QUERIES)
def test_results_do_not_depend_on_the_session_zone(spark, tables, name):
    query = getattr(reports, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted((tuple(r) for r in query(spark, tables["sf0.001"]).collect()), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = sorted((tuple(r) for r in query(spark, tables["sf0.001"]).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
