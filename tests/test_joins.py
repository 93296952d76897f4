"""Joins leave broadcasts to Spark unless their size has a bound, and drop what can't match early."""

from __future__ import annotations

from retentia.operators.joins import possible_matches
from retentia.sources.tables import TableFolder


def test_no_forced_broadcast(spark, tables):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        t = TableFolder(spark, tables["sf0.001"])
        plan = t.action_log.join(t.action_types, "event_type_id")._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_rows_without_a_match_are_dropped_before_the_shuffle(spark):
    key = ["concat('a', id % 977) as account_id", "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, id) as event_time"]
    stored = spark.range(200_000).selectExpr(*key)
    wanted = spark.range(100_000, 300_000, 100).selectExpr(*key)
    keys = ["account_id", "event_time"]
    found = possible_matches(stored, wanted, keys)
    matches = stored.join(wanted, keys, "left_semi")
    assert matches.count() == 1000 and matches.exceptAll(found).isEmpty()
    assert found.count() < 1020
    assert possible_matches(stored, wanted.limit(0), keys).isEmpty()
    assert "Exchange hashpartitioning(account_id" not in found._jdf.queryExecution().executedPlan().toString()
