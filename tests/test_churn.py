"""Churn signals on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from retentia.operators import churn
from retentia.plans import reports, runs


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_label_looks_back_and_ahead(spark):
    events = [("a", day("2020-01-03T12:00:00")), ("a", day("2020-01-15")), ("b", day("2020-01-07T23:59:59"))]
    log = spark.createDataFrame(events, "account_id string, event_time timestamp_ntz")
    got = {(r[0], r[1].date().isoformat()): r[2] for r in churn.churn_label(log, "2020-01-01", "2020-02-05", 14).collect()}
    assert got == {
        ("a", "2020-01-08"): False,  # active on the 15th
        ("a", "2020-01-15"): False,  # an event at the date's midnight comes after it
        ("a", "2020-01-22"): True,
        ("a", "2020-01-29"): None,  # two weeks on lies beyond the end
        ("b", "2020-01-08"): True,
        ("b", "2020-01-15"): True,
    }


def test_labelled_dataset_has_metrics_at_the_label_time(spark):
    labels = [("a", day("2020-01-08"), True), ("a", day("2020-01-15"), None), ("b", day("2020-01-08"), False), ("c", day("2020-01-08"), True)]
    labels = spark.createDataFrame(labels, "account_id string, metric_time timestamp_ntz, is_churn boolean")
    values = [("a", 8, 1, 2.0), ("a", 15, 1, 9.0), ("b", 8, 2, 3.0), ("b", 8, 7, 4.0), ("c", 9, 1, 5.0)]
    values = [(account, day(f"2020-01-{d:02}"), name, value) for account, d, name, value in values]
    values = spark.createDataFrame(values, "account_id string, metric_time timestamp_ntz, metric_name_id long, metric_value float")
    names = spark.createDataFrame([(1, "z, \"q\""), (2, "count.b"), (3, "unused")], "metric_name_id long, metric_name string")
    got = churn.labelled_dataset(labels, values, names)
    assert got.columns == ["account_id", "last_metric_time", "count.b", "z, \"q\"", "is_churn"]
    assert sorted(map(tuple, got.collect())) == [
        ("a", day("2020-01-08"), 0.0, 2.0, True),
        ("b", day("2020-01-08"), 3.0, 0.0, False),
    ]
    for clash in ("is_churn", "COUNT.B"):
        renamed = spark.createDataFrame([(1, clash), (2, "count.b")], "metric_name_id long, metric_name string")
        with pytest.raises(ValueError, match="clash|case"):
            churn.labelled_dataset(labels, values, renamed)
    with pytest.raises(ValueError, match="no labelled"):
        churn.labelled_dataset(labels, values.limit(0), names)


def test_labelled_dataset_is_saved_and_read_back(spark, tables):
    got = runs.labelled_churn_dataset(spark, tables["sf0.001"])
    kinds = dict(got.dtypes)
    assert (kinds.pop("account_id"), kinds.pop("last_metric_time"), kinds.pop("is_churn")) == ("string", "timestamp_ntz", "boolean")
    assert set(kinds.values()) == {"double"}
    path = tables["sf0.001"]
    values = f"read_parquet('{path}/metric_values.parquet') JOIN read_parquet('{path}/metric_names.parquet') USING (metric_name_id)"
    want = duckdb.sql(f"SELECT DISTINCT account_id, metric_time FROM {values}").fetchall()
    known = reports.churn_label(spark, path).where("is_churn is not null").collect()
    label = {(r["account_id"], r["metric_time"]): r["is_churn"] for r in known}
    rows = {(r["account_id"], r["last_metric_time"]): r["is_churn"] for r in got.collect()}
    assert rows == {key: label[key] for key in want if key in label}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_label_agrees_with_a_range_join(spark, tables, folder):
    con = duckdb.connect()
    log = f"read_parquet('{tables[folder]}/action_log.parquet')"
    want = con.execute(f"""
        WITH d AS (SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-12-31', INTERVAL 7 DAY)) AS m),
        seen AS (SELECT DISTINCT account_id, m FROM {log} JOIN d ON event_time >= m - INTERVAL 90 DAY AND event_time < m),
        later AS (SELECT DISTINCT account_id, m FROM {log} JOIN d ON event_time >= m AND event_time < m + INTERVAL 90 DAY)
        SELECT s.account_id, s.m, CASE WHEN s.m + INTERVAL 90 DAY <= TIMESTAMP '2023-12-31' THEN l.m IS NULL END
        FROM seen s LEFT JOIN later l USING (account_id, m)""").fetchall()
    got = [tuple(r) for r in reports.churn_label(spark, tables[folder]).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_gaps_end_with_a_return_or_last(spark):
    rows = [("a", day("2020-01-01"), 1), ("a", day("2020-01-22"), 1), ("a", day("2020-01-10"), 1), ("b", day("2020-02-05"), 1)]
    values = spark.createDataFrame(rows, "account_id string, metric_time timestamp_ntz, metric_name_id long")
    names = spark.createDataFrame([(1, "count_login")], "metric_name_id long, metric_name string")
    got = sorted(tuple(r) for r in churn.metric_gaps(values, names, "2020-01-01", "2020-02-12", 2).collect())
    assert got == [
        ("a", "count_login", day("2020-01-01"), 2, day("2020-01-22")),
        ("a", "count_login", day("2020-01-22"), 3, None),
    ]


def test_cohorts_keep_equal_values_together(spark):
    rows = [("a", 0.0, True), ("b", 0.0, False), ("c", 1.0, True), ("d", 5.0, False), ("e", None, True), ("f", 2.0, None)]
    data = spark.createDataFrame(rows, "account_id string, count_login double, is_churn boolean")
    got = sorted(tuple(r) for r in churn.churn_rate_by_metric(data, 4).collect())
    assert got == [
        ("count_login", 1, 2, 0.0, 0.0, 0.0, 0.5),
        ("count_login", 3, 1, 1.0, 1.0, 1.0, 1.0),
        ("count_login", 4, 1, 5.0, 5.0, 5.0, 0.0),
    ]


def test_names_collide_in_case_blanks_and_unicode_form(spark):
    raw = spark.createDataFrame([("Login",), ("café",), ("cafe",), ("",), (None,)], "event_type string")
    types = spark.createDataFrame([("login ",), ("café",), ("like",)], "event_type_name string")
    metrics = spark.createDataFrame([("LIKE",)], "metric_name string")
    got = sorted(tuple(r) for r in churn.name_collisions(raw, types, metrics).collect())
    assert got == [
        ("event_type", "Login", False, ["login "]),
        ("event_type", "café", True, ["café"]),
        ("event_type", "café", False, ["café"]),
        ("event_type", "login ", True, ["Login"]),
    ]
