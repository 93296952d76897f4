"""Edge cases of loading, naming, periods and profiles, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retentia import schemas
from retentia.operators import dataset, ingest, rates
from retentia.sources.csv import read_dataset_csv, write_csv


def raw_rows(spark, rows):
    return spark.createDataFrame(
        [("f.csv", i + 2, *r) for i, r in enumerate(rows)], schemas.RAW_ACTIONS
    )


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([("a", "login")], "account_id string, event_type string")
    with pytest.raises(ValueError, match="event_time"):
        ingest.normalize_actions(df)


def test_required_columns_only_in_any_order(spark):
    df = spark.createDataFrame([("login", "2024-01-01 10:00:00", "007")], "event_type string, event_time string, account_id string")
    rows = ingest.normalize_actions(df).collect()
    assert len(rows) == 1
    assert rows[0].account_id == "007" and rows[0].product_id is None and rows[0].additional_data is None


def test_validity_rules(spark):
    # Made-up delivered rows covering each kind of invalid value.
    rows = [
        ("007", "2024-01-01 10:00:00", "login", "nan", ""),
        ("", "2024-01-01 10:00:00", "login", None, None),
        (None, "2024-01-01 10:00:00", "login", None, None),
        ("a", "2024-01-01 10:00:00", "", None, None),
        ("a", "2024-01-01 10:00:00", None, None, None),
        ("a", "2023-02-30 10:00:00", "login", None, None),
        ("a", "01/02/2024 10:00", "login", None, None),
        ("a", "2024-01-01T10:00", "login ", "SKU-000001", "x"),
        ("a", "2024-01-01 10:00:00.123456", "Login", "", "  "),
        ("a", "2024-01-01", "login", None, None),
        ("a", "2024-01-01 24:00:00", "login", None, None),
        ("a", " 2024-01-01 10:00:00", "login", None, None),
        ("a", "N/A", "login", None, None),
        ("a", None, "login", None, None),
    ]
    raw = raw_rows(spark, rows)
    valid = ingest.normalize_actions(raw).orderBy("line_no").collect()
    assert [r.line_no for r in valid] == [2, 9, 10, 11]
    assert valid[0].account_id == "007" and valid[0].product_id is None and valid[0].additional_data is None
    assert valid[1].event_time == dt.datetime(2024, 1, 1, 10) and valid[1].event_type_name == "login "
    assert valid[2].event_time == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert valid[2].product_id is None and valid[2].additional_data == "  "
    assert valid[3].event_time == dt.datetime(2024, 1, 1)
    reasons = {r.line_no: r.reason for r in ingest.quarantine_invalid_actions(raw).collect()}
    assert reasons == {
        3: "missing_account", 4: "missing_account", 5: "missing_type", 6: "missing_type",
        7: "bad_time", 8: "bad_time", 12: "bad_time", 13: "bad_time", 14: "bad_time", 15: "bad_time",
    }


def test_names_are_exact_and_registered_from_invalid_rows(spark):
    rows = [
        ("a", "2024-01-01 10:00:00", "view", None, None),
        ("a", "2024-01-01 10:00:00", "View", None, None),
        ("b", "bad", "café", None, None),
        ("b", "2024-01-02 10:00:00", "café", None, None),
        ("b", "2024-01-02 10:00:00", "it's", None, None),
        ("b", "2024-01-02 10:00:00", "a/b", None, None),
    ]
    types = spark.createDataFrame([(5, "view")], schemas.ACTION_TYPES)
    reg = ingest.register_action_types(raw_rows(spark, rows), types).collect()
    new = sorted((r.event_type_id, r.event_type_name) for r in reg if r.is_new)
    assert [n for _, n in new] == sorted(["View", "café", "café", "it's", "a/b"])
    assert [i for i, _ in new] == [6, 7, 8, 9, 10]
    deduped = ingest.dedupe_actions(ingest.normalize_actions(raw_rows(spark, rows)))
    assert deduped.count() == 5


def test_case_collision_fails_at_pivot(spark):
    long = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 29), "count_View", 1.0), ("a", dt.datetime(2024, 1, 29), "count_view", 2.0)],
        "account_id string, metric_time timestamp_ntz, metric_name string, metric_value double",
    )
    with pytest.raises(ValueError, match="case"):
        dataset.current_dataset(long, "2024-01-29 00:00:00")


def test_odd_names_survive_pivot_and_csv(spark, tmp_path):
    names = ["count_it's", "count_a.b", "count_a/b"]
    long = spark.createDataFrame(
        [("007", dt.datetime(2024, 1, 29), n, float(i + 1)) for i, n in enumerate(names)],
        "account_id string, metric_time timestamp_ntz, metric_name string, metric_value double",
    )
    wide = dataset.current_dataset(long, "2024-01-29 00:00:00")
    assert wide.columns[2:] == sorted(names)
    write_csv(wide, str(tmp_path / "ds"))
    back = read_dataset_csv(spark, str(tmp_path / "ds"))
    assert back.columns == wide.columns
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in wide.collect()]


def test_periods(spark):
    log = spark.createDataFrame([], schemas.ACTION_LOG)
    types = spark.createDataFrame([(1, "x")], schemas.ACTION_TYPES)
    with pytest.raises(ValueError):
        rates.events_per_account(log, types, "2024-02-01", "2024-01-01")
    with pytest.raises(ValueError):
        rates.events_per_account(log, types, "2024-01-01", "2024-01-01")
    assert rates.events_per_account(log, types, "2024-01-01", "2024-01-29").count() == 0
    assert rates.event_rate_summary(rates.events_per_account(log, types, "2024-01-01", "2024-01-29")).first().pcnt_common is None


def test_empty_metric_table_fails(spark):
    with pytest.raises(ValueError, match="no stored metric"):
        dataset.latest_metric_time(spark.createDataFrame([], schemas.METRIC_VALUES))


@pytest.mark.parametrize(
    "values, std, skew, pcts",
    [
        ([0, 0, 1, 2, 3, 10], 3.777124, 1.957183, [0, 0.25, 1.5, 2.75, 9.65]),
        ([5, 5, 5, 5], 0.0, 0.0, [5, 5, 5, 5, 5]),
        ([1, 2], 0.707107, None, [1.01, 1.25, 1.5, 1.75, 1.99]),
        ([7], None, None, [7, 7, 7, 7, 7]),
    ],
)
def test_profile_statistics(spark, values, std, skew, pcts):
    ds = spark.createDataFrame(
        [(f"a{i}", dt.datetime(2024, 1, 1), float(v)) for i, v in enumerate(values)],
        "account_id string, last_metric_time timestamp_ntz, m double",
    )
    r = dataset.dataset_stats(ds).first()
    assert r["count"] == len(values)
    assert r.std == (None if std is None else pytest.approx(std, abs=1e-6))
    assert r.skew == (None if skew is None else pytest.approx(skew, abs=1e-6))
    assert [r[c] for c in ("1pct", "25pct", "50pct", "75pct", "99pct")] == pytest.approx(pcts)


def test_flags_and_nulls_in_a_saved_dataset(spark, tmp_path):
    path = tmp_path / "ds"
    path.mkdir()
    (path / "part.csv").write_text(
        "account_id,last_metric_time,count_x,is_churn\n"
        "0001,2024-01-29 00:00:00,,True\n"
        "0002,2024-01-29 00:00:00,0,False\n"
        "0003,2024-01-29 00:00:00,3,\n"
    )
    ds = read_dataset_csv(spark, str(path))
    assert [r.account_id for r in ds.orderBy("account_id").collect()] == ["0001", "0002", "0003"]
    stats = {r.metric_name: r for r in dataset.dataset_stats(ds).collect()}
    assert stats["is_churn"]["count"] == 2 and stats["is_churn"].mean == 0.5
    assert stats["count_x"]["count"] == 2
    assert stats["count_x"].nonzero == pytest.approx(200 / 3)
    shape = dataset.dataset_shape(ds).first()
    assert (shape.n_customers, shape.n_columns) == (3, 2)
    assert ds.where(F.col("is_churn").isNull()).count() == 1


def test_extra_time_formats_are_opt_in(spark):
    from retentia.functions.times import US_MONTH_DAY_YEAR

    raw = raw_rows(spark, [
        ("a", "01/02/2024 10:30", "login", None, None),
        ("a", "02/30/2024 10:30", "login", None, None),
        ("a", "2024-01-02 10:30", "login", None, None),
    ])
    assert [r.line_no for r in ingest.normalize_actions(raw).collect()] == [4]
    typed = ingest.normalize_actions(raw, extra_formats=[US_MONTH_DAY_YEAR]).orderBy("line_no").collect()
    assert [(r.line_no, r.event_time) for r in typed] == [
        (2, dt.datetime(2024, 1, 2, 10, 30)),
        (4, dt.datetime(2024, 1, 2, 10, 30)),
    ]
