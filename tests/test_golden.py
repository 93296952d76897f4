"""Ten hand-made delivered rows that sit on every time boundary, run through the whole pipeline.

The rows are made up for the test. Period: 2024-01-01 to 2024-01-29, weekly grid January 1, 8,
15, 22 and 29.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retentia import schemas
from retentia.operators import daily, dataset, metrics, rates
from retentia.plans import jobs
from retentia.plans.store import ChurnStore
from retentia.sources.csv import read_action_csv
from retentia.sources.tables import name_metrics

START, END = "2024-01-01", "2024-01-29"

GOLDEN_CSV = '''account_id,event_time,event_type,product_id,additional_data
a1,2024-01-01 00:00:00,view,p1,first
a1,2024-01-01 00:00:00,view,p2,duplicate key
a1,2024-01-07 23:59:59,view,p1,just before a grid date
a1,2024-01-08 00:00:00,like,,exactly on a grid date
a2,2024-01-20 12:00:00,view,p3,"{""k"": 1, ""j"": 2}"
a2,2024-01-29 00:00:00,view,p3,exactly on the end bound
a2,2024-01-29 09:00:00,view,p3,later on the end day
a3,2023-12-04 00:00:00,view,p1,exactly 28 days before start
a4,2023-12-03 23:59:59,view,p1,one second too early
a5,not-a-time,share,p1,invalid time
'''


def day(d: int, month: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, d)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    (folder / "delivery").mkdir()
    (folder / "delivery" / "golden.csv").write_text(GOLDEN_CSV)
    raw = read_action_csv(spark, str(folder / "delivery"))
    # Arrival order of a single file without a line column: its position in the file.
    raw = raw.withColumn("source_file", F.lit("golden.csv")).withColumn(
        "line_no", F.monotonically_increasing_id() + 2
    )
    raw = spark.createDataFrame(raw.collect(), schemas.RAW_ACTIONS)
    store = ChurnStore.create(
        spark,
        str(folder / "store"),
        spark.createDataFrame([], schemas.ACTION_TYPES),
        spark.createDataFrame([], schemas.ACTION_LOG),
    )
    first = jobs.ingest_events(store, raw)
    second = jobs.ingest_events(store, raw)
    jobs.build_metrics(store, START, END, threshold=0.05)
    return store, first, second


def test_load_counts_and_first_duplicate_wins(golden):
    store, first, second = golden
    assert (first.n_submitted, first.n_added, first.n_stored, first.n_types) == (9, 8, 8, 3)
    assert second.n_added == 0 and second.n_stored == 8 and second.n_types == 3
    kept = store.named_events().where((F.col("account_id") == "a1") & (F.col("event_time") == day(1))).collect()
    assert [r.product_id for r in kept] == ["p1"]
    payload = store.named_events().where(F.col("event_time") == dt.datetime(2024, 1, 20, 12)).first()
    assert payload.additional_data == '{"k": 1, "j": 2}'


def test_type_ids_in_name_order(golden):
    store, _, _ = golden
    ids = {r.event_type_name: r.event_type_id for r in store.event_types().collect()}
    assert ids == {"like": 1, "share": 2, "view": 3}


def test_rates(golden):
    store, _, _ = golden
    got = {tuple(r) for r in rates.events_per_account(store.events(), store.event_types(), START, END).collect()}
    assert got == {("view", 4, 2, 2.0, 1.0, 2.0), ("like", 1, 2, 0.5, 1.0, 0.5)}


@pytest.fixture(scope="module")
def view_series(spark, golden):
    store, _, _ = golden
    views = store.named_events().where(F.col("event_type_name") == "view")
    return daily.events_per_day(spark, views, START, END).cache()


def test_daily_series_counts_the_whole_end_day(view_series):
    rows = {r.event_date: r.n_event for r in view_series.collect()}
    assert len(rows) == 29
    nonzero = {k: v for k, v in rows.items() if v}
    assert nonzero == {day(1): 1, day(7): 1, day(20): 1, day(29): 2}


def test_daily_summary(view_series):
    r = daily.daily_summary(view_series).first()
    assert (r.first_day, r.last_day, r.n_days, r.n_nonzero_days, r.n_zero_days) == (day(1), day(29), 29, 4, 25)
    assert r.mean_per_day == pytest.approx(5 / 29)
    assert (r.median_per_day, r.max_per_day, r.min_per_day) == (0.0, 2, 0)


def test_outliers_gaps_and_silent_periods(view_series):
    outliers = sorted(r.event_date for r in daily.daily_outliers(view_series).collect())
    assert outliers == [day(1), day(7), day(20), day(29)]
    gaps = sorted((r.event_date, r.gap_days) for r in daily.date_gaps(view_series).collect())
    assert gaps == [(day(7), 6), (day(20), 13), (day(29), 9)]
    runs = sorted(tuple(r) for r in daily.silent_periods(view_series, START, END).collect())
    assert runs == [
        (day(2), day(6), 5, "interior"),
        (day(8), day(19), 12, "interior"),
        (day(21), day(28), 8, "interior"),
    ]


def test_count_metrics(golden):
    store, _, _ = golden
    rows = {(r.metric_name, r.account_id, r.metric_time): r.metric_value for r in store.named_metrics().collect()}
    view = {(a, t): v for (n, a, t), v in rows.items() if n == "count_view"}
    like = {(a, t): v for (n, a, t), v in rows.items() if n == "count_like"}
    assert view == {
        ("a3", day(1)): 1.0,
        ("a1", day(8)): 2.0, ("a1", day(15)): 2.0, ("a1", day(22)): 2.0, ("a1", day(29)): 2.0,
        ("a2", day(22)): 1.0, ("a2", day(29)): 1.0,
    }
    assert like == {("a1", day(15)): 1.0, ("a1", day(22)): 1.0, ("a1", day(29)): 1.0}
    names = {r.metric_name: r.metric_name_id for r in store.metric_names().collect()}
    assert names == {"count_view": 1, "count_like": 2}


def test_metric_coverage_can_exceed_one(golden):
    store, _, _ = golden
    cov = {r.metric_name: tuple(r)[1:] for r in metrics.metric_coverage(store.named_metrics(), 2, START, END).collect()}
    assert cov["count_like"] == (1, 2, 0.5, 1.0, 1.0, 1.0, day(15), day(29))
    view = cov["count_view"]
    assert view[:3] == (3, 2, 1.5) and view[3] == pytest.approx(11 / 7) and view[4:] == (1.0, 2.0, day(1), day(29))


def test_weekly_trend_includes_empty_weeks(spark, golden):
    store, _, _ = golden
    named = store.named_metrics()
    like = metrics.metric_stats_over_time(spark, named.where(F.col("metric_name") == "count_like"), START, END)
    rows = sorted(tuple(r) for r in like.collect())
    assert [r[2] for r in rows] == [0, 0, 1, 1, 1]
    assert rows[0][1] is None and rows[1][1] is None
    view = sorted(tuple(r) for r in metrics.metric_stats_over_time(
        spark, named.where(F.col("metric_name") == "count_view"), START, END).collect())
    assert [r[1] for r in view] == [1.0, 2.0, 2.0, 1.5, 1.5]
    assert [r[2] for r in view] == [1, 1, 1, 2, 2]
    off_grid = metrics.metric_stats_over_time(spark, named, "2024-01-02", END).collect()
    assert all(r.n_calc == 0 for r in off_grid)


def test_current_dataset_and_profile(golden):
    store, _, _ = golden
    latest = dataset.latest_metric_time(store.metrics())
    assert latest.startswith("2024-01-29")
    active = sorted(r[0] for r in dataset.active_accounts(store.events(), latest).collect())
    assert active == ["a1", "a2", "a3", "a4"]
    long = dataset.latest_metrics(store.metrics(), store.metric_names(), dataset.active_accounts(store.events(), latest), latest)
    wide = dataset.current_dataset(long, latest)
    assert wide.columns == ["account_id", "last_metric_time", "count_like", "count_view"]
    assert sorted(tuple(r) for r in wide.collect()) == [("a1", day(29), 1.0, 2.0), ("a2", day(29), 0.0, 1.0)]
    stats = {r.metric_name: r for r in dataset.dataset_stats(wide).collect()}
    like = stats["count_like"]
    assert (like["count"], like.nonzero, like.mean, like["min"], like["max"]) == (2, 50.0, 0.5, 0.0, 1.0)
    assert like.std == pytest.approx(0.707107, abs=1e-6) and like.skew is None
    assert [like[c] for c in ("1pct", "25pct", "50pct", "75pct", "99pct")] == pytest.approx([0.01, 0.25, 0.5, 0.75, 0.99])


def test_shorter_lookback_restricts_active_accounts(golden):
    store, _, _ = golden
    latest = dataset.latest_metric_time(store.metrics())
    active = sorted(r[0] for r in dataset.active_accounts(store.events(), latest, lookback_days=25).collect())
    assert active == ["a1", "a2"]


def test_named_metrics_helper(spark, golden):
    store, _, _ = golden
    assert name_metrics(store.metrics(), store.metric_names()).count() == 10
