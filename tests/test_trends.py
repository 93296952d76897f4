"""Level shifts against a search of all divisions, and account trends against exact counts."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from retentia.operators.shifts import metric_level_shifts, stretches
from retentia.plans import reports, runs


def plain_division(values):
    """Tries every division; fewest stretches first, then the earliest shifts."""
    n, variance = len(values), np.var(values)
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = np.split(values, cuts)
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + (k + 1) * 3 * math.log(n) * variance
            found.append((cost, [0, *cuts]))
    best = min(c for c, _ in found)
    return next(d for c, d in found if c <= best * (1 + 1e-9))


def test_short_series_equal_a_search_of_all_divisions():
    rng = np.random.default_rng(2)
    n_shifts = 0
    for _ in range(60):
        n = int(rng.integers(1, 12))
        values = rng.choice([0.0, 1.0, 50.0], n) if rng.random() < 0.5 else np.sort(rng.normal(size=n)) ** 3
        assert stretches(values) == plain_division(values), values
    for n in (12, 13):  # long enough for a shift to pay
        values = np.array([1.0] * (n // 2) + [9.0] * (n - n // 2))
        values[3] += 0.5
        n_shifts += len(plain_division(values)) - 1
        assert stretches(values) == stretches(values * 7e5) == plain_division(values)
    assert n_shifts


def test_planted_shifts_are_found(spark):
    rng = np.random.default_rng(4)
    day = lambda i: dt.datetime(2023, 1, 4) + dt.timedelta(weeks=i)
    level = lambda i: 10.0 if i < 20 else 25.0 if i < 45 else 12.0
    rows = [("a", day(i), level(i) + float(rng.normal())) for i in range(80) for _ in range(3)]
    rows += [("same", day(i), 0.1) for i in range(30)] + [("one", day(5), 2.0)]
    data = spark.createDataFrame(rows, "metric_name string, metric_time timestamp_ntz, metric_value double")
    got = metric_level_shifts(data).orderBy("metric_name", "first_date").collect()
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [
        ("a", day(0), day(19), 20),
        ("a", day(20), day(44), 25),
        ("a", day(45), day(79), 35),
        ("one", day(5), day(5), 1),
        ("same", day(0), day(29), 30),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stretches_hold_every_date_once(spark, tables, folder):
    series = reports.count_metrics_all_types(spark, tables[folder]).select("metric_name", "metric_time").distinct().toPandas()
    got = reports.metric_level_shifts(spark, tables[folder]).toPandas()
    for name, dates in series.groupby("metric_name")["metric_time"]:
        mine = got[got["metric_name"] == name]
        assert [((dates >= r.first_date) & (dates <= r.last_date)).sum() for r in mine.itertuples()] == list(mine["n_date"])
        assert mine["n_date"].sum() == len(dates)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_account_trend_is_within_its_error(spark, tables, folder):
    log = spark.read.parquet(f"{tables[folder]}/action_log.parquet")
    active: dict[dt.date, set] = {}
    for account, day in log.selectExpr("account_id", "to_date(event_time)").distinct().collect():
        active.setdefault(day, set()).add(account)
    rows = runs.active_accounts_trend(spark, tables[folder]).collect()
    assert len({r[0] for r in rows}) == len(rows) == 1461
    for row in rows:
        for days, got in zip((1, 7, 28, 90), row[1:]):
            exact = len(set().union(*(active.get(row[0].date() - dt.timedelta(days=d), ()) for d in range(days))))
            assert abs(got - exact) <= 0.05 * exact
