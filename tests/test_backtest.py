"""Backtests and metric groups against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from retentia.operators.backtest import forecast_quality
from retentia.operators.similarity import metric_groups
from retentia.plans import reports, runs

from .test_forecast import plain_fit


def test_quality_equals_a_count_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = [(d, str(i), float(rng.integers(1, 20)) / 20 + float(rng.choice([0, 3e-10])), bool(rng.random() < 0.3))
            for d in (1, 2) for i in range(150)]
    rows += [(3, str(i), 0.5, True) for i in range(4)]
    got = {r[0]: r for r in forecast_quality(spark.createDataFrame(
        rows, "test_date int, account_id string, churn_probability double, is_churn boolean")).collect()}
    for date in (1, 2):
        gone, stayed = (np.array([r[2] for r in rows if r[0] == date and r[3] is left]) for left in (True, False))
        gap = gone[:, None] - stayed[None, :]
        assert got[date]["auc"] == pytest.approx(((gap > 1e-9) + 0.5 * (np.abs(gap) <= 1e-9)).mean(), abs=1e-12)
        assert got[date]["log_loss"] == pytest.approx(-np.concatenate([np.log(gone), np.log(1 - stayed)]).mean())
    assert got[3]["auc"] is None and got[3]["churn_rate"] == 1


def test_backtest_equals_the_plain_fit(spark, tables):
    date = dt.datetime(2022, 7, 6)
    labels = reports.churn_label(spark, tables["sf0.01"]).where("is_churn is not null").toPandas()
    metrics = reports.count_metrics_all_types(spark, tables["sf0.01"]).toPandas()
    wide = metrics.pivot(index=["account_id", "metric_time"], columns="metric_name", values="metric_value")
    data = labels.join(wide, on=["account_id", "metric_time"]).fillna(0)
    past, test = data[data["metric_time"] + dt.timedelta(90) <= date], data[data["metric_time"] == date]
    x, new = (d[list(wide.columns)].to_numpy(float) for d in (past, test))
    weights, _ = plain_fit(x, past["is_churn"].to_numpy(float))
    x, new = np.log1p(x), np.log1p(new)
    keep = x.min(axis=0) < x.max(axis=0)
    z = ((new - x.mean(axis=0)) / np.where(keep, x.std(axis=0, ddof=1), 1))[:, keep]
    p = 1 / (1 + np.exp(-weights[0] - z @ weights[1:]))
    (row,) = runs.churn_backtest_job(spark, tables["sf0.01"], ["2022-07-06"]).collect()
    assert (row["test_date"], row["n_training"], row["n_customer"]) == (date, len(past), len(test))
    assert row["mean_probability"] == pytest.approx(p.mean(), abs=1e-6)
    left = test["is_churn"].to_numpy(bool)
    assert row["log_loss"] == pytest.approx(-np.log(np.where(left, p, 1 - p)).mean(), abs=1e-6)


def test_groups_are_connected_through_other_metrics(spark):
    pairs = [("a", "b", 0.1), ("a", "c", 0.6), ("b", "c", 0.5), ("a", "d", 0.4), ("a", "same", None)]
    assert metric_groups(spark.createDataFrame(pairs, "metric_a string, metric_b string, correlation double")) == [("a", "b", "c"), ("d",)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_are_standardised_means(spark, tables, folder):
    data = reports.current_dataset(spark, tables[folder]).toPandas().set_index("account_id").drop(columns="last_metric_time")
    x = np.log1p(data.clip(lower=0))
    x = x.loc[:, x.min() < x.max()]
    group = {n: {n} for n in x}
    for a in x:
        for b in x:
            if x[a].corr(x[b]) >= 0.5:
                merged = group[a] | group[b]
                group |= {n: merged for n in merged}
    want = {}
    for members in {tuple(sorted(g)) for g in group.values()}:
        mean = ((x - x.mean()) / x.std())[list(members)].mean(axis=1)
        want |= {(account, members[0]): score for account, score in (mean / mean.std()).items()}
    got = {(r[0], r[1]): r[2] for r in runs.metric_grouping_job(spark, tables[folder]).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-8 for k in got)
