"""Approximate counts and percentiles stay within their stated error of the exact values."""

from __future__ import annotations

import math

import pytest

from retentia.plans import reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_account_count_within_five_percent(spark, tables, folder):
    exact = reports.account_count(spark, tables[folder]).first()[0]
    approx = reports.approx_account_count(spark, tables[folder]).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_metric_coverage(spark, tables, folder):
    exact = {r.metric_name: r for r in reports.metric_coverage(spark, tables[folder]).collect()}
    approx = {r.metric_name: r for r in reports.approx_metric_coverage(spark, tables[folder]).collect()}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        assert abs(a.count_with_metric - e.count_with_metric) <= 0.05 * e.count_with_metric
        assert abs(a.n_account - e.n_account) <= 0.05 * e.n_account
        assert a.pcnt_with_metric == pytest.approx(a.count_with_metric / a.n_account)
        for c in ("avg_value", "min_value", "max_value", "earliest_metric", "last_metric"):
            assert a[c] == e[c]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentiles_rank_error(spark, tables, folder):
    snap = spark.read.parquet(f"{tables[folder]}/churn_snapshot.parquet")
    exact = {r.metric_name: r for r in reports.dataset_stats(spark, tables[folder]).collect()}
    approx = {r.metric_name: r for r in reports.approx_dataset_percentiles(spark, tables[folder]).collect()}
    assert list(exact) == list(approx)
    for name, e in exact.items():
        a = approx[name]
        for c in ("count", "nonzero", "mean", "std", "skew", "min", "max"):
            assert a[c] == e[c] or (a[c] is not None and e[c] is not None and math.isclose(a[c], e[c]))
        col = snap[name].cast("double")
        values = sorted(r[0] for r in snap.select(col).collect() if r[0] is not None)
        n = len(values)
        for q, c in zip((0.01, 0.25, 0.5, 0.75, 0.99), ("1pct", "25pct", "50pct", "75pct", "99pct")):
            v = a[c]
            assert v in values
            at_most = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n
