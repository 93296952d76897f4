"""Metric rows laid out as columns, for thousands of metrics."""

from __future__ import annotations

import random

from retentia.operators.dataset import current_dataset

LATEST = "2024-01-03 00:00:00"


def test_thousands_of_metrics_become_columns(spark):
    rng = random.Random(1)
    names = [f"m.{i:04}" for i in range(2000)]
    cells = {(f"a{a}", n): rng.random() for a in range(300) for n in rng.sample(names, 20)}
    cells |= {("a0", n): 1.5 for n in names}
    data = spark.createDataFrame([(a, n, v) for (a, n), v in cells.items()], "account_id string, metric_name string, metric_value double")
    got = current_dataset(data, LATEST)
    assert got.columns == ["account_id", "last_metric_time", *names]
    rows = got.collect()
    assert sorted(r[0] for r in rows) == sorted({a for a, _ in cells})
    for row in rows:
        assert list(row[2:]) == [cells.get((row[0], n), 0.0) for n in names]


def test_repeated_and_missing_values(spark):
    rows = [("1", "a", 1.0), ("1", "a", 2.0), ("1", "b", None), ("2", "b", None), ("3", None, 5.0)]
    data = spark.createDataFrame(rows, "account_id string, metric_name string, metric_value double")
    got = sorted((r[0], r[2], r[3]) for r in current_dataset(data, LATEST).collect())
    assert got == [("1", 1.5, 0.0), ("2", 0.0, 0.0), ("3", 0.0, 0.0)]
