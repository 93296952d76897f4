"""Correlations of metrics and drift of datasets against plain numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from retentia.operators.similarity import dataset_drift, metric_correlations
from retentia.plans import reports

KEYS = ["account_id", "last_metric_time"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlations_equal_numpy(spark, tables, folder):
    data = reports.current_dataset(spark, tables[folder]).toPandas()
    names = sorted(data.columns[2:])
    x = np.log1p(np.maximum(data[names].to_numpy(float), 0))
    rows = reports.metric_correlations(spark, tables[folder]).collect()
    assert sorted((r[0], r[1]) for r in rows) == [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    for a, b, got in rows:
        u, v = x[:, names.index(a)], x[:, names.index(b)]
        if np.ptp(u) == 0 or np.ptp(v) == 0:
            assert got is None
        else:
            assert got == pytest.approx(np.corrcoef(u, v)[0, 1], abs=1e-9)


def test_constant_and_odd_values_have_a_defined_correlation(spark):
    rows = [("1", 0, 1.0, 5.0, math.nan), ("2", 0, 3.0, 5.0, -4.0), ("3", 0, 9.0, 5.0, math.inf), ("4", 0, 9.0, 5.0, 2.0)]
    data = spark.createDataFrame(rows, "account_id string, last_metric_time int, `b.c` double, same double, a double")
    got = {(r[0], r[1]): r[2] for r in metric_correlations(data).collect()}
    want = np.corrcoef(np.log1p([1, 3, 9, 9]), np.log1p([0, 0, 0, 2]))[0, 1]
    assert got == {("a", "b.c"): pytest.approx(want), ("a", "same"): None, ("b.c", "same"): None}
    assert {r[2] for r in metric_correlations(data.limit(0)).collect()} <= {None}


def plain_distance(u, v):
    points = np.concatenate([u, v])
    share = lambda w: np.searchsorted(np.sort(w), points, side="right") / len(w)
    return np.abs(share(u) - share(v)).max()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_equals_numpy(spark, tables, folder):
    saved = spark.read.parquet(f"{tables[folder]}/churn_snapshot.parquet").toPandas().drop(columns=[*KEYS, "is_churn"])
    current = reports.current_dataset(spark, tables[folder]).toPandas().drop(columns=KEYS)
    rows = reports.dataset_drift(spark, tables[folder]).collect()
    assert sorted(r[0] for r in rows) == sorted({*saved.columns, *current.columns})
    for name, n_saved, n_current, mean_saved, mean_current, distance in rows:
        u, v = (d[name].dropna().to_numpy(float) if name in d else np.array([]) for d in (saved, current))
        assert (n_saved, n_current) == (len(u), len(v))
        for values, mean in ((u, mean_saved), (v, mean_current)):
            assert mean == (pytest.approx(values.mean()) if len(values) else None)
        assert distance == (pytest.approx(plain_distance(u, v), abs=1e-12) if len(u) and len(v) else None)


def test_a_dataset_has_no_distance_to_itself(spark, tables):
    data = spark.read.parquet(f"{tables['odd']}/churn_snapshot.parquet")
    assert {r["distance"] for r in dataset_drift(data, data).collect()} == {0.0}
