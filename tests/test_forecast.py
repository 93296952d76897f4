"""The churn model against a plain Newton solution, and its stored form."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from retentia.operators import forecast
from retentia.operators.forecast import ChurnModel, fit_churn
from retentia.plans import reports, runs


def plain_fit(x, y, penalty=0.005):
    """Features as they are, on the driver alone."""
    x = np.log1p(np.maximum(np.nan_to_num(np.array(x, float)), 0))
    center, scale = x.mean(axis=0), x.std(axis=0, ddof=1)
    keep = x.min(axis=0) < x.max(axis=0)
    z = np.column_stack([np.ones(len(x)), (x[:, keep] - center[keep]) / scale[keep]])
    w, ridge = np.zeros(z.shape[1]), np.full(z.shape[1], 2 * penalty)
    ridge[0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) / len(y) + np.diag(ridge), z.T @ (p - y) / len(y) + ridge * w)
    return w, 1 / (1 + np.exp(-z @ w))


@pytest.fixture(scope="module")
def rows():
    """Made-up customers; a metric may be missing, negative or the same for all."""
    rng = random.Random(8)
    out = []
    for i in range(500):
        a, b = rng.expovariate(0.1), rng.choice([None, 0.0, -3.0, math.nan, 7.0])
        out.append((str(i), a, b, 4.0, rng.random() < 1 / (1 + a)))
    return out


def test_fit_equals_a_plain_newton_solution(spark, rows, tmp_path):
    data = spark.createDataFrame(rows, "account_id string, `a.b` double, b double, same double, is_churn boolean")
    model = fit_churn(data, ["a.b", "b", "same"])
    weights, probabilities = plain_fit([[np.nan if v is None else v for v in r[1:4]] for r in rows], np.array([r[4] for r in rows], float))
    assert model.features == ["a.b", "b"]
    assert np.allclose([model.intercept, *model.weights], weights, atol=1e-6)
    model.save(spark, str(tmp_path / "model"))
    stored = ChurnModel.load(spark, str(tmp_path / "model"))
    got = {r[0]: r[1] for r in data.select("account_id", stored.probability()).collect()}
    assert np.allclose([got[r[0]] for r in rows], probabilities, atol=1e-6)


def test_a_fit_near_another_model_is_the_same_with_fewer_passes(spark, rows, monkeypatch):
    columns = "account_id string, `a.b` double, b double, same double, is_churn boolean"
    names, passes = ["a.b", "b", "same"], []
    slopes = forecast._slopes
    monkeypatch.setattr(forecast, "_slopes", lambda *args: passes.append(1) or slopes(*args))
    earlier = fit_churn(spark.createDataFrame(rows[:450], columns), names)
    passes.clear()
    alone = fit_churn(spark.createDataFrame(rows, columns), names)
    n_alone = len(passes)
    near = fit_churn(spark.createDataFrame(rows, columns), names, near=earlier)
    assert len(passes) - n_alone < n_alone
    assert np.allclose([near.intercept, *near.weights], [alone.intercept, *alone.weights], atol=1e-9)


def test_separable_outcomes_and_no_features_have_a_solution(spark):
    data = spark.createDataFrame([(float(i), i > 5) for i in range(12)], "x double, is_churn boolean")
    weights, _ = plain_fit([[i] for i in range(12)], np.array([i > 5 for i in range(12)], float))
    model = fit_churn(data, ["x"])
    assert np.allclose([model.intercept, *model.weights], weights, atol=1e-6)
    assert fit_churn(data, []).intercept == pytest.approx(0)


@pytest.mark.parametrize("flags", [[True, True], [False, None], []])
def test_one_outcome_is_a_clear_error(spark, flags):
    data = spark.createDataFrame([(1.0, f) for f in flags], "x double, is_churn boolean")
    with pytest.raises(ValueError, match="customers who left and customers who stayed"):
        fit_churn(data, ["x"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_equals_the_plain_fit_on_the_tables(spark, tables, folder):
    past = runs.labelled_churn_dataset(spark, tables[folder]).toPandas()
    now = reports.current_dataset(spark, tables[folder]).toPandas().set_index("account_id")
    features = [c for c in past.columns[2:-1] if c in now.columns]
    x = np.log1p(np.maximum(past[features].to_numpy(float), 0))
    weights, _ = plain_fit(past[features], past["is_churn"].to_numpy(float))
    keep = x.min(axis=0) < x.max(axis=0)
    z = (np.log1p(np.maximum(now[features].to_numpy(float), 0)) - x.mean(axis=0))[:, keep] / x.std(axis=0, ddof=1)[keep]
    want = dict(zip(now.index, 1 / (1 + np.exp(-weights[0] - z @ weights[1:]))))
    got = {r[0]: r[1] for r in runs.churn_forecast_job(spark, tables[folder]).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in got)
