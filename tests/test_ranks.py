"""Exact percentiles over many tasks equal those of Spark's own aggregate, which keeps all values in one buffer."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retentia.operators.ranks import exact_percentiles

QUANTILES = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def test_percentiles_equal_the_aggregate(spark):
    rng = random.Random(3)
    draw = {
        "one": lambda: 4.5,
        "few": lambda: rng.choice([None, -1.0, 0.0, -0.0, 2.0]),
        "many": lambda: rng.gauss(0, 1e6),
        "odd": lambda: rng.choice([float("inf"), float("-inf"), 1.0, 1e300]),
        "none": lambda: None,
    }
    rows = [(name, value()) for name, value in draw.items() for _ in range(1 if name == "one" else 3001)]
    data = spark.createDataFrame(rows, "name string, value double")
    got = {r[0]: r[1] for r in exact_percentiles(data, "name", "value", QUANTILES).collect()}
    want = {r[0]: r[1] for r in data.groupBy("name").agg(F.percentile("value", QUANTILES)).collect() if r[1]}
    assert got.keys() == want.keys() == draw.keys() - {"none"}
    for name in want:
        assert all(a == b or abs(a - b) <= 1e-12 * abs(b) for a, b in zip(got[name], want[name])), name


def test_no_rows(spark):
    data = spark.createDataFrame([], "name string, value double")
    assert exact_percentiles(data, "name", "value", QUANTILES).collect() == []
