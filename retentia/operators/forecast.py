"""Churn probabilities: a logistic regression on weekly metrics, fitted by sums that Spark adds up."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import quote_identifier
from ..schemas import DATASET_KEY_COLUMNS

#: Weight of the squared coefficients in the loss.
PENALTY = 0.005
#: The fit ends when no coefficient moves by more than this.
TOLERANCE = 1e-10
MAX_STEPS = 100
MODEL_SCHEMA = "position int, feature string, center double, scale double, weight double"


def _activity(name: str) -> Column:
    """ln(1 + x), so that a few very busy accounts don't drown the rest; a missing or negative value counts as 0."""
    value = F.nanvl(F.col(quote_identifier(name)).cast("double"), F.lit(0.0))
    return F.log1p(F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0)))


@dataclass(frozen=True)
class ChurnModel:
    """Features with the mean, deviation and weight of each, and the intercept."""

    features: list[str]
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    intercept: float

    def probability(self) -> Column:
        """Probability that the customer in a dataset's row leaves."""
        total = F.lit(float(self.intercept))
        for name, center, scale, weight in zip(self.features, self.center, self.scale, self.weights):
            total = total + (_activity(name) - float(center)) / float(scale) * float(weight)
        return 1 / (1 + F.exp(-total))

    def weights_for(self, features: list[str], center: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Intercept and weights that give the same forecasts from features standardised in another way."""
        old = {n: (w / s, c) for n, w, s, c in zip(self.features, self.weights, self.scale, self.center)}
        slopes, centers = np.array([old.get(n, (0.0, 0.0)) for n in features], float).reshape(-1, 2).T
        return np.concatenate([[self.intercept + slopes @ (center - centers)], slopes * scale])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of one row a feature; the row without one holds the intercept."""
        rows = [(0, None, None, None, float(self.intercept))]
        columns = zip(self.features, self.center, self.scale, self.weights)
        rows += [(i, n, float(c), float(s), float(w)) for i, (n, c, s, w) in enumerate(columns, 1)]
        spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        first, *rows = spark.read.schema(MODEL_SCHEMA).parquet(path).orderBy("position").collect()
        column = lambda name: np.array([r[name] for r in rows], float)
        names = [r["feature"] for r in rows]
        return cls(names, column("center"), column("scale"), column("weight"), first["weight"])


def _slopes(rows: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss of all rows at some weights, with its gradient and curvature. Each task sends its sums only."""
    size = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, size - 1)
            x = np.column_stack([np.ones(batch.num_rows), x])
            y = batch.column(1).to_numpy(zero_copy_only=False)
            margin = x @ weights
            p = 1 / (1 + np.exp(-margin))
            total[0] += (np.logaddexp(0, margin) - y * margin).sum()
            total[1 : 1 + size] += x.T @ (p - y)
            total[1 + size :] += (x.T @ (x * (p * (1 - p))[:, None])).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "amount"])

    cells = rows.mapInArrow(add, "cell long, amount double").groupBy("cell").agg(F.sum("amount").alias("amount")).toPandas()
    total = np.zeros(1 + size + size * size)
    total[cells["cell"].to_numpy()] = cells["amount"].to_numpy()
    return total[0], total[1 : 1 + size], total[1 + size :].reshape(size, size)


def fit_churn(
    dataset: DataFrame, features: list[str], penalty: float = PENALTY, flag: str = "is_churn", near: ChurnModel | None = None
) -> ChurnModel:
    """Fit the probability of ``flag`` by logistic regression on the given metric columns.

    Metrics become ln(1 + x), standardised over the dataset; those that are constant are left out. The mean
    loss plus ``penalty`` times the squared weights has one minimum, which Newton's method finds in a few
    passes over the rows, each sending one small matrix to the driver. ``dataset`` should be a stored table, because
    every pass reads it. The search begins at the model ``near``, if given: one of similar rows saves passes and leads to
    the same minimum. Rows without a flag are passed over. ``ValueError`` if the others don't hold both outcomes.
    """
    known = dataset.where(F.col(flag).isNotNull())
    outcomes = known.agg(F.count("*").alias("n"), F.count_if(flag).alias("left")).first()
    if not 0 < outcomes["left"] < outcomes["n"]:
        raise ValueError(
            f"learning needs customers who left and customers who stayed; {outcomes['left']} of {outcomes['n']} left"
        )
    measures = [f(_activity(c)) for c in features for f in (F.avg, F.stddev_samp, F.min, F.max)]
    found = np.array(known.agg(*[m.alias(str(i)) for i, m in enumerate(measures)]).first() if measures else [], float)
    center, scale, low, high = found.reshape(-1, 4).T
    varied = low < high
    features = [name for name, keep in zip(features, varied) if keep]
    center, scale = center[varied], scale[varied]
    x = F.array(*[(_activity(n) - float(c)) / float(s) for n, c, s in zip(features, center, scale)]).cast("array<double>")
    rows = known.select(x.alias("x"), F.col(flag).cast("double").alias("y"))
    ridge = np.full(len(features) + 1, 2 * penalty)
    ridge[0] = 0  # the intercept is free
    weights = near.weights_for(features, center, scale) if near else np.zeros(len(ridge))
    step, before = np.zeros(len(ridge)), np.inf
    for _ in range(MAX_STEPS):
        loss, slope, curve = (total / outcomes["n"] for total in _slopes(rows, weights))
        loss += ridge @ weights**2 / 2
        if loss > before + 1e-12:  # too far: go back half the way
            step = step / 2
            weights = weights - step
            continue
        before = loss
        step = -np.linalg.solve(curve + np.diag(ridge), slope + ridge * weights)
        weights = weights + step
        if np.abs(step).max() < TOLERANCE:
            return ChurnModel(features, center, scale, weights[1:], float(weights[0]))
    raise ValueError(f"the fit has not settled after {MAX_STEPS} steps")
