"""Lasting changes in the level of a weekly metric."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cost of another stretch, in variances of the series times the logarithm of its length.
PENALTY = 3.0
#: Divisions count as equally good if their costs differ by less than this share.
TOLERANCE = 1e-9


def stretches(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the stretches of the best division of a series begin; the first is always 0.

    The cost of a division is the sum of squared distances to the mean of each stretch, plus ``penalty``
    times ln(n) variances of the series for each stretch. Of equally good divisions, the one with the fewest
    stretches is taken, then the one that shifts first.
    """
    n = len(values)
    if n < 2 or values.min() == values.max():
        return [0]
    z = (values - values.mean()) / values.std()
    price = penalty * np.log(n)
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (z, z * z))
    begin, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    length = np.maximum(end - begin, 1)
    # cost[i, j]: one stretch over values i to j-1
    cost = squares[None, :] - squares[:, None] - (sums[None, :] - sums[:, None]) ** 2 / length + price
    cost = np.where(end > begin, np.maximum(cost, price), np.inf)
    # best[k][i]: values i to the end in exactly k + 1 stretches. One stretch costs n + price, so that
    # more than 1 + n / price of them never pay.
    best = [cost[:, n]]
    while len(best) < min(n, 2 + int(n / price)):
        best.append((cost + best[-1][None, :]).min(axis=1))
    totals = np.array([b[0] for b in best])
    slack = TOLERANCE * totals.min()
    k = int(np.argmax(totals <= totals.min() + slack))
    limit, spent, found = totals[k] + slack, 0.0, [0]
    while k:
        k -= 1
        ways = spent + cost[found[-1]] + best[k]
        shift = int(np.argmax(ways <= limit))
        spent += cost[found[-1], shift]
        found.append(shift)
    return found


def _levels(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("metric_time", ignore_index=True)
    begin = np.zeros(len(series), int)
    begin[stretches(series["value"].to_numpy(float))] = 1
    grouped = series.groupby(["metric_name", begin.cumsum()])
    return grouped.agg(
        first_date=("metric_time", "min"), last_date=("metric_time", "max"), n_date=("value", "size"), level=("value", "mean")
    ).reset_index(level=0)


def metric_level_shifts(metrics: DataFrame) -> DataFrame:
    """Stretches of dates over which each metric keeps its level: first and last date, number of dates, mean.

    ``metrics`` holds ``metric_name, metric_time, metric_value`` for each account. It is averaged by date before
    any series is divided, so a series is as long as the calendar, however many accounts there are.
    """
    series = metrics.groupBy("metric_name", "metric_time").agg(F.avg(F.col("metric_value").cast("double")).alias("value"))
    return series.groupBy("metric_name").applyInPandas(
        _levels, "metric_name string, first_date timestamp_ntz, last_date timestamp_ntz, n_date int, level double"
    )
