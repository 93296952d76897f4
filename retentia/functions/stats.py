"""Aggregate expressions for column profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def adjusted_skewness(value: Column) -> Column:
    """Bias-adjusted sample skewness ``sqrt(n(n-1))/(n-2) * m3/m2^1.5``.

    Spark's ``skewness`` is the population form ``m3/m2^1.5``. The result is null for fewer
    than three values and 0 when all values are equal.
    """
    n = F.count(value).cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.min(value) == F.max(value), F.lit(0.0))
        .otherwise(F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2))
    )


def nonzero_percent(value: Column) -> Column:
    """Percent of all rows whose value is not 0; a null counts as non-zero."""
    return F.lit(100.0) * F.count_if(~value.eqNullSafe(F.lit(0.0))) / F.count(F.lit(1))
