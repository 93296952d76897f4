"""Metrics that say the same thing, and datasets that no longer do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import quote_identifier
from ..plans.workspace import shared_root
from ..schemas import DATASET_KEY_COLUMNS
from .ranks import with_rows_before

_SUMS = "a int, b int, product double, total double, low double, high double, n long"


def _finite_activity(name: str) -> Column:
    """ln(1 + x); missing, negative and infinite values count as 0."""
    value = F.col(quote_identifier(name)).cast("double")
    return F.when((value > 0) & (value < float("inf")), F.log1p(value)).otherwise(0.0)


def metric_correlations(dataset: DataFrame, n_keys: int = len(DATASET_KEY_COLUMNS)) -> DataFrame:
    """Pearson correlation of every two metric columns over all customers, on the scale ln(1 + x).

    ``metric_a`` comes before ``metric_b`` in binary order. The correlation is null if either metric is the
    same for every customer. Each task adds up its customers' products, so only sums are shuffled.
    """
    names = sorted(dataset.columns[n_keys:])
    size = len(names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, total, n = np.zeros((size, size)), np.zeros(size), 0
        low, high = np.full(size, np.inf), np.full(size, -np.inf)
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, size)
                products += x.T @ x
                total, n = total + x.sum(axis=0), n + len(x)
                low, high = np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
        if n:
            a, b = np.triu_indices(size)
            columns = [a.astype("int32"), b.astype("int32"), products[a, b], total[a], low[a], high[a], np.full(len(a), n)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "product", "total", "low", "high", "n"])

    shared_root(dataset.sparkSession)  # a local session without a checkpoint folder gets one
    sums = (
        dataset.select(F.array(*map(_finite_activity, names)).alias("x"))
        .mapInArrow(add, _SUMS)
        .groupBy("a", "b")
        .agg(F.sum("product").alias("product"), F.sum("total").alias("total"), F.min("low").alias("low"),
             F.max("high").alias("high"), F.sum("n").alias("n"))
        .checkpoint()
    )
    spread = F.when(F.col("low") < F.col("high"), F.col("product") - F.col("total") ** 2 / F.col("n"))
    single = lambda key: sums.where("a = b").select(
        F.col("a").alias(key), F.col("total").alias(f"total_{key}"), spread.alias(f"spread_{key}")
    )
    together = F.col("product") - F.col("total_a") * F.col("total_b") / F.col("n")
    name = lambda key: F.element_at(F.array(*map(F.lit, names)), F.col(key) + 1).alias(f"metric_{key}")
    correlation = together / F.sqrt(F.col("spread_a") * F.col("spread_b"))
    bounded = F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
    pairs = sums.where("a < b").select("a", "b", "product", "n").join(single("a"), "a").join(single("b"), "b")
    return pairs.select(name("a"), name("b"), bounded.alias("correlation"))


def metric_groups(correlations: DataFrame, least: float = 0.5) -> list[tuple[str, ...]]:
    """Metrics connected by correlations of at least ``least``, directly or through others; each group is sorted.

    A metric without such a link is a group alone. One that is the same for every customer, so that it has no
    correlation, is in none. Only the links between metrics reach the driver, never customers.
    """
    known = correlations.where("correlation is not null")
    names = known.select(F.explode(F.array("metric_a", "metric_b"))).distinct().collect()
    group = {r[0]: {r[0]} for r in names}
    for a, b in known.where(F.col("correlation") >= least).select("metric_a", "metric_b").collect():
        if group[a] is not group[b]:
            group[a] |= group[b]
            for name in group[b]:
                group[name] = group[a]
    return sorted({tuple(sorted(g)) for g in group.values()})


def group_scores(dataset: DataFrame, groups: list[tuple[str, ...]]) -> DataFrame:
    """One score per customer and group of metrics: the mean of its standardised metrics, standardised again.

    A group is named after its first metric. Metrics are compared on the scale ln(1 + x).
    """
    if not groups:
        return dataset.select("account_id", F.lit("").alias("group_name"), F.lit(0.0).alias("score")).limit(0)
    names = [n for g in groups for n in g]
    found = dataset.agg(*[f(_finite_activity(n)) for n in names for f in (F.avg, F.stddev_samp)]).first()
    standard = {n: (_finite_activity(n) - found[2 * i]) / found[2 * i + 1] for i, n in enumerate(names)}
    means = [sum((standard[n] for n in g[1:]), standard[g[0]]) / len(g) for g in groups]
    spread = dataset.agg(*map(F.stddev_samp, means)).first()
    scores = [F.struct(F.lit(g[0]).alias("group_name"), (m / s).alias("score")) for g, m, s in zip(groups, means, spread)]
    return dataset.select("account_id", F.explode(F.array(*scores)).alias("_one")).select("account_id", "_one.*")


def dataset_drift(saved: DataFrame, current: DataFrame) -> DataFrame:
    """Per metric of either dataset: numbers of values, means, and the largest distance of their distributions.

    The distance is the largest difference between the shares of values up to any number (Kolmogorov-Smirnov).
    Nulls and NaN are left out. A metric that one side lacks has no values there and no distance.
    Values are counted first; only distinct ones are put in order, over all tasks.
    """
    others = (*DATASET_KEY_COLUMNS, "is_churn")

    def values(dataset: DataFrame, side: str) -> DataFrame:
        cell = lambda c: F.struct(F.lit(c).alias("metric_name"), F.col(quote_identifier(c)).cast("double").alias("value"))
        names = [c for c in dataset.columns if c not in others]
        cells = dataset.select(F.explode(F.array(*map(cell, names)))).select("col.*") if names else None
        cells = cells if cells is not None else dataset.sparkSession.createDataFrame([], "metric_name string, value double")
        counts = cells.where("value is not null and not isnan(value)").groupBy("metric_name", "value").agg(F.count("*").alias("n"))
        return counts.withColumn("side", F.lit(side))

    both = values(saved, "saved").union(values(current, "current")).groupBy("metric_name", "value").agg(
        *[F.sum(F.when(F.col("side") == s, F.col("n")).otherwise(0)).alias(f"n_{s}") for s in ("saved", "current")]
    )
    shared_root(both.sparkSession)  # a local session without a checkpoint folder gets one
    both = both.checkpoint()
    mean = lambda n: F.when(F.sum(n) > 0, F.sum(F.when(F.col(n) > 0, F.col("value") * F.col(n))) / F.sum(n))
    sums = both.groupBy("metric_name").agg(
        F.sum("n_saved").alias("all_saved"), F.sum("n_current").alias("all_current"),
        mean("n_saved").alias("mean_saved"), mean("n_current").alias("mean_current"),
    )
    # Shares of both sides at each value; their difference, added up from the lowest value, is that of the distributions.
    ahead = F.col("n_saved") / F.col("all_saved") - F.col("n_current") / F.col("all_current")
    steps = both.join(sums, "metric_name").where("all_saved > 0 and all_current > 0").select("metric_name", "value", ahead.alias("ahead"))
    distances = with_rows_before(steps, "metric_name", "value", "ahead").groupBy("metric_name").agg(
        F.least(F.lit(1.0), F.max(F.abs(F.col("before") + F.col("ahead")))).alias("distance")
    )
    names = sorted({c for d in (saved, current) for c in d.columns if c not in others})
    return (
        both.sparkSession.createDataFrame([(n,) for n in names], "metric_name string")
        .join(sums, "metric_name", "left")
        .join(distances, "metric_name", "left")
        .select("metric_name", F.coalesce("all_saved", F.lit(0)).alias("n_saved"), F.coalesce("all_current", F.lit(0)).alias("n_current"),
                "mean_saved", "mean_current", "distance")
    )
