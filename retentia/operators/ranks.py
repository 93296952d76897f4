"""Exact ranks and percentiles of very many distinct values, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import shared_root


def with_rows_before(values: DataFrame, group: str, value: str, amount: str) -> DataFrame:
    """Add ``before``, the ``amount`` of all smaller values in the group, and ``total``, that of the whole group.

    Each pair of group and value must occur once. Values are sorted over all tasks; what comes before a task's
    part is added up from one row for each part and group. The sorted values are written to the checkpoint
    folder, because the parts must be the same in both steps.
    """
    shared_root(values.sparkSession)  # a local session without a checkpoint folder gets one
    sorted_values = values.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    by_group = Window.partitionBy(group)
    earlier = lambda window, order: window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        sorted_values.groupBy(group, "_part")
        .agg(F.sum(amount).alias("_sum"))
        .select(
            group,
            "_part",
            F.coalesce(F.sum("_sum").over(earlier(by_group, "_part")), F.lit(0)).alias("_parts_before"),
            F.sum("_sum").over(by_group).alias("total"),
        )
    )
    in_part = F.coalesce(F.sum(amount).over(earlier(Window.partitionBy(group, "_part"), value)), F.lit(0))
    return (
        sorted_values.withColumn("_in_part", in_part)
        .join(parts, [group, "_part"])
        .select(*values.columns, (F.col("_parts_before") + F.col("_in_part")).alias("before"), "total")
    )


def exact_percentiles(rows: DataFrame, group: str, value: str, quantiles: Sequence[float]) -> DataFrame:
    """``group`` and ``percentiles``: an array of the group's values at ``q*(n-1)``, interpolated linearly.

    Null values are left out, and so are groups without any other. NaN counts as the largest value.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_n"))
    ranked = with_rows_before(counts, group, value, "_n")
    found = []
    for i, q in enumerate(quantiles):
        place = F.lit(float(q)) * (F.col("total") - 1)
        at = lambda rank: F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("_n")), F.col(value)))
        found += [at(F.floor(place)).alias(f"_low{i}"), at(F.ceil(place)).alias(f"_high{i}"), F.max(place % 1).alias(f"_share{i}")]
    between = [
        F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}")).otherwise(
            (1 - F.col(f"_share{i}")) * F.col(f"_low{i}") + F.col(f"_share{i}") * F.col(f"_high{i}")
        )
        for i in range(len(quantiles))
    ]
    return ranked.groupBy(group).agg(*found).select(group, F.array(*between).alias("percentiles"))
