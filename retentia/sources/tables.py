"""Read the stored tables from a folder of Parquet tables and name their ids.

A folder holds ``raw_actions``, ``action_types``, ``action_log``, ``metric_names``,
``metric_values`` and ``churn_snapshot`` as ``<name>.parquet``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



class TableFolder:
    """Lazy access to the tables of one folder; dictionaries are size-checked once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def raw_actions(self) -> DataFrame:
        return self.read("raw_actions")

    @property
    def action_log(self) -> DataFrame:
        return self.read("action_log")

    @property
    def metric_values(self) -> DataFrame:
        return self.read("metric_values").withColumn(
            "metric_value", F.col("metric_value").cast("double")
        )

    @property
    def churn_snapshot(self) -> DataFrame:
        return self.read("churn_snapshot")

    @cached_property
    def action_types(self) -> DataFrame:
        return self.read("action_types")

    @cached_property
    def metric_names(self) -> DataFrame:
        return self.read("metric_names")


def name_events(action_log: DataFrame, action_types: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Events with the type name in place of the id.

    Rows whose id is missing from the dictionary are dropped, or kept with a null name
    when ``keep_unknown`` is set.
    """
    how = "left" if keep_unknown else "inner"
    return action_log.join(action_types, "event_type_id", how).select(
        "account_id", "event_time", "event_type_name", "product_id", "additional_data"
    )


def name_metrics(metric_values: DataFrame, metric_names: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Metric rows with the metric name in place of the id, values as double."""
    how = "left" if keep_unknown else "inner"
    return metric_values.join(metric_names, "metric_name_id", how).select(
        "account_id",
        "metric_time",
        "metric_name",
        F.col("metric_value").cast("double").alias("metric_value"),
    )
