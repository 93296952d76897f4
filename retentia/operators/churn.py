"""Signals of leaving customers: labels, gaps in weekly metrics, and churn by metric value."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_filled, quote_identifier
from ..functions.times import as_date
from ..schemas import DATASET_KEY_COLUMNS
from .dataset import check_dataset_names, metric_columns
from .ranks import with_rows_before

WEEK = 7


def _grid_time(number: Column, start) -> Column:
    return F.date_add(F.lit(as_date(start)), (number * WEEK).cast("int")).cast("timestamp_ntz")


def churn_label(action_log: DataFrame, start, end, days: int = 90) -> DataFrame:
    """Whether accounts active in the ``days`` before a weekly date have no event in the ``days`` after.

    ``is_churn`` is null where the days after the date reach beyond ``end``. An event at a date's
    midnight belongs to the days after it. Events are first reduced to the first and last active
    day of each account and week, which is all that the dates around them need.
    """
    last = (as_date(end) - as_date(start)).days // WEEK
    day = F.date_diff(F.col("event_time").cast("date"), F.lit(as_date(start)))
    weeks = (
        action_log.select("account_id", day.alias("day"))
        .groupBy("account_id", F.floor(F.col("day") / WEEK).alias("week"))
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
    )
    by_account = Window.partitionBy("account_id").orderBy("week")
    # The dates after this active week, up to the start of the next one, have its last day behind them.
    until = F.least(F.coalesce("next_week", F.lit(last)), F.floor((F.col("last") + days) / WEEK), F.lit(last))
    since = F.greatest(F.col("week") + 1, F.lit(0))
    dates = (
        weeks.withColumns({"next_week": F.lead("week").over(by_account), "next_day": F.lead("first").over(by_account)})
        .where(since <= until)
        .withColumn("date", F.explode(F.sequence(since, until)))
    )
    known = F.col("date") * WEEK + days <= (as_date(end) - as_date(start)).days
    silent = F.col("next_day").isNull() | (F.col("next_day") >= F.col("date") * WEEK + days)
    return dates.select("account_id", _grid_time(F.col("date"), start).alias("metric_time"), F.when(known, silent).alias("is_churn"))


def labelled_dataset(labels: DataFrame, metric_values: DataFrame, metric_names: DataFrame) -> DataFrame:
    """One row for each known label whose account has a named metric at exactly that time.

    Every metric name that occurs becomes a double column, in binary name order; a missing cell
    is 0. ``is_churn`` comes last. ``ValueError`` without any row, or where names clash. The
    names, bounded by the metric dictionary, are collected before the pivot; with a checkpoint
    folder the joined rows are written first, so that the join runs once.
    """
    cells = metric_values.join(metric_names, "metric_name_id").join(
        labels.where("is_churn is not null"), ["account_id", "metric_time"]
    )
    if cells.sparkSession.sparkContext.getCheckpointDir():
        cells = cells.checkpoint()
    names = sorted(r[0] for r in cells.select("metric_name").distinct().collect())
    if not names:
        raise ValueError("no labelled account has a metric at the time of its label")
    check_dataset_names(names, (*DATASET_KEY_COLUMNS, "is_churn"))
    rows = metric_columns(cells, ["account_id", "metric_time", "is_churn"], names)
    return rows.select(
        "account_id", F.col("metric_time").alias("last_metric_time"), *[F.col(quote_identifier(n)) for n in names], "is_churn"
    )


def metric_gaps(metric_values: DataFrame, metric_names: DataFrame, start, end, weeks: int = 4) -> DataFrame:
    """Runs of at least ``weeks`` weekly dates without a value, after a date that has one."""
    last = (as_date(end) - as_date(start)).days // WEEK
    day = F.date_diff(F.col("metric_time").cast("date"), F.lit(as_date(start)))
    present = (
        metric_values.where(F.col("metric_time") == F.col("metric_time").cast("date").cast("timestamp_ntz"))
        .select("account_id", "metric_name_id", day.alias("day"))
        .where((F.col("day") % WEEK == 0) & F.col("day").between(0, last * WEEK))
        .select("account_id", "metric_name_id", (F.col("day") / WEEK).cast("int").alias("date"))
        .distinct()
    )
    following = F.lead("date").over(Window.partitionBy("account_id", "metric_name_id").orderBy("date"))
    gaps = present.withColumn("next", following).withColumn(
        "n_weeks", (F.coalesce("next", F.lit(last + 1)) - F.col("date") - 1).cast("int")
    )
    return (
        gaps.where(F.col("n_weeks") >= weeks)
        .join(metric_names, "metric_name_id")
        .select(
            "account_id",
            "metric_name",
            _grid_time(F.col("date"), start).alias("last_present"),
            "n_weeks",
            _grid_time(F.col("next"), start).alias("returned"),
        )
    )


def churn_rate_by_metric(dataset: DataFrame, groups: int = 10, flag: str = "is_churn") -> DataFrame:
    """Churn rate of customer cohorts from lowest to highest value, for every metric of a dataset.

    A row's cohort follows from the share of rows with a smaller value, so equal values stay
    together. Rows are counted by value first; only distinct values are put in order, over all tasks.
    """
    metrics = [c for c in dataset.columns if c not in (*DATASET_KEY_COLUMNS, flag)]
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("metric_name"), F.nanvl(F.col(quote_identifier(c)).cast("double"), F.lit(None)).alias("value"))
            for c in metrics
        ]
    )
    values = (
        dataset.select(F.col(flag).alias("left"), F.explode(cells).alias("cell"))
        .select("left", "cell.*")
        .where("left is not null and value is not null")
        .groupBy("metric_name", "value")
        .agg(F.count("*").alias("n"), F.count_if("left").alias("n_left"))
    )
    cohort = (F.floor(F.col("before") * groups / F.col("total")) + 1).cast("int")
    return (
        with_rows_before(values, "metric_name", "value", "n").withColumn("cohort", cohort)
        .groupBy("metric_name", "cohort")
        .agg(
            F.sum("n").alias("n_customer"),
            F.min("value").alias("min_value"),
            (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("avg_value"),
            F.max("value").alias("max_value"),
            (F.sum("n_left") / F.sum("n")).alias("churn_rate"),
        )
    )


@F.pandas_udf(T.StringType())
def comparable(names: pd.Series) -> pd.Series:
    """Names without outer white space, in folded case and canonical Unicode form."""
    form = lambda text: unicodedata.normalize("NFD", text)
    return names.map(lambda name: form(form(name.strip()).casefold()))


def name_collisions(raw: DataFrame, action_types: DataFrame, metric_names: DataFrame) -> DataFrame:
    """Names of one kind that differ only in case, outer white space or Unicode form."""
    of = lambda df, column, kind, stored: df.select(
        F.lit(kind).alias("kind"), F.col(column).alias("name"), F.lit(stored).alias("stored")
    )
    names = (
        of(raw, "event_type", "event_type", False)
        .union(of(action_types, "event_type_name", "event_type", True))
        .union(of(metric_names, "metric_name", "metric", True))
        .where(is_filled(F.col("name")))
        .groupBy("kind", "name")
        .agg(F.max("stored").alias("is_stored"))
        .withColumn("key", comparable("name"))
    )
    alike = names.groupBy("kind", "key").agg(F.collect_list(F.struct("name", "is_stored")).alias("all"))
    return (
        alike.where(F.size("all") > 1)
        .select("kind", "all", F.explode("all").alias("one"))
        .select("kind", "one.*", F.array_sort(F.array_except("all.name", F.array("one.name"))).alias("collides_with"))
    )
