"""How well churn forecasts would have told leavers from stayers on past dates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import midnight
from .dataset import check_dataset_names, metric_columns
from .forecast import ChurnModel, fit_churn
from .ranks import with_rows_before

#: Forecasts closer than this count as equal.
SAME = 1e-9


def labelled_features(labels: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every known label with its account's metrics at that time as columns; 0 where the account has none."""
    known = labels.where("is_churn is not null")
    names = sorted(r[0] for r in metrics.select("metric_name").distinct().collect())
    keys = ["account_id", "metric_time", "is_churn"]
    check_dataset_names(names, keys)
    return metric_columns(known.join(metrics, keys[:2], "left"), keys, names)


def forecasts_for(past: DataFrame, test_date: str, days: int = 90, near: ChurnModel | None = None) -> tuple[DataFrame, ChurnModel]:
    """Forecast and outcome of each customer on a date, learnt from outcomes known by then, and the model.

    ``past`` comes from :func:`labelled_features` and should be stored. ``ValueError`` if no customer had left, or
    none had stayed, by that date. The fit begins at the model ``near``, such as that of an earlier date.
    """
    date = midnight(test_date)
    training = past.where(F.col("metric_time") + F.expr(f"INTERVAL {int(days)} DAYS") <= date)
    model = fit_churn(training, past.columns[3:], near=near)
    forecasts = past.where(F.col("metric_time") == date).select(
        F.col("metric_time").alias("test_date"), "account_id", model.probability().alias("churn_probability"), "is_churn"
    )
    return forecasts, model


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Per test date: customers, churn rate, mean forecast, log loss, and the share of leaver-stayer pairs in right order.

    Pairs are never formed. Each leaver asks how many stayers have a lower forecast and how many don't have a
    higher one, which follows from running totals over the sorted forecasts.
    """
    p, left = F.col("churn_probability"), F.col("is_churn")
    sums = forecasts.groupBy("test_date").agg(
        F.count("*").alias("n_customer"),
        F.avg(left.cast("double")).alias("churn_rate"),
        F.avg(p).alias("mean_probability"),
        F.avg(-F.log(F.when(left, p).otherwise(1 - p))).alias("log_loss"),
        (F.count_if(left) * F.count_if(~left)).alias("_pairs"),
    )
    point = lambda value, stayers, under, upto: F.struct(
        value.alias("value"), F.lit(stayers).alias("stayers"), F.lit(under).alias("under"), F.lit(upto).alias("upto")
    )
    asked = F.when(left, F.array(point(p - SAME, 0, 1, 0), point(p + SAME, 0, 0, 1))).otherwise(F.array(point(p, 1, 0, 0)))
    points = (
        forecasts.select("test_date", F.explode(asked).alias("_point"))
        .select("test_date", "_point.*")
        .groupBy("test_date", "value")
        .agg(*[F.sum(c).alias(c) for c in ("stayers", "under", "upto")])
    )
    ordered = F.col("under") * F.col("before") + F.col("upto") * (F.col("before") + F.col("stayers"))
    right = with_rows_before(points, "test_date", "value", "stayers").groupBy("test_date").agg((F.sum(ordered) / 2).alias("_right"))
    auc = F.when(F.col("_pairs") > 0, F.col("_right") / F.col("_pairs")).alias("auc")
    return sums.join(right, "test_date").select("test_date", "n_customer", "churn_rate", "mean_probability", "log_loss", auc)


def training_sizes(past: DataFrame, test_dates: Iterable[str], days: int = 90) -> DataFrame:
    """Number of outcomes known by each date: ``test_date, n_training``."""
    known = lambda d: F.count_if(F.col("metric_time") + F.expr(f"INTERVAL {int(days)} DAYS") <= midnight(d))
    sizes = F.array(*[F.struct(midnight(d).alias("test_date"), known(d).alias("n_training")) for d in test_dates])
    return past.agg(sizes.alias("_sizes")).select(F.explode("_sizes").alias("_one")).select("_one.*")
