"""How long customers stay: periods of activity, survival by month, and retention by starting month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import defaults
from ..functions.times import date_lit, days_between, midnight


def active_periods(action_log: DataFrame, end, days: int = 90) -> DataFrame:
    """Per account, stretches of events that follow each other by less than ``days``.

    ``has_ended`` is false where the ``days`` after the last event reach beyond ``end``: the customer may still
    be active. Events are reduced to one row for each account and day first, so the busiest account has no
    more rows to put in order than the history has days.
    """
    silence = F.expr(f"INTERVAL {int(days)} DAYS")
    active_days = (
        action_log.where(F.col("event_time") <= midnight(end))
        .groupBy("account_id", F.to_date("event_time").alias("_day"))
        .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.count("*").alias("_n"))
    )
    by_account = Window.partitionBy("account_id").orderBy("_day")
    returns = F.col("_first") >= F.lag("_last").over(by_account) + silence
    return (
        active_days.withColumn("_returns", F.coalesce(returns, F.lit(False)).cast("int"))
        .withColumn("_period", F.sum("_returns").over(by_account))
        .groupBy("account_id", "_period")
        .agg(F.min("_first").alias("first_event"), F.max("_last").alias("last_event"), F.sum("_n").alias("n_event"))
        .select("account_id", "first_event", "last_event", "n_event", (F.col("last_event") + silence <= midnight(end)).alias("has_ended"))
    )


def customer_lifetime(periods: DataFrame, month_days: int = defaults.DAYS_PER_MONTH) -> DataFrame:
    """Estimated share of customers who stay beyond each month of an active period (Kaplan-Meier).

    A period that hasn't ended counts as at risk up to its age and never as left. Only one row a month is put in order.
    """
    age = F.floor(F.extract(F.lit("DAY"), F.col("last_event") - F.col("first_event")) / month_days).cast("int")
    ages = periods.groupBy(age.alias("month")).agg(F.count("*").alias("n"), F.count_if("has_ended").alias("n_left"))
    months = ages.agg(F.max("month").alias("last")).select(F.explode(F.sequence(F.lit(0), F.col("last"))).alias("month"))
    upto = Window.orderBy("month")
    return (
        months.join(ages, "month", "left")
        .na.fill(0)
        .withColumn("n_at_risk", F.sum("n").over(Window.orderBy(F.desc("month"))))
        .withColumn("survival", F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(upto))
        .select("month", "n_at_risk", "n_left", "survival")
    )


def retention_cohorts(action_log: DataFrame, start, end, month_days: int = defaults.DAYS_PER_MONTH) -> DataFrame:
    """Of the customers who started in the same month, the share active in each later month.

    Months are spans of ``month_days`` from ``start`` that end by ``end``. Accounts whose first event lies
    outside them are left out. Events are reduced to one row for each account and month before anything else.
    """
    n_months = days_between(start, end) // month_days
    month = F.floor(F.date_diff(F.to_date("event_time"), date_lit(start)) / month_days).cast("int")
    active = action_log.select("account_id", month.alias("month")).distinct()
    counts = (
        active.withColumn("cohort", F.min("month").over(Window.partitionBy("account_id")))
        .where((F.col("cohort") >= 0) & (F.col("month") < n_months))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("month_number"))
        .agg(F.count("*").alias("n_active"))
    )
    # Everyone is active in the first month.
    cohorts = counts.where("month_number = 0").select("cohort", F.col("n_active").alias("n_customer"))
    numbers = F.explode(F.sequence(F.lit(0), n_months - 1 - F.col("cohort")))
    return (
        cohorts.withColumn("month_number", numbers)
        .join(counts, ["cohort", "month_number"], "left")
        .na.fill(0, ["n_active"])
        .select(
            F.date_add(date_lit(start), F.col("cohort") * month_days).cast("timestamp_ntz").alias("cohort_start"),
            "month_number",
            "n_customer",
            "n_active",
            (F.col("n_active") / F.col("n_customer")).alias("retention"),
        )
    )
