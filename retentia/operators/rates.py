"""Event rates per account and type, the reports built on them, and type life spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import defaults
from ..functions.times import check_period, days_between
from .periods import in_period

RATE_COLUMNS = (
    "event_type_name",
    "n_event",
    "n_account",
    "events_per_account",
    "n_months",
    "events_per_account_per_month",
)


def account_count(action_log: DataFrame, start, end) -> DataFrame:
    """Exact number of distinct accounts with any event in the period (unknown type ids count)."""
    return in_period(action_log, "event_time", start, end).agg(
        F.count_distinct("account_id").alias("n_account")
    )


def approx_account_count(action_log: DataFrame, start, end, relative_error: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of ``account_count``.

    The sketch is built with a standard error of a quarter of ``relative_error``, so the
    estimate stays within ``relative_error`` of the exact count with high probability. Its
    memory is fixed, whatever the number of accounts.
    """
    rsd = relative_error / 4.0
    return in_period(action_log, "event_time", start, end).agg(
        F.approx_count_distinct("account_id", rsd).cast("bigint").alias("n_account_approx")
    )


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def events_per_account(
    action_log: DataFrame,
    action_types: DataFrame,
    start,
    end,
    days_per_month: int = defaults.DAYS_PER_MONTH,
) -> DataFrame:
    """Per type: events, events per account and per account per month over the period.

    ``n_account`` counts accounts with an event of any type, unknown type ids included, and
    is the same on every row. It is one number, brought to the driver and added as a literal.
    Types without events in the period have no row.
    """
    check_period(start, end)
    events = in_period(action_log, "event_time", start, end)
    n_account = _scalar(events.agg(F.count_distinct("account_id"))) or 0
    n_months = days_between(start, end) / float(days_per_month)
    per_type = (
        events.select("event_type_id")
        .join(action_types, "event_type_id")
        .groupBy("event_type_name")
        .agg(F.count(F.lit(1)).alias("n_event"))
    )
    per_account = F.try_divide(F.col("n_event").cast("double"), F.lit(n_account).cast("double"))
    return per_type.select(
        "event_type_name",
        "n_event",
        F.lit(n_account).cast("bigint").alias("n_account"),
        per_account.alias("events_per_account"),
        F.lit(n_months).cast("double").alias("n_months"),
        (per_account / F.lit(n_months)).alias("events_per_account_per_month"),
    )


def _rate_order():
    return [F.desc("events_per_account_per_month"), F.asc("event_type_name")]


def ranked_rates(rates: DataFrame) -> DataFrame:
    """Rates with ``rank``: position by monthly rate descending, ties by name (binary order).

    ``rates`` has one row per event type, so the unpartitioned window runs on a dictionary-sized
    frame.
    """
    w = Window.orderBy(*_rate_order())
    return rates.select(F.row_number().over(w).cast("int").alias("rank"), *RATE_COLUMNS)


def most_common_events(rates: DataFrame, k: int = defaults.TOP_K) -> DataFrame:
    """The ``k`` types with the highest monthly rate, with their rank."""
    return ranked_rates(rates).where(F.col("rank") <= k)


def least_common_events(rates: DataFrame, k: int = defaults.TOP_K) -> DataFrame:
    """The ``k`` types with the lowest monthly rate, keeping the rank of the descending order."""
    w = Window.orderBy(*_rate_order())
    ranked = rates.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"),
        *RATE_COLUMNS,
    )
    return ranked.where(F.col("rank") > F.col("_n") - k).select("rank", *RATE_COLUMNS)


def common_event_types(rates: DataFrame, threshold: float = defaults.COMMON_EVENT_THRESHOLD) -> DataFrame:
    """Types whose monthly rate per account is strictly above the threshold."""
    return rates.where(F.col("events_per_account_per_month") > F.lit(float(threshold)))


def event_rate_summary(rates: DataFrame, threshold: float = defaults.COMMON_EVENT_THRESHOLD) -> DataFrame:
    """Number of types, number above the threshold and their share in percent (null with no types)."""
    n_types = F.count(F.lit(1))
    n_common = F.count_if(F.col("events_per_account_per_month") > F.lit(float(threshold)))
    return rates.agg(
        n_types.alias("n_types"),
        n_common.alias("n_common"),
        F.try_divide(F.lit(100.0) * n_common, n_types.cast("double")).alias("pcnt_common"),
    )


def event_time_range(action_log: DataFrame) -> DataFrame:
    """Earliest and latest stored event time, whatever the type."""
    return action_log.agg(
        F.min("event_time").alias("min_event_time"), F.max("event_time").alias("max_event_time")
    )


def type_first_last_seen(action_log: DataFrame, action_types: DataFrame) -> DataFrame:
    """Per named type with events: first and last time, events and distinct accounts."""
    return (
        action_log.select("account_id", "event_time", "event_type_id")
        .join(action_types, "event_type_id")
        .groupBy("event_type_name")
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.count(F.lit(1)).alias("n_event"),
            F.count_distinct("account_id").alias("n_account"),
        )
    )
