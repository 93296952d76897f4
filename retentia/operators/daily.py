"""Daily event series and their checks: summary, outliers, gaps and silent periods.

The all-types operators group by ``event_type_name``; the one-type operators run the same
plan on one series and drop the name. A daily series has one row per calendar day, so its
size depends on the period, not on the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import defaults
from ..functions.times import check_period, midnight
from .periods import day_sequence, in_days, single_spine, spine

SERIES = "event_type_name"


def daily_counts(events: DataFrame, start, end, by: tuple[str, ...] = ()) -> DataFrame:
    """Non-zero daily counts: ``(*by, event_date, n_event)``, the whole end day included."""
    return (
        in_days(events, "event_time", start, end)
        .groupBy(*by, F.to_date("event_time").cast("timestamp_ntz").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_event"))
    )


def events_per_day(spark: SparkSession, events: DataFrame, start, end) -> DataFrame:
    """Zero-filled daily count of the given events (already restricted to one type)."""
    check_period(start, end, allow_equal=True)
    days = single_spine(spark, day_sequence(start, end), "event_date")
    counts = daily_counts(events, start, end)
    return days.join(counts, "event_date", "left").select(
        "event_date", F.coalesce("n_event", F.lit(0)).cast("bigint").alias("n_event")
    )


def events_per_day_all_types(events: DataFrame, type_names: DataFrame, start, end) -> DataFrame:
    """Zero-filled daily counts of every type in ``type_names``, types without events included.

    ``events`` carries ``event_type_name``. The spine is the type list expanded by the day
    sequence; the non-zero counts are aggregated first and joined to it.
    """
    check_period(start, end, allow_equal=True)
    days = spine(type_names.select(SERIES).distinct(), day_sequence(start, end), "event_date")
    counts = daily_counts(events, start, end, by=(SERIES,))
    return days.join(counts, [SERIES, "event_date"], "left").select(
        SERIES, "event_date", F.coalesce("n_event", F.lit(0)).cast("bigint").alias("n_event")
    )


def _with_series(daily: DataFrame) -> tuple[DataFrame, bool]:
    if SERIES in daily.columns:
        return daily, True
    return daily.withColumn(SERIES, F.lit("")), False


def daily_summary(daily: DataFrame) -> DataFrame:
    """First and last day, day counts and mean, median, max and min per day of each series."""
    series, keyed = _with_series(daily)
    n = F.col("n_event")
    out = series.groupBy(SERIES).agg(
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(n > 0).alias("n_nonzero_days"),
        F.count_if(n == 0).alias("n_zero_days"),
        F.avg(n).alias("mean_per_day"),
        F.percentile(n, F.lit(0.5)).alias("median_per_day"),
        F.max(n).alias("max_per_day"),
        F.min(n).alias("min_per_day"),
    )
    return out if keyed else out.drop(SERIES)


def daily_outliers(daily: DataFrame, factor: float = defaults.IQR_FACTOR) -> DataFrame:
    """Days strictly outside ``[Q1 - f*IQR, Q3 + f*IQR]`` of their series, zero days included.

    Quartiles interpolate linearly at position ``q*(n-1)``. They are one row per series and
    are joined back on the series name.
    """
    series, keyed = _with_series(daily)
    quartiles = series.groupBy(SERIES).agg(
        F.percentile("n_event", F.array(F.lit(0.25), F.lit(0.75))).alias("_q")
    )
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    n = F.col("n_event")
    out = (
        series.join(quartiles, SERIES)
        .where((n < q1 - F.lit(float(factor)) * iqr) | (n > q3 + F.lit(float(factor)) * iqr))
        .select(SERIES, "event_date", "n_event")
    )
    return out if keyed else out.drop(SERIES)


def date_gaps(daily: DataFrame) -> DataFrame:
    """Days with events whose previous day with events lies more than one day back."""
    series, keyed = _with_series(daily)
    w = Window.partitionBy(SERIES).orderBy("event_date")
    active = series.where(F.col("n_event") > 0)
    gap = F.datediff(F.to_date("event_date"), F.to_date(F.lag("event_date").over(w)))
    out = (
        active.select(SERIES, "event_date", gap.cast("int").alias("gap_days"))
        .where(F.col("gap_days") > 1)
    )
    return out if keyed else out.drop(SERIES)


def silent_periods(daily: DataFrame, start, end) -> DataFrame:
    """Maximal runs of zero days, labelled ``whole``, ``leading``, ``trailing`` or ``interior``.

    Consecutive zero days share ``date - row_number``; each run is one group.
    """
    series, keyed = _with_series(daily)
    w = Window.partitionBy(SERIES).orderBy("event_date")
    zeros = series.where(F.col("n_event") == 0).select(
        SERIES,
        "event_date",
        F.date_sub(F.to_date("event_date"), F.row_number().over(w).cast("int")).alias("_run"),
    )
    runs = zeros.groupBy(SERIES, "_run").agg(
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    )
    first, last = F.col("first_day"), F.col("last_day")
    position = (
        F.when((first == midnight(start)) & (last == midnight(end)), F.lit("whole"))
        .when(first == midnight(start), F.lit("leading"))
        .when(last == midnight(end), F.lit("trailing"))
        .otherwise(F.lit("interior"))
    )
    out = runs.select(SERIES, "first_day", "last_day", "n_days", position.alias("position"))
    return out if keyed else out.drop(SERIES)
