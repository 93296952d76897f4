"""Weekly trailing-window count metrics and the metric quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import defaults
from ..functions.text import count_metric_name
from ..functions.times import (
    check_period,
    grid_time,
    is_grid_time,
    trailing_window_grid_range,
    trailing_window_time_bounds,
)
from .periods import in_period, single_spine, spine, weekly_sequence

METRIC_COLUMNS = ("account_id", "metric_time", "metric_name", "metric_value")
COVERAGE_COLUMNS = (
    "metric_name",
    "count_with_metric",
    "n_account",
    "pcnt_with_metric",
    "avg_value",
    "min_value",
    "max_value",
    "earliest_metric",
    "last_metric",
)


def window_counts(
    events: DataFrame,
    start,
    end,
    window_days: int = defaults.METRIC_WINDOW_DAYS,
    step_days: int = defaults.METRIC_STEP_DAYS,
    key: str = "metric_name",
) -> DataFrame:
    """Per account, metric and grid date ``m``: events with ``m - window <= time < m``.

    ``events`` has ``account_id``, ``event_time`` and the metric column ``key`` (by default
    ``metric_name``; a numeric id groups faster and is named afterwards). Grid dates are the
    midnights ``start + step*k`` not after ``end``. Events before ``start`` count for the early
    dates. Only non-zero rows are produced.

    Events whose windows are the same are counted together first. Each such count is added where
    its dates begin and taken away after they end, so that a running total over an account's few
    changes gives the value of every date. Events are never repeated for the dates that they count for.
    """
    check_period(start, end, allow_equal=True)
    lo_t, hi_t = trailing_window_time_bounds(start, end, window_days, step_days)
    t = F.col("event_time")
    lo, hi = trailing_window_grid_range(t, start, end, window_days, step_days)
    counted = (
        events.where((t >= lo_t) & (t < hi_t))
        .select("account_id", key, lo.alias("_lo"), hi.alias("_hi"))
        .where(F.col("_lo") <= F.col("_hi"))
        .groupBy("account_id", key, "_lo", "_hi")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    change = lambda k, n: F.struct(k.alias("_k"), n.alias("_n"))
    changes = counted.select(
        "account_id",
        key,
        F.inline(F.array(change(F.col("_lo"), F.col("_n")), change(F.col("_hi") + 1, -F.col("_n")))),
    )
    by_date = Window.partitionBy("account_id", key).orderBy("_k")
    # Of several changes at one date, all but the last are followed by the same date and give no row.
    return (
        changes.select("account_id", key, "_k", F.sum("_n").over(by_date).alias("_n"), F.lead("_k").over(by_date).alias("_next"))
        .where((F.col("_n") > 0) & (F.col("_k") < F.col("_next")))
        .select("account_id", key, "_n", F.explode(F.sequence(F.col("_k"), F.col("_next") - 1)).alias("_k"))
        .select(
            "account_id",
            grid_time(start, F.col("_k"), step_days).alias("metric_time"),
            key,
            F.col("_n").cast("double").alias("metric_value"),
        )
    )


def count_metric(
    action_log: DataFrame,
    type_ids: list[int],
    metric_name: str,
    start,
    end,
    window_days: int = defaults.METRIC_WINDOW_DAYS,
    step_days: int = defaults.METRIC_STEP_DAYS,
) -> DataFrame:
    """Count metric of one event type (given by its ids) under a chosen name."""
    events = action_log.where(F.col("event_type_id").isin(type_ids)).select(
        "account_id", "event_time", F.lit(metric_name).alias("metric_name")
    )
    return window_counts(events, start, end, window_days, step_days)


def count_metrics_for_types(
    action_log: DataFrame,
    types: DataFrame,
    start,
    end,
    window_days: int = defaults.METRIC_WINDOW_DAYS,
    step_days: int = defaults.METRIC_STEP_DAYS,
) -> DataFrame:
    """Count metrics named ``count_<type>`` for every type in ``types`` in one pass.

    ``types`` has ``event_type_id`` and ``event_type_name`` and is small (a dictionary or a
    subset of it). Events are counted under a canonical id per name (the smallest id of that
    name), a number that hashes faster than text, and named after the aggregation.
    """
    canonical = types.groupBy("event_type_name").agg(F.min("event_type_id").alias("_type"))
    id_map = types.select("event_type_id", "event_type_name").join(canonical, "event_type_name").select(
        "event_type_id", "_type"
    )
    events = action_log.select("account_id", "event_time", "event_type_id").join(id_map, "event_type_id")
    counts = window_counts(events, start, end, window_days, step_days, key="_type")
    names = canonical.select("_type", count_metric_name(F.col("event_type_name")).alias("metric_name"))
    return counts.join(names, "_type").select(*METRIC_COLUMNS)


def metric_row_counts(metric_values: DataFrame, metric_names: DataFrame) -> DataFrame:
    """Stored rows per registered metric with at least one row."""
    return (
        metric_values.select("metric_name_id")
        .join(metric_names, "metric_name_id")
        .groupBy("metric_name")
        .agg(F.count(F.lit(1)).alias("n_value"))
    )


def metric_coverage(
    metrics: DataFrame,
    n_account: int,
    start,
    end,
    approximate: float | None = None,
) -> DataFrame:
    """Per metric in the period: accounts covered, their share of ``n_account`` and value ranges.

    ``metrics`` is named (``account_id, metric_time, metric_name, metric_value``). The share is
    a fraction that can exceed 1; null when ``n_account`` is 0. With ``approximate`` set to a
    relative error, distinct accounts are estimated with HyperLogLog++.
    """
    rows = in_period(metrics, "metric_time", start, end)
    if approximate is None:
        covered = F.count_distinct("account_id")
    else:
        covered = F.approx_count_distinct("account_id", approximate / 4.0)
    agg = rows.groupBy("metric_name").agg(
        covered.cast("bigint").alias("count_with_metric"),
        F.avg("metric_value").alias("avg_value"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
        F.min("metric_time").alias("earliest_metric"),
        F.max("metric_time").alias("last_metric"),
    )
    n = F.lit(int(n_account)).cast("bigint")
    return agg.select(
        "metric_name",
        "count_with_metric",
        n.alias("n_account"),
        F.try_divide(F.col("count_with_metric").cast("double"), n.cast("double")).alias(
            "pcnt_with_metric"
        ),
        "avg_value",
        "min_value",
        "max_value",
        "earliest_metric",
        "last_metric",
    )


def _weekly_stats(metrics: DataFrame, start, end, step_days: int, by: tuple[str, ...]) -> DataFrame:
    v = F.col("metric_value").cast("double")
    return (
        metrics.where(is_grid_time(F.col("metric_time"), start, end, step_days))
        .groupBy(*by, F.col("metric_time").alias("calc_date"))
        .agg(
            F.avg(v).alias("avg"),
            F.count(F.lit(1)).alias("n_calc"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        )
    )


def _fill_weeks(frame: DataFrame) -> DataFrame:
    cols = [c for c in frame.columns if c not in ("avg", "n_calc", "min", "max")]
    return frame.select(
        *cols,
        "avg",
        F.coalesce("n_calc", F.lit(0)).cast("bigint").alias("n_calc"),
        "min",
        "max",
    )


def metric_stats_over_time(
    spark: SparkSession,
    metric_rows: DataFrame,
    start,
    end,
    step_days: int = defaults.METRIC_STEP_DAYS,
) -> DataFrame:
    """Weekly average, count, min and max of one metric's rows, empty weeks included.

    Rows match a grid date only when ``metric_time`` equals it exactly.
    """
    check_period(start, end, allow_equal=True)
    weeks = single_spine(spark, weekly_sequence(start, end, step_days), "calc_date")
    stats = _weekly_stats(metric_rows, start, end, step_days, ())
    return _fill_weeks(weeks.join(stats, "calc_date", "left")).select(
        "calc_date", "avg", "n_calc", "min", "max"
    )


def metric_stats_all_metrics(
    metrics: DataFrame,
    metric_names: DataFrame,
    start,
    end,
    step_days: int = defaults.METRIC_STEP_DAYS,
) -> DataFrame:
    """Weekly statistics of every registered metric, registered metrics without rows included."""
    check_period(start, end, allow_equal=True)
    weeks = spine(
        metric_names.select("metric_name").distinct(), weekly_sequence(start, end, step_days), "calc_date"
    )
    stats = _weekly_stats(metrics, start, end, step_days, ("metric_name",))
    return _fill_weeks(weeks.join(stats, ["metric_name", "calc_date"], "left")).select(
        "metric_name", "calc_date", "avg", "n_calc", "min", "max"
    )


def metric_stats_ranges(stats: DataFrame) -> DataFrame:
    """Date range and the ranges of the weekly average, maximum and minimum (nulls skipped)."""
    return stats.agg(
        F.min("calc_date").alias("first_date"),
        F.max("calc_date").alias("last_date"),
        F.min("avg").alias("avg_low"),
        F.max("avg").alias("avg_high"),
        F.min("max").alias("max_low"),
        F.max("max").alias("max_high"),
        F.min("min").alias("min_low"),
        F.max("min").alias("min_high"),
    )


def first_metric(coverage: DataFrame) -> DataFrame:
    """The covered metric that comes first by name in binary order; no row without coverage."""
    return coverage.select("metric_name").orderBy("metric_name").limit(1)


def list_metrics(metric_names: DataFrame) -> DataFrame:
    """Registered names with their position in id order (a dictionary-sized window)."""
    w = Window.orderBy("metric_name_id")
    return metric_names.select(F.row_number().over(w).cast("int").alias("rank"), "metric_name")
