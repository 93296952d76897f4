"""Stored count metrics against the events: audits, affected keys and refresh slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import defaults
from ..functions.text import count_metric_name
from ..functions.times import grid_time, is_grid_time, trailing_window_grid_range
from .metrics import window_counts


def count_metric_dictionary(metric_names: DataFrame, action_types: DataFrame) -> DataFrame:
    """Registered metrics named ``count_<T>`` for a type ``T`` in the event dictionary."""
    return metric_names.join(
        action_types.select(
            "event_type_id", "event_type_name", count_metric_name(F.col("event_type_name")).alias("metric_name")
        ),
        "metric_name",
    ).select("metric_name_id", "metric_name", "event_type_id", "event_type_name")


def stale_metric_audit(
    metric_values: DataFrame,
    metric_names: DataFrame,
    action_log: DataFrame,
    action_types: DataFrame,
    start,
    end,
    window_days: int = defaults.METRIC_WINDOW_DAYS,
    step_days: int = defaults.METRIC_STEP_DAYS,
) -> DataFrame:
    """Stored and recomputed count metrics on every audited (metric, grid date).

    Audited dates of a metric are the grid dates holding at least one stored row of it. The
    recomputation runs once over the events of the audited types, is limited to the audited
    pairs by a join with that small set, and a full outer join on the metric key labels each
    row ``same``, ``changed``, ``missing`` or ``extra``.
    """
    audited_metrics = count_metric_dictionary(metric_names, action_types)
    stored = (
        metric_values.where(is_grid_time(F.col("metric_time"), start, end, step_days))
        .join(audited_metrics.select("metric_name_id", "metric_name"), "metric_name_id")
        .select(
            "account_id", "metric_time", "metric_name", F.col("metric_value").cast("double").alias("stored_value")
        )
    )
    pairs = stored.select("metric_name", "metric_time").distinct()
    # Only events that some audited window can hold are read.
    first, last = pairs.agg(F.min("metric_time").cast("string"), F.max("metric_time").cast("string")).first()
    time = F.col("event_time")
    near = (time >= F.lit(first).cast("timestamp_ntz") - F.make_dt_interval(F.lit(window_days))) & (
        time <= F.lit(last).cast("timestamp_ntz") + F.make_dt_interval(F.lit(1))
    )
    events = action_log.select("account_id", "event_time", "event_type_id").where(near).join(
        audited_metrics.select("event_type_id", "metric_name"), "event_type_id"
    )
    recomputed = (
        window_counts(events, start, end, window_days, step_days)
        .join(pairs, ["metric_name", "metric_time"], "left_semi")
        .withColumnRenamed("metric_value", "recomputed_value")
    )
    both = stored.join(recomputed, ["account_id", "metric_time", "metric_name"], "full")
    s, r = F.col("stored_value"), F.col("recomputed_value")
    status = (
        F.when(s.isNotNull() & r.isNotNull() & (s == r), F.lit("same"))
        .when(s.isNotNull() & r.isNotNull(), F.lit("changed"))
        .when(r.isNotNull(), F.lit("missing"))
        .otherwise(F.lit("extra"))
    )
    return both.select("account_id", "metric_time", "metric_name", "stored_value", "recomputed_value", status.alias("status"))


def affected_metric_keys(
    added: DataFrame,
    start,
    end,
    window_days: int = defaults.METRIC_WINDOW_DAYS,
    step_days: int = defaults.METRIC_STEP_DAYS,
) -> DataFrame:
    """Per (account, grid date, ``count_<type>``): the added events whose window covers it."""
    t = F.col("event_time")
    lo, hi = trailing_window_grid_range(t, start, end, window_days, step_days)
    assigned = (
        added.select(
            "account_id", count_metric_name(F.col("event_type_name")).alias("metric_name"), lo.alias("_lo"), hi.alias("_hi")
        )
        .where(F.col("_lo") <= F.col("_hi"))
        .select("account_id", "metric_name", F.explode(F.sequence("_lo", "_hi")).alias("_k"))
    )
    return assigned.groupBy("account_id", "metric_name", "_k").agg(F.count(F.lit(1)).alias("n_added_events")).select(
        "account_id", grid_time(start, F.col("_k"), step_days).alias("metric_time"), "metric_name", "n_added_events"
    )


def replace_covered(stored_named: DataFrame, run: DataFrame, run_names: list[str], start, end, step_days: int) -> DataFrame:
    """The metric store after replacing every (computed name, grid date) slice by the run's rows.

    A stored row is covered when its name is one the run computes and its time is a grid
    date; covered rows are dropped whether or not the run recomputed them.
    """
    covered = F.col("metric_name").isin(run_names) & is_grid_time(F.col("metric_time"), start, end, step_days)
    kept = stored_named.where(~F.coalesce(covered, F.lit(False)))
    return kept.unionByName(run.select(*stored_named.columns))
