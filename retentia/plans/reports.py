"""Reports over a folder of stored tables, each a function of ``(spark, tables_dir)``.

The keyword defaults are the usual analysis settings: the period 2020-01-01 to 2023-12-31,
the monthly-rate threshold 0.05, the ``login`` type for daily checks and the weekly metric
grid of the stored metrics (from 2023-07-05). Each function reads only the tables it needs
and returns a lazy DataFrame, except where a small value (a count, a time, a list of names)
must be known to build the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import defaults
from ..operators import churn, daily, dataset, integrity, lifetimes, loads, metrics, rates, shifts, similarity, staleness
from ..operators import ingest as ing
from ..functions.times import ntz_lit
from ..operators.joins import ids_for_name
from ..sources.tables import TableFolder, name_events, name_metrics

START = "2020-01-01"
END = "2023-12-31"
DAILY_TYPE = "login"
TREND_METRIC = "count_login"
TREND_START = "2023-07-05"


def _named_by_type(t: TableFolder) -> DataFrame:
    return t.action_log.select("account_id", "event_time", "event_type_id").join(
        t.action_types, "event_type_id"
    )


def _events_of_type(t: TableFolder, type_name: str) -> DataFrame:
    ids = ids_for_name(t.action_types, "event_type_id", "event_type_name", type_name)
    return t.action_log.where(F.col("event_type_id").isin(ids)).select("account_id", "event_time")


def _n_account(t: TableFolder, start, end) -> int:
    row = rates.account_count(t.action_log, start, end).first()
    return int(row[0]) if row is not None else 0


# Event rates -------------------------------------------------------------------------


def account_count(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return rates.account_count(TableFolder(spark, tables_dir).action_log, start, end)


def approx_account_count(spark, tables_dir, start=START, end=END, relative_error=0.05) -> DataFrame:
    return rates.approx_account_count(TableFolder(spark, tables_dir).action_log, start, end, relative_error)


def events_per_account(spark, tables_dir, start=START, end=END) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return rates.events_per_account(t.action_log, t.action_types, start, end)


def event_rate_summary(spark, tables_dir, start=START, end=END, threshold=defaults.COMMON_EVENT_THRESHOLD):
    return rates.event_rate_summary(events_per_account(spark, tables_dir, start, end), threshold)


def most_common_events(spark, tables_dir, start=START, end=END, k=defaults.TOP_K):
    return rates.most_common_events(events_per_account(spark, tables_dir, start, end), k)


def least_common_events(spark, tables_dir, start=START, end=END, k=defaults.TOP_K):
    return rates.least_common_events(events_per_account(spark, tables_dir, start, end), k)


def common_event_types(spark, tables_dir, start=START, end=END, threshold=defaults.COMMON_EVENT_THRESHOLD):
    return rates.common_event_types(events_per_account(spark, tables_dir, start, end), threshold)


def action_time_range(spark, tables_dir) -> DataFrame:
    return rates.event_time_range(TableFolder(spark, tables_dir).action_log)


def type_first_last_seen(spark, tables_dir) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return rates.type_first_last_seen(t.action_log, t.action_types)


# Daily series ------------------------------------------------------------------------


def events_per_day(spark, tables_dir, event_type=DAILY_TYPE, start=START, end=END) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return daily.events_per_day(spark, _events_of_type(t, event_type), start, end)


def events_per_day_all_types(spark, tables_dir, start=START, end=END) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return daily.events_per_day_all_types(_named_by_type(t), t.action_types, start, end)


def daily_summary(spark, tables_dir, event_type=DAILY_TYPE, start=START, end=END):
    return daily.daily_summary(events_per_day(spark, tables_dir, event_type, start, end))


def daily_summary_all_types(spark, tables_dir, start=START, end=END):
    return daily.daily_summary(events_per_day_all_types(spark, tables_dir, start, end))


def daily_outliers(spark, tables_dir, event_type=DAILY_TYPE, start=START, end=END, factor=defaults.IQR_FACTOR):
    return daily.daily_outliers(events_per_day(spark, tables_dir, event_type, start, end), factor)


def daily_outliers_all_types(spark, tables_dir, start=START, end=END, factor=defaults.IQR_FACTOR):
    return daily.daily_outliers(events_per_day_all_types(spark, tables_dir, start, end), factor)


def date_gaps(spark, tables_dir, event_type=DAILY_TYPE, start=START, end=END):
    return daily.date_gaps(events_per_day(spark, tables_dir, event_type, start, end))


def silent_periods(spark, tables_dir, event_type="search", start=START, end=END):
    return daily.silent_periods(events_per_day(spark, tables_dir, event_type, start, end), start, end)


def silent_periods_all_types(spark, tables_dir, start=START, end=END):
    return daily.silent_periods(events_per_day_all_types(spark, tables_dir, start, end), start, end)


# Count metrics -----------------------------------------------------------------------


def count_metric(spark, tables_dir, event_type=DAILY_TYPE, metric_name=TREND_METRIC, start=START, end=END,
                 window_days=defaults.METRIC_WINDOW_DAYS, step_days=defaults.METRIC_STEP_DAYS):
    t = TableFolder(spark, tables_dir)
    ids = ids_for_name(t.action_types, "event_type_id", "event_type_name", event_type)
    return metrics.count_metric(t.action_log, ids, metric_name, start, end, window_days, step_days)


def common_type_ids(t: TableFolder, start, end, threshold) -> list[int]:
    """Dictionary ids of the common types, read on the driver (a dictionary-sized list).

    As literals they filter the event scan directly, and the rate report is computed once.
    """
    common = rates.common_event_types(rates.events_per_account(t.action_log, t.action_types, start, end), threshold)
    rows = t.action_types.join(common.select("event_type_name"), "event_type_name", "left_semi").collect()
    return sorted(r.event_type_id for r in rows)


def common_count_metrics(spark, tables_dir, start=START, end=END, threshold=defaults.COMMON_EVENT_THRESHOLD,
                         window_days=defaults.METRIC_WINDOW_DAYS, step_days=defaults.METRIC_STEP_DAYS):
    t = TableFolder(spark, tables_dir)
    ids = common_type_ids(t, start, end, threshold)
    types = t.action_types.where(F.col("event_type_id").isin(ids))
    events = t.action_log.where(F.col("event_type_id").isin(ids))
    return metrics.count_metrics_for_types(events, types, start, end, window_days, step_days)


def count_metrics_all_types(spark, tables_dir, start=START, end=END,
                            window_days=defaults.METRIC_WINDOW_DAYS, step_days=defaults.METRIC_STEP_DAYS):
    t = TableFolder(spark, tables_dir)
    return metrics.count_metrics_for_types(t.action_log, t.action_types, start, end, window_days, step_days)


# Metric quality ----------------------------------------------------------------------


def metric_row_counts(spark, tables_dir):
    t = TableFolder(spark, tables_dir)
    return metrics.metric_row_counts(t.metric_values, t.metric_names)


def metric_coverage(spark, tables_dir, start=START, end=END, approximate=None):
    t = TableFolder(spark, tables_dir)
    named = name_metrics(t.metric_values, t.metric_names)
    if approximate is None:
        n_account = _n_account(t, start, end)
    else:
        row = rates.approx_account_count(t.action_log, start, end, approximate).first()
        n_account = int(row[0]) if row is not None else 0
    return metrics.metric_coverage(named, n_account, start, end, approximate)


def approx_metric_coverage(spark, tables_dir, start=START, end=END, relative_error=0.05):
    return metric_coverage(spark, tables_dir, start, end, approximate=relative_error)


def metric_rows_named(t: TableFolder, metric_name: str) -> DataFrame:
    ids = ids_for_name(t.metric_names, "metric_name_id", "metric_name", metric_name)
    return t.metric_values.where(F.col("metric_name_id").isin(ids))


def metric_stats_over_time(spark, tables_dir, metric_name=TREND_METRIC, start=TREND_START, end=END,
                           step_days=defaults.METRIC_STEP_DAYS):
    t = TableFolder(spark, tables_dir)
    return metrics.metric_stats_over_time(spark, metric_rows_named(t, metric_name), start, end, step_days)


def metric_stats_all_metrics(spark, tables_dir, start=TREND_START, end=END, step_days=defaults.METRIC_STEP_DAYS):
    t = TableFolder(spark, tables_dir)
    return metrics.metric_stats_all_metrics(
        name_metrics(t.metric_values, t.metric_names), t.metric_names, start, end, step_days
    )


def metric_stats_ranges(spark, tables_dir, metric_name=TREND_METRIC, start=TREND_START, end=END):
    return metrics.metric_stats_ranges(metric_stats_over_time(spark, tables_dir, metric_name, start, end))


def first_metric(spark, tables_dir, start=START, end=END):
    return metrics.first_metric(metric_coverage(spark, tables_dir, start, end))


def list_metrics(spark, tables_dir):
    return metrics.list_metrics(TableFolder(spark, tables_dir).metric_names)


def metric_level_shifts(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """When the usual level of each weekly count metric changed: tracking changes, partial history."""
    return shifts.metric_level_shifts(count_metrics_all_types(spark, tables_dir, start, end))


# Customer dataset --------------------------------------------------------------------


def latest_metric_time(spark, tables_dir):
    """One row with the newest metric time; ``ValueError`` when no metric is stored."""
    latest = dataset.latest_metric_time(TableFolder(spark, tables_dir).metric_values)
    return spark.range(1).select(ntz_lit(latest).alias("latest_metric_time"))


def active_accounts(spark, tables_dir, lookback_days=defaults.ACTIVE_LOOKBACK_DAYS):
    t = TableFolder(spark, tables_dir)
    return dataset.active_accounts(t.action_log, dataset.latest_metric_time(t.metric_values), lookback_days)


def _latest_long(t: TableFolder, lookback_days):
    latest = dataset.latest_metric_time(t.metric_values)
    active = dataset.active_accounts(t.action_log, latest, lookback_days)
    return dataset.latest_metrics(t.metric_values, t.metric_names, active, latest), latest


def latest_metrics(spark, tables_dir, lookback_days=defaults.ACTIVE_LOOKBACK_DAYS):
    return _latest_long(TableFolder(spark, tables_dir), lookback_days)[0]


def current_dataset(spark, tables_dir, lookback_days=defaults.ACTIVE_LOOKBACK_DAYS):
    t = TableFolder(spark, tables_dir)
    if t.metric_names.limit(1).count() == 0:
        raise ValueError("no registered metric names")
    long, latest = _latest_long(t, lookback_days)
    return dataset.current_dataset(long, latest)


def metric_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each pair of metrics rises and falls together across current customers."""
    return similarity.metric_correlations(current_dataset(spark, tables_dir))


def dataset_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far current customers differ from the saved dataset, metric by metric."""
    return similarity.dataset_drift(TableFolder(spark, tables_dir).churn_snapshot, current_dataset(spark, tables_dir))


def dataset_stats(spark, tables_dir):
    return dataset.dataset_stats(TableFolder(spark, tables_dir).churn_snapshot)


def approx_dataset_percentiles(spark, tables_dir, rank_error=0.01):
    return dataset.dataset_stats(TableFolder(spark, tables_dir).churn_snapshot, approximate_rank_error=rank_error)


def engagement_summary(spark, tables_dir):
    return dataset.engagement_summary(dataset_stats(spark, tables_dir))


def dataset_shape(spark, tables_dir):
    return dataset.dataset_shape(TableFolder(spark, tables_dir).churn_snapshot)


# Integrity and loads -----------------------------------------------------------------


def integrity_check(spark, tables_dir):
    t = TableFolder(spark, tables_dir)
    return integrity.integrity_check(t.action_log, t.action_types, t.metric_values, t.metric_names)


def normalize_actions(spark, tables_dir):
    return ing.normalize_actions(TableFolder(spark, tables_dir).raw_actions)


def quarantine_invalid_actions(spark, tables_dir):
    return ing.quarantine_invalid_actions(TableFolder(spark, tables_dir).raw_actions)


def dedupe_actions(spark, tables_dir):
    return ing.dedupe_actions(ing.normalize_actions(TableFolder(spark, tables_dir).raw_actions))


def register_action_types(spark, tables_dir):
    t = TableFolder(spark, tables_dir)
    return ing.register_action_types(t.raw_actions, t.action_types)


def _stored_named(t: TableFolder) -> DataFrame:
    return name_events(t.action_log, t.action_types)


def load_summary(spark, tables_dir):
    t = TableFolder(spark, tables_dir)
    return loads.load_summary(t.raw_actions, t.action_types, t.action_log, _stored_named(t))


def load_summary_by_file(spark, tables_dir):
    t = TableFolder(spark, tables_dir)
    return loads.load_summary_by_file(t.raw_actions, _stored_named(t))


def stale_metric_audit(spark, tables_dir, start=START, end=END):
    t = TableFolder(spark, tables_dir)
    return staleness.stale_metric_audit(t.metric_values, t.metric_names, t.action_log, t.action_types, start, end)


def stale_metric_keys_after_load(spark, tables_dir, start=START, end=END):
    t = TableFolder(spark, tables_dir)
    added = loads.events_added_by_delivery(t.raw_actions, _stored_named(t))
    return staleness.affected_metric_keys(added, start, end)


# Churn signals -------------------------------------------------------------------------


def churn_label(spark: SparkSession, tables_dir: str, start=START, end=END, days=90) -> DataFrame:
    """Per account and weekly date: did the account leave, having no event in the days after?"""
    return churn.churn_label(TableFolder(spark, tables_dir).action_log, start, end, days)


def active_periods(spark: SparkSession, tables_dir: str, end=END, days=90) -> DataFrame:
    """Stretches of continuous activity of each account, and whether they ended."""
    return lifetimes.active_periods(TableFolder(spark, tables_dir).action_log, end, days)


def retention_cohorts(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Share of the customers of each starting month who are active in each later month."""
    return lifetimes.retention_cohorts(TableFolder(spark, tables_dir).action_log, start, end)


def metric_gaps_per_account(spark: SparkSession, tables_dir: str, start=START, end=END, weeks=4) -> DataFrame:
    """Accounts whose stored weekly metric stops for some weeks, for good or until they return."""
    t = TableFolder(spark, tables_dir)
    return churn.metric_gaps(t.metric_values, t.metric_names, start, end, weeks)


def churn_rate_by_metric(spark: SparkSession, tables_dir: str, groups=10) -> DataFrame:
    """Churn rate of customer groups from lowest to highest value of each saved metric."""
    return churn.churn_rate_by_metric(TableFolder(spark, tables_dir).churn_snapshot, groups)


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event type and metric names that are easily taken for each other."""
    t = TableFolder(spark, tables_dir)
    return churn.name_collisions(t.raw_actions, t.action_types, t.metric_names)
