"""Jobs run against a folder of stored tables, each a function of ``(spark, tables_dir)``.

Each run opens a fresh store on the given tables under the session's shared work folder
(``spark.checkpoint.dir``): the tables are read in place and only what the job adds is
written, beside its reports. It returns what the job left behind, read back from storage.
The given tables are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import defaults
from ..operators import backtest, lifetimes, similarity, trend
from ..operators.churn import churn_label, labelled_dataset
from ..operators.dataset import dataset_stats as profile_dataset
from ..operators.forecast import ChurnModel, fit_churn
from ..operators.ingest import quarantine_invalid_actions as invalid_actions
from ..sources.csv import read_dataset_csv, read_report_csv, write_csv
from ..sources.tables import TableFolder, name_metrics
from ..streaming.changelog import read_changelog
from ..streaming.counts import daily_counts_stream, start_to_changelog, weekly_counts_stream
from ..streaming.ingest import start_stream_ingest
from ..streaming.sources import delivery_stream
from . import jobs
from .reports import END, START, count_metrics_all_types, current_dataset
from .store import ChurnStore
from .workspace import fresh_folder


def open_store(spark: SparkSession, tables_dir: str, label: str) -> tuple[ChurnStore, str]:
    """A new store on the folder's tables (read in place, not copied), and a report folder."""
    root = fresh_folder(spark, label)
    return ChurnStore.on_base(spark, f"{root}/store", tables_dir), f"{root}/reports"


def register_action_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the delivery's new type names in a store; returns the stored dictionary."""
    store, _ = open_store(spark, tables_dir, "action-types")
    new = jobs.register_event_types(store, TableFolder(spark, tables_dir).raw_actions)
    marked = new.select("event_type_name", F.lit(True).alias("is_new"))
    return store.event_types().join(marked, "event_type_name", "left").select(
        "event_type_id", "event_type_name", F.coalesce("is_new", F.lit(False)).alias("is_new")
    )


def quarantine_invalid_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the delivery's rows that cannot be loaded to a quarantine table; returns it."""
    path = f"{fresh_folder(spark, 'quarantine')}/quarantine"
    invalid_actions(TableFolder(spark, tables_dir).raw_actions).write.parquet(path)
    return spark.read.parquet(path)


def dataset_stats(spark: SparkSession, tables_dir: str, name: str = "churn_snapshot") -> DataFrame:
    """Profile the saved dataset and write the statistics as headed CSV named after it."""
    path = f"{fresh_folder(spark, 'profile')}/{name}_summarystats"
    write_csv(profile_dataset(TableFolder(spark, tables_dir).churn_snapshot), path, single_file=True)
    types = {c: "double" for c in ("nonzero", "mean", "std", "skew", "min", "1pct", "25pct", "50pct", "75pct", "99pct", "max")}
    types["count"] = "bigint"
    return read_report_csv(spark, path, types)


def ingest_action_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``raw_actions`` into the event store; returns the stored events after the load."""
    store, _ = open_store(spark, tables_dir, "ingest")
    report = jobs.ingest_events(store, TableFolder(spark, tables_dir).raw_actions)
    print(f"load: {report}")
    return store.named_events()


def incremental_ingest_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``raw_actions`` one delivery file at a time; returns the stored events afterwards."""
    store, _ = open_store(spark, tables_dir, "ingest-by-file")
    jobs.ingest_by_file(store, TableFolder(spark, tables_dir).raw_actions)
    return store.named_events()


def delivery_update_job(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Load ``raw_actions`` and bring the stored weekly metrics up to date; returns the metrics afterwards."""
    store, _ = open_store(spark, tables_dir, "delivery-update")
    report = jobs.load_and_update_metrics(store, TableFolder(spark, tables_dir).raw_actions, start, end)
    print(f"load: {report}")
    return store.named_metrics()


def register_metric_names(spark: SparkSession, tables_dir: str, start=START, end=END,
                          threshold=defaults.COMMON_EVENT_THRESHOLD) -> DataFrame:
    """Register the count metric names of the common types; returns the stored dictionary."""
    store, _ = open_store(spark, tables_dir, "metric-names")
    common = store.stage(jobs.common_types_by_rate(store.events(), store.event_types(), start, end, threshold))
    registered = jobs.register_metric_names(store, common)
    return store.stage(registered)


def metric_build_job(spark: SparkSession, tables_dir: str, start=START, end=END,
                     threshold=defaults.COMMON_EVENT_THRESHOLD, skip_calculation=False,
                     coverage_only=False, metric_name=None) -> DataFrame:
    """Compute and append count metrics, report row counts, coverage and one trend.

    Returns the metric store after the run.
    """
    store, out = open_store(spark, tables_dir, "metric-build")
    if not skip_calculation:
        n = jobs.build_metrics(store, start, end, threshold)
        print(f"metric rows added: {n}")
    jobs.metric_reports(store, start, end, out, metric_name, coverage_only)
    return store.named_metrics()


def refresh_stale_metrics(spark: SparkSession, tables_dir: str, start=START, end=END,
                          threshold=defaults.COMMON_EVENT_THRESHOLD) -> DataFrame:
    """Recompute the common count metrics and replace the slices they cover."""
    store, _ = open_store(spark, tables_dir, "metric-refresh")
    jobs.refresh_metrics(store, start, end, threshold)
    return store.named_metrics()


def event_qa_job(spark: SparkSession, tables_dir: str, start=START, end=END,
                 threshold=defaults.COMMON_EVENT_THRESHOLD, event_type=None) -> DataFrame:
    """Event quality reports of the stored events; returns the rate report."""
    t = TableFolder(spark, tables_dir)
    out = fresh_folder(spark, "event-qa")
    result = jobs.event_qa(spark, t.action_log, t.action_types, start, end, out, threshold, event_type)
    return read_report_csv(spark, result.reports["events_per_account_per_month"], dict(result.rates.dtypes))


def metric_qa_job(spark: SparkSession, tables_dir: str, start=START, end=END, metric_name=None,
                  coverage_only=False) -> DataFrame:
    """Metric coverage and the weekly trend of one metric; returns the coverage report."""
    t = TableFolder(spark, tables_dir)
    out = fresh_folder(spark, "metric-qa")
    result = jobs.metric_qa(spark, name_metrics(t.metric_values, t.metric_names), t.action_log, start, end, out,
                            metric_name=metric_name, coverage_only=coverage_only)
    return read_report_csv(spark, result.reports["metric_coverage"], dict(result.coverage.dtypes))


def customer_dataset_job(spark: SparkSession, tables_dir: str, dataset_path=None,
                         lookback_days=defaults.ACTIVE_LOOKBACK_DAYS) -> DataFrame:
    """Build, save and profile the current customer dataset; returns its statistics."""
    t = TableFolder(spark, tables_dir)
    out = fresh_folder(spark, "dataset")
    result = jobs.customer_dataset(spark, out, t.metric_values, t.metric_names, t.action_log,
                                   dataset_path=dataset_path, lookback_days=lookback_days)
    return result.stats


def labelled_churn_dataset(spark: SparkSession, tables_dir: str, start=START, end=END, days=90) -> DataFrame:
    """Save and profile past customers with their metrics and whether they left; returns the dataset."""
    t = TableFolder(spark, tables_dir)
    path = f"{fresh_folder(spark, 'labelled-dataset')}/labelled_churn_dataset"
    write_csv(labelled_dataset(churn_label(t.action_log, start, end, days), t.metric_values, t.metric_names), path)
    jobs.customer_dataset(spark, path, dataset_path=path)
    return read_dataset_csv(spark, path)


def churn_forecast_job(spark: SparkSession, tables_dir: str, start=START, end=END, days=90,
                       lookback_days=defaults.ACTIVE_LOOKBACK_DAYS) -> DataFrame:
    """Learn from past customers who left, store the model, and give current ones a churn probability."""
    t = TableFolder(spark, tables_dir)
    out = fresh_folder(spark, "churn-forecast")
    past = labelled_dataset(churn_label(t.action_log, start, end, days), t.metric_values, t.metric_names)
    past.write.parquet(f"{out}/past_customers")
    current = current_dataset(spark, tables_dir, lookback_days)
    features = [c for c in past.columns[2:-1] if c in current.columns]
    fit_churn(spark.read.parquet(f"{out}/past_customers"), features).save(spark, f"{out}/model")
    model = ChurnModel.load(spark, f"{out}/model")
    return current.select("account_id", model.probability().alias("churn_probability"))


BACKTEST_DATES = ("2022-01-05", "2022-07-06", "2023-01-04", "2023-07-05")


def churn_backtest_job(spark: SparkSession, tables_dir: str, test_dates=BACKTEST_DATES, start=START, end=END, days=90) -> DataFrame:
    """Forecast churn on past dates from what was known then, write each forecast, and report how good they were."""
    out = fresh_folder(spark, "churn-backtest")
    labels = churn_label(TableFolder(spark, tables_dir).action_log, start, end, days)
    backtest.labelled_features(labels, count_metrics_all_types(spark, tables_dir, start, end)).write.parquet(f"{out}/past_customers")
    past = spark.read.parquet(f"{out}/past_customers")
    model = None
    for date in sorted(test_dates):  # each fit begins where that of the date before ended
        forecasts, model = backtest.forecasts_for(past, date, days, model)
        forecasts.write.mode("append").parquet(f"{out}/forecasts")
    quality = backtest.forecast_quality(spark.read.parquet(f"{out}/forecasts"))
    return backtest.training_sizes(past, test_dates, days).join(quality, "test_date")


def metric_grouping_job(spark: SparkSession, tables_dir: str, least=0.5) -> DataFrame:
    """Write how metrics correlate and which belong together; returns a score per current customer and group."""
    out = fresh_folder(spark, "metric-groups")
    current_dataset(spark, tables_dir).write.parquet(f"{out}/customers")
    customers = spark.read.parquet(f"{out}/customers")
    similarity.metric_correlations(customers).write.parquet(f"{out}/correlations")
    groups = similarity.metric_groups(spark.read.parquet(f"{out}/correlations"), least)
    members = [(g[0], name) for g in groups for name in g]
    spark.createDataFrame(members, "group_name string, metric_name string").coalesce(1).write.parquet(f"{out}/groups")
    return similarity.group_scores(customers, groups)


def customer_lifetime_job(spark: SparkSession, tables_dir: str, end=END, days=90) -> DataFrame:
    """Write the active periods of all accounts; returns the share of customers who stay beyond each month."""
    path = f"{fresh_folder(spark, 'lifetime')}/active_periods"
    lifetimes.active_periods(TableFolder(spark, tables_dir).action_log, end, days).write.parquet(path)
    return lifetimes.customer_lifetime(spark.read.parquet(path))


def active_accounts_trend(spark: SparkSession, tables_dir: str, start=START, end=END, relative_error=0.05) -> DataFrame:
    """Store a summary of each day's accounts; returns how many were active up to each day, approximately."""
    path = f"{fresh_folder(spark, 'accounts-trend')}/daily_accounts"
    trend.daily_accounts(TableFolder(spark, tables_dir).action_log, relative_error).write.parquet(path)
    return trend.active_accounts_trend(spark.read.parquet(path), start, end)


def dataset_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the stored customer dataset as headed CSV and read it back by header name."""
    out = fresh_folder(spark, "dataset-csv")
    write_csv(TableFolder(spark, tables_dir).churn_snapshot, f"{out}/churn_snapshot")
    return read_dataset_csv(spark, f"{out}/churn_snapshot")


def churn_prep_end_to_end(spark: SparkSession, tables_dir: str, start=START, end=END,
                          threshold=defaults.COMMON_EVENT_THRESHOLD,
                          lookback_days=defaults.ACTIVE_LOOKBACK_DAYS) -> DataFrame:
    """Load the delivery, build and store metrics, then build and profile the current dataset."""
    store, out = open_store(spark, tables_dir, "end-to-end")
    t = TableFolder(spark, tables_dir)
    load = jobs.ingest_events(store, t.raw_actions)
    print(f"load: {load}")
    added = jobs.build_metrics(store, start, end, threshold)
    print(f"metric rows added: {added}")
    result = jobs.customer_dataset(spark, out, store.dated_metrics(), store.metric_names(), store.events(),
                                   lookback_days=lookback_days)
    return result.stats


# Streams -----------------------------------------------------------------------------

STREAM_TYPES = ("login", "view_item", "search")
# As a pattern, the path may name one file or a folder of part files; a stream takes both.
RAW_ACTIONS = "raw_actions.parque[t]"


def stream_events_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``raw_actions`` into daily distinct-event counts; returns the final counts."""
    root = fresh_folder(spark, "stream-daily")
    stream = delivery_stream(spark, f"{tables_dir}/{RAW_ACTIONS}")
    query = start_to_changelog(daily_counts_stream(stream), f"{root}/counts", f"{root}/checkpoint")
    query.awaitTermination()
    return read_changelog(spark, f"{root}/counts", ["event_type_name", "event_date"])


def stream_weekly_count_metrics(spark: SparkSession, tables_dir: str, event_types=STREAM_TYPES,
                                start=START, end=END) -> DataFrame:
    """Stream ``raw_actions`` into weekly 28-day counts of fixed types; returns the final metrics."""
    root = fresh_folder(spark, "stream-weekly")
    stream = delivery_stream(spark, f"{tables_dir}/{RAW_ACTIONS}")
    query = start_to_changelog(weekly_counts_stream(stream, list(event_types), start, end),
                               f"{root}/metrics", f"{root}/checkpoint")
    query.awaitTermination()
    return read_changelog(spark, f"{root}/metrics", ["account_id", "metric_time", "metric_name"]).select(
        "account_id", "metric_time", "metric_name", "metric_value"
    )


def stream_ingest_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``raw_actions`` into a store holding the stored tables; returns its events."""
    store, _ = open_store(spark, tables_dir, "stream-ingest")
    stream = delivery_stream(spark, f"{tables_dir}/{RAW_ACTIONS}")
    query = start_stream_ingest(stream, store, f"{store.root}/_checkpoint")
    query.awaitTermination()
    return store.named_events()
