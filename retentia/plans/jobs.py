"""End-to-end jobs: load deliveries, event QA, metric build and refresh, metric QA, dataset.

Jobs work on a :class:`~retentia.plans.store.ChurnStore` and write their reports as headed CSV
folders under an output folder. Only small values reach the driver: counts, a few times, the
chosen type or metric, and dictionary-sized name lists.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from .. import defaults
from ..functions.text import count_metric_name, safe_file_part
from ..functions.times import check_period, is_grid_time, ntz_lit, weekly_grid_days
from ..operators.periods import weekly_sequence
from ..operators import daily, dataset, metrics, rates
from ..operators.ingest import (
    dedupe_actions,
    invalid_actions,
    new_names,
    valid_actions,
    with_validity,
)
from ..operators.joins import ids_for_name, possible_matches
from ..operators.loads import added_events
from ..operators.metrics import window_counts
from ..operators.staleness import affected_metric_keys
from ..schemas import EVENT_KEY
from ..sources.csv import read_dataset_csv, read_report_csv, write_csv
from .store import ChurnStore


@dataclass
class LoadReport:
    """What one load submitted and what the store holds afterwards."""

    n_submitted: int
    n_added: int
    n_stored: int
    n_types: int
    n_new_types: int = 0


def _max_id(df: DataFrame, col: str) -> int:
    row = df.agg(F.max(col)).first()
    return int(row[0]) if row is not None and row[0] is not None else 0


# Loading deliveries ------------------------------------------------------------------


def _numbered(store: ChurnStore, names: DataFrame, floor: int, order: Sequence[str] = ("_name",)) -> DataFrame:
    """``names`` with ids (``_id``) that follow ``floor`` without gaps, by default in binary name order.

    Names are sorted over all tasks. Only the number of names in each part of that order is added up in one place.
    """
    placed = store.stage(names.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    # One row for each part of the sort.
    number = (floor + F.col("_before") + place).cast("bigint")
    return placed.join(F.broadcast(parts), "_part").select(number.alias("_id"), *names.columns)


def register_event_types(store: ChurnStore, raw: DataFrame, by_file: bool = False) -> DataFrame:
    """Store every new non-empty type name of a delivery, invalid rows included; returns the new entries.

    New ids follow the largest id in the dictionary and the largest id the event log held when
    the store was created (so an id already used by an unregistered event is never reused), in
    binary name order. With ``by_file``, names are numbered in the order of the files that bring them, and the
    entries say which ``source_file`` that is.
    """
    current = store.event_types()
    added = new_names(raw, "event_type", current, "event_type_name")
    order, entry = ["_name"], [F.col("_id").alias("event_type_id"), F.col("_name").alias("event_type_name")]
    if by_file:
        first = F.min(F.struct(F.isnull("source_file").alias("_no_file"), "source_file")).alias("_first")
        added = added.join(raw.groupBy(F.col("event_type").alias("_name")).agg(first), "_name")
        order, entry = ["_first", "_name"], [*entry, F.col("_first.source_file").alias("source_file")]
    floor = max(_max_id(current, "event_type_id"), store.id_floor("event_type_id"))
    staged = store.stage(_numbered(store, added, floor, order).select(*entry))
    if not staged.isEmpty():
        store.append_event_types(staged)
    return staged


def ingest_events(store: ChurnStore, raw: DataFrame, time_formats=()) -> LoadReport:
    """Load delivered rows: check columns, register types, drop invalid rows, keep the first
    arrival per key and append only keys the store does not hold yet.

    Times are ISO local times; ``time_formats`` accepts more. The delivery is read and parsed
    once. Idempotent: a second run, or a run restarted after a failure, adds nothing more.
    """
    checked, extent = _stage_delivery(store, raw, time_formats)
    added, new_types = _new_events(store, checked, extent)
    return _load_report(store, extent["n"], store.append_events(added), new_types)


def _extent() -> list[Column]:
    """Number, time range and months (a calendar-sized list) of the valid rows among checked ones."""
    time = F.when(F.col("reason").isNull(), F.col("parsed_time"))
    return [
        F.count(time).alias("n"),
        F.min(time).cast("string").alias("first"),
        F.max(time).cast("string").alias("last"),
        F.collect_set(F.date_format(time, "yyyy-MM")).alias("months"),
    ]


def _stage_delivery(store: ChurnStore, raw: DataFrame, time_formats) -> tuple[DataFrame, dict]:
    """The checked rows of a delivery, staged, and their extent, which is found while they are written."""
    extent = Observation()
    return store.stage(with_validity(raw, time_formats).observe(extent, *_extent())), extent.get


def _new_events(
    store: ChurnStore, checked: DataFrame, extent: dict | Row, by_file: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Events of a delivery that the store lacks, and its new types.

    Registers the types and keeps rejected rows apart on the way. With ``by_file``, events and types name the
    ``source_file`` that brings them first. The events are not computed yet: stage them to use them more than once.
    """
    store.recover()
    new_types = register_event_types(store, checked, by_file)
    # Rows already quarantined by an earlier run of the same delivery are not added again; the
    # folder is listed when the plan is made, so appending to it in the same job is safe. Nulls
    # within a struct equal each other, so rows that name no file or line are known again too.
    rejected = invalid_actions(checked)
    row = F.struct(*rejected.columns).alias("_row")
    known = store.quarantine().select(row).distinct()
    store.append_quarantine(rejected.select("*", row).join(known, "_row", "left_anti").drop("_row"))
    typed = valid_actions(checked)
    winners = dedupe_actions(typed)
    if extent["first"] is None:
        stored = store.named_events(keep_unknown=False).where(F.lit(False))
    else:
        # Only the months that the delivery touches are read for the anti join.
        stored = store.events_in_months(sorted(extent["months"]), extent["first"], extent["last"]).join(
            store.event_types(), "event_type_id"
        )
        # Most stored events aren't in the delivery; they are dropped before the anti join shuffles them.
        stored = possible_matches(stored, typed, EVENT_KEY)
    added = added_events(winners, stored, restrict=False)
    with_ids = added.join(store.event_types(), "event_type_name").select(
        "account_id", "event_time", "event_type_id", "product_id", "additional_data", *["source_file"] * by_file
    )
    return with_ids, new_types


def _load_report(store: ChurnStore, n_submitted: int, n_added: int, new_types: DataFrame) -> LoadReport:
    return LoadReport(n_submitted, n_added, store.event_count(), store.event_types().count(), new_types.count())


def ingest_by_file(store: ChurnStore, raw: DataFrame, time_formats=()) -> list[tuple[str | None, LoadReport]]:
    """Load a delivery one file at a time in binary file-name order, committing each file.

    Files already committed are skipped, so a stopped run resumes at the first uncommitted
    file; re-running a committed file would add nothing anyway. The file list is metadata of
    the delivery, not its rows.

    A file adds the events that neither the store nor an earlier file has. That is found for all files in one
    pass, and each file is then committed by itself: a delivery of many small files costs little more than a single large one.
    """
    checked = store.stage(with_validity(raw, time_formats))
    files = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNotNull()).alias("bad")
    ).collect()
    done = store.committed_files()
    # Rows that name no file are loaded last, as one file without a name.
    files = sorted((f for f in files if f.source_file not in done), key=lambda f: (f.source_file is None, f.source_file))
    if not files:
        return []
    waiting = checked.join(store.loads().select("source_file"), "source_file", "left_anti")
    added, new_types = _new_events(store, waiting, waiting.agg(*_extent()).first(), by_file=True)
    added = store.stage(added)
    n_added, n_new_types = (dict(df.groupBy("source_file").count().collect()) for df in (added, new_types))
    n_stored, n_types = store.event_count(), store.event_types().count() - sum(n_new_types.values())
    load = store.deliver_events(added.where("source_file is not null"))
    reports = []
    for name, n, bad in files:
        new, fresh = n_added.get(name, 0), n_new_types.get(name, 0)
        if name is not None:
            store.commit_file(name, n, bad, new, load)
        elif new:
            store.append_events(added.where("source_file is null"))
        n_stored, n_types = n_stored + new, n_types + fresh
        reports.append((name, LoadReport(n - bad, new, n_stored, n_types, fresh)))
    return reports


# Event QA ----------------------------------------------------------------------------


@dataclass
class EventQAResult:
    rates: DataFrame
    event_type: str | None
    reports: dict[str, str]


def event_qa(
    spark: SparkSession,
    action_log: DataFrame,
    action_types: DataFrame,
    start,
    end,
    out_dir: str,
    threshold: float = defaults.COMMON_EVENT_THRESHOLD,
    event_type: str | None = None,
    k: int = defaults.TOP_K,
    factor: float = defaults.IQR_FACTOR,
) -> EventQAResult:
    """Rate report, threshold summary, top and bottom types, then daily checks of one type.

    The type is the given one or the most common. Report names built from it are escaped.
    """
    check_period(start, end)
    written: dict[str, str] = {}

    def save(name: str, df: DataFrame) -> None:
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path, single_file=True)
        written[name] = path

    rate_df = rates.events_per_account(action_log, action_types, start, end)
    save("events_per_account_per_month", rate_df.orderBy(F.desc("events_per_account_per_month"), "event_type_name"))
    # One row for each type: the other reports start from the saved rates, not from the events.
    rate_df = read_report_csv(spark, written["events_per_account_per_month"], dict(rate_df.dtypes))
    save("event_rate_summary", rates.event_rate_summary(rate_df, threshold))
    top = rates.most_common_events(rate_df, k)
    save("most_common_events", top.orderBy("rank"))
    save("least_common_events", rates.least_common_events(rate_df, k).orderBy("rank"))
    if event_type is None:
        first = top.where(F.col("rank") == 1).select("event_type_name").first()
        event_type = first[0] if first is not None else None
    if event_type is not None:
        ids = ids_for_name(action_types, "event_type_id", "event_type_name", event_type)
        events = action_log.where(F.col("event_type_id").isin(ids)).select("event_time")
        series_path = f"{out_dir.rstrip('/')}/{safe_file_part(event_type)}_events_per_day"
        write_csv(daily.events_per_day(spark, events, start, end).orderBy("event_date"), series_path, single_file=True)
        written["events_per_day"] = series_path
        series = spark.read.options(header="true").schema("event_date timestamp_ntz, n_event bigint").csv(series_path)
        prefix = safe_file_part(event_type)
        save(f"{prefix}_daily_summary", daily.daily_summary(series))
        save(f"{prefix}_date_gaps", daily.date_gaps(series).orderBy("event_date"))
        save(f"{prefix}_silent_periods", daily.silent_periods(series, start, end).orderBy("first_day"))
        save(f"{prefix}_daily_outliers", daily.daily_outliers(series, factor).orderBy("event_date"))
    return EventQAResult(rate_df, event_type, written)


# Metrics -----------------------------------------------------------------------------


def common_types_by_rate(store_events: DataFrame, store_types: DataFrame, start, end, threshold) -> DataFrame:
    """Common types with their monthly rate, for naming and ordering their metrics."""
    rate_df = rates.events_per_account(store_events, store_types, start, end)
    return rates.common_event_types(rate_df, threshold).select("event_type_name", "events_per_account_per_month")


def register_metric_names(store: ChurnStore, common: DataFrame) -> DataFrame:
    """Store ids for the ``count_<type>`` names of the common types not registered yet.

    New ids follow the largest id in the dictionary and in the metrics the store was created
    with, in descending order of the type's rate, ties by name. Returns the dictionary after registration with
    ``is_new``.
    """
    current = store.metric_names()
    wanted = common.select(
        count_metric_name(F.col("event_type_name")).alias("_name"), F.col("events_per_account_per_month").alias("_rate")
    )
    added = wanted.join(current.select(F.col("metric_name").alias("_name")), "_name", "left_anti")
    floor = max(_max_id(current, "metric_name_id"), store.id_floor("metric_name_id"))
    w = Window.orderBy(F.desc("_rate"), F.asc("_name"))
    numbered = added.select(
        (F.lit(floor) + F.row_number().over(w)).cast("bigint").alias("metric_name_id"),
        F.col("_name").alias("metric_name"),
    )
    staged = store.stage(numbered)
    new_ids = [r[0] for r in staged.select("metric_name_id").collect()]
    if new_ids:
        store.append_metric_names(staged)
    return store.metric_names().select(
        "metric_name_id", "metric_name", F.col("metric_name_id").isin(new_ids).alias("is_new")
    )


def _run_metrics(store: ChurnStore, common: DataFrame, start, end, window_days, step_days) -> DataFrame:
    names = [r[0] for r in common.select("event_type_name").collect()]
    types = store.event_types().where(F.col("event_type_name").isin(names))
    ids = [r[0] for r in types.select("event_type_id").collect()]
    events = store.events().where(F.col("event_type_id").isin(ids))
    named = metrics.count_metrics_for_types(events, types, start, end, window_days, step_days)
    return named.join(store.metric_names(), "metric_name").select(
        "account_id", "metric_time", "metric_name_id", "metric_value"
    )


def build_metrics(
    store: ChurnStore,
    start,
    end,
    threshold: float = defaults.COMMON_EVENT_THRESHOLD,
    window_days: int = defaults.METRIC_WINDOW_DAYS,
    step_days: int = defaults.METRIC_STEP_DAYS,
) -> int:
    """Compute count metrics of the common types and append the ones not stored yet.

    Stored values never change. Returns the number of rows added.
    """
    check_period(start, end)
    store.recover()
    common = common_types_by_rate(store.events(), store.event_types(), start, end, threshold)
    common = store.stage(common)
    register_metric_names(store, common)
    run = _run_metrics(store, common, start, end, window_days, step_days)
    fresh = run.join(
        store.metrics_on_days(weekly_grid_days(start, end, step_days)).select("account_id", "metric_time", "metric_name_id"),
        ["account_id", "metric_time", "metric_name_id"],
        "left_anti",
    )
    return store.append_metrics(fresh)


def refresh_metrics(
    store: ChurnStore,
    start,
    end,
    threshold: float = defaults.COMMON_EVENT_THRESHOLD,
    window_days: int = defaults.METRIC_WINDOW_DAYS,
    step_days: int = defaults.METRIC_STEP_DAYS,
) -> int:
    """Recompute the common count metrics and replace every (metric, grid date) slice they
    cover, so late events are reflected. Other metrics and times stay as stored.

    Only the store's own day partitions of grid dates are rewritten: their kept rows and the
    new rows are staged together, then written with dynamic partition overwrite. Base rows of
    the covered slices are hidden through the store's ``replaced`` table.
    """
    check_period(start, end)
    store.recover()
    common = store.stage(common_types_by_rate(store.events(), store.event_types(), start, end, threshold))
    register_metric_names(store, common)
    run = store.stage(_run_metrics(store, common, start, end, window_days, step_days))
    run_ids = ids_for_names(store, common)
    grid_days = weekly_grid_days(start, end, step_days)
    slices = store.metric_names().where(F.col("metric_name_id").isin(run_ids)).select(
        "metric_name_id", F.explode(weekly_sequence(start, end, step_days)).alias("metric_time")
    )
    own = store.own_metrics_on_days(grid_days)
    covered = F.col("metric_name_id").isin(run_ids) & is_grid_time(F.col("metric_time"), start, end, step_days)
    content = store.stage(own.where(~covered).unionByName(run))
    days_before = {str(r[0]) for r in own.select(F.to_date("metric_time")).distinct().collect()}
    days_after = {str(r[0]) for r in content.select(F.to_date("metric_time")).distinct().collect()}
    # Hiding the covered slices of the base comes right before the new rows are put in place, so no
    # reader ever sees two values of one key, and a stopped run is completed by the next one.
    store.publish(metrics=content, slices=slices, emptied=sorted(days_before - days_after))
    return run.count()


def load_and_update_metrics(
    store: ChurnStore,
    raw: DataFrame,
    start,
    end,
    time_formats=(),
    window_days: int = defaults.METRIC_WINDOW_DAYS,
    step_days: int = defaults.METRIC_STEP_DAYS,
) -> LoadReport:
    """Load a delivery and recompute the stored count metrics whose windows hold its new events.

    Only values of metrics and dates that the store already has are kept up to date; others stay
    uncomputed. Events and values are published as one step: a run that is stopped between them is
    completed by the next job on the store. A second run changes nothing.
    """
    check_period(start, end)
    checked, extent = _stage_delivery(store, raw, time_formats)
    added, new_types = _new_events(store, checked, extent)
    added = store.stage(added)
    n_added = added.count()
    if n_added:
        store.publish(events=added, **_updated_metrics(store, added, start, end, window_days, step_days))
    return _load_report(store, extent["n"], n_added, new_types)


def _updated_metrics(store: ChurnStore, added: DataFrame, start, end, window_days, step_days) -> dict[str, DataFrame]:
    """What ``added`` events change in the stored metrics: ``keys`` to hide, and the new content of their days."""
    types = store.event_types()
    touched = affected_metric_keys(added.join(types, "event_type_id"), start, end, window_days, step_days)
    touched = store.stage(touched.drop("n_added_events"))
    days = sorted(str(r[0]) for r in touched.select(F.to_date("metric_time")).distinct().collect())
    if not days:
        return {}
    names = store.metric_names()
    computed = store.metrics_on_days(days).join(names, "metric_name_id").select("metric_name", "metric_time").distinct()
    touched = store.stage(touched.join(computed, ["metric_name", "metric_time"], "left_semi"))
    # Only the months before the changed dates are read, and only the accounts and types that changed.
    first, last = touched.agg(F.min("metric_time"), F.max("metric_time")).first()
    if first is None:
        return {}
    first -= timedelta(days=window_days)
    months = sorted({f"{first + timedelta(days=d):%Y-%m}" for d in range((last - first).days + 1)})
    metric = types.select("event_type_id", count_metric_name(F.col("event_type_name")).alias("metric_name"))
    near = store.events_in_months(months, str(first), str(last)).unionByName(added).join(metric, "event_type_id")
    near = near.join(touched.select("account_id", "metric_name").distinct(), ["account_id", "metric_name"], "left_semi")
    values = window_counts(near, start, end, window_days, step_days).join(
        touched, ["account_id", "metric_time", "metric_name"], "left_semi"
    )
    values = store.stage(values)
    one_id = names.groupBy("metric_name").agg(F.min("metric_name_id").alias("metric_name_id"))
    keys = values.join(names, "metric_name").select("account_id", "metric_name_id", "metric_time")
    own = store.own_metrics_on_days(days)
    kept = own.join(keys, keys.columns, "left_anti").select(own.columns)
    changed_days = F.to_date("metric_time")
    kept = kept.join(values.select(changed_days.alias("_day")).distinct(), changed_days == F.col("_day"), "left_semi")
    return {"keys": keys, "metrics": kept.unionByName(values.join(one_id, "metric_name").select(own.columns))}


def ids_for_names(store: ChurnStore, common: DataFrame) -> list[int]:
    """Metric ids of the ``count_<type>`` names of the given types (dictionary-sized)."""
    names = common.select(count_metric_name(F.col("event_type_name")).alias("metric_name"))
    return [r[0] for r in store.metric_names().join(names, "metric_name", "left_semi").select("metric_name_id").collect()]


@dataclass
class MetricQAResult:
    coverage: DataFrame
    metric_name: str | None
    reports: dict[str, str]
    ranges: dict | None = None


def metric_qa(
    spark: SparkSession,
    named_metrics: DataFrame,
    action_log: DataFrame,
    start,
    end,
    out_dir: str,
    metric_name: str | None = None,
    coverage_only: bool = False,
    step_days: int = defaults.METRIC_STEP_DAYS,
) -> MetricQAResult:
    """Coverage of every metric, then the weekly trend of the given or first covered metric."""
    check_period(start, end)
    written: dict[str, str] = {}
    n_account = rates.account_count(action_log, start, end).first()[0]
    coverage = metrics.metric_coverage(named_metrics, n_account, start, end)
    path = f"{out_dir.rstrip('/')}/metric_coverage"
    write_csv(coverage.orderBy("metric_name"), path, single_file=True)
    written["metric_coverage"] = path
    coverage = read_report_csv(spark, path, dict(coverage.dtypes))
    ranges = None
    if not coverage_only:
        if metric_name is None:
            first = metrics.first_metric(coverage).first()
            metric_name = first[0] if first is not None else None
        if metric_name is not None:
            rows = named_metrics.where(F.col("metric_name") == F.lit(metric_name))
            trend = metrics.metric_stats_over_time(spark, rows, start, end, step_days)
            tpath = f"{out_dir.rstrip('/')}/{safe_file_part(metric_name)}_stats_over_time"
            write_csv(trend.orderBy("calc_date"), tpath, single_file=True)
            written["metric_stats_over_time"] = tpath
            saved = spark.read.options(header="true").schema(
                "calc_date timestamp_ntz, avg double, n_calc bigint, min double, max double"
            ).csv(tpath)
            row = metrics.metric_stats_ranges(saved).first()
            ranges = row.asDict() if row is not None else None
            print(f"weekly trend of {metric_name}: {ranges}")
    return MetricQAResult(coverage, metric_name, written, ranges)


def metric_reports(
    store: ChurnStore, start, end, out_dir: str, metric_name: str | None = None, coverage_only: bool = False
) -> MetricQAResult:
    """Reports on a store's metrics: stored rows of each, then coverage and one weekly trend."""
    path = f"{out_dir.rstrip('/')}/metric_row_counts"
    named = store.named_metrics(keep_unknown=False)
    write_csv(named.groupBy("metric_name").count().orderBy("metric_name"), path, single_file=True)
    result = metric_qa(store.spark, named, store.events(), start, end, out_dir, metric_name, coverage_only)
    result.reports["metric_row_counts"] = path
    return result


# Customer dataset --------------------------------------------------------------------


@dataclass
class DatasetResult:
    stats: DataFrame
    dataset_path: str
    stats_path: str
    engagement: list
    shape: dict


def build_current_dataset(
    metric_values: DataFrame,
    metric_names: DataFrame,
    action_log: DataFrame,
    lookback_days: int = defaults.ACTIVE_LOOKBACK_DAYS,
) -> DataFrame:
    """The current one-row-per-customer dataset; ``ValueError`` without metrics or names.

    If ``metric_values`` tell their ``metric_date``, partitions of days before the latest are passed over.
    """
    latest = dataset.latest_metric_time(metric_values)
    if "metric_date" in metric_values.columns:
        metric_values = metric_values.where(F.col("metric_date") == ntz_lit(latest).cast("date"))
    if metric_names.limit(1).count() == 0:
        raise ValueError("no registered metric names")
    active = dataset.active_accounts(action_log, latest, lookback_days)
    long = dataset.latest_metrics(metric_values, metric_names, active, latest)
    return dataset.current_dataset(long, latest)


def customer_dataset(
    spark: SparkSession,
    out_dir: str,
    metric_values: DataFrame | None = None,
    metric_names: DataFrame | None = None,
    action_log: DataFrame | None = None,
    dataset_path: str | None = None,
    name: str = "current_customer_dataset",
    lookback_days: int = defaults.ACTIVE_LOOKBACK_DAYS,
) -> DatasetResult:
    """Build the current dataset (or take a saved one), save it and profile every column.

    The profile is computed from the saved CSV, so building and profiling do not repeat the
    pivot, and a saved dataset goes through exactly the same path.
    """
    if dataset_path is None:
        built = build_current_dataset(metric_values, metric_names, action_log, lookback_days)
        dataset_path = f"{out_dir.rstrip('/')}/{safe_file_part(name)}"
        write_csv(built, dataset_path)
    saved = read_dataset_csv(spark, dataset_path)
    stats = dataset.dataset_stats(saved)
    stats_path = f"{dataset_path}_summarystats"
    write_csv(stats, stats_path, single_file=True)
    stats_saved = read_report_csv(spark, stats_path, dict(stats.dtypes))
    engagement = [r.asDict() for r in dataset.engagement_summary(stats_saved).collect()]
    shape = dataset.dataset_shape(saved).first().asDict()
    print(f"dataset {dataset_path}: {shape['n_customers']} customers, {shape['n_columns']} metric columns")
    return DatasetResult(stats_saved, dataset_path, stats_path, engagement, shape)
