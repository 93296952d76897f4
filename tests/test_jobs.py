"""Jobs on a store: repeated runs change nothing, a stopped per-file load resumes, refresh is stable."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from retentia import schemas
from retentia.plans import jobs
from retentia.plans.store import ChurnStore
from retentia.sources.tables import TableFolder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def snapshot(store: ChurnStore):
    return (
        rows(store.named_events()),
        rows(store.event_types()),
        rows(store.named_metrics()),
        rows(store.metric_names()),
    )


@pytest.fixture(params=["copied", "on_base"])
def store(request, spark, tables, tmp_path):
    if request.param == "on_base":
        return ChurnStore.on_base(spark, str(tmp_path / "store"), tables["sf0.001"])
    t = TableFolder(spark, tables["sf0.001"])
    return ChurnStore.create(
        spark, str(tmp_path / "store"), t.read("action_types"), t.action_log, t.read("metric_names"), t.metric_values
    )


def test_repeated_load_and_build_change_nothing(spark, tables, store):
    raw = TableFolder(spark, tables["sf0.001"]).raw_actions
    first = jobs.ingest_events(store, raw)
    added = jobs.build_metrics(store, "2020-01-01", "2023-12-31")
    before = snapshot(store)
    again = jobs.ingest_events(store, raw)
    assert again.n_added == 0 and again.n_stored == first.n_stored and again.n_types == first.n_types
    assert jobs.build_metrics(store, "2020-01-01", "2023-12-31") == 0
    assert snapshot(store) == before
    assert added > 0
    assert store.quarantine().count() == store.quarantine().select("source_file", "line_no").distinct().count()


def test_new_metrics_are_written_once(spark, store):
    before = store.metrics().count()
    added = jobs.build_metrics(store, "2020-01-01", "2023-12-31")
    assert added > 0 and store.metrics().count() == before + added
    staged = [spark.read.parquet(str(folder)).columns for folder in Path(store.root, "_staging").iterdir()]
    assert not [columns for columns in staged if "metric_value" in columns]


def test_new_events_are_written_once(spark, store):
    day = "2024-01-01 10:00:00"
    # Made-up delivery with repeated, rejected and nameless rows.
    delivered = [
        ("b.csv", 1, "new-1", day, "login", "later", None), ("a.csv", 1, "new-1", day, "login", "first", None),
        ("a.csv", 1, "new-1", day, "login", "first", None), (None, None, "new-2", day, "login", None, None),
        ("a.csv", 2, None, day, "login", None, None), ("a.csv", 3, "new-3", None, "login", None, None),
        ("a.csv", 4, "new-3", "2024-02-30", "login", None, None), ("a.csv", 5, "new-3", day, None, None, None),
    ]
    before = store.events().count()
    for raw, n_submitted, n_added in ((delivered, 4, 2), (delivered, 4, 0), ([], 0, 0)):
        report = jobs.ingest_events(store, spark.createDataFrame(raw, schemas.RAW_ACTIONS))
        assert (report.n_submitted, report.n_added, report.n_stored) == (n_submitted, n_added, before + 2)
    assert store.events().count() == before + 2
    added = store.events().where("account_id like 'new-%'").select("account_id", "product_id")
    assert rows(added) == [("new-1", "first"), ("new-2", None)]
    staged = [spark.read.parquet(str(folder)).columns for folder in Path(store.root, "_staging").iterdir()]
    assert not [columns for columns in staged if {"account_id", "event_type_id"} <= set(columns)]


def test_dataset_reads_the_latest_day_only(spark, tmp_path, monkeypatch):
    old, early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 8, 12)
    values = [
        ("a", old, 1, 5.0), ("a", early, 1, 6.0), ("a", late, 1, 1.0), ("a", late, 1, 2.0), ("b", late, 2, 3.0),
        (None, late, 1, 4.0), ("b", None, 1, 9.0), ("c", late, 7, 9.0),
    ]
    events = [(name, late, 1, None, None) for name in ("a", "b", "c", None)]
    store = ChurnStore.create(
        spark, str(tmp_path / "store"),
        spark.createDataFrame([(1, "x")], schemas.ACTION_TYPES),
        spark.createDataFrame(events, schemas.ACTION_LOG),
        spark.createDataFrame([(1, "count_x"), (2, "count_y")], schemas.METRIC_NAMES),
        spark.createDataFrame(values, schemas.METRIC_VALUES),
    )
    built = jobs.build_current_dataset(store.dated_metrics(), store.metric_names(), store.events())
    assert rows(built) == [("a", late, 1.5, 0.0), ("b", late, 0.0, 3.0)]
    assert rows(built) == rows(jobs.build_current_dataset(store.metrics(), store.metric_names(), store.events()))
    monkeypatch.setattr(jobs.dataset, "current_dataset", lambda long, latest: long)
    long = jobs.build_current_dataset(store.dated_metrics(), store.metric_names(), store.events())
    plan = long._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(metric_date" in plan


def test_per_file_load_resumes_and_matches_one_load(spark, tables, store, tmp_path):
    raw = TableFolder(spark, tables["sf0.001"]).raw_actions
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    assert len(files) >= 2
    # A run stopped after the first file: only that file is committed.
    first = raw.where(F.col("source_file") == files[0])
    jobs.ingest_by_file(store, first)
    assert store.committed_files() == {files[0]}
    resumed = jobs.ingest_by_file(store, raw)
    assert [name for name, _ in resumed] == files[1:]
    assert jobs.ingest_by_file(store, raw) == []
    t = TableFolder(spark, tables["sf0.001"])
    once = ChurnStore.create(spark, str(tmp_path / "once"), t.read("action_types"), t.action_log)
    jobs.ingest_events(once, raw)
    assert rows(store.named_events()) == rows(once.named_events())


def deliveries(spark, n_files: int):
    """Made-up delivery: each file repeats the event of the file before it and brings one event and type of its own."""
    rows = [
        (f"{i:03}.csv", line, f"new-{i - line}", "2024-01-01 10:00:00", f"type {i - line}", f"from {i}", None)
        for i in range(n_files) for line in (0, 1)
    ]
    return spark.createDataFrame(
        rows, "source_file string, line_no long, account_id string, event_time string, event_type string, product_id string, additional_data string"
    )


def test_a_file_more_costs_one_job_more(spark, tables, tmp_path):
    n_jobs = []
    for n_files in (2, 12):
        store = ChurnStore.on_base(spark, str(tmp_path / f"store{n_files}"), tables["sf0.001"])
        raw = deliveries(spark, n_files)
        spark.sparkContext.setJobGroup(f"files-{n_files}", "load by file")
        reports = jobs.ingest_by_file(store, raw)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        n_jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"files-{n_files}")))
        assert [(r.n_submitted, r.n_added, r.n_new_types) for _, r in reports] == [(2, 2, 2)] + [(2, 1, 1)] * (n_files - 1)
        assert (reports[-1][1].n_stored, reports[-1][1].n_types) == (store.events().count(), store.event_types().count())
    assert n_jobs[1] - n_jobs[0] <= 20


def test_a_stopped_load_leaves_whole_files(spark, tables, tmp_path, monkeypatch):
    store = ChurnStore.on_base(spark, str(tmp_path / "store"), tables["sf0.001"])
    commit = store.commit_file

    def stop_at_the_third(name, *values):
        if name == "002.csv":
            raise RuntimeError("stopped")
        commit(name, *values)

    monkeypatch.setattr(store, "commit_file", stop_at_the_third)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.ingest_by_file(store, deliveries(spark, 4))
    new = lambda: sorted((r["account_id"], r["product_id"]) for r in store.events().where("account_id like 'new-%'").collect())
    first = [("new--1", "from 0"), ("new-0", "from 0"), ("new-1", "from 1")]
    assert store.committed_files() == {"000.csv", "001.csv"} and new() == first
    monkeypatch.undo()
    assert [name for name, _ in jobs.ingest_by_file(store, deliveries(spark, 4))] == ["002.csv", "003.csv"]
    assert new() == [*first, ("new-2", "from 2"), ("new-3", "from 3")]


def test_naming_events_does_not_gather_them_by_type(spark, tables, tmp_path, capsys):
    store = ChurnStore.on_base(spark, str(tmp_path / "store"), tables["sf0.001"])
    store.named_events().explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning(event_type_id" not in plan


def test_refresh_twice_gives_the_same_store(spark, store):
    jobs.refresh_metrics(store, "2023-07-05", "2023-12-31")
    first = snapshot(store)
    jobs.refresh_metrics(store, "2023-07-05", "2023-12-31")
    assert snapshot(store) == first


@pytest.mark.parametrize("kind", ["copied", "on_base"])
def test_refresh_reflects_a_late_event(spark, tmp_path, kind):
    # Made-up tables: one stored count that a late event makes stale.
    tables = {
        "action_types": spark.createDataFrame([(1, "login")], schemas.ACTION_TYPES),
        "action_log": spark.createDataFrame([("a", dt.datetime(2024, 1, 2, 9), 1, None, None)], schemas.ACTION_LOG),
        "metric_names": spark.createDataFrame([(1, "count_login"), (2, "count_other")], schemas.METRIC_NAMES),
        "metric_values": spark.createDataFrame(
            [("a", dt.datetime(2024, 1, 8), 1, 5.0), ("b", dt.datetime(2024, 1, 8), 1, 2.0), ("a", dt.datetime(2024, 1, 8), 2, 7.0)],
            schemas.METRIC_VALUES,
        ),
    }
    if kind == "on_base":
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / "base" / f"{name}.parquet"))
        store = ChurnStore.on_base(spark, str(tmp_path / "store"), str(tmp_path / "base"))
    else:
        store = ChurnStore.create(spark, str(tmp_path / "store"), *tables.values())
    jobs.build_metrics(store, "2024-01-01", "2024-01-29")
    kept = {(r.account_id, r.metric_time, r.metric_name): r.metric_value for r in store.named_metrics().collect()}
    assert kept[("a", dt.datetime(2024, 1, 8), "count_login")] == 5.0
    jobs.refresh_metrics(store, "2024-01-01", "2024-01-29")
    now = {(r.account_id, r.metric_time, r.metric_name): r.metric_value for r in store.named_metrics().collect()}
    assert now[("a", dt.datetime(2024, 1, 8), "count_login")] == 1.0
    assert ("b", dt.datetime(2024, 1, 8), "count_login") not in now
    assert now[("a", dt.datetime(2024, 1, 8), "count_other")] == 7.0
    assert {k for k in now if k[2] == "count_login"} == {
        ("a", dt.datetime(2024, 1, d), "count_login") for d in (8, 15, 22, 29)
    }
    jobs.refresh_metrics(store, "2024-01-01", "2024-01-29")
    again = {(r.account_id, r.metric_time, r.metric_name): r.metric_value for r in store.named_metrics().collect()}
    assert again == now and store.named_metrics().count() == len(now)


@pytest.mark.parametrize("kind", ["copied", "on_base"])
def test_new_ids_skip_ids_used_by_unregistered_rows(spark, tmp_path, kind):
    # Made-up tables: an event and a metric carry ids missing from their dictionaries.
    tables = {
        "action_types": spark.createDataFrame([(5, "login")], schemas.ACTION_TYPES),
        "action_log": spark.createDataFrame([("a", dt.datetime(2024, 1, 2, 9), 7, None, None)], schemas.ACTION_LOG),
        "metric_names": spark.createDataFrame([(1, "count_x")], schemas.METRIC_NAMES),
        "metric_values": spark.createDataFrame([("a", dt.datetime(2024, 1, 8), 4, 1.0)], schemas.METRIC_VALUES),
    }
    if kind == "on_base":
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / "base" / f"{name}.parquet"))
        store = ChurnStore.on_base(spark, str(tmp_path / "store"), str(tmp_path / "base"))
    else:
        store = ChurnStore.create(spark, str(tmp_path / "store"), *tables.values())
    raw = spark.createDataFrame([("f.csv", 2, "b", "2024-01-03 10:00:00", "view", None, None)], schemas.RAW_ACTIONS)
    jobs.ingest_events(store, raw)
    ids = {r.event_type_name: r.event_type_id for r in store.event_types().collect()}
    assert ids == {"login": 5, "view": 8}
    names = {r.event_type_name for r in store.named_events().collect()}
    assert names == {None, "view"}
    jobs.build_metrics(store, "2024-01-01", "2024-01-29", threshold=0.0)
    metric_ids = {r.metric_name: r.metric_name_id for r in store.metric_names().collect()}
    assert metric_ids["count_x"] == 1 and min(v for k, v in metric_ids.items() if k != "count_x") == 5
