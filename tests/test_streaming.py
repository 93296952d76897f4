"""Streams stopped and restarted from their checkpoint end with the batch result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retentia import schemas
from retentia.operators import ingest
from retentia.plans.jobs import ingest_events
from retentia.plans.store import ChurnStore
from retentia.streaming.changelog import read_changelog
from retentia.streaming.counts import daily_counts_stream, start_to_changelog, weekly_counts_stream
from retentia.streaming.ingest import start_stream_ingest
from retentia.streaming.sources import delivery_stream

# Made-up deliveries: repeats across files, a late row, an invalid row and a new type.
FILES = [
    [("a", "2024-01-03 10:00:00", "login", None, "first"), ("b", "2024-01-03 11:00:00", "view", "SKU-1", None)],
    [("a", "2024-01-03 10:00:00", "login", None, "repeat"), ("a", "2023-11-20 08:00:00", "login", None, "late")],
    [("c", "not-a-time", "login", None, None), ("c", "2024-01-05 09:30:00", "search", None, None)],
    [("b", "2024-01-03 11:00:00", "view", "SKU-2", "repeat"), ("d", "2024-01-06 00:00:00", "Login", None, None)],
]


def land(spark, folder, index):
    rows = [(f"actions_{index:02d}.csv", i + 2, *r) for i, r in enumerate(FILES[index])]
    spark.createDataFrame(rows, schemas.RAW_ACTIONS).coalesce(1).write.parquet(f"{folder}/batch_{index:02d}")


def all_rows(spark):
    rows = [(f"actions_{k:02d}.csv", i + 2, *r) for k, f in enumerate(FILES) for i, r in enumerate(f)]
    return spark.createDataFrame(rows, schemas.RAW_ACTIONS)


def stream(spark, folder):
    return delivery_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def test_daily_counts_survive_a_restart(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for k in (0, 1):
        land(spark, landing, k)
    start_to_changelog(daily_counts_stream(stream(spark, landing)), out, ck).awaitTermination()
    for k in (2, 3):
        land(spark, landing, k)
    start_to_changelog(daily_counts_stream(stream(spark, landing)), out, ck).awaitTermination()
    got = {tuple(r) for r in read_changelog(spark, out, ["event_type_name", "event_date"]).collect()}
    distinct = ingest.normalize_actions(all_rows(spark)).select("account_id", "event_time", "event_type_name").distinct()
    want = {
        tuple(r)
        for r in distinct.groupBy("event_type_name", F.to_date("event_time").cast("timestamp_ntz").alias("d")).count().collect()
    }
    assert got == want
    assert ("login", dt.datetime(2024, 1, 3), 1) in got


def test_weekly_counts_survive_a_restart(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, landing, 0)
    start_to_changelog(weekly_counts_stream(stream(spark, landing), ["login"], "2023-11-01", "2024-01-31"), out, ck).awaitTermination()
    for k in (1, 2, 3):
        land(spark, landing, k)
    start_to_changelog(weekly_counts_stream(stream(spark, landing), ["login"], "2023-11-01", "2024-01-31"), out, ck).awaitTermination()
    got = read_changelog(spark, out, ["account_id", "metric_time", "metric_name"]).collect()
    # Two distinct login events of account a, each in four weekly windows.
    assert sum(r.metric_value for r in got) == 8
    assert {r.account_id for r in got} == {"a"}


def test_stream_ingest_survives_a_restart(spark, tmp_path):
    landing = str(tmp_path / "in")
    store = ChurnStore.create(
        spark, str(tmp_path / "store"),
        spark.createDataFrame([(1, "login")], schemas.ACTION_TYPES),
        spark.createDataFrame([("b", dt.datetime(2024, 1, 3, 11), 1, None, None)], schemas.ACTION_LOG),
    )
    for k in (0, 1):
        land(spark, landing, k)
    start_stream_ingest(stream(spark, landing), store, str(tmp_path / "ck")).awaitTermination()
    for k in (2, 3):
        land(spark, landing, k)
    start_stream_ingest(stream(spark, landing), store, str(tmp_path / "ck")).awaitTermination()
    events = {(r.account_id, r.event_time, r.event_type_name): r.additional_data for r in store.named_events().collect()}
    assert events == {
        ("b", dt.datetime(2024, 1, 3, 11), "login"): None,
        ("a", dt.datetime(2024, 1, 3, 10), "login"): "first",
        ("b", dt.datetime(2024, 1, 3, 11), "view"): None,
        ("a", dt.datetime(2023, 11, 20, 8), "login"): "late",
        ("c", dt.datetime(2024, 1, 5, 9, 30), "search"): None,
        ("d", dt.datetime(2024, 1, 6), "Login"): None,
    }


def test_stream_ingest_computes_a_batch_once_and_keeps_no_copy(spark, tmp_path, monkeypatch):
    day = "2024-01-03 10:00:00"
    # Made-up delivery: a repeated line and rows without an account or a type, then a batch that a filter empties.
    batches = [
        [("a.csv", 2, "a", day, "login", None, None)] * 2
        + [("a.csv", 3, None, day, "login", None, None), ("a.csv", 4, "a", day, None, None, None)],
        [("b.csv", 2, "unwanted", day, "login", None, None)],
    ]
    for k, batch in enumerate(batches):
        spark.createDataFrame(batch, schemas.RAW_ACTIONS).coalesce(1).write.parquet(str(tmp_path / f"in/batch_{k}"))
    store = ChurnStore.create(
        spark, str(tmp_path / "store"), spark.createDataFrame([(1, "login")], schemas.ACTION_TYPES)
    )
    computed, kept = spark.sparkContext.accumulator(0), []

    def note(line: int) -> int:
        computed.add(1)
        return line

    def load(to, batch):
        kept.append(batch.storageLevel.useMemory or batch.storageLevel.useDisk)
        return ingest_events(to, batch)

    monkeypatch.setattr("retentia.streaming.ingest.ingest_events", load)
    wanted = stream(spark, str(tmp_path / "in")).where("account_id is null or account_id != 'unwanted'")
    noted = wanted.withColumn("line_no", F.udf(note, "long")("line_no"))
    start_stream_ingest(noted, store, str(tmp_path / "ck")).awaitTermination()
    assert computed.value == 4 and kept == [False, False]
    assert [(r.account_id, r.event_type_name) for r in store.named_events().collect()] == [("a", "login")]
    assert store.quarantine().count() == 2
