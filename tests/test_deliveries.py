"""Ordinary CSV deliveries, tables in parts, and names that need quoting, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from retentia.functions.times import US_MONTH_DAY_YEAR, parse_iso_local
from retentia.plans import jobs, runs
from retentia.plans.store import ChurnStore
from retentia.sources.csv import read_action_csv, read_report_csv, write_csv

HEAD = "account_id,event_time,event_type,product_id,additional_data\n"


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "a.csv").write_text(
        HEAD + "1,2024-01-01 10:00:00,login,p9,\n1,2024-01-01 10:00:00,login,p1,\n2,nonsense,login,,\n"
    )
    (folder / "b.csv").write_text(HEAD + "1,2024-01-01 10:00:00,login,p0,\n3,2024-01-02,like,p2,\n")
    return str(folder)


@pytest.mark.parametrize("multi_line", [True, False])
def test_first_row_in_file_order_wins(spark, tables, delivery, tmp_path, multi_line):
    raw = read_action_csv(spark, delivery, multi_line)
    want = {("1", "login", "p9"), ("3", "like", "p2")}
    late = "event_time >= timestamp_ntz'2024-01-01'"
    for name, load in (("once", jobs.ingest_events), ("by_file", jobs.ingest_by_file)):
        store = ChurnStore.on_base(spark, str(tmp_path / name), tables["sf0.001"])
        for _ in range(2):  # a second run adds nothing
            load(store, raw)
            rows = store.named_events().where(late).select("account_id", "event_type_name", "product_id").collect()
            assert len(rows) == 2 and {tuple(r) for r in rows} == want
            assert [r["reason"] for r in store.quarantine().collect()] == ["bad_time"]


def test_loads_accept_named_time_formats(spark, tables, tmp_path):
    raw = spark.createDataFrame([("7", "02/01/2024 10:00", "login")], "account_id string, event_time string, event_type string")
    store = ChurnStore.on_base(spark, str(tmp_path / "store"), tables["sf0.001"])
    assert jobs.ingest_events(store, raw).n_added == 0
    assert jobs.ingest_events(store, raw, [US_MONTH_DAY_YEAR]).n_added == 1
    late = store.named_events().where("event_time >= timestamp_ntz'2024-01-01'").collect()
    assert [r["event_time"] for r in late] == [dt.datetime(2024, 2, 1, 10)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_times_before_a_line_break_are_invalid(spark, end):
    rows = spark.createDataFrame([("2024-01-01 10:00:00" + end,), ("2024-01-01 10:00:00",)], "t string")
    assert [r[0] for r in rows.select(parse_iso_local(rows.t)).collect()] == [None, dt.datetime(2024, 1, 1, 10)]


def test_streams_read_all_parts_of_a_table(spark, tables, tmp_path):
    # The given tables may be read-only, so the files are copied without their permissions.
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("action_types", "action_log"):
        shutil.copyfile(f"{tables['sf0.001']}/{name}.parquet", folder / f"{name}.parquet")
    source = spark.read.parquet(f"{tables['sf0.001']}/raw_actions.parquet")
    source.repartition(3).write.parquet(str(folder / "raw_actions.parquet"))
    one, parts = (sorted(map(tuple, runs.stream_events_per_day(spark, d).collect())) for d in (tables["sf0.001"], str(folder)))
    assert one and one == parts


def test_reports_keep_quoted_names_and_flags(spark, tmp_path):
    rows = spark.createDataFrame([('say "hi", you\nall', 3, True)], "name string, n long, ok boolean")
    write_csv(rows, str(tmp_path / "report"), single_file=True)
    assert read_report_csv(spark, str(tmp_path / "report"), {"n": "bigint", "ok": "boolean"}).collect() == rows.collect()
    assert ",True" in next((tmp_path / "report").glob("part-*")).read_text()
