"""Loading a delivery and updating stored metrics as one step, and rows that name no file."""

from __future__ import annotations

import pytest

from retentia.plans import jobs
from retentia.plans.reports import END, START
from retentia.plans.store import ChurnStore

from .helpers import normalize, spark_rows


def state(store):
    return normalize(spark_rows(store.named_events())), normalize(spark_rows(store.named_metrics()))


@pytest.fixture(scope="module")
def delivery(spark, tables):
    return spark.read.parquet(f"{tables['sf0.001']}/raw_actions.parquet")


@pytest.fixture(scope="module")
def undisturbed(spark, tables, delivery, tmp_path_factory):
    store = ChurnStore.on_base(spark, str(tmp_path_factory.mktemp("whole") / "store"), tables["sf0.001"])
    before = state(store)
    assert jobs.load_and_update_metrics(store, delivery, START, END).n_added
    after = state(store)
    assert after[0] != before[0] and after[1] != before[1]
    assert jobs.load_and_update_metrics(store, delivery, START, END).n_added == 0
    assert state(store) == after
    return after


@pytest.mark.parametrize("stopped_at", ["append_events", "overwrite_metric_days", "_mark"])
def test_a_stopped_update_is_completed(spark, tables, delivery, undisturbed, tmp_path, monkeypatch, stopped_at):
    store = ChurnStore.on_base(spark, str(tmp_path / "store"), tables["sf0.001"])
    real = getattr(ChurnStore, stopped_at)

    def stop(self, *args):
        if stopped_at != "_mark" or args[1] == "made":
            raise KeyboardInterrupt
        return real(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(ChurnStore, stopped_at, stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.load_and_update_metrics(store, delivery, START, END)
    again = ChurnStore(spark, store.root)
    jobs.load_and_update_metrics(again, delivery, START, END)
    assert state(again) == undisturbed


def test_updates_in_parts_equal_one_update(spark, tables, delivery, undisturbed, tmp_path):
    store = ChurnStore.on_base(spark, str(tmp_path / "store"), tables["sf0.001"])
    for part in (delivery.where("line_no % 2 = 0"), delivery.where("line_no % 2 = 1")):
        jobs.load_and_update_metrics(store, part, START, END)
    assert state(store)[1] == undisturbed[1]


def test_rows_without_a_file_name_load_last_and_once(spark, tables, tmp_path):
    rows = [
        (None, None, "1", "2024-01-01", "login", "unnamed"),
        ("b.csv", 2, "1", "2024-01-01", "login", "named"),
        (None, None, "2", "nonsense", "login", None),
    ]
    raw = spark.createDataFrame(
        rows, "source_file string, line_no long, account_id string, event_time string, event_type string, product_id string"
    )
    for name, load in (("once", jobs.ingest_events), ("by_file", jobs.ingest_by_file)):
        store = ChurnStore.on_base(spark, str(tmp_path / name), tables["sf0.001"])
        for _ in range(2):
            load(store, raw)
            late = store.events().where("event_time >= timestamp_ntz'2024-01-01'").collect()
            assert [r["product_id"] for r in late] == ["named"]
            assert store.quarantine().count() == 1


def test_many_new_type_names_are_numbered_in_order(spark, tables, tmp_path):
    store = ChurnStore.on_base(spark, str(tmp_path / "store"), tables["sf0.001"])
    last = max(r["event_type_id"] for r in store.events().select("event_type_id").distinct().collect())
    last = max(last, *(r["event_type_id"] for r in store.event_types().collect()))
    names = spark.range(100_000).selectExpr("concat('é new ', id % 50000) AS event_type")
    added = jobs.register_event_types(store, names).orderBy("event_type_id").collect()
    assert [r["event_type_name"] for r in added] == sorted({f"é new {i}" for i in range(50_000)})
    assert [r["event_type_id"] for r in added] == list(range(last + 1, last + 50_001))
    assert jobs.register_event_types(store, names).count() == 0
