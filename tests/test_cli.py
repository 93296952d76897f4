"""The command line runs a store from creation to the profiled dataset."""

from __future__ import annotations

from retentia.__main__ import main
from retentia.plans.store import ChurnStore


def test_command_line_pipeline(spark, tables, tmp_path):
    store, out = str(tmp_path / "store"), str(tmp_path / "out")
    main(["init", "--store", store, "--tables", tables["sf0.001"]])
    main(["load", "--store", store, "--delivery", f"{tables['sf0.001']}/raw_actions.parquet", "--parquet"])
    main(["metrics", "--store", store, "--out", out, "--start", "2020-01-01", "--end", "2023-12-31"])
    reports = {p.name for p in (tmp_path / "out").iterdir()}
    assert {"metric_row_counts", "metric_coverage"} < reports and any(r.endswith("_stats_over_time") for r in reports)
    stored = ChurnStore(spark, store).named_metrics(keep_unknown=False).groupBy("metric_name").count()
    counts = spark.read.option("header", "true").csv(f"{out}/metric_row_counts")
    assert {r[0]: int(r[1]) for r in counts.collect()} == {r[0]: r[1] for r in stored.collect()}
    main(["metric-qa", "--store", store, "--out", out, "--start", "2020-01-01", "--end", "2023-12-31"])
    main(["dataset", "--store", store, "--out", out])
    s = ChurnStore(spark, store)
    assert s.events().count() > 0 and s.metrics().count() > 0
    stats = spark.read.option("header", "true").csv(f"{out}/current_customer_dataset_summarystats")
    assert stats.count() == len(spark.read.option("header", "true").csv(f"{out}/current_customer_dataset").columns) - 2
