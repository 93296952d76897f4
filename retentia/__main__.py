"""Command line: run the pipeline's jobs against a store folder.

    python -m retentia init      --store S --tables T
    python -m retentia load      --store S --delivery D [--by-file] [--time-format us]
    python -m retentia event-qa  --store S --out O --start 2020-01-01 --end 2023-12-31 [--event-type login]
    python -m retentia metrics   --store S --out O --start ... --end ... [--threshold 0.05] [--refresh | --skip-calculation]
    python -m retentia metric-qa --store S --out O --start ... --end ... [--metric count_login] [--coverage-only]
    python -m retentia dataset   --store S --out O [--dataset saved.csv]

``--delivery`` is a folder of delivered event CSV files (or Parquet with ``--parquet``).
``init`` creates a store from a folder of Parquet tables (``action_types``, ``action_log`` and,
when present, ``metric_names`` and ``metric_values``); with ``--in-place`` the store reads those
tables where they are instead of copying them.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from . import defaults
from .functions.times import US_MONTH_DAY_YEAR
from .plans import jobs
from .plans.store import ChurnStore
from .sources.csv import read_action_csv


TIME_FORMATS = {"us": US_MONTH_DAY_YEAR}


def _session() -> SparkSession:
    return SparkSession.builder.appName("retentia").getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retentia")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("init")
    p.add_argument("--store", required=True)
    p.add_argument("--tables", required=True)
    p.add_argument("--in-place", action="store_true", help="read the tables in place instead of copying them")

    p = sub.add_parser("load")
    p.add_argument("--store", required=True)
    p.add_argument("--delivery", required=True)
    p.add_argument("--parquet", action="store_true")
    p.add_argument("--by-file", action="store_true")
    p.add_argument("--time-format", action="append", default=[], choices=sorted(TIME_FORMATS),
                   help="accept times of this form besides ISO times")

    for name in ("event-qa", "metrics", "metric-qa"):
        p = sub.add_parser(name)
        p.add_argument("--store", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--start", required=True)
        p.add_argument("--end", required=True)
        p.add_argument("--threshold", type=float, default=defaults.COMMON_EVENT_THRESHOLD)
        if name == "event-qa":
            p.add_argument("--event-type")
        if name == "metrics":
            p.add_argument("--refresh", action="store_true")
            p.add_argument("--skip-calculation", action="store_true", help="only report on the stored metrics")
        if name != "event-qa":
            p.add_argument("--metric")
            p.add_argument("--coverage-only", action="store_true")

    p = sub.add_parser("dataset")
    p.add_argument("--store", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--dataset")
    p.add_argument("--lookback-days", type=int, default=defaults.ACTIVE_LOOKBACK_DAYS)

    args = parser.parse_args(argv)
    spark = _session()

    if args.command == "init" and args.in_place:
        ChurnStore.on_base(spark, args.store, args.tables)
        return
    if args.command == "init":
        def read(name: str):
            return spark.read.parquet(os.path.join(args.tables, f"{name}.parquet"))

        optional = {}
        for name in ("metric_names", "metric_values"):
            try:
                optional[name] = read(name)
            except Exception:
                optional[name] = None
        ChurnStore.create(spark, args.store, read("action_types"), read("action_log"),
                          optional["metric_names"], optional["metric_values"])
        return

    store = ChurnStore(spark, args.store)
    if args.command == "load":
        raw = spark.read.parquet(args.delivery) if args.parquet else read_action_csv(spark, args.delivery)
        formats = [TIME_FORMATS[name] for name in args.time_format]
        if args.by_file:
            for name, report in jobs.ingest_by_file(store, raw, formats):
                print(f"{name}: {report}")
        else:
            print(jobs.ingest_events(store, raw, formats))
    elif args.command == "event-qa":
        result = jobs.event_qa(spark, store.events(), store.event_types(), args.start, args.end, args.out,
                               args.threshold, args.event_type)
        for name, path in result.reports.items():
            print(f"{name}: {path}")
    elif args.command == "metrics":
        if args.refresh:
            print(f"rows recomputed: {jobs.refresh_metrics(store, args.start, args.end, args.threshold)}")
        elif not args.skip_calculation:
            print(f"rows added: {jobs.build_metrics(store, args.start, args.end, args.threshold)}")
        result = jobs.metric_reports(store, args.start, args.end, args.out, args.metric, args.coverage_only)
        for name, path in result.reports.items():
            print(f"{name}: {path}")
    elif args.command == "metric-qa":
        result = jobs.metric_qa(spark, store.named_metrics(keep_unknown=False), store.events(), args.start, args.end,
                                args.out, metric_name=args.metric, coverage_only=args.coverage_only)
        for name, path in result.reports.items():
            print(f"{name}: {path}")
    elif args.command == "dataset":
        result = jobs.customer_dataset(spark, args.out, store.metrics(), store.metric_names(), store.events(),
                                       dataset_path=args.dataset, lookback_days=args.lookback_days)
        print(f"dataset: {result.dataset_path}\nstatistics: {result.stats_path}")
        for row in result.engagement:
            print(row)


if __name__ == "__main__":
    main()
