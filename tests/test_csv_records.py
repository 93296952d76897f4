"""Quoted CSV files read by many tasks give the rows of Spark's own reader, which takes one task a file."""

from __future__ import annotations

import csv
import random

import pytest

from retentia.sources.csv import _READ, read_action_csv
from retentia.sources.records import read_records

HEAD = ["account_id", "event_time", "event_type", "product_id", "additional_data"]


@pytest.fixture
def small_blocks(spark):
    """Files are split every 4,000 bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[0], "4000")
    spark.conf.set(names[1], "0")
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_files_give_the_rows_of_the_plain_reader(spark, small_blocks, tmp_path, line_end):
    rng = random.Random(5)
    # Made-up payloads: quotes, commas and line breaks in any order, one longer than a block.
    texts = ["", "plain", 'say ""', '"', '""', ',"', '",', "a\nb", "\n\n", '{"k": "v,\n"}', "x\n" * 4000, '"\n' * 300, " é,"]
    for name in ("a", "b"):
        with open(tmp_path / f"{name}.csv", "w", newline="") as out:
            writer = csv.writer(out, lineterminator=line_end)
            writer.writerow(HEAD)
            for i in range(100):
                writer.writerow([i, "2024-01-01", rng.choice(["login", 'in"side']), rng.choice(texts), rng.choice(texts)])
            # A quote inside a plain field is text.
            out.write(f'900,5" wide,like,6",x{line_end}{line_end}901,2024-01-01,like,,')
    path = str(tmp_path)
    plain = spark.read.options(**_READ).csv(path)
    got = read_action_csv(spark, path)
    assert sorted(map(repr, got.select(HEAD).collect())) == sorted(map(repr, plain.collect()))
    assert read_records(spark, path).rdd.getNumPartitions() > 20
    for name in ("a.csv", "b.csv"):
        rows = got.where(got.source_file == name).orderBy("line_no").collect()
        assert [r["account_id"] for r in rows] == [*map(str, range(100)), "900", "901"]
        assert len({r["line_no"] for r in rows}) == len(rows)


def test_files_with_a_header_only(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(HEAD) + "\n")
    assert read_action_csv(spark, str(tmp_path)).collect() == []


def test_folders_name_columns(spark, tmp_path):
    for name in ("x y", "z"):
        (tmp_path / f"source_file={name}").mkdir()
        (tmp_path / f"source_file={name}" / "part.csv").write_text(",".join(HEAD) + '\n1,2024-01-01,like,,"a\nb"\n')
    got = read_action_csv(spark, str(tmp_path)).select("source_file", "account_id", "additional_data").collect()
    assert sorted(map(tuple, got)) == [("x y", "1", "a\nb"), ("z", "1", "a\nb")]
