"""Headed CSV files: delivered event files, saved datasets and reports.

Columns are bound by header name, never by position. Quoted fields may hold commas, doubled
quotes and newlines. Event files may be large, so many tasks read each of them (see
:mod:`retentia.sources.records`); datasets and reports are read with ``multiLine``, one task a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import quote_identifier
from ..operators.ingest import require_columns
from ..schemas import DATASET_KEY_COLUMNS, RAW_ACTION_COLUMNS
from .records import read_records

_READ = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Empty text is written as an empty field (it reads back as null); blanks are kept verbatim.
_WRITE = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Zoneless times written with all six fractional digits so that they read back exactly.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _read_in_parts(spark: SparkSession, path: str) -> DataFrame:
    """Fields as text under the header's names, with ``_file`` and ``_place``; many tasks read each file.

    Columns named by folders follow them. Each file's header is passed over, and so are empty lines.
    """
    records = read_records(spark, path)
    folders = records.schema["origin"].dataType.names[1:]
    names = [n for n in spark.read.options(**_READ).csv(path).columns if n not in folders]
    schema = ", ".join(f"_{i} string" for i in range(len(names)))
    options = {k: v for k, v in _READ.items() if k not in ("header", "inferSchema")}
    return (
        records.withColumn("text", F.regexp_replace("text", r"\r\z", ""))
        .where("place > 0 and text != ''")
        .select("origin", "place", F.from_csv("text", schema, options).alias("_row"))
        .select(
            F.col("origin.file_name").alias("_file"),
            F.col("place").alias("_place"),
            *[F.col(f"_row._{i}").alias(n) for i, n in enumerate(names)],
            *[F.col("origin")[n].alias(n) for n in folders],
        )
    )


def read_action_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Delivered event rows as text, bound by header name; extra columns are ignored.

    Fails, naming them, when ``account_id``, ``event_time`` or ``event_type`` is missing.
    ``line_no`` is read as a whole number when present. Empty fields read as null.

    Files that don't carry ``source_file`` and ``line_no`` get the file's own name and a number
    that rises with the place of the row in its file, so the first of repeated rows is known.

    With ``multi_line=False`` the files are scanned once instead of three times; no field may then hold a line break.
    """
    if multi_line:
        raw = _read_in_parts(spark, path)
        places = {"source_file": F.col("_file"), "line_no": F.col("_place")}
    else:
        raw = spark.read.options(**{**_READ, "multiLine": "false"}).csv(path)
        # Rows before this one in its task, plus the byte at which the task's part of the file begins:
        # a part has fewer rows than bytes, so numbers rise from each part of a file to the next.
        row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        places = {"source_file": F.col("_metadata.file_name"), "line_no": F.col("_metadata.file_block_start") + row}
    require_columns(raw)
    cols = []
    for name in RAW_ACTION_COLUMNS:
        if name in raw.columns:
            c = F.col(quote_identifier(name))
            cols.append((c.cast("bigint") if name == "line_no" else c).alias(name))
        else:
            cols.append(places.get(name, F.lit(None).cast("string")).alias(name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False, folder_by: tuple[str, ...] = ()) -> None:
    """Write a headed CSV folder; reports go to one sorted file, large tables stay split.

    The columns ``folder_by`` name folders of their own instead of being written to the files.
    Flags are written as True and False.
    """
    flags = {n: F.initcap(F.col(quote_identifier(n)).cast("string")) for n, kind in df.dtypes if kind == "boolean"}
    out = df.withColumns(flags) if flags else df
    out = out.coalesce(1) if single_file else out
    (
        out.write.mode("overwrite")
        .partitionBy(*folder_by)
        .options(**_WRITE)
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("timestampFormat", TIME_FORMAT)
        .csv(path)
    )


def read_dataset_csv(spark: SparkSession, path: str, n_keys: int = len(DATASET_KEY_COLUMNS)) -> DataFrame:
    """Read a saved customer dataset back by header name.

    The first two columns are the keys: the account id stays text (leading zeros kept) and the
    measurement time is a zoneless time. ``is_churn`` is a boolean (``True``/``False``) and every
    other column a double. Empty fields are null.
    """
    raw = spark.read.options(**_READ).csv(path)
    if len(raw.columns) < n_keys:
        raise ValueError(f"a dataset needs at least {n_keys} columns, found {raw.columns}")
    cols = []
    for i, name in enumerate(raw.columns):
        c = F.col(quote_identifier(name))
        if i == 0:
            cols.append(c.alias(name))
        elif i == 1:
            cols.append(c.try_cast("timestamp_ntz").alias(name))
        elif name == "is_churn":
            cols.append(F.lower(c).try_cast("boolean").alias(name))
        else:
            cols.append(c.try_cast("double").alias(name))
    return raw.select(*cols)


def read_report_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read a saved report back, casting the named columns; other columns stay text."""
    raw = spark.read.options(**_READ).csv(path)
    return raw.select(
        *[
            (F.col(quote_identifier(c)).try_cast(types[c]) if c in types else F.col(quote_identifier(c))).alias(c)
            for c in raw.columns
        ]
    )
