"""Records of quoted CSV files, read by many tasks a file.

Spark splits a large text file into blocks at line breaks. A line break may lie inside a quoted field,
so a block alone can't tell where its records begin. Each block is therefore scanned once under both
assumptions, that it begins inside a quoted field and that it doesn't. Passing the outcomes on from block to
block then settles which one holds, and a second scan joins the lines of each record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import quote_identifier

#: The rest of a quoted field up to the next comma; no match if the field goes on in the next line.
_REST_OF_QUOTED = re.compile(r'[^"]*+(?:""[^"]*+)*+"[^,]*+')
_BATCH_CHARS = 4 << 20
_PIECE = "file_path string, origin string, place long, text string, begins boolean, ends boolean"


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a line ends inside a quoted field, given whether it begins inside one.

    A quote opens a field only as its first character; elsewhere in a plain field it is text.
    """
    if '"' not in line:
        return quoted
    at = 0
    while True:
        if not quoted:
            if at == 0 and line[0] == '"':
                at = 1
            else:
                comma = line.find(',"', at)
                if comma < 0:
                    return False
                at = comma + 2
        rest = _REST_OF_QUOTED.match(line, at)
        if not rest:
            return True
        at, quoted = rest.end(), False


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, whether it ends inside a quoted field if it begins outside and inside one."""
    names = ["file_path", "block", "from_plain", "from_quoted"]
    found: dict[tuple[str, int], tuple[bool, bool]] = {}
    for path, block, line in _rows(batches):
        plain, quoted = found.get((path, block), (False, True))
        after = ends_quoted(line, plain)
        found[path, block] = after, (after if plain == quoted else ends_quoted(line, quoted))
    if found:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (*key, *ends))) for key, ends in found.items()])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of a block joined to records. One that crosses the block's border is marked as not beginning or ending."""
    names = ["file_path", "origin", "place", "text", "begins", "ends"]
    done: list[tuple] = []
    size, current, lines = 0, None, []
    number, begins, quoted = 0, True, False

    def flush() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*done), (pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()))]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, names=names)

    for path, name, block, starts_quoted, line in _rows(batches):
        if (path, name, block) != current:
            if lines:
                done.append((*current[:2], current[2] + number - len(lines), "\n".join(lines), begins, False))
            current, lines, number = (path, name, block), [], 0
            begins, quoted = not starts_quoted, starts_quoted
        lines.append(line)
        number += 1
        quoted = ends_quoted(line, quoted)
        if not quoted:
            text = "\n".join(lines)
            done.append((path, name, block + number - len(lines), text, begins, True))
            lines, begins, size = [], True, size + len(text)
            if size > _BATCH_CHARS:
                yield flush()
                size = 0
    if lines:
        done.append((*current[:2], current[2] + number - len(lines), "\n".join(lines), begins, False))
    if done:
        yield flush()


def _quoted_starts(lines: DataFrame) -> DataFrame:
    """Blocks that begin inside a quoted field or end inside one: ``file_path, block, starts_quoted``.

    A block either fixes the state at its end, keeps the one it began with, or turns it round. The state after
    it is thus the last fixed one, turned round once for each such block since.
    """
    ends = lines.select("file_path", "block", "value").mapInArrow(
        _block_ends, "file_path string, block long, from_plain boolean, from_quoted boolean"
    )
    upto = Window.partitionBy("file_path").orderBy("block")
    turns = F.sum((F.col("from_plain") & ~F.col("from_quoted")).cast("int")).over(upto)
    fixed = F.when(F.col("from_plain") == F.col("from_quoted"), F.col("from_plain").cast("int") + F.col("turns"))
    after = (F.coalesce(F.last("fixed", ignorenulls=True).over(upto), F.lit(0)) + F.col("turns")) % 2 == 1
    return (
        ends.withColumn("turns", turns)
        .withColumn("fixed", fixed)
        .withColumn("ends_quoted", after)
        .withColumn("starts_quoted", F.coalesce(F.lag("ends_quoted").over(upto), F.lit(False)))
        .where("starts_quoted or ends_quoted")
        .select("file_path", "block", "starts_quoted")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files at ``path`` as text: ``origin, place, text``.

    ``origin`` is a struct of ``file_name`` and the columns that folders such as ``year=2024`` name, as text.
    ``place`` rises with the place of the record in its file; the header, if any, has place 0. Records that
    lie within a block are never shuffled. A block has at most two pieces of others, which are joined by file.
    """
    files = spark.read.option("lineSep", "\n").text(path)
    folders = [F.col(quote_identifier(c)).cast("string").alias(c) for c in files.columns if c != "value"]
    origin = F.struct(F.col("_metadata.file_name").alias("file_name"), *folders)
    origin_type = files.select(origin.alias("origin")).schema["origin"].dataType
    lines = files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.to_json(origin).alias("origin"),
        F.col("_metadata.file_block_start").alias("block"),
        "value",
    )
    # At most one row for each block of a file (128 MB by default). A broadcast keeps the lines in their order.
    crossed = F.broadcast(_quoted_starts(lines).checkpoint() if spark.sparkContext.getCheckpointDir() else _quoted_starts(lines))
    columns = ["file_path", "origin", "block", F.coalesce("starts_quoted", F.lit(False)).alias("starts_quoted"), "value"]
    pieces = lambda how: lines.join(crossed, ["file_path", "block"], how).select(*columns).mapInArrow(_pieces, _PIECE)
    whole = pieces("left").where("begins and ends").select("origin", "place", "text")
    record = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("file_path").orderBy("place"))
    parts = F.array_sort(F.collect_list(F.struct("place", "text")))
    joined = (
        pieces("inner")
        .where("not (begins and ends)")
        .withColumn("record", record)
        .groupBy("file_path", "origin", "record")
        .agg(F.min("place").alias("place"), F.array_join(parts["text"], "\n").alias("text"))
        .select("origin", "place", "text")
    )
    return whole.union(joined).select(F.from_json("origin", origin_type).alias("origin"), "place", "text")
