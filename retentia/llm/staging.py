"""Tables that a job writes once and reads again, and running totals over a global order.

Staged tables lie in the shared folder of the session (``spark.checkpoint.dir``), so a lost
executor costs the tasks it ran and never the steps before them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentia.plans.workspace import fresh_folder


def stage(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a table into the shared folder and return the written copy.

    ``zstd`` takes about half the space of ``snappy`` for texts, and more time.
    """
    spark, path = df.sparkSession, fresh_folder(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_total(rows: DataFrame, order: Sequence[str], amount: str, label: str) -> DataFrame:
    """Add ``before``: the sum of ``amount`` (long, not null) over all rows earlier in ``order``.

    Rows are range-partitioned, so no task holds more than its share even where one value of
    ``order`` repeats in most rows: rows that tie are kept apart by where they were read. The
    totals of the partitions, one row each, then shift each partition's own running total.
    ``rows`` should be a stored table, because range partitioning reads it twice.
    """
    spread = (
        rows.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*order, "_tie")
        .sortWithinPartitions(*order, "_tie")
        .drop("_tie")
        .withColumn("_part", F.spark_partition_id())
    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            amounts = batch.column(amount)
            upto = pc.add(pc.cumulative_sum(amounts), pa.scalar(total, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pc.subtract(upto, amounts)], names=[*batch.schema.names, "before"]
            )
            total += pc.sum(amounts).as_py() or 0

    schema = T.StructType([*spread.schema.fields, T.StructField("before", T.LongType())])
    placed = stage(spread.mapInArrow(add, schema), label)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (
        placed.groupBy("_part")
        .agg(F.sum(amount).alias("_sum"))
        .select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_shift"))
    )
    # One row for each partition of the sort.
    joined = placed.join(F.broadcast(shift), "_part")
    return joined.select(*rows.columns, (F.col("before") + F.col("_shift")).alias("before"))


def n_words(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
