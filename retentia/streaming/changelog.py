"""A fault-tolerant sink for aggregates emitted in update mode.

Each micro-batch appends its updated groups, tagged with the batch id, to a Parquet folder.
A batch that is replayed after a failure writes the same rows again under the same id, so
reading the latest row per key (highest batch id) gives the current aggregate exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(int(batch_id)).cast("bigint")).write.mode("append").parquet(path)

    return write


def read_changelog(spark: SparkSession, path: str, key: list[str], schema: str | None = None) -> DataFrame:
    """The current value of every key: its row from the highest batch."""
    log = spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    values = [c for c in log.columns if c not in key and c != "_batch"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])
