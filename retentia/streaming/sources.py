"""Delivered event rows as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def delivery_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming frame of delivered rows from the Parquet files landing in ``folder``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schemas.RAW_ACTIONS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
