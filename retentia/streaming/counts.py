"""Daily counts and weekly count metrics kept current while delivered rows stream in.

Rows are typed and validated as in the batch load and counted once per event key. No
watermark is set, so late rows of any age still count; the key state then grows with the
distinct events, which suits a RocksDB state store on a cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import defaults
from ..functions.text import count_metric_name
from ..functions.times import grid_time, trailing_window_grid_range
from ..operators.ingest import normalize_actions
from ..schemas import EVENT_KEY
from .changelog import changelog_writer


def distinct_events(raw_stream: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Valid events, each key once; ``wanted`` limits them to those it holds for."""
    typed = normalize_actions(raw_stream).select(*EVENT_KEY)
    return (typed if wanted is None else typed.where(wanted)).dropDuplicates(list(EVENT_KEY))


def daily_counts_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming count of distinct events per type and day (no zero rows)."""
    return distinct_events(raw_stream).groupBy(
        "event_type_name", F.to_date("event_time").cast("timestamp_ntz").alias("event_date")
    ).agg(F.count(F.lit(1)).alias("n_event"))


def weekly_counts_stream(
    raw_stream: DataFrame,
    event_types: list[str],
    start,
    end,
    window_days: int = defaults.METRIC_WINDOW_DAYS,
    step_days: int = defaults.METRIC_STEP_DAYS,
) -> DataFrame:
    """Streaming weekly trailing-window counts of distinct events of fixed types."""
    lo, hi = trailing_window_grid_range(F.col("event_time"), start, end, window_days, step_days)
    # Events that no metric counts are dropped before their keys enter the state.
    counted = F.col("event_type_name").isin(list(event_types)) & (lo <= hi)
    events = distinct_events(raw_stream, counted)
    assigned = (
        events.select("account_id", count_metric_name(F.col("event_type_name")).alias("metric_name"),
                      lo.alias("_lo"), hi.alias("_hi"))
        .select("account_id", "metric_name", F.explode(F.sequence("_lo", "_hi")).alias("_k"))
    )
    return assigned.groupBy("account_id", "metric_name", "_k").agg(F.count(F.lit(1)).alias("_n")).select(
        "account_id",
        grid_time(start, F.col("_k"), step_days).alias("metric_time"),
        "metric_name",
        F.col("_n").cast("double").alias("metric_value"),
    )


def start_to_changelog(counts: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                       name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a changelog folder."""
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(path))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
