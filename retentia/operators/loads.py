"""What a load of delivered rows adds to the stored event log, and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import EVENT_KEY
from .ingest import dedupe_actions, new_names, normalize_actions, with_validity


def one_row(values: dict[str, DataFrame]) -> DataFrame:
    """Combine one-value frames into one row with a column per name, lazily and without joins.

    Each frame yields a single value; they are unioned as ``(name, value)`` pairs and folded by
    one global aggregation.
    """
    pairs = None
    for name, frame in values.items():
        part = frame.select(F.lit(name).alias("_k"), F.col(frame.columns[0]).cast("bigint").alias("_v"))
        pairs = part if pairs is None else pairs.unionByName(part)
    return pairs.agg(*[F.max(F.when(F.col("_k") == n, F.col("_v"))).alias(n) for n in values])


def restrict_to_time_range(stored: DataFrame, batch: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Stored rows within the time range of a batch: two values read on the driver become a
    filter that reaches the scan (and the month partitions of a store)."""
    row = batch.agg(F.min(time_col).cast("string"), F.max(time_col).cast("string")).first()
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    if lo is None:
        return stored.where(F.lit(False))
    t = F.col(time_col)
    return stored.where((t >= F.lit(lo).cast("timestamp_ntz")) & (t <= F.lit(hi).cast("timestamp_ntz")))


def added_events(
    winners: DataFrame, stored_named: DataFrame, restrict: bool = True, bounds_from: DataFrame | None = None
) -> DataFrame:
    """First arrivals whose key (account, time, type name) is not stored yet.

    With ``restrict`` the stored side is first limited to the time range of ``bounds_from``
    (by default the winners; the typed rows before deduplication give the same range without
    the deduplication shuffle).
    """
    stored_keys = stored_named.select(*EVENT_KEY)
    if restrict:
        stored_keys = restrict_to_time_range(stored_keys, bounds_from if bounds_from is not None else winners)
    return winners.join(stored_keys, list(EVENT_KEY), "left_anti")


def events_added_by_delivery(raw: DataFrame, stored_named: DataFrame) -> DataFrame:
    """Events a delivery adds: valid, first arrival per key, key not yet stored."""
    typed = normalize_actions(raw)
    return added_events(dedupe_actions(typed), stored_named, bounds_from=typed)


def load_summary(raw: DataFrame, action_types: DataFrame, action_log: DataFrame, stored_named: DataFrame) -> DataFrame:
    """Valid rows submitted, events added, events stored afterwards and types after registration."""
    valid = normalize_actions(raw)
    added = added_events(dedupe_actions(valid), stored_named, bounds_from=valid)
    fresh_types = new_names(raw, "event_type", action_types, "event_type_name")
    n_added = added.agg(F.count(F.lit(1)))
    return one_row(
        {
            "n_submitted": valid.agg(F.count(F.lit(1))),
            "n_added": n_added,
            "n_stored": _sum_counts(action_log, added),
            "n_types": _sum_counts(action_types, fresh_types),
        }
    ).select("n_submitted", "n_added", "n_stored", "n_types")


def _sum_counts(*frames: DataFrame) -> DataFrame:
    total = None
    for f in frames:
        c = f.agg(F.count(F.lit(1)).alias("_c"))
        total = c if total is None else total.unionByName(c)
    return total.agg(F.sum("_c").alias("_c"))


def load_summary_by_file(raw: DataFrame, stored_named: DataFrame) -> DataFrame:
    """Per delivery file: raw rows, invalid rows and events added by rows that won in it."""
    checked = with_validity(raw)
    per_file = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("n_invalid"),
    )
    added = (
        events_added_by_delivery(raw, stored_named)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_added"))
    )
    return per_file.join(added, "source_file", "left").select(
        "source_file", "n_rows", "n_invalid", F.coalesce("n_added", F.lit(0)).cast("bigint").alias("n_added")
    )
