"""Active accounts over any period, from daily summaries of fixed size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import midnight
from .periods import day_sequence, single_spine

WINDOWS = (1, 7, 28, 90)


def sketch_size(relative_error: float) -> int:
    """Size parameter of a distinct-count sketch whose error stays below ``relative_error`` at six deviations."""
    return min(21, max(4, math.ceil(2 * math.log2(6 * 1.04 / relative_error))))


def daily_accounts(action_log: DataFrame, relative_error: float = 0.05) -> DataFrame:
    """One sketch of the active accounts a day: ``event_date, accounts``. Days without events have no row.

    Sketches of any days can be united, so a period is counted without the event log.
    """
    day = F.to_date("event_time").alias("event_date")
    return action_log.groupBy(day).agg(F.hll_sketch_agg("account_id", sketch_size(relative_error)).alias("accounts"))


def active_accounts_trend(daily: DataFrame, start, end, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """For every day, the approximate number of accounts active in the ``windows`` days that end with it.

    ``windows`` rise from 1. Each one is united from sketches of the one before, which may overlap: 90 days
    are four times 28.
    """
    result = single_spine(daily.sparkSession, day_sequence(start, end), "event_date")
    covered, reach = daily, 1
    for days in windows:
        if days > reach:
            shifts = [*range(0, days - reach, reach), days - reach]
            later = F.explode(F.array(*[F.date_add("event_date", s) for s in shifts]))
            covered = covered.select(later.alias("event_date"), "accounts").groupBy("event_date").agg(
                F.hll_union_agg("accounts").alias("accounts")
            )
            reach = days
        name = f"n_{days}_day" + "s" * (days > 1)
        counts = covered.select(
            F.col("event_date").cast("timestamp_ntz").alias("event_date"),
            F.hll_sketch_estimate("accounts").cast("double").alias(name),
        ).where(F.col("event_date").between(midnight(start), midnight(end)))
        result = result.join(counts, "event_date", "left")
    return result.na.fill(0.0)
