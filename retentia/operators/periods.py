"""Periods, calendar spines and the weekly grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import date_lit, midnight


def in_period(df: DataFrame, time_col: str, start, end) -> DataFrame:
    """Rows from 00:00:00 of ``start`` to 00:00:00 of ``end``, both included.

    The rest of the end day is out. The bounds are literals, so the filter reaches the scan.
    """
    t = F.col(time_col)
    return df.where((t >= midnight(start)) & (t <= midnight(end)))


def in_days(df: DataFrame, time_col: str, start, end) -> DataFrame:
    """Rows on the days ``start`` to ``end``, the whole end day included."""
    t = F.col(time_col)
    end_next = F.date_add(date_lit(end), 1).cast("timestamp_ntz")
    return df.where((t >= midnight(start)) & (t < end_next))


def day_sequence(start, end) -> Column:
    """Array of the midnights from ``start`` to ``end``, one per day."""
    return F.sequence(midnight(start), midnight(end), F.expr("INTERVAL 1 DAY"))


def weekly_sequence(start, end, step_days: int) -> Column:
    """Array of the midnights ``start + step*k`` not after ``end``."""
    return F.sequence(midnight(start), midnight(end), F.expr(f"INTERVAL {int(step_days)} DAYS"))


def spine(keys: DataFrame, dates: Column, date_col: str) -> DataFrame:
    """One row per key row and date: each key row is expanded by a generator, not joined."""
    return keys.select(*keys.columns, F.explode(dates).alias(date_col))


def single_spine(spark, dates: Column, date_col: str) -> DataFrame:
    """A calendar with one row per date and no key."""
    return spark.range(1).select(F.explode(dates).alias(date_col))
