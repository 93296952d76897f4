"""Time parsing and calendar arithmetic on zoneless (``timestamp_ntz``) times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local date-time: a date, optionally followed by a space or T and HH:MM, HH:MM:SS or
# HH:MM:SS with 1 to 6 fractional digits; hours 00-23, minutes and seconds 00-59. Calendar
# validity (month lengths, leap years) is checked by the cast.
ISO_LOCAL_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?\z"
)


# An accepted extra format: US month/day/year with hours and minutes, rewritten to ISO.
US_MONTH_DAY_YEAR = (r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", "$3-$1-$2 $4")


def parse_iso_local(text: Column, extra_formats: tuple[tuple[str, str], ...] = ()) -> Column:
    """Parse text as an ISO local time; anything else, impossible dates included, gives null.

    ``try_cast`` alone is lenient (it accepts one-digit months, zone suffixes and
    surrounding blanks), so the shape is checked first. ``extra_formats`` lists
    ``(pattern, replacement)`` pairs that rewrite other layouts to ISO text first (for example
    :data:`US_MONTH_DAY_YEAR`); the rewrite is plain text work, so no time zone is involved.
    """
    parsed = F.when(text.rlike(ISO_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    for pattern, replacement in extra_formats:
        iso = F.regexp_replace(text, pattern, replacement)
        parsed = F.coalesce(
            parsed,
            F.when(text.rlike(pattern) & iso.rlike(ISO_LOCAL_TIME_PATTERN), iso.try_cast("timestamp_ntz")),
        )
    return parsed


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def midnight(value: str | dt.date) -> Column:
    """Literal ``timestamp_ntz`` at 00:00:00 of a day, independent of the session time zone."""
    return F.lit(as_date(value).isoformat()).cast("date").cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def ntz_lit(text: str) -> Column:
    """Literal ``timestamp_ntz`` from its text form, e.g. a collected ``max(time)`` cast to string."""
    return F.lit(text).cast("timestamp_ntz")


def days_between(start: str | dt.date, end: str | dt.date) -> int:
    return (as_date(end) - as_date(start)).days


def check_period(start, end, allow_equal: bool = False) -> None:
    """Reject a period whose end is before (or, unless allowed, equal to) its start."""
    n = days_between(start, end)
    if n < 0 or (n == 0 and not allow_equal):
        raise ValueError(f"period end {as_date(end)} must be after start {as_date(start)}")


def day_start(ts: Column) -> Column:
    """The midnight that starts the day of a zoneless time."""
    return F.to_date(ts).cast("timestamp_ntz")


def grid_size(start, end, step_days: int) -> int:
    """Number of grid dates ``start + step*k`` not after ``end``."""
    return days_between(start, end) // step_days + 1


def grid_time(start, k: Column, step_days: int) -> Column:
    """Grid date number ``k`` as a midnight ``timestamp_ntz``."""
    return F.date_add(date_lit(start), (k * step_days).cast("int")).cast("timestamp_ntz")


def is_grid_time(ts: Column, start, end, step_days: int) -> Column:
    """True for a time that is exactly a grid date ``start + step*k`` within ``[start, end]``."""
    d = F.datediff(F.to_date(ts), date_lit(start))
    return (
        (ts >= midnight(start))
        & (ts <= midnight(end))
        & (day_start(ts) == ts)
        & (F.pmod(d, F.lit(step_days)) == 0)
    )


def trailing_window_grid_range(
    ts: Column, start, end, window_days: int, step_days: int
) -> tuple[Column, Column]:
    """Grid indexes ``lo..hi`` of the dates ``m`` with ``m - window <= ts < m``.

    Grid dates are midnights ``start + step*k`` for ``0 <= k <= K``. With ``d`` the whole days
    from ``start`` to the day of ``ts``, ``ts < m`` means ``d < step*k`` and
    ``m - window <= ts`` means ``step*k - window <= d``. The range is empty when ``lo > hi``.
    """
    k_max = grid_size(start, end, step_days) - 1
    d = F.datediff(F.to_date(ts), date_lit(start))
    lo = F.greatest(F.floor(d / F.lit(step_days)) + 1, F.lit(0)).cast("int")
    hi = F.least(F.floor((d + F.lit(window_days)) / F.lit(step_days)), F.lit(k_max)).cast("int")
    return lo, hi


def trailing_window_time_bounds(start, end, window_days: int, step_days: int) -> tuple[Column, Column]:
    """Half-open time range ``[lo, hi)`` of events that can fall in any grid window.

    Used as a plain filter so that it reaches the Parquet scan.
    """
    k_max = grid_size(start, end, step_days) - 1
    first = as_date(start)
    lo = first - dt.timedelta(days=window_days)
    hi = first + dt.timedelta(days=k_max * step_days)
    return midnight(lo), midnight(hi)


def weekly_grid_days(start, end, step_days: int) -> list[str]:
    """The grid dates ``start + step*k`` not after ``end``, as ISO day strings."""
    first = as_date(start)
    return [
        (first + dt.timedelta(days=step_days * k)).isoformat() for k in range(grid_size(start, end, step_days))
    ]
