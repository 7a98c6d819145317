"""Tumbling event-time windows over times kept as seconds since 1970-01-01 UTC.

A time ``t`` belongs to the half-open window ``[w, w + D)`` with
``w = floor(t / D) * D``: windows are aligned to the epoch and negative times
fall in negative windows. Grouping is done on the integer window index,
which is cheaper to hash and sort than a struct of timestamps; the bounds
are turned into timestamps only after aggregation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_SECONDS = {
    "s": 1, "sec": 1, "secs": 1, "second": 1, "seconds": 1,
    "m": 60, "min": 60, "mins": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hr": 3600, "hrs": 3600, "hour": 3600, "hours": 3600,
    "d": 86400, "day": 86400, "days": 86400,
    "w": 604800, "week": 604800, "weeks": 604800,
}
_CALENDAR_UNITS = {"mo", "month", "months", "y", "year", "years"}


def duration_seconds(duration: int | float | str) -> int | float:
    """Window length in seconds from a number or text such as ``'5 minutes'``.

    Month and year lengths vary, so they are rejected like Spark's own
    ``window`` function does.
    """
    if isinstance(duration, bool):
        raise ValueError(f"not a window length: {duration!r}")
    if isinstance(duration, (int, float)):
        seconds = duration
    else:
        text = duration.strip().lower()
        match = re.fullmatch(r"(\d+(?:\.\d+)?)\s*([a-z]*)", text)
        if not match:
            raise ValueError(f"not a window length: {duration!r}")
        amount, unit = match.group(1), match.group(2) or "s"
        if unit in _CALENDAR_UNITS:
            raise ValueError(f"window lengths in months or years are not fixed: {duration!r}")
        if unit not in _UNIT_SECONDS:
            raise ValueError(f"unknown time unit in window length: {duration!r}")
        value = float(amount) * _UNIT_SECONDS[unit]
        seconds = int(value) if value.is_integer() else value
    if not seconds > 0:
        raise ValueError(f"window length must be positive: {duration!r}")
    return seconds


def duration_label(duration: int | float | str) -> str:
    """Folder-friendly label of a window length, e.g. ``300s``."""
    seconds = duration_seconds(duration)
    return f"{seconds}s" if isinstance(seconds, int) else f"{seconds:g}s"


def window_index(time_col: Column | str, seconds: int | float) -> Column:
    """Integer index of the tumbling window holding ``time_col``."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.floor(t / F.lit(seconds))


def window_start_end(index_col: Column | str, seconds: int | float) -> tuple[Column, Column]:
    """(window_start, window_end) timestamps of a window index."""
    i = F.col(index_col) if isinstance(index_col, str) else index_col
    start = F.timestamp_seconds(i * F.lit(seconds))
    end = F.timestamp_seconds((i + F.lit(1)) * F.lit(seconds))
    return start, end


def has_window(time_col: Column | str) -> Column:
    """True when a time has a window: it is a number that timestamps reach.

    Infinite times and those beyond 2.5e11 seconds, near the year 9900, have none.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return has_time(t) & (F.abs(t) <= 2.5e11)


def has_time(time_col: Column | str) -> Column:
    """True when a time is neither NULL nor NaN."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return t.isNotNull() & ~F.isnan(t)
