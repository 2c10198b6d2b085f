"""Calendar expressions over UTC timestamps (the session zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def hour_label(ts: Column | str) -> Column:
    """Two-digit hour text, '00' to '23'."""
    return F.date_format(ts, "HH")


def calendar_labels(ts: str) -> list[Column]:
    """Year 'YYYY', month 'MM' and English short weekday ('Mon'...'Sun'), as text."""
    return [
        F.date_format(ts, "yyyy").alias("event_year"),
        F.date_format(ts, "MM").alias("event_month"),
        F.date_format(ts, "EEE").alias("weekday_short"),
    ]


def trailing_window(ts: Column | str, as_of: Column, days: int = 7) -> Column:
    """True for times strictly later than ``as_of`` minus ``days`` days; no upper bound."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c > as_of - F.make_dt_interval(F.lit(days))
