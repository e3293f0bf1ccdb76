"""Time expressions on naive timestamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: str | _dt.datetime) -> Column:
    """A naive timestamp literal."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def hours_since(ts: Column, origin: str | _dt.datetime) -> Column:
    """Whole hours from ``origin`` to ``ts`` (truncated), as bigint."""
    return F.timestamp_diff("HOUR", ntz(origin), ts).cast("bigint")


def year_start(year: int) -> str:
    return f"{year:04d}-01-01 00:00:00"


def shift_hours(ts: Column, hours: float) -> Column:
    """``ts`` moved by a fixed number of hours (may be fractional), staying naive."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))
