"""Season and time-of-day labels.

A season names a representative period by its day of the year: ``D007`` for one day, ``D008-D014`` for a
7-day period.  A time-of-day label names the hour inside the season: ``H01``..``H24``, or three digits
(``H001``..``H168``) once a season holds 100 hours or more.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_label(day: Column) -> Column:
    return F.format_string("D%03d", day.cast("int"))


def season_label(first_day: Column, days: Column | int = 1) -> Column:
    """``Dxxx`` for one day, ``Da-Db`` for several."""
    days = F.lit(days) if isinstance(days, int) else days
    last = first_day + days - 1
    return F.when(days == 1, day_label(first_day)).otherwise(
        F.concat(day_label(first_day), F.lit("-"), day_label(last))
    )


def tod_label(hour: Column, hours_in_season: Column | int = 24) -> Column:
    """``H%02d`` below 100 hours per season, ``H%03d`` from 100 on."""
    hours_in_season = F.lit(hours_in_season) if isinstance(hours_in_season, int) else hours_in_season
    return F.when(hours_in_season < 100, F.format_string("H%02d", hour.cast("int"))).otherwise(
        F.format_string("H%03d", hour.cast("int"))
    )


def season_bounds(season: Column) -> tuple[Column, Column]:
    """(first day, last day) of a season label; both NULL for a malformed label."""
    pattern = r"^D([0-9]+)(?:-D([0-9]+))?$"
    first = F.nullif(F.regexp_extract(season, pattern, 1), F.lit("")).try_cast("int")
    last_raw = F.nullif(F.regexp_extract(season, pattern, 2), F.lit("")).try_cast("int")
    last = F.when(first.isNull(), F.lit(None).cast("int")).otherwise(F.coalesce(last_raw, first))
    return first, last


def tod_hour(tod: Column) -> Column:
    """Hour number of a time-of-day label ``Hnn``/``Hnnn``."""
    return F.nullif(F.regexp_extract(tod, r"^H([0-9]+)$", 1), F.lit("")).try_cast("int")
