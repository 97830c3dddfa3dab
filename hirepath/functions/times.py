"""Time rules.

Times are stored as zone-less text such as ``2025-02-03T14:00:34``. A value is a time only when
it has exactly that shape and names a real calendar time; anything else (``TBD``, ``pending``,
``2025-13-40T25:00:00``, ``2026-02-30T00:00:00``) is treated as unknown. Parsing gives
``TIMESTAMP_NTZ`` and durations are computed without any time zone, so the session zone and its
daylight-saving gaps never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted shape of a stored time.
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
SECONDS_PER_DAY = 86400


def is_present(col: Column) -> Column:
    """True when a time field holds some text: neither NULL nor ''."""
    return col.isNotNull() & (col != "")


def parse_time(col: Column) -> Column:
    """Zone-less timestamp of a stored time, NULL when the text is not a real calendar time."""
    return F.when(col.rlike(TIME_SHAPE), col.try_cast("timestamp_ntz"))


def duration_seconds(entered: Column, exited: Column) -> Column:
    """Whole seconds from ``entered`` to ``exited`` (both TIMESTAMP_NTZ); negative if reversed."""
    return (exited - entered).cast("long")


def seconds_to_days(seconds: Column) -> Column:
    """Fractional days, unrounded."""
    return seconds / F.lit(float(SECONDS_PER_DAY))


def year_week(day: Column) -> Column:
    """'YYYY-WW' with Monday weeks: days before a year's first Monday are week 00.

    WW = (day_of_year + 6 - weekday) div 7 with Monday = 0, so Sunday 2026-01-11 is 2026-01,
    2026-01-01 (a Thursday) is 2026-00 and 2025-12-31 is 2025-52.
    """
    week = F.floor((F.dayofyear(day) + 6 - F.weekday(day)) / 7).cast("int")
    return F.concat(F.lpad(F.year(day).cast("string"), 4, "0"), F.lit("-"), F.lpad(week.cast("string"), 2, "0"))
