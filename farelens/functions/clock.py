"""Truncation of local timestamps (``timestamp_ntz``).

``date_trunc`` and ``date_format`` first convert to the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These functions are independent of the time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(timestamp: Column) -> Column:
    """Return the timestamp's date."""
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month, as a date."""
    day = truncate_to_day(timestamp)
    return F.date_sub(day, F.dayofmonth(day) - 1)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of the hour."""
    midnight = truncate_to_day(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))
