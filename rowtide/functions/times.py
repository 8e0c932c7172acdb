"""UTC calendar arithmetic on epoch milliseconds, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def period_number(epoch_ms: Column | str, period_ms: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing the timestamp."""
    epoch_ms_col = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.floor(epoch_ms_col / period_ms)


def day_number(epoch_ms: Column | str) -> Column:
    return period_number(epoch_ms, DAY_MS)


def day_number_to_date(epoch_day: Column | str) -> Column:
    """Convert days since the epoch to a date."""
    epoch_day_col = F.col(epoch_day) if isinstance(epoch_day, str) else epoch_day
    return F.date_from_unix_date(epoch_day_col.cast("int"))


def utc_date(epoch_ms: Column | str) -> Column:
    return day_number_to_date(day_number(epoch_ms))


def utc_week_start(epoch_ms: Column | str) -> Column:
    """Return the first day of the week containing the timestamp."""
    return F.trunc(utc_date(epoch_ms), "week")


def now_ms() -> Column:
    """Return the query start time in epoch milliseconds, used to timestamp events at capture."""
    return F.unix_millis(F.current_timestamp())
