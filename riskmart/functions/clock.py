"""Date and time arithmetic on wall-clock (``timestamp_ntz``) timestamps.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert a ``timestamp_ntz`` using the session
time zone, which shifts timestamps in a daylight-saving gap. These expressions avoid the conversion.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime, timedelta
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskmart.schemas import CALENDAR_END, CALENDAR_START

Day = TypeVar("Day", date, datetime)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def months_before(day: Day, months: int) -> Day:
    """Subtract ``months`` from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return day.replace(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def time_literal_sql(timestamp: datetime | None) -> str:
    """Return a ``timestamp_ntz`` SQL literal, which is independent of the session time zone."""
    if timestamp is None:
        return "CAST(NULL AS timestamp_ntz)"
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def time_literal(timestamp: datetime | None) -> Column:
    """Return ``time_literal_sql`` as a column."""
    return expr(time_literal_sql(timestamp))


def interval_sql(duration: timedelta) -> str:
    """Return a SQL interval literal for wall-clock timestamp arithmetic and comparisons."""
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"


def as_instant(time_col: str) -> Column:
    """Interpret a wall-clock timestamp as UTC, since watermarks accept only instants."""
    epoch_seconds = f"CAST({time_col} - {_EPOCH} AS decimal(20,6))"
    return expr(f"timestamp_micros(CAST({epoch_seconds} * 1000000 AS bigint))")


def as_wall_clock(instant_col: str) -> Column:
    """Convert an instant to a UTC wall-clock timestamp; the inverse of ``as_instant``."""
    return expr(f"{_EPOCH} + INTERVAL 1 MICROSECOND * unix_micros({instant_col})")


def date_key(time_col: str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return expr(f"year({time_col}) * 10000 + month({time_col}) * 100 + day({time_col})")


def month_start(time_col: str) -> Column:
    """Return the first day of the month."""
    return expr(f"trunc(CAST({time_col} AS date), 'MONTH')")


def year_and_month(time_col: str) -> list[Column]:
    """Return the ``year_num`` and ``month_num`` columns that identify a month in reports."""
    return [
        expr(f"year({time_col}) AS year_num"),
        expr(f"month({time_col}) AS month_num"),
    ]


def within_calendar(time_col: str) -> Column:
    """Check that a timestamp is in the warehouse calendar, using a range for predicate pushdown."""
    end_exclusive = CALENDAR_END + timedelta(days=1)
    return expr(
        f"{time_col} >= TIMESTAMP_NTZ '{CALENDAR_START}' AND {time_col} < TIMESTAMP_NTZ '{end_exclusive}'"
    )
