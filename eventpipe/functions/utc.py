"""Calendar arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    unix_micros,
    weekday,
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def slot(epoch_micros: Column, window_duration: timedelta) -> Column:
    """Return the index of the tumbling window containing the timestamp, counted from the epoch."""
    window_micros = lit(to_micros(window_duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, window_micros), window_micros
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        slot(unix_micros(instant), timedelta(days=1)).cast("int")
    )


def utc_week(instant: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = utc_day(instant)
    return date_sub(day, weekday(day))
