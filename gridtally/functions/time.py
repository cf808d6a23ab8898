"""UTC date and time arithmetic.

All calculations use microseconds since the Unix epoch, so no result depends on the session time
zone.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    rpad,
    timestamp_micros,
    trim,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from gridtally.functions.values import ColumnOrName, as_column, floor_div

SECOND = timedelta(seconds=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
QUARTER_HOURS_PER_DAY = DAY // QUARTER_HOUR

_DATE_OR_DATE_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp; a day is always 24 hours."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def period_index(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index, from the epoch, of the fixed-length period containing the timestamp."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def ceil_period_index(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the first period that starts at or after the timestamp."""
    return floor_div(
        unix_micros(timestamp) + (to_micros(duration) - 1), to_micros(duration)
    )


def period_start(index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(as_column(index).cast("long") * to_micros(duration))


def period_offset(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the timestamp's offset from the start of its period, in microseconds."""
    return pmod(unix_micros(timestamp), lit(to_micros(duration)))


def floor_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Truncate the timestamp to the start of its period."""
    return timestamp_micros(unix_micros(timestamp) - period_offset(timestamp, duration))


def is_on_quarter_hour(timestamp: ColumnOrName) -> Column:
    """Return whether the timestamp falls exactly on a 15-minute boundary."""
    return period_offset(timestamp, QUARTER_HOUR) == 0


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return call_function(
        "div", period_offset(timestamp, DAY), lit(to_micros(HOUR))
    ).cast("int")


def start_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return period_start(unix_date(day), DAY)


def date_literal(day: date | None) -> Column:
    """Build a date literal that is correct for any year; `F.lit` uses Java's legacy calendar."""
    return expr(f"DATE '{day.isoformat()}'") if day else lit(None).cast("date")


def is_in_dates(column: ColumnOrName, dates: Collection[date | None]) -> Column:
    """Return whether the value is in `dates`. `None` matches null; the result is never null."""
    column = as_column(column)
    matches_date = column.isin([date_literal(day) for day in dates if day])
    return (
        column.isNull() | matches_date
        if None in dates
        else column.isNotNull() & matches_date
    )


def is_weekend(day: ColumnOrName) -> Column:
    return weekday(day) >= 5


def parse_utc(text: ColumnOrName) -> Column:
    """Trim spaces and parse `YYYY-MM-DD` or `YYYY-MM-DD HH:MM:SS` as UTC; null for other input."""
    text = trim(text)
    utc_text = concat(rpad(text, 19, " 00:00:00"), lit("Z"))
    return when(text.rlike(_DATE_OR_DATE_TIME), utc_text.try_cast("timestamp"))
