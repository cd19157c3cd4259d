"""Column expressions for timezone-naive wall-clock time.

Timestamps are stored as local time strings, and every day is treated as 24 hours long. Arithmetic
uses epoch days and epoch hours (counted from 1970-01-01) or `timestamp_ntz`, so results do not
depend on the session time zone or daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    make_dt_interval,
    pmod,
    substring,
    unix_date,
)

HOURS_PER_DAY = 24
_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse an ISO string as `timestamp_ntz`, returning null if it is invalid."""
    return text.try_cast("timestamp_ntz")


def is_minute_text(text: Column) -> Column:
    """Check whether a string is a valid YYYY-MM-DDTHH:MM timestamp. Never returns null."""
    return parse_timestamp_ntz(text).isNotNull() & text.rlike(_MINUTE_PATTERN)


def extract_date(time: Column | str) -> Column:
    """Extract the YYYY-MM-DD date from an ISO timestamp string."""
    return substring(time, 1, 10)


def extract_hour(time: Column | str) -> Column:
    """Extract the two-digit hour from an ISO timestamp string."""
    return substring(time, 12, 2)


def to_epoch_day(date: Column) -> Column:
    """Convert a YYYY-MM-DD date to days since 1970-01-01."""
    return unix_date(date.cast("date")).cast("long")


def to_epoch_hour(date: Column, hour: Column) -> Column:
    """Convert a YYYY-MM-DD date and a two-digit hour to hours since 1970-01-01T00:00."""
    return to_epoch_day(date) * HOURS_PER_DAY + hour.cast("long")


def hour_number(time: Column | str) -> Column:
    """Convert an ISO timestamp string to whole hours since 1970-01-01T00:00."""
    return to_epoch_hour(extract_date(time), extract_hour(time))


def epoch_hour_to_day(hour: Column) -> Column:
    """Return the epoch day that contains an epoch hour."""
    return floor(hour / HOURS_PER_DAY)


def hour_of_day(hour: Column) -> Column:
    """Return the hour of day (0 to 23) for an epoch hour."""
    return pmod(hour, lit(HOURS_PER_DAY)).cast("int")


def as_timestamp(hour: Column) -> Column:
    """Convert an epoch hour to `timestamp_ntz`."""
    return parse_timestamp_ntz(lit("1970-01-01")) + make_dt_interval(
        hours=hour.cast("int")
    )


def format_epoch_day(epoch_day: Column) -> Column:
    """Format an epoch day as YYYY-MM-DD."""
    return date_from_unix_date(epoch_day.cast("int")).cast("string")


def zero_pad(number: Column) -> Column:
    """Zero-pad a number below 100 to two digits."""
    return lpad(number.cast("string"), 2, "0")


def hour_text(hour: Column) -> Column:
    """Format an epoch hour as YYYY-MM-DDTHH:00."""
    return concat(
        format_epoch_day(epoch_hour_to_day(hour)),
        lit("T"),
        zero_pad(hour_of_day(hour)),
        lit(":00"),
    )
