"""Birth dates, ages and UTC time buckets, all independent of the session time zone."""

from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    make_date,
    pmod,
    regexp_replace,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

# Matches month/day/year against the entire string. Year 0 is not a valid calendar year.
_BIRTH_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)


class AgeRule(StrEnum):
    """Rule that determines when a user's age increments."""

    CALENDAR = "calendar"
    # The legacy rule uses a zero-based current month, so ages increment one month late.
    ZERO_BASED_MONTH = "zero_based_month"


def parse_birth_date(text: Column) -> Column:
    """Parse an `M/d/yyyy` date, returning null for any other format or an invalid date."""
    # Any other format matches the second alternative and becomes "--", which casts to null.
    return regexp_replace(text, rf"{_BIRTH_DATE_PATTERN}|(?s).+", "$3-$1-$2").try_cast(
        "date"
    )


def month_and_day(date_col: Column) -> Column:
    """Encode the month and day as a sortable integer, e.g. 1021 for 21 October."""
    return F.month(date_col) * 100 + dayofmonth(date_col)


def age_on(birth_date: Column, as_of: date, rule: AgeRule = AgeRule.CALENDAR) -> Column:
    """Return the age in whole years on `as_of`, which is negative for a later birth date."""
    month = as_of.month if AgeRule(rule) is AgeRule.CALENDAR else as_of.month - 1
    is_before_birthday = month_and_day(birth_date) > month * 100 + as_of.day
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def birthday_in(year: Column, birth_date: Column) -> Column:
    """Return the birthday in `year`. 29 February maps to 1 March in non-leap years."""
    month_start = make_date(year, F.month(birth_date), lit(1))
    return date_add(month_start, dayofmonth(birth_date) - 1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned window of length `duration`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(duration)))
    )


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add an exact duration to `timestamp`, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(duration))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC day of `timestamp` as the number of days since the epoch."""
    return floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(utc_day(timestamp))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the UTC month that contains `timestamp`."""
    return trunc(utc_date(timestamp), "month")
