"""Calendar arithmetic in UTC, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    substring,
    unix_seconds,
    weekday,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

FIRST_STUDY_YEAR = 2020
LAST_STUDY_YEAR = 2023


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(time_bucket(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def month_label(date: Column) -> Column:
    """Format a date as a sortable ``yyyy-MM`` string."""
    return substring(date.cast("string"), 1, 7)


def month_index(label: Column | str) -> Column:
    """Convert a ``yyyy-MM`` label to months since year 0, so adjacent months differ by one."""
    return (
        substring(label, 1, 4).cast("int") * 12 + substring(label, 6, 2).cast("int") - 1
    )


def month_and_day(date: Column) -> Column:
    """Encode the month and day as a sortable integer, such as 1231 for 31 December."""
    return month(date) * 100 + dayofmonth(date)


def age_on(as_of_date: Column, birth_date: Column) -> Column:
    """Return the age in whole years, negative before birth. In non-leap years, 29 February counts as 1 March."""
    return (
        year(as_of_date)
        - year(birth_date)
        - (month_and_day(as_of_date) < month_and_day(birth_date)).cast("int")
    )
