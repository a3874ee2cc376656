"""Strict string parsers that return null for invalid input, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    current_timezone,
    lit,
    raise_error,
    when,
)

# Spark's casts accept many formats, so a regex validates the format first and the cast rejects invalid dates.
_DATE_REGEX = r"(?!0000)\d{4}-\d\d-\d\d"
DATE_PATTERN = rf"\A{_DATE_REGEX}\z"
TIMESTAMP_PATTERN = rf"\A{_DATE_REGEX} \d\d:\d\d:\d\d\z"
INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"


def parse_date(text: Column) -> Column:
    """Parse a valid date formatted exactly as ``yyyy-MM-dd``."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid UTC timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``."""
    # Parsing a time zone doubles the cost of the cast, so that branch is constant-folded away in UTC sessions.
    is_utc_session = current_timezone().isin("UTC", "Etc/UTC")
    utc_text = when(is_utc_session, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(TIMESTAMP_PATTERN), utc_text.try_cast("timestamp"))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optional sign followed by ASCII digits as an integer, if it fits ``data_type``."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_flag(value: Column) -> Column:
    """Parse true/t/yes/y/1 and false/f/no/n/0 as booleans, ignoring case and surrounding whitespace."""
    return value.try_cast("boolean")


def raise_on_parse_failure(parsed: Column, raw: Column, column_name: str) -> Column:
    """Return ``parsed``, failing the job with the offending value if a non-null ``raw`` parsed to null."""
    message = concat(
        lit(f"cannot parse {column_name}: '"), raw.cast("string"), lit("'")
    )
    return when(raw.isNotNull(), coalesce(parsed, raise_error(message)))
