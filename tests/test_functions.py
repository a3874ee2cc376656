"""Edge case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal
from ticketlake.functions import calendar, fees, parsing, text


def _invalid_cases(*values: str | None) -> dict:
    return dict.fromkeys((None, "", *values))


CASES = {
    parsing.parse_date: {"2000-02-29": date(2000, 2, 29), "0001-01-01": date(1, 1, 1)}
    | _invalid_cases(
        "1900-02-29", "1990-2-3", " 1990-02-03", "1990-02-03\n", "0000-01-01", "1990"
    ),
    parsing.parse_timestamp: {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)}
    | _invalid_cases(
        "2021-03-14T02:30:00", "2021-03-14 02:30:00.5", "2021-03-14 02:30:00Z"
    )
    | _invalid_cases(
        "2021-03-14 24:00:00",
        "2021-03-14 23:59:60",
        "2021-02-30 00:00:00",
        "2021-03-14",
    ),
    parsing.parse_integer: {
        "15": 15,
        " +2015\t": 2015,
        "-2147483648": -(2**31),
        "007": 7,
    }
    | _invalid_cases(
        "2015.0", "2147483648", "n/a", "1e3", "- 1", "\u00a015", "\x0115", "١٥"
    ),
    parsing.parse_flag: dict.fromkeys(["true", "T", " Yes", "y\t", "1"], True)
    | dict.fromkeys(["FALSE ", "f", "no", "N", "0"], False)
    | _invalid_cases("maybe", "2", "1.0"),
    text.fold: {" straße ": "STRASSE", "\tí\u00a0": "\tÍ\u00a0", None: None},
    text.plate_core: {" ab-12\t": "AB12", "é--": ""},
    text.shape: {"12/ab é": "99/aa é"},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    df = spark.createDataFrame([(value,) for value in CASES[function]], "value string")
    assert_rows_equal(
        df.select("value", function(col("value"))), CASES[function].items()
    )


def test_ticket_fee_for_all_zone_flag_combinations(spark):
    flags = [
        (school, work) for school in (True, False, None) for work in (True, False, None)
    ]
    df = spark.createDataFrame(flags, "school_zone_ind boolean, work_zone_ind boolean")
    fee_rows = df.select(
        fees.ticket_fee(), fees.ticket_fee(fees.FeeRates(1, 2, 3, 4))
    ).collect()
    assert [default_fee for default_fee, _ in fee_rows] == [
        120,
        60,
        60,
        60,
        30,
        30,
        60,
        30,
        30,
    ]
    assert [custom_fee for _, custom_fee in fee_rows] == [4, 2, 2, 3, 1, 1, 3, 1, 1]


def test_leap_day_birthday_is_march_first_in_non_leap_years(spark):
    expected_ages = {
        date(2004, 2, 28): -1,
        date(2022, 2, 28): 17,
        date(2022, 3, 1): 18,
        date(2024, 2, 29): 20,
    }
    df = spark.createDataFrame([(day,) for day in expected_ages], "day date")
    age = calendar.age_on(col("day"), lit(date(2004, 2, 29)))
    assert_rows_equal(df.select("day", age), expected_ages.items())
