"""Cleaning transformations for batch and streaming DataFrames.

They only drop rows with a missing required key, and add or replace columns. Nothing is deduplicated,
and unknown columns pass through. Unparseable values become null, or fail the job when ``strict``
is set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, year

from ticketlake.functions.calendar import month_label, utc_date
from ticketlake.functions.fees import STANDARD_RATES, FeeRates, ticket_fee
from ticketlake.functions.parsing import (
    raise_on_parse_failure,
    parse_date,
    parse_flag,
    parse_integer,
    parse_timestamp,
)
from ticketlake.functions.text import fold, concat_names
from ticketlake.sources.entities import AUTOMOBILES, PEOPLE, TICKETS, Entity

OFFICER_PROFESSION = "POLICE OFFICER"

PARSERS = {
    PEOPLE: {"date_of_birth": parse_date},
    AUTOMOBILES: {"year": parse_integer},
    TICKETS: {
        "ticket_time": parse_timestamp,
        "school_zone_ind": parse_flag,
        "work_zone_ind": parse_flag,
    },
}


def drop_null_keys(raw: DataFrame, entity: Entity) -> DataFrame:
    """Drop rows that are missing any of the entity's required keys."""
    return raw.filter(entity.has_keys())


def _parse_columns(raw: DataFrame, entity: Entity, strict: bool) -> DataFrame:
    columns = {name: parse(col(name)) for name, parse in PARSERS[entity].items()}
    if strict:
        columns = {
            name: raise_on_parse_failure(value, col(name), name)
            for name, value in columns.items()
        }
    return raw.withColumns(columns)


def clean_people(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Trim names, normalize the profession, parse the birth date, and add the full name and officer flag."""
    profession = fold("profession")
    return _parse_columns(drop_null_keys(raw, PEOPLE), PEOPLE, strict).withColumns(
        {
            "first_name": trim("first_name"),
            "last_name": trim("last_name"),
            "profession": profession,
            "full_name": concat_names("first_name", "last_name"),
            "is_officer": profession == OFFICER_PROFESSION,
        }
    )


def clean_automobiles(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Trim the license plate and parse the model year as an integer."""
    parsed_df = _parse_columns(drop_null_keys(raw, AUTOMOBILES), AUTOMOBILES, strict)
    return parsed_df.withColumn("license_plate", trim("license_plate"))


def price_tickets(
    raw: DataFrame, strict: bool = False, rates: FeeRates = STANDARD_RATES
) -> DataFrame:
    """Parse each ticket's timestamp and zone flags, and add its year, month and fee."""
    ticket_date = utc_date("ticket_time")
    return _parse_columns(raw, TICKETS, strict).withColumns(
        {
            "ticket_year": year(ticket_date),
            "ticket_month_str": month_label(ticket_date),
            "ticket_fee": ticket_fee(rates),
        }
    )


def clean_tickets(
    raw: DataFrame, strict: bool = False, rates: FeeRates = STANDARD_RATES
) -> DataFrame:
    """Price the tickets that have a license plate and an officer id. Neither key is normalized."""
    return price_tickets(drop_null_keys(raw, TICKETS), strict, rates)


CLEANERS = {
    PEOPLE: clean_people,
    AUTOMOBILES: clean_automobiles,
    TICKETS: clean_tickets,
}


def cast_ticket_fields(tickets: DataFrame) -> DataFrame:
    """Cast the id, flag and speed columns to the export schema's types if they are still strings."""

    def round_to_int(name: str) -> Column:
        return F.round(col(name).try_cast("double")).try_cast("int")

    casts = {
        "ticket_id": parse_integer(col("ticket_id"), "bigint"),
        "school_zone_ind": parse_flag(col("school_zone_ind")),
        "work_zone_ind": parse_flag(col("work_zone_ind")),
        "speed_limit": round_to_int("speed_limit"),
        "recorded_speed": round_to_int("recorded_speed"),
    }
    string_cols = {name for name, data_type in tickets.dtypes if data_type == "string"}
    return tickets.withColumns(
        {name: value for name, value in casts.items() if name in string_cols}
    )
