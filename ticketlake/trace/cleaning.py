"""Debug views of the cleaning steps. Most count rows by raw value and resulting cleaned value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ticketlake.plans.cleaning import CLEANERS, drop_null_keys
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.entities import AUTOMOBILES, PEOPLE, TICKETS, Entity
from ticketlake.sources.landing import read_landing


def compare_raw_and_cleaned(
    raw_df: DataFrame, entity: Entity, input_cols: list[str], *output_cols: str
) -> DataFrame:
    """Return the ``row_count`` for each combination of ``raw_<input>`` values and cleaned ``output_cols``."""
    raw_cols = {f"raw_{name}": col(name) for name in input_cols}
    cleaned_df = CLEANERS[entity](raw_df.withColumns(raw_cols))
    return cleaned_df.groupBy(*raw_cols, *output_cols).agg(
        count("*").alias("row_count")
    )


def _trace_cleaning(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    input_cols: list[str],
    *output_cols: str,
) -> DataFrame:
    return compare_raw_and_cleaned(
        Dataset(spark, data_dir).raw(entity), entity, input_cols, *output_cols
    )


def require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw people rows that cleaning retains: those with a non-null ID."""
    return drop_null_keys(Dataset(spark, data_dir).raw(PEOPLE), PEOPLE)


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw tickets that cleaning retains: those with a non-null plate and officer ID."""
    return drop_null_keys(Dataset(spark, data_dir).raw(TICKETS), TICKETS)


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people rows that count as police officers."""
    return (
        Dataset(spark, data_dir).people.filter("is_officer").select("id", "full_name")
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the derived columns that cleaning adds to each ticket."""
    return Dataset(spark, data_dir).tickets.select(
        "ticket_id", "ticket_year", "ticket_month_str", "ticket_fee"
    )


def category_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which spellings of a profession make a police officer."""
    return _trace_cleaning(spark, data_dir, PEOPLE, ["profession"], "is_officer")


def tiered_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the fee for each combination of zone flags, including nulls."""
    return _trace_cleaning(
        spark, data_dir, TICKETS, ["school_zone_ind", "work_zone_ind"], "ticket_fee"
    )


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each registered plate before and after trimming."""
    return _trace_cleaning(
        spark, data_dir, AUTOMOBILES, ["license_plate"], "license_plate"
    )


def upper_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw profession is normalized."""
    return _trace_cleaning(spark, data_dir, PEOPLE, ["profession"], "profession")


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the full name derived from each raw first and last name."""
    return _trace_cleaning(
        spark, data_dir, PEOPLE, ["first_name", "last_name"], "full_name"
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw date of birth is parsed."""
    return _trace_cleaning(spark, data_dir, PEOPLE, ["date_of_birth"], "date_of_birth")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw ticket time is parsed."""
    return _trace_cleaning(spark, data_dir, TICKETS, ["ticket_time"], "ticket_time")


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the year extracted from each raw ticket time."""
    return _trace_cleaning(spark, data_dir, TICKETS, ["ticket_time"], "ticket_year")


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the month key derived from each raw ticket time."""
    return _trace_cleaning(
        spark, data_dir, TICKETS, ["ticket_time"], "ticket_month_str"
    )


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw model year is cast to an integer."""
    return _trace_cleaning(spark, data_dir, AUTOMOBILES, ["year"], "year")


def cast_boolean(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Show how the raw zone flags in the ticket files are cast to booleans."""
    flag_cols = ["school_zone_ind", "work_zone_ind"]
    return compare_raw_and_cleaned(
        TICKETS.rows(read_landing(spark, landing_dir)), TICKETS, flag_cols, *flag_cols
    )
