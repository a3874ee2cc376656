"""Trace the join, aggregation and ranking steps applied to the cleaned data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, count, count_if

from ticketlake.operators import ranking
from ticketlake.operators.joins import skew_join
from ticketlake.plans import billing, gold
from ticketlake.plans.answers import rank_spenders
from ticketlake.plans.dataset import Dataset


def join_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each officer's ticket totals to their row count in people (the join fan-out)."""
    dataset = Dataset(spark, data_dir)
    officer_totals = dataset.tickets.groupBy("officer_id").agg(
        *billing.count_and_fees()
    )
    return skew_join(
        billing.count_officer_copies(dataset.people, "full_name"),
        officer_totals,
        "officer_id",
    )


def join_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each license plate's ticket and fee totals to each of its registered owners."""
    dataset = Dataset(spark, data_dir)
    registrations = billing.count_registration_copies(dataset.automobiles)
    return billing.join_scaled_totals(
        registrations, billing.plate_totals(dataset.tickets), "license_plate"
    )


def join_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket and fee totals per known person ID after the vehicle and owner joins."""
    dataset = Dataset(spark, data_dir)
    return billing.owner_totals(dataset.tickets, dataset.automobiles, dataset.people)


def count_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute ticket counts per officer, without writing them, to validate the stored table."""
    dataset = Dataset(spark, data_dir)
    return gold.count_by_officer(dataset.tickets, dataset.people)


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute ticket counts per month, without writing them, to validate the stored table."""
    return gold.count_by_month(Dataset(spark, data_dir).tickets)


def sum_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total fees for every owner, not just the stored top ten."""
    dataset = Dataset(spark, data_dir)
    return gold.fees_by_owner(dataset.tickets, dataset.automobiles, dataset.people)


def count_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned people rows and the police officers among them."""
    people = Dataset(spark, data_dir).people
    return people.agg(
        count("*").alias("people"), count_if("is_officer").alias("officers")
    )


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ticket years, which helps detect clock errors."""
    return Dataset(spark, data_dir).tickets.select("ticket_year").distinct()


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all months by descending ticket count."""
    order = ranking.ranking_order("ticket_count", ["ticket_month_str"])
    return ranking.with_row_number(count_by_month(spark, data_dir), order, "position")


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all months in chronological order, nulls first."""
    order = [asc_nulls_first("ticket_month_str")]
    return ranking.with_row_number(count_by_month(spark, data_dir), order, "position")


def top_k(
    spark: SparkSession, data_dir: str, k: int = gold.TOP_SPENDERS_LIMIT
) -> DataFrame:
    """Return the top ``k`` owners by total fees without writing the result."""
    return gold.select_top_spenders(sum_by_entity(spark, data_dir), k)


def rank_rows(
    spark: SparkSession, data_dir: str, k: int = gold.TOP_SPENDERS_LIMIT
) -> DataFrame:
    """Rank the top ``k`` spenders, showing how ties are broken."""
    return rank_spenders(sum_by_entity(spark, data_dir), k)
