"""Joins from tickets to people: to the issuing officer, and by license plate to the vehicle owners.

Nothing is deduplicated, so every matching combination of rows counts: a plate with two owners
bills both, and a duplicate person row doubles that person's totals. To avoid join fan-out, each
side is pre-aggregated and the totals are multiplied by the row count in ``copies``, which gives
the same result as a row-level join however many rows share a join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ticketlake.operators.joins import frequent_values, join_salted, skew_join

MEASURES = ("tickets", "total_fees")


def count_and_fees() -> list[Column]:
    """Return the ``tickets`` and ``total_fees`` aggregate expressions for cleaned tickets."""
    return [count("*").alias("tickets"), F.sum("ticket_fee").alias("total_fees")]


def ticket_events(tickets: DataFrame, key: str) -> DataFrame:
    """Return one event per cleaned ticket, with its ``key``, ``time`` and measures."""
    return tickets.select(key, "ticket_time", lit(1), "ticket_fee").toDF(
        key, "time", *MEASURES
    )


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum expression per measure, keeping its name and defaulting to 0."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]


def count_copies(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by ``columns`` and return each group's row count as ``copies``."""
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def count_person_copies(people: DataFrame, *attributes: str) -> DataFrame:
    return count_copies(people, col("id").alias("person_id"), *attributes)


def count_officer_copies(people: DataFrame, *attributes: str) -> DataFrame:
    return count_copies(
        people.filter("is_officer"), col("id").alias("officer_id"), *attributes
    )


def count_registration_copies(automobiles: DataFrame) -> DataFrame:
    return count_copies(automobiles, "license_plate", "person_id")


def scale_by_copies(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Multiply each measure by ``copies``, then drop that column."""
    return df.withColumns({name: col(name) * col("copies") for name in measures}).drop(
        "copies"
    )


def join_scaled_totals(
    row_counts: DataFrame,
    totals: DataFrame,
    join_key: str,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Join row counts to per-key totals and multiply the measures by ``copies``."""
    return scale_by_copies(skew_join(row_counts, totals, join_key), measures)


def plate_owners(automobiles: DataFrame, people: DataFrame) -> DataFrame:
    """Return each plate's ``person_id`` and ``full_name``, with the join multiplicity as ``copies``."""
    registrations = count_registration_copies(automobiles).withColumnRenamed(
        "copies", "registrations"
    )
    owners = join_scaled_totals(
        registrations,
        count_person_copies(people, "full_name"),
        "person_id",
        ["registrations"],
    )
    return owners.withColumnRenamed("registrations", "copies")


def plate_totals(tickets: DataFrame, *period_cols: str) -> DataFrame:
    """Aggregate ``tickets`` and ``total_fees`` by unnormalized license plate and non-null period."""
    totals = tickets.groupBy("license_plate", *period_cols).agg(*count_and_fees())
    # Drop null periods after aggregating; filtering first would parse every timestamp twice.
    return totals.dropna() if period_cols else totals


def holder_totals(
    tickets: DataFrame, automobiles: DataFrame, *period_cols: str
) -> DataFrame:
    """Aggregate the measures by registered ``person_id`` and period, including ids missing from people."""
    totals = plate_totals(tickets, *period_cols)
    if period_cols:
        hot_keys = frequent_values(automobiles, ["license_plate"])
        registrations = count_registration_copies(automobiles)
        joined = scale_by_copies(
            join_salted(registrations, totals, "license_plate", hot_keys)
        )
    else:
        registrations = automobiles.select("license_plate", "person_id")
        joined = skew_join(registrations, totals, "license_plate")
    return joined.groupBy("person_id", *period_cols).agg(*sum_measures(*MEASURES))


def owner_totals(
    tickets: DataFrame,
    automobiles: DataFrame,
    people: DataFrame,
    period_cols: Sequence[str] = (),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the measures by ``person_id``, period and person attributes, for owners found in ``people``."""
    totals = holder_totals(tickets, automobiles, *period_cols)
    return join_scaled_totals(
        count_person_copies(people, *attributes), totals, "person_id"
    )
