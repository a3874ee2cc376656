"""Reports that count each ticket once, using only the latest record for each vehicle and person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from ticketlake.functions.text import concat_names
from ticketlake.operators.joins import frequent_values, join_salted, skew_join
from ticketlake.operators.latest import latest_or_unkeyed, latest_per_key
from ticketlake.plans.answers import rank_spenders
from ticketlake.plans.billing import plate_totals
from ticketlake.plans.cleaning import clean_automobiles, clean_tickets, drop_null_keys
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.entities import AUTOMOBILES, PEOPLE, TICKETS
from ticketlake.sources.tables import Lakehouse

TICKET_FACTS_TABLE = "report/ticket_facts"


def current_vehicles(raw_automobiles: DataFrame) -> DataFrame:
    """Clean and return each plate's latest registration with a non-null owner."""
    registrations = drop_null_keys(raw_automobiles, AUTOMOBILES)
    return clean_automobiles(latest_per_key(registrations, trim("license_plate")))


def current_names(raw_people: DataFrame) -> DataFrame:
    """Return ``(person_id, full_name)`` from the latest record for each id."""
    # The remaining columns can be pruned: they only break ties between rows with the same name.
    name_versions = raw_people.select("id", "first_name", "last_name", "landed_at")
    return latest_per_key(name_versions, "id").select(
        col("id").alias("person_id"),
        concat_names("first_name", "last_name").alias("full_name"),
    )


def top_spenders_deduplicated(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Rank the top spenders with each ticket billed once, to its plate's current owner."""
    dataset = Dataset(spark, data_dir)
    # The last three columns can be pruned: they only break ties between rows with the same plate and fee.
    ticket_versions = dataset.raw(TICKETS).drop(
        "speed_limit", "recorded_speed", "remarks"
    )
    tickets = clean_tickets(latest_or_unkeyed(ticket_versions, "ticket_id"))
    fees = (
        plate_totals(tickets)
        .join(current_vehicles(dataset.raw(AUTOMOBILES)), "license_plate")
        .groupBy("person_id")
        .agg(F.sum("total_fees").alias("total_fees_paid"))
    )
    return rank_spenders(current_names(dataset.raw(PEOPLE)).join(fees, "person_id"), k)


def ticket_facts(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Build ``report/ticket_facts``: one row per ticket with its issuer, vehicle and owner, if known.

    Tickets can't be pre-aggregated for these joins, so hot plate and officer keys are detected
    first and salted.
    """
    dataset = Dataset(spark, data_dir)
    tickets = dataset.tickets.select(
        "ticket_id", "ticket_time", "ticket_fee", "officer_id", "license_plate"
    )
    names = current_names(dataset.raw(PEOPLE))
    vehicles = skew_join(
        current_vehicles(dataset.raw(AUTOMOBILES)).select(
            "license_plate", "vin", "color", "person_id"
        ),
        names.toDF("person_id", "owner_name"),
        "person_id",
        "left",
    )
    hot_keys = frequent_values(tickets, ["officer_id", "license_plate"])
    tickets_with_officer = join_salted(
        tickets,
        names.toDF("officer_id", "officer_name"),
        "officer_id",
        hot_keys,
        "left",
    )
    enriched_tickets = join_salted(
        tickets_with_officer, vehicles, "license_plate", hot_keys, "left"
    )
    facts = enriched_tickets.select(
        "ticket_id",
        "ticket_time",
        "ticket_fee",
        "officer_id",
        "officer_name",
        *vehicles.columns
    )
    return Lakehouse.at(spark, table_root).store(TICKET_FACTS_TABLE, facts)
