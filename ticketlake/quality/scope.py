"""Audit of tickets outside the study scope: adult citizens during the study years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year

from ticketlake.functions.calendar import (
    FIRST_STUDY_YEAR,
    LAST_STUDY_YEAR,
    age_on,
    utc_date,
)
from ticketlake.operators.joins import frequent_values, join_salted, skew_join
from ticketlake.plans.dataset import Dataset

ADULT_AGE = 18


def out_of_scope_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the tickets dated outside the study years, or on a plate with an owner under eighteen.

    Only the youngest owner of each plate needs checking, which avoids fan-out in the ticket join.
    """
    dataset = Dataset(spark, data_dir)
    latest_birth_date = F.max("date_of_birth").alias("date_of_birth")
    birth_dates = dataset.people.groupBy(col("id").alias("person_id")).agg(
        latest_birth_date
    )
    registrations = dataset.automobiles.select("license_plate", "person_id")
    youngest_owners = (
        skew_join(registrations, birth_dates, "person_id")
        .groupBy("license_plate")
        .agg(latest_birth_date)
    )

    ticket_cols = ["ticket_id", "license_plate", "officer_id", "ticket_time"]
    hot_keys = frequent_values(dataset.tickets, ["license_plate"])
    ticket_date = utc_date("ticket_time")
    is_minor = age_on(ticket_date, col("date_of_birth")) < ADULT_AGE
    return (
        join_salted(
            dataset.tickets.select(*ticket_cols),
            youngest_owners,
            "license_plate",
            hot_keys,
            "left",
        )
        .select(
            *ticket_cols,
            (~year(ticket_date).between(FIRST_STUDY_YEAR, LAST_STUDY_YEAR)).alias(
                "outside_period"
            ),
            coalesce(is_minor, lit(False)).alias("minor_owner"),
        )
        .filter("outside_period OR minor_owner")
    )
