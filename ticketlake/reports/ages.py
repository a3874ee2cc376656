"""Tickets by the vehicle owner's age on the ticket date.

Age depends on both the ticket and the owner, but joining a plate's owners to its ticket dates would
be many-to-many. An owner has at most two ages in a year, so daily totals are collected into one
array per plate and year (at most 366 entries), which is then split at each owner's birthday.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    struct,
    when,
    year,
)

from ticketlake.functions.calendar import month_and_day, utc_date
from ticketlake.operators.joins import frequent_values, join_salted
from ticketlake.plans.billing import (
    MEASURES,
    count_person_copies,
    plate_totals,
    count_registration_copies,
    sum_measures,
)
from ticketlake.plans.dataset import Dataset

AGE_BAND_YEARS = 10


def _join_owner_birth_dates(
    tickets: DataFrame, automobiles: DataFrame, people: DataFrame
) -> DataFrame:
    """Join each plate's yearly ``days`` arrays to its owners' birth dates, with the match count in ``copies``."""
    tickets_with_day = tickets.withColumn("day", month_and_day(utc_date("ticket_time")))
    yearly_totals = (
        plate_totals(tickets_with_day, "ticket_year", "day")
        .groupBy("license_plate", "ticket_year")
        .agg(
            *sum_measures(*MEASURES),
            collect_list(struct("day", *MEASURES)).alias("days"),
        )
    )
    hot_keys = frequent_values(automobiles, ["license_plate", "person_id"])
    birth_dates = count_person_copies(people, "date_of_birth").withColumnRenamed(
        "copies", "people"
    )
    plate_owners = join_salted(
        count_registration_copies(automobiles), birth_dates, "person_id", hot_keys
    )
    owners_with_totals = join_salted(
        plate_owners, yearly_totals, "license_plate", hot_keys
    )
    return owners_with_totals.withColumn("copies", col("copies") * col("people"))


def tickets_by_owner_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly tickets and fees by the owner's age on the ticket date, in ten-year bands.

    The band is null when the birth date is unknown or later than the ticket date.
    """
    dataset = Dataset(spark, data_dir)
    age_at_birthday = col("ticket_year") - year("date_of_birth")

    def sum_before_birthday(measure: str) -> Column:
        days_before_birthday = F.filter(
            "days", lambda day: day["day"] < col("birthday")
        )
        total = aggregate(
            days_before_birthday[measure], lit(0).cast("long"), lambda acc, x: acc + x
        )
        return coalesce(total, lit(0))

    def build_age_band_struct(age: Column, amounts: dict[str, Column]) -> Column:
        age_band = when(age >= 0, age - age % AGE_BAND_YEARS).alias("age_band")
        weighted_amounts = (
            (amount * col("copies")).alias(name) for name, amount in amounts.items()
        )
        return struct(age_band, *weighted_amounts)

    before_birthday = {name: col(f"early_{name}") for name in MEASURES}
    since_birthday = {name: col(name) - before_birthday[name] for name in MEASURES}
    band_totals = array(
        build_age_band_struct(age_at_birthday - 1, before_birthday),
        build_age_band_struct(age_at_birthday, since_birthday),
    )
    return (
        _join_owner_birth_dates(dataset.tickets, dataset.automobiles, dataset.people)
        # Daily totals are only needed in the one year in ten when the owner enters a new age band.
        .withColumn("days", when(age_at_birthday % AGE_BAND_YEARS == 0, col("days")))
        .withColumn("birthday", month_and_day(col("date_of_birth")))
        .withColumns({f"early_{name}": sum_before_birthday(name) for name in MEASURES})
        .select("ticket_year", "person_id", inline(band_totals))
        .filter(col("tickets") > 0)
        .groupBy("ticket_year", "age_band")
        .agg(
            *sum_measures("tickets"),
            count_distinct("person_id").alias("owners"),
            *sum_measures("total_fees"),
        )
    )
