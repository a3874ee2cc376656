"""Reports on the vehicle owners who are billed for tickets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from ticketlake.functions.calendar import month_index
from ticketlake.operators.joins import skew_join
from ticketlake.operators.timeline import totals_as_of
from ticketlake.plans.billing import (
    MEASURES,
    owner_totals,
    count_person_copies,
    plate_totals,
    sum_measures,
    ticket_events,
)
from ticketlake.plans.dataset import Dataset
from ticketlake.plans.gold import fees_by_owner


def top_spenders_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank each year's top ``k`` spenders. Ties share a rank, and all ties at the cutoff are included."""
    dataset = Dataset(spark, data_dir)
    fees = fees_by_owner(
        dataset.tickets, dataset.automobiles, dataset.people, "ticket_year"
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives a full year of rows.
    rank = F.rank().over(
        Window.partitionBy("ticket_year").orderBy(desc("total_fees_paid"))
    )
    return fees.withColumn("rank", rank).filter(col("rank") <= k)


def owner_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's monthly fees, with cumulative and rolling twelve-month totals."""
    dataset = Dataset(spark, data_dir)
    monthly_totals = owner_totals(
        dataset.tickets, dataset.automobiles, dataset.people, ["ticket_month_str"]
    )
    owner_window = Window.partitionBy("person_id").orderBy("month")
    return monthly_totals.withColumn("month", month_index("ticket_month_str")).select(
        "person_id",
        "ticket_month_str",
        "tickets",
        col("total_fees").alias("fees"),
        F.sum("total_fees").over(owner_window).alias("fees_to_date"),
        F.sum("total_fees").over(owner_window.rangeBetween(-11, 0)).alias("fees_12m"),
    )


def fee_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split owners into deciles by total fees and compute each decile's contribution to revenue.

    To avoid a global sort of owners, those with equal totals form one histogram bucket whose rank range
    is split at the decile boundaries. A total revenue of R allows at most sqrt(2R) distinct
    whole-dollar totals, so the histogram always fits in one task.
    """
    dataset = Dataset(spark, data_dir)
    totals = owner_totals(dataset.tickets, dataset.automobiles, dataset.people)
    fee_histogram = totals.groupBy(col("total_fees").alias("fees")).count()
    cumulative_histogram = fee_histogram.withColumns(
        {
            "stop": F.sum("count").over(Window.orderBy(desc("fees"))),
            "all_owners": F.sum("count").over(Window.partitionBy()),
        }
    )

    def count_owners_before(decile: Column) -> Column:
        return ceil((decile - 1) * col("all_owners") / 10)

    decile = col("decile")
    overlap = least("stop", count_owners_before(decile + 1)) - greatest(
        col("stop") - col("count"), count_owners_before(decile)
    )
    deciles = (
        cumulative_histogram.withColumn("decile", explode(sequence(lit(1), lit(10))))
        .withColumn("owners", overlap)
        .filter(col("owners") > 0)
        .groupBy("decile")
        .agg(
            F.sum("owners").alias("owners"),
            F.sum(col("owners") * col("fees")).alias("total_fees"),
            F.min("fees").alias("min_fees"),
            F.max("fees").alias("max_fees"),
        )
    )
    fee_sum = F.sum("total_fees")
    cumulative_share = fee_sum.over(Window.orderBy("decile")) / fee_sum.over(
        Window.partitionBy()
    )
    return deciles.withColumn("cumulative_share", cumulative_share)


def fees_by_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare professions by ownership, tickets and fees per person, including people without a vehicle."""
    dataset = Dataset(spark, data_dir)
    registrations = dataset.automobiles.select("license_plate", "person_id")
    totals_by_owner = (
        skew_join(registrations, plate_totals(dataset.tickets), "license_plate", "left")
        .groupBy("person_id")
        .agg(*sum_measures(*MEASURES))
    )
    people = skew_join(
        count_person_copies(dataset.people, "profession"),
        totals_by_owner,
        "person_id",
        "left",
    )
    row_measures = {
        "people": lit(1),
        "owners": col("tickets").isNotNull().cast("int"),
        "ticketed": (col("tickets") > 0).cast("int"),
        "tickets": col("tickets"),
        "total_fees": col("total_fees"),
    }
    return (
        people.withColumns(
            {name: value * col("copies") for name, value in row_measures.items()}
        )
        .groupBy("profession")
        .agg(*sum_measures(*row_measures))
        .withColumn("fees_per_person", col("total_fees") / col("people"))
    )


def fees_by_owner_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill each ticket once, to the plate's latest registered owner as of the ticket time.

    Tickets with no timestamp or no prior registration are aggregated under a null ``person_id``.
    """
    dataset = Dataset(spark, data_dir)
    tickets = ticket_events(dataset.tickets, "license_plate")
    registrations = dataset.automobiles.select(
        "license_plate", col("landed_at").alias("time"), "person_id"
    )
    return totals_as_of(
        tickets, registrations, "license_plate", "time", "person_id", MEASURES
    )
