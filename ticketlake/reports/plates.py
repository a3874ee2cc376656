"""Reports on ticketed plates and their vehicles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_date, when

from ticketlake.functions.calendar import utc_date
from ticketlake.functions.text import fold
from ticketlake.operators.joins import skew_join, set_digest
from ticketlake.operators.timeline import build_validity_intervals
from ticketlake.plans.billing import plate_totals, sum_measures
from ticketlake.plans.dataset import Dataset


def repeat_offenders(
    spark: SparkSession, data_dir: str, threshold: int = 3, window_days: int = 365
) -> DataFrame:
    """Find plates with at least ``threshold`` tickets in a rolling ``window_days`` window, and their peak dates."""
    tickets = Dataset(spark, data_dir).tickets.withColumn(
        "day", utc_date("ticket_time")
    )
    rolling_window = (
        Window.partitionBy("license_plate")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_count, day = col("load"), col("day")
    return (
        plate_totals(tickets, "day")
        .withColumn("load", F.sum("tickets").over(rolling_window))
        .withColumn(
            "peak_tickets",
            F.max(rolling_count).over(Window.partitionBy("license_plate")),
        )
        .filter(col("peak_tickets") >= threshold)
        .groupBy("license_plate")
        .agg(
            F.min(when(rolling_count >= threshold, day)).alias("first_reached"),
            F.max(rolling_count).alias("peak_tickets"),
            F.min(when(rolling_count == col("peak_tickets"), day)).alias("peak_date"),
            *sum_measures("tickets"),
        )
    )


def new_and_returning_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's plates and tickets, split by new (first ticketed that month) and returning plates."""
    monthly_totals = plate_totals(Dataset(spark, data_dir).tickets, "ticket_month_str")
    first_month = F.min("ticket_month_str").over(Window.partitionBy("license_plate"))
    is_new = col("is_new")

    def sum_tickets_if(condition: Column) -> Column:
        return F.sum(when(condition, col("tickets")).otherwise(0))

    return (
        monthly_totals.withColumn("is_new", col("ticket_month_str") == first_month)
        .groupBy("ticket_month_str")
        .agg(
            count_if(is_new).alias("new_plates"),
            count_if(~is_new).alias("returning_plates"),
            sum_tickets_if(is_new).alias("new_tickets"),
            sum_tickets_if(~is_new).alias("returning_tickets"),
        )
    )


def plate_ownership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each plate's ownership history as validity intervals, for resolving billing disputes.

    Owners registered at the same timestamp own the plate jointly until the set of owners changes.
    ``is_billed`` marks the one that ``fees_by_owner_at_time`` charges.
    """
    automobiles = Dataset(spark, data_dir).automobiles
    key_cols = ["license_plate", "valid_from"]
    owners = (
        automobiles.withColumnRenamed("landed_at", "valid_from")
        .select(*key_cols, "person_id")
        .distinct()
    )
    owner_group = struct(
        set_digest(col("person_id")).alias("members"),
        F.max("person_id").alias("billed"),
    )
    periods = build_validity_intervals(
        owners.groupBy(key_cols).agg(owner_group.alias("party")), *key_cols, "party"
    )
    return skew_join(owners, periods, key_cols).select(
        *key_cols,
        "valid_to",
        "person_id",
        (col("person_id") == col("party.billed")).alias("is_billed"),
    )


def vehicle_ticket_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tickets per vehicle by color and model year, including vehicles with no tickets."""
    dataset = Dataset(spark, data_dir)
    vehicles = dataset.automobiles.select(
        "license_plate", fold("color").alias("color"), "year"
    )
    return (
        skew_join(
            vehicles.distinct(), plate_totals(dataset.tickets), "license_plate", "left"
        )
        .groupBy("color", "year")
        .agg(
            count("*").alias("vehicles"),
            count("tickets").alias("ticketed_vehicles"),
            *sum_measures("tickets"),
        )
        .withColumn("tickets_per_vehicle", col("tickets") / col("vehicles"))
    )
