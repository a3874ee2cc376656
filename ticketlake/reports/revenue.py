"""Reports on fee revenue by zone and under alternative fee schedules."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    floor,
    lead,
    lit,
    sequence,
    substring,
    when,
    year,
)

from ticketlake.functions.calendar import utc_date
from ticketlake.functions.fees import FeeRates, ticket_fee, zone_name
from ticketlake.plans.billing import MEASURES, count_and_fees, sum_measures
from ticketlake.plans.dataset import Dataset


def zone_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets and fees by month and zone type, with yearly subtotals and ``all`` totals.

    Tickets without a valid timestamp are assigned to the ``unknown`` period.
    """
    monthly_zone_totals = (
        Dataset(spark, data_dir)
        .tickets.groupBy("ticket_month_str", zone_name().alias("zone"))
        .agg(*count_and_fees())
    )
    # Roll up pre-aggregated totals to avoid exploding every ticket into six rows.
    month = col("ticket_month_str")
    all_label = lit("all")
    periods = array(month, coalesce(substring(month, 1, 4), lit("unknown")), all_label)
    return (
        monthly_zone_totals.withColumn("period", explode(array_compact(periods)))
        .withColumn("zone", explode(array("zone", all_label)))
        .groupBy("period", "zone")
        .agg(*sum_measures(*MEASURES))
    )


def _decade(date_col: Column | str) -> Column:
    return floor(year(date_col) / 10)


def rate_periods(schedules: DataFrame) -> DataFrame:
    """Return each schedule's rates with ``first_day`` to ``last_day`` intervals covering every possible date.

    The period before a schedule's first rate has null fees.
    """
    placeholders = schedules.select("schedule_name").distinct()
    schedule_window = Window.partitionBy("schedule_name").orderBy(
        "valid_from", "rate_id"
    )
    return schedules.unionByName(placeholders, allowMissingColumns=True).withColumns(
        {
            "first_day": coalesce("valid_from", lit(date.min.isoformat()).cast("date")),
            "last_day": coalesce(
                lead("valid_from").over(schedule_window) - 1,
                lit(date.max.isoformat()).cast("date"),
            ),
        }
    )


def reprice_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice all tickets under each effective-dated fee schedule and compare yearly revenue with standard fees.

    A ticket issued before a schedule's first rate keeps its standard fee.
    """
    dataset = Dataset(spark, data_dir)
    daily_totals = (
        dataset.tickets.fillna(False, ["school_zone_ind", "work_zone_ind"])
        .groupBy(
            utc_date("ticket_time").alias("day"), "school_zone_ind", "work_zone_ind"
        )
        .agg(*count_and_fees())
    )
    # Explode each period into the decade bins it overlaps to turn the range join into an equi-join.
    periods = rate_periods(dataset.fee_schedules).withColumn(
        "decade", explode(sequence(_decade("first_day"), _decade("last_day")))
    )
    in_period = col("day").between(col("first_day"), col("last_day"))
    rates = FeeRates(
        col("base_fee"), col("school_fee"), col("work_fee"), col("both_fee")
    )
    return (
        daily_totals.join(periods, (_decade("day") == col("decade")) & in_period)
        .withColumns(
            {
                "repriced": when(col("valid_from").isNotNull(), col("tickets")),
                "standard_fees": col("total_fees"),
                "scheduled_fees": coalesce(
                    col("tickets") * ticket_fee(rates), "total_fees"
                ),
            }
        )
        .groupBy("schedule_name", year("day").alias("ticket_year"))
        .agg(*sum_measures("tickets", "repriced", "standard_fees", "scheduled_fees"))
    )
