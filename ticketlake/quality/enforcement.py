"""Data quality audits of ticket issuers, recorded times and speeds, and the effects of corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from ticketlake.functions.calendar import SECONDS_PER_HOUR
from ticketlake.functions.fees import ticket_fee, zone_name
from ticketlake.operators.quantiles import histogram_percentiles
from ticketlake.operators.timeline import totals_as_of
from ticketlake.plans.billing import MEASURES, sum_measures, ticket_events
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.entities import TICKETS

PLAUSIBLE_SPEED_RANGE = (1, 250)

_ROUNDING_SECONDS = SECONDS_PER_HOUR // 2
_MIN_ROUNDED = 5
_MIN_ROUNDED_SHARE = 0.2
_CORRECTABLE_COLUMNS = (
    "license_plate",
    "officer_id",
    "ticket_time",
    "school_zone_ind",
    "work_zone_ind",
)


def issuer_status_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets by the issuer's officer status as of the ticket time.

    The officer ranking includes anyone who was ever an officer. This audit uses the issuer's latest
    people record as of the ticket time: ``officer``, ``civilian``, or ``unrecorded`` if there is none.
    Tickets with no valid timestamp are ``unknown_time``, so the totals cover every cleaned ticket.
    """
    dataset = Dataset(spark, data_dir)
    status_history = dataset.people.select(
        col("id").alias("officer_id"),
        col("landed_at").alias("time"),
        when(col("is_officer"), "officer").otherwise("civilian").alias("status"),
    )
    tickets = ticket_events(dataset.tickets, "officer_id")
    totals = totals_as_of(
        tickets.dropna(), status_history, "officer_id", "time", "status", MEASURES
    )
    null_time_totals = (
        tickets.filter("time IS NULL")
        .groupBy(lit("unknown_time").alias("status"))
        .agg(*sum_measures(*MEASURES))
    )
    return totals.fillna("unrecorded").unionByName(null_time_totals)


def rounded_ticket_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issuers who round times to the half hour, which distorts patrol, burst and hourly metrics.

    One ticket in 1,800 falls on a half-hour boundary by chance. Issuers are flagged when they have
    at least five such tickets, making up at least 20% of their timestamped tickets.
    """
    is_rounded = unix_seconds("ticket_time") % _ROUNDING_SECONDS == 0
    return (
        Dataset(spark, data_dir)
        .tickets.groupBy("officer_id")
        .agg(
            count("ticket_time").alias("tickets"), count_if(is_rounded).alias("rounded")
        )
        .withColumn("share", try_divide("rounded", "tickets"))
        .filter((col("rounded") >= _MIN_ROUNDED) & (col("share") >= _MIN_ROUNDED_SHARE))
    )


def speed_excess_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess speed percentiles and suspect ticket counts per speed limit and zone.

    ``no_reading`` counts missing or out-of-range speeds, which are excluded from the exact percentiles.
    ``not_speeding`` counts readings at or below the limit.
    """
    valid_speed = when(
        col("recorded_speed").between(*PLAUSIBLE_SPEED_RANGE), col("recorded_speed")
    )
    excess = valid_speed.cast("long") - col("speed_limit")
    histogram = (
        Dataset(spark, data_dir)
        .tickets.groupBy(
            "speed_limit", zone_name().alias("zone"), excess.alias("excess")
        )
        .agg(
            count("*").alias("tickets"),
            count_if(valid_speed.isNull()).alias("no_reading"),
            count_if(excess <= 0).alias("not_speeding"),
        )
    )
    percentiles = {"median_excess": 50, "p85_excess": 85, "max_excess": 100}
    counts = sum_measures("tickets", "no_reading", "not_speeding")
    group_cols = ["speed_limit", "zone"]
    return histogram_percentiles(
        histogram, group_cols, "excess", "tickets", percentiles, *counts
    )


def correction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize corrections by changed columns, with ticket counts and fees before and after.

    The earliest and latest versions of each ticket id are compared. A version with no license plate
    or officer id has a zero fee, so a correction that removes either cancels the fee.
    """
    version = struct(
        "landed_at",
        *_CORRECTABLE_COLUMNS,
        when(TICKETS.has_keys(), ticket_fee()).otherwise(0).alias("fee")
    )

    def get_name_if_changed(name: str) -> Column:
        return when(~col("earliest")[name].eqNullSafe(col("latest")[name]), name)

    return (
        Dataset(spark, data_dir)
        .raw(TICKETS)
        .filter(col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(F.min(version).alias("earliest"), F.max(version).alias("latest"))
        .groupBy(
            concat_ws(",", *map(get_name_if_changed, _CORRECTABLE_COLUMNS)).alias(
                "changed"
            )
        )
        .agg(
            count("*").alias("tickets"),
            F.sum("earliest.fee").alias("fees_before"),
            F.sum("latest.fee").alias("fees_after"),
        )
        .filter(col("changed") != "")
    )
