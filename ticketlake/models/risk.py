"""Probability models trained on earlier years, with the last study year held out for validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log1p,
    month,
    when,
)

from ticketlake.functions.calendar import (
    LAST_STUDY_YEAR,
    iso_weekday,
    utc_date,
    utc_hour,
)
from ticketlake.models.logistic import fit_logistic_regression
from ticketlake.plans.billing import sum_measures
from ticketlake.plans.dataset import Dataset
from ticketlake.workspace import materialize


def reoffence_risk(
    spark: SparkSession, data_dir: str, year: int = LAST_STUDY_YEAR
) -> DataFrame:
    """Estimate each plate's probability of being ticketed in ``year`` from its prior history.

    The model is trained on the same target for the previous year. Its features are the time since
    the plate's last ticket and its expected ticket count at a constant share of all tickets; the
    latter stays comparable regardless of history length and volume growth.
    """
    ticket_year = col("ticket_year")
    month_index = ticket_year * 12 + month(utc_date("ticket_time")) - 1
    histories = (
        Dataset(spark, data_dir)
        .tickets.groupBy("license_plate")
        .agg(
            count_if(ticket_year < year).alias("prior_tickets"),
            count_if(ticket_year == year - 1).alias("last_year"),
            count_if(ticket_year == year - 2).alias("year_before"),
            F.max(when(ticket_year < year, month_index)).alias("latest"),
            F.max(when(ticket_year < year - 1, month_index)).alias("latest_a_year_ago"),
            (count_if(ticket_year == year) > 0).alias("reoffended"),
        )
    )
    plates = materialize(histories.filter(col("prior_tickets") > 0), "plate-histories")
    prior_total, last_year_total, year_before_total = plates.agg(
        *sum_measures("prior_tickets", "last_year", "year_before")
    ).first()
    projected_total = (
        2 * last_year_total - year_before_total
        if year_before_total
        else last_year_total
    )

    def build_features(
        ticket_count: Column, scale: float, latest_month_col: str, target_year: int
    ) -> dict[str, Column]:
        months_since_ticket = least(target_year * 12 - col(latest_month_col), lit(24))
        return {
            "pace": F.round(log1p(ticket_count * scale), 2),
            "quiet_years": months_since_ticket / 12,
        }

    older_count = col("prior_tickets") - col("last_year")
    training_features = build_features(
        older_count,
        last_year_total / max(prior_total - last_year_total, 1),
        "latest_a_year_ago",
        year - 1,
    )
    scoring_features = build_features(
        col("prior_tickets"),
        max(projected_total, 1) / max(prior_total, 1),
        "latest",
        year,
    )
    training_df = plates.filter(older_count > 0).withColumns(
        {**training_features, "again": col("last_year") > 0}
    )
    risk = fit_logistic_regression(
        training_df, "again", numeric=list(training_features)
    )
    return plates.withColumns(scoring_features).select(
        "license_plate", "prior_tickets", "reoffended", risk.alias("risk")
    )


def school_zone_estimates(
    spark: SparkSession, data_dir: str, year: int = LAST_STUDY_YEAR
) -> DataFrame:
    """Estimate the school-zone probability of tickets with a null flag or issued in ``year`` or later.

    A null flag is billed as no school zone, so this shows where fees may have been lost. The model
    is trained on the other tickets' speed limit, hour on school days, month and work-zone flag.
    """
    ticket_date = utc_date("ticket_time")
    limit_bucket = least(greatest(floor(col("speed_limit") / 5), lit(1)), lit(15))
    feature_specs = {
        "limit": (
            when(col("speed_limit").isNull(), 0).otherwise(limit_bucket).cast("int"),
            16,
        ),
        "hour": (
            when(iso_weekday(ticket_date) <= 5, utc_hour("ticket_time")).otherwise(24),
            25,
        ),
        "month": (month(ticket_date) - 1, 12),
        "work": (coalesce(col("work_zone_ind").cast("int"), lit(2)), 3),
    }
    tickets = (
        Dataset(spark, data_dir)
        .tickets.filter(col("ticket_time").isNotNull())
        .withColumns({name: expr for name, (expr, _) in feature_specs.items()})
    )
    is_training = col("school_zone_ind").isNotNull() & (col("ticket_year") < year)
    probability = fit_logistic_regression(
        tickets.filter(is_training),
        "school_zone_ind",
        categorical={
            name: num_levels for name, (_, num_levels) in feature_specs.items()
        },
    )
    return tickets.filter(~is_training).select(
        "ticket_id", "ticket_time", "school_zone_ind", probability.alias("probability")
    )
