"""Time-series reports on ticket volume.

Every report first aggregates the tickets to one row per period, so the size of unpartitioned
windows is bounded by the number of periods rather than the number of tickets.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lag,
    lit,
    min_by,
    month,
    struct,
    try_divide,
    when,
    year,
)

from ticketlake.functions.calendar import (
    FIRST_STUDY_YEAR,
    LAST_STUDY_YEAR,
    iso_weekday,
    month_index,
    utc_date,
    utc_hour,
)
from ticketlake.plans.dataset import Dataset
from ticketlake.plans.gold import count_by_month

BASELINE_DAYS = 28
SPIKE_FACTOR = 2


def _fill_missing_counts(spine: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join ``counts`` onto ``spine`` and fill missing counts with 0."""
    # Plain equality would push a null filter down to the tickets, parsing each timestamp again.
    join_condition = [spine[key].eqNullSafe(counts[key]) for key in spine.columns]
    return (
        spine.join(counts, join_condition, "left")
        .drop(*(counts[key] for key in spine.columns))
        .fillna(0)
    )


def count_by_day(
    tickets: DataFrame,
    first_year: int = FIRST_STUDY_YEAR,
    last_year: int = LAST_STUDY_YEAR,
) -> DataFrame:
    """Count tickets for every ``ticket_date`` in the given years, with 0 for days without any."""
    first_day = date(first_year, 1, 1)
    days = tickets.sparkSession.range(
        0, (date(last_year + 1, 1, 1) - first_day).days, 1, 1
    )
    date_spine = days.select(
        date_add(lit(first_day), days.id.cast("int")).alias("ticket_date")
    )
    counts = tickets.groupBy(utc_date("ticket_time").alias("ticket_date")).agg(
        count("*").alias("tickets")
    )
    return _fill_missing_counts(date_spine, counts)


def _non_null_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_month(Dataset(spark, data_dir).tickets).dropna()


def _with_period_change(
    periods: DataFrame, period_index: Column, measure: str
) -> DataFrame:
    """Add the ``previous`` calendar period's measure and the ``change`` from it.

    ``previous`` is 0 after a gap and null for the first period.
    """
    window = Window.orderBy(period_index)
    index_diff = period_index - lag(period_index).over(window)
    previous = when(index_diff == 1, lag(measure).over(window)).when(index_diff > 1, 0)
    return periods.withColumns(
        {"previous": previous, "change": col(measure) - previous}
    )


def peak_month_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the most tickets in each year, breaking ties by earliest month."""
    peak_month = min_by(
        "ticket_month_str", struct(-col("ticket_count"), "ticket_month_str")
    )
    return (
        _non_null_monthly_counts(spark, data_dir)
        .groupBy("ticket_year")
        .agg(
            peak_month.alias("ticket_month_str"),
            F.max("ticket_count").alias("ticket_count"),
        )
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's change and growth rate relative to the previous calendar year."""
    yearly_counts = (
        _non_null_monthly_counts(spark, data_dir)
        .groupBy("ticket_year")
        .agg(F.sum("ticket_count").alias("total_tickets"))
    )
    changes = _with_period_change(yearly_counts, col("ticket_year"), "total_tickets")
    return changes.withColumn("growth", try_divide("change", "previous"))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's change from the previous calendar month."""
    monthly_counts = _non_null_monthly_counts(spark, data_dir).drop("ticket_year")
    return _with_period_change(
        monthly_counts, month_index("ticket_month_str"), "ticket_count"
    )


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each calendar month by its year's monthly average to remove yearly growth.

    An index of 1 is an average month. ``peak_years`` counts the study years in which the month
    had the most tickets.
    """
    monthly_counts = (
        count_by_day(Dataset(spark, data_dir).tickets)
        .groupBy(
            year("ticket_date").alias("year"),
            month("ticket_date").alias("month_of_year"),
        )
        .agg(F.sum("tickets").alias("tickets"))
    )
    tickets = col("tickets")
    year_window = Window.partitionBy("year")
    normalized = monthly_counts.withColumns(
        {
            "weight": try_divide(12 * tickets, F.sum(tickets).over(year_window)),
            "is_peak": (tickets > 0) & (tickets == F.max(tickets).over(year_window)),
        }
    )
    return normalized.groupBy("month_of_year").agg(
        F.sum(tickets).alias("tickets"),
        avg("weight").alias("seasonal_index"),
        count_if("is_peak").cast("int").alias("peak_years"),
    )


def daily_rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study day's count and 7-day rolling sum, and flag days over twice the trailing mean."""
    date_window = Window.orderBy("ticket_date")
    trailing_window = date_window.rowsBetween(-BASELINE_DAYS, -1)
    baseline = when(
        count("*").over(trailing_window) == BASELINE_DAYS,
        avg("tickets").over(trailing_window),
    )
    return count_by_day(Dataset(spark, data_dir).tickets).withColumns(
        {
            "tickets_7d": F.sum("tickets").over(date_window.rowsBetween(-6, 0)),
            "baseline": baseline,
            "is_spike": coalesce(col("tickets") > SPIKE_FACTOR * baseline, lit(False)),
        }
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all, school-zone and work-zone tickets in each of the week's 168 hours."""
    counts = (
        Dataset(spark, data_dir)
        .tickets.groupBy(
            iso_weekday(utc_date("ticket_time")).alias("weekday"),
            utc_hour("ticket_time").alias("hour"),
        )
        .agg(
            count("*").alias("tickets"),
            count_if("school_zone_ind").alias("school_tickets"),
            count_if("work_zone_ind").alias("work_tickets"),
        )
    )
    hour_spine = spark.range(0, 7 * 24, 1, 1).selectExpr(
        "int(id div 24 + 1) AS weekday", "int(id % 24) AS hour"
    )
    return _fill_missing_counts(hour_spine, counts)
