"""Trend and seasonality models for ticket volume.

Tickets are first aggregated to one row per day or month. The fits have closed-form solutions,
expressed as window functions over that small series, so each model is a single non-iterative query.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    month,
    regr_slope,
    unix_date,
    weekday,
    when,
    year,
)

from ticketlake.functions.calendar import LAST_STUDY_YEAR, month_index, month_label
from ticketlake.plans.dataset import Dataset
from ticketlake.reports.trends import count_by_day

# Pseudo-count, in tickets, that shrinks the month and weekday factors towards 1.
_PRIOR_TICKETS = 50


def _fit_seasonal_trend(series: DataFrame) -> DataFrame:
    """Fit ``known = seasonal level + slope * t`` by least squares where ``known`` is not null.

    Adds the ``slope`` and ``offset`` columns, where ``offset`` is ``t`` centred within its season.
    """
    training_t = when(col("known").isNotNull(), col("t"))
    offset = col("t") - avg(training_t).over(Window.partitionBy("season"))
    slope = regr_slope("known", "offset").over(Window.partitionBy())
    return series.withColumn("offset", offset).withColumn("slope", slope)


def monthly_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend and seasonality to the study's monthly volume and forecast one year ahead."""
    in_study = year("ticket_date") <= LAST_STUDY_YEAR
    t = month_index("ticket_month_str")
    monthly_counts = (
        count_by_day(Dataset(spark, data_dir).tickets, last_year=LAST_STUDY_YEAR + 1)
        .groupBy(month_label(col("ticket_date")).alias("ticket_month_str"))
        .agg(F.sum(when(in_study, col("tickets"))).alias("known"))
        .withColumns({"t": t, "season": t % 12})
    )
    seasonal_level = avg("known").over(Window.partitionBy("season"))
    return _fit_seasonal_trend(monthly_counts).select(
        "ticket_month_str",
        col("known").alias("ticket_count"),
        (seasonal_level + col("slope") * col("offset")).alias("fitted"),
        "slope",
    )


def daily_ticket_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily forecasts and actuals for the last study year, training on the earlier years.

    The forecast is a linear trend multiplied by a month factor and a weekday factor.
    """
    is_training = year("ticket_date") < LAST_STUDY_YEAR
    daily_counts = count_by_day(Dataset(spark, data_dir).tickets).withColumns(
        {
            "known": when(is_training, col("tickets")),
            "t": unix_date("ticket_date"),
            "season": month("ticket_date"),
        }
    )
    global_window = Window.partitionBy()
    centred_t = col("t") - avg(when(is_training, col("t"))).over(global_window)
    trend = greatest(
        avg("known").over(global_window) + col("slope") * centred_t, lit(0.0)
    )

    def apply_seasonal_factor(group_col: Column) -> Column:
        group_window = Window.partitionBy(group_col)
        observed = F.sum("known").over(group_window)
        expected = F.sum(when(is_training, col("forecast"))).over(group_window)
        return (
            col("forecast") * (observed + _PRIOR_TICKETS) / (expected + _PRIOR_TICKETS)
        )

    return (
        _fit_seasonal_trend(daily_counts)
        .withColumn("forecast", trend)
        .withColumn("forecast", apply_seasonal_factor(col("season")))
        .withColumn("forecast", apply_seasonal_factor(weekday("ticket_date")))
        .filter(~is_training)
        .select("ticket_date", col("tickets").alias("actual"), "forecast")
    )
