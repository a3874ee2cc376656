"""Exact percentiles of integer measures, computed without collecting a group's rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative weight reaches each percentile.

    ``histogram`` has one row per group and distinct value, so a task processes a group's distinct
    values rather than its raw rows. Null values have no weight. ``percentiles`` maps output column
    names to percentiles (0-100), and ``extra_aggs`` are additional aggregates over the histogram.
    """
    weight = when(col(value_col).isNotNull(), col(weight_col))
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum(weight).over(group_window.orderBy(value_col)),
            "_all": F.sum(weight).over(group_window),
        }
    )
    percentile_aggs = (
        F.min(
            when(col("_reached") * 100 >= col("_all") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return cumulative.groupBy(*group_cols).agg(*extra_aggs, *percentile_aggs)
