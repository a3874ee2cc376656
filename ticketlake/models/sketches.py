"""Approximate aggregates from bounded-size sketches, for when exact results need a large shuffle."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    substring,
    when,
    xxhash64,
)

from ticketlake.operators.joins import frequent_values
from ticketlake.plans.billing import owner_totals
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.tables import Lakehouse

PLATE_SKETCHES_TABLE = "report/monthly_plate_sketches"
PERCENTILES = (25, 50, 75, 90, 99)

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def approx_distinct_plates(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Estimate the number of distinct ticketed plates per month, per year and overall (``all``).

    One HyperLogLog sketch is stored per month, and those sketches are merged for longer periods.
    """
    # Hash first so that an empty plate is counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("license_plate"), _SKETCH_BITS)
    monthly_sketches = (
        Dataset(spark, data_dir)
        .tickets.groupBy("ticket_month_str")
        .agg(count("*").alias("tickets"), sketch.alias("sketch"))
        .dropna()
    )
    periods = array("ticket_month_str", substring("ticket_month_str", 1, 4), lit("all"))
    return (
        Lakehouse.at(spark, table_root)
        .store(PLATE_SKETCHES_TABLE, monthly_sketches)
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("tickets").alias("tickets"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("plates"),
        )
    )


def approx_owner_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's quartiles and upper percentiles of fees per owner."""
    data = Dataset(spark, data_dir)
    fractions = [percent / 100 for percent in PERCENTILES]
    return (
        owner_totals(data.tickets, data.automobiles, data.people, ["ticket_year"])
        .groupBy("ticket_year")
        .agg(
            count("*").alias("owners"),
            percentile_approx("total_fees", fractions, _QUANTILE_ACCURACY).alias(
                "fees"
            ),
        )
        .withColumn("percent", lit(list(PERCENTILES)))
        .select("ticket_year", "owners", inline(arrays_zip("percent", "fees")))
        .select("ticket_year", "percent", "owners", "fees")
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the plates and officers that appear on at least ``share`` of all tickets.

    A first pass finds heavy-hitter candidates in bounded memory; a second counts only those.
    """
    tickets = Dataset(spark, data_dir).tickets
    candidates = frequent_values(tickets, ["license_plate", "officer_id"], share / 2)
    candidate_cols = {
        name: when(col(name).isin(values), col(name))
        for name, values in candidates.items()
    }
    return (
        tickets.withColumns(candidate_cols)
        .unpivot([], list(candidate_cols), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("tickets"))
        .withColumn("all", F.sum("tickets").over(Window.partitionBy("column_name")))
        .filter(col("key_value").isNotNull() & (col("tickets") / col("all") >= share))
        .drop("all")
    )
