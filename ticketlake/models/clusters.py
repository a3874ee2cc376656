"""Cluster officers by working hours and owners by shared vehicles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    transform,
    trim,
)

from ticketlake.functions.calendar import utc_hour
from ticketlake.operators.components import group_by_shared_tokens
from ticketlake.operators.joins import skew_join
from ticketlake.plans.dataset import Dataset
from ticketlake.workspace import materialize

MIN_TICKETS = 20
SHIFT_HOURS = 6

_MAX_ITERATIONS = 20
_CONVERGENCE_TOLERANCE = 1e-3


def refine_clusters(
    points: DataFrame, vector_col: str, n_dims: int, cluster: Column
) -> Column:
    """Refine an initial ``cluster`` assignment with k-means and return it as a column expression.

    No iteration can increase the sum of squared distances, so the result is never worse than the
    initial assignment. Only the centroids and per-cluster totals are collected to the driver.
    """
    mean_vector = array(*(avg(col(vector_col)[index]) for index in range(n_dims)))
    squared_norm = aggregate(vector_col, lit(0.0), lambda acc, x: acc + x * x)
    cost = float("inf")
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = (
            points.withColumn("_cluster", cluster)
            .groupBy("_cluster")
            .agg(mean_vector, F.count("*"), F.sum(squared_norm))
            .collect()
        )
        previous_cost = cost
        cost = sum(
            sum_squares - count * sum(x * x for x in centroid)
            for _, centroid, count, sum_squares in cluster_stats
        )
        if not cluster_stats or cost >= previous_cost * (1 - _CONVERGENCE_TOLERANCE):
            break
        cluster = _nearest_centroid(
            vector_col,
            {cluster_id: centroid for cluster_id, centroid, _, _ in cluster_stats},
        )
    return cluster


def _nearest_centroid(vector_col: str, centroids: dict[int, list[float]]) -> Column:
    def build_distance_sql(cluster_id: int, centroid: list[float]) -> str:
        coordinates = ", ".join(f"{x!r}D" for x in centroid)
        squared_diffs = (
            f"zip_with({vector_col}, array({coordinates}), (x, c) -> (x - c) * (x - c))"
        )
        return f"struct(aggregate({squared_diffs}, 0D, (a, b) -> a + b) AS distance, {cluster_id} AS number)"

    return array_min(
        array(*(expr(build_distance_sql(*item)) for item in centroids.items()))
    )["number"]


def officer_work_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster officers with at least ``MIN_TICKETS`` tickets by their hourly ticket distribution.

    The four clusters are initialized from each officer's busiest six-hour block, then refined with k-means.
    """
    hour = col("hour")
    hourly_counts = (
        Dataset(spark, data_dir)
        .tickets.withColumn("hour", utc_hour("ticket_time"))
        .groupBy("officer_id")
        .agg(
            F.count(hour).alias("tickets"),
            array(*(count_if(hour == h) for h in range(24))).alias("hours"),
        )
        .filter(col("tickets") >= MIN_TICKETS)
    )
    block_starts = range(0, 24, SHIFT_HOURS)
    block_counts = array(
        *(
            sum(col("hours")[start + h] for h in range(SHIFT_HOURS))
            for start in block_starts
        )
    )
    profiles = materialize(
        hourly_counts.select(
            "officer_id",
            "tickets",
            transform("hours", lambda count: count / col("tickets")).alias("shares"),
            (array_position(block_counts, array_max(block_counts)) - 1)
            .cast("int")
            .alias("block"),
        ),
        "work-profiles",
    )
    cluster = refine_clusters(profiles, "shares", 24, col("block"))
    return profiles.select("officer_id", "tickets", cluster.alias("cluster"))


def ownership_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of owners linked by a shared license plate or VIN.

    Linked owners may be billed for each other's tickets. A cluster's id is its smallest ``person_id``.
    """
    automobiles = Dataset(spark, data_dir).automobiles.filter(col("person_id") != "")
    tokens = (
        automobiles.withColumn("vin", trim("vin"))
        .unpivot("person_id", ["license_plate", "vin"], "kind", "value")
        .filter(col("value") != "")
        .select("person_id", concat_ws(":", "kind", "value").alias("token"))
    )
    components = materialize(
        group_by_shared_tokens(tokens, "person_id", "token"), "linked-owners"
    )
    components_with_size = skew_join(
        components, components.groupBy("group_id").count(), "group_id"
    )
    return (
        automobiles.select("person_id")
        .distinct()
        .join(components_with_size, "person_id", "left")
        .select(
            "person_id",
            coalesce("group_id", "person_id").alias("cluster_id"),
            coalesce("count", lit(1)).alias("cluster_size"),
        )
    )
