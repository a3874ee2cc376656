"""Reports on the officers who issue tickets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    lit,
    row_number,
    struct,
    when,
)

from ticketlake.functions.calendar import SECONDS_PER_HOUR, utc_date
from ticketlake.operators.joins import (
    frequent_values,
    join_salted,
    skew_join,
    set_digest,
)
from ticketlake.operators.quantiles import histogram_percentiles
from ticketlake.operators.ranking import ranking_order
from ticketlake.operators.sessions import merge_spans, aggregate_slot_spans
from ticketlake.plans.billing import (
    MEASURES,
    count_and_fees,
    count_officer_copies,
    sum_measures,
)
from ticketlake.plans.dataset import Dataset
from ticketlake.plans.gold import count_by_officer
from ticketlake.workspace import materialize

PATROL_GAP_SECONDS = 2 * SECONDS_PER_HOUR


def officer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every police officer's work, including officers who issued nothing.

    ``median_excess`` is the exact lower median of recorded speed minus speed limit.
    """
    dataset = Dataset(spark, data_dir)
    excess_speed = col("recorded_speed").cast("long") - col("speed_limit")
    tickets = dataset.tickets.withColumns(
        {"day": utc_date("ticket_time"), "excess": excess_speed}
    )
    measure_cols = ["tickets", "total_fees", "plates", "active_days"]

    def aggregate_time_bounds(
        first_col: str = "first_ticket", last_col: str = "last_ticket"
    ) -> list[Column]:
        return [
            F.min(first_col).alias("first_ticket"),
            F.max(last_col).alias("last_ticket"),
        ]

    # Grouping sets aggregate by officer and each dimension in one scan, and reduce skew from hot officer keys.
    dimensions = ["day", "license_plate", "excess"]
    dimension_totals = tickets.groupingSets(
        [["officer_id", dim] for dim in dimensions], "officer_id", *dimensions
    ).agg(
        *count_and_fees(),
        *aggregate_time_bounds("ticket_time", "ticket_time"),
        (grouping("excess") == 0).alias("by_excess"),
    )
    speed_histogram = dimension_totals.groupBy("officer_id", "excess").agg(
        *(F.sum(when(col("by_excess"), col(name))).alias(name) for name in MEASURES),
        count("license_plate").alias("plates"),
        count("day").alias("active_days"),
        *aggregate_time_bounds(),
    )
    metrics = histogram_percentiles(
        speed_histogram,
        ["officer_id"],
        "excess",
        "tickets",
        {"median_excess": 50},
        *sum_measures(*measure_cols),
        *aggregate_time_bounds(),
    )
    return (
        count_officer_copies(dataset.people)
        .drop("copies")
        .join(metrics, "officer_id", "left")
        .fillna(0, measure_cols)
    )


def top_officers_per_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rank each month's top ``k`` officers by ticket count, with their share of its officer-issued tickets."""
    dataset = Dataset(spark, data_dir)
    counts = count_by_officer(dataset.tickets, dataset.people, "ticket_month_str")
    sort_order = ranking_order("tickets_issued", ["officer_id", "full_name"])
    # Keep the rank as the only window function so each task shuffles only its top k rows per month.
    rank = row_number().over(
        Window.partitionBy("ticket_month_str").orderBy(*sort_order)
    )
    top_officers = counts.withColumn("rank", rank).filter(col("rank") <= k)
    monthly_totals = (
        counts.groupBy("ticket_month_str")
        .sum("tickets_issued")
        .toDF("month", "month_total")
    )
    return top_officers.join(
        monthly_totals, col("ticket_month_str").eqNullSafe(col("month"))
    ).select(
        "ticket_month_str",
        "rank",
        "officer_id",
        "full_name",
        "tickets_issued",
        (col("tickets_issued") / col("month_total")).alias("share"),
    )


def officer_patrols(
    spark: SparkSession, data_dir: str, pause_seconds: int = PATROL_GAP_SECONDS
) -> DataFrame:
    """Sessionize each issuer's tickets into patrols, split at gaps over ``pause_seconds`` (default two hours)."""
    tickets = Dataset(spark, data_dir).tickets
    spans = aggregate_slot_spans(
        tickets, "officer_id", "ticket_time", pause_seconds, *count_and_fees()
    )
    return merge_spans(spans, "officer_id", pause_seconds)


def officers_as_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the tickets on officers' own vehicles, including those they issued themselves."""
    dataset = Dataset(spark, data_dir)
    officers = count_officer_copies(dataset.people).select(
        col("officer_id").alias("person_id")
    )
    registrations = dataset.automobiles.select("person_id", "license_plate")
    officer_plates = materialize(
        skew_join(registrations, officers, "person_id").distinct(), "owned"
    )
    totals_by_issuer = dataset.tickets.groupBy("license_plate", "officer_id").agg(
        *count_and_fees()
    )
    shared_plate_flags = officer_plates.groupBy("license_plate").agg(
        (count("*") > 1).alias("is_shared")
    )
    plate_issuers = materialize(
        skew_join(totals_by_issuer, shared_plate_flags, "license_plate"), "issued"
    )

    totals_by_plate = plate_issuers.groupBy("license_plate", "is_shared").agg(
        *sum_measures("tickets", "total_fees"), count("*").alias("issuers")
    )
    self_issued_lookup = plate_issuers.select(
        "license_plate",
        col("officer_id").alias("person_id"),
        col("tickets").alias("self_issued"),
    )
    is_shared = col("is_shared")
    totals_by_owner = materialize(
        skew_join(officer_plates, totals_by_plate, "license_plate")
        .join(self_issued_lookup, ["license_plate", "person_id"], "left")
        .groupBy("person_id")
        .agg(
            *sum_measures("tickets", "total_fees", "self_issued"),
            F.max(when(is_shared, struct("issuers", "license_plate"))).alias("main"),
            set_digest(when(is_shared, col("license_plate"))).alias("pool"),
        ),
        "received",
    )
    return _with_distinct_issuers(
        totals_by_owner, officer_plates, plate_issuers
    ).select(
        "person_id",
        col("tickets").alias("tickets_received"),
        "total_fees",
        "self_issued",
        (col("issuers") - (col("self_issued") > 0).cast("long")).alias("other_issuers"),
    )


def _with_distinct_issuers(
    totals_by_owner: DataFrame, owned: DataFrame, issued: DataFrame
) -> DataFrame:
    """Add each owner's distinct ``issuers`` count, avoiding an owner-issuer cross product on shared plates.

    ``pool`` identifies an owner's set of shared plates, and ``main`` is the one with the most issuers,
    whose precomputed count is reused. Additional issuers on the other shared plates are expanded once
    per distinct pool. Those on unshared plates are expanded only once, as each has a single owner.
    """
    owners = totals_by_owner.select(
        "person_id", "pool", col("main.license_plate").alias("main_plate")
    )
    main_plate_issuers = issued.select(
        col("license_plate").alias("main_plate"), "officer_id"
    )

    def find_additional_issuers(
        selected_owners: DataFrame, plate_issuers: DataFrame
    ) -> DataFrame:
        other_plates = skew_join(owned, selected_owners, "person_id").filter(
            "NOT license_plate <=> main_plate"
        )
        joined = join_salted(
            other_plates,
            plate_issuers,
            "license_plate",
            frequent_values(other_plates, ["license_plate"]),
        )
        owner_issuers = joined.select(*owners.columns, "officer_id").distinct()
        return owner_issuers.join(
            main_plate_issuers, ["main_plate", "officer_id"], "left_anti"
        )

    pool_representatives = (
        owners.dropna()
        .groupBy("pool", "main_plate")
        .agg(F.min("person_id").alias("person_id"))
    )
    pool_issuers = materialize(
        find_additional_issuers(
            pool_representatives, issued.filter("is_shared")
        ).select("pool", "officer_id"),
        "pooled",
    )
    unshared_issuers = find_additional_issuers(
        owners, issued.filter("NOT is_shared")
    ).join(pool_issuers, ["pool", "officer_id"], "left_anti")
    issuer_counts = skew_join(
        totals_by_owner,
        pool_issuers.groupBy("pool").agg(count("*").alias("pooled")),
        "pool",
        "left",
    )
    issuer_counts = issuer_counts.join(
        unshared_issuers.groupBy("person_id").agg(count("*").alias("own")),
        "person_id",
        "left",
    )
    return issuer_counts.withColumn(
        "issuers",
        sum(coalesce(name, lit(0)) for name in ("main.issuers", "pooled", "own")),
    )
