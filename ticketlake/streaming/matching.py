"""Streaming jobs in which late-arriving rows change the results for earlier rows.

Each job stores its state as an append-only table of partial aggregates rather than raw rows. The table
is bucketed by plate, and a micro-batch reads only the buckets for the plates it contains.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.calendar import SECONDS_PER_DAY, SECONDS_PER_HOUR, time_bucket
from ticketlake.incremental.merging import AppendedLoad, add_to_totals, merge_by_key
from ticketlake.operators.joins import skew_join
from ticketlake.operators.sessions import (
    merge_spans,
    aggregate_slot_spans,
    union_uncovered_spans,
)
from ticketlake.operators.timeline import running_totals
from ticketlake.plans.billing import count_and_fees, sum_measures
from ticketlake.plans.cleaning import clean_automobiles, clean_tickets
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.entities import AUTOMOBILES
from ticketlake.sources.tables import Lakehouse
from ticketlake.streaming.runner import backfill, start_stream, ticket_history
from ticketlake.workspace import materialize

PLATE_BURSTS_TABLE = "live/plate_bursts"
OWNER_MATCHES_TABLE = "live/owner_matches"
PLATE_SPANS_TABLE = "state/plate_spans"
PLATE_ARRIVALS_TABLE = "state/plate_arrivals"
BURST_GAP_SECONDS = SECONDS_PER_HOUR

_PLATE = "license_plate"


def keep_plate_bursts(
    lake: Lakehouse, raw_tickets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize tickets by plate with a one-hour maximum gap. A late ticket may extend or merge sessions.

    A stored session summarizes all its tickets, however old. The only earlier tickets a batch needs are
    therefore isolated ones near its own, so it reads only the days within an hour of its tickets.
    """
    spans_table = lake.table(PLATE_SPANS_TABLE)
    bursts_table = lake.table(PLATE_BURSTS_TABLE)
    gap = lit(timedelta(seconds=BURST_GAP_SECONDS))
    lookup_bounds = explode(array(col("start_time") - gap, col("end_time") + gap))

    def apply_batch(tickets: DataFrame, load_id: str) -> None:
        slot_spans = aggregate_slot_spans(
            tickets, _PLATE, "ticket_time", BURST_GAP_SECONDS, *count_and_fees()
        )
        load = AppendedLoad(
            spans_table,
            slot_spans,
            _PLATE,
            load_id,
            time_bucket("start_time", SECONDS_PER_DAY),
        )

        def merge_sessions(existing: DataFrame, added: DataFrame) -> DataFrame:
            nearby_spans = load.earlier(
                added.select(_PLATE, lookup_bounds.alias("start_time"))
            )
            matching_spans = skew_join(
                nearby_spans, added.select(_PLATE).distinct(), _PLATE
            )
            prior_spans = union_uncovered_spans(existing, matching_spans, _PLATE)
            return merge_spans(
                prior_spans.unionByName(added), _PLATE, BURST_GAP_SECONDS
            ).filter("start_time < end_time")

        merge_by_key(bursts_table, load.added, _PLATE, merge_sessions, load_id)

    return start_stream(clean_tickets(raw_tickets), bursts_table, apply_batch, every)


def _sum_by_registration_interval(
    tickets: DataFrame, registrations: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Pre-aggregate ticket ``measures``, preserving each ticket's order relative to every registration.

    For a plate with one registration (``sole``), plate and time are not needed as grouping keys:
    ``<measure>_before`` covers the tickets that landed before it. For other plates, ``landed_at`` is clamped
    so that tickets before the first registration share one timestamp, as do those after the last.
    """
    registration_bounds = registrations.groupBy(_PLATE).agg(
        (F.min("landed_at") - expr("INTERVAL 1 SECOND")).alias("earliest"),
        F.max("landed_at").alias("latest"),
        when(count("*") == 1, any_value(struct("person_id", "rows", "is_new"))).alias(
            "sole"
        ),
    )
    clamped_time = least(greatest("landed_at", "earliest"), "latest")
    is_reregistered = col("sole").isNull()
    before_measures = {
        f"{name}_before": when(col("landed_at") < col("latest"), col(name))
        for name in measures
    }
    return (
        skew_join(tickets.drop("person_id"), registration_bounds, _PLATE)
        .withColumns(dict(measures))
        .withColumns(before_measures)
        .groupBy(
            "sole",
            when(is_reregistered, col(_PLATE)).alias(_PLATE),
            when(is_reregistered, clamped_time).alias("landed_at"),
        )
        .agg(*sum_measures(*measures, *before_measures))
    )


def _count_new_pairs(existing: DataFrame, added: DataFrame) -> DataFrame:
    """Count a batch's new ticket-registration pairs per registration, without materializing the pairs.

    A new registration matches all tickets for its plate; an existing one matches only the new tickets.
    """
    is_new = col("is_new")
    is_ticket = col("person_id").isNull()

    def build_join_side(side_filter: Column) -> DataFrame:
        other_side_plates = added.filter(~side_filter).select(_PLATE).distinct()
        matching_rows = skew_join(
            existing.filter(side_filter), other_side_plates, _PLATE
        )
        new_rows = added.filter(side_filter).withColumn("is_new", lit(True))
        return new_rows.unionByName(matching_rows.withColumn("is_new", lit(False)))

    registrations = materialize(build_join_side(~is_ticket), "registrations")
    measures = {
        "all_tickets": col("rows"),
        "new_tickets": when(is_new, col("rows")),
        "all_fees": col("ticket_fee"),
        "new_fees": when(is_new, col("ticket_fee")),
    }
    ticket_totals = materialize(
        _sum_by_registration_interval(
            build_join_side(is_ticket), registrations, measures
        ),
        "ticket-sums",
    )
    single_registration_totals = ticket_totals.filter("sole IS NOT NULL").select(
        "sole.*",
        *(f"{name}_before" for name in measures),
        *(col(name).alias(f"{name}_total") for name in measures),
    )

    tickets = ticket_totals.filter("sole IS NULL").select(
        _PLATE, "landed_at", *measures
    )
    reregistered_plates = tickets.select(_PLATE).distinct()
    multi_registrations = materialize(
        skew_join(registrations, reregistered_plates, _PLATE), "successive"
    )
    events = tickets.unionByName(multi_registrations, allowMissingColumns=True)
    timeline = running_totals(events, _PLATE, "landed_at", list(measures))

    def compute_delta(measure: str) -> Column:
        return col("rows") * when(is_new, col(f"all_{measure}")).otherwise(
            col(f"new_{measure}")
        )

    return (
        skew_join(multi_registrations, timeline, [_PLATE, "landed_at"])
        .unionByName(single_registration_totals, allowMissingColumns=True)
        .select(
            "person_id",
            compute_delta("tickets_total").alias("matches"),
            compute_delta("fees_total").alias("total_fees"),
            compute_delta("tickets_before").alias("waited"),
        )
        .filter(col("matches") > 0)
    )


def keep_owner_matches(
    lake: Lakehouse,
    raw_tickets: DataFrame,
    raw_automobiles: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each owner's ticket-registration match totals, regardless of which side arrives first.

    A stream-stream join would keep every row in state indefinitely and emit every pair for a hot key.
    """
    arrivals_table = lake.table(PLATE_ARRIVALS_TABLE)
    matches_table = lake.table(OWNER_MATCHES_TABLE)
    tickets = clean_tickets(raw_tickets).select(_PLATE, "landed_at", "ticket_fee")
    registrations = clean_automobiles(raw_automobiles).select(
        _PLATE, "landed_at", "person_id"
    )

    def apply_batch(batch: DataFrame, load_id: str) -> None:
        grouped = batch.groupBy(_PLATE, "landed_at", "person_id")
        load = AppendedLoad(
            arrivals_table,
            grouped.agg(count("*").alias("rows"), *sum_measures("ticket_fee")),
            _PLATE,
            load_id,
        )
        add_to_totals(
            matches_table,
            _count_new_pairs(load.earlier(load.added), load.added),
            ["person_id"],
            load_id,
        )

    events = tickets.unionByName(registrations, allowMissingColumns=True)
    return start_stream(events, matches_table, apply_batch, every)


def stream_plate_bursts(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Stream the tickets and flag plates ticketed again within an hour, a sign of double ticketing."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, table_root)
    return backfill(
        lake,
        [PLATE_SPANS_TABLE, PLATE_BURSTS_TABLE],
        keep_plate_bursts,
        ticket_history(dataset),
    )


def stream_ticket_owner_match(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Stream tickets and registrations, matching tickets to owners even if the registration arrives later.

    ``waited`` counts the pairs whose registration landed after the ticket.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, table_root)
    sources = ticket_history(dataset), dataset.raw(AUTOMOBILES).drop("vin", "color")
    return backfill(
        lake, [PLATE_ARRIVALS_TABLE, OWNER_MATCHES_TABLE], keep_owner_matches, *sources
    )
