"""Streaming aggregations: monthly ticket counts, officer ticket counts and top spenders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from ticketlake.incremental.merging import (
    add_to_totals,
    merge_by_key,
    read_matching_buckets,
)
from ticketlake.plans.answers import rank_spenders
from ticketlake.plans.billing import (
    join_scaled_totals,
    count_officer_copies,
    plate_owners,
    plate_totals,
)
from ticketlake.plans.cleaning import clean_tickets
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.tables import Lakehouse
from ticketlake.streaming.runner import (
    SMALL_STATE_SETTINGS,
    backfill,
    large_state_settings,
    start_stream,
    ticket_history,
)
from ticketlake.workspace import materialize

LIVE_MONTHLY_COUNTS_TABLE = "live/monthly_ticket_counts"
LIVE_OFFICER_COUNTS_TABLE = "live/officer_ticket_counts"
LIVE_OWNER_FEES_TABLE = "live/owner_fees"
LIVE_TOP_SPENDERS_TABLE = "live/top_spenders"


def keep_monthly_counts(
    lake: Lakehouse, raw_tickets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly ticket counts and fees. Uses complete mode, as the state is one row per month."""
    table = lake.table(LIVE_MONTHLY_COUNTS_TABLE)
    monthly_totals = (
        clean_tickets(raw_tickets)
        .groupBy("ticket_year", "ticket_month_str")
        .agg(count("*").alias("ticket_count"), F.sum("ticket_fee").alias("total_fees"))
    )
    return start_stream(monthly_totals, table, table.replace, every, "complete")


def keep_officer_counts(
    lake: Lakehouse, raw_tickets: DataFrame, people: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each officer's ticket count and latest ticket time, given the cleaned ``people``.

    Counts per officer ID are held in streaming state, and only updated rows are joined to ``people``.
    """
    table = lake.table(LIVE_OFFICER_COUNTS_TABLE)
    officers = count_officer_copies(people, "full_name")
    issuer_counts = (
        clean_tickets(raw_tickets)
        .groupBy("officer_id")
        .agg(
            count("*").alias("tickets_issued"),
            F.max("ticket_time").alias("last_ticket"),
        )
    )

    def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        # Neither metric can decrease, so the maximum of the existing and new values is the latest.
        max_exprs = (
            F.max(name).alias(name) for name in ("tickets_issued", "last_ticket")
        )
        return (
            existing.unionByName(updates)
            .groupBy("officer_id", "full_name")
            .agg(*max_exprs)
        )

    def apply_batch(batch: DataFrame, load_id: str) -> None:
        # State is committed only if the batch is evaluated, which an empty join or a retry would skip.
        materialized_batch = materialize(batch, "issuers")
        updates = join_scaled_totals(
            officers, materialized_batch, "officer_id", ["tickets_issued"]
        )
        merge_by_key(table, updates, "officer_id", merge_counts, load_id)

    return start_stream(issuer_counts, table, apply_batch, every, "update")


def keep_top_spenders(
    lake: Lakehouse, raw_tickets: DataFrame, owners: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain total fees per owner and the leaderboard, given ``plate_owners`` (ideally materialized).

    A stream can't aggregate both before and after a join without a watermark. Each batch is instead
    pre-aggregated by plate, joined and added to the stored totals, so a hot key reaches the join as one row.
    Totals never decrease, so the new leaderboard needs only the previous one and the updated buckets.
    """
    totals_table = lake.table(LIVE_OWNER_FEES_TABLE)
    leaderboard = lake.table(LIVE_TOP_SPENDERS_TABLE)
    owner_keys = ["person_id", "full_name"]

    def apply_batch(tickets: DataFrame, load_id: str) -> None:
        owner_fees = join_scaled_totals(owners, plate_totals(tickets), "license_plate")
        deltas = materialize(
            owner_fees.groupBy(owner_keys).agg(
                F.sum("total_fees").alias("total_fees_paid")
            ),
            "gains",
        )
        add_to_totals(totals_table, deltas, owner_keys, load_id)
        bucket_leaders = rank_spenders(
            read_matching_buckets(totals_table, deltas, "person_id")
        )
        candidates = bucket_leaders.union(
            leaderboard.read(like=bucket_leaders)
        ).groupBy(owner_keys)
        leaderboard.replace(
            rank_spenders(
                candidates.agg(F.max("total_fees_paid").alias("total_fees_paid"))
            ),
            load_id,
        )

    return start_stream(clean_tickets(raw_tickets), leaderboard, apply_batch, every)


def stream_monthly_counts(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Stream the tickets into a table of monthly counts and fees."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, table_root)
    return backfill(
        lake,
        [LIVE_MONTHLY_COUNTS_TABLE],
        keep_monthly_counts,
        ticket_history(dataset),
        settings=SMALL_STATE_SETTINGS,
    )


def stream_officer_counts(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Stream the tickets into a table of every police officer's count and last ticket."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, table_root)
    job = partial(keep_officer_counts, people=dataset.people)
    return backfill(
        lake,
        [LIVE_OFFICER_COUNTS_TABLE],
        job,
        ticket_history(dataset),
        fixed=[dataset.people],
        settings=large_state_settings(spark),
    )


def stream_top_spenders(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Stream the tickets into a live leaderboard of the top ten spenders."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, table_root)
    static_inputs = [dataset.automobiles, dataset.people]
    job = partial(
        keep_top_spenders,
        owners=materialize(plate_owners(*static_inputs), "plate-owners"),
    )
    return backfill(
        lake,
        [LIVE_OWNER_FEES_TABLE, LIVE_TOP_SPENDERS_TABLE],
        job,
        ticket_history(dataset),
        fixed=static_inputs,
    )
