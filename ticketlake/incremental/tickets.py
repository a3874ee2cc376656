"""Incrementally maintain a ledger of the latest version of each ticket, along with monthly counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ticketlake.incremental.loads import plan_loads
from ticketlake.operators.latest import latest_or_unkeyed
from ticketlake.plans.cleaning import price_tickets, drop_null_keys
from ticketlake.plans.dataset import Dataset
from ticketlake.plans.gold import count_by_month
from ticketlake.sources.entities import TICKETS
from ticketlake.sources.tables import Lakehouse
from ticketlake.workspace import materialize

LOAD_BOUNDARY_YEARS = (2023, 2024)
COUNTS_PER_LOAD = "report/monthly_counts_per_load"

_MONTH_COLUMN = "ticket_month_str"


class TicketLedger:
    """Cleaned tickets partitioned by month. Each load rewrites only the affected partitions.

    The ledger retains the raw timestamp string, as well as corrections with a missing plate or
    officer, so that it can reject late-arriving older versions. Its contents are therefore
    independent of load boundaries and load order.
    """

    def __init__(self, lake: Lakehouse):
        self.versions = lake.table("current/speeding_tickets")
        self.counts = lake.table("current/monthly_ticket_counts")

    def tickets(self) -> DataFrame:
        """Return the current cleaned tickets."""
        return drop_null_keys(self.versions.read(), TICKETS).drop("time_as_written")

    def merge(self, load_id: str, raw_tickets: DataFrame) -> set[str | None] | None:
        """Upsert a load and return the affected months, or None if it was already merged.

        Only existing tickets whose IDs appear in the load are deduplicated against it. Other rows
        in the affected partitions are copied unchanged.
        """
        if self.versions.has_load(load_id):
            return None
        incoming = raw_tickets.select(*TICKETS.columns, "landed_at")
        incoming_keys = materialize(
            _price_raw_tickets(incoming).select("ticket_id", _MONTH_COLUMN).distinct(),
            "ticket-ids",
        )
        incoming_ids = incoming_keys.select("ticket_id")
        previous_versions = self.versions.read(like=incoming_keys).join(
            incoming_ids, "ticket_id", "semi"
        )
        affected_months = {
            month
            for (month,) in incoming_keys.select(_MONTH_COLUMN)
            .union(previous_versions.select(_MONTH_COLUMN))
            .distinct()
            .collect()
        }

        existing = self.versions.read_partitions(
            affected_months, like=_price_raw_tickets(incoming)
        )
        matched = existing.join(incoming_ids, "ticket_id", "semi").withColumn(
            "ticket_time", col("time_as_written")
        )
        latest_versions = _price_raw_tickets(
            latest_or_unkeyed(
                incoming.union(matched.select(incoming.columns)), "ticket_id"
            )
        )
        unmatched = existing.join(incoming_ids, "ticket_id", "left_anti")
        self.versions.replace_partitions(
            latest_versions.hint("rebalance", _MONTH_COLUMN).unionByName(unmatched),
            _MONTH_COLUMN,
            affected_months,
            load_id,
        )
        return affected_months

    def merge_and_count(self, load_id: str, raw_tickets: DataFrame) -> None:
        """Merge a load and recompute the counts for the affected months."""
        if self.counts.has_load(load_id):
            return
        tables_in_sync = self.counts.loads() == self.versions.loads()
        affected_months = self.merge(load_id, raw_tickets)
        if affected_months is None or not tables_in_sync:
            # A previous run stopped between the two table writes, so the affected months are unknown.
            self.counts.replace(count_by_month(self.tickets()), load_id)
            return
        updated_counts = count_by_month(
            drop_null_keys(self.versions.read_partitions(affected_months), TICKETS)
        )
        is_affected = coalesce(_MONTH_COLUMN, lit("")).isin(
            [month or "" for month in affected_months]
        )
        self.counts.replace(
            self.counts.read(like=updated_counts)
            .filter(~is_affected)
            .union(updated_counts),
            load_id,
        )


def _price_raw_tickets(raw_tickets: DataFrame) -> DataFrame:
    return price_tickets(raw_tickets.withColumn("time_as_written", col("ticket_time")))


def _apply_pending_loads(lake: Lakehouse, data_dir: str) -> TicketLedger:
    """Apply pending loads to the ledger and snapshot the monthly counts after each period."""
    ledger = TicketLedger(lake)
    snapshot_table = lake.table(COUNTS_PER_LOAD)
    raw_tickets = Dataset(lake.spark, data_dir).raw(TICKETS)
    loads = plan_loads(
        [snapshot_table, ledger.counts, ledger.versions],
        [raw_tickets],
        LOAD_BOUNDARY_YEARS,
        in_order=True,
    )
    for load_number, (load_id, (batch,)) in enumerate(loads.items(), start=1):
        if not snapshot_table.has_load(load_id):
            ledger.merge_and_count(load_id, batch)
            period = min(load_number, len(LOAD_BOUNDARY_YEARS) + 1)
            snapshot = ledger.counts.read().select(
                lit(period).alias("load_no"), _MONTH_COLUMN, "ticket_count"
            )
            snapshot_table.replace_partitions(
                snapshot, "load_no", [str(period)], load_id
            )
    return ledger


def merge_ticket_corrections(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Incrementally upsert redelivered and corrected tickets, keeping the latest version of each."""
    ledger = _apply_pending_loads(Lakehouse.at(spark, table_root), data_dir)
    return ledger.tickets().select(
        "ticket_id",
        "license_plate",
        "officer_id",
        "ticket_time",
        "ticket_fee",
        "landed_at",
    )


def monthly_counts_refresh(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Update monthly counts for late-arriving and corrected tickets and return the per-load snapshots."""
    lake = Lakehouse.at(spark, table_root)
    _apply_pending_loads(lake, data_dir)
    return lake.read(COUNTS_PER_LOAD)
