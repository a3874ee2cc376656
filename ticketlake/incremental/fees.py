"""Incrementally maintain fee totals per owner without rescanning historical tickets.

Fees are attributed through two joins: plates to registrations, then registration holders to people.
The delta of each join is the new fees joined to the existing links, plus all fees joined to the new
links. The only state required is append-only summaries of the links and of the fees per plate and
per holder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketlake.incremental.loads import plan_loads
from ticketlake.incremental.merging import AppendedLoad, add_to_totals
from ticketlake.plans.billing import (
    MEASURES,
    join_scaled_totals,
    count_person_copies,
    plate_totals,
    count_registration_copies,
    sum_measures,
)
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.tables import Lakehouse
from ticketlake.workspace import run_concurrently

OWNER_FEES = "current/owner_fees"
INITIAL_OWNER_FEES = "report/owner_fees_after_first_load"

_OWNER_KEYS = ["person_id", "full_name"]
_STATE_TABLES = ("state/plate_fees", "state/registrations", "state/names")
_HOLDER_FEES = "state/holder_fees"


def _compute_fee_delta(
    links: AppendedLoad, fees: AppendedLoad, join_key: str
) -> DataFrame:
    newly_linked_fees = (
        fees.earlier(links.added)
        .union(fees.added)
        .join(links.added.select(join_key).distinct(), join_key, "semi")
    )
    all_fees = newly_linked_fees.groupBy(join_key).agg(*sum_measures(*MEASURES))
    return join_scaled_totals(
        links.earlier(fees.added), fees.added, join_key
    ).unionByName(join_scaled_totals(links.added, all_fees, join_key))


def update_owner_fees(
    lake: Lakehouse,
    load_id: str,
    tickets: DataFrame,
    automobiles: DataFrame,
    people: DataFrame,
) -> None:
    """Apply one load of cleaned rows, matching late-arriving automobiles and people to earlier tickets.

    A failed load must be retried before the next load, which would otherwise miss its rows.
    """
    totals_table = lake.table(OWNER_FEES)
    if totals_table.has_load(load_id):
        return
    state_tables = [lake.table(name) for name in _STATE_TABLES]
    if (
        unfinished := set().union(*(table.loads() for table in state_tables))
        - totals_table.loads()
        - {load_id}
    ):
        raise RuntimeError(
            f"apply the unfinished load {unfinished.pop()} before {load_id}"
        )
    summaries = (
        plate_totals(tickets),
        count_registration_copies(automobiles),
        count_person_copies(people, "full_name"),
    )
    bucket_keys = "license_plate", "license_plate", "person_id"
    plate_fees, registrations, names = run_concurrently(
        lake.spark,
        lambda args: AppendedLoad(*args, load_id),
        zip(state_tables, summaries, bucket_keys),
    )
    holder_fee_delta = (
        _compute_fee_delta(registrations, plate_fees, "license_plate")
        .groupBy("person_id")
        .agg(*sum_measures(*MEASURES))
    )
    holder_fees = AppendedLoad(
        lake.table(_HOLDER_FEES), holder_fee_delta, "person_id", load_id
    )
    add_to_totals(
        totals_table,
        _compute_fee_delta(names, holder_fees, "person_id"),
        _OWNER_KEYS,
        load_id,
    )


def owner_fees_refresh(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Return each owner's stored fee total before and after loading rows that landed from 2023 onwards."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, table_root)
    snapshot_table = lake.table(INITIAL_OWNER_FEES)
    totals_table = lake.table(OWNER_FEES)
    tables = [
        *map(lake.table, [*_STATE_TABLES, _HOLDER_FEES]),
        snapshot_table,
        totals_table,
    ]
    sources = [dataset.tickets, dataset.automobiles, dataset.people]
    for load_id, batches in plan_loads(tables, sources, [2023], in_order=True).items():
        update_owner_fees(lake, load_id, *batches)
        if not snapshot_table.exists():
            snapshot_table.replace(
                totals_table.read().select(
                    *_OWNER_KEYS, col("total_fees").alias("fees_before")
                )
            )
    current_totals = totals_table.read().select(
        *_OWNER_KEYS, col("total_fees").alias("total_fees_paid")
    )
    return (
        snapshot_table.read()
        .join(current_totals, _OWNER_KEYS, "right")
        .fillna(0, ["fees_before"])
    )
