"""Incrementally maintain the people register and profession history."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from ticketlake.incremental.loads import plan_loads
from ticketlake.incremental.merging import AppendedLoad, merge_by_key, replace_keys
from ticketlake.operators.joins import skew_join
from ticketlake.operators.latest import latest_per_key
from ticketlake.operators.timeline import build_validity_intervals
from ticketlake.plans.cleaning import OFFICER_PROFESSION
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.entities import PEOPLE
from ticketlake.sources.landing import read_landing
from ticketlake.sources.tables import Lakehouse, Table

PEOPLE_REGISTER = "current/people"
PROFESSION_HISTORY = "current/profession_history"

_PROFESSION_OBSERVATIONS = "state/profession_sightings"


def upsert_people(register: Table, raw_people: DataFrame) -> DataFrame:
    """Upsert raw rows into the register by ID and return it with this merge's ``action`` for each row.

    The latest incoming row for an ID replaces the entire existing row unless it landed earlier.
    """
    columns = [*PEOPLE.columns, "landed_at"]
    merge_id = f"merge-{uuid.uuid4().hex}"
    action = (
        when(col("target").isNull(), "inserted")
        .when(col("source").isNull(), "untouched")
        .when(col("source.landed_at") < col("target.landed_at"), "stale")
        .otherwise("updated")
    )
    merged_row = when(action.isin("inserted", "updated"), col("source")).otherwise(
        col("target")
    )

    def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            existing.select("id", struct(*columns).alias("target"))
            .join(incoming.select("id", struct(*columns).alias("source")), "id", "full")
            .select(merged_row.alias("row"), action.alias("action"))
            .select("row.*", "action", lit(merge_id).alias("merge_id"))
        )

    merge_by_key(register, latest_per_key(raw_people, "id"), "id", upsert, merge_id)
    # Rows in buckets that were not rewritten still have the action from an earlier merge.
    current_action = when(col("merge_id") == merge_id, col("action")).otherwise(
        "untouched"
    )
    return register.read().select(*columns, current_action.alias("action"))


def merge_landed_people(
    spark: SparkSession,
    data_dir: str,
    table_root: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert newly landed people files into the register, seeding it from the raw people data if needed.

    Files are read from ``landing_dir``, which defaults to ``data_dir``.
    """
    register = Lakehouse.at(spark, table_root).table(PEOPLE_REGISTER)
    if not register.exists():
        latest_people = latest_per_key(Dataset(spark, data_dir).raw(PEOPLE), "id")
        initial_rows = latest_people.withColumns(
            {"action": lit("untouched"), "merge_id": lit("opening")}
        )
        merge_by_key(register, initial_rows, "id", DataFrame.union, "opening")
    return upsert_people(
        register, PEOPLE.rows(read_landing(spark, landing_dir or data_dir))
    )


def update_profession_history(lake: Lakehouse, load_id: str, people: DataFrame) -> None:
    """Merge a load of cleaned people into the history, recomputing only the IDs in that load.

    All observations are retained because an out-of-order record may split an existing validity interval.
    """
    incoming = people.select("id", "landed_at", "profession").distinct()
    observations = AppendedLoad(
        lake.table(_PROFESSION_OBSERVATIONS), incoming, "id", load_id
    )
    affected_ids = observations.added.select("id").distinct()
    affected_observations = observations.added.unionByName(
        skew_join(observations.earlier(observations.added), affected_ids, "id")
    )
    intervals = build_validity_intervals(
        affected_observations, "id", "landed_at", "profession"
    ).withColumn("is_officer", col("profession") == OFFICER_PROFESSION)
    replace_keys(lake.table(PROFESSION_HISTORY), affected_ids, intervals, load_id)


def profession_history(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Maintain each person's profession history (SCD Type 2) to track when they were an officer."""
    lake = Lakehouse.at(spark, table_root)
    history_table = lake.table(PROFESSION_HISTORY)
    loads = plan_loads(
        [lake.table(_PROFESSION_OBSERVATIONS), history_table],
        [Dataset(spark, data_dir).people],
        [2023],
    )
    for load_id, (people,) in loads.items():
        if not history_table.has_load(load_id):
            update_profession_history(lake, load_id, people)
    return history_table.read()
