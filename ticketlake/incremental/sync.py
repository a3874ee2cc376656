"""Incrementally sync the pipeline with a landing folder as files are added, modified and deleted.

The folder listing is compared with ``state/synced_files`` by name, timestamp and size, so backdated files
are also detected. Bronze and silver rows record their ``source_file`` and are partitioned by the
``source_period`` in which it landed. New files are appended; a modified or deleted file triggers a rewrite
of the partition that contained it. The aggregates are then recomputed from the silver tables.

Before any table is modified, the affected files are recorded in ``state/unsettled_files``, which is cleared
last. A run that finds pending files there deletes their rows and reloads them. This allows recovery from
a failure at any point, even if the folder changes again before the next run.
"""

import logging
import math
from collections.abc import Collection, Mapping
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count_if,
    date_format,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructField

from ticketlake.functions.calendar import utc_date
from ticketlake.functions.text import quoted
from ticketlake.operators.joins import skew_join
from ticketlake.plans import gold
from ticketlake.plans.answers import read_leaderboards
from ticketlake.plans.bronze import (
    FILE_AUDIT_TABLE,
    SOURCE_FILE,
    SOURCE_PERIOD,
    audit_files,
    validate_files,
    map_fields_to_columns,
)
from ticketlake.plans.cleaning import CLEANERS
from ticketlake.plans.jobs import LEADERS_TABLE
from ticketlake.sources.entities import ENTITIES, Entity
from ticketlake.sources.formats import ParseResult
from ticketlake.sources.landing import Landing, file_version, read_landing
from ticketlake.sources.tables import Lakehouse, Table
from ticketlake.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

SYNCED_FILES = "state/synced_files"
PENDING_FILES = "state/unsettled_files"

LAYERS = ("bronze", "silver")
AGGREGATES = (
    gold.OFFICER_COUNTS_TABLE,
    gold.MONTHLY_COUNTS_TABLE,
    gold.TOP_SPENDERS_TABLE,
)
TABLES = (
    *(f"{layer}/{entity.name}" for layer in LAYERS for entity in ENTITIES),
    *AGGREGATES,
)

# A scan's query plan lists every file it reads, so larger diffs are split across multiple scans.
FILES_PER_SCAN = 50_000

_LISTING_COLUMNS = ("entity", "file_name", "landed_at", "size_bytes", SOURCE_PERIOD)
_PARSE_RESULT_TYPES = {
    "status": "string",
    "records": "long",
    "field_names": "array<string>",
}
_FILE_LOCATION_COLUMNS = ("entity", "file_name", SOURCE_PERIOD)


class _FileDiff(NamedTuple):
    """Differences between the landing folder and the files already loaded."""

    kept: DataFrame  # unchanged files that are already loaded, with their validation results
    fresh: DataFrame  # all other files in the folder, which need to be loaded
    stale: DataFrame  # files whose rows must be deleted, with each partition that may contain them
    changed: dict[
        Entity, int
    ]  # changed file count for each entity whose tables must be written
    untracked: list[
        Entity
    ]  # entities whose tables are missing or were written without source file tracking
    counts: dict[
        str, int
    ]  # number of file names added and deleted since the last successful run


def sync_landing(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    strict: bool = False,
    period: str = "yyyy-MM",
) -> DataFrame:
    """Update the nine tables to match a full refresh from the current files and return the report.

    Only new and modified files are read, but every malformed file in the folder is reported. With
    ``strict``, a malformed file fails the run before any table changes. A file rewritten with the same
    timestamp and size is not detected. ``period`` is the partition date pattern, such as ``yyyy-MM-dd``
    for a high-volume folder, and may differ between runs.

    The report has the columns ``section``, ``rank``, ``key``, ``label`` and ``value``. Its sections are the
    top ``officers``, ``months`` and ``spenders``, the ``years``, the row counts of the ``tables``, and the
    number of ``files`` added and deleted.
    """
    lake = Lakehouse(spark, table_root)
    landing = read_landing(spark, landing_dir)
    diff = _diff_files(
        lake, materialize(_list_landing_files(landing, period), "listing")
    )
    changed_entities = list(diff.changed)
    parsed = dict(
        zip(
            changed_entities,
            run_concurrently(
                spark,
                lambda entity: _parse_changed_files(landing, entity, diff),
                changed_entities,
            ),
        )
    )
    audit_results = audit_files(
        lake, _build_file_manifest(diff, parsed), ENTITIES, strict
    )

    pending_table = lake.table(PENDING_FILES)
    affected_files = (
        diff.fresh.select(*_FILE_LOCATION_COLUMNS).unionByName(diff.stale).distinct()
    )
    if changed_entities:
        pending_table.replace(affected_files)
        raw_by_entity = {
            entity: _build_raw_rows(
                entity, parsed[entity], audit_results[entity.name]["layouts"], period
            )
            for entity in changed_entities
        }
        _update_layers(lake, raw_by_entity, diff, strict)
    if changed_entities or not all(
        lake.table(name).exists() for name in (*AGGREGATES, LEADERS_TABLE)
    ):
        gold.load_gold(lake)
        lake.table(LEADERS_TABLE).replace(read_leaderboards(spark, lake.root))
        lake.table(SYNCED_FILES).replace(lake.read(FILE_AUDIT_TABLE))
        pending_table.replace(affected_files.limit(0))
    return materialize(_build_report(lake, diff.counts), "report")


def _period(pattern: str) -> Column:
    return date_format(utc_date("landed_at"), pattern).alias(SOURCE_PERIOD)


def _list_landing_files(landing: Landing, period: str) -> DataFrame:
    listings = (
        landing.listing(entity.file_pattern).withColumn("entity", lit(entity.name))
        for entity in ENTITIES
    )
    return (
        reduce(DataFrame.union, listings)
        .withColumn(SOURCE_PERIOD, _period(period))
        .select(*_LISTING_COLUMNS)
    )


def _diff_files(lake: Lakehouse, current_files: DataFrame) -> _FileDiff:
    manifest_template = current_files.withColumns(
        {
            name: lit(None).cast(data_type)
            for name, data_type in _PARSE_RESULT_TYPES.items()
        }
    )
    synced_files = lake.table(SYNCED_FILES).read(like=manifest_template)
    pending_files = lake.table(PENDING_FILES).read(
        like=current_files.select(*_FILE_LOCATION_COLUMNS)
    )
    untracked = [
        entity
        for entity in ENTITIES
        if not all(
            lake.table(f"{layer}/{entity.name}").is_partitioned_by(SOURCE_PERIOD)
            for layer in LAYERS
        )
    ]

    fingerprint = struct("landed_at", "size_bytes")
    # A null status means the file was modified or deleted between listing and parsing.
    file_states = (
        current_files.select("entity", "file_name", fingerprint, lit(None), lit(False))
        .union(
            synced_files.select(
                "entity", "file_name", lit(None), fingerprint, col("status").isNull()
            )
        )
        .union(
            pending_files.select("entity", "file_name", lit(None), lit(None), lit(True))
        )
        .toDF("entity", "file_name", "now", "before", "in_doubt")
    )
    # A packed file and a standalone file can share a name, so compare lists of fingerprints.
    current_fingerprints, synced_fingerprints = (
        sort_array(collect_list(side)) for side in ("now", "before")
    )
    needs_sync = (
        (current_fingerprints != synced_fingerprints)
        | bool_or("in_doubt")
        | col("entity").isin([entity.name for entity in untracked])
    )
    diff_df = file_states.groupBy("entity", "file_name").agg(
        needs_sync.alias("differs"),
        size(current_fingerprints).alias("now"),
        size(synced_fingerprints).alias("before"),
    )
    diff_df = materialize(diff_df.filter("differs"), "changed-files")
    counts = diff_df.agg(
        count_if(expr("now > 0 AND before = 0")).alias("added"),
        count_if(expr("now = 0 AND before > 0")).alias("withdrawn"),
        *(
            count_if(col("entity") == entity.name).alias(entity.name)
            for entity in ENTITIES
        ),
    ).first()
    return _FileDiff(
        kept=synced_files.join(diff_df, "file_name", "left_anti"),
        fresh=current_files.join(diff_df, "file_name", "left_semi"),
        stale=materialize(
            synced_files.select(*_FILE_LOCATION_COLUMNS)
            .unionByName(pending_files)
            .join(diff_df, "file_name", "left_semi"),
            "stale",
        ),
        changed={
            entity: counts[entity.name]
            for entity in ENTITIES
            if counts[entity.name] or entity in untracked
        },
        untracked=untracked,
        counts={"added": counts.added, "withdrawn": counts.withdrawn},
    )


def _parse_changed_files(
    landing: Landing, entity: Entity, diff: _FileDiff
) -> ParseResult:
    """Parse an entity's new and changed files. Files modified since the listing are deferred to the next run."""
    versions = diff.fresh.filter(col("entity") == entity.name).select(
        file_version().alias("version")
    )
    num_scans = math.ceil(diff.changed[entity] / FILES_PER_SCAN) or 1
    batches = (
        versions.filter(pmod(F.hash("version"), lit(num_scans)) == scan_index)
        for scan_index in range(num_scans)
    )
    results = [
        entity.read(landing.only(set(batch.agg(collect_set("version")).first()[0])))
        for batch in batches
    ]
    return ParseResult(*(reduce(DataFrame.union, dfs) for dfs in zip(*results)))


def _build_file_manifest(
    diff: _FileDiff, parsed: Mapping[Entity, ParseResult]
) -> DataFrame:
    if not parsed:
        return diff.kept
    validation_results = (
        validate_files(parsed)
        .select(file_version().alias("version"), *_PARSE_RESULT_TYPES)
        .dropDuplicates(["version"])
    )
    new_entries = diff.fresh.withColumn("version", file_version()).join(
        validation_results, "version", "left"
    )
    return diff.kept.unionByName(new_entries.drop("version"))


def _build_raw_rows(
    entity: Entity,
    parsed: ParseResult,
    file_schemas: Collection[list[str]],
    period: str,
) -> DataFrame:
    """Project records onto the merged schema of all current files, storing source field names in column metadata."""
    field_to_column = map_fields_to_columns(entity, chain.from_iterable(file_schemas))
    fields = (
        entity.field(name).alias(column, metadata={"field": name})
        for name, column in field_to_column.items()
    )
    return parsed.records.select(
        *fields, "landed_at", col("file_name").alias(SOURCE_FILE), _period(period)
    )


def _update_layers(
    lake: Lakehouse,
    raw_by_entity: Mapping[Entity, DataFrame],
    diff: _FileDiff,
    strict: bool,
) -> None:
    stale_periods = dict(
        diff.stale.groupBy("entity").agg(collect_set(SOURCE_PERIOD)).collect()
    )
    stale = diff.stale.select(col("file_name").alias(SOURCE_FILE))

    def update_table(target: tuple[str, Entity]) -> None:
        layer, entity = target
        table = lake.table(f"{layer}/{entity.name}")
        rows = (
            CLEANERS[entity](raw_by_entity[entity], strict)
            if layer == "silver"
            else raw_by_entity[entity]
        )
        if entity in diff.untracked:
            rows_written = table.replace(
                _rebalance_by_period(rows), partition_by=SOURCE_PERIOD
            )
        else:
            rows_written = _replace_file_rows(
                table, rows, stale, stale_periods.get(entity.name, [])
            )
        log.info("%s/%s: %d rows written", layer, entity.name, rows_written)

    run_concurrently(
        lake.spark,
        update_table,
        [(layer, entity) for layer in LAYERS for entity in raw_by_entity],
    )


def _replace_file_rows(
    table: Table, rows: DataFrame, stale: DataFrame, periods: Collection[str]
) -> int:
    """Atomically delete the ``stale`` files' rows from the ``periods`` partitions and insert ``rows``.

    Adding or removing fields does not affect other partitions. However, when field names differ only
    in case, one field can cause another to be remapped to a new column, which forces a full table rewrite.
    """
    existing_columns = {
        _column_identity(column): column.name for column in table.read().schema
    }
    source_columns = {
        column.name: existing_columns.get(_column_identity(column))
        for column in rows.schema
    }

    def merge_with_existing(existing: DataFrame) -> DataFrame:
        retained_rows = skew_join(existing, stale, SOURCE_FILE, "left_anti")
        aligned_columns = (
            quoted(source) if source else lit(None).cast("string")
            for source in source_columns.values()
        )
        return _rebalance_by_period(rows.union(retained_rows.select(*aligned_columns)))

    if any(source not in (name, None) for name, source in source_columns.items()):
        return table.replace(
            merge_with_existing(table.read()), partition_by=SOURCE_PERIOD
        )
    return table.replace_partitions(
        merge_with_existing(table.read_partitions(periods)), SOURCE_PERIOD, periods
    )


def _column_identity(column: StructField) -> tuple[str, str]:
    return (
        ("field", column.metadata["field"])
        if "field" in column.metadata
        else ("derived", column.name)
    )


def _rebalance_by_period(rows: DataFrame) -> DataFrame:
    """Rebalance so that each small partition is written as one file and large ones are split across tasks."""
    return rows.hint("rebalance", SOURCE_PERIOD)


def _build_report(lake: Lakehouse, file_counts: Mapping[str, int]) -> DataFrame:
    sections = {
        "tables": {name: lake.read(name).select(F.count("*")) for name in TABLES},
        "files": {
            name: lake.spark.range(1).select(lit(count).cast("long"))
            for name, count in file_counts.items()
        },
    }
    entries = (
        values[key].select(lit(section), lit(rank), lit(key), lit(key), "*")
        for section, values in sections.items()
        for rank, key in enumerate(sorted(values), start=1)
    )
    return reduce(DataFrame.union, entries, lake.read(LEADERS_TABLE))
