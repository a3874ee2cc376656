"""Bronze layer: ingest landed files into one table per entity, keeping all values as strings.

Each file is parsed once. Validation results go to ``audit/landed_files``, one row per file. The audit
lists malformed files, records the fields seen, and lets a strict run fail before any bronze table changes.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from ticketlake.plans.outcome import (
    TableWriteResult,
    log_write_result,
    summarize_write_results,
)
from ticketlake.sources.entities import AUTOMOBILES, ENTITIES, PEOPLE, TICKETS, Entity
from ticketlake.sources.formats import ParseResult
from ticketlake.sources.landing import Landing, read_landing
from ticketlake.sources.tables import Lakehouse
from ticketlake.workspace import run_concurrently

log = logging.getLogger(__name__)

FILE_AUDIT_TABLE = "audit/landed_files"

# Lineage columns for tables updated incrementally by file. Source fields may not use these names.
SOURCE_FILE = "source_file"
SOURCE_PERIOD = "source_period"


class DeliveryError(ValueError):
    """Raised in strict mode for a malformed file, an unreadable archive or an entity with no files."""


def parse_files(
    spark: SparkSession, landing: Landing, entities: Sequence[Entity] = ENTITIES
) -> dict[Entity, ParseResult]:
    return dict(
        zip(
            entities,
            run_concurrently(spark, lambda entity: entity.read(landing), entities),
        )
    )


def validate_files(parse_results: Mapping[Entity, ParseResult]) -> DataFrame:
    """Return each parsed file's ``entity``, ``records``, ``field_names`` and ``status`` (broken, empty or ok)."""
    record_count = col("records")
    status = (
        when(record_count.isNull(), "broken")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    files = (
        result.files.withColumn("entity", lit(entity.name))
        for entity, result in parse_results.items()
    )
    return reduce(DataFrame.union, files).withColumns(
        {"status": status, "records": coalesce(record_count, lit(0))}
    )


def report_delivery_errors(
    description: str, names: DataFrame, audit_path: str, strict: bool
) -> None:
    """Log each failed delivery in the single-column ``names`` and the total, or raise if ``strict``."""
    if names.isEmpty():
        return
    sorted_names = (
        name for (name,) in names.orderBy(names.columns[0]).toLocalIterator()
    )
    if strict:
        raise DeliveryError(
            f"{description}, also listed in {audit_path}: {', '.join(sorted_names)}"
        )
    count = 0
    for count, name in enumerate(sorted_names, start=1):
        log.warning("skipping %s", name)
    log.warning("skipped %d %s, also listed in %s", count, description, audit_path)


def audit_files(
    lake: Lakehouse, files: DataFrame, entities: Sequence[Entity], strict: bool
) -> dict[str, dict]:
    """Write the file audit, report malformed files, and return each entity's file counts and ``layouts``."""
    observation = Observation()
    audit = lake.store(
        FILE_AUDIT_TABLE, files.observe(observation, *map(_file_counts, entities))
    )
    metrics = {name: row.asDict() for name, row in observation.get.items()}

    unmatched_patterns = [
        entity.file_pattern
        for entity in entities
        if not metrics[entity.name]["files_matched"]
    ]
    if strict and unmatched_patterns:
        raise DeliveryError(f"no file matches {', '.join(unmatched_patterns)}")
    if any(entity_metrics["files_broken"] for entity_metrics in metrics.values()):
        broken_files = audit.filter(col("status") == "broken").select("file_name")
        report_delivery_errors(
            "broken files", broken_files, f"{lake.root}/{FILE_AUDIT_TABLE}", strict
        )
    return metrics


def load_bronze(
    lake: Lakehouse,
    landing: Landing,
    entities: Sequence[Entity] = ENTITIES,
    strict: bool = False,
) -> list[TableWriteResult]:
    """Overwrite each entity's bronze table with the records from its valid files."""
    parse_results = parse_files(lake.spark, landing, entities)
    metrics = audit_files(lake, validate_files(parse_results), entities, strict)

    def load_table(entity: Entity) -> TableWriteResult:
        table = f"bronze/{entity.name}"
        names = chain.from_iterable(metrics[entity.name].pop("layouts"))
        fields = (
            entity.field(name).alias(column)
            for name, column in map_fields_to_columns(entity, names).items()
        )
        df = parse_results[entity].records.select(*fields, "landed_at")
        return log_write_result(
            table, lake.table(table).replace(df), **metrics[entity.name]
        )

    return run_concurrently(lake.spark, load_table, entities)


def _file_counts(entity: Entity) -> Column:
    matches_entity = col("entity") == entity.name
    return struct(
        count_if(matches_entity).alias("files_matched"),
        count_if(matches_entity & (col("status") == "broken")).alias("files_broken"),
        collect_set(when(matches_entity, sort_array("field_names"))).alias("layouts"),
    ).alias(entity.name)


def map_fields_to_columns(entity: Entity, fields: Iterable[str]) -> dict[str, str]:
    """Map source fields to column names: known fields first, then all additional fields.

    Columns keep their field names. Spark is case-insensitive, so names that collide in any case
    get trailing underscores.
    """
    columns = {name: name for name in entity.columns}
    used_names = {"", "landed_at", SOURCE_FILE, SOURCE_PERIOD, *columns}
    for name in sorted(set(fields) - set(columns)):
        column = name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        columns[name] = column
    return columns


def _load_entity(
    spark: SparkSession,
    entity: Entity,
    landing_dir: str,
    table_root: str | None,
    strict: bool,
) -> DataFrame:
    lake = Lakehouse.at(spark, table_root)
    load_bronze(lake, read_landing(spark, landing_dir), [entity], strict)
    return lake.read(f"bronze/{entity.name}").select(*entity.columns)


def bronze_people(
    spark: SparkSession,
    landing_dir: str,
    table_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the pipe-separated people files into ``bronze/people`` and give its known columns."""
    return _load_entity(spark, PEOPLE, landing_dir, table_root, strict)


def bronze_automobiles(
    spark: SparkSession,
    landing_dir: str,
    table_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the automobile XML files into ``bronze/automobiles`` and give its five fields."""
    return _load_entity(spark, AUTOMOBILES, landing_dir, table_root, strict)


def bronze_tickets(
    spark: SparkSession,
    landing_dir: str,
    table_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the JSON ticket envelopes into ``bronze/speeding_tickets`` and return its known columns."""
    return _load_entity(spark, TICKETS, landing_dir, table_root, strict)


def run_bronze(
    spark: SparkSession,
    landing_dir: str,
    table_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Refresh the three bronze tables from a landing directory and return their file and row counts."""
    lake = Lakehouse.at(spark, table_root)
    results = load_bronze(lake, read_landing(spark, landing_dir), strict=strict)
    return summarize_write_results(spark, results, "files_matched", "files_broken")
