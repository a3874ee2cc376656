"""Silver layer: cleaned tables. Audit metrics are observed during each write to avoid extra scans."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    collect_set,
    count_if,
    lit,
)

from ticketlake.plans.cleaning import CLEANERS, PARSERS, drop_null_keys
from ticketlake.plans.dataset import Dataset
from ticketlake.plans.outcome import TableWriteResult, log_write_result
from ticketlake.sources.entities import AUTOMOBILES, ENTITIES, PEOPLE, TICKETS, Entity
from ticketlake.sources.tables import Lakehouse
from ticketlake.workspace import run_concurrently


def _audit_metrics(entity: Entity) -> list[Column]:
    if entity is PEOPLE:
        return [count_if("is_officer").alias("officers")]
    if entity is TICKETS:
        return [array_join(array_sort(collect_set("ticket_year")), " ").alias("years")]
    return []


def load_silver(
    lake: Lakehouse, raw_tables: Mapping[Entity, DataFrame], strict: bool = False
) -> list[TableWriteResult]:
    """Overwrite the silver table of each entity in ``raw_tables``, counting values that fail to parse."""

    def load_table(entity: Entity) -> TableWriteResult:
        table = f"silver/{entity.name}"
        non_null_counts = [F.count(name).alias(name) for name in PARSERS[entity]]
        before, after = Observation(), Observation()
        valid_df = drop_null_keys(raw_tables[entity], entity).observe(
            before, *non_null_counts
        )
        cleaned_df = CLEANERS[entity](valid_df, strict).observe(
            after, *non_null_counts, *_audit_metrics(entity)
        )
        row_count = lake.table(table).replace(cleaned_df)
        metrics = after.get
        parse_failures = {
            name: count - metrics.pop(name) for name, count in before.get.items()
        }
        return log_write_result(table, row_count, unparsed=parse_failures, **metrics)

    return run_concurrently(lake.spark, load_table, raw_tables)


def clean_dataset(
    spark: SparkSession,
    data_dir: str,
    table_root: str | None,
    strict: bool,
    *entities: Entity,
) -> Lakehouse:
    """Clean the raw tables in ``data_dir`` and write them as silver tables under ``table_root``."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, table_root)
    load_silver(
        lake, {entity: dataset.as_landed(entity) for entity in entities}, strict
    )
    return lake


def silver_people(
    spark: SparkSession,
    data_dir: str,
    table_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean the raw people into ``silver/people``, flagging the police officers."""
    return clean_dataset(spark, data_dir, table_root, strict, PEOPLE).read(
        "silver/people"
    )


def silver_automobiles(
    spark: SparkSession,
    data_dir: str,
    table_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean the raw automobiles into ``silver/automobiles``."""
    lake = clean_dataset(spark, data_dir, table_root, strict, AUTOMOBILES)
    return lake.read("silver/automobiles")


def silver_tickets(
    spark: SparkSession,
    data_dir: str,
    table_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean and price the raw tickets into ``silver/speeding_tickets``."""
    lake = clean_dataset(spark, data_dir, table_root, strict, TICKETS)
    return lake.read("silver/speeding_tickets")


def run_silver(
    spark: SparkSession,
    data_dir: str,
    table_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Refresh the three silver tables and return counts of rows, officers and tickets per year."""
    lake = clean_dataset(spark, data_dir, table_root, strict, *ENTITIES)
    people = lake.read("silver/people")
    yearly_counts = lake.read("silver/speeding_tickets").groupBy("ticket_year").count()

    def build_metric_row(metric: str, df: DataFrame, agg_expr: Column) -> DataFrame:
        return df.select(lit(metric), lit(None).cast("int"), coalesce(agg_expr, lit(0)))

    return (
        build_metric_row("people_rows", people, F.count("*"))
        .union(build_metric_row("officers", people, count_if("is_officer")))
        .union(
            build_metric_row(
                "automobile_rows", lake.read("silver/automobiles"), F.count("*")
            )
        )
        .union(build_metric_row("ticket_rows", yearly_counts, F.sum("count")))
        .union(yearly_counts.select(lit("year_rows"), "ticket_year", "count"))
        .toDF("metric", "ticket_year", "value")
    )
