"""Per-table audits of raw data: rejected rows, parse failures, duplicates and string quality."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    length,
    lit,
    nullif,
    posexplode,
    trim,
    when,
)

from ticketlake.functions.calendar import month_label, utc_date
from ticketlake.functions.text import fold, shape
from ticketlake.operators.quantiles import histogram_percentiles
from ticketlake.plans.billing import sum_measures
from ticketlake.plans.cleaning import PARSERS, drop_null_keys
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.entities import AUTOMOBILES, ENTITIES, PEOPLE, TICKETS, Entity
from ticketlake.sources.tables import Lakehouse
from ticketlake.workspace import run_concurrently


def _audit_all_tables(audit: Callable[[Entity], DataFrame]) -> DataFrame:
    """Run ``audit`` on each entity and union the results, with ``table_name`` as the first column."""
    results = (
        audit(entity).select(lit(entity.name).alias("table_name"), "*")
        for entity in ENTITIES
    )
    return reduce(DataFrame.unionByName, results)


def _string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def rejection_reason(entity: Entity) -> Column:
    """Return the comma-separated names of a row's null required columns, or null if it passes cleaning."""
    missing_cols = (when(col(name).isNull(), name) for name in entity.required)
    return nullif(concat_ws(",", *missing_cols), lit("")).alias("reason")


def rejected_rows(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Write the rows rejected by cleaning to ``quarantine/<table>`` and count them by reason."""
    dataset = Dataset(spark, data_dir)
    lakehouse = Lakehouse.at(spark, table_root)

    def quarantine(entity: Entity) -> DataFrame:
        rows_with_reason = dataset.as_landed(entity).withColumn(
            "reason", rejection_reason(entity)
        )
        lakehouse.table(f"quarantine/{entity.name}").replace(
            rows_with_reason.filter(~entity.has_keys())
        )
        return rows_with_reason.groupBy("reason").agg(count("*").alias("row_count"))

    counts_by_entity = dict(
        zip(ENTITIES, run_concurrently(spark, quarantine, ENTITIES))
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("table_name"))
    return (
        _audit_all_tables(counts_by_entity.get)
        .withColumn("share", share)
        .filter("reason IS NOT NULL")
    )


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates, times and model years that fail to parse, by column and format pattern."""
    dataset = Dataset(spark, data_dir)
    failure_dfs = (
        drop_null_keys(dataset.raw(entity), entity)
        .filter(col(name).isNotNull() & parse(col(name)).isNull())
        .select(lit(name).alias("column_name"), col(name).alias("value"))
        for entity in ENTITIES
        for name, parse in PARSERS[entity].items()
        if name in _string_columns(dataset.raw(entity))
    )
    return (
        reduce(DataFrame.union, failure_dfs)
        .groupBy("column_name", shape("value").alias("shape"))
        .agg(count("*").alias("failures"), F.min("value").alias("example"))
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate person ids, plates and ticket ids that inflate counts and fees.

    ``versions`` counts the distinct rows per key: 1 means exact redelivery, more means a conflict.
    """
    dataset = Dataset(spark, data_dir)
    keys = {
        PEOPLE: col("id"),
        AUTOMOBILES: when(col("person_id").isNotNull(), trim("license_plate")),
        TICKETS: col("ticket_id"),
    }

    def find_duplicates(entity: Entity) -> DataFrame:
        versions = (
            dataset.raw(entity)
            .filter(keys[entity].isNotNull())
            .groupBy(*entity.columns)
            .agg(
                count("*").alias("row_count"),
                F.min("landed_at").alias("first_landed"),
                F.max("landed_at").alias("last_landed"),
            )
        )
        return (
            versions.groupBy(keys[entity].alias("key_value"))
            .agg(
                *sum_measures("row_count"),
                count("*").alias("versions"),
                F.min("first_landed").alias("first_landed"),
                F.max("last_landed").alias("last_landed"),
            )
            .filter(col("row_count") > 1)
            .withColumn("key_value", col("key_value").cast("string"))
        )

    return _audit_all_tables(find_duplicates)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the raw tables for nulls, blanks, padding and case variants.

    Raw and normalized values are counted in one aggregation keyed by column index and value. Each task
    therefore holds one hash table, in which a value unchanged by normalization takes a single entry.
    """
    dataset = Dataset(spark, data_dir)
    table_names = []
    column_names = []
    unpivoted_dfs = []
    for entity in ENTITIES:
        string_cols = _string_columns(dataset.raw(entity))
        unpivoted = dataset.raw(entity).select(
            posexplode(array(*string_cols)).alias("number", "value")
        )
        unpivoted_dfs.append(
            unpivoted.withColumn("number", col("number") + len(column_names))
        )
        table_names += [entity.name] * len(string_cols)
        column_names += string_cols

    value = col("value")
    normalized = col("folded")
    row_count = col("rows")
    # Emit an extra zero-weight row when the normalized value differs from the raw value.
    weights = when(value != normalized, lit([1, 0])).otherwise(lit([1]))
    group_value = when(row_count == 1, value).otherwise(normalized)
    weighted_values = (
        reduce(DataFrame.union, unpivoted_dfs)
        .withColumn("folded", fold(value))
        .withColumn("rows", explode(weights))
        .select(
            "number",
            group_value.alias("value"),
            "rows",
            (group_value == normalized).alias("is_folded"),
        )
    )
    # Add a zero-weight row per column so that empty tables still appear in the profile.
    placeholders = spark.tvf.posexplode(lit(column_names)).select(
        "pos", lit(None), lit(0), lit(False)
    )
    value_counts = (
        weighted_values.union(placeholders)
        .groupBy("number", "value")
        .agg(*sum_measures("rows"), F.max("is_folded").alias("is_folded"))
    )

    trimmed = trim(value)
    metric_conditions = {
        "row_count": lit(True),
        "nulls": value.isNull(),
        "blanks": trimmed == "",
        "padded": (trimmed != "") & (trimmed != value),
    }
    profile = (
        value_counts.withColumns(
            {
                name: when(condition, row_count)
                for name, condition in metric_conditions.items()
            }
        )
        .withColumn("written", when(row_count > 0, value))
        .groupBy("number")
        .agg(
            *sum_measures(*metric_conditions),
            count("written").alias("distinct_values"),
            count_if("is_folded").alias("distinct_folded"),
            F.max(length("written")).alias("max_length"),
        )
    )
    col_index = col("number")
    named_profile = profile.select(
        lit(table_names)[col_index].alias("table_name"),
        lit(column_names)[col_index].alias("column_name"),
        "*",
    )
    return named_profile.drop("number")


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's ticket arrival delay in days, to determine when its count is final."""
    landed_date = utc_date("landed_at")
    delays = (
        Dataset(spark, data_dir)
        .tickets.groupBy(
            "ticket_month_str",
            datediff(landed_date, utc_date("ticket_time")).alias("delay"),
        )
        .agg(
            count("*").alias("tickets"),
            count_if(month_label(landed_date) > col("ticket_month_str")).alias(
                "after_month_end"
            ),
        )
        .dropna()
    )
    percentiles = {"median_delay": 50, "p99_delay": 99, "max_delay": 100}
    return histogram_percentiles(
        delays,
        ["ticket_month_str"],
        "delay",
        "tickets",
        percentiles,
        *sum_measures("tickets", "after_month_end"),
    )
