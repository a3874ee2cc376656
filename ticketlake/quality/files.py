"""Audits of landed files: validation, duplicate detection and schema inference."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    sha2,
    struct,
    when,
)

from ticketlake.functions.parsing import parse_date, parse_integer, parse_timestamp
from ticketlake.operators.joins import skew_join
from ticketlake.plans.bronze import validate_files, map_fields_to_columns, parse_files
from ticketlake.sources.entities import ENTITIES, PEOPLE, TICKETS
from ticketlake.sources.landing import decode_file_content, read_landing
from ticketlake.sources.tables import Lakehouse
from ticketlake.workspace import materialize

TYPED_PEOPLE_TABLE = "bronze/people_typed"
PEOPLE_COLUMN_TYPES_TABLE = "audit/people_column_types"


def landing_file_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Validate every landed file before loading and return its entity, status and record count.

    For valid files with identical content, ``copy_of`` links each duplicate to the earliest file.
    """
    landing = read_landing(spark, landing_dir)
    matched_files = reduce(
        DataFrame.union, (landing.files(entity.file_pattern) for entity in ENTITIES)
    )
    digests = matched_files.select("file_name", sha2("content", 256).alias("digest"))
    validated_files = materialize(
        validate_files(parse_files(spark, landing)).join(digests, "file_name"),
        "checked-files",
    )
    is_ok = col("status") == "ok"
    originals = (
        validated_files.filter(is_ok)
        .groupBy("digest")
        .agg(F.min(struct("landed_at", "file_name"))["file_name"].alias("original"))
    )
    copy_of = when(is_ok, nullif("original", "file_name"))
    audit = skew_join(validated_files, originals, "digest", "left").select(
        "file_name", "entity", "status", "records", copy_of.alias("copy_of")
    )
    return (
        landing.files()
        .select("file_name")
        .join(audit, "file_name", "left")
        .fillna({"status": "ignored"})
    )


def _candidate_casts(text: Column) -> dict[str, Column]:
    """Cast the untrimmed text to each candidate type, narrowest first. Failed casts yield null."""
    integer_text = when(~text.rlike(r"\s"), text)
    decimal_text = when(
        text.rlike(r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"), text
    )
    midnight_text = concat(text, lit(" 00:00:00"))
    return {
        "int": parse_integer(integer_text),
        "bigint": parse_integer(integer_text, "bigint"),
        "double": decimal_text.try_cast("double"),
        "date": parse_date(text),
        "timestamp": coalesce(parse_timestamp(text), parse_timestamp(midnight_text)),
        "boolean": when(text.rlike(r"(?i)\A(?:true|false)\z"), text).try_cast(
            "boolean"
        ),
    }


def infer_types(column_values: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every non-null ``value`` per ``column_name``, and count those values."""
    value = col("value")
    non_null_count = count(value)
    compatible_types = (
        when((non_null_count > 0) & (count(cast_value) == non_null_count), data_type)
        for data_type, cast_value in _candidate_casts(value).items()
    )
    return column_values.groupBy("column_name").agg(
        coalesce(*compatible_types, lit("string")).alias("inferred_type"),
        non_null_count.alias("filled"),
    )


def people_column_types(
    spark: SparkSession, landing_dir: str, table_root: str | None = None
) -> DataFrame:
    """Infer each column's type from all values in the people files, so a single outlier widens it.

    The records are cast to the inferred types and written to ``bronze/people_typed``.
    """
    lake = Lakehouse.at(spark, table_root)
    files, records = PEOPLE.read(read_landing(spark, landing_dir))
    column_values = records.select(
        explode(PEOPLE.fields_as_map()).alias("column_name", "value")
    )
    headers = files.select(explode("field_names"), lit(None))
    types_df = lake.store(
        PEOPLE_COLUMN_TYPES_TABLE, infer_types(column_values.union(headers))
    )

    inferred_types = dict(types_df.select("column_name", "inferred_type").collect())

    def cast_field(name: str) -> Column:
        text = PEOPLE.field(name)
        data_type = inferred_types.get(name, "string")
        return text if data_type == "string" else _candidate_casts(text)[data_type]

    columns = (
        cast_field(name).alias(column)
        for name, column in map_fields_to_columns(PEOPLE, inferred_types).items()
    )
    lake.table(TYPED_PEOPLE_TABLE).replace(records.select(*columns))
    return types_df


def ticket_field_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile the fields in the ticket files: their value types and when each was first seen."""
    files = read_landing(spark, landing_dir).files(TICKETS.file_pattern)
    envelope = TICKETS.file_format
    records = envelope.parse_marked(decode_file_content(col("content")))
    counts_per_file = (
        files.select("file_name", "landed_at", explode(records).alias("record"))
        .select("file_name", "landed_at", explode("record").alias("name", "value"))
        .groupBy(
            "file_name",
            "landed_at",
            "name",
            envelope.kind_of(col("value")).alias("kind"),
        )
        .count()
    )
    return counts_per_file.groupBy(
        envelope.unmarked(col("name")).alias("field_name"), "kind"
    ).agg(
        F.sum("count").alias("tickets"),
        count("*").alias("files"),
        F.min("landed_at").alias("first_landed"),
    )
