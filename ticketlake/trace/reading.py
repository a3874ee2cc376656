"""Debug views of the ingestion steps, from source files to stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    lit,
    posexplode,
    sort_array,
    when,
)

from ticketlake.incremental.loads import split_by_arrival
from ticketlake.plans.bronze import validate_files
from ticketlake.plans.dataset import Dataset
from ticketlake.plans.jobs import refresh_layers, load_archive_members
from ticketlake.plans.outcome import summarize_write_results
from ticketlake.plans.silver import silver_automobiles
from ticketlake.quality.files import TYPED_PEOPLE_TABLE, people_column_types
from ticketlake.sources.archives import select_data_files, extract_archives
from ticketlake.sources.entities import AUTOMOBILES, ENTITIES, PEOPLE, TICKETS, Entity
from ticketlake.sources.landing import (
    Landing,
    decode_file_content,
    read_archives,
    read_landing,
)
from ticketlake.sources.tables import Lakehouse


def _read_with_file_name(landing: Landing, entity: Entity) -> DataFrame:
    return entity.read(landing).records.select("file_name", *entity.fields())


def scan_by_pattern(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the landed files that match each entity's file name pattern."""
    landing = read_landing(spark, landing_dir)
    matched_files = (
        landing.files(entity.file_pattern).select(
            lit(entity.name).alias("entity"), "file_name", "size_bytes"
        )
        for entity in ENTITIES
    )
    return reduce(DataFrame.union, matched_files)


def scan_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Show each person record with its source CSV file."""
    return _read_with_file_name(read_landing(spark, landing_dir), PEOPLE)


def scan_csv_inferred(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Show the person records with every header column, using an inferred schema."""
    lake = Lakehouse.at(spark)
    people_column_types(spark, landing_dir, lake.root)
    return lake.read(TYPED_PEOPLE_TABLE)


def scan_xml(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Show each automobile record with its source XML file."""
    return _read_with_file_name(read_landing(spark, landing_dir), AUTOMOBILES)


def scan_json(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Show each ticket JSON file's status, record count and field names."""
    return validate_files(
        {TICKETS: TICKETS.read(read_landing(spark, landing_dir))}
    ).select(
        "file_name",
        "status",
        "records",
        array_join(sort_array("field_names"), ",").alias("field_names"),
    )


def explode_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Explode the ticket arrays into one JSON string per element, with its source file and position."""
    files = read_landing(spark, landing_dir).files(TICKETS.file_pattern)
    elements = TICKETS.file_format.elements(decode_file_content(col("content")))
    return files.select("file_name", posexplode(elements).alias("position", "record"))


def flatten_struct(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Show each ticket record flattened into columns, with its source JSON file."""
    return _read_with_file_name(read_landing(spark, landing_dir), TICKETS)


def scan_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Show each archive's file count and uncompressed size, or its extraction error."""
    archives = read_archives(spark, archive_dir)
    archive_stats = (
        extract_archives(archives)
        .groupBy("archive_name")
        .agg(
            F.max("error").alias("error"),
            count("member").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    valid_totals = {
        name: when(col("error").isNull(), col(name))
        for name in ("files", "total_bytes")
    }
    return (
        archives.select("archive_name")
        .join(archive_stats.withColumns(valid_totals), "archive_name", "left")
        .fillna(0)
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the automobile records from all loose and zipped files, keeping duplicates."""
    zipped_files = select_data_files(
        load_archive_members(Lakehouse.at(spark), read_archives(spark, data_dir))
    )
    loose_files = read_landing(spark, data_dir)
    return _read_with_file_name(loose_files, AUTOMOBILES).union(
        _read_with_file_name(zipped_files, AUTOMOBILES)
    )


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the automobiles that landed before 2023, overwrite with the full dataset, and show the table."""
    automobiles = Dataset(spark, data_dir).automobiles
    lake = Lakehouse.at(spark)
    initial_load, _ = split_by_arrival(automobiles, [2023])
    lake.store("silver/automobiles", initial_load)
    return lake.store("silver/automobiles", automobiles)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned automobiles and read back the two join keys used for billing."""
    return silver_automobiles(spark, data_dir).select("license_plate", "person_id")


def row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run the job on a landing directory and show the number of rows written to each of its nine tables."""
    write_results = refresh_layers(
        Lakehouse.at(spark), read_landing(spark, landing_dir)
    )
    return summarize_write_results(spark, write_results)
