"""End-to-end batch pipeline, from loose files or zip archives to the final reports.

Each layer reads the previous layer's stored tables, and each table is replaced atomically, so a
run that fails at any point can safely be rerun.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    sha2,
    struct,
    when,
)

from ticketlake.plans.answers import read_answers, read_leaderboards
from ticketlake.plans.bronze import load_bronze, report_delivery_errors
from ticketlake.plans.gold import load_gold
from ticketlake.plans.outcome import TableWriteResult
from ticketlake.plans.silver import load_silver
from ticketlake.sources.archives import DATA_FOLDER, select_data_files, extract_archives
from ticketlake.sources.entities import ENTITIES
from ticketlake.sources.landing import (
    Landing,
    extension_of,
    read_archives,
    read_landing,
)
from ticketlake.sources.tables import Lakehouse
from ticketlake.workspace import materialize

log = logging.getLogger(__name__)

ARCHIVE_MEMBERS_TABLE = "landing/archive_members"
LEADERS_TABLE = "report/leaders"

# File name keywords that assign files to entities in the pre-load manifest.
MANIFEST_KEYWORDS = ("people", "automobile", "speeding")


def refresh_layers(
    lake: Lakehouse, landing: Landing, strict: bool = False
) -> list[TableWriteResult]:
    """Rebuild the three bronze, three silver and three gold tables from landed files."""
    bronze_results = load_bronze(lake, landing, strict=strict)
    raw_tables = {entity: lake.read(f"bronze/{entity.name}") for entity in ENTITIES}
    return [*bronze_results, *load_silver(lake, raw_tables, strict), *load_gold(lake)]


def count_files(files: DataFrame) -> DataFrame:
    """Count files and bytes per keyword in ``MANIFEST_KEYWORDS``, regardless of extension or content."""
    counts = []
    for keyword in MANIFEST_KEYWORDS:
        size = when(col("file_name").contains(keyword), col("size_bytes"))
        counts.append(
            struct(
                lit(keyword).alias("entity"),
                count(size).alias("files"),
                coalesce(F.sum(size), lit(0)).alias("total_bytes"),
            )
        )
    return files.select(inline(array(*counts)))


def load_archive_members(
    lake: Lakehouse, archives: DataFrame, strict: bool = False
) -> DataFrame:
    """Extract the archives into a table, report unreadable ones, and return the readable archives' files.

    The table is partitioned by extension so that each entity scans only its own files.
    """
    table = lake.table(ARCHIVE_MEMBERS_TABLE)
    table.replace(
        extract_archives(archives).withColumn("extension", extension_of(col("member"))),
        partition_by="extension",
    )
    members = table.read()
    unreadable = materialize(
        members.filter(col("error").isNotNull()).select("archive_name"), "unreadable"
    )
    report_delivery_errors("unreadable archives", unreadable, table.path, strict)
    return members.join(unreadable, "archive_name", "left_anti").drop("error")


def file_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the landed files per entity by file name keyword, as a pre-load check."""
    return count_files(read_landing(spark, landing_dir).files())


def archive_members(
    spark: SparkSession,
    archive_dir: str,
    table_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract zip archives into a table and list every file with its size and SHA-256."""
    lake = Lakehouse.at(spark, table_root)
    return load_archive_members(lake, read_archives(spark, archive_dir), strict).select(
        "archive_name", "member", "size_bytes", sha2("content", 256).alias("sha256")
    )


def landing_to_answers(
    spark: SparkSession,
    landing_dir: str,
    table_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline on a landing directory and return the three answers.

    The top five officers, top twenty months and yearly totals are written to ``report/leaders``.
    """
    lake = Lakehouse.at(spark, table_root)
    refresh_layers(lake, read_landing(spark, landing_dir), strict)
    lake.table(LEADERS_TABLE).replace(read_leaderboards(spark, lake.root))
    return read_answers(spark, lake.root)


def archives_to_report(
    spark: SparkSession,
    archive_dir: str,
    table_root: str | None = None,
    strict: bool = False,
    data_folder: str = DATA_FOLDER,
) -> DataFrame:
    """Run the full pipeline on zip archives and return the officer, month, spender and year leaderboards.

    Only files directly inside each archive's ``data_folder`` are ingested.
    """
    lake = Lakehouse.at(spark, table_root)
    members = load_archive_members(lake, read_archives(spark, archive_dir), strict)
    landing = select_data_files(members, data_folder)
    for entity, file_count, total_bytes in count_files(landing.files()).collect():
        log.info("unpacked %d %s files (%d bytes)", file_count, entity, total_bytes)
    refresh_layers(lake, landing, strict)
    return lake.store(LEADERS_TABLE, read_leaderboards(spark, lake.root, months=50))
