"""Union tickets from all sources into one bronze table: stored rows, loose files and zip archives."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticketlake.plans.cleaning import cast_ticket_fields
from ticketlake.plans.dataset import Dataset
from ticketlake.plans.jobs import load_archive_members
from ticketlake.sources.archives import select_data_files
from ticketlake.sources.entities import TICKETS
from ticketlake.sources.landing import read_archives, read_landing
from ticketlake.sources.tables import Lakehouse

ALL_TICKETS_TABLE = "bronze/all_speeding_tickets"


def union_tickets(sources: dict[str, DataFrame]) -> DataFrame:
    """Cast all sources to a common schema and union them, tagging each row with its source name."""
    tagged_dfs = (
        cast_ticket_fields(df).select(
            lit(name).alias("source"), *TICKETS.columns, "landed_at"
        )
        for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def union_deliveries(
    spark: SparkSession,
    data_dir: str,
    table_root: str | None = None,
    landing_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Union stored, loose and zipped tickets into one bronze table, keeping duplicates.

    ``landing_dir`` and ``archive_dir`` both default to ``data_dir``.
    """
    lake = Lakehouse.at(spark, table_root)
    landed_files = read_landing(spark, landing_dir or data_dir)
    extracted_files = select_data_files(
        load_archive_members(lake, read_archives(spark, archive_dir or data_dir))
    )
    all_tickets = union_tickets(
        {
            "stored": Dataset(spark, data_dir).raw(TICKETS),
            "loose": TICKETS.rows(landed_files),
            "zipped": TICKETS.rows(extracted_files),
        }
    )
    stored_df = lake.store(ALL_TICKETS_TABLE, all_tickets)
    return stored_df.drop("speed_limit", "recorded_speed", "remarks", "landed_at")
