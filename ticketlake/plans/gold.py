"""Gold layer: ticket counts per officer, ticket counts per month, and the top spenders.

The tables are stored unordered. Consumers that need a ranking sort on read.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ticketlake.operators.ranking import top_k
from ticketlake.plans.billing import (
    join_scaled_totals,
    count_officer_copies,
    owner_totals,
)
from ticketlake.plans.dataset import Dataset
from ticketlake.plans.outcome import TableWriteResult, log_write_result
from ticketlake.plans.silver import clean_dataset
from ticketlake.sources.entities import ENTITIES
from ticketlake.sources.tables import Lakehouse
from ticketlake.workspace import run_concurrently

OFFICER_COUNTS_TABLE = "gold/officer_ticket_counts"
MONTHLY_COUNTS_TABLE = "gold/monthly_ticket_counts"
TOP_SPENDERS_TABLE = "gold/top_spenders"

TOP_SPENDERS_LIMIT = 10

_MEASURE_BY_TABLE = {
    OFFICER_COUNTS_TABLE: "tickets_issued",
    MONTHLY_COUNTS_TABLE: "ticket_count",
    TOP_SPENDERS_TABLE: "total_fees_paid",
}


def count_by_officer(
    tickets: DataFrame, people: DataFrame, *period_cols: str
) -> DataFrame:
    """``tickets_issued`` per police officer's id and name, and per known period. Other issuers drop out."""
    issuer_counts = tickets.groupBy("officer_id", *period_cols).agg(
        count("*").alias("tickets_issued")
    )
    officers = count_officer_copies(people, "full_name")
    joined = join_scaled_totals(
        officers, issuer_counts.dropna(), "officer_id", ["tickets_issued"]
    )
    return joined.select(*period_cols, "officer_id", "full_name", "tickets_issued")


def count_by_month(tickets: DataFrame) -> DataFrame:
    """Return ``ticket_count`` for each month with tickets. Unparseable timestamps group under a null month."""
    return tickets.groupBy("ticket_year", "ticket_month_str").agg(
        count("*").alias("ticket_count")
    )


def fees_by_owner(
    tickets: DataFrame, automobiles: DataFrame, people: DataFrame, *period_cols: str
) -> DataFrame:
    """Return ``total_fees_paid`` by vehicle owner id and name."""
    return owner_totals(
        tickets, automobiles, people, period_cols, ["full_name"]
    ).select(
        *period_cols,
        "person_id",
        "full_name",
        col("total_fees").alias("total_fees_paid")
    )


def select_top_spenders(
    owner_fees: DataFrame, k: int = TOP_SPENDERS_LIMIT
) -> DataFrame:
    return top_k(owner_fees, k, "total_fees_paid", ["person_id", "full_name"])


def build_aggregates(
    tickets: DataFrame, automobiles: DataFrame, people: DataFrame
) -> dict[str, DataFrame]:
    """Build the three gold aggregates from the cleaned tables, keyed by table name."""
    return {
        OFFICER_COUNTS_TABLE: count_by_officer(tickets, people),
        MONTHLY_COUNTS_TABLE: count_by_month(tickets),
        TOP_SPENDERS_TABLE: select_top_spenders(
            fees_by_owner(tickets, automobiles, people)
        ),
    }


def write_aggregates(
    lake: Lakehouse, aggregates: Mapping[str, DataFrame]
) -> list[TableWriteResult]:
    def write_table(table: str) -> TableWriteResult:
        return log_write_result(table, lake.table(table).replace(aggregates[table]))

    return run_concurrently(lake.spark, write_table, aggregates)


def load_gold(lake: Lakehouse) -> list[TableWriteResult]:
    """Overwrite the three gold tables with aggregates of the stored silver tables."""
    aggregates = build_aggregates(
        lake.read("silver/speeding_tickets"),
        lake.read("silver/automobiles"),
        lake.read("silver/people"),
    )
    return write_aggregates(lake, aggregates)


def _write_and_read(table: str, df: DataFrame, table_root: str | None) -> DataFrame:
    lake = Lakehouse.at(df.sparkSession, table_root)
    write_aggregates(lake, {table: df})
    return lake.read(table)


def officer_ticket_counts(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Count each police officer's tickets into ``gold/officer_ticket_counts``."""
    dataset = Dataset(spark, data_dir)
    return _write_and_read(
        OFFICER_COUNTS_TABLE,
        count_by_officer(dataset.tickets, dataset.people),
        table_root,
    )


def monthly_ticket_counts(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Count each calendar month's tickets into ``gold/monthly_ticket_counts``."""
    return _write_and_read(
        MONTHLY_COUNTS_TABLE,
        count_by_month(Dataset(spark, data_dir).tickets),
        table_root,
    )


def top_spenders(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Put the ten owners who were charged the most into ``gold/top_spenders``."""
    dataset = Dataset(spark, data_dir)
    owner_fees = fees_by_owner(dataset.tickets, dataset.automobiles, dataset.people)
    return _write_and_read(
        TOP_SPENDERS_TABLE, select_top_spenders(owner_fees), table_root
    )


def refresh_gold(spark: SparkSession, table_root: str) -> DataFrame:
    """Refresh only the gold layer from stored silver tables and return each table's row count and total."""
    lake = Lakehouse(spark, table_root)
    load_gold(lake)
    totals = (
        lake.read(table).select(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(measure), lit(0)).alias("total"),
        )
        for table, measure in _MEASURE_BY_TABLE.items()
    )
    return reduce(DataFrame.union, totals)


def run_gold(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Write the silver tables, refresh the gold tables from them, and return row counts and totals."""
    return refresh_gold(
        spark, clean_dataset(spark, data_dir, table_root, False, *ENTITIES).root
    )
