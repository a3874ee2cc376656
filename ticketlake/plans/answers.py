"""The rankings that answer the three questions: busiest officer, busiest months, top spenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit

from ticketlake.operators.ranking import rank_top_k, with_row_number
from ticketlake.plans import gold
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.tables import Lakehouse


def rank_officers(officer_counts: DataFrame, k: int) -> DataFrame:
    return rank_top_k(officer_counts, k, "tickets_issued", ["officer_id", "full_name"])


def rank_months(monthly_counts: DataFrame, k: int) -> DataFrame:
    return rank_top_k(monthly_counts, k, "ticket_count", ["ticket_month_str"])


def rank_spenders(owner_fees: DataFrame, k: int = gold.TOP_SPENDERS_LIMIT) -> DataFrame:
    return rank_top_k(owner_fees, k, "total_fees_paid", ["person_id", "full_name"])


def total_by_year(monthly_counts: DataFrame) -> DataFrame:
    """Roll up monthly counts to yearly totals, with a ``position`` ordered by year, nulls first."""
    yearly_counts = monthly_counts.groupBy("ticket_year").agg(
        F.sum("ticket_count").alias("total_tickets")
    )
    return with_row_number(yearly_counts, [asc_nulls_first("ticket_year")], "position")


def _report_entries(
    section: str, ranked: DataFrame, key_col: str, label_col: str, value_col: str
) -> DataFrame:
    return ranked.select(
        lit(section).alias("section"),
        col(ranked.columns[0]).alias("rank"),
        col(key_col).cast("string").alias("key"),
        col(label_col).cast("string").alias("label"),
        col(value_col).alias("value"),
    )


def _officer_entries(section: str, lake: Lakehouse, k: int) -> DataFrame:
    ranked = rank_officers(lake.read(gold.OFFICER_COUNTS_TABLE), k)
    return _report_entries(section, ranked, "officer_id", "full_name", "tickets_issued")


def _month_entries(section: str, lake: Lakehouse, k: int) -> DataFrame:
    ranked = rank_months(lake.read(gold.MONTHLY_COUNTS_TABLE), k)
    return _report_entries(
        section, ranked, "ticket_month_str", "ticket_month_str", "ticket_count"
    )


def _spender_entries(section: str, lake: Lakehouse) -> DataFrame:
    ranked = rank_spenders(lake.read(gold.TOP_SPENDERS_TABLE))
    return _report_entries(section, ranked, "person_id", "full_name", "total_fees_paid")


def read_answers(spark: SparkSession, table_root: str) -> DataFrame:
    """Read the top officer (Q1), top three months (Q2) and top ten spenders (Q3) from the gold tables."""
    lake = Lakehouse(spark, table_root)
    return (
        _officer_entries("Q1", lake, 1)
        .union(_month_entries("Q2", lake, 3))
        .union(_spender_entries("Q3", lake))
        .withColumnRenamed("section", "question")
    )


def read_leaderboards(
    spark: SparkSession, table_root: str, months: int = 20
) -> DataFrame:
    """Read the top five officers, top months, top ten spenders and yearly totals from the gold tables."""
    lake = Lakehouse(spark, table_root)
    yearly_counts = total_by_year(lake.read(gold.MONTHLY_COUNTS_TABLE))
    return (
        _officer_entries("officers", lake, 5)
        .union(_month_entries("months", lake, months))
        .union(_spender_entries("spenders", lake))
        .union(
            _report_entries(
                "years", yearly_counts, "ticket_year", "ticket_year", "total_tickets"
            )
        )
    )


def answers(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Write the three gold aggregates and answer the three questions from them."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, table_root)
    gold.write_aggregates(
        lake, gold.build_aggregates(data.tickets, data.automobiles, data.people)
    )
    return read_answers(spark, lake.root)


def top_officers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rank the top ``k`` officers by tickets issued."""
    data = Dataset(spark, data_dir)
    return rank_officers(gold.count_by_officer(data.tickets, data.people), k)


def top_months(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Rank the top ``k`` months by ticket count. Unparseable timestamps are ranked as a null month."""
    return rank_months(gold.count_by_month(Dataset(spark, data_dir).tickets), k)


def yearly_totals(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Write the monthly counts and roll them up to yearly totals."""
    return total_by_year(gold.monthly_ticket_counts(spark, data_dir, table_root))
