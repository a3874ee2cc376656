"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tests.compare import assert_rows_equal
from tests.metrics import collect_shuffle_metrics
from tests.samples import write_tables
from ticketlake.catalog import discover_queries
from ticketlake.operators.joins import join_salted, skew_join
from ticketlake.plans import answers, gold
from ticketlake.plans.dataset import Dataset
from ticketlake.quality.links import fuzzy_match_first_names, ticket_reconciliation
from ticketlake.quality.rows import column_profile
from ticketlake.reports import officers, owners
from ticketlake.sources.entities import AUTOMOBILES, TICKETS
from ticketlake.sources.landing import read_landing

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", discover_queries("reports").values(), ids=discover_queries("reports")
)
def test_reports_require_no_broadcasts_cross_joins_or_python_udfs(
    spark, side_by_side, settings, small_dir, query
):
    def check(query):
        assert not re.search(
            "Broadcast|Cartesian|Python|InArrow",
            get_executed_plan(query(spark, small_dir)),
        )

    settings(NO_BROADCAST)
    side_by_side(check)


def test_scan_prunes_columns_and_pushes_down_key_filters(spark, small_dir):
    plan = get_executed_plan(gold.count_by_month(Dataset(spark, small_dir).tickets))
    assert "struct<license_plate:string,officer_id:string,ticket_time:string>" in plan
    assert "PushedFilters: [IsNotNull(license_plate), IsNotNull(officer_id)]" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [officers.officer_scorecard, ticket_reconciliation],
    ids=lambda query: query.__name__,
)
def test_multi_grain_aggregates_scan_tickets_once(spark, small_dir, query):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*ticket_time",
                get_executed_plan(query(spark, small_dir)),
            )
        )
        == 1
    )


def test_column_profile_groups_raw_and_normalized_values_in_one_shuffle(
    spark, tmp_path
):
    plates = [*(f"A{n}" for n in range(1000)), "a1", " A1", "  ", "ßßß", None]
    data_dir = write_tables(
        tmp_path, speeding_tickets=[{"license_plate": plate} for plate in plates]
    )
    profile_df = column_profile(spark, data_dir)
    plate_profile_df = profile_df.filter(
        "table_name = 'speeding_tickets' AND column_name = 'license_plate'"
    )
    assert_rows_equal(
        plate_profile_df,
        [("speeding_tickets", "license_plate", 1005, 1, 1, 1, 1004, 1002, 4)],
    )
    assert sum(count >= 1000 for _, count in collect_shuffle_metrics(profile_df)) == 1


def test_rankings_apply_limit_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        answers.top_officers(spark, small_dir)
    )
    for query in (officers.top_officers_per_month, owners.top_spenders_per_year):
        assert re.search(
            r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, small_dir))
        )


@pytest.mark.parametrize(
    "entity", [AUTOMOBILES, TICKETS], ids=lambda entity: entity.name
)
def test_document_is_parsed_once_without_shuffle(spark, small_dir, entity):
    plan = get_executed_plan(
        entity.file_format.entries(
            read_landing(spark, small_dir).files(entity.file_pattern)
        )
    )
    assert "Exchange" not in plan
    assert len(re.findall(r"from_json|parse_xml", plan)) == 1


def test_fuzzy_matching_two_large_name_groups_balances_partitions(spark, settings):
    settings(NO_BROADCAST)
    names_df = spark.range(3000).selectExpr(
        "0 AS key", "id", "if(id % 2 = 0, 'ANA', 'ANNA') AS first_name"
    )
    sizes = [
        row[1]
        for row in fuzzy_match_first_names(names_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(sizes) == 3000 * 2999 // 2
        and len(sizes) == 8
        and max(sizes) < 2 * sum(sizes) / 8
    )


def test_owners_of_two_shared_cars_do_not_fan_out_issuer_join(
    spark, tmp_path, monkeypatch
):
    names = [f"p{n}" for n in range(100)]
    data_dir = write_tables(
        tmp_path,
        people=[{"id": name, "profession": "Police Officer"} for name in names],
        automobiles=[
            {"person_id": name, "license_plate": plate}
            for name in names
            for plate in ("A", "B", name)
        ],
        speeding_tickets=[
            {"license_plate": "A", "officer_id": f"i{n}"} for n in range(80)
        ]
        + [{"license_plate": "B", "officer_id": f"i{n}"} for n in range(50, 120)]
        + [
            {"license_plate": name, "officer_id": issuer}
            for name in names
            for issuer in ("i0", "i119", "x")
        ],
    )
    joined_dfs = []
    monkeypatch.setattr(
        officers,
        "join_salted",
        lambda *args: joined_dfs.append(join_salted(*args)) or joined_dfs[-1],
    )
    assert_rows_equal(
        officers.officers_as_owners(spark, data_dir),
        [(name, 153, 153 * 30, 0, 121) for name in names],
    )
    assert [df.count() for df in joined_dfs] == [70, 300]


def _make_skewed_df(spark) -> DataFrame:
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 300_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, settings):
    settings(
        NO_BROADCAST
        | {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        }
    )
    skewed_df = _make_skewed_df(spark)
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    totals_df = joined_df.agg(F.max("value"), F.sum("count"))
    totals_df.collect()
    assert "skew=true" in get_executed_plan(totals_df)


def test_salting_balances_partitions_without_aqe(spark, settings):
    settings(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    skewed_df = _make_skewed_df(spark)
    joined_df = join_salted(
        skewed_df, skewed_df.groupBy("key").count(), "key", {"key": [0]}
    )
    sizes = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id()).agg(F.count("*")).collect()
    ]
    assert max(sizes) < 2 * sum(sizes) / len(sizes)
