"""Tests that every query expressible in SQL matches its SQL spec in column names, types and rows."""

import pytest

from tests.compare import assert_matches_sql, connect
from ticketlake.catalog import all_queries
from ticketlake.incremental import fees, tickets
from ticketlake.models import sketches
from ticketlake.plans import gold, silver
from ticketlake.sql_specs import spec_names, sql_spec
from ticketlake.streaming import aggregates, ingest, matching
from ticketlake.trace import cleaning, reading, totalling

QUERIES = all_queries()
SPECS = {query: name for name, query in QUERIES.items() if name in spec_names()} | {
    silver.run_silver: "silver_control_figures",
    gold.run_gold: "gold_control_figures",
    tickets.merge_ticket_corrections: "corrected_tickets",
    tickets.monthly_counts_refresh: "monthly_counts_per_load",
    fees.owner_fees_refresh: "owner_fees_before_and_after",
    ingest.stream_people_upsert: "people_register",
    aggregates.stream_monthly_counts: "monthly_counts_and_fees",
    aggregates.stream_officer_counts: "officer_counts_and_last_tickets",
    aggregates.stream_top_spenders: "ranked_spenders",
    ingest.stream_ticket_dedup: "first_deliveries",
    matching.stream_plate_bursts: "plate_bursts",
    matching.stream_ticket_owner_match: "owner_matches",
    sketches.approx_frequent_keys: "frequent_keys",
    reading.table_overwrite: "silver_automobiles",
    reading.table_scan: "registrations",
    cleaning.require_key: "people_with_id",
    cleaning.require_keys: "tickets_with_keys",
    cleaning.filter_flag: "officer_rows",
    cleaning.derive_columns: "derived_ticket_columns",
    cleaning.category_flag: "officer_spellings",
    cleaning.tiered_fee: "fees_per_zone_flags",
    cleaning.trim_text: "trimmed_plates",
    cleaning.upper_text: "folded_professions",
    cleaning.full_name: "joined_names",
    cleaning.parse_date: "parsed_birth_dates",
    cleaning.parse_timestamp: "parsed_ticket_times",
    cleaning.extract_year: "years_of_ticket_times",
    cleaning.month_key: "months_of_ticket_times",
    cleaning.cast_int: "parsed_model_years",
    totalling.join_issuer: "officer_multiples",
    totalling.join_vehicle: "fees_per_registration",
    totalling.join_owner: "fees_per_person_id",
    totalling.count_by_entity: "officer_ticket_counts",
    totalling.count_by_month: "monthly_ticket_counts",
    totalling.sum_by_entity: "owner_fees",
    totalling.count_flagged: "people_and_officers",
    totalling.sort_by_measure: "months_by_count",
    totalling.sort_by_period: "months_by_calendar",
    totalling.top_k: "top_spenders",
    totalling.rank_rows: "ranked_spenders",
}


@pytest.mark.parametrize("query", SPECS, ids=lambda query: query.__name__)
@pytest.mark.parametrize(
    "folder", ["awkward_dir", pytest.param("medium_dir", marks=pytest.mark.sweep)]
)
def test_query_matches_sql_spec(
    spark, side_by_side, awkward_dir, medium_dir, folder, query
):
    def check(folder, query):
        data_dir = awkward_dir if folder == "awkward_dir" else medium_dir
        assert_matches_sql(
            query(spark, data_dir), connect(data_dir), sql_spec(SPECS[query])
        )

    side_by_side(check)


@pytest.mark.parametrize(
    "name",
    [
        "silver_tickets",
        "arrival_delays",
        "weekday_hour_profile",
        "daily_rolling_counts",
        "reprice_by_schedule",
        "fees_by_owner_at_time",
        "monthly_counts_refresh",
    ],
)
def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    spark, side_by_side, settings, awkward_dir, name
):
    def check(name):
        query = QUERIES[name]
        assert_matches_sql(
            query(spark, awkward_dir), connect(awkward_dir), sql_spec(SPECS[query])
        )

    settings(
        {
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.ansi.enabled": "false",
        }
    )
    side_by_side(check)
