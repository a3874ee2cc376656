"""Test that every query runs on empty input and returns either zero rows or its fixed row count."""

import pytest

from ticketlake.catalog import all_queries

FIXED_ROW_COUNTS = {
    "run_bronze": 3,
    "run_silver": 4,
    "run_gold": 3,
    "file_manifest": 3,
    "column_profile": 15,
    "seasonal_index": 12,
    "daily_rolling_counts": 1461,
    "weekday_hour_profile": 168,
    "monthly_trend_fit": 60,
    "daily_ticket_forecast": 365,
    "row_counts": 9,
    "count_flagged": 1,
}


@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables(spark, side_by_side, empty_dir, name):
    def assert_row_count(name):
        assert len(
            all_queries()[name](spark, empty_dir).collect()
        ) == FIXED_ROW_COUNTS.get(name, 0)

    side_by_side(assert_row_count)
