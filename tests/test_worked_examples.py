"""Edge case tests for reports and audits, with hand-calculated expected results. All data is synthetic."""

import json
from datetime import date

from tests.compare import assert_rows_equal
from tests.samples import parse_utc, write_files, write_tables, zipped
from ticketlake.quality import enforcement
from ticketlake.reports import ages, owners, plates, revenue, trends
from ticketlake.trace import reading


def make_ticket(plate: str | None, day: str | None, **overrides) -> dict:
    return {
        "license_plate": plate,
        "officer_id": "o",
        "ticket_time": day and f"{day} 23:59:59",
        **overrides,
    }


def make_automobiles(*person_ids: str) -> list[dict]:
    return [
        {"person_id": person_id, "license_plate": person_id} for person_id in person_ids
    ]


def test_tied_owners_are_split_across_deciles(spark, tmp_path):
    tickets = [make_ticket(plate, None) for plate in "aabc"]
    people = [{"id": person_id} for person_id in "abcd"]
    data_dir = write_tables(
        tmp_path,
        people=people,
        automobiles=make_automobiles(*"abcd"),
        speeding_tickets=tickets,
    )
    expected = [
        (1, 1, 60, 60, 60, 0.5),
        (4, 1, 30, 30, 30, 0.75),
        (7, 1, 30, 30, 30, 1.0),
    ]
    assert_rows_equal(owners.fee_concentration(spark, data_dir), expected)


def test_repeat_offender_window_is_365_days(spark, tmp_path):
    in_window = [
        make_ticket("A", day)
        for day in ("2021-01-01", "2021-06-01", "2021-12-31", "2022-01-01")
    ]
    beyond_window = [
        make_ticket("B", day) for day in ("2021-01-01", "2021-06-01", "2022-01-01")
    ]
    result_df = plates.repeat_offenders(
        spark, write_tables(tmp_path, speeding_tickets=in_window + beyond_window)
    )
    assert_rows_equal(result_df, [("A", date(2021, 12, 31), 3, date(2021, 12, 31), 4)])


def test_spike_requires_28_days_of_history_and_more_than_twice_the_mean(
    spark, tmp_path
):
    counts = {
        "2019-12-31": 5,
        "2020-01-01": 13,
        "2020-01-23": 1,
        "2020-01-29": 1,
        "2020-01-30": 1,
    }
    tickets = [
        make_ticket("A", day) for day, count in counts.items() for _ in range(count)
    ]
    daily_df = trends.daily_rolling_counts(
        spark, write_tables(tmp_path, speeding_tickets=tickets)
    )
    assert_rows_equal(
        daily_df.filter(
            "ticket_date IN ('2020-01-01', '2020-01-28', '2020-01-29', '2020-01-30')"
        ),
        [
            (date(2020, 1, 1), 13, 13, None, False),
            (date(2020, 1, 28), 0, 1, None, False),
            (date(2020, 1, 29), 1, 2, 14 / 28, False),
            (date(2020, 1, 30), 1, 2, 2 / 28, True),
        ],
    )


def test_rate_effective_date_is_inclusive(spark, tmp_path):
    rates = [
        (1, "new", date(2021, 3, 1), 1, 2, 3, 4),
        (2, "new", date(2021, 4, 1), 100, 200, 300, 400),
    ]
    tickets = [
        make_ticket("A", "2021-02-28"),
        make_ticket("A", "2021-03-01", work_zone_ind=True),
        make_ticket("A", "2021-03-31", school_zone_ind=True, work_zone_ind=True),
        make_ticket("A", "2021-04-01", school_zone_ind=True),
    ]
    result_df = revenue.reprice_by_schedule(
        spark, write_tables(tmp_path, speeding_tickets=tickets, fee_schedules=rates)
    )
    assert_rows_equal(
        result_df, [("new", 2021, 4, 3, 30 + 60 + 120 + 60, 30 + 3 + 4 + 200)]
    )


def test_owner_age_handles_leap_day_birthday_and_birth_after_ticket(spark, tmp_path):
    people = [
        {"id": "a", "date_of_birth": "1992-02-29"},
        {"id": "b", "date_of_birth": "2022-03-01"},
    ]
    tickets = [
        make_ticket(plate, day)
        for plate in "ab"
        for day in ("2022-02-28", "2022-03-01")
    ]
    data_dir = write_tables(
        tmp_path,
        people=people,
        automobiles=make_automobiles(*"aab"),
        speeding_tickets=tickets,
    )
    expected = [
        (2022, 20, 2, 1, 60),
        (2022, 30, 2, 1, 60),
        (2022, None, 1, 1, 30),
        (2022, 0, 1, 1, 30),
    ]
    assert_rows_equal(ages.tickets_by_owner_age(spark, data_dir), expected)


def test_correction_with_null_plate_cancels_fee(spark, tmp_path):
    versions = [
        make_ticket("A", None, ticket_id=1),
        make_ticket(None, None, ticket_id=1, landed_at=parse_utc("2022-01-01")),
    ]
    result_df = enforcement.correction_effects(
        spark, write_tables(tmp_path, speeding_tickets=versions)
    )
    assert_rows_equal(result_df, [("license_plate", 1, 30, 0)])


def test_issuer_status_handles_null_ticket_time(spark, tmp_path):
    tickets = [make_ticket("A", day) for day in ("2020-12-31", "2021-01-01", None)]
    data_dir = write_tables(
        tmp_path,
        people=[{"id": "o", "profession": "police officer"}],
        speeding_tickets=tickets,
    )
    expected = [(status, 1, 30) for status in ("unrecorded", "officer", "unknown_time")]
    assert_rows_equal(enforcement.issuer_status_at_time(spark, data_dir), expected)


def test_ownership_periods_include_all_joint_owners(spark, tmp_path):
    registered_at, renewed_at, sold_at = (
        parse_utc(f"{year}-01-01") for year in (2020, 2021, 2022)
    )
    registrations = [
        ("a", registered_at),
        ("b", registered_at),
        ("b", renewed_at),
        ("a", renewed_at),
        ("b", sold_at),
    ]
    cars = [
        {"license_plate": "A", "person_id": owner, "landed_at": landed_at}
        for owner, landed_at in registrations
    ]
    expected = [
        ("A", registered_at, sold_at, "a", False),
        ("A", registered_at, sold_at, "b", True),
        ("A", sold_at, None, "b", True),
    ]
    assert_rows_equal(
        plates.plate_ownership_periods(spark, write_tables(tmp_path, automobiles=cars)),
        expected,
    )


def test_scan_archives_includes_empty_archives(spark, tmp_path):
    landing_dir = write_files(
        tmp_path,
        {"bare.zip": zipped({}), "one.zip": zipped({"a": "xyz"}), "nil.zip": b""},
    )
    result_df = reading.scan_archives(spark, landing_dir).selectExpr(
        "archive_name", "error IS NULL", "files", "total_bytes"
    )
    assert_rows_equal(
        result_df,
        [("bare.zip", True, 0, 0), ("one.zip", True, 1, 3), ("nil.zip", False, 0, 0)],
    )


def test_explode_records_preserves_json_types(spark, tmp_path):
    element = {
        "speed_limit": 45,
        "work_zone_ind": False,
        "remarks": "45",
        "device": {"id": [1.5]},
    }
    landing_dir = write_files(
        tmp_path,
        {
            "a_speeding_tickets_1.json": json.dumps(
                {"speeding_tickets": [None, element]}
            )
        },
    )
    first, second = (
        reading.explode_records(spark, landing_dir).orderBy("position").collect()
    )
    assert first.record is None and json.loads(second.record) == element
