"""Check that incremental merges match a full recompute despite replays, out-of-order loads and failures."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests import plain, samples
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    collect_sorted_rows,
)
from tests.samples import HEADER, parse_utc
from ticketlake.incremental import fees, merging, people, tickets
from ticketlake.incremental.tickets import TicketLedger
from ticketlake.plans.dataset import Dataset
from ticketlake.plans.gold import count_by_month
from ticketlake.sources.entities import PEOPLE, TICKETS
from ticketlake.sources.tables import Lakehouse
from ticketlake.sql_specs import sql_spec


def _select_load_rows(df, load_index: int, num_loads: int):
    """Return the rows for one load, assigned by hash so the split is independent of arrival order."""
    return df.filter(pmod(F.hash(*df.columns), lit(num_loads)) == load_index)


def test_keyed_table_preserves_bucket_count_and_rewrites_only_affected_buckets(
    spark, lake
):
    table, expected = Lakehouse(spark, lake.root, buckets=5).table("totals"), Counter()

    def merge_range(load_id: str, start: int, stop: int) -> set[str]:
        merging.add_to_totals(
            table, spark.range(start, stop).withColumn("n", lit(1)), ["id"], load_id
        )
        expected.update(range(start, stop))
        assert_rows_equal(table.read(), expected.items())
        return set(table.read().inputFiles())

    initial_files = merge_range("first", 0, 60)
    table = lake.table("totals")
    assert len(initial_files) == table.buckets() == 5
    assert merge_range("empty", 0, 0) == initial_files
    assert len(merge_range("one key", 5, 6) - initial_files) == 1
    assert len(merge_range("grows", 50, 120)) == 5


def test_upsert_reports_only_current_merge_actions(spark, lake, awkward_dir):
    raw_df = Dataset(spark, awkward_dir).raw(PEOPLE)
    people_table = lake.table(people.PEOPLE_REGISTER)
    for source_df, actions in [
        (raw_df, {"inserted"}),
        (raw_df, {"updated"}),
        (raw_df.limit(0), {"untouched"}),
    ]:
        assert {
            row[-1]
            for row in collect_sorted_rows(
                people.upsert_people(people_table, source_df)
            )
        } == actions


def test_ticket_ledger_handles_failed_commits_and_replays(
    spark, lake, awkward_dir, fail_next_commit
):
    raw_df = Dataset(spark, awkward_dir).raw(TICKETS)
    ledger = TicketLedger(lake)
    ledger.merge_and_count("a", _select_load_rows(raw_df, 0, 3))
    first_load_rows = collect_sorted_rows(ledger.tickets())

    fail_next_commit("current/speeding_tickets")
    with pytest.raises(OSError):
        ledger.merge_and_count("b", _select_load_rows(raw_df, 1, 3))
    assert collect_sorted_rows(ledger.tickets()) == first_load_rows
    fail_next_commit("current/monthly_ticket_counts")
    with pytest.raises(OSError):
        ledger.merge_and_count("b", _select_load_rows(raw_df, 1, 3))

    for load_id, load_index in [("b", 1), ("a", 0), ("c", 2), ("c", 2)]:
        ledger.merge_and_count(load_id, _select_load_rows(raw_df, load_index, 3))
    merged_df = ledger.tickets().select(*TICKETS.columns[:4], "ticket_fee", "landed_at")
    assert_matches_sql(merged_df, connect(awkward_dir), sql_spec("corrected_tickets"))
    assert collect_sorted_rows(ledger.counts.read()) == collect_sorted_rows(
        count_by_month(ledger.tickets())
    )


def test_correction_rewrites_only_old_and_new_month_partitions(
    spark, lake, tmp_path, monkeypatch
):
    def merge_load(load_id: str, landed_at: str, months: dict[int, str]):
        common_fields = {
            "license_plate": "A",
            "officer_id": "p",
            "landed_at": parse_utc(landed_at),
        }
        rows = [
            common_fields | {"ticket_id": n, "ticket_time": f"{m}-05 10:00:00"}
            for n, m in months.items()
        ]
        dataset = Dataset(
            spark, samples.write_tables(tmp_path / load_id, speeding_tickets=rows)
        )
        ledger.merge_and_count(load_id, dataset.raw(TICKETS))

    ledger = TicketLedger(lake)
    merge_load(
        "first",
        "2022-03-01",
        {1: "2022-01", 2: "2022-02", 3: "2022-02", None: "2022-02"},
    )
    january_files = ledger.versions.read_partitions(["2022-01"]).inputFiles()
    dedup_input_keys = []
    deduplicate = tickets.latest_or_unkeyed

    def deduplicate_spy(df, key):
        dedup_input_keys.extend(row[key] for row in df.collect())
        return deduplicate(df, key)

    monkeypatch.setattr(tickets, "latest_or_unkeyed", deduplicate_spy)
    merge_load("second", "2022-04-01", {2: "2022-03"})
    assert dedup_input_keys == [2, 2]
    assert (
        january_files
        and ledger.versions.read_partitions(["2022-01"]).inputFiles() == january_files
    )
    assert_rows_equal(
        ledger.counts.read(),
        [(2022, "2022-01", 1), (2022, "2022-02", 2), (2022, "2022-03", 1)],
    )


def test_profession_history_handles_out_of_order_loads(
    spark, lake, awkward_dir, fail_next_commit
):
    people_df = Dataset(spark, awkward_dir).people
    people.update_profession_history(lake, "a", _select_load_rows(people_df, 0, 2))
    fail_next_commit(people.PROFESSION_HISTORY)
    with pytest.raises(OSError):
        people.update_profession_history(lake, "b", _select_load_rows(people_df, 1, 2))
    for load_id, load_index in [("b", 1), ("a", 0)]:
        people.update_profession_history(
            lake, load_id, _select_load_rows(people_df, load_index, 2)
        )
    history_df = lake.read(people.PROFESSION_HISTORY)
    assert_matches_sql(history_df, connect(awkward_dir), sql_spec("profession_history"))


def test_incremental_owner_fees_match_full_recompute(
    spark, lake, awkward_dir, fail_next_commit
):
    dataset = Dataset(spark, awkward_dir)

    def apply_load(load_index: int) -> None:
        dfs = (
            _select_load_rows(df, load_index, 3)
            for df in (dataset.tickets, dataset.automobiles, dataset.people)
        )
        fees.update_owner_fees(lake, f"load-{load_index}", *dfs)

    apply_load(0)
    fail_next_commit("state/registrations")
    with pytest.raises(OSError):
        apply_load(1)
    with pytest.raises(RuntimeError, match="load-1"):
        apply_load(2)
    for load_index in (1, 2, 1):
        apply_load(load_index)
    totals_df = (
        lake.read(fees.OWNER_FEES)
        .drop("tickets")
        .toDF("person_id", "full_name", "total_fees_paid")
    )
    assert_matches_sql(totals_df, connect(awkward_dir), sql_spec("owner_fees"))


def test_merge_landed_people(spark, lake, tmp_path, fail_next_commit):
    june = parse_utc("2022-06-01")
    july = parse_utc("2022-07-01")
    existing_rows = [
        ("same-time", "Zed", "Old", "Baker", None, "1 Elm Row", june),
        ("newer", "Kept", None, None, None, None, july),
        ("newer", "Superseded", None, None, None, None, june),
        ("quiet", None, "Low", None, None, None, june),
        ("quiet", "", "High", None, None, None, june),
        (None, "No", "Key", None, None, None, june),
    ]
    lines = ["same-time| Ann ", "newer|Late", "Quiet|A", "Quiet|B", "|No|Key"]
    files = [
        ("a_people_1.csv", june, "\n".join([HEADER, *lines])),
        ("b_people_2.csv", july, "quiet|X"),
    ]
    data_dir = samples.write_tables(
        tmp_path / "data", people=existing_rows, landing_files=files
    )
    expected = [
        ("same-time", " Ann ", None, None, None, None, june, "updated"),
        (*existing_rows[1], "stale"),
        (*existing_rows[4], "untouched"),
        ("Quiet", "B", None, None, None, None, june, "inserted"),
    ]
    assert_rows_equal(people.merge_landed_people(spark, data_dir, lake.root), expected)

    merged_rows = collect_sorted_rows(lake.read(people.PEOPLE_REGISTER))
    fail_next_commit(people.PEOPLE_REGISTER)
    with pytest.raises(OSError):
        people.merge_landed_people(spark, data_dir, lake.root)
    assert collect_sorted_rows(lake.read(people.PEOPLE_REGISTER)) == merged_rows
    assert_rows_equal(lake.read(people.PEOPLE_REGISTER).drop("merge_id"), expected)
    retry_df = people.merge_landed_people(spark, data_dir, lake.root)
    assert_rows_equal(retry_df.drop("action"), [row[:-1] for row in expected])


def test_merged_people_match_reference(spark, medium_dir):
    def get_latest_records(rows: list[tuple]) -> dict[str, tuple]:
        sorted_rows = sorted(
            rows, key=lambda row: (row[-1], [(v is not None, v) for v in row])
        )
        return {row[0]: row for row in sorted_rows if row[0] is not None}

    target = get_latest_records(plain.table(medium_dir, "people"))
    expected = {key: (*row, "untouched") for key, row in target.items()}
    for key, row in get_latest_records(
        plain.rows(PEOPLE, plain.table(medium_dir, "landing_files"))
    ).items():
        if key not in target:
            expected[key] = (*row, "inserted")
        else:
            expected[key] = (
                (*target[key], "stale")
                if row[-1] < target[key][-1]
                else (*row, "updated")
            )
    assert_rows_equal(people.merge_landed_people(spark, medium_dir), expected.values())
