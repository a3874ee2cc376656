"""Tests that rerunning a merge or stream on existing tables matches a full refresh after new data arrives."""

import shutil

import pytest

from tests import samples
from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.test_sql_specs import QUERIES, SPECS
from ticketlake.sql_specs import sql_spec

JOBS = [
    "merge_ticket_corrections",
    "monthly_counts_refresh",
    "profession_history",
    "owner_fees_refresh",
    *(name for name in QUERIES if name.startswith("stream_")),
]


@pytest.fixture(scope="module")
def tables() -> dict[str, list[tuple]]:
    """Return tables with out-of-order rows, so each half contains both newer and backdated records."""
    years = [2022, 2020, 2024]
    json_files = [
        (name, text)
        for name, text in samples.make_sample_files(3).items()
        if name.endswith(".json")
    ]
    files = [
        (name, samples.parse_utc(f"{year}-06-01"), text)
        for year, (name, text) in zip(years, json_files)
    ]
    return samples.generate_edge_case_tables(seed=2) | {"landing_files": files}


def write_input_files(tmp_path, file_name: str, tables: dict[str, list[tuple]]) -> str:
    """Write `<file_name>.parquet` into each table's directory and return the data directory."""
    samples.write_tables(tmp_path / "upload", **tables)
    for name in tables:
        table_dir = tmp_path / "data" / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        shutil.copy(
            tmp_path / "upload" / f"{name}.parquet", table_dir / f"{file_name}.parquet"
        )
    return str(tmp_path / "data")


def assert_matches_full_refresh(spark, tmp_path, query, result_df, tables) -> None:
    full_data_dir = samples.write_tables(tmp_path / "whole", **tables)
    if query in SPECS:
        assert_matches_sql(result_df, connect(full_data_dir), sql_spec(SPECS[query]))
    else:
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            query(spark, full_data_dir)
        )


def check_incremental_runs(spark, tmp_path, tables, query) -> None:
    table_root = str(tmp_path / "tables")
    for half in (0, 1):
        data_dir = write_input_files(
            tmp_path,
            f"half-{half}",
            {table: rows[half::2] for table, rows in tables.items()},
        )
        query(spark, data_dir, table_root)
    files_before = set(tmp_path.glob("tables/**/*.parquet"))
    assert_matches_full_refresh(
        spark, tmp_path, query, query(spark, data_dir, table_root), tables
    )
    assert set(tmp_path.glob("tables/**/*.parquet")) == files_before


@pytest.mark.parametrize("name", JOBS)
def test_new_files_are_processed_exactly_once(
    spark, side_by_side, tmp_path, tables, name
):
    def check(name):
        (tmp_path / name).mkdir()
        check_incremental_runs(spark, tmp_path / name, tables, QUERIES[name])

    side_by_side(check)


def test_overwritten_input_file_triggers_rebuild(spark, lake, tmp_path, tables):
    query = QUERIES["stream_monthly_counts"]
    tickets = tables["speeding_tickets"]
    for rows in (tickets[:100], tickets[50:]):
        result_df = query(
            spark,
            write_input_files(tmp_path, "export", {"speeding_tickets": rows}),
            lake.root,
        )
        assert_matches_full_refresh(
            spark, tmp_path, query, result_df, {"speeding_tickets": rows}
        )


def test_newer_rows_in_new_file_do_not_trigger_rebuild(spark, lake, tmp_path, tables):
    query = QUERIES["monthly_counts_refresh"]
    cutoff = samples.parse_utc("2025-01-01")
    for is_newer in (False, True):
        rows = [
            row for row in tables["speeding_tickets"] if (row[-1] >= cutoff) == is_newer
        ]
        result_df = query(
            spark,
            write_input_files(tmp_path, f"late-{is_newer}", {"speeding_tickets": rows}),
            lake.root,
        )
    assert_matches_full_refresh(spark, tmp_path, query, result_df, tables)
    assert rows and not list(tmp_path.glob("tables/*/_retired"))
