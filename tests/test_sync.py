"""Tests that the sync job produces the same tables as a full refresh after any landing directory change."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import HEADER, make_sample_files, write_files
from ticketlake.cli import main
from ticketlake.incremental import sync
from ticketlake.plans import bronze, jobs
from ticketlake.sources.landing import read_landing
from ticketlake.sources.tables import Lakehouse
from ticketlake.workspace import run_concurrently


class Site:
    """Test harness for modifying a landing directory and syncing it to lakehouse tables."""

    def __init__(self, lake: Lakehouse, folder: Path):
        self.lake, self.folder = lake, folder
        folder.mkdir(parents=True)

    def land(self, files: dict[str, str], modified_date: str) -> None:
        write_files(self.folder, files)
        for name in files:
            os.utime(
                self.folder / name, (samples.parse_utc(modified_date).timestamp(),) * 2
            )

    def withdraw(self, *names: str) -> None:
        for name in names:
            (self.folder / name).unlink()

    def sync(self, **options) -> dict[str, int]:
        report_df = sync.sync_landing(
            self.lake.spark, str(self.folder), self.lake.root, **options
        )
        return {
            row.key: row.value
            for row in report_df.collect()
            if row.section in ("files", "tables")
        }

    def sync_and_compare(self, **options) -> tuple[int, int]:
        """Sync, assert that the tables match a full refresh, and return the (added, withdrawn) file counts."""
        counts = self.sync(**options)
        reference_lake = Lakehouse.at(self.lake.spark)
        jobs.refresh_layers(
            reference_lake, read_landing(reference_lake.spark, str(self.folder))
        )

        def assert_table_matches(name: str) -> None:
            actual = self.lake.read(name).drop(bronze.SOURCE_FILE, bronze.SOURCE_PERIOD)
            expected = reference_lake.read(name)
            rows = collect_sorted_rows(expected)
            assert (actual.dtypes, collect_sorted_rows(actual), counts[name]) == (
                expected.dtypes,
                rows,
                len(rows),
            ), name

        run_concurrently(reference_lake.spark, assert_table_matches, sync.TABLES)
        return counts["added"], counts["withdrawn"]

    def data_files(self) -> set[Path]:
        return {
            file
            for name in sync.TABLES
            for file in Path(self.lake.root, name).rglob("*.parquet")
        }


def batch(batch_id: int) -> dict[str, str]:
    return {
        name: text
        for name, text in make_sample_files(batches=3).items()
        if f"_{batch_id}." in name
    }


def back_dated_files_are_appended(site: Site) -> None:
    site.land(batch(0), "2023-05-01")
    assert site.sync()["added"] == 3
    files_before = site.data_files()
    site.land(
        batch(2) | {"it's a+b [1] é%20_people_7.csv": f"{HEADER}\np7"}, "2020-01-01"
    )
    assert site.sync_and_compare(period="yyyy-MM-dd") == (4, 0)
    assert all(file.exists() for file in files_before if "gold" not in file.parts)


def changed_and_withdrawn_files_rewrite_only_their_period(site: Site) -> None:
    site.land(batch(0) | batch(1), "2023-05-01")
    site.land(batch(2), "2020-01-01")
    site.sync()
    unaffected_files = {
        file for file in site.data_files() if "source_period=2020-01" in file.parts
    }
    site.withdraw(*batch(0))
    site.land(
        {"b_people_1.csv": f"{HEADER}|height.m\np1|New|Name|police officer||1.80"},
        "2022-01-01",
    )
    assert site.sync_and_compare() == (0, 3)
    assert unaffected_files and unaffected_files <= site.data_files()


def only_new_files_are_opened_and_a_people_file_never_whole(site: Site) -> None:
    padded_files = {name: text + " " * 5000 for name, text in batch(0).items()}
    site.land(padded_files | {"_people_1.csv": f"{HEADER}\np7"}, "2023-01-01")
    counts_before = site.sync()

    # Whole-file reads of large files now fail, and rereading the two existing people files would change the rows.
    site.lake.spark.conf.set("spark.sql.sources.binaryFile.maxLength", "4000")
    site.land(
        {
            "_people_1.csv": f"{HEADER}\np8",
            "b_people_0.csv": padded_files["b_people_0.csv"].upper(),
        },
        "2023-01-01",
    )
    ignored_paths = [
        "backup.tar",
        "old/a_automobiles_1.xml",
        "a_automobiles_2.xml/a_automobiles_3.xml",
    ]
    people_files = {
        "c_people_1.csv": HEADER + "\np9" * 5000,
        "_people_2.csv": f"{HEADER}\np9",
    }
    zero_row_files = {f"d_people_{n}.csv": HEADER for n in range(3)} | {
        "c_automobiles_1.xml": "<a/>"
    }
    site.land(
        dict.fromkeys(ignored_paths, "x" * 5000) | people_files | zero_row_files,
        "2023-01-01",
    )
    people_counts = {
        name: counts_before[name] + 5001 for name in ("bronze/people", "silver/people")
    }
    assert site.sync() == counts_before | people_counts | {"added": 6}
    assert_rows_equal(
        site.lake.read("bronze/people")
        .filter("source_file = '_people_1.csv'")
        .select("id"),
        [("p7",)],
    )


def fields_vanish_and_change_columns(site: Site) -> None:
    site.land(
        {"a_people_1.csv": f"{HEADER}|lane|source_file\np1|a|b|c|d|1|x"}, "2021-01-01"
    )
    site.land({"a_people_2.csv": f"{HEADER}|height\np2|a|b|c|d|1.80"}, "2022-01-01")
    site.sync()
    site.withdraw("a_people_2.csv")
    site.land({"a_people_3.csv": f"{HEADER}|Lane\np3|a|b|c|d|3"}, "2023-01-01")
    assert site.sync_and_compare() == (1, 1)
    assert_rows_equal(
        site.lake.read("silver/people").select("Lane", "lane_"),
        [(None, "1"), ("3", None)],
    )


def a_run_stops_and_the_folder_changes_back(site: Site) -> None:
    site.land(batch(0), "2021-01-01")
    counts_before = site.sync()
    site.withdraw(*batch(0))
    site.land(
        {name.replace("b_", "c_"): text for name, text in make_sample_files().items()}
        | batch(1),
        "2022-01-01",
    )
    with pytest.raises(Exception, match="cannot parse"):
        site.sync(strict=True)
    assert (
        site.lake.read("bronze/automobiles").count()
        > counts_before["bronze/automobiles"]
    )
    assert (
        site.lake.read("silver/automobiles").count()
        == counts_before["silver/automobiles"]
    )
    site.land(batch(0), "2021-01-01")
    site.withdraw(*batch(1))
    assert site.sync_and_compare() == (3, 0)


def broken_files_count_in_every_run_and_no_change_writes_nothing(site: Site) -> None:
    malformed_files = {
        "z_automobiles_1.xml": "<a>",
        "z_people_1.csv": "",
        "z_speeding_tickets_1.json": "",
    }
    site.land(make_sample_files() | malformed_files, "2021-01-01")
    counts = site.sync()
    files_before = site.data_files()
    assert counts["added"] == 6
    with pytest.raises(bronze.DeliveryError, match=f": {', '.join(malformed_files)}$"):
        site.sync(strict=True)
    assert (site.sync(), site.data_files()) == (counts | {"added": 0}, files_before)
    for name in sync.AGGREGATES:
        assert pq.read_table(f"{site.lake.root}/{name}").num_rows == counts[name] > 0


def tables_of_another_job_are_rebuilt(site: Site) -> None:
    site.land({"a_people_1.csv": f"{HEADER}\np1"}, "2021-01-01")
    for command in ("sync", "bronze"):
        assert (
            main(
                [command, "--landing", str(site.folder), "--tables", site.lake.root],
                site.lake.spark,
            )
            == 0
        )
    site.withdraw("a_people_1.csv")
    assert site.sync() == dict.fromkeys([*sync.TABLES, "added"], 0) | {"withdrawn": 1}


@pytest.mark.parametrize(
    "scenario",
    [
        a_run_stops_and_the_folder_changes_back,
        back_dated_files_are_appended,
        changed_and_withdrawn_files_rewrite_only_their_period,
        fields_vanish_and_change_columns,
        only_new_files_are_opened_and_a_people_file_never_whole,
        broken_files_count_in_every_run_and_no_change_writes_nothing,
        tables_of_another_job_are_rebuilt,
    ],
)
def test_sync(spark, side_by_side, tmp_path, monkeypatch, scenario):
    monkeypatch.setattr(sync, "FILES_PER_SCAN", 4)

    def check(scenario):
        base_dir = tmp_path / scenario.__name__
        scenario(
            Site(
                Lakehouse(spark.newSession(), str(base_dir / "tables")),
                base_dir / "landing zone 100%",
            )
        )

    side_by_side(check)
