"""End-to-end batch job tests, from landing files and archives on disk to the final answers."""

import hashlib
import os
import zipfile

import pytest
from pyspark.sql.functions import rand

from tests import plain, samples
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    collect_sorted_rows,
)
from tests.samples import SAMPLE_ANSWERS, HEADER, make_sample_files, write_files, zipped
from ticketlake.plans import answers, bronze, gold, jobs, silver
from ticketlake.sources.entities import AUTOMOBILES, ENTITIES, PEOPLE, TICKETS
from ticketlake.sources.landing import read_landing
from ticketlake.sources.tables import Lakehouse
from ticketlake.sql_specs import sql_spec


def test_sample_delivery_matches_hand_computed_results(spark, lake, tmp_path):
    landing_dir = write_files(tmp_path / "landing", make_sample_files())
    results = {
        result.table: result
        for result in jobs.refresh_layers(lake, read_landing(spark, landing_dir))
    }

    assert [result.rows for result in results.values()] == [6, 8, 10, 5, 6, 8, 2, 4, 4]
    assert results["silver/people"].figures["officers"] == 2
    assert results["silver/automobiles"].figures["unparsed"] == {"year": 1}
    assert results["silver/speeding_tickets"].figures["years"] == "2021 2022"
    assert_rows_equal(
        lake.read(gold.OFFICER_COUNTS_TABLE),
        [("p1", "Ada Stone", 4), ("p2", "Ben Reed", 3)],
    )
    yearly_totals_df = answers.total_by_year(lake.read(gold.MONTHLY_COUNTS_TABLE))
    assert_rows_equal(yearly_totals_df, [(1, None, 1), (2, 2021, 2), (3, 2022, 5)])
    assert_rows_equal(answers.read_answers(spark, lake.root), SAMPLE_ANSWERS)

    for table in (
        gold.OFFICER_COUNTS_TABLE,
        gold.MONTHLY_COUNTS_TABLE,
        gold.TOP_SPENDERS_TABLE,
    ):
        lake.store(table, lake.read(table).orderBy(rand(1)).repartition(3))
    assert_rows_equal(answers.read_answers(spark, lake.root), SAMPLE_ANSWERS)


def test_results_are_unaffected_by_batching_unmatched_files_and_reruns(
    spark, lake, tmp_path
):
    people_csv = make_sample_files()["b_people_0.csv"]
    ignored_paths = [
        "old/b_people_9.csv",
        "day=1/b_people_9.csv",
        "B_PEOPLE_9.CSV",
        "b_people_9.csv.tmp",
    ]
    files = make_sample_files(batches=3) | dict.fromkeys(
        [*ignored_paths, "bxpeoplex9.csv"], people_csv
    )
    landing_dir = write_files(tmp_path / "landing zone é 100%", files)
    for path_variant in (f"{landing_dir}/", f"file://{landing_dir}"):
        assert_rows_equal(
            jobs.landing_to_answers(spark, path_variant, lake.root), SAMPLE_ANSWERS
        )
    section_counts_df = lake.read(jobs.LEADERS_TABLE).groupBy("section").count()
    assert_rows_equal(
        section_counts_df,
        [("officers", 2), ("months", 4), ("spenders", 4), ("years", 3)],
    )


def test_malformed_files_are_reported_and_fail_only_in_strict_mode(
    spark, lake, tmp_path, caplog
):
    malformed_files = {
        "z_people_1.csv": "",
        "z 1%_automobiles_1.xml": "",
        "z_speeding_tickets_1.json": "{",
    }
    landing_dir = write_files(
        tmp_path / "landing", make_sample_files() | malformed_files
    )
    assert_rows_equal(
        bronze.run_bronze(spark, landing_dir, lake.root),
        [
            (f"bronze/{entity.name}", 2, 1, row_count)
            for entity, row_count in zip(ENTITIES, (6, 8, 10))
        ],
    )
    assert all(name in caplog.text for name in malformed_files)
    malformed_df = (
        lake.read(bronze.FILE_AUDIT_TABLE)
        .filter("status = 'broken'")
        .select("file_name")
    )
    assert_rows_equal(malformed_df, zip(malformed_files))

    write_files(tmp_path / "landing", {"c_people_1.csv": f"{HEADER}\np7"})
    with pytest.raises(bronze.DeliveryError, match="z_people_1.csv"):
        bronze.run_bronze(spark, landing_dir, lake.root, strict=True)
    assert lake.read("bronze/people").count() == 6


def test_unmatched_file_pattern_fails_only_in_strict_mode(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {})
    assert [
        row[1:] for row in collect_sorted_rows(bronze.run_bronze(spark, landing_dir))
    ] == [(0, 0, 0)] * 3
    with pytest.raises(bronze.DeliveryError, match=r"\*_people_\*\.csv"):
        bronze.run_bronze(spark, landing_dir, strict=True)


def test_unparseable_value_fails_only_in_strict_mode(spark, lake, tmp_path):
    cars = [
        {"person_id": "p1", "license_plate": "A", "year": year}
        for year in ("2015.0", None)
    ]
    data_dir = samples.write_tables(
        tmp_path / "data", automobiles=[*cars, {"year": "dropped"}]
    )
    assert silver.silver_automobiles(spark, data_dir, lake.root).count() == 2
    with pytest.raises(Exception, match="cannot parse year: '2015.0'"):
        silver.silver_automobiles(spark, data_dir, lake.root, strict=True)
    assert lake.read("silver/automobiles").count() == 2

    data_dir = samples.write_tables(
        tmp_path / "sound", automobiles=[cars[1], {"year": "dropped"}]
    )
    assert silver.silver_automobiles(spark, data_dir, strict=True).count() == 1


def test_extra_columns_propagate_to_silver_tables(spark, lake, tmp_path):
    ticket = (
        '{"license_plate": "A", "officer_id": "p1", "lane": 2, "Lane": 3, "a.b": true}'
    )
    files = {
        "a_people_1.csv": f"{HEADER}|height m\np1|a|b|c|d|1.80",
        "a_people_2.csv": f"{HEADER}|licensed|ID\np2|a|b|c|d|yes|other",
        "a_speeding_tickets_1.json": f'{{"speeding_tickets": [{ticket}, null]}}',
    }
    jobs.refresh_layers(
        lake, read_landing(spark, write_files(tmp_path / "landing", files))
    )
    people_df = lake.read("silver/people").select("id", "height m", "licensed", "ID_")
    assert_rows_equal(
        people_df, [("p1", "1.80", None, None), ("p2", None, "yes", "other")]
    )
    ticket_row = lake.read("silver/speeding_tickets").first()
    assert (ticket_row["Lane"], ticket_row["lane_"], ticket_row["a.b"]) == (
        "3",
        "2",
        "true",
    )


def test_wide_file_preserves_all_columns(spark, lake, tmp_path):
    extra_columns = "|".join(f"f{n:03d}" for n in range(250))
    files = {"a_people_1.csv": f"{HEADER}|{extra_columns}\np1|a|b|c|d|{extra_columns}"}
    bronze.bronze_people(spark, write_files(tmp_path / "landing", files), lake.root)
    row = lake.read("bronze/people").first()
    assert all(row[name] == name for name in extra_columns.split("|"))


def test_ingests_hidden_and_loose_files_alongside_landing_table(spark, lake, tmp_path):
    loose_files = {
        "_people_1.csv": f"{HEADER}\np1",
        ".a_people_2.csv": f"{HEADER}\np2",
        "a+b_people_3.csv": f"{HEADER}\np3",
    }
    samples.write_tables(
        tmp_path,
        landing_files=[
            ("a_people_4.csv", samples.parse_utc("2022-01-01"), f"{HEADER}\np4")
        ],
    )
    landing_dir = write_files(tmp_path, loose_files | {"_people_5.csv": ""})
    os.utime(tmp_path / "_people_1.csv", (1e9, 1e9))
    assert_rows_equal(
        bronze.bronze_people(spark, landing_dir, lake.root).select("id"),
        zip(["p1", "p2", "p3", "p4"]),
    )
    assert (
        lake.read("bronze/people").filter("id = 'p1'").first().landed_at.timestamp()
        == 1e9
    )
    assert_rows_equal(
        lake.read(bronze.FILE_AUDIT_TABLE)
        .filter("status = 'broken'")
        .select("file_name"),
        [("_people_5.csv",)],
    )
    assert jobs.file_manifest(spark, landing_dir).first().files == 5


def test_skips_unmatched_files_and_splits_large_csv_into_partitions(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.sources.binaryFile.maxLength": "10000",
            "spark.sql.files.maxPartitionBytes": "20000",
        }
    )
    large_csv = "\n".join(
        [f"\n{HEADER}|address", *(f"p{n}|a|b|c|d|é{n}" for n in range(5000))]
    )
    ignored_paths = [
        "backup.tar",
        "old/a_automobiles_1.xml",
        "a_automobiles_2.xml/a_automobiles_3.xml",
    ]
    landing_dir = write_files(
        tmp_path,
        {"a_people_1.csv": large_csv} | dict.fromkeys(ignored_paths, "x" * 20_000),
    )
    assert (
        read_landing(spark, landing_dir)
        .lines(PEOPLE.file_pattern)
        .rdd.getNumPartitions()
        > 4
    )
    assert [
        row[1:] for row in collect_sorted_rows(bronze.run_bronze(spark, landing_dir))
    ] == [(0, 0, 0), (1, 0, 5000), (0, 0, 0)]
    assert_rows_equal(
        bronze.bronze_people(spark, landing_dir).select("id", "address"),
        [(f"p{n}", f"é{n}") for n in range(5000)],
    )


def test_malformed_file_log_is_not_truncated(spark, tmp_path, caplog):
    file_names = [f"a_speeding_tickets_{n}.json" for n in range(60)]
    bronze.bronze_tickets(spark, write_files(tmp_path, dict.fromkeys(file_names, "{")))
    assert "60 broken files" in caplog.text and all(
        name in caplog.text for name in file_names
    )


def test_rerun_recovers_from_failed_commit(spark, lake, tmp_path, fail_next_commit):
    files = make_sample_files(batches=2)
    landing_dir = write_files(
        tmp_path / "landing",
        {name: text for name, text in files.items() if "_0." in name},
    )
    initial_answers = collect_sorted_rows(
        jobs.landing_to_answers(spark, landing_dir, lake.root)
    )
    write_files(tmp_path / "landing", files)
    fail_next_commit("silver/speeding_tickets")
    with pytest.raises(OSError, match="made-up outage"):
        jobs.landing_to_answers(spark, landing_dir, lake.root)
    assert (
        collect_sorted_rows(answers.read_answers(spark, lake.root))
        == initial_answers
        != sorted(SAMPLE_ANSWERS)
    )
    assert_rows_equal(
        jobs.landing_to_answers(spark, landing_dir, lake.root), SAMPLE_ANSWERS
    )
    assert spark.read.parquet(f"{lake.root}/gold/top_spenders").count() == 4


def test_lakehouse_is_queryable_without_bronze_tables(spark, lake, awkward_dir):
    silver.run_silver(spark, awkward_dir, lake.root)
    assert collect_sorted_rows(
        answers.top_months(spark, lake.root)
    ) == collect_sorted_rows(answers.top_months(spark, awkward_dir))


def test_zipped_and_loose_files_produce_identical_tables(spark, lake, tmp_path):
    files = make_sample_files(batches=2)
    data_members = [(f"data/{name}", text) for name, text in files.items()]
    ignored_members = {
        "data/": "",
        "data/old/b_people_5.csv": f"{HEADER}\np8",
        "b_people_6.csv": HEADER,
    }
    archives = {
        "one.zip": zipped(dict(data_members[:3]) | ignored_members),
        "two.zip": zipped(dict(data_members[3:]), zipfile.ZIP_STORED),
    }
    reference_lake = Lakehouse(spark, str(tmp_path / "loose"))
    input_dirs = [
        write_files(tmp_path / "landing", files),
        write_files(tmp_path / "zips", archives),
    ]
    for entry in (entry for input_dir in input_dirs for entry in os.scandir(input_dir)):
        os.utime(entry, (1e9, 1e9))

    jobs.archives_to_report(spark, input_dirs[1], lake.root)
    for result in jobs.refresh_layers(
        reference_lake, read_landing(spark, input_dirs[0])
    ):
        assert collect_sorted_rows(lake.read(result.table)) == collect_sorted_rows(
            reference_lake.read(result.table)
        )


def test_corrupt_archives_are_rejected_without_partial_extraction(
    spark, tmp_path, caplog
):
    valid_zip = zipped(
        {"a.txt": "first", "deep/er/é.txt": "second", "none": ""}, zipfile.ZIP_STORED
    )
    # Simulate corruption: a truncated archive, a CRC mismatch and a zero-byte file.
    corrupt_zips = {
        "cut.zip": valid_zip[:-30],
        "crc.zip": valid_zip.replace(b"second", b"sexond"),
        "nil.zip": b"",
    }
    archive_dir = write_files(
        tmp_path / "zips",
        {"sound.zip": valid_zip, "bare.zip": zipped({}), **corrupt_zips},
    )
    members_df = jobs.archive_members(spark, archive_dir).drop("sha256")
    expected_sizes = {"a.txt": 5, "deep/er/é.txt": 6, "none": 0}
    assert_rows_equal(
        members_df, [("sound.zip", *member) for member in expected_sizes.items()]
    )
    assert all(name in caplog.text for name in corrupt_zips)
    with pytest.raises(bronze.DeliveryError, match="crc.zip"):
        jobs.archive_members(spark, archive_dir, strict=True)


def test_file_manifest_counts_bytes_and_empty_files(spark, tmp_path):
    files = {
        "people_speeding.txt": "é",
        "a_people_1.csv": "",
        "PEOPLE.csv": "x",
        "old/people": "x",
    }
    manifest_df = jobs.file_manifest(spark, write_files(tmp_path / "landing", files))
    assert_rows_equal(
        manifest_df, [("people", 2, 2), ("automobile", 0, 0), ("speeding", 1, 2)]
    )


@pytest.mark.parametrize(
    ("entity", "load"),
    [
        (PEOPLE, bronze.bronze_people),
        (AUTOMOBILES, bronze.bronze_automobiles),
        (TICKETS, bronze.bronze_tickets),
    ],
    ids=["people", "automobiles", "tickets"],
)
def test_bronze_tables_match_python_reference(spark, medium_dir, entity, load):
    expected = plain.rows(entity, plain.table(medium_dir, "landing_files"))
    assert_rows_equal(load(spark, medium_dir), [row[:-1] for row in expected])


def test_archive_members_match_python_reference(spark, medium_dir):
    expected = [
        (archive, member, len(content), hashlib.sha256(content).hexdigest())
        for archive, _, member, content in plain.members(medium_dir)
    ]
    assert_rows_equal(jobs.archive_members(spark, medium_dir), expected)


@pytest.mark.parametrize(
    ("job", "read_files", "spec"),
    [
        (
            jobs.landing_to_answers,
            lambda data_dir: plain.table(data_dir, "landing_files"),
            "answers",
        ),
        (jobs.archives_to_report, plain.unzipped_files, "leaders"),
    ],
    ids=["loose", "zipped"],
)
def test_end_to_end_job_matches_python_and_sql_reference(
    spark, medium_dir, tmp_path, job, read_files, spec
):
    files = read_files(medium_dir)
    reference_dir = samples.write_tables(
        tmp_path,
        people=plain.rows(PEOPLE, files),
        automobiles=plain.rows(AUTOMOBILES, files),
        speeding_tickets=plain.parse_typed_tickets(files),
    )
    assert_matches_sql(job(spark, medium_dir), connect(reference_dir), sql_spec(spec))
