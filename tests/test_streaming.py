"""Test exactly-once stream processing across restarts, replayed batches and out-of-order arrival."""

import os
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from tests import plain
from tests.compare import assert_matches_sql, assert_rows_equal, connect
from tests.samples import make_sample_files, parse_utc, write_files, write_tables
from tests.test_query_plans import get_executed_plan
from ticketlake.incremental.merging import AppendedLoad
from ticketlake.plans.billing import plate_owners
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.entities import AUTOMOBILES, PEOPLE, TICKETS
from ticketlake.sources.tables import Table
from ticketlake.sql_specs import sql_spec
from ticketlake.streaming import aggregates, ingest, matching

HIDDEN_FILE_JSON = (
    '{"speeding_tickets": [{"ticket_id": 9, "license_plate": "A", "officer_id": "p1"}]}'
)

# SQL spec name -> (job, output table, streaming entities, static lookup tables).
JOBS = {
    "people_register": (
        ingest.keep_people_register,
        ingest.LIVE_PEOPLE_TABLE,
        [PEOPLE],
        [],
    ),
    "first_deliveries": (
        ingest.append_first_deliveries,
        ingest.FIRST_DELIVERIES_TABLE,
        [TICKETS],
        [],
    ),
    "monthly_counts_and_fees": (
        aggregates.keep_monthly_counts,
        aggregates.LIVE_MONTHLY_COUNTS_TABLE,
        [TICKETS],
        [],
    ),
    "officer_counts_and_last_tickets": (
        aggregates.keep_officer_counts,
        aggregates.LIVE_OFFICER_COUNTS_TABLE,
        [TICKETS],
        ["people"],
    ),
    "ranked_spenders": (
        aggregates.keep_top_spenders,
        aggregates.LIVE_TOP_SPENDERS_TABLE,
        [TICKETS],
        ["owners"],
    ),
    "plate_bursts": (
        matching.keep_plate_bursts,
        matching.PLATE_BURSTS_TABLE,
        [TICKETS],
        [],
    ),
    "owner_matches": (
        matching.keep_owner_matches,
        matching.OWNER_MATCHES_TABLE,
        [TICKETS, AUTOMOBILES],
        [],
    ),
}


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Fail once after the second batch's tables are written, so that Spark replays the batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    crash_pending = [True]

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and crash_pending:
                crash_pending.clear()
                raise OSError("made-up crash")

        return original_foreach_batch(writer, process_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)


@pytest.mark.parametrize("spec", JOBS)
def test_matches_sql_after_out_of_order_arrival_and_batch_replay(
    spark, lake, awkward_dir, tmp_path, crash_after_second_batch, spec
):
    job, table, entities, lookup_names = JOBS[spec]
    dataset = Dataset(spark, awkward_dir)
    lookups = {
        "people": dataset.people,
        "owners": plate_owners(dataset.automobiles, dataset.people),
    }
    job = partial(job, lake, **{name: lookups[name] for name in lookup_names})
    sources = {str(tmp_path / entity.name): dataset.raw(entity) for entity in entities}

    def write_input_split(split: int) -> None:
        for path, df in sources.items():
            df.filter(pmod(F.hash(*df.columns), lit(2)) == split).write.parquet(
                path, "append"
            )

    def run_job() -> None:
        streams = (
            spark.readStream.schema(df.schema).parquet(path)
            for path, df in sources.items()
        )
        job(*streams).awaitTermination()

    write_input_split(0)
    run_job()
    write_input_split(1)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_job()
    run_job()
    database = connect(awkward_dir)
    actual_df = lake.read(table).select(database.sql(sql_spec(spec)).columns)
    assert_matches_sql(actual_df, database, sql_spec(spec))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_interrupted_backfill_resumes_on_rerun(
    spark, lake, awkward_dir, crash_after_second_batch
):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        aggregates.stream_monthly_counts(spark, awkward_dir, lake.root)
    monthly_df = aggregates.stream_monthly_counts(spark, awkward_dir, lake.root)
    assert_matches_sql(
        monthly_df, connect(awkward_dir), sql_spec("monthly_counts_and_fees")
    )
    assert lake.table(aggregates.LIVE_MONTHLY_COUNTS_TABLE).loads() == {
        "batch-0",
        "batch-1",
        "batch-2",
    }


@pytest.mark.parametrize(
    ("query", "state"),
    [
        (matching.stream_plate_bursts, matching.PLATE_SPANS_TABLE),
        (matching.stream_ticket_owner_match, matching.PLATE_ARRIVALS_TABLE),
    ],
    ids=["bursts", "owners"],
)
def test_single_plate_batch_scans_one_state_bucket(
    spark, lake, tmp_path, monkeypatch, query, state
):
    ticket = {"officer_id": "p", "ticket_time": "2020-05-05 10:00:00"}
    tickets = [ticket | {"license_plate": f"A{n}"} for n in range(50)]
    tickets.append(
        ticket | {"license_plate": "A7", "landed_at": parse_utc("2023-06-01")}
    )
    scanned_paths, original_scan = [], Table._scan

    def spy_scan(table, paths, like):
        if table.path.endswith(state):
            scanned_paths.append(paths)
        return original_scan(table, paths, like)

    monkeypatch.setattr(Table, "_scan", spy_scan)
    query(spark, write_tables(tmp_path / "data", speeding_tickets=tickets), lake.root)
    assert len(scanned_paths[0]) == lake.buckets
    assert len(scanned_paths[-1]) == 1 and "key_bucket=" in scanned_paths[-1][0]


def test_only_plates_with_multiple_registrations_need_running_totals(
    spark, lake, tmp_path, monkeypatch
):
    registrations = [
        ("kept", "p", "2022-06-01"),
        ("sold", "q", "2021-06-01"),
        ("sold", "r", "2023-06-01"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        automobiles=[
            {"license_plate": plate, "person_id": owner, "landed_at": parse_utc(day)}
            for plate, owner, day in registrations
        ],
        speeding_tickets=[
            {"license_plate": plate, "officer_id": "o", "landed_at": parse_utc(day)}
            for plate in ("kept", "sold")
            for day in ("2021-01-01", "2022-06-01", "2023-09-01")
        ],
    )
    processed_plates = set()
    original_running_totals = matching.running_totals

    def spy_running_totals(df, key, *args):
        processed_plates.update(plate for (plate,) in df.select(key).collect())
        return original_running_totals(df, key, *args)

    monkeypatch.setattr(matching, "running_totals", spy_running_totals)
    actual_df = matching.stream_ticket_owner_match(spark, data_dir, lake.root)
    assert_rows_equal(actual_df, [("p", 3, 90, 1), ("q", 3, 90, 1), ("r", 3, 90, 2)])
    assert processed_plates == {"sold"}


def test_late_tickets_extend_bursts_reading_only_adjacent_days(
    spark, settings, lake, tmp_path, monkeypatch
):
    def make_ticket(
        plate: str, ticket_time: str, landed_at: str = "2021-01-01"
    ) -> dict:
        return {
            "license_plate": plate,
            "officer_id": "p",
            "ticket_time": ticket_time,
            "landed_at": parse_utc(landed_at),
        }

    hourly_times = [
        f"{parse_utc('2020-02-29') + timedelta(hours=n):%Y-%m-%d %H:%M:%S}"
        for n in range(62 * 24)
    ]
    tickets = [make_ticket("long", ticket_time) for ticket_time in hourly_times] + [
        make_ticket("long", "2020-05-01 00:00:00", "2023-06-01"),
        make_ticket("long", "2020-05-01 01:00:00"),
        make_ticket("twice", "2020-04-30 23:30:00"),
        make_ticket("twice", "2020-04-30 23:30:00", "2022-06-01"),
        make_ticket("twice", "2020-05-01 00:30:00", "2023-06-01"),
        make_ticket("twice", "2020-05-01 01:30:01"),
        make_ticket("twice", "2020-09-09 09:00:00"),
        make_ticket("twice", "2020-09-09 09:10:00"),
    ]
    plans, original_earlier = [], AppendedLoad.earlier

    def spy_earlier(batch, near):
        df = original_earlier(batch, near)
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(AppendedLoad, "earlier", spy_earlier)
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    bursts_df = matching.stream_plate_bursts(
        spark, write_tables(tmp_path / "data", speeding_tickets=tickets), lake.root
    )
    actual_df = bursts_df.selectExpr(
        "license_plate", "string(start_time)", "string(end_time)", "tickets"
    )
    assert sorted(actual_df.collect()) == [
        ("long", "2020-02-29 00:00:00", "2020-05-01 01:00:00", len(hourly_times) + 2),
        ("twice", "2020-04-30 23:30:00", "2020-05-01 00:30:00", 3),
        ("twice", "2020-09-09 09:00:00", "2020-09-09 09:10:00", 2),
    ]
    first_of_may = (parse_utc("2020-05-01") - parse_utc("1970-01-01")).days
    assert (
        f"In(period, [{first_of_may - 1},{first_of_may}])"
        in plans[-1].partition("PushedFilters")[2]
    )


def test_ingests_files_from_watched_directory(spark, lake, tmp_path, caplog):
    first, second, third = (
        text for name, text in make_sample_files(3).items() if name.endswith(".json")
    )
    landing_dir = tmp_path / "landing"
    write_files(
        landing_dir,
        {"a_speeding_tickets_1.json": first, "old/a_speeding_tickets_0.json": first},
    )
    watch = partial(ingest.watch_ticket_folder, spark, str(landing_dir), lake.root)

    query = watch(every="100 milliseconds")
    query.processAllAvailable()
    # Truncate one file to simulate corruption. Rename files into place so that they appear atomically.
    new_files = {
        "b_speeding_tickets_2.json": second,
        "c_speeding_tickets_3.json": second[:-9],
    }
    for entry in os.scandir(write_files(tmp_path / "upload", new_files)):
        os.rename(entry, landing_dir / entry.name)
    query.processAllAvailable()
    query.stop()

    late_files = {
        "d_speeding_tickets_4.json": third,
        "e_speeding_tickets_5.json": "",
        "_speeding_tickets_6.json": HIDDEN_FILE_JSON,
    }
    write_files(landing_dir, late_files)
    os.utime(landing_dir / "d_speeding_tickets_4.json", (1e9, 1e9))
    for _ in range(2):
        ingested_df = ingest.stream_ticket_files(
            spark, str(landing_dir), lake.root
        ).select("ticket_id", "ticket_fee")
    assert_rows_equal(
        ingested_df, enumerate([120, 60, 60, 30, 60, 30, 30, 30, 30], start=1)
    )
    corrupt_files_df = lake.read(ingest.BROKEN_FILES_TABLE).select("file_name")
    assert_rows_equal(
        corrupt_files_df,
        [("c_speeding_tickets_3.json",), ("e_speeding_tickets_5.json",)],
    )
    assert "c_speeding_tickets_3.json" in caplog.text


def test_streamed_files_match_plain_python_and_sql(spark, medium_dir, tmp_path):
    tickets = plain.parse_typed_tickets(plain.table(medium_dir, "landing_files"))
    actual_df = ingest.stream_ticket_files(spark, medium_dir)
    sql = f"SELECT {', '.join(actual_df.columns)} FROM ({sql_spec('silver_tickets')})"
    assert_matches_sql(
        actual_df, connect(write_tables(tmp_path, speeding_tickets=tickets)), sql
    )
