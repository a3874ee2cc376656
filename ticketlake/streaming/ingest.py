"""Row-level streaming jobs: ticket file ingestion, ticket deduplication and people upserts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, struct
from pyspark.sql.streaming import StreamingQuery

from ticketlake.incremental.merging import merge_by_key
from ticketlake.operators.latest import latest_per_key
from ticketlake.plans.bronze import report_delivery_errors
from ticketlake.plans.cleaning import (
    clean_people,
    clean_tickets,
    cast_ticket_fields,
    drop_null_keys,
)
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.entities import PEOPLE, TICKETS
from ticketlake.sources.landing import (
    LooseFiles,
    PackedFiles,
    read_packed,
    read_file_stream,
)
from ticketlake.sources.tables import Lakehouse
from ticketlake.streaming.runner import (
    BATCH_BYTES,
    backfill,
    large_state_settings,
    start_stream,
    ticket_history,
)
from ticketlake.workspace import materialize

LIVE_TICKETS_TABLE = "live/speeding_tickets"
BROKEN_FILES_TABLE = "live/broken_ticket_files"
FIRST_DELIVERIES_TABLE = "live/first_deliveries"
LIVE_PEOPLE_TABLE = "live/people"

# Deduplication key: ticket rows that match on all of these columns are duplicates.
DELIVERY_COLUMNS = (
    "ticket_id",
    "license_plate",
    "officer_id",
    "ticket_time",
    "school_zone_ind",
    "work_zone_ind",
)


def _append_files(lake: Lakehouse, files: DataFrame, load: str | None) -> None:
    parsed = TICKETS.read(PackedFiles(files))
    broken_files_table = lake.table(BROKEN_FILES_TABLE)
    typed_tickets = cast_ticket_fields(
        parsed.records.select(*TICKETS.fields(), "landed_at")
    )
    lake.table(LIVE_TICKETS_TABLE).append(clean_tickets(typed_tickets), load)
    broken_files = parsed.files.filter(col("records").isNull()).select(
        "file_name", "landed_at"
    )
    if broken_files_table.append(broken_files, load):
        report_delivery_errors(
            "broken files",
            broken_files.select("file_name"),
            broken_files_table.path,
            strict=False,
        )


def append_ticket_files(
    lake: Lakehouse, files: DataFrame, every: str | None = None, feed: str = "batch"
) -> StreamingQuery:
    """Append each file's cleaned tickets with their fees, and record files that fail to parse."""
    return start_stream(
        files,
        lake.table(LIVE_TICKETS_TABLE),
        partial(_append_files, lake),
        every,
        feed=feed,
    )


def watch_ticket_folder(
    spark: SparkSession, landing_dir: str, table_root: str, every: str | None = None
) -> StreamingQuery:
    """Watch a landing directory and ingest each new ticket file exactly once.

    Spark's file source skips zero-byte files and names that begin with ``_`` or ``.``. Those files
    are ingested separately each time the stream starts.
    """
    lake = Lakehouse(spark, table_root)
    landing = LooseFiles(spark, landing_dir)
    tickets_table = lake.table(LIVE_TICKETS_TABLE)
    pattern = TICKETS.file_pattern
    empty_files = landing.files_of_no_bytes(pattern)
    unreported_files = materialize(
        empty_files.join(
            lake.table(BROKEN_FILES_TABLE).read(like=empty_files),
            "file_name",
            "left_anti",
        ),
        "empty",
    )
    if not (tickets_table.exists() and unreported_files.isEmpty()):
        _append_files(lake, unreported_files, None)
    for name in landing.hidden_names(pattern):
        if not lake.table(BROKEN_FILES_TABLE).has_load(f"file-{name}"):
            _append_files(lake, landing.hidden_file(name), f"file-{name}")
    return append_ticket_files(
        lake,
        read_file_stream(spark, landing_dir, pattern, BATCH_BYTES),
        every,
        "folder",
    )


def append_first_deliveries(
    lake: Lakehouse, raw_tickets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each ticket. A corrected ticket is not treated as a duplicate.

    Rows are first deduplicated per input partition, so a heavily duplicated row cannot skew one task.
    """
    table = lake.table(FIRST_DELIVERIES_TABLE)
    deliveries = drop_null_keys(raw_tickets, TICKETS).select(
        *DELIVERY_COLUMNS, spark_partition_id().alias("origin")
    )
    deduplicated = deliveries.dropDuplicates().drop("origin").dropDuplicates()

    def apply_batch(batch: DataFrame, load: str) -> None:
        if table.has_load(load):
            # The rows are already written, but state is committed only if the batch is evaluated.
            batch.write.save(format="noop", mode="append")
        table.append(batch, load)

    return start_stream(deduplicated, table, apply_batch, every)


def keep_people_register(
    lake: Lakehouse, raw_people: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest cleaned row per ID, also storing the raw row to rank against later updates."""
    table = lake.table(LIVE_PEOPLE_TABLE)

    def clean_latest_records(df: DataFrame) -> DataFrame:
        return clean_people(
            latest_per_key(df, "id").withColumn("raw", struct(*df.columns))
        )

    def upsert(existing: DataFrame, batch: DataFrame) -> DataFrame:
        batch_ids = batch.select("id").distinct()
        candidates = batch.unionByName(
            existing.join(batch_ids, "id", "semi").select("raw.*")
        )
        return clean_latest_records(candidates).unionByName(
            existing.join(batch_ids, "id", "left_anti")
        )

    def apply_batch(batch: DataFrame, load: str) -> None:
        merge_by_key(table, batch, "id", upsert, load, like=clean_latest_records(batch))

    return start_stream(raw_people, table, apply_batch, every)


def stream_ticket_files(
    spark: SparkSession, landing_dir: str, table_root: str | None = None
) -> DataFrame:
    """Stream the landed ticket files, packed or loose, into a table of cleaned tickets with fees."""
    lake = Lakehouse.at(spark, table_root)
    packed = read_packed(spark, landing_dir)
    if packed:
        backfill(
            lake,
            [BROKEN_FILES_TABLE, LIVE_TICKETS_TABLE],
            append_ticket_files,
            packed.files(TICKETS.file_pattern),
        )
    if not packed or LooseFiles(spark, landing_dir).has_match(TICKETS.file_pattern):
        watch_ticket_folder(spark, landing_dir, lake.root).awaitTermination()
    return lake.read(LIVE_TICKETS_TABLE).select(
        "ticket_id",
        "license_plate",
        "officer_id",
        "ticket_time",
        "ticket_month_str",
        "school_zone_ind",
        "work_zone_ind",
        "ticket_fee",
    )


def stream_ticket_dedup(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Stream the tickets, dropping duplicates however late they arrive and retaining corrections."""
    tickets = ticket_history(Dataset(spark, data_dir), "ticket_id")
    lake = Lakehouse.at(spark, table_root)
    return backfill(
        lake,
        [FIRST_DELIVERIES_TABLE],
        append_first_deliveries,
        tickets,
        settings=large_state_settings(spark),
    )


def stream_people_upsert(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Stream the people records into a table of each person's latest cleaned row."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, table_root)
    latest_people = backfill(
        lake, [LIVE_PEOPLE_TABLE], keep_people_register, dataset.raw(PEOPLE)
    )
    return latest_people.select(
        "id", "full_name", "profession", "is_officer", "date_of_birth", "landed_at"
    )
