"""Helpers for starting streaming jobs and backfilling them from historical data.

No job uses a watermark, because tickets can arrive years late and must not be dropped. Each
micro-batch is committed to its tables under its batch ID, so writes are idempotent when Spark
replays a batch after a restart.
"""

import threading
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketlake.incremental.loads import plan_loads
from ticketlake.plans.cleaning import PARSERS
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.entities import TICKETS
from ticketlake.sources.filesystem import Folder
from ticketlake.sources.tables import Lakehouse, Table
from ticketlake.workspace import short_lived_intermediates

BATCH_BYTES = 64 * 2**30
BACKFILL_CUTOFF_YEARS = (2022, 2023)

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# PySpark starts its callback server on the first foreachBatch call in a process, which is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()

# For state with one row per month: every state partition writes files in every batch, even if empty.
SMALL_STATE_SETTINGS = {_SHUFFLE_PARTITIONS_SETTING: "1"}


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for state that grows with the data, omitting any already set on the session."""
    settings = dict(_ROCKSDB_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with ``settings`` overridden, so they apply to streams read from the clone."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(name) != value and session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def start_stream(
    stream: DataFrame,
    table: Table,
    apply_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None,
    output_mode: str = "append",
    feed: str = "batch",
) -> StreamingQuery:
    """Start a streaming query that calls ``apply_batch(batch, load_id)`` on each micro-batch.

    The query runs every ``trigger_interval``, or without one stops after processing all available data.
    Its checkpoint is stored with the commit markers of its main ``table``, so the two stay in sync.
    Streams that write to the same table each need a unique ``feed`` name.
    """

    def process_micro_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_intermediates():
            apply_batch(batch, f"{feed}-{batch_id}")

    # A rebuilt table gets a new checkpoint path, so the old state store's maintenance task cannot write to it.
    checkpoints_dir = f"checkpoints/{feed}"
    (checkpoint_id,) = Folder(table.spark, table.notes_path).names(checkpoints_dir) or [
        uuid.uuid4().hex
    ]
    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            process_micro_batch
        )
    writer = writer.option(
        "checkpointLocation", f"{table.notes_path}/{checkpoints_dir}/{checkpoint_id}"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def ticket_history(dataset: Dataset, *extra_columns: str) -> DataFrame:
    """Return raw tickets for a backfill, with the columns needed for cleaning plus any ``extra_columns``."""
    return dataset.raw(TICKETS).select(
        *TICKETS.required, *PARSERS[TICKETS], "landed_at", *extra_columns
    )


def backfill(
    lake: Lakehouse,
    table_names: Sequence[str],
    job: Callable[..., StreamingQuery],
    *sources: DataFrame,
    fixed: Sequence[DataFrame] = (),
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replay historical rows through ``job(lake, *streams)`` in arrival order.

    ``table_names`` lists every table the job writes, and the last one is read and returned. Each new load
    is appended to an inbox next to that table; the job then resumes from its checkpoint, catches up and stops.
    A backfill can be safely rerun after an interruption, or when ``sources`` or the static ``fixed`` inputs change.
    """
    tables = [lake.table(name) for name in table_names]
    loads = plan_loads(tables, sources, BACKFILL_CUTOFF_YEARS, fixed)
    inboxes = [
        Table(lake.spark, f"{tables[-1].notes_path}/inbox/{index}")
        for index in range(len(sources))
    ]
    session = clone_session(lake.spark, settings) if settings else lake.spark

    def read_inbox_stream(inbox: Table, df: DataFrame) -> DataFrame:
        return (
            session.readStream.options(maxBytesPerTrigger=BATCH_BYTES)
            .schema(df.schema)
            .parquet(inbox.path)
        )

    pending_load_ids = [
        load_id for load_id in loads if not inboxes[-1].has_load(load_id)
    ]
    for load_id in pending_load_ids or list(loads)[-1:]:
        for inbox, df in zip(inboxes, loads[load_id]):
            inbox.append(df, load_id)
        job(lake, *map(read_inbox_stream, inboxes, sources)).awaitTermination()
    return tables[-1].read()
