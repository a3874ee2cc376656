"""Split source data into incremental loads so that a rerun processes only new data.

A load is identified by its source files. Each run checkpoints a digest of those files and their latest
modification time. If the next run finds them unchanged, any newer files form an additional load,
regardless of the dates in their rows. Otherwise, such as when an export or bronze table has been
rewritten, old and new rows cannot be distinguished and the job's tables are fully rebuilt.
"""

import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    lit,
    unix_micros,
    when,
    xxhash64,
)

from ticketlake.sources.filesystem import Folder
from ticketlake.sources.tables import Table

log = logging.getLogger(__name__)

_NO_FILE = -1


def split_by_arrival(df: DataFrame, boundary_years: Sequence[int]) -> list[DataFrame]:
    """Split rows by ``landed_at`` into chronological batches at the start of each boundary year."""
    batches = []
    for start_year, end_year in pairwise([None, *boundary_years, None]):
        batch = df
        if start_year:
            batch = batch.filter(
                col("landed_at") >= datetime(start_year, 1, 1, tzinfo=UTC)
            )
        if end_year:
            batch = batch.filter(
                col("landed_at") < datetime(end_year, 1, 1, tzinfo=UTC)
            )
        batches.append(batch)
    return batches


def plan_loads(
    tables: Sequence[Table],
    sources: Sequence[DataFrame],
    boundary_years: Sequence[int],
    static_inputs: Sequence[DataFrame] = (),
    in_order: bool = False,
) -> dict[str, Sequence[DataFrame]]:
    """Map the ID of every load that ``tables`` must contain to one batch per source, oldest load first.

    The first run's files are split into one load per period, delimited by ``boundary_years``. Both
    ``sources`` and ``static_inputs`` must come directly from file scans. Any change to a static input
    rebuilds the tables. With ``in_order``, so does a new row that landed before the last period.
    """
    metadata_folder = Folder(tables[-1].spark, tables[-1].notes_path)
    checkpoint_files = (
        name for name in metadata_folder.names("deliveries") if name.endswith(".json")
    )
    checkpoints = [
        json.loads(metadata_folder.read_text(f"deliveries/{name}"))
        for name in checkpoint_files
    ]
    high_watermark = checkpoints[-1]["newest"] if checkpoints else _NO_FILE
    file_state = _compute_file_digests(sources, static_inputs, high_watermark)

    def has_late_rows(df: DataFrame) -> bool:
        return not split_by_arrival(
            df.filter(_file_modification_time() > high_watermark), boundary_years[-1:]
        )[0].isEmpty()

    if checkpoints and (
        file_state.earlier != checkpoints[-1]["digest"]
        or in_order
        and any(map(has_late_rows, sources))
    ):
        log.warning(
            "earlier input of %s has changed; building it anew", tables[-1].path
        )
        for table in tables:
            table.start_over()
        checkpoints = []
    if not checkpoints or file_state.digest != checkpoints[-1]["digest"]:
        checkpoints.append({"digest": file_state.digest, "newest": file_state.newest})
        metadata_folder.publish_text(
            f"deliveries/{len(checkpoints):06d}.json", json.dumps(checkpoints[-1])
        )

    loads = {}
    for delivery_number, (start, end) in enumerate(
        pairwise([_NO_FILE, *(checkpoint["newest"] for checkpoint in checkpoints)]), 1
    ):
        delivery_dfs = (
            df.filter(_file_modification_time().between(start + 1, end))
            for df in sources
        )
        period_batches = zip(
            *(
                split_by_arrival(df, boundary_years if delivery_number == 1 else ())
                for df in delivery_dfs
            )
        )
        loads |= {
            f"delivery-{delivery_number}-{period}": batches
            for period, batches in enumerate(period_batches, 1)
        }
    return loads


def _file_modification_time() -> Column:
    """Return the source file's modification time in epoch microseconds. Filtering on it prunes whole files."""
    return unix_micros("_metadata.file_modification_time")


def _compute_file_digests(
    sources: Sequence[DataFrame],
    static_inputs: Sequence[DataFrame],
    high_watermark: int,
) -> Row:
    """Compute digests of the input files for change detection.

    ``digest`` covers all files, ``earlier`` covers static inputs and source files modified at or before
    ``high_watermark``, and ``newest`` is the latest source file modification time.
    """

    def select_file_metadata(df: DataFrame, modified_at: Column) -> DataFrame:
        file_hash = xxhash64(
            "_metadata.file_path", "_metadata.file_size", _file_modification_time()
        )
        return df.select(file_hash.alias("file"), modified_at.alias("written"))

    listings = [
        select_file_metadata(df, _file_modification_time()) for df in sources
    ] + [select_file_metadata(df, lit(_NO_FILE)) for df in static_inputs]
    return (
        reduce(DataFrame.union, listings)
        .distinct()
        .agg(
            bit_xor("file").alias("digest"),
            bit_xor(when(col("written") <= high_watermark, col("file"))).alias(
                "earlier"
            ),
            coalesce(F.max("written"), lit(_NO_FILE)).alias("newest"),
        )
        .first()
    )
