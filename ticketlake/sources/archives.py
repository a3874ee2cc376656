"""Zip archive extraction on the executors, implemented in Python because Spark has no zip reader."""

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, substring_index

from ticketlake.sources.landing import PackedFiles, with_size

DATA_FOLDER = "data"

_MEMBER_SCHEMA = "archive_name string, landed_at timestamp, member string, content binary, error string"
# Keep batches small: a worker holds several copies of each buffered member, as bytes and in Arrow buffers.
_BATCH_BYTES = 2**20
# Per-row overhead on top of the content, so that empty files also count toward the batch size.
_ROW_BYTES = 512


def extract_archives(archives: DataFrame) -> DataFrame:
    """Return one row per file in each archive, with its path as ``member`` and its bytes as ``content``.

    If an archive cannot be fully read, its last row has an ``error`` instead of a member. Members
    extracted before the failure are still emitted, and the caller must drop them.
    """

    # Nested functions are pickled by value, so the executors don't need this package installed.
    def iter_members(content: bytes) -> Iterator[dict]:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            for info in archive.infolist():
                if not info.is_dir():
                    yield {"member": info.filename, "content": archive.read(info)}
        except MemoryError:
            raise
        except Exception as error:
            # The exception type depends on which header parser or decompressor hits the corrupt data.
            yield {"error": f"{type(error).__name__}: {error}"}

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, landed_at, content = batch.schema
            member = pa.field("member", name.type)
            error = pa.field("error", name.type)
            schema = pa.schema(
                [name, landed_at, member, content.with_nullable(True), error]
            )
            rows, buffered_bytes = [], 0
            for archive_name, arrival_time, zip_content in zip(*batch.columns):
                for row in iter_members(zip_content.as_py()):
                    rows.append(
                        {"archive_name": archive_name, "landed_at": arrival_time, **row}
                    )
                    buffered_bytes += _ROW_BYTES + len(row.get("content", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    input_df = archives.select("archive_name", "landed_at", "content")
    return with_size(input_df.mapInArrow(extract_batches, _MEMBER_SCHEMA))


def select_data_files(
    members: DataFrame, data_folder: str = DATA_FOLDER
) -> PackedFiles:
    """Return the archive members directly inside ``data_folder`` as landing files."""
    file_name = substring_index("member", "/", -1)
    prefix = f"{data_folder.strip('/')}/".lstrip("/")
    data_files = members.filter(col("member") == concat(lit(prefix), file_name))
    return PackedFiles(data_files.withColumn("file_name", file_name))
