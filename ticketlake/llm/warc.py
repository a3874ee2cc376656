"""Write pages to WARC archives, deduplicate payloads with revisit records, and resolve revisits.

Payloads are never shuffled. Tasks stream the archives and emit headers with byte ranges. Only the
headers are shuffled, by payload digest, and payloads are read from the archives by byte range on demand.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from ticketlake.llm.arrays import slice_by_bytes
from ticketlake.llm.columns import get_shuffle_partitions, text_or_empty
from ticketlake.llm.files import new_file, create_empty_folder, open_file, read_ranges
from ticketlake.llm.warc_records import (
    Record,
    normalize_digest,
    iter_records,
    sha1_base32,
)
from ticketlake.operators.joins import skew_join
from ticketlake.workspace import materialize

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:invalid"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_ID_FIELDS = ("WARC-Record-ID", "WARC-Refers-To", "WARC-Concurrent-To")
_HEADER_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
_PAYLOAD_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime | None = None, level: int = 6
) -> None:
    """Write a response record for each ``(page_id, url, html)`` row, with one archive per partition.

    Null html becomes an empty payload. A null or empty url becomes ``UNKNOWN_URL``; spaces and control
    characters in urls are percent-encoded. ``Page-ID`` is omitted for null ids. Duplicate rows each
    get a record, extra columns are ignored, and empty input gives an empty folder.
    """
    date = _warc_date(captured_at)

    def build_responses(
        batches: Iterator[pa.RecordBatch], archive: str
    ) -> Iterator[Record]:
        rows = (
            row
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        for row_index, row in enumerate(rows):
            url = _UNSAFE_IN_URL.sub(
                lambda match: f"%{ord(match[0]):02X}", row["url"] or UNKNOWN_URL
            )
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": _record_id(f"{archive}#{row_index}"),
                "WARC-Date": date,
                "WARC-Target-URI": url,
                "WARC-Payload-Digest": f"sha1:{sha1_base32(row['payload'])}",
                "Page-ID": row["page_id"],
                "Content-Type": "application/http; msgtype=response",
            }
            yield Record(
                fields, _HTTP_HEADER_TEMPLATE % len(row["payload"]), row["payload"]
            )

    payload = text_or_empty("html").cast("binary").alias("payload")
    _write(
        pages.select(col("page_id").cast("string"), "url", payload),
        build_responses,
        folder,
        level,
    )


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return a header row for each record in the folder's ``*.warc.gz`` files, excluding ``warcinfo``.

    A response's digest and size are computed from its payload. A revisit has its declared digest and
    a null size. Archives are streamed, so they can be any size; a corrupt archive raises an error.
    """

    def to_header_row(archive: str, offset: int, length: int, record: Record) -> tuple:
        get_field = record.fields.get
        digest = size = None
        if get_field("WARC-Type") == "response":
            digest = sha1_base32(record.payload)
            size = len(record.payload)
        elif get_field("WARC-Type") == "revisit":
            digest = normalize_digest(get_field("WARC-Payload-Digest", ""))
        page_id = int(get_field("Page-ID")) if get_field("Page-ID") else None
        metadata = (
            get_field("WARC-Record-ID"),
            get_field("WARC-Type"),
            page_id,
            get_field("WARC-Target-URI"),
            get_field("WARC-Date"),
        )
        return archive, offset, length, *metadata, digest, size

    def scan_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            with open_file(archive) as stream:
                yield from _to_record_batches(
                    (to_header_row(archive, *entry) for entry in iter_records(stream)),
                    _HEADER_SCHEMA,
                    4096,
                )

    archives = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.warc.gz"
    ).select("path")
    return archives.mapInArrow(scan_archives, from_arrow_schema(_HEADER_SCHEMA)).where(
        "record_type != 'warcinfo'"
    )


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Add ``original``: the header of the first response with the same payload, or null if there is none.

    Responses are ordered by page id (nulls last), with ties broken by archive and offset.
    """
    headers = materialize(headers.select(_HEADER_SCHEMA.names), "headers")
    sort_key = struct(col("page_id").isNull(), "page_id", struct("*").alias("header"))
    originals = (
        headers.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.min(sort_key)["header"].alias("original"))
    )
    # Records without a digest bypass the join, since their null keys would all land in one partition.
    return skew_join(
        headers.where("payload_digest IS NOT NULL"), originals, "payload_digest", "left"
    ).unionByName(headers.where("payload_digest IS NULL"), allowMissingColumns=True)


def deduplicate_archives(
    headers: DataFrame, folder: str, min_bytes: int = 0, level: int = 6
) -> None:
    """Rewrite the records in ``headers``, deduplicating payloads of at least ``min_bytes``.

    Each duplicate response becomes a revisit of the original and keeps its own HTTP headers. Existing
    revisits are pointed at the original too, and other records are copied. All records get new ids, and
    references are updated to match. A revisit without an original keeps its existing reference.
    """
    is_duplicate = (col("original.archive") != col("archive")) | (
        col("original.offset") != col("offset")
    )
    write_as_revisit = is_duplicate & (
        (col("record_type") == "revisit") | (col("payload_bytes") >= min_bytes)
    )
    original_ref = struct(
        "original.record_id", "original.url", "original.captured_at", "payload_digest"
    )
    rewrite_plan = resolve_revisits(headers).select(
        "archive", "offset", "length", when(write_as_revisit, original_ref).alias("to")
    )

    def remap_id(record_id: str) -> str:
        return _record_id(f"{folder}#{record_id}")

    def rewrite_record(record: Record, original: dict | None) -> Record:
        fields = record.fields | {
            name: remap_id(record.fields[name])
            for name in _ID_FIELDS
            if name in record.fields
        }
        if original is None:
            if fields["WARC-Type"] == "revisit":
                fields["WARC-Refers-To"] = record.fields.get("WARC-Refers-To")
            return record._replace(fields=fields)
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Payload-Digest": f"sha1:{original['payload_digest']}",
            "WARC-Refers-To": remap_id(original["record_id"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["captured_at"],
        }
        return Record(fields, record.http_head, b"")

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch], archive: str
    ) -> Iterator[Record]:
        for batch in batches:
            yield from map(
                rewrite_record, _read_records_at(batch), batch["to"].to_pylist()
            )

    _write(_sort_by_file_offset(rewrite_plan), rewrite_partition, folder, level)


def read_payloads(headers: DataFrame) -> DataFrame:
    """Return ``(page_id, url, payload)`` for each response and revisit. Unresolved revisits have a null payload."""

    def fetch_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = (record.payload for record in _read_records_at(batch))
            yield from _to_record_batches(
                zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(), payloads),
                _PAYLOAD_SCHEMA,
                64,
            )

    captures = resolve_revisits(
        headers.where(col("record_type").isin("response", "revisit"))
    )
    locations = captures.where("original IS NOT NULL").select(
        "page_id",
        "url",
        "record_id",
        "original.archive",
        "original.offset",
        "original.length",
    )
    resolved = _sort_by_file_offset(locations, "record_id").mapInArrow(
        fetch_payloads, from_arrow_schema(_PAYLOAD_SCHEMA)
    )
    return resolved.unionByName(
        captures.where("original IS NULL").select("page_id", "url"),
        allowMissingColumns=True,
    )


def _sort_by_file_offset(df: DataFrame, *tiebreakers: str) -> DataFrame:
    sort_columns = ["archive", "offset", *tiebreakers]
    return df.repartitionByRange(
        get_shuffle_partitions(df), *sort_columns
    ).sortWithinPartitions(*sort_columns)


def _read_records_at(locations: pa.RecordBatch) -> Iterator[Record]:
    ranges = zip(
        *(locations[name].to_pylist() for name in ("archive", "offset", "length"))
    )
    return map(Record.inflate, read_ranges(ranges))


def _write(
    df: DataFrame,
    build_records: Callable[[Iterator[pa.RecordBatch], str], Iterator[Record]],
    folder: str,
    level: int,
) -> None:
    folder, date = create_empty_folder(df.sparkSession, folder), _warc_date()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        archive = f"{folder}/{filename}"
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(archive),
            "WARC-Date": date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        with new_file(archive) as stream:
            stream.write(
                Record(
                    warcinfo,
                    b"",
                    b"software: ticketlake\r\nformat: WARC File Format 1.1\r\n",
                ).deflate(level)
            )
            for record in build_records(chain([first_batch], batches), archive):
                record.fields["WARC-Warcinfo-ID"] = warcinfo["WARC-Record-ID"]
                stream.write(record.deflate(level))
        yield pa.record_batch({"archive": [archive]})

    df.mapInArrow(write_partition, "archive string").write.save(
        format="noop", mode="append"
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, batch_size)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _warc_date(timestamp: datetime | None = None) -> str:
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
