import base64
import gzip
import hashlib
import random
import re
import shutil

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text
from ticketlake.llm import queries
from ticketlake.llm.warc import (
    UNKNOWN_URL,
    deduplicate_archives,
    read_headers,
    read_payloads,
    write_archives,
)

PAGE_SCHEMA = "page_id long, url string, html string"
# The third page is crafted to mimic a WARC record boundary.
PAGE_ROWS = [
    (7, "http://example.org/7", "<p>é😀</p>"),
    (3, "http://example.org/3", "<p>é😀</p>"),
    (
        4,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (5, None, None),
    (6, "http://example.org/6", ""),
    (8, "http://example.org/8", generate_text(random.Random(1), 100_000)),
    (9, "http://example.org/9", "the same row"),
    (9, "http://example.org/9", "the same row"),
    (None, "http://example.org/none", "<p>é😀</p>"),
]
EXPECTED_URLS = {
    4: "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
    5: UNKNOWN_URL,
}
EXPECTED_PAYLOADS = [
    (page_id, EXPECTED_URLS.get(page_id, url), (html or "").encode())
    for page_id, url, html in PAGE_ROWS
]


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_reference_records(archive_dir) -> list[dict]:
    records = []
    for archive in archive_dir.glob("*.warc.gz"):
        with gzip.open(archive) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                fields = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                assert (
                    fields["WARC-Block-Digest"]
                    == f"sha1:{sha1(stream.read(int(fields['Content-Length'])))}"
                )
                assert stream.read(4) == b"\r\n\r\n"
                records.append(fields)
    return records


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("pages")
    archive_dir = tmp_path_factory.mktemp("web archives")
    documents(spark, PAGE_ROWS, PAGE_SCHEMA).write.parquet(f"{data_dir}/pages.parquet")
    return archive_dir, queries.archived_pages(spark, str(data_dir), str(archive_dir))


def test_deduplication_keeps_lowest_page_id_as_response(archived):
    refers_to = [3, None, None, None, 5, None, None, 9, 3]
    expected = [
        (
            page_id,
            len(payload),
            sha1(payload),
            "response" if target_id is None else "revisit",
            target_id,
        )
        for (page_id, _, payload), target_id in zip(EXPECTED_PAYLOADS, refers_to)
    ]
    assert_rows_equal(archived[1], expected)


def test_revisits_reference_their_response_via_standard_headers(archived):
    records = read_reference_records(archived[0])
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    assert len(records_by_id) == len(records) and all(
        re.fullmatch(r"<urn:uuid:[-0-9a-f]{36}>", record_id)
        for record_id in records_by_id
    )
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert len(revisits) == 4
    for revisit in revisits:
        response = records_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert response["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]


def test_repeated_deduplication_preserves_payloads(spark, archived, tmp_path):
    deduplicate_archives(read_headers(spark, str(archived[0])), str(tmp_path))
    assert_rows_equal(
        read_payloads(read_headers(spark, str(tmp_path))), EXPECTED_PAYLOADS
    )
    old_ids, new_ids = (
        {record["WARC-Record-ID"] for record in read_reference_records(archive_dir)}
        for archive_dir in (archived[0], tmp_path)
    )
    assert not old_ids & new_ids


def test_orphaned_revisit_has_null_payload(spark, archived):
    headers_df = read_headers(spark, str(archived[0])).filter("page_id = 7")
    assert_rows_equal(read_payloads(headers_df), [(7, "http://example.org/7", None)])


def test_payloads_below_min_bytes_are_not_deduplicated(spark, tmp_path):
    write_archives(documents(spark, PAGE_ROWS, PAGE_SCHEMA), f"{tmp_path}/crawl")
    deduplicate_archives(
        read_headers(spark, f"{tmp_path}/crawl"), f"{tmp_path}/out", min_bytes=13
    )
    revisits_df = read_headers(spark, f"{tmp_path}/out").filter(
        "record_type = 'revisit'"
    )
    assert_rows_equal(revisits_df.select("page_id"), [(7,), (None,)])


def test_truncated_archive_raises(spark, archived, tmp_path):
    # Simulate corruption by truncating a copy of the archive.
    with open(
        shutil.copy(next(archived[0].glob("*.warc.gz")), tmp_path), "r+b"
    ) as archive:
        archive.truncate(archive.seek(-5, 2))
    with pytest.raises(PythonException, match="ends within the record"):
        read_headers(spark, str(tmp_path)).collect()


def test_empty_pages_table_returns_no_rows(spark, tmp_path):
    documents(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_reads_format_variants_from_other_warc_writers(spark, tmp_path):
    def make_gzip_member(
        record_id: int, record_type: str, block: bytes, extra_headers: str = ""
    ) -> bytes:
        header = (
            f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-Id: <urn:test:{record_id}>\r\n{extra_headers}"
            f"WARC-TARGET-URI:\r\n\thttp://example.org/{record_id}\r\n"
            f"content-type: Application/HTTP;\r\n msgtype=response\r\ncontent-length: {len(block)}\r\n\r\n"
        )
        return gzip.compress(header.encode() + block + b"\r\n\r\n")

    # Synthetic archive with mixed-case header names, folded headers, bare line feeds and a hex digest.
    body = b"one\r\n\r\ntwo\n\n"
    members = [
        make_gzip_member(1, "response", b"HTTP/1.0 200 OK\nServer: old\n\n" + body),
        make_gzip_member(2, "response", b"HTTP/1.1 200 OK\r\n\r\n" + body),
        make_gzip_member(
            3,
            "revisit",
            b"",
            f"warc-payload-digest: sha1:{hashlib.sha1(body).hexdigest()}\r\n",
        ),
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "other.warc.gz").write_bytes(b"".join(members))
    deduplicate_archives(read_headers(spark, f"{tmp_path}/crawl"), f"{tmp_path}/once")

    record_types = sorted(
        record["WARC-Type"] for record in read_reference_records(tmp_path / "once")
    )
    assert [
        record_type for record_type in record_types if record_type != "warcinfo"
    ] == ["response", "revisit", "revisit"]
    payloads_df = read_payloads(read_headers(spark, f"{tmp_path}/once"))
    assert_rows_equal(
        payloads_df,
        [(None, f"http://example.org/{record_id}", body) for record_id in (1, 2, 3)],
    )
