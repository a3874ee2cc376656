"""Parse and serialize WARC 1.1 records, and read archives with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 16 << 10
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
# Some servers use bare LF line endings, and archives store the response verbatim.
_HTTP_HEADER_END = re.compile(rb"\n\r?\n|\Z")
_HEX_SHA1 = re.compile("[0-9A-F]{40}")

# Canonical names of the fields that are read or rewritten here. WARC field names are case-insensitive.
_FIELD_NAMES = (
    "Content-Length",
    "Content-Type",
    "WARC-Block-Digest",
    "WARC-Concurrent-To",
    "WARC-Date",
    "WARC-Payload-Digest",
    "WARC-Profile",
    "WARC-Record-ID",
    "WARC-Refers-To",
    "WARC-Refers-To-Date",
    "WARC-Refers-To-Target-URI",
    "WARC-Target-URI",
    "WARC-Type",
    "WARC-Warcinfo-ID",
)
_CANONICAL_FIELD_NAMES = {name.lower(): name for name in _FIELD_NAMES}


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def normalize_digest(field_value: str) -> str | None:
    """Normalize a digest field to the ``sha1_base32`` format. Some writers encode SHA-1 as hex."""
    digest = field_value.rpartition(":")[2].upper()
    return (
        base64.b32encode(bytes.fromhex(digest)).decode()
        if _HEX_SHA1.fullmatch(digest)
        else digest or None
    )


class Record(NamedTuple):
    """A WARC record's header fields and content block.

    An HTTP block is split into its headers, including the trailing blank line, and its payload.
    """

    fields: dict[str, str | None]
    http_head: bytes
    payload: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        header, _, body = data.partition(_BLANK_LINE)
        version, *lines = _HEADER_CONTINUATION.sub(" ", header.decode()).split("\r\n")
        raw_fields = (line.partition(":") for line in lines)
        fields = {
            _CANONICAL_FIELD_NAMES.get(name.lower(), name): value.strip(" \t")
            for name, _, value in raw_fields
        }
        if not version.startswith("WARC/") or len(body) != int(
            fields["Content-Length"]
        ) + len(_BLANK_LINE):
            raise ValueError("a gzip member must hold exactly one WARC record")
        block = body[: -len(_BLANK_LINE)]
        if not fields.get("Content-Type", "").lower().startswith("application/http"):
            return cls(fields, b"", block)
        payload_start = _HTTP_HEADER_END.search(block).end()
        return cls(fields, block[:payload_start], block[payload_start:])

    @classmethod
    def inflate(cls, gzip_member: bytes) -> "Record":
        return cls.parse(zlib.decompress(gzip_member, _GZIP_WBITS))

    def deflate(self, level: int) -> bytes:
        """Serialize to a gzip member, recomputing the block's length and digest. Null fields are omitted."""
        block = self.http_head + self.payload
        fields = self.fields | {
            "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
            "Content-Length": len(block),
        }
        header = "".join(
            f"\r\n{name}: {value}"
            for name, value in fields.items()
            if value is not None
        )
        return zlib.compress(
            b"WARC/1.1" + header.encode() + _BLANK_LINE + block + _BLANK_LINE,
            level,
            _GZIP_WBITS,
        )


def iter_records(stream: pa.NativeFile) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, length, record)`` for each gzip member, holding one record in memory at a time."""
    offset, pending = 0, stream.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise ValueError(
                    f"the archive ends within the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or stream.read(_READ_BYTES)
        yield offset, length, Record.parse(b"".join(chunks))
        offset += length
