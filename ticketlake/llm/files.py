"""Read and write binary files directly from tasks, on any shared filesystem that PyArrow supports."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from ticketlake.sources.filesystem import Folder

_READ_BYTES = 4 << 20
_MAX_GAP_BYTES = 64 << 10


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create the directory ``path`` and return its full URI. An existing directory must be empty."""
    uri = Folder(spark, path).uri()
    filesystem, fs_path = _resolve_filesystem(uri)
    filesystem.create_dir(fs_path)
    if filesystem.get_file_info(fs.FileSelector(fs_path)):
        raise FileExistsError(f"{uri} is not empty")
    return uri


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is moved to ``uri`` on success. A retried task rewrites it."""
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading without decompression, regardless of its extension."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(path, compression=None, buffer_size=1 << 20)


def read_ranges(ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    """Yield the bytes of each ``(uri, offset, length)``, coalescing consecutive nearby ranges into one read."""
    for uri, file_ranges in groupby(ranges, lambda byte_range: byte_range[0]):
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_file(path) as file:
            for group in _group_nearby_ranges(
                (offset, offset + length) for _, offset, length in file_ranges
            ):
                base_offset = group[0][0]
                data = file.read_at(group[-1][1] - base_offset, base_offset)
                yield from (
                    data[start - base_offset : end - base_offset]
                    for start, end in group
                )


def _group_nearby_ranges(
    spans: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    group = []
    for start, end in spans:
        if group and not (
            0 <= start - group[-1][1] <= _MAX_GAP_BYTES
            and end - group[0][0] <= _READ_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
