"""Landing zone readers that select files by name pattern.

A landing zone is a flat folder of loose files, a Parquet table of packed files (which avoids the
small files problem), or both. Downstream code reads them all through the same interface.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Set

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    timestamp_millis,
    url_decode,
    when,
)

from ticketlake.sources.filesystem import Folder, listed_files
from ticketlake.workspace import create_scratch_folder

PACKED_FILES = "landing_files.parquet"
PACKED_ARCHIVES = "delivery_archives.parquet"
ALL_FILES_GLOB = "*"

_BATCH_FILES_GLOB = "*.{csv,xml,json}"
_ARCHIVES_GLOB = "*.zip"
_FILE_VERSION_EXPR = "concat_ws('@', lower(hex(file_name)), unix_millis(landed_at))"
_SCHEMAS = {
    "binaryFile": "path string, modificationTime timestamp, length long, content binary",
    "text": "value string",
}


class Landing(ABC):
    """A landing zone whose files are selected by a case-sensitive name pattern, with ``*`` as a wildcard."""

    @abstractmethod
    def files(self, pattern: str = ALL_FILES_GLOB) -> DataFrame:
        """Return ``(file_name, landed_at, content, size_bytes)``. If read, a file's content must fit in task memory."""

    @abstractmethod
    def lines(self, pattern: str) -> DataFrame:
        """Return ``(file_name, landed_at, position, line)``, split on LF. ``position`` orders lines within a file."""

    @abstractmethod
    def listing(self, pattern: str) -> DataFrame:
        """Return ``(file_name, landed_at, size_bytes)`` without opening any loose files."""

    @abstractmethod
    def only(self, versions: Set[str]) -> "Landing":
        """Filter to the files with the given ``file_version`` values. Other loose files are not opened."""


class PackedFiles(Landing):
    """Files stored as ``(file_name, landed_at, content)`` rows, optionally partitioned by ``extension``."""

    def __init__(self, rows: DataFrame):
        self._rows = rows if "size_bytes" in rows.columns else with_size(rows)

    def files(self, pattern: str = ALL_FILES_GLOB) -> DataFrame:
        df = self._rows.filter(name_matches(pattern))
        if "extension" in df.columns and pattern != ALL_FILES_GLOB:
            df = df.filter(col("extension") == extension_of(lit(pattern)))
        return df.select(
            "file_name", "landed_at", col("content").cast("binary"), "size_bytes"
        )

    def lines(self, pattern: str) -> DataFrame:
        numbered_lines = posexplode(
            split(decode_file_content(col("content")), "\n")
        ).alias("row", "line")
        df = self.files(pattern).select("file_name", "landed_at", numbered_lines)
        return df.select(
            "file_name", "landed_at", _row_position(lit(0), col("row")), "line"
        )

    def listing(self, pattern: str) -> DataFrame:
        return self.files(pattern).drop("content")

    def only(self, versions: Set[str]) -> "PackedFiles":
        return PackedFiles(self._rows.filter(_file_version_in(versions)))


class LooseFiles(Landing):
    """Files stored directly in a folder. Only matching files are opened, and lines are read in input splits.

    Also includes two kinds of file that Spark's readers skip: zero-byte files, and hidden files whose
    names start with ``_`` or ``.``. Hidden files are copied to scratch space and read from there.
    """

    def __init__(
        self, spark: SparkSession, path: str, versions: Set[str] | None = None
    ):
        self._spark = spark
        self._path = path
        self._versions = versions
        self._folder = Folder(spark, path)

    def has_match(self, pattern: str) -> bool:
        return self._folder.has_match(pattern)

    def files(self, pattern: str = ALL_FILES_GLOB) -> DataFrame:
        return self._with_hidden(LooseFiles._visible_files, pattern)

    def lines(self, pattern: str) -> DataFrame:
        return self._with_hidden(LooseFiles._visible_lines, pattern)

    def listing(self, pattern: str) -> DataFrame:
        visible_df = self._visible_files(pattern).drop("content")
        hidden = [
            (name, mtime, self._folder.size(name))
            for name, mtime in self._folder.hidden_files(pattern).items()
        ]
        if not hidden:
            return visible_df
        hidden_df = self._spark.createDataFrame(
            hidden, "file_name string, landed_at long, size_bytes long"
        )
        return visible_df.union(
            hidden_df.withColumn("landed_at", timestamp_millis("landed_at"))
        )

    def only(self, versions: Set[str]) -> "LooseFiles":
        return LooseFiles(self._spark, self._path, versions)

    def files_of_no_bytes(self, pattern: str) -> DataFrame:
        return self._without_rows(self._scan("binaryFile", pattern))

    def hidden_names(self, pattern: str) -> list[str]:
        return list(self._folder.hidden_files(pattern))

    def hidden_file(self, name: str) -> DataFrame:
        return self._through_copies(
            LooseFiles._visible_files,
            {name: self._folder.hidden_files(ALL_FILES_GLOB)[name]},
        )

    def _is_direct_child(self, path_col: str) -> Column:
        return (
            size(split(path_col, "/+")) == len(re.split("/+", self._folder.uri())) + 1
        )

    def _scan(self, source: str, pattern: str) -> DataFrame:
        paths = [self._folder.glob(pattern)] if self.has_match(pattern) else []
        # recursiveFileLookup disables partition discovery, and the filter prunes subfolders that match the pattern.
        scan = self._spark.read.load(
            paths, source, _SCHEMAS[source], recursiveFileLookup=True, lineSep="\n"
        )
        scan = scan.filter(self._is_direct_child("_metadata.file_path"))
        if self._versions is None:
            return scan
        # Metadata-only filters are pushed down to the file listing, before any file is opened.
        key_cols = _decode_file_name("_metadata.file_path"), col(
            "_metadata.file_modification_time"
        ).alias("landed_at")
        return self._wanted(scan.select("*", "_metadata", *key_cols))

    def _wanted(self, files: DataFrame) -> DataFrame:
        return (
            files
            if self._versions is None
            else files.filter(_file_version_in(self._versions))
        )

    def _visible_files(self, pattern: str) -> DataFrame:
        scan = self._scan("binaryFile", pattern)
        return _select_file_columns(scan).union(self._wanted(self._without_rows(scan)))

    def _without_rows(self, scan: DataFrame) -> DataFrame:
        input_files = (
            listed_files(scan)
            .filter(self._is_direct_child("path"))
            .select(_decode_file_name("path"))
        )
        empty_files = input_files.join(
            _select_file_columns(scan), "file_name", "left_anti"
        )
        return with_size(
            empty_files.withColumns(
                {"landed_at": lit(None).cast("timestamp"), "content": lit(b"")}
            )
        )

    def _visible_lines(self, pattern: str) -> DataFrame:
        return self._scan("text", pattern).select(
            _decode_file_name("_metadata.file_path"),
            col("_metadata.file_modification_time").alias("landed_at"),
            _row_position(
                col("_metadata.file_block_start"), monotonically_increasing_id()
            ),
            col("value").alias("line"),
        )

    def _with_hidden(
        self, read: Callable[["LooseFiles", str], DataFrame], pattern: str
    ) -> DataFrame:
        df, hidden = read(self, pattern), self._folder.hidden_files(pattern)
        if self._versions is not None:
            hidden = {
                name: mtime
                for name, mtime in hidden.items()
                if f"{name.encode().hex()}@{mtime}" in self._versions
            }
        return df.union(self._through_copies(read, hidden)) if hidden else df

    def _through_copies(
        self, read: Callable[["LooseFiles", str], DataFrame], mtimes: Mapping[str, int]
    ) -> DataFrame:
        copies = LooseFiles(
            self._spark, create_scratch_folder(self._spark, "hidden-files")
        )
        for name, mtime in mtimes.items():
            self._folder.copy(name, copies._folder, f"{mtime}-{name}")
        parts = split("file_name", "-", 2)
        original_metadata = {
            "file_name": parts[1],
            "landed_at": timestamp_millis(parts[0].cast("long")),
        }
        return read(copies, ALL_FILES_GLOB).withColumns(original_metadata)


class _CombinedLanding(Landing):
    """The union of packed and loose files.

    A packed table shares its folder with other tables, so a request for all files includes only the
    loose files that match ``landed_glob``.
    """

    def __init__(self, packed: PackedFiles, loose: LooseFiles, landed_glob: str):
        self._packed = packed
        self._loose = loose
        self._landed = landed_glob

    def files(self, pattern: str = ALL_FILES_GLOB) -> DataFrame:
        df = self._packed.files(pattern)
        loose_pattern = self._landed if pattern == ALL_FILES_GLOB else pattern
        return (
            df.union(self._loose.files(loose_pattern))
            if self._loose.has_match(loose_pattern)
            else df
        )

    def lines(self, pattern: str) -> DataFrame:
        df = self._packed.lines(pattern)
        return (
            df.union(self._loose.lines(pattern))
            if self._loose.has_match(pattern)
            else df
        )

    def listing(self, pattern: str) -> DataFrame:
        df = self._packed.listing(pattern)
        return (
            df.union(self._loose.listing(pattern))
            if self._loose.has_match(pattern)
            else df
        )

    def only(self, versions: Set[str]) -> Landing:
        return _CombinedLanding(
            self._packed.only(versions), self._loose.only(versions), self._landed
        )


def read_packed(
    spark: SparkSession, folder: str, table: str = PACKED_FILES
) -> PackedFiles | None:
    if not Folder(spark, folder).exists(table):
        return None
    return PackedFiles(
        spark.read.parquet(f"{folder}/{table}").withColumnRenamed(
            "archive_name", "file_name"
        )
    )


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Read the batch files directly in ``folder`` and those packed in its ``landing_files.parquet``."""
    return _open_landing(spark, folder, PACKED_FILES, _BATCH_FILES_GLOB)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives directly in ``folder`` and those packed in its ``delivery_archives.parquet``."""
    archives = _open_landing(spark, folder, PACKED_ARCHIVES, _ARCHIVES_GLOB).files()
    return archives.withColumnRenamed("file_name", "archive_name")


def read_file_stream(
    spark: SparkSession, folder: str, pattern: str, batch_bytes: int
) -> DataFrame:
    """Stream the files that match ``pattern`` as they arrive in ``folder``, reading each once."""
    # By default the file source ignores files more than a week older than the newest one it has seen.
    options = {
        "pathGlobFilter": pattern,
        "maxBytesPerTrigger": batch_bytes,
        "maxFileAge": "36500d",
    }
    return _select_file_columns(
        spark.readStream.load(folder, "binaryFile", _SCHEMAS["binaryFile"], **options)
    )


def with_size(files: DataFrame) -> DataFrame:
    return files.withColumn("size_bytes", octet_length("content").cast("long"))


def file_version() -> Column:
    """Build a version key from ``file_name`` and ``landed_at``. The name is hex-encoded, so it needs no escaping."""
    return expr(_FILE_VERSION_EXPR)


def decode_file_content(content: Column) -> Column:
    """Decode file content as UTF-8 and strip the byte-order mark. Invalid UTF-8 yields null."""
    text = content.cast("string")
    without_bom = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    return when(is_valid_utf8(text), without_bom)


def name_matches(pattern: str) -> Column:
    escaped = pattern.replace("\\", "\\\\").replace("_", r"\_").replace("%", r"\%")
    return col("file_name").like(escaped.replace("*", "%"))


def extension_of(name: Column) -> Column:
    """Return the file extension if it is ``csv``, ``xml`` or ``json``, and ``other`` otherwise."""
    extension = substring_index(name, ".", -1)
    return when(extension.isin("csv", "xml", "json"), extension).otherwise("other")


def _open_landing(
    spark: SparkSession, folder: str, table: str, landed_glob: str
) -> Landing:
    packed = read_packed(spark, folder, table)
    loose = LooseFiles(spark, folder)
    return _CombinedLanding(packed, loose, landed_glob) if packed else loose


def _file_version_in(versions: Set[str]) -> Column:
    return expr(f"{_FILE_VERSION_EXPR} IN ({', '.join(map(repr, versions)) or 'NULL'})")


def _row_position(split_offset: Column, row_index: Column) -> Column:
    return struct(
        split_offset.cast("long").alias("split"), row_index.cast("long").alias("row")
    ).alias("position")


def _decode_file_name(url_col: str) -> Column:
    return url_decode(
        replace(substring_index(url_col, "/", -1), lit("+"), lit("%2B"))
    ).alias("file_name")


def _select_file_columns(scan: DataFrame) -> DataFrame:
    return scan.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("landed_at"),
        "content",
        col("length").alias("size_bytes"),
    )
