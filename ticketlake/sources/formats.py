"""Parsers that turn landing files into records.

Spark's file readers keep the records that precede a parse error and apply one header to all files. A
file must be accepted or rejected as a whole, so each is parsed once and materialized in scratch space.
Both the file's status and its records are derived from that result.
"""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    every,
    flatten,
    from_json,
    get,
    is_valid_utf8,
    left,
    length,
    lit,
    map_keys,
    min_by,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from ticketlake.operators.joins import skew_join
from ticketlake.sources.landing import Landing, decode_file_content
from ticketlake.workspace import materialize

_CORRUPT_RECORD_COLUMN = "_corrupt"
# Spark's parser stops after the first document. A sentinel appended to the text directly follows that
# document only if there is no trailing content. Its name is random so that input files cannot contain it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_FILE_METADATA_COLUMNS = ("file_name", "landed_at")


class ParseResult(NamedTuple):
    """Per-file summaries and parsed records. Both include ``file_name`` and ``landed_at``."""

    files: DataFrame  # record count and field_names per file; both null if the file is malformed
    records: DataFrame  # one row per record from the valid files


class FileFormat(ABC):
    """Interface for parsing files into records and extracting their fields as strings."""

    @abstractmethod
    def read(self, landing: Landing, pattern: str) -> ParseResult:
        """Parse the files that match ``pattern``."""

    @abstractmethod
    def value(self, record: Column, name: str | Column) -> Column:
        """Return a field of a record, or null if it is missing."""

    @abstractmethod
    def names_in(self, record: Column) -> Column:
        """Return a record's field names."""


@dataclass(frozen=True)
class DelimitedFormat(FileFormat):
    """Delimited text with one record per line and a header that must begin with ``leading_columns``.

    Blank lines are skipped, empty fields are null, short lines are padded with nulls, and fields
    beyond the header are dropped. Separators inside double quotes are literal. Lines are parsed
    independently and then joined to their file's header, so files can be of any size.
    """

    leading_columns: tuple[str, ...]
    separator: str = "|"

    def read(self, landing: Landing, pattern: str) -> ParseResult:
        raw = col("line")
        line = when(raw.endswith("\r"), left(raw, length(raw) - 1)).otherwise(raw)
        cells = when(is_valid_utf8(raw), self._cells(line)).alias("cells")
        non_blank_lines = landing.lines(pattern).where(trim(line) != "")
        lines = materialize(
            non_blank_lines.select(*_FILE_METADATA_COLUMNS, "position", cells), "lines"
        )

        file_summaries = lines.groupBy("file_name").agg(
            F.min("position").alias("header_position"),
            min_by("cells", "position").alias("names"),
            every(col("cells").isNotNull()).alias("is_text"),
            (count("*") - 1).alias("records"),
        )
        has_valid_header = F.slice("names", 1, len(self.leading_columns)) == lit(
            list(self.leading_columns)
        )
        headers = materialize(
            file_summaries.where(col("is_text") & has_valid_header), "headers"
        )
        files = (
            landing.files(pattern)
            .select(*_FILE_METADATA_COLUMNS)
            .join(headers, "file_name", "left")
        )
        data_lines = skew_join(lines, headers, "file_name").where(
            "position > header_position"
        )
        return ParseResult(
            files.select(
                *_FILE_METADATA_COLUMNS,
                "records",
                array_distinct("names").alias("field_names"),
            ),
            data_lines.select(
                *_FILE_METADATA_COLUMNS, struct("names", "cells").alias("record")
            ),
        )

    def _cells(self, line: Column) -> Column:
        """Split a line into fields.

        Avoids ``from_csv``, which needs a fixed column count and drops some NUL characters from values.
        """
        separator = re.escape(self.separator)
        field_regex = rf'{separator}"?((?<=")(?:[^"]++|"")*+|[^{separator}]*)'
        unquoted = regexp_extract_all(
            concat(lit(self.separator), line), lit(field_regex)
        )
        return when(line.contains('"'), unquoted).otherwise(split(line, separator))

    def names_in(self, record: Column) -> Column:
        return record["names"]

    def value(self, record: Column, name: str | Column) -> Column:
        position = array_position(record["names"], name).cast("int")
        cell = get(record["cells"], position - 1)
        return nullif(replace(cell, lit('""'), lit('"')), lit(""))


class DocumentFormat(FileFormat):
    """A non-splittable format in which each file is one document, parsed by a single task."""

    @abstractmethod
    def parse(self, text: Column) -> Column:
        """Return an array of the file's records, or null if the file is malformed."""

    def read(self, landing: Landing, pattern: str) -> ParseResult:
        entries = materialize(self.entries(landing.files(pattern)), "records")
        return ParseResult(
            entries.where("summary IS NOT NULL").select(
                *_FILE_METADATA_COLUMNS, "summary.*"
            ),
            entries.where("position IS NOT NULL").select(
                *_FILE_METADATA_COLUMNS, "record"
            ),
        )

    def entries(self, files: DataFrame) -> DataFrame:
        """Explode files into one row per ``record``, keeping a single row for a file with no records.

        Only the first row of each file has its ``summary``.
        """
        names = array_distinct(
            flatten(array_compact(transform("records", self.names_in)))
        )
        summary = struct(
            array_size("records").cast("long").alias("records"),
            names.alias("field_names"),
        )
        return (
            files.select(
                *_FILE_METADATA_COLUMNS,
                self.parse(decode_file_content(col("content"))).alias("records"),
            )
            .withColumn("summary", summary)
            .select(
                *_FILE_METADATA_COLUMNS,
                "summary",
                posexplode_outer("records").alias("position", "record"),
            )
            .withColumn(
                "summary", when(coalesce("position", lit(0)) == 0, col("summary"))
            )
        )


@dataclass(frozen=True)
class XmlFormat(DocumentFormat):
    """XML with one record per ``record_tag`` element directly under the root, with ``fields`` as children.

    A missing child is null, an empty child is an empty string, and a repeated child uses its first value.
    Uses the standard library's parser because ``from_xml`` matches names case-insensitively, does not
    resolve declared entities and accepts some malformed files.
    """

    record_tag: str
    fields: tuple[str, ...]

    def parse(self, text: Column) -> Column:
        tag, fields = self.record_tag, self.fields
        records_type = pa.list_(pa.struct({name: pa.string() for name in fields}))

        # Nested functions are pickled by value, so the executors don't need this package installed.
        def parse_document(document: str | None) -> list[tuple] | None:
            try:
                root = ElementTree.fromstring(document or "")
            except ElementTree.ParseError:
                return None
            return [
                tuple(map(element.findtext, fields)) for element in root.findall(tag)
            ]

        @arrow_udf(from_arrow_type(records_type))
        def parse_xml(documents: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    pa.array([parse_document(doc.as_py())], records_type)
                    for doc in documents
                ]
            )

        return parse_xml(text)

    def names_in(self, record: Column) -> Column:
        return lit(list(self.fields))

    def value(self, record: Column, name: str) -> Column:
        return record[name]


@dataclass(frozen=True)
class JsonEnvelopeFormat(DocumentFormat):
    """A single JSON object whose ``array_field`` is missing, null, or an array of objects and nulls.

    Strings are unescaped, numbers keep their original formatting, and a null element is an all-null record.
    """

    array_field: str

    def parse(self, text: Column) -> Column:
        # Spark would normalize 1.50 to 1.5, so such numbers are quoted first. Each match starts where the
        # previous one ended and skips whole strings, so numbers inside strings are never matched.
        exponent = r"[eE][+-]?\d++"
        lossy_number = rf"-?(?:0|[1-9]\d*+)(?:\.\d++(?:{exponent})?|{exponent})|-0"
        skipped_prefix = (
            rf'(?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+(?:{lossy_number})))*+'
        )

        def quote_numbers(document: Column) -> Column:
            # Scanning past strings is as expensive as parsing, so a cheap search first checks whether it is needed.
            quoted = regexp_replace(
                document, rf"\G({skipped_prefix}:\s*+)({lossy_number})", '$1"$2"'
            )
            return when(document.rlike(rf":\s*+(?:{lossy_number})"), quoted).otherwise(
                document
            )

        return _parse_envelope(_evaluate_once(text, quote_numbers), self.array_field)

    def elements(self, text: Column) -> Column:
        """Return each element as JSON text with its types preserved, or null if the file is malformed."""
        envelope = from_json(text, f"`{self.array_field}` array<string>")
        return when(
            _parse_envelope(text, self.array_field).isNotNull(),
            envelope[self.array_field],
        )

    def names_in(self, record: Column) -> Column:
        return map_keys(record)

    def value(self, record: Column, name: str | Column) -> Column:
        return record[name]

    def parse_marked(self, text: Column) -> Column:
        """Parse records with markers that distinguish ``"1"`` from ``1``, for ``kind_of`` and ``unmarked``.

        A space is inserted after every quote, so only keys and string values start with a space.
        """
        return _parse_envelope(
            replace(text, lit('"'), lit('" ')), f" {self.array_field}"
        )

    def kind_of(self, marked: Column) -> Column:
        return (
            when(marked.isNull(), "null")
            .when(marked.startswith(" "), "string")
            .when(marked.startswith("{"), "object")
            .when(marked.startswith("["), "array")
            .when(marked.isin("true", "false"), "boolean")
            .when(marked.rlike(r"\A-?\d++\z"), "integer")
            .otherwise("decimal")
        )

    def unmarked(self, marked: Column) -> Column:
        return regexp_replace(marked, r'(\A|") ', "$1")


def _parse_envelope(text: Column, array_field: str) -> Column:
    wrapped = concat(
        lit('{"parts": ['), text, lit(f'\n, {{"{_END_SENTINEL}": true}}]}}')
    )
    part_schema = (
        f"struct<`{array_field}`: array<map<string, string>>, {_END_SENTINEL}: string>"
    )
    options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }

    def extract_records(document: Column) -> Column:
        envelope = get(document["parts"], 0)
        sentinel = get(document["parts"], 1)
        is_valid = document[_CORRUPT_RECORD_COLUMN].isNull() & envelope.isNotNull()
        is_fully_parsed = sentinel[_END_SENTINEL].isNotNull() & (
            array_size(document["parts"]) == 2
        )
        return when(
            is_valid & is_fully_parsed, coalesce(envelope[array_field], array())
        )

    document = from_json(
        wrapped, f"parts array<{part_schema}>, {_CORRUPT_RECORD_COLUMN} string", options
    )
    return _evaluate_once(document, extract_records)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]
