"""Plain Python reference implementations used to validate Spark results."""

import csv
import io
import json
import zipfile
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from xml.etree import ElementTree

import pyarrow.parquet as pq

from tests.samples import HEADER
from ticketlake.sources.entities import AUTOMOBILES, PEOPLE, TICKETS, Entity


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_csv_lines(text: str) -> list[list[str]] | None:
    lines = [line for line in text.replace("\r\n", "\n").split("\n") if line.strip(" ")]
    csv_rows = [next(csv.reader([line], delimiter="|")) for line in lines]
    return csv_rows if csv_rows and csv_rows[0][:5] == HEADER.split("|") else None


def _parse_people(text: str) -> list[dict] | None:
    lines = parse_csv_lines(text)
    return lines and [
        {k: v or None for k, v in zip(lines[0], line)} for line in lines[1:]
    ]


def _parse_automobiles(text: str) -> list[dict] | None:
    try:
        root = ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return None
    records = (element for element in root if element.tag == "automobile")
    return [
        {child.tag: child.text or "" for child in reversed(record)}
        for record in records
    ]


def parse_ticket_objects(text: str) -> list[dict | None] | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        envelope = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    if not isinstance(envelope, dict):
        return None
    elements = envelope.get("speeding_tickets")
    if elements is None:
        return []
    is_valid = isinstance(elements, list) and all(
        isinstance(e, dict | None) for e in elements
    )
    return elements if is_valid else None


def _parse_tickets(text: str) -> list[dict] | None:
    tickets = parse_ticket_objects(text)
    return tickets and [
        {
            k: json.dumps(v) if isinstance(v, bool) else v
            for k, v in (ticket or {}).items()
        }
        for ticket in tickets
    ]


def parse(entity: Entity, text: str) -> list[dict] | None:
    """Parse a file's contents into records, or return None if the file is malformed."""
    return {
        PEOPLE: _parse_people,
        AUTOMOBILES: _parse_automobiles,
        TICKETS: _parse_tickets,
    }[entity](text)


def table(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def filter_entity_files(entity: Entity, files: list[tuple]) -> list[tuple]:
    return [file for file in files if fnmatchcase(file[0], entity.file_pattern)]


def rows(entity: Entity, files: list[tuple]) -> list[tuple]:
    """Parse ``(name, landed_at, text)`` files into rows of the entity's known columns plus ``landed_at``."""
    return [
        (*(record.get(name) for name in entity.columns), landed_at)
        for _, landed_at, text in filter_entity_files(entity, files)
        for record in parse(entity, text) or []
    ]


def flag(text: str | None) -> bool | None:
    normalized = (text or "").strip().lower()
    if normalized in ("true", "t", "yes", "y", "1"):
        return True
    return False if normalized in ("false", "f", "no", "n", "0") else None


def parse_typed_tickets(files: list[tuple]) -> list[tuple]:
    """Return ticket rows matching the raw table schema, with the speed columns set to null."""
    return [
        (
            row[0] and int(row[0]),
            *row[1:4],
            flag(row[4]),
            flag(row[5]),
            None,
            None,
            *row[8:],
        )
        for row in rows(TICKETS, files)
    ]


def members(data_dir: str) -> Iterator[tuple]:
    """Yield ``(archive_name, landed_at, member, bytes)`` for each file in the readable archives."""
    for name, landed_at, content in table(data_dir, "delivery_archives"):
        if zipfile.is_zipfile(io.BytesIO(content)):
            archive = zipfile.ZipFile(io.BytesIO(content))
            for member in archive.namelist():
                if not member.endswith("/"):
                    yield name, landed_at, member, archive.read(member)


def unzipped_files(data_dir: str) -> list[tuple]:
    return [
        (member.removeprefix("data/"), landed_at, content.decode())
        for _, landed_at, member, content in members(data_dir)
        if member.rpartition("/")[0] == "data"
    ]


def find_connected_components(edges: Iterable[Iterable[str]]) -> dict[str, str]:
    """Map each node to the smallest node in its connected component."""
    components: dict[str, set[str]] = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
