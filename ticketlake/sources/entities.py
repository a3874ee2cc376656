"""The three source entities, with their file patterns, formats and required columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, expr, map_from_arrays, transform

from ticketlake.sources.formats import (
    DelimitedFormat,
    FileFormat,
    JsonEnvelopeFormat,
    ParseResult,
    XmlFormat,
)
from ticketlake.sources.landing import Landing


@dataclass(frozen=True)
class Entity:
    """A source record type. The ``required`` columns are join keys, so a row missing one cannot be joined."""

    name: str
    file_pattern: str
    file_format: FileFormat
    columns: tuple[str, ...]
    required: tuple[str, ...]

    def has_keys(self) -> Column:
        """Return whether every required column is non-null. Empty strings count as present."""
        return expr(" AND ".join(f"{name} IS NOT NULL" for name in self.required))

    def read(self, landing: Landing) -> ParseResult:
        """Parse each of this entity's files once, without opening any other file."""
        return self.file_format.read(landing, self.file_pattern)

    def field(self, name: str | Column) -> Column:
        """Extract a field from ``record`` as a string."""
        return self.file_format.value(col("record"), name)

    def fields(self) -> list[Column]:
        """Extract the declared columns from ``record``."""
        return [self.field(name).alias(name) for name in self.columns]

    def fields_as_map(self) -> Column:
        """Return all fields of ``record``, including undeclared ones, as a map keyed by name."""
        names = array_distinct(self.file_format.names_in(col("record")))
        return map_from_arrays(names, transform(names, self.field))

    def rows(self, landing: Landing) -> DataFrame:
        """Return one row per record, with the declared columns and the source file's ``landed_at``."""
        return self.read(landing).records.select(*self.fields(), "landed_at")


_PERSON_HEADER = ("id", "first_name", "last_name", "profession", "date_of_birth")
_AUTOMOBILE_FIELDS = ("person_id", "license_plate", "vin", "color", "year")

PEOPLE = Entity(
    name="people",
    file_pattern="*_people_*.csv",
    file_format=DelimitedFormat(_PERSON_HEADER),
    columns=(*_PERSON_HEADER, "address"),
    required=("id",),
)
AUTOMOBILES = Entity(
    name="automobiles",
    file_pattern="*_automobiles_*.xml",
    file_format=XmlFormat("automobile", _AUTOMOBILE_FIELDS),
    columns=_AUTOMOBILE_FIELDS,
    required=("license_plate", "person_id"),
)
TICKETS = Entity(
    name="speeding_tickets",
    file_pattern="*_speeding_tickets_*.json",
    file_format=JsonEnvelopeFormat("speeding_tickets"),
    columns=(
        "ticket_id",
        "license_plate",
        "officer_id",
        "ticket_time",
        "school_zone_ind",
        "work_zone_ind",
        "speed_limit",
        "recorded_speed",
        "remarks",
    ),
    required=("license_plate", "officer_id"),
)
ENTITIES = (PEOPLE, AUTOMOBILES, TICKETS)
