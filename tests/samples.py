"""Test data. All people, license plates, tickets and data corruption are synthetic."""

import io
import json
import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int32()
_FLAG = pa.bool_()
_LANDED_AT_FIELD = {"landed_at": pa.timestamp("us", "UTC")}


def _string_fields(names: str) -> dict:
    return dict.fromkeys(names.split(), _TEXT)


SCHEMAS = {
    "people": _string_fields("id first_name last_name profession date_of_birth address")
    | _LANDED_AT_FIELD,
    "automobiles": _string_fields("person_id license_plate vin color year")
    | _LANDED_AT_FIELD,
    "speeding_tickets": {"ticket_id": pa.int64()}
    | _string_fields("license_plate officer_id ticket_time")
    | {"school_zone_ind": _FLAG, "work_zone_ind": _FLAG}
    | {"speed_limit": _INT, "recorded_speed": _INT, "remarks": _TEXT}
    | _LANDED_AT_FIELD,
    "landing_files": {"file_name": _TEXT} | _LANDED_AT_FIELD | {"content": _TEXT},
    "delivery_archives": {"archive_name": _TEXT}
    | _LANDED_AT_FIELD
    | {"content": pa.binary()},
    "fee_schedules": {
        "rate_id": pa.int64(),
        "schedule_name": _TEXT,
        "valid_from": pa.date32(),
    }
    | dict.fromkeys(["base_fee", "school_fee", "work_fee", "both_fee"], _INT),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(output_dir: Path, **tables: list) -> str:
    """Write all six tables, leaving omitted ones empty. Rows are tuples or dicts with a subset of columns."""
    output_dir.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        rows = [
            (
                {"landed_at": parse_utc("2021-01-01"), **row}
                if isinstance(row, dict)
                else dict(zip(columns, row))
            )
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_files(output_dir: Path, files: dict[str, str | bytes]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        path = output_dir / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(output_dir)


def zipped(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality raw rows so that nulls, ties, duplicates and boundary values are common.

    Keys are skewed: one person ID, plate and ticket ID each account for about a third of their column.
    """
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def pick_skewed(hot_key, *other_keys):
        return hot_key if rng.random() < 1 / 3 else pick(*other_keys)

    def pick_person_id() -> str | None:
        return pick_skewed(
            "p1", None, "", " p2", "P2", "é", *(f"p{n}" for n in range(2, 30))
        )

    def pick_plate() -> str | None:
        edge_cases = (
            None,
            "",
            "  ",
            " AB-1 ",
            "ab-1",
            "AB1",
            "A B 1",
            "AB-2\t",
            "AB 3",
            "--",
        )
        return pick_skewed("AB-1", *edge_cases, *(f"AB-{n}" for n in range(2, 25)))

    dates = "2020-02-28 2020-02-29 2021-02-27 2021-02-28 2021-12-31 2022-01-01 2022-02-28 2022-03-01"
    dates += " 2022-12-31 2023-01-01 2023-06-15 2023-12-31 2024-01-01 2019-12-31 1969-12-31 2031-05-05"

    def pick_timestamp() -> datetime:
        offset = timedelta(
            hours=pick(0, 0, 1, 2, 4, 5, 9, 22, 23), seconds=pick(0, 0, 0, 1, 3599)
        )
        return parse_utc(pick(*dates.split())) + offset

    def pick_ticket_time() -> str | None:
        valid = pick_timestamp().strftime("%Y-%m-%d %H:%M:%S")
        malformed = (
            None,
            "",
            f"{valid} ",
            f"{valid}.5",
            f"{valid}\n",
            valid.replace(" ", "T"),
        )
        invalid = (
            "2021-02-29 08:00:00",
            "2021-03-01 24:00:00",
            "2021-3-1 8:00:00",
            valid[:10],
        )
        return pick(*malformed, *invalid) if rng.random() < 0.1 else valid

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        exact_duplicates = rng.sample(rows, len(rows) // 10)
        return (
            rows
            + exact_duplicates
            + [
                (*row[:-1], pick_timestamp())
                for row in rng.sample(rows, len(rows) // 10)
            ]
        )

    birth_dates = (
        "2004-02-29",
        "1992-02-29",
        "2002-03-01",
        "1980-02-28",
        "2022-02-28",
        "2040-01-01",
    )
    people = [
        (
            pick_person_id(),
            pick(
                None,
                "",
                " ",
                "Ana",
                " ANA ",
                "Anna",
                "Aña",
                "An",
                "Naa",
                "A",
                "B",
                "Ana\u00a0",
            ),
            pick(None, "", "Moss", " moss", "Møss"),
            pick(
                None,
                "",
                "Police Officer",
                " police officer ",
                "\tPolice Officer",
                "Baker",
            ),
            pick(
                None,
                "",
                "1990-02-30",
                "1990-2-3",
                "1980-02-28 ",
                *birth_dates,
                *birth_dates,
            ),
            pick(None, "1 Elm Row", '"Nook" | 2 Oak Way'),
            pick_timestamp(),
        )
        for _ in range(100)
    ]
    automobiles = [
        (
            pick(pick_person_id(), pick_person_id(), "nobody", f"q{rng.randrange(20)}"),
            pick(pick_plate(), pick_plate(), f"ZZ-{rng.randrange(60)}"),
            pick(
                None,
                "",
                " ",
                "AB-9",
                f"00{rng.randrange(90)}",
                f" 00{rng.randrange(90)}",
            ),
            pick(None, "", "red", " Red ", "blue"),
            pick(None, "", "2015", " 2015\t", "+15", "2015.0", "n/a", "2147483648"),
            pick_timestamp(),
        )
        for _ in range(100)
    ]
    tickets = [
        (
            pick_skewed(7, None, *range(100, 400, rng.randrange(1, 40))),
            pick_plate(),
            pick(pick_person_id(), pick_person_id(), pick_person_id(), "stranger"),
            pick_ticket_time(),
            pick(True, False, None),
            pick(True, False, None),
            pick(None, 20, 30, 55, -(2**31)),
            pick(None, 0, 35, 41, 60, 999),
            pick(None, None, "", " late\nnight 🚓"),
            pick_timestamp(),
        )
        for _ in range(700)
    ]
    schedules = [
        (1, "flat", date(1960, 1, 1), 34, 34, 34, 34),
        (2, "rising", date(2021, 2, 28), 10, 20, 40, 80),
        (3, "rising", date(2023, 1, 1), 11, 22, 44, 88),
        (4, "future", date(2050, 1, 1), 1, 1, 1, 1),
    ]
    return {
        "people": add_duplicates(people),
        "automobiles": add_duplicates(automobiles),
        "speeding_tickets": add_duplicates(tickets),
        "fee_schedules": schedules,
    }


HEADER = "id|first_name|last_name|profession|date_of_birth"

PERSON_LINES = [
    '"p1"|" Ada "|"Stone"|"Police officer"|"1980-01-15"',
    '"p2"|"Ben"|"Reed "|" POLICE OFFICER "|"1975-06-30"',
    '"p3"|"Cy"|"Lake"|"Baker"|"1990-02-28"',
    '"p4"|"Cy"|"Lake"||"1992-11-03"',
    '"p5"||"Moss"|"Retired police officer"|"1950-07-04"',
    '|"No"|"Key"|"Police Officer"|"1985-05-05"',
]
AUTOMOBILE_RECORDS = [
    ("p3", " AAA ", "001", "red", "2015"),
    ("p3", "BBB", "002", "blue", "2018"),
    ("p4", "CCC", "003", "grey", "2020"),
    ("p5", "CCC", "004", None, "2020"),
    ("p1", "DDD", "005", "black", ""),
    ("p9", "EEE", "006", "white", "2001"),
    (None, "FFF", "007", "green", "2010"),
    ("p2", None, "008", "red", "2011"),
]
TICKET_RECORDS = [
    (1, "AAA", "p1", "2021-12-01 08:00:00", True, True),
    (2, "AAA", "p1", "2021-12-31 23:59:59", True, False),
    (3, "BBB", "p1", "2022-01-01 00:00:00", False, " Yes"),
    (4, "CCC", "p2", "2022-01-15 12:00:00", 0, False),
    (5, "CCC", "p2", "2022-12-05 09:30:00", True, None),
    (6, "DDD", "p3", "2022-12-06 10:00:00", None, False),
    (7, " AAA", "p2", "2022-12-07 11:00:00"),
    (8, "EEE", "p1", None, False, False),
    (9, None, "p1", "2022-12-08 10:00:00", True, True),
    (10, "BBB", None, "2022-12-09 10:00:00", True, True),
]


def make_sample_files(batches: int = 1) -> dict[str, str]:
    """Build files small enough to verify by hand, distributing records round-robin across ``batches``."""

    def to_xml(record: tuple) -> str:
        fields = zip(SCHEMAS["automobiles"], record)
        children = (
            f"<{name}>{value}</{name}>" for name, value in fields if value is not None
        )
        return f"<automobile>{''.join(children)}</automobile>"

    files = {}
    for n in range(batches):
        elements = "\n".join(map(to_xml, AUTOMOBILE_RECORDS[n::batches]))
        tickets = [
            dict(zip(SCHEMAS["speeding_tickets"], row))
            for row in TICKET_RECORDS[n::batches]
        ]
        files[f"b_people_{n}.csv"] = "\n".join([HEADER, *PERSON_LINES[n::batches]])
        files[f"b_automobiles_{n}.xml"] = f"<automobiles>{elements}</automobiles>"
        files[f"b_speeding_tickets_{n}.json"] = json.dumps(
            {"speeding_tickets": tickets}, indent=n
        )
    return files


SAMPLE_ANSWERS = [
    ("Q1", 1, "p1", "Ada Stone", 4),
    ("Q2", 1, "2022-12", "2022-12", 3),
    ("Q2", 2, "2021-12", "2021-12", 2),
    ("Q2", 3, "2022-01", "2022-01", 2),
    ("Q3", 1, "p3", "Cy Lake", 240),
    ("Q3", 2, "p4", "Cy Lake", 90),
    ("Q3", 3, "p5", "Moss", 90),
    ("Q3", 4, "p1", "Ada Stone", 30),
]
