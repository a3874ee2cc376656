"""Compare landing file queries with a pure-Python reference. All files created here are synthetic."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from tests import plain, samples
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import HEADER, parse_utc
from ticketlake.plans.deliveries import union_deliveries
from ticketlake.quality import files as audits
from ticketlake.sources.entities import AUTOMOBILES, ENTITIES, PEOPLE, TICKETS
from ticketlake.trace import cleaning, reading


@pytest.fixture(scope="module")
def landed(medium_dir) -> list[tuple]:
    return plain.table(medium_dir, "landing_files")


def test_landing_file_audit(spark, medium_dir, landed):
    expected, first_file_by_content = [], {}
    for file in sorted(landed, key=lambda file: (file[1], file[0])):
        name, _, text = file
        entity = next(
            (
                candidate
                for candidate in ENTITIES
                if plain.filter_entity_files(candidate, [file])
            ),
            None,
        )
        if entity is None:
            expected.append((name, None, "ignored", None, None))
        elif records := plain.parse(entity, text):
            expected.append(
                (name, entity.name, "ok", len(records), first_file_by_content.get(text))
            )
            first_file_by_content.setdefault(text, name)
        else:
            expected.append(
                (name, entity.name, "broken" if records is None else "empty", 0, None)
            )
    assert any(row[-1] for row in expected)
    assert_rows_equal(audits.landing_file_audit(spark, medium_dir), expected)


def test_single_incompatible_value_widens_inferred_type(spark, lake, tmp_path):
    columns = {
        "small": ("+1", "-2147483648", "int"),
        "large": ("1", "2147483648", "bigint"),
        "huge": ("1", "9223372036854775808", "double"),
        "real": ("1e3", "-.5", "double"),
        "day": ("2020-02-29", "", "date"),
        "moment": ("2020-02-29", "2020-02-29 10:00:00", "timestamp"),
        "flag": ("TRUE", "false", "boolean"),
        "padded": ("1", "2 ", "string"),
        "word": ("true", "yes", "string"),
        "unreal": ("2020-02-29", "2021-02-29", "string"),
        "nan": ("1.5", "NaN", "string"),
        "unused": ("", "", "string"),
        "weight(kg)": ("70", "81", "int"),
    }
    header = "|".join([HEADER, *columns])
    files = {
        f"a_people_{n}.csv": f"{header}\n|||||"
        + "|".join(case[n] for case in columns.values())
        for n in (0, 1)
    }
    files |= {
        "a_people_2.csv": f"{HEADER}|header_only",
        "a_people_3.csv": "broken|header\n1|2",
    }
    actual_df = audits.people_column_types(
        spark, samples.write_files(tmp_path / "in", files), lake.root
    )

    expected = [
        (name, data_type, bool(a) + bool(b))
        for name, (a, b, data_type) in columns.items()
    ]
    assert_rows_equal(
        actual_df,
        expected
        + [(name, "string", 0) for name in [*HEADER.split("|"), "header_only"]],
    )
    assert_rows_equal(
        lake.read(audits.TYPED_PEOPLE_TABLE).select(
            "small", "real", "day", "moment", "flag", "weight(kg)"
        ),
        [
            (1, 1000.0, date(2020, 2, 29), datetime(2020, 2, 29), True, 70),
            (-(2**31), -0.5, None, datetime(2020, 2, 29, 10), False, 81),
        ],
    )


def _json_type(value) -> str:
    if isinstance(value, plain.RawJsonNumber):
        return "integer" if value.lstrip("-").isdigit() else "decimal"
    return {str: "string", bool: "boolean", dict: "object", list: "array"}.get(
        type(value), "null"
    )


def test_ticket_field_types(spark, tmp_path, landed):
    values = [
        '"1"',
        '"true"',
        '"{"',
        '""',
        "-0",
        "1.0",
        "1e2",
        "1E999",
        str(10**50),
        "[]",
        "{}",
        "null",
    ]
    objects = ", ".join(
        f'{{"v": {value}, "V ": {value}, "a\\" b": 1, "": 1}}' for value in values
    )
    envelope = f'{{"speeding_tickets": [{objects}]}}'
    files = [*landed, ("x_speeding_tickets_1.json", parse_utc("2019-01-01"), envelope)]
    occurrences = defaultdict(list)
    for name, landed_at, text in plain.filter_entity_files(TICKETS, files):
        for ticket in filter(None, plain.parse_ticket_objects(text) or []):
            for field, value in ticket.items():
                occurrences[field, _json_type(value)].append((landed_at, name))
    expected = [
        (*key, len(entries), len(set(entries)), min(entries)[0])
        for key, entries in occurrences.items()
    ]
    data_dir = samples.write_tables(tmp_path, landing_files=files)
    assert_rows_equal(audits.ticket_field_types(spark, data_dir), expected)


def test_union_deliveries(spark, medium_dir, landed):
    sources = {
        "stored": plain.table(medium_dir, "speeding_tickets"),
        "loose": plain.parse_typed_tickets(landed),
        "zipped": plain.parse_typed_tickets(plain.unzipped_files(medium_dir)),
    }
    expected = [(source, *row[:6]) for source, rows in sources.items() for row in rows]
    assert_rows_equal(union_deliveries(spark, medium_dir), expected)


def _parse_rows_with_file_name(entity, files) -> list[tuple]:
    return [
        (file[0], *row[:-1]) for file in files for row in plain.rows(entity, [file])
    ]


def test_record_views_include_source_file_name(spark, medium_dir, landed):
    assert_rows_equal(
        reading.scan_csv(spark, medium_dir), _parse_rows_with_file_name(PEOPLE, landed)
    )
    assert_rows_equal(
        reading.scan_xml(spark, medium_dir),
        _parse_rows_with_file_name(AUTOMOBILES, landed),
    )
    assert_rows_equal(
        reading.flatten_struct(spark, medium_dir),
        _parse_rows_with_file_name(TICKETS, landed),
    )
    all_files = landed + plain.unzipped_files(medium_dir)
    assert_rows_equal(
        reading.union_batches(spark, medium_dir),
        _parse_rows_with_file_name(AUTOMOBILES, all_files),
    )


def test_file_views_match_reference(spark, medium_dir, landed):
    matched_files = [
        (e.name, f[0], len(f[2].encode()))
        for e in ENTITIES
        for f in plain.filter_entity_files(e, landed)
    ]
    assert_rows_equal(reading.scan_by_pattern(spark, medium_dir), matched_files)

    parsed = {
        name: plain.parse_ticket_objects(text) or []
        for name, _, text in plain.filter_entity_files(TICKETS, landed)
    }
    record_counts_df = reading.scan_json(spark, medium_dir).select(
        "file_name", "records"
    )
    assert_rows_equal(
        record_counts_df, [(name, len(tickets)) for name, tickets in parsed.items()]
    )
    exploded_rows = collect_sorted_rows(reading.explode_records(spark, medium_dir))
    assert len(exploded_rows) == sum(map(len, parsed.values()))
    tickets_by_file = {
        name: json.loads(text)["speeding_tickets"]
        for name, _, text in landed
        if parsed.get(name)
    }
    assert all(
        json.loads(text or "null") == tickets_by_file[name][pos]
        for name, pos, text in exploded_rows
    )

    archives_df = reading.scan_archives(spark, medium_dir).filter("files > 0")
    member_counts = Counter(member[0] for member in plain.members(medium_dir))
    assert_rows_equal(
        archives_df.select("archive_name", "files"), member_counts.items()
    )


def test_schema_inference_and_boolean_cast_views(spark, medium_dir, landed):
    typed_df = reading.scan_csv_inferred(spark, medium_dir)
    assert dict(typed_df.dtypes)["height_m"] == "double"
    assert typed_df.count() == len(plain.rows(PEOPLE, landed))

    flag_counts = Counter(
        row[4:6] for row in plain.rows(TICKETS, landed) if None not in row[1:3]
    )
    expected = [
        (*raw_flags, *map(plain.flag, raw_flags), count)
        for raw_flags, count in flag_counts.items()
    ]
    assert_rows_equal(cleaning.cast_boolean(spark, medium_dir), expected)
