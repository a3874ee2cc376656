"""Compare the file format readers with Python's parsers. All inputs, valid or malformed, are synthetic."""

import json
import random

import pytest

from tests import plain
from tests.compare import assert_rows_equal
from tests.samples import HEADER, parse_utc, write_files
from ticketlake.plans.bronze import validate_files, parse_files
from ticketlake.sources.entities import AUTOMOBILES, PEOPLE, TICKETS
from ticketlake.sources.landing import PackedFiles, read_landing

CSV_TEXTS = [
    "",
    "\n\n",
    HEADER,
    f"\r\n  \n{HEADER}\r\n\r\np1|a|b|c|d\r\n \r\n",
    '"id"|"first_name"|"last_name"|"profession"|"date_of_birth"|"address"\n"007"|" a "|""||"x|y"|z',
    f'{HEADER}|age|address\np1|"q""r"|""""|"a\\"|#|41|"""Nook"", 2 | Oak"\n#p2\n|||\n1|2|3|4|5|6|7|8|9',
    f"{HEADER}\np1|a|b|c|d|beyond the header\n{HEADER}\n\t\np2|é\u2028x|🚓|null|NULL",
    "id|last_name|first_name|profession|date_of_birth\np1|a|b|c|d",
    f"{HEADER.upper()}\np1|a|b|c|d",
    f"{HEADER}_at\np1|a|b|c|d",
    "id|first_name\np1|a",
    "p1|a|b|c|d",
]

_AUTOMOBILE_XML = "<automobile><vin>1</vin></automobile>"
XML_TEXTS = [
    "",
    " ",
    "<automobiles/>",
    '<?xml version="1.0"?>\n<!-- none today --><cars count="0" />\n',
    "<automobiles>\n</automobiles>",
    "<automobiles/><automobiles/>",
    "<automobiles/>junk",
    f"<fleet>{_AUTOMOBILE_XML}{_AUTOMOBILE_XML}</fleet>\n<!-- the </end> -->\n<?done yes?>",
    f"<a>{_AUTOMOBILE_XML}",
    f"<a>{_AUTOMOBILE_XML}</a",
    f"<a>{_AUTOMOBILE_XML}</b>",
    f"<a>{_AUTOMOBILE_XML}</a>junk",
    f"<a>{_AUTOMOBILE_XML}</a></a>",
    f"<a>{_AUTOMOBILE_XML}</a><a>{_AUTOMOBILE_XML}</a>",
    f' <?xml version="1.0"?><a>{_AUTOMOBILE_XML}</a>',
    f"<a><old>{_AUTOMOBILE_XML}</old>{_AUTOMOBILE_XML}<Automobile><vin>2</vin></Automobile><note>x</note>{_AUTOMOBILE_XML}</a>",
    f"<automobile>{_AUTOMOBILE_XML}</automobile>",
    _AUTOMOBILE_XML,
    "<a><automobile/><automobile> </automobile><automobile vin='1'>text</automobile></a>",
    "<a><automobile><vin> 007 </vin><vin>2</vin><color/><year></year></automobile></a>",
    "<a><automobile><vin/><color>x</color><vin>2</vin><year> \n</year></automobile></a>",
    "<a><automobile><VIN>no</VIN><vin k='v'>yes</vin><!-- c --><vintage>1</vintage></automobile></a>",
    "<a><automobile><color>a &amp; b &#233;<![CDATA[<raw>]]></color></automobile></a>",
    "<a><automobile><x><x><vin>no</vin></x><y/></x><vin>null</vin></automobile></a>",
    "<a><automobile><color>a & b</color></automobile></a>",
    "<a><automobile><color>&nbsp;</color></automobile></a>",
    "<a><automobile><color><![CDATA[<Color> x]]></color></automobile></a>",
    '<!DOCTYPE a [<!ENTITY r "red">]><a><automobile><color>dark &r;</color></automobile></a>',
    "<a><automobile><color>\ufffe</color></automobile></a>",
]


def _wrap_tickets_json(elements: str) -> str:
    return f'{{"speeding_tickets": [{elements}]}}'


JSON_TEXTS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    '{"status": "export failed"}',
    '{"speeding_tickets": null}',
    '{"speeding_tickets": {}}',
    '{"speeding_tickets": ""}',
    '{"speeding_tickets": 1.5}',
    '{"Speeding_Tickets": [{}]}',
    "{'speeding_tickets': []}",
    f"[{_wrap_tickets_json('{}')}]",
    *(
        _wrap_tickets_json("{}") + suffix
        for suffix in ("\n", " x", "{}", ", {}", "]", "]}", "}")
    ),
    *map(
        _wrap_tickets_json, ("", "null, {}", "1", '{}, "x"', '""', "[]", "true", "{},")
    ),
    *(
        _wrap_tickets_json(
            f'{{"recorded_speed"\n:\t{number} , "device": {{"id": [1.0]}}}}'
        )
        for number in "1.50 1e3 1E+400 -0 -0.0 0.0000001 12345678.5 01 -01 1. .5 +1 NaN 1.5x".split()
    ),
    _wrap_tickets_json(
        f'{{"ticket_id": {10**40}, "Remarks": "no", "school_zone_ind": false}}'
    ),
    _wrap_tickets_json(
        json.dumps(
            {"remarks": 'a": 1.50, "b\\', "license_plate": ": 2.50", "officer_id": ""}
        )
    ),
    _wrap_tickets_json(json.dumps({"remarks": " é\n🚓 " + 'x"' * 20_000})),
    _wrap_tickets_json('{"remarks": "raw\nbreak"}'),
    _wrap_tickets_json(
        '{"recorded_speed"' + " " * 100 + ': 1.50, "[": 2.50, "speed_limit": 2.50}'
    ),
    _wrap_tickets_json("{}") + ', {"end_of_file_mark": 1}',
    _wrap_tickets_json(
        ", ".join(['{"remarks": "a: 1.0"}'] * 20_000 + ['{"speed_limit": 1.0e0}'])
    ),
]


def _make_files(spark, entity, texts):
    files = [
        (entity.file_pattern.replace("*", str(n)), parse_utc("2022-01-01"), t)
        for n, t in enumerate(texts)
    ]
    return files, PackedFiles(
        spark.createDataFrame(
            files, "file_name string, landed_at timestamp, content string"
        )
    )


def assert_matches_reference_parser(spark, entity, texts, landing_dir=None):
    files, landing = _make_files(spark, entity, texts)
    if landing_dir:
        landing = read_landing(
            spark, write_files(landing_dir, {name: text for name, _, text in files})
        )
    parsed = entity.read(landing)
    assert parsed.files.count() == len(files)
    actual = {
        row.file_name: []
        for row in parsed.files.filter("records IS NOT NULL").collect()
    }
    for name, *values in parsed.records.select("file_name", *entity.fields()).collect():
        actual[name].append(values)
    for name, _, text in files:
        records = plain.parse(entity, text)
        expected = records and [
            [record.get(column) for column in entity.columns] for record in records
        ]
        assert actual.get(name) == expected, text[:300]


@pytest.mark.parametrize(
    ("entity", "texts"),
    [(PEOPLE, CSV_TEXTS), (AUTOMOBILES, XML_TEXTS), (TICKETS, JSON_TEXTS)],
    ids=["csv", "xml", "json"],
)
def test_edge_cases(spark, tmp_path, entity, texts):
    assert_matches_reference_parser(spark, entity, texts)
    assert_matches_reference_parser(spark, entity, texts, tmp_path)


@pytest.mark.parametrize(
    ("entity", "text"),
    [
        (
            AUTOMOBILES,
            f"<a>\n <automobile k='v'><color>a&amp;b</color><year/></automobile>{_AUTOMOBILE_XML}</a>",
        ),
        (
            TICKETS,
            _wrap_tickets_json(
                '{"speed_limit": -10.50e1, "remarks": "a\\": 1.0"}, null, {"x": [true]}'
            ),
        ),
    ],
    ids=["xml", "json"],
)
def test_truncated_and_corrupted_input_matches_reference(spark, entity, text):
    positions = range(len(text))
    corrupted = [text[:pos] for pos in positions] + [text[pos:] for pos in positions]
    corrupted += [text[:pos] + text[pos + 1 :] for pos in positions]
    corrupted += [text[: pos + 1] + text[pos:] for pos in positions]
    assert_matches_reference_parser(spark, entity, corrupted)


def test_random_csv_values_round_trip(spark):
    rng = random.Random(3)
    people = [
        tuple(
            "".join(rng.choices('ab |"\\,é', k=rng.randrange(5)))
            for _ in PEOPLE.columns
        )
        for _ in range(2000)
    ]

    def format_field(value: str) -> str:
        needs_quotes = "|" in value or '"' in value or rng.random() < 0.5
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    text = "\n".join(
        [f"{HEADER}|address", *("|".join(map(format_field, row)) for row in people)]
    )
    _, landing = _make_files(spark, PEOPLE, [text])
    assert_rows_equal(
        PEOPLE.rows(landing).drop("landed_at"),
        [[v or None for v in row] for row in people],
    )


def test_requires_utf8_with_optional_bom(spark, tmp_path):
    text = f"{HEADER}\né|a|b|c|d"
    files = [
        ("a_people_1.csv", text.encode("utf-8-sig")),
        ("a_people_2.csv", text.encode("latin-1")),
    ]
    packed_df = spark.createDataFrame(
        files, "file_name string, content binary"
    ).selectExpr("*", "now() AS landed_at")
    for landing in (
        PackedFiles(packed_df),
        read_landing(spark, write_files(tmp_path, dict(files))),
    ):
        validated_df = validate_files(parse_files(spark, landing, [PEOPLE]))
        assert_rows_equal(
            validated_df.select("status", "records"), [("ok", 1), ("broken", 0)]
        )


def test_delimited_fields_preserve_special_characters(spark):
    rng = random.Random(5)
    alphabet = " \t\r\x00|\"\\#',aé\ufeff\uffff🚓"
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(5)]
        for _ in range(3000)
    ]

    def format_field(value: str) -> str:
        needs_quotes = {"|", '"'} & set(value) or value.endswith("\r")
        return (
            '"' + value.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else value
        )

    lines = ["|".join(map(format_field, row)) for row in rows]
    lines[0] += "|surplus" * 30_000
    file = ("a_people_1.csv", parse_utc("2020-01-01"), "\n".join([HEADER, *lines]))
    landing = PackedFiles(
        spark.createDataFrame(
            [file], "file_name string, landed_at timestamp, content string"
        )
    )
    actual_df = PEOPLE.rows(landing).select(*PEOPLE.columns[:5])
    assert_rows_equal(
        actual_df, [tuple(value or None for value in row) for row in rows]
    )
