"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    find_python_operators,
)
from ticketlake.llm import queries
from ticketlake.llm.secret_scan import (
    CHARACTER_CLASSES,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)

SAMPLE_API_KEY = "Zk3vP9xQ2mL8wR5tY7uB1nC4aD6e"
SAMPLE_HEX_TOKEN = "d720805319a5f323fa112187331997c7863f0ec8"
ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    findings_df = scan_secrets(
        documents(spark, [(i, text, "a") for i, text in enumerate(texts)]), **options
    )
    return [list(map(tuple, row.secrets)) for row in sorted(findings_df.collect())]


def test_rules_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "toKen",
        "Passwd",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "ABCDEF",
        SAMPLE_HEX_TOKEN[:16],
        "x",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(80))), "a")
        for i in range(300)
    ]
    rows += [
        (300, "token=secret:abcdefgh", "a"),
        (301, f"é token={SAMPLE_HEX_TOKEN} " * 3000, "a"),
        *make_edge_case_rows(),
    ]
    findings_df = scan_secrets(documents(spark, rows))
    assert not find_python_operators(findings_df)
    rule_spans = [
        (row.doc_id, [tuple(s) for s in row.secrets if s.kind != "entropy"])
        for row in findings_df.collect()
    ]
    assert rule_spans == [(doc_id, reference_spans(text)) for doc_id, text, _ in rows]
    assert {span[0] for _, spans in rule_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: len(char_class.alphabet)
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng, window = random.Random(2), characters.window

    def entropy(text: str) -> float:
        return -sum(
            count / window * math.log2(count / window)
            for count in Counter(text).values()
        )

    texts = [
        "".join(rng.choices(characters.alphabet[-width:], k=window + width))
        for width in range(40)
    ]
    peaks_df = spark.createDataFrame(zip(texts), "text string").select(
        "text", peak_entropy(col("text"), characters)
    )
    assert_rows_equal(
        peaks_df,
        [
            (t, max(entropy(t[i : i + window]) for i in range(len(t) - window + 1)))
            for t in texts
        ],
    )


def test_entropy_detects_unknown_key_formats_even_when_padded(spark):
    padded_key = "z" * 200 + SAMPLE_API_KEY + "z" * 200
    assert collect_secret_spans(spark, [f"😀 {SAMPLE_API_KEY}.", padded_key]) == [
        [("entropy", 2, 30)],
        [("entropy", 0, 428)],
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "abcdefghijklmnopqrstuvwxyzABCDEF",
        f"sha256-{SAMPLE_API_KEY}",
        f"{SAMPLE_API_KEY}EXAMPLE",
    ]
    assert all(collect_secret_spans(spark, false_positives, allow_list=()))
    assert not any(
        collect_secret_spans(
            spark, [*false_positives, generate_text(random.Random(3), 5000)]
        )
    )
    assert collect_secret_spans(spark, [SAMPLE_HEX_TOKEN], allow_list=["."]) == [
        [("hex", 0, 40)]
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = documents(
        spark,
        [
            (1, f'é😀 token = "{SAMPLE_HEX_TOKEN}"\ufeff and {SAMPLE_API_KEY}', "a"),
            (2, f"{SAMPLE_API_KEY}\ufeff.", "a"),
            *make_edge_case_rows(),
        ],
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns and not find_python_operators(
        redacted_df
    )
    expected = [
        (1, 'é😀 [REDACTED]"\ufeff and [REDACTED]', "a"),
        (2, "[REDACTED]\ufeff.", "a"),
        *make_edge_case_rows(),
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text", "source"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )


def test_findings_match_reference_on_sample_corpus(spark, medium_dir):
    def build_expected_row(row) -> tuple:
        spans = reference_spans(row.text)
        counts = Counter(span[0] for span in spans)
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        return (
            row.doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    expected = map(
        build_expected_row, queries.read_table(spark, medium_dir, "documents").collect()
    )
    assert_rows_equal(
        queries.secret_findings(spark, medium_dir).drop("spans", "n_entropy"), expected
    )
