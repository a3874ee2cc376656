"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key digest position document node size copies copy target weight tree signature bands piece ids length"
    " number pool shard frame votes draw features quality keep grade chances secrets payload offset row cell"
).split()

_SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo ré tü ña".split()
)
_FUNCTION_WORDS = "the of and to in a is that".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0]
        for word in words(rng, num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, a duplicate row and a duplicate ID."""
    rng = random.Random(first_id)
    duplicate_row = (first_id + 5, generate_text(rng, 40), "a")
    return [
        (first_id, None, "a"),
        (first_id + 1, "", "b"),
        (first_id + 2, " \t\n", "b"),
        (first_id + 3, "word", None),
        (first_id + 4, generate_text(rng, 120_000), "a"),
        duplicate_row,
        duplicate_row,
        (first_id + 5, generate_text(rng, 30), "b"),
        (None, generate_text(rng, 25), "a"),
        (None, None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with up to three partitions and a dummy column for each of ``CONFLICTING_COLUMNS``."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def find_python_operators(df: DataFrame) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [name for name in ("Python", "Pandas", "Arrow") if name in plan]
