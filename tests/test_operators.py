"""Compare operators with brute-force implementations on random rows with a hot key, nulls and ties."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.metrics import collect_shuffle_metrics
from tests.plain import find_connected_components
from tests.samples import parse_utc
from ticketlake.operators.components import connected_components
from ticketlake.operators.joins import frequent_values, join_salted, skew_join
from ticketlake.operators.sessions import merge_spans, aggregate_slot_spans
from ticketlake.operators.spelling import edit_signatures
from ticketlake.operators.timeline import (
    running_totals,
    totals_as_of,
    build_validity_intervals,
)


def _generate_events(spark, seed: int, num_rows: int, values: list, value_ddl: str):
    rng = random.Random(seed)
    rows = [
        (
            rng.choice("aaabbcde"),
            parse_utc("1969-12-29") + timedelta(minutes=30 * rng.randrange(300)),
            rng.choice(values),
        )
        for _ in range(num_rows)
    ]
    return rows, spark.createDataFrame(rows, f"key string, time timestamp, {value_ddl}")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_and_salted_joins_match_standard_join(spark, how):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 400)
    skewed_df = spark.range(3000).withColumn("key", join_key)
    lookup_df = spark.range(-1, 200).select(
        nullif("id", lit(-1)).alias("key"), col("id").alias("v")
    )
    expected = collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how).select("id", "key", "v")
    )
    hot_keys = frequent_values(skewed_df, ["key"])
    assert 0 in hot_keys["key"] and len(hot_keys["key"]) <= 100
    assert_rows_equal(skew_join(skewed_df, lookup_df, "key", how), expected)
    assert_rows_equal(
        join_salted(skewed_df, lookup_df, "key", hot_keys, how).select(
            "id", "key", "v"
        ),
        expected,
    )


def test_sessionization_is_independent_of_batching(spark):
    rows, events_df = _generate_events(spark, 1, 600, [1, 2, 3], "batch int")
    expected = []
    for key, time, _ in sorted(rows):
        if (
            expected
            and expected[-1][0] == key
            and time - expected[-1][2] <= timedelta(hours=2)
        ):
            expected[-1][2:] = time, expected[-1][3] + 1
        else:
            expected.append([key, time, time, 1])
    first_spans_df, second_spans_df = (
        aggregate_slot_spans(
            events_df.filter(predicate), "key", "time", 7200, F.count("*").alias("n")
        )
        for predicate in ("batch = 1", "batch > 1")
    )
    assert_rows_equal(
        merge_spans(first_spans_df.union(second_spans_df), "key", 7200), expected
    )


@pytest.mark.parametrize("changes", [8, 300])
def test_totals_as_of(spark, changes):
    rows, events_df = _generate_events(spark, 2, 600, [1, 10], "amount int")
    history, states_df = _generate_events(
        spark, 3, changes, list("pqrs"), "state string"
    )
    expected = Counter()
    for key, time, amount in rows:
        prior_states = [
            (ts, state) for k, ts, state in history if k == key and ts <= time
        ]
        expected[max(prior_states)[1] if prior_states else None] += amount
    assert_rows_equal(
        totals_as_of(events_df, states_df, "key", "time", "state", ["amount"]),
        expected.items(),
    )


def test_totals_as_of_sorts_only_events_between_state_changes(spark):
    days = [parse_utc("2021-01-01") + timedelta(n) for n in range(100)]
    rows = [
        (key, day, 1)
        for key in ("kept", "sold", "unknown", None)
        for day in (*days, None)
    ]
    history = [
        ("kept", days[10], "p"),
        ("kept", days[10], "q"),
        ("sold", days[20], "r"),
        ("sold", days[25], "s"),
    ]
    events_df = spark.createDataFrame(rows, "key string, time timestamp, amount int")
    states_df = spark.createDataFrame(
        [*history, ("kept", days[50], None)], "key string, time timestamp, state string"
    )
    totals_df = totals_as_of(events_df, states_df, "key", "time", "state", ["amount"])
    assert_rows_equal(totals_df, [("q", 90), ("r", 5), ("s", 75), (None, 234)])
    assert [
        count for keys, count in collect_shuffle_metrics(totals_df) if "_day" in keys
    ] == [6]


def test_running_totals(spark):
    rows, events_df = _generate_events(spark, 4, 400, [None, 1, 10], "amount int")
    expected = {
        (
            key,
            time,
            sum(amount or 0 for k, ts, amount in rows if k == key and ts < time),
            sum(amount or 0 for k, _, amount in rows if k == key),
        )
        for key, time, _ in rows
    }
    assert_rows_equal(running_totals(events_df, "key", "time", ["amount"]), expected)


@pytest.mark.parametrize(
    "values", [["x", "y", None], ["x"] * 12 + [None]], ids=["busy", "steady"]
)
def test_validity_intervals_merge_consecutive_equal_values(spark, values):
    rows, events_df = _generate_events(spark, 5, 400, values, "value string")
    max_values = {
        (key, time): v
        for key, time, v in sorted(rows, key=lambda r: (*r[:2], r[2] or ""))
    }
    interval_starts = [
        next(run)
        for _, run in groupby(max_values.items(), lambda item: (item[0][0], item[1]))
    ]
    expected = [
        (
            key,
            time,
            min(
                (t for (k, t), _ in interval_starts if k == key and t > time),
                default=None,
            ),
            value,
        )
        for (key, time), value in interval_starts
    ]
    assert_rows_equal(
        build_validity_intervals(events_df, "key", "time", "value"), expected
    )


def test_edit_signatures_overlap_iff_edit_distance_is_at_most_one(spark):
    texts = [
        "".join(letters)
        for size in range(5)
        for letters in product("aé🚓", repeat=size)
    ]
    df = spark.createDataFrame(list(zip(texts)), "text string")
    signatures = {
        text: set(values)
        for text, values in df.select("*", edit_signatures(df.text)).collect()
    }

    def is_within_one_edit(a: str, b: str) -> bool:
        while a and b and a[0] == b[0]:
            a, b = a[1:], b[1:]
        return bool({a, a[1:]} & {b, b[1:]})

    assert all(
        bool(signatures[a] & signatures[b]) == is_within_one_edit(a, b)
        for a in texts
        for b in texts
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain_edges = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(400)]
    star_edges = [("hub", f"é{n}") for n in range(300)]
    random_edges = [
        (str(rng.randrange(400)), str(rng.randrange(400))) for _ in range(200)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *chain_edges[:5],
        ("alone", "alone"),
    ]
    actual_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert_rows_equal(
        actual_df,
        find_connected_components(edge for edge in edges if edge[0] != edge[1]).items(),
    )
