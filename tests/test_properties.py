"""Tests for invariants that must hold for any input."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_sorted_rows
from ticketlake.plans import gold
from ticketlake.plans.cleaning import (
    clean_automobiles,
    clean_people,
    clean_tickets,
    drop_null_keys,
)
from ticketlake.plans.dataset import Dataset
from ticketlake.quality.rows import rejected_rows
from ticketlake.sources.entities import ENTITIES

IDS = st.sampled_from(["p1", "p1", "p2", "", None])
PLATES = st.sampled_from(["A", "A", " A", "", " ", None])
NAMES = st.sampled_from(["Ana", " Ana", "", None])
FLAGS = st.sampled_from([True, False, None])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    tickets=st.lists(st.tuples(PLATES, IDS, st.none(), FLAGS, FLAGS), min_size=10),
    automobiles=st.lists(st.tuples(IDS, PLATES, st.none()), min_size=5),
    people=st.lists(st.tuples(IDS, NAMES, NAMES, st.none(), st.none()), min_size=5),
)
def test_preaggregated_owner_fees_match_nested_loop_join(
    spark, tickets, automobiles, people
):
    expected = Counter()
    for plate, officer, _, school, work in tickets:
        for owner, registered_plate, _ in automobiles:
            for person, *names, _, _ in people:
                if None in (officer, owner, registered_plate) or (plate, owner) != (
                    registered_plate.strip(),
                    person,
                ):
                    continue
                full_name = " ".join(part.strip() for part in names if part is not None)
                expected[person, full_name] += (
                    30 * (2 if school else 1) * (2 if work else 1)
                )

    def create_df(rows: list, string_cols: str, *boolean_cols: str):
        columns = [f"{name} string" for name in string_cols.split()] + [
            f"{name} boolean" for name in boolean_cols
        ]
        return spark.createDataFrame(rows, ", ".join(columns))

    zone_cols = "school_zone_ind", "work_zone_ind"
    actual_df = gold.fees_by_owner(
        clean_tickets(
            create_df(tickets, "license_plate officer_id ticket_time", *zone_cols)
        ),
        clean_automobiles(create_df(automobiles, "person_id license_plate year")),
        clean_people(
            create_df(people, "id first_name last_name profession date_of_birth")
        ),
    )
    assert_rows_equal(actual_df, [(*owner, fees) for owner, fees in expected.items()])


def test_union_of_quarantined_and_valid_rows_equals_raw_rows(spark, lake, awkward_dir):
    rejected_rows(spark, awkward_dir, lake.root)
    for entity in ENTITIES:
        raw_df = Dataset(spark, awkward_dir).as_landed(entity)
        quarantined_df = lake.read(f"quarantine/{entity.name}")
        assert quarantined_df.filter("reason IS NULL").isEmpty()
        assert collect_sorted_rows(
            quarantined_df.drop("reason").union(drop_null_keys(raw_df, entity))
        ) == collect_sorted_rows(raw_df)
