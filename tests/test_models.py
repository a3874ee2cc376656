"""Compare approximations with exact results and evaluate models on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import plain, samples
from tests.compare import assert_rows_equal, connect, collect_sorted_rows
from ticketlake.models import clusters, forecast, identities, risk, sketches
from ticketlake.sql_specs import sql_spec


def _query_sql_spec(
    data_dir: str, select_list: str, spec_name: str, clauses: str = ""
) -> list[tuple]:
    return (
        connect(data_dir)
        .sql(f"SELECT {select_list} FROM ({sql_spec(spec_name)}) {clauses}")
        .fetchall()
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(params=["awkward_dir", "large_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_plates_are_within_five_percent(spark, any_dir):
    exact = {
        period: (tickets, plates)
        for period_expr in (
            "ticket_month_str",
            "ticket_month_str[:4]",
            "'all' || ticket_month_str[:0]",
        )
        for period, tickets, plates in _query_sql_spec(
            any_dir,
            f"{period_expr}, count(*), count(DISTINCT license_plate)",
            "dated_tickets",
            "GROUP BY 1",
        )
    }
    actual = collect_sorted_rows(sketches.approx_distinct_plates(spark, any_dir))
    assert {row[0]: row[1] for row in actual} == {
        period: row[0] for period, row in exact.items()
    }
    assert all(
        plates == pytest.approx(exact[period][1], rel=0.05, abs=2)
        for period, _, plates in actual
    )


def test_fee_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    totals = defaultdict(list)
    clauses = "WHERE ticket_year IS NOT NULL GROUP BY ticket_year, person_id"
    for year, fees in _query_sql_spec(
        any_dir, "ticket_year, sum(ticket_fee)", "billed_tickets", clauses
    ):
        totals[year].append(fees)
    actual = collect_sorted_rows(sketches.approx_owner_fee_quantiles(spark, any_dir))
    assert len(actual) == 5 * len(totals)
    for year, percentile, owner_count, fees in actual:
        assert owner_count == len(totals[year]) and fees in totals[year]
        min_rank = sum(t < fees for t in totals[year]) + 1
        max_rank = sum(t <= fees for t in totals[year])
        tolerance = 0.005 * owner_count + 1
        assert (
            min_rank - tolerance
            <= owner_count * percentile / 100
            <= max_rank + tolerance
        )


def test_monthly_trend_matches_least_squares_fit(spark, medium_dir):
    _, counts, fitted, _ = zip(
        *collect_sorted_rows(forecast.monthly_trend_fit(spark, medium_dir))
    )
    design_matrix = np.column_stack([np.tile(np.eye(12), (5, 1)), np.arange(60)])
    coefficients = np.linalg.lstsq(design_matrix[:48], np.array(counts[:48], float))[0]
    assert fitted == pytest.approx(design_matrix @ coefficients)


@pytest.mark.parametrize(
    ("folder", "bar"), [("small_dir", 1.25), ("medium_dir", 1), ("large_dir", 0.7)]
)
def test_daily_forecast_mae_relative_to_mean_baseline(spark, request, folder, bar):
    data_dir = request.getfixturevalue(folder)
    daily_counts = np.array(
        _query_sql_spec(data_dir, "tickets", "study_days", "ORDER BY ticket_date")
    )[:, 0]
    _, actual, predicted = zip(
        *collect_sorted_rows(forecast.daily_ticket_forecast(spark, data_dir))
    )
    assert list(actual) == list(daily_counts[-365:]) and min(predicted) >= 0
    baseline_mae = np.abs(daily_counts[-365:] - daily_counts[:-365].mean()).mean()
    assert np.abs(daily_counts[-365:] - predicted).mean() <= bar * baseline_mae


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_reoffence_risk_auc_and_calibration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual_df = risk.reoffence_risk(spark, data_dir)
    select_list = "license_plate, count(*) FILTER (ticket_year < 2023) AS n, bool_or(ticket_year = 2023)"
    assert_rows_equal(
        actual_df.drop("risk"),
        _query_sql_spec(
            data_dir, select_list, "dated_tickets", "GROUP BY 1 HAVING n > 0"
        ),
    )
    plates_pdf = actual_df.toArrow().to_pandas()
    baseline_auc = roc_auc(plates_pdf.prior_tickets, plates_pdf.reoffended)
    assert roc_auc(plates_pdf.risk, plates_pdf.reoffended) >= baseline_auc - 0.03
    assert plates_pdf.risk.mean() == pytest.approx(
        plates_pdf.reoffended.mean(), abs=0.1
    )


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_school_zone_estimates_auc_and_calibration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual_df = risk.school_zone_estimates(spark, data_dir)
    scoring_filter = "WHERE school_zone_ind IS NULL OR ticket_year >= 2023"
    expected = _query_sql_spec(
        data_dir,
        "ticket_id, ticket_time, school_zone_ind",
        "dated_tickets",
        scoring_filter,
    )
    assert_rows_equal(actual_df.drop("probability"), expected)
    labelled_pdf = actual_df.where("school_zone_ind IS NOT NULL").toArrow().to_pandas()
    assert roc_auc(labelled_pdf.probability, labelled_pdf.school_zone_ind) >= 0.75
    assert labelled_pdf.probability.mean() == pytest.approx(
        labelled_pdf.school_zone_ind.mean(), abs=0.05
    )


@pytest.mark.parametrize("model", [risk.reoffence_risk, risk.school_zone_estimates])
def test_edge_case_rows_get_valid_probabilities(spark, awkward_dir, model):
    predictions = collect_sorted_rows(model(spark, awkward_dir))
    assert predictions and all(0 <= row[-1] <= 1 for row in predictions)


def test_no_target_leakage_from_holdout_year(spark, small_dir, tmp_path):
    tickets = plain.table(small_dir, "speeding_tickets")
    train_rows = [row for row in tickets if (row[3] or "") < "2023"]
    flipped_rows = [
        (*row[:4], not row[4], *row[5:]) for row in tickets if (row[3] or "") >= "2023"
    ]
    train_only_dir = samples.write_tables(tmp_path / "cut", speeding_tickets=train_rows)
    flipped_labels_dir = samples.write_tables(
        tmp_path / "changed", speeding_tickets=train_rows + flipped_rows
    )
    for model, label_col, modified_dir in [
        (forecast.daily_ticket_forecast, "actual", train_only_dir),
        (risk.reoffence_risk, "reoffended", train_only_dir),
        (risk.school_zone_estimates, "school_zone_ind", flipped_labels_dir),
    ]:
        expected = collect_sorted_rows(model(spark, small_dir).drop(label_col))
        assert_rows_equal(model(spark, modified_dir).drop(label_col), expected)


def test_work_pattern_inertia_does_not_exceed_six_hour_block_baseline(spark, any_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for officer, hour in _query_sql_spec(
        any_dir, "officer_id, hour(ticket_time)", "dated_tickets"
    ):
        hourly_counts[officer][hour] += 1
    actual = collect_sorted_rows(clusters.officer_work_patterns(spark, any_dir))
    assert {row[:2] for row in actual} == {
        (k, v.sum()) for k, v in hourly_counts.items() if v.sum() >= 20
    }
    counts = np.array([hourly_counts[row[0]] for row in actual])
    shares = counts / counts.sum(axis=1, keepdims=True)

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            shares[labels == n].var(axis=0).sum() * (labels == n).sum()
            for n in set(labels)
        )

    labels = np.array([row[2] for row in actual])
    assert set(labels) <= {0, 1, 2, 3}
    assert compute_inertia(labels) <= compute_inertia(
        counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )


def test_ownership_clusters(spark, any_dir):
    owners_by_key, owners = defaultdict(set), set()
    for owner, plate, vin, *_ in plain.table(any_dir, "automobiles"):
        if owner and plate is not None:
            owners.add(owner)
            owners_by_key["plate", plate.strip(" ")].add(owner)
            owners_by_key["vin", (vin or "").strip(" ")].add(owner)
    components = plain.find_connected_components(
        group for (_, value), group in owners_by_key.items() if value
    )
    sizes = Counter(components.values())
    expected = [
        (owner, components.get(owner, owner), sizes[components.get(owner)] or 1)
        for owner in owners
    ]
    assert_rows_equal(clusters.ownership_clusters(spark, any_dir), expected)


def _generate_people_with_duplicates() -> tuple[list[dict], dict[str, str]]:
    """Return synthetic person records and a mapping from each duplicate ID to its original ID."""
    rng = random.Random(8)

    def generate_word() -> str:
        return "".join(rng.choices("abcdefghiklmnoprstuvy", k=7)).title()

    def generate_person() -> dict:
        birth_date = date(1940, 1, 1) + timedelta(rng.randrange(24_000))
        values = (
            generate_word(),
            generate_word(),
            birth_date.isoformat(),
            f"{rng.randrange(99)} {generate_word()} Row",
        )
        return dict(zip(identities.MATCH_ATTRIBUTES, values))

    mutations = [
        lambda row: {"address": row["address"].upper().replace(" ", ",  ")},
        lambda row: {"first_name": row["first_name"][:-1]},
        lambda row: {"last_name": f"{row['last_name']}e"},
        lambda row: {"address": f"1 {generate_word()} Way"},
        lambda row: {"address": None, "first_name": f"X{row['first_name'][1:]}"},
        lambda row: {"last_name": generate_word()},
    ]
    originals = [generate_person() | {"id": f"a{n:04d}"} for n in range(8000)]
    updates = [
        row | mutations[3 + 2 * (n % 2)](row)
        for n, row in enumerate(originals[1000:1300])
    ]
    duplicates = [
        row | mutations[n % 6](row) | {"id": f"b{n:04d}"}
        for n, row in enumerate(originals[:300])
    ]
    twins = [
        row | {"first_name": generate_word(), "id": f"t{row['id']}"}
        for row in originals[400:450]
    ]
    juniors = [
        row | {"date_of_birth": "2005-05-05", "id": f"j{row['id']}"}
        for row in originals[500:550]
    ]
    placeholder = {
        "first_name": "Pat",
        "last_name": "Doe",
        "date_of_birth": "1900-01-01",
    }
    placeholder_rows = [
        generate_person() | placeholder | {"id": f"u{n}"} for n in range(2000)
    ]
    expected_matches = {row["id"]: row["id"].replace("b", "a") for row in duplicates}
    return [
        *originals,
        *updates,
        *duplicates,
        *twins,
        *juniors,
        *placeholder_rows,
    ], expected_matches


def test_identity_resolution_merges_duplicates_but_not_relatives_or_placeholders(
    spark, lake, tmp_path
):
    people, expected_matches = _generate_people_with_duplicates()
    people += [people[7] | {"id": " A0007"}, people[7] | {"id": None}, {"id": ""}]
    registrations = [("a0007", "X"), ("b0007", "X"), ("b0007", "Y"), ("a0008", "Y")]
    data_dir = samples.write_tables(
        tmp_path / "data",
        people=people,
        automobiles=[
            {"person_id": owner, "license_plate": plate}
            for owner, plate in registrations
        ],
        speeding_tickets=[
            {"license_plate": plate, "officer_id": "o"} for plate in "XXYZ"
        ],
    )
    citizens_df = identities.resolve_person_identities(spark, data_dir, lake.root)
    billed_df = citizens_df.where("tickets > 0").drop("full_name")
    assert_rows_equal(billed_df, [("a0007", 3, 3, 90), ("a0008", 2, 1, 30)])

    matches = dict(
        collect_sorted_rows(
            lake.read(identities.IDENTITIES_TABLE).where("person_id != citizen_id")
        )
    )
    assert matches.pop(" A0007") == "a0007"
    assert matches.items() <= expected_matches.items()
    assert len(matches) >= 0.95 * len(expected_matches)


def test_records_without_fuzzy_matches_produce_no_tokens(spark):
    # These synthetic people share a first name and birth date; only the last two have similar surnames.
    surnames = [letter * 6 for letter in "ABCDEFGH"] + ["MILLER", "MILLAR"]
    rows = [
        (f"p{n}", "ANA", name, "19800101", f"{n}ROW") for n, name in enumerate(surnames)
    ]
    records_df = spark.createDataFrame(rows, ["id", *identities.MATCH_ATTRIBUTES])
    rates = identities.MatchRates(
        10**6, 0.01, dict.fromkeys(identities.MATCH_ATTRIBUTES, 0.5)
    )
    (first_id, token), *remaining_rows = collect_sorted_rows(
        identities.build_match_tokens(records_df, rates)
    )
    assert (first_id, remaining_rows) == ("p8", [("p9", token)])
