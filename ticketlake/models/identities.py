"""Entity resolution: find the person ids that belong to the same citizen.

Two records are linked when they match under a ``MatchRule`` and the match is far more likely for
records of one citizen than by chance. Both sides of those odds are estimated from the person
records themselves:

- the duplicate id rate, from ids that match on every attribute;
- each attribute's change rate, from ids with more than one record;
- the probability of a chance match, from how many people share the attribute values.

A shared rare name and birth date therefore link two ids, while a common name or a placeholder date
does not, and matching gets stricter as the dataset grows. There is no pairwise comparison: each
qualifying record emits its rule's match tokens, and ids that share tokens, directly or transitively,
resolve to one citizen.
"""

from dataclasses import dataclass
from functools import reduce
from math import prod
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    struct,
    trim,
    unhex,
    upper,
    when,
)

from ticketlake.operators.components import group_by_shared_tokens
from ticketlake.operators.joins import skew_join
from ticketlake.operators.spelling import edit_signatures
from ticketlake.plans.billing import MEASURES, plate_totals, sum_measures
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.tables import Lakehouse
from ticketlake.workspace import materialize, run_concurrently

IDENTITIES_TABLE = "report/person_identities"
MATCH_ATTRIBUTES = ("first_name", "last_name", "date_of_birth", "address")
MIN_ODDS = 4.0

# A small dataset contains only a few of the possible birth dates. Add-one smoothing over a
# lifetime of days avoids overestimating their frequency.
_PRIOR_CARDINALITIES = {"date_of_birth": 80 * 365}


@dataclass(frozen=True)
class MatchRule:
    """A rule that blocks records on the ``crowd`` attributes and also requires a match on ``clue``.

    ``changed`` lists the attributes that may differ. ``misspelt`` names a blocking attribute that
    only has to match within an edit distance of one.
    """

    crowd: tuple[str, ...]
    clue: str
    changed: tuple[str, ...] = ()
    misspelt: str | None = None

    @property
    def exact(self) -> set[str]:
        """The attributes that must match exactly."""
        return {self.clue, *self.crowd} - {self.misspelt}

    def applies(self) -> Column:
        """Return a condition that checks that every attribute the rule compares is non-null."""
        return reduce(
            and_, (col(name).isNotNull() for name in (self.clue, *self.crowd))
        )


_FIRST, _LAST, _BIRTH, _ADDRESS = MATCH_ATTRIBUTES
RULES = (
    MatchRule((_FIRST, _LAST, _ADDRESS), _BIRTH, misspelt=_FIRST),
    MatchRule((_FIRST, _LAST, _ADDRESS), _BIRTH, misspelt=_LAST),
    MatchRule((_FIRST, _LAST), _BIRTH, changed=(_ADDRESS,), misspelt=_FIRST),
    MatchRule((_FIRST, _LAST), _BIRTH, changed=(_ADDRESS,), misspelt=_LAST),
    MatchRule((_FIRST, _ADDRESS), _BIRTH, changed=(_LAST,), misspelt=_FIRST),
    MatchRule((_LAST, _ADDRESS), _FIRST, changed=(_BIRTH,)),
)


@dataclass(frozen=True)
class MatchRates:
    """Record count, duplicate id rate and attribute change rates; see the module docstring."""

    records: int
    second_id: float
    change: dict[str, float]

    def prior(self, rule: MatchRule) -> float:
        return self.second_id * prod(self.change[name] for name in rule.changed)


def _normalize_id(column: str) -> Column:
    """Trim and lowercase an id, so ids that differ only in padding or case compare equal."""
    return lower(trim(column))


def _normalize_records(people: DataFrame) -> DataFrame:
    """Uppercase attributes, strip non-alphanumerics and deduplicate. Blank attributes become null."""
    normalized_cols = (
        nullif(
            regexp_replace(upper(col(name).cast("string")), r"[^\p{L}\p{N}]", ""),
            lit(""),
        ).alias(name)
        for name in MATCH_ATTRIBUTES
    )
    return (
        people.select(_normalize_id("id").alias("id"), *normalized_cols)
        .filter(col("id") != "")
        .distinct()
    )


def estimate_match_rates(records: DataFrame) -> MatchRates:
    """Estimate the match rates, with a weak 1% prior for datasets with no duplicates or changes."""
    id_stats = records.groupBy("id").agg(
        count("*").alias("records"),
        *((F.min(name) < F.max(name)).alias(name) for name in MATCH_ATTRIBUTES),
    )
    revisions = id_stats.agg(
        *sum_measures("records"),
        count_if(col("records") > 1).alias("revised"),
        *(count_if(name).alias(name) for name in MATCH_ATTRIBUTES),
    )
    duplicates = (
        records.dropna()
        .groupBy(*MATCH_ATTRIBUTES)
        .count()
        .filter("count > 1")
        .agg(*sum_measures("count"))
    )
    counts, (duplicate_count,) = run_concurrently(
        records.sparkSession, lambda df: df.first(), [revisions, duplicates]
    )
    return MatchRates(
        records=counts["records"],
        second_id=(duplicate_count + 1) / (counts["records"] + 100),
        change={
            name: (counts[name] + 0.1) / (counts["revised"] + 10)
            for name in MATCH_ATTRIBUTES
        },
    )


def _hash_attributes(*attributes: str) -> Column:
    """Return a 128-bit hash of the attribute values, or null if any of them is null."""
    parts = (
        part for name in sorted(attributes) for part in (lit(f"|{name}="), col(name))
    )
    return unhex(md5(concat(*parts)))


def _is_in_block(*attributes: str) -> Column:
    """Return a condition that checks whether any rule grouping by these attributes applies to a record."""
    block_rules = (
        rule
        for rule in RULES
        if set(attributes) in (rule.exact, set(rule.crowd), {rule.clue})
    )
    return reduce(or_, (rule.applies() for rule in block_rules))


def _meets_min_odds(prior: Column, other_id_count: Column, min_odds: float) -> Column:
    expected_chance_matches = other_id_count * (col("clue_ids") - 1) / col("population")
    return prior >= min_odds * expected_chance_matches


def _shared(candidates: DataFrame, *keys: str) -> DataFrame:
    """Keep the candidates that share their ``keys`` with at least one other id."""
    key_window = Window.partitionBy(*keys)
    return candidates.withColumn(
        "_shared", F.min("id").over(key_window) < F.max("id").over(key_window)
    ).filter("_shared")


def _find_matches(
    records: DataFrame, rates: MatchRates, match_col: str, min_odds: float
) -> DataFrame:
    """Return candidate matches and their shared ``signatures`` for rules whose ``clue`` is ``match_col``.

    Matching records have the same ``match_col`` value, so one shuffle on it serves all these rules and
    their spelling variants. Values too common to link ids are filtered out first to bound group sizes.
    """
    rules = [rule for rule in RULES if rule.clue == match_col]
    eligible_records = records.filter(_is_in_block(match_col))
    selective_values = (
        eligible_records.groupBy(match_col)
        .agg(count_distinct("id").alias("clue_ids"))
        .withColumn(
            "population", lit(rates.records + _PRIOR_CARDINALITIES.get(match_col, 0))
        )
        .filter(
            (col("clue_ids") > 1)
            & _meets_min_odds(lit(max(map(rates.prior, rules))), lit(1), min_odds)
        )
    )

    def build_candidate(rule: MatchRule) -> Column:
        return struct(
            _hash_attributes(*rule.exact).alias("exact"),
            _hash_attributes(*rule.crowd).alias("crowd"),
            (col(rule.misspelt) if rule.misspelt else lit("")).alias("spelling"),
            lit(rates.prior(rule)).alias("prior"),
        )

    # Set the partition count explicitly: AQE would size partitions before the records are exploded.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = (
        skew_join(eligible_records, materialize(selective_values, "clues"), match_col)
        .repartition(num_partitions, match_col)
        .select(
            "id",
            match_col,
            "clue_ids",
            "population",
            inline(array(*map(build_candidate, rules))),
        )
        .dropna()
    )
    signatures = _shared(candidates, "exact", match_col).withColumn(
        "signature", explode(edit_signatures(col("spelling")))
    )
    return (
        _shared(signatures, "signature", "exact", match_col)
        .groupBy("exact", "id", match_col, "crowd", "prior", "clue_ids", "population")
        .agg(collect_set("signature").alias("signatures"))
        .drop(match_col)
    )


def build_match_tokens(
    records: DataFrame, rates: MatchRates, min_odds: float = MIN_ODDS
) -> DataFrame:
    """Return ``(id, token)`` rows, where ids that share a token probably belong to one citizen."""
    candidate_dfs = (
        _find_matches(records, rates, match_col, min_odds)
        for match_col in sorted({rule.clue for rule in RULES})
    )
    candidates = materialize(reduce(DataFrame.unionByName, candidate_dfs), "claims")

    block_keys = (
        when(_is_in_block(*cols), _hash_attributes(*cols))
        for cols in sorted({rule.crowd for rule in RULES})
    )
    block_members = records.select(
        "id", explode(array(*block_keys)).alias("crowd")
    ).dropna()
    block_sizes = (
        skew_join(block_members, candidates.select("crowd").distinct(), "crowd")
        .groupBy("crowd")
        .agg(count_distinct("id").alias("crowd_ids"))
    )
    other_id_count = greatest(col("crowd_ids") - 1, lit(1))
    matches = skew_join(candidates, block_sizes, "crowd").filter(
        _meets_min_odds(col("prior"), other_id_count, min_odds)
    )
    return (
        materialize(matches.select("id", "exact", "signatures"), "passed-claims")
        .withColumn("signature", explode("signatures"))
        .select("id", concat("exact", unhex(F.hex("signature"))).alias("token"))
    )


def resolve_citizen_ids(people: DataFrame, min_odds: float = MIN_ODDS) -> DataFrame:
    """Map each cleaned ``person_id`` to a ``citizen_id``, the smallest normalized id in its cluster."""
    records = materialize(_normalize_records(people), "person-records")
    clusters = group_by_shared_tokens(
        build_match_tokens(records, estimate_match_rates(records), min_odds),
        "id",
        "token",
    )
    ids = people.select(
        col("id").alias("person_id"), _normalize_id("id").alias("id")
    ).distinct()
    return ids.join(clusters, "id", "left").select(
        "person_id", coalesce("group_id", "id").alias("citizen_id")
    )


def person_identities(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Map every person id to its citizen id and write the result to ``report/person_identities``."""
    identities = resolve_citizen_ids(Dataset(spark, data_dir).people)
    return Lakehouse.at(spark, table_root).store(IDENTITIES_TABLE, identities)


def resolve_person_identities(
    spark: SparkSession, data_dir: str, table_root: str | None = None
) -> DataFrame:
    """Sum tickets and fees per citizen, across duplicate ids, typos, and address or name changes.

    A citizen is billed once for each ticket on a plate registered to any of their ids, and is
    reported under their most recently landed name.
    """
    data = Dataset(spark, data_dir)
    identities = person_identities(spark, data_dir, table_root)
    latest_name = F.max(struct("landed_at", "full_name")).alias("naming")
    citizens = (
        data.people.groupBy(col("id").alias("person_id"))
        .agg(latest_name)
        .join(identities, "person_id")
        .groupBy("citizen_id")
        .agg(F.max("naming")["full_name"].alias("full_name"), count("*").alias("ids"))
    )
    registrations = data.automobiles.select(
        "license_plate", _normalize_id("person_id").alias("id")
    )
    citizen_lookup = identities.select(
        _normalize_id("person_id").alias("id"), "citizen_id"
    ).distinct()
    citizen_plates = skew_join(registrations, citizen_lookup, "id").select(
        "citizen_id", "license_plate"
    )
    fees = (
        skew_join(
            citizen_plates.distinct(), plate_totals(data.tickets), "license_plate"
        )
        .groupBy("citizen_id")
        .agg(*sum_measures(*MEASURES))
    )
    return citizens.join(fees, "citizen_id", "left").fillna(0, list(MEASURES))
