"""Referential integrity audits: orphaned keys, join fan-out and near-miss matches between tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    levenshtein,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    upper,
    when,
    xxhash64,
)

from ticketlake.functions.text import plate_core
from ticketlake.operators.joins import skew_join
from ticketlake.operators.spelling import edit_signatures
from ticketlake.plans.billing import (
    count_and_fees,
    count_officer_copies,
    count_person_copies,
    plate_totals,
    sum_measures,
)
from ticketlake.plans.cleaning import price_tickets
from ticketlake.plans.dataset import Dataset
from ticketlake.sources.entities import TICKETS
from ticketlake.workspace import materialize

_ROWS_PER_SALT = 32


def _count_rows_per_key(**key_dfs: DataFrame) -> DataFrame:
    """Count the rows per ``key_value`` in each single-column DataFrame.

    A union followed by one aggregation avoids a join and tolerates hot keys.
    """
    tagged_dfs = (
        df.toDF("key_value").withColumn("side", lit(name))
        for name, df in key_dfs.items()
    )
    counts = (count_if(col("side") == name).alias(name) for name in key_dfs)
    return reduce(DataFrame.union, tagged_dfs).groupBy("key_value").agg(*counts)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys: unknown or non-officer issuers, unknown plates and unknown owners."""
    dataset = Dataset(spark, data_dir)
    is_known = col("people") > 0
    is_officer = col("officers") > 0
    id_violations = _count_rows_per_key(
        issued=dataset.tickets.select("officer_id"),
        owned=dataset.automobiles.select("person_id"),
        people=dataset.people.select("id"),
        officers=dataset.people.filter("is_officer").select("id"),
    ).select(
        "key_value",
        when(~is_known, col("issued")).alias("unknown_issuer"),
        when(is_known & ~is_officer, col("issued")).alias("not_an_officer"),
        when(~is_known, col("owned")).alias("unknown_owner"),
    )
    plate_violations = _count_rows_per_key(
        ticketed=dataset.tickets.select("license_plate"),
        registered=dataset.automobiles.select("license_plate"),
    ).select(
        "key_value",
        when(col("registered") == 0, col("ticketed")).alias("unknown_plate"),
    )
    return (
        id_violations.unionByName(plate_violations, allowMissingColumns=True)
        .unpivot("key_value", None, "problem", "row_count")
        .filter(col("row_count") > 0)
        .select("problem", "key_value", "row_count")
    )


def ticket_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly ticket counts across the three aggregates.

    ``kept`` counts the raw tickets that pass cleaning, ``with_*`` those that match an officer or an
    owner, and ``*_matches`` the resulting join rows. Fees are issued once but billed once per match.
    """
    dataset = Dataset(spark, data_dir)
    month_col = "ticket_month_str"
    registrations = dataset.automobiles.select("license_plate", "person_id")
    plate_owners = (
        skew_join(registrations, count_person_copies(dataset.people), "person_id")
        .groupBy("license_plate")
        .agg(*sum_measures("copies"))
    )
    lookup = plate_owners.select(
        lit("plate").alias("link"), col("license_plate").alias("key"), "copies"
    )
    lookup = lookup.union(
        count_officer_copies(dataset.people).select(
            lit("issuer"), "officer_id", "copies"
        )
    )

    # Unpivot both join keys to scan tickets once. Tickets rejected by cleaning get null keys, which never match.
    plate_key, issuer_key = (
        when(TICKETS.has_keys(), col(key)) for key in ("license_plate", "officer_id")
    )
    join_keys = stack(lit(2), lit("plate"), plate_key, lit("issuer"), issuer_key).alias(
        "link", "key"
    )
    unpivoted_tickets = price_tickets(dataset.raw(TICKETS)).select(
        month_col, "ticket_fee", join_keys
    )
    totals = unpivoted_tickets.groupBy(month_col, "link", "key").agg(*count_and_fees())

    def weighted_sum(link: str, measure: str, weight: Column) -> Column:
        weighted_value = when(col("link") == link, col(measure) * weight.cast("long"))
        return coalesce(F.sum(weighted_value), lit(0))

    is_valid = col("key").isNotNull()
    copies = col("copies")
    return (
        skew_join(totals, lookup, ["link", "key"], "left")
        .groupBy(month_col)
        .agg(
            weighted_sum("plate", "tickets", lit(1)).alias("raw_tickets"),
            weighted_sum("plate", "tickets", is_valid).alias("kept"),
            weighted_sum("issuer", "tickets", copies > 0).alias("with_officer"),
            weighted_sum("issuer", "tickets", copies).alias("officer_matches"),
            weighted_sum("plate", "tickets", copies > 0).alias("with_owner"),
            weighted_sum("plate", "tickets", copies).alias("owner_matches"),
            weighted_sum("plate", "total_fees", is_valid).alias("fees_issued"),
            weighted_sum("plate", "total_fees", copies).alias("fees_billed"),
        )
    )


def plate_match_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticket plates that match a vehicle only after normalizing padding, case and punctuation.

    ``repaired_plate`` is set when exactly one registered plate matches.
    """
    dataset = Dataset(spark, data_dir)
    normalized_plate = plate_core("license_plate").alias("core")
    registered_plates = dataset.automobiles.select("license_plate").distinct()
    candidates = registered_plates.groupBy(normalized_plate).agg(
        count("*").alias("candidates"), F.min("license_plate").alias("candidate")
    )
    unmatched_plates = plate_totals(dataset.tickets).join(
        registered_plates, "license_plate", "left_anti"
    )
    return skew_join(
        unmatched_plates.select("*", normalized_plate),
        candidates.filter(col("core") != ""),
        "core",
    ).select(
        "license_plate",
        "candidates",
        when(col("candidates") == 1, col("candidate")).alias("repaired_plate"),
        "tickets",
        "total_fees",
    )


def probable_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id pairs with the same birth date and last name, and first names within edit distance 1.

    The blocking keys already imply a match, so the join cost scales with the output size even if
    many people share a last name and a placeholder birth date.
    """
    blocking_cols = ["date_of_birth", "last_name"]
    people = (
        Dataset(spark, data_dir)
        .people.withColumns({name: upper(name) for name in ("first_name", "last_name")})
        .filter("date_of_birth IS NOT NULL AND first_name != '' AND last_name != ''")
        .select(*blocking_cols, "first_name", "id")
    )
    candidate_blocks = (
        people.groupBy(*blocking_cols)
        .agg((F.min("id") < F.max("id")).alias("is_shared"))
        .filter("is_shared")
    )
    signature = explode(edit_signatures(col("first_name"))).alias("signature")
    signatures = (
        skew_join(people, candidate_blocks, blocking_cols)
        .distinct()
        .select("*", signature)
    )
    pairs = fuzzy_match_first_names(
        signatures.select(
            struct(*blocking_cols, "signature").alias("key"), "id", "first_name"
        )
    )
    return pairs.groupBy("id_a", "id_b").agg(F.min("distance").alias("distance"))


def fuzzy_match_first_names(signatures: DataFrame) -> DataFrame:
    """Return ``(id_a, id_b, distance)`` for rows with the same ``key`` and first names within edit distance 1.

    Each key is salted in proportion to its row count. The partition count is set explicitly because
    adaptive query execution would size this self-join by its small input.
    """
    signatures = materialize(signatures, "signatures")
    num_salts = ceil(count("*") / _ROWS_PER_SALT).alias("salts")
    shared_keys = (
        signatures.groupBy("key")
        .agg(num_salts, count("*").alias("rows"))
        .filter("rows > 1")
    )
    candidates = skew_join(signatures, shared_keys, "key")
    salted = candidates.withColumn("salt", pmod(xxhash64("id"), col("salts")))
    replicated = candidates.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    num_partitions = int(
        signatures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    a, b = (
        df.repartition(num_partitions, "key", "salt").alias(name)
        for name, df in zip("ab", (salted, replicated))
    )
    distance = levenshtein("a.first_name", "b.first_name", threshold=1)
    return (
        a.join(b, ["key", "salt"])
        .filter((col("a.id") < col("b.id")) & (distance >= 0))
        .select(
            col("a.id").alias("id_a"),
            col("b.id").alias("id_b"),
            distance.alias("distance"),
        )
    )
