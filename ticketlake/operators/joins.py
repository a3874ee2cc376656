"""Joins for skewed data, where a hot key may account for a large share of one side's rows.

Both joins expect ``lookup_df`` to be aggregated to one row per key, or a few such as one per month,
so the output is never the cross product of two large groups. Null keys never match.

``skew_join`` needs no extra pass, and suits joins whose cost is proportional to their input size.
``join_salted`` needs the hot keys up front. Use it for joins on full ticket rows and for fan-out
joins, whose cost adaptive query execution (AQE) would underestimate.
"""

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions AQE can split.

    Spark splits a skewed join only if both sides come directly from a shuffle, but a side that was
    just aggregated on the join key keeps that partitioning and is not shuffled again. Null-safe
    equality hashes differently, which forces the shuffle. A side that is small at runtime is still
    broadcast. Warns if AQE or its skew join optimization is disabled in the session.
    """
    for setting in _SKEW_SETTINGS:
        if df.sparkSession.conf.get(setting).lower() != "true":
            warnings.warn(
                f"hot keys will not be split, because {setting} is off", RuntimeWarning
            )
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    for key in key_aliases:
        lookup_df = lookup_df.filter(col(key).isNotNull())
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> dict[str, list]:
    """Return up to ``1 / support`` values per column, including all with a frequency above ``support``.

    Runs in one pass with bounded memory and shuffles no input rows.
    """
    frequent_items = df.select(*columns).freqItems(list(columns), support).first()
    return {
        column: [value for value in values if value is not None]
        for column, values in zip(columns, frequent_items)
    }


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    hot_keys: Mapping[str, list],
    how: str = "inner",
) -> DataFrame:
    """Perform an equi-join, salting ``hot_keys[on]`` to spread their rows over all shuffle partitions.

    Only the lookup rows for hot keys are replicated. The salt is a hash of the row, so a retried
    task sends each row to the same partition.
    """
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = when(col(on).isin(hot_keys[on]), num_salts).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), salts_per_key))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [on, "_salt"], how).drop("_salt")


def set_digest(member: Column) -> Column:
    """Aggregate any number of distinct, non-null members into a 128-bit key for joining equal sets."""
    hashes = (
        bit_xor(when(member.isNotNull(), xxhash64(lit(seed), member))).alias(seed)
        for seed in "ab"
    )
    return struct(*hashes)
