"""Deduplication of redelivered and corrected records to the latest row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def latest_per_key(rows: DataFrame, key: Column | str) -> DataFrame:
    """Return the latest row for each non-null key.

    The latest row has the greatest ``landed_at``. Ties are broken by the other columns from left to
    right, with nulls lowest, so the result does not depend on input order. Using an aggregate
    reduces a hot key to one row per task before the shuffle.
    """
    key = col(key) if isinstance(key, str) else key
    version = struct(
        "landed_at", *(name for name in rows.columns if name != "landed_at")
    )
    latest_df = (
        rows.filter(key.isNotNull()).groupBy(key).agg(F.max(version).alias("_row"))
    )
    return latest_df.select(*(f"_row.{name}" for name in rows.columns))


def latest_or_unkeyed(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate with ``latest_per_key``, keeping all null-key rows since they supersede nothing."""
    return latest_per_key(rows, key).unionByName(rows.filter(col(key).isNull()))
