"""Merge and append operations for tables that are hash-partitioned by key.

Each table has a fixed number of hash buckets. A load reads and rewrites only the buckets that
contain its keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from ticketlake.operators.joins import skew_join
from ticketlake.sources.tables import BUCKET_COLUMN, Table
from ticketlake.workspace import materialize


def merge_by_key(
    table: Table,
    changes: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    load_id: str,
    like: DataFrame | None = None,
) -> None:
    """Write ``merge_fn(existing, changes)`` once per load. ``merge_fn`` must preserve rows with other keys.

    Before the first load, ``existing`` is empty and has the schema of ``like``, or of ``changes`` by default.
    """
    if table.has_load(load_id):
        return
    changes = materialize(changes, "changes")
    bucket = _bucket_id(table, key)
    affected_buckets = _collect_distinct_values(changes, bucket)
    existing = table.read_partitions(
        affected_buckets, like=changes if like is None else like
    )
    table.replace_partitions(
        _rebalance_by_bucket(merge_fn(existing, changes), bucket),
        BUCKET_COLUMN,
        affected_buckets,
        load_id,
    )


def add_to_totals(
    table: Table, deltas: DataFrame, keys: Sequence[str], load_id: str
) -> None:
    """Add the non-key columns of ``deltas`` to the stored totals for each key, once per load."""
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]

    def apply_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        return existing.unionByName(deltas).groupBy(*keys).agg(*sums)

    merge_by_key(table, deltas, keys[0], apply_deltas, load_id)


def replace_keys(
    table: Table, keys_df: DataFrame, rows: DataFrame, load_id: str
) -> None:
    """Replace rows matching ``keys_df``, a single column of distinct keys, with ``rows``, once per load."""
    (key,) = keys_df.columns

    def replace_matching_rows(existing: DataFrame, keys_df: DataFrame) -> DataFrame:
        return rows.unionByName(skew_join(existing, keys_df, key, "left_anti"))

    merge_by_key(table, keys_df, key, replace_matching_rows, load_id, like=rows)


def read_matching_buckets(table: Table, keys_df: DataFrame, key: str) -> DataFrame:
    """Read the buckets that ``keys_df`` hashes to, including rows with other keys in those buckets."""
    return table.read_partitions(
        _collect_distinct_values(keys_df, _bucket_id(table, key))
    )


class AppendedLoad:
    """A load appended idempotently to a hash-partitioned table, with its rows exposed as ``added``.

    An optional integer ``period``, such as a row's day, is used as the sort key within files so that
    scans skip the row groups and pages of other periods. Its definition must be the same in every load.
    """

    def __init__(
        self,
        table: Table,
        rows: DataFrame,
        key: str,
        load_id: str,
        period: Column | None = None,
    ):
        self._table = table
        self._key = key
        self._load = load_id
        self._period = period
        self.added = materialize(rows, "added")
        bucketed = _rebalance_by_bucket(
            self.added.withColumn("load", lit(load_id)), _bucket_id(table, key)
        )
        if period is not None:
            bucketed = bucketed.withColumn("period", period).sortWithinPartitions(
                BUCKET_COLUMN, "period"
            )
        table.append(bucketed, load_id, BUCKET_COLUMN)

    def earlier(self, keys_df: DataFrame) -> DataFrame:
        """Return rows from other loads in the same buckets and periods as ``keys_df``."""
        existing = read_matching_buckets(self._table, keys_df, self._key)
        if self._period is not None:
            periods = (
                ", ".join(sorted(_collect_distinct_values(keys_df, self._period)))
                or "NULL"
            )
            existing = existing.filter(f"period IN ({periods})").drop("period")
        return existing.filter(col("load") != self._load).drop("load")


def _bucket_id(table: Table, key: str) -> Column:
    return pmod(xxhash64(key), lit(table.buckets()))


def _collect_distinct_values(rows: DataFrame, column: Column) -> set[str]:
    return set(map(str, rows.agg(collect_set(column)).first()[0]))


def _rebalance_by_bucket(rows: DataFrame, bucket: Column) -> DataFrame:
    """Rebalance so that each small bucket is written as one file and large buckets are split across tasks."""
    return rows.withColumn(BUCKET_COLUMN, bucket).hint("rebalance", BUCKET_COLUMN)
