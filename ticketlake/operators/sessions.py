"""Sessionization: split each key's events into sessions wherever inactivity exceeds a gap.

Events in the same gap-sized time bucket always share a session, so they are pre-aggregated to one
span per bucket. A key's window partition then holds one row per bucket, whatever its event count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros

from ticketlake.functions.calendar import time_bucket


def aggregate_slot_spans(
    events: DataFrame, key: str, time: str, gap_seconds: int, *measures: Column
) -> DataFrame:
    """Return ``(key, start_time, end_time, *measures)`` per time bucket. Measures must be counts or sums."""
    return (
        events.groupBy(key, time_bucket(time, gap_seconds).alias("_slot"))
        .agg(F.min(time).alias("start_time"), F.max(time).alias("end_time"), *measures)
        .filter(col("start_time").isNotNull())
        .drop("_slot")
    )


def union_uncovered_spans(sessions: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """Union ``sessions`` with the ``spans`` not contained in any session for the same key."""
    combined = sessions.withColumn("_session_end", col("end_time")).unionByName(
        spans, allowMissingColumns=True
    )
    max_session_end = F.max("_session_end").over(
        Window.partitionBy(key).orderBy("start_time")
    )
    is_contained = col("_session_end").isNull() & (max_session_end >= col("end_time"))
    return (
        combined.withColumn("_contained", is_contained)
        .filter("_contained IS NOT TRUE")
        .select(sessions.columns)
    )


def merge_spans(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart, summing their measures."""
    measures = [
        name for name in spans.columns if name not in (key, "start_time", "end_time")
    ]
    key_window = Window.partitionBy(key).orderBy("start_time")
    max_previous_end = F.max("end_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        unix_micros("start_time") - unix_micros(max_previous_end) > gap_seconds * 10**6
    )
    return (
        spans.withColumn("_after_pause", exceeds_gap)
        .withColumn("_session", count_if("_after_pause").over(key_window))
        .groupBy(key, "_session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .drop("_session")
    )
