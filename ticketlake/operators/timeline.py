"""Per-key time series operators: as-of joins, running totals and validity intervals.

A window partitioned only by key would put a hot key's entire history in one task. These operators
use two stages instead: first over the distinct timestamps within each key and day, then across days
with one or two rows per day. Partition sizes are bounded by the time range, not by the row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from ticketlake.functions.calendar import SECONDS_PER_DAY, time_bucket
from ticketlake.operators.joins import skew_join
from ticketlake.workspace import materialize


def totals_as_of(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time: str,
    state: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum the event measures by the state of their key as of the event time.

    Each event matches the latest non-null ``state`` at or before its timestamp, with ties going to
    the greatest state. Events with no timestamp or no prior state are grouped under a null state.

    A join on one row per key resolves events before the key's first state and at or after its last.
    Only the events in between need to be sorted by time.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    states = states.select(key, time, state).dropna()
    state_bounds = states.groupBy(key).agg(
        F.min(time).alias("_first"), F.max(struct(time, state)).alias("_last")
    )
    event_time = col(time)
    last_state = col("_last")
    within_bounds = (event_time >= col("_first")) & (event_time < last_state[time])
    grouped = skew_join(
        events.select(key, time, *measures), state_bounds, key, "left"
    ).groupBy(
        *(when(within_bounds, col(name)).alias(name) for name in (key, time)),
        when(event_time >= last_state[time], last_state[state]).alias(state),
    )
    partial_sums = materialize(grouped.agg(*sums), "as-of-parts")
    resolved = partial_sums.filter(event_time.isNull())
    unresolved = partial_sums.filter(event_time.isNotNull())

    state_changes = skew_join(states, unresolved.select(key).distinct(), key)
    as_of_sums = _partial_sums_by_state(
        unresolved, state_changes, key, time, state, measures
    )
    totals = (
        resolved.select(state, *measures)
        .unionByName(as_of_sums)
        .groupBy(state)
        .agg(*sums)
    )
    return totals.dropna(how="all", subset=list(measures))


def _partial_sums_by_state(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time: str,
    state: str,
    measures: Sequence[str],
) -> DataFrame:
    """Return partial sums of the event measures, each with the ``state`` in effect at event time."""
    sums = [F.sum(name).alias(name) for name in measures]
    timeline = (
        events.select(key, time, *measures)
        .unionByName(states, allowMissingColumns=True)
        .groupBy(key, time)
        .agg(F.max(state).alias("_set"), *sums)
        .withColumn("_day", time_bucket(time, SECONDS_PER_DAY))
    )

    day_window = Window.partitionBy(key, "_day").orderBy(time)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_state = last("_set", ignorenulls=True)
    daily_sums = (
        timeline.withColumns(
            {
                "_today": last_state.over(day_window),
                "_closing": last_state.over(full_day_window),
            }
        )
        .withColumn("_closing", when(col("_today") == col("_closing"), col("_closing")))
        .groupBy(key, "_day", "_today", "_closing")
        .agg(*sums)
    )

    # Only end-of-day states and still unmatched events need to share a partition across days.
    intraday_state = when(col("_closing").isNull(), col("_today"))
    prior_days_window = (
        Window.partitionBy(key, intraday_state)
        .orderBy("_day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    effective_state = coalesce(
        "_today", last("_closing", ignorenulls=True).over(prior_days_window)
    )
    return daily_sums.select(effective_state.alias(state), *measures)


def running_totals(
    rows: DataFrame, key: str, time: str, measures: Sequence[str]
) -> DataFrame:
    """Return one row per key and timestamp, with the key's running and overall total of each measure.

    ``<measure>_before`` sums strictly earlier timestamps and ``<measure>_total`` sums all of them.
    """
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]
    # Both stages read these rows, so materialize them to avoid recomputation.
    timeline = materialize(rows.groupBy(key, time).agg(*sums), "instants")
    timeline = timeline.withColumn("_day", time_bucket(time, SECONDS_PER_DAY))

    key_window = Window.partitionBy(key)
    daily_sums = timeline.groupBy(key, "_day").agg(*sums)
    daily_offsets = daily_sums.select(
        key,
        "_day",
        *(
            (F.sum(m).over(key_window.orderBy("_day")) - col(m)).alias(f"_{m}")
            for m in measures
        ),
        *(F.sum(m).over(key_window).alias(f"{m}_total") for m in measures),
    )

    day_window = Window.partitionBy(key, "_day").orderBy(time)
    return timeline.join(daily_offsets, [key, "_day"]).select(
        key,
        time,
        *(
            (col(f"_{m}") + F.sum(m).over(day_window) - col(m)).alias(f"{m}_before")
            for m in measures
        ),
        *(f"{m}_total" for m in measures),
    )


def build_validity_intervals(
    observations: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Return SCD Type 2 rows ``(key, valid_from, valid_to, value)``, one per run of equal values.

    Null is treated as a regular value, and ties on a timestamp go to the greatest value. Each
    interval ends where the next begins, and a key's last interval has a null ``valid_to``.
    """
    timeline = (
        observations.groupBy(key, col(time).alias("valid_from"))
        .agg(F.max(value).alias(value))
        .withColumn("_day", time_bucket("valid_from", SECONDS_PER_DAY))
    )

    def differs_from_previous(window):
        previous = lag(struct(value)).over(window)
        return previous.isNull() | ~previous[value].eqNullSafe(col(value))

    day_window = Window.partitionBy(key, "_day").orderBy("valid_from")
    daily_intervals = (
        timeline.withColumn("_starts", differs_from_previous(day_window))
        .filter("_starts")
        .withColumns(
            {
                "_until": lead("valid_from").over(day_window),
                "_place": row_number().over(day_window),
            }
        )
    )

    # Only a day's first interval can continue an earlier one, and only its last is open-ended.
    intraday_start = when(
        (col("_place") > 1) & col("_until").isNotNull(), col("valid_from")
    )
    cross_day_window = Window.partitionBy(key, intraday_start)
    is_interval_start = (col("_place") > 1) | differs_from_previous(
        cross_day_window.orderBy("valid_from")
    )
    lookahead_window = cross_day_window.orderBy(desc("valid_from")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_change = when(col("_starts"), col("valid_from")).otherwise(col("_until"))
    valid_to = coalesce("_until", F.min(first_change).over(lookahead_window))
    return (
        daily_intervals.withColumn("_starts", is_interval_start)
        .withColumn("valid_to", valid_to)
        .filter("_starts")
        .select(key, "valid_from", "valid_to", value)
    )
