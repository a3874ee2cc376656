"""Ticket fee calculation. Null zone flags are treated as false."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class FeeRates:
    """Ticket fees in whole dollars for no zone, a school zone, a work zone, or both."""

    base: int | Column
    school: int | Column
    work: int | Column
    both: int | Column


STANDARD_RATES = FeeRates(base=30, school=60, work=60, both=120)


def _select_by_zone(*, base, school, work, both) -> Column:
    in_school_zone = col("school_zone_ind")
    in_work_zone = col("work_zone_ind")
    return (
        when(in_school_zone & in_work_zone, both)
        .when(in_school_zone, school)
        .when(in_work_zone, work)
        .otherwise(base)
    )


def ticket_fee(rates: FeeRates = STANDARD_RATES) -> Column:
    """Compute the fee from the boolean ``school_zone_ind`` and ``work_zone_ind`` columns."""
    return _select_by_zone(
        base=rates.base, school=rates.school, work=rates.work, both=rates.both
    )


def zone_name() -> Column:
    """Return the fee tier name for a row's zone flags."""
    return _select_by_zone(base="none", school="school", work="work", both="both")
