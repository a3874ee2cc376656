"""Rankings with a total order, so that ties are broken deterministically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, row_number


def ranking_order(measure: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Return the sort order: the measure descending, then the tie-breakers ascending with nulls last."""
    return [desc(measure), *(asc_nulls_last(name) for name in tie_breakers)]


def top_k(
    df: DataFrame, k: int, measure: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows by ``measure``. Each task keeps its own top ``k``, avoiding a full sort."""
    return df.orderBy(*ranking_order(measure, tie_breakers)).limit(k)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "rank"
) -> DataFrame:
    """Prepend a 1-based row number. Runs in one task, so use it on a top-k or one row per period."""
    return df.select(
        row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )


def rank_top_k(
    df: DataFrame, k: int, measure: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the ``top_k`` rows with a 1-based ``rank``. Tied rows get different ranks."""
    return with_row_number(
        top_k(df, k, measure, tie_breakers), ranking_order(measure, tie_breakers)
    )
