"""Column expressions and DataFrame helpers shared by the operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sha2,
    size,
    struct,
    substring,
    to_json,
    transform,
    unhex,
)

_REPEATS_PER_ARRAY = 1 << 16
_EXACT_TIMES = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def digest(text: Column) -> Column:
    """Return a 128-bit hash of ``text`` for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def row_digest() -> Column:
    """Return the ``digest`` of the whole row. Duplicate rows get the same digest, whatever the schema."""
    return digest(to_json(struct("*"), _EXACT_TIMES))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination in lambdas."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative numbers using ``combine``.

    Each step doubles the stride, so the cost is O(n log n) instead of the O(n^2) of repeated appends.
    """
    steps = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(steps, values, scan_step)


def repeated(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row ``times`` times in bounded memory, numbering the copies from 0 in ``index_col``."""
    chunk_start = explode(sequence(lit(0), times - 1, lit(_REPEATS_PER_ARRAY)))
    index = explode(
        sequence(index_col, least(col(index_col) + _REPEATS_PER_ARRAY, times) - 1)
    )
    return (
        df.filter(times > 0)
        .withColumn(index_col, chunk_start)
        .withColumn(index_col, index)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for compute-heavy stages that shuffle little data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
