"""Range-partition a corpus by ascending ``doc_id``, computing the boundaries from the ids alone.

``repartitionByRange`` would evaluate its entire input twice, once just to sample it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    lit,
    pmod,
    split,
    when,
    xxhash64,
)

_SAMPLES_PER_RANGE = 64
_MAX_POSITION = (1 << 63) - 1


def position() -> Column:
    """Return a row's sort key: its ``doc_id``, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_POSITION))


def compute_range_starts(docs: DataFrame, num_ranges: int) -> list[int]:
    """Return the starting ``position`` of up to ``num_ranges`` ranges with roughly equal row counts."""
    positions_df = docs.select(position().alias("position"))
    row_count, min_position = positions_df.agg(
        count("*"), coalesce(F.min("position"), lit(0))
    ).first()
    sample_modulus = max(1, row_count // (num_ranges * _SAMPLES_PER_RANGE))
    sampled_df = positions_df.filter(
        pmod(xxhash64("position"), lit(sample_modulus)) == 0
    ).distinct()
    sample = sorted({min_position, *sampled_df.toArrow()["position"].to_pylist()})
    return sample[:: max(_SAMPLES_PER_RANGE, -(-len(sample) // num_ranges))]


def range_start(starts: list[int], index: Column) -> Column:
    """Return ``starts[index]``, or null if out of bounds. The list is sent to the JVM as a single literal."""
    return get(split(lit(",".join(map(str, starts))), ",").cast("array<long>"), index)


def find_range_index(starts: list[int]) -> Column:
    """Return the index of the range containing each row, using binary search."""
    strides = lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            range_start(starts, index + stride) <= position(), index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
