"""Fuzzy string matching within an edit distance of one, without pairwise comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    left,
    lit,
    right,
    sequence,
    transform,
    xxhash64,
)


def edit_signatures(text: Column) -> Column:
    """Return signature hashes such that strings at most one edit apart share at least one.

    Each signature represents the string with a wildcard that either replaces a character or is
    inserted at a position. Two strings share a pattern if and only if they differ by at most one
    substitution, insertion or deletion. Barring hash collisions, a join on the signatures therefore
    has no false positives.
    """
    length = F.length(text)

    def hash_wildcard_patterns(width: int) -> Column:
        return transform(
            sequence(lit(0), greatest(length - width, lit(0))),
            lambda pos: xxhash64(
                pos, left(text, pos), right(text, length - pos - width)
            ),
        )

    return concat(hash_wildcard_patterns(1), hash_wildcard_patterns(0))
