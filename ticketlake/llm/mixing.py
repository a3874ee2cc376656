"""Mixing sources to target weights by pivotal dependent rounding. SQL functions only.

A source's target gives each of its documents a fractional number of copies. The whole part is taken
outright. The fractions meet in pairs: a random one of the two takes word mass from the other until
it is full or the other is empty, and the one still undecided goes on (Deville and Tillé, "Unequal
probability sampling without replacement through a splitting method", 1998). Every meeting keeps both
documents' expected copies and their total of words, so a source's errors never add up.

The meetings form a tree per source. Each node settles about ``fan_in`` entrants and hands a single
residual up, so even a source that holds most of the corpus is spread over the whole cluster.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ticketlake.llm.columns import repeated, row_digest, text_or_empty
from ticketlake.operators.joins import skew_join
from ticketlake.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold.

    ``weights`` maps sources to weights, and an unnamed source gets none. A sequence is dealt over
    and over to the sources in code point order, null last. The sources share ``budget`` times the
    corpus's words. None gets over ``max_epochs`` times its own; the excess is reshared by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def mix_sources(
    docs: DataFrame, recipe: MixConfig = MixConfig(), fan_in: int = 128
) -> DataFrame:
    """The mix itself: every row of ``docs``, with all its columns, as often as ``plan_mix`` says."""
    keyed = docs.select(row_digest().alias("key"), struct("*").alias("document"))
    copies = _copies_per_distinct_row(docs, recipe, fan_in).select("key", "copies")
    chosen = keyed.dropDuplicates(["key"]).join(copies, "key")
    return repeated(chosen, col("copies"), "copy").select("document.*")


def plan_mix(
    docs: DataFrame, recipe: MixConfig = MixConfig(), fan_in: int = 128
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for every row; sizes are in words.

    Each source's words come within half of one document of its target. The result depends on the
    rows and the seed only, not on their order or partitioning. A null source is a source of its
    own. A null or wordless text has size 0 and no copies. Repeated rows each count, and their
    copies differ by one at most. Ids may be null, and an empty table gives no rows.
    """
    rows = repeated(
        _copies_per_distinct_row(docs, recipe, fan_in), col("repeats"), "repeat"
    )
    share = expr("(copies + repeat) div repeats")
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", share.alias("copies")
    )


def compute_source_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Adds ``target`` to a table with one row of ``(source, source_size)`` per source.

    Sources reach their ceilings in the order of ceiling over weight. Capping the first few gives a
    level of words per unit of weight for the others, and the highest such level is the true one.
    """
    weight = col("weight")
    ceiling = col("source_size") * float(recipe.max_epochs)
    everything = Window.partitionBy()
    filling = Window.orderBy(try_divide(ceiling, weight).asc_nulls_last(), "source")
    capped = (
        F.sum(ceiling).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - ceiling
    )
    passed = (
        F.sum(weight).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - weight
    )
    left = recipe.budget * F.sum("source_size").over(everything) - capped
    level = when(weight > 0, try_divide(left, F.sum(weight).over(everything) - passed))
    return (
        sources.withColumn("weight", _source_weight(recipe.weights))
        .withColumn("level", coalesce(level, lit(0.0)))
        .withColumn("target", least(ceiling, weight * F.max("level").over(everything)))
        .drop("weight", "level")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        named = [
            when(col("source").eqNullSafe(name), float(each))
            for name, each in weights.items()
        ]
        return coalesce(*named, lit(0.0))
    place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(each) for each in weights])[place % len(weights)]


def _copies_per_distinct_row(
    docs: DataFrame, recipe: MixConfig, fan_in: int
) -> DataFrame:
    """Equal rows are rounded as one, so that no number of them can crowd a node of the tree."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sized = docs.select(
        row_digest().alias("key"), "doc_id", "source", size.alias("size")
    )
    distinct = materialize(
        sized.groupBy(sized.columns).agg(count("*").alias("repeats")), "sizes"
    )
    totals = distinct.groupBy("source").agg(
        F.sum(col("size") * col("repeats")).alias("source_size"),
        ceil(count("*") / fan_in).alias("leaves"),
    )
    sources = materialize(compute_source_targets(totals, recipe), "targets")

    # A struct is never null, so the null source is joined like any other.
    tree = struct("source")
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    rated = skew_join(
        distinct.withColumn("tree", tree),
        sources.withColumn("tree", tree).drop("source"),
        "tree",
    ).withColumn("expected", col("repeats") * rate)

    entrants = rated.select(
        "tree", "leaves", "key", "size", (col("expected") % 1).alias("chance")
    )
    widest = sources.agg(F.max("leaves")).first()[0] or 1
    raised = _select_keys_to_round_up(
        entrants.filter("chance > 0"), widest, fan_in, recipe.seed
    )
    return rated.join(raised.withColumn("extra", lit(1)), "key", "left").withColumn(
        "copies", floor("expected") + coalesce("extra", lit(0))
    )


def _select_keys_to_round_up(
    entrants: DataFrame, widest: int, fan_in: int, seed: int
) -> DataFrame:
    """The keys whose fraction becomes a copy. The residual at a root goes to the nearer end."""
    level = entrants.select(
        "tree",
        pmod(xxhash64("key", lit(seed)), col("leaves")).alias("node"),
        struct("key", "size", (col("size") * col("chance")).alias("mass")).alias(
            "residual"
        ),
    )
    winners = []
    while True:
        nodes = level.groupBy("tree", "node").agg(
            sort_array(collect_list("residual")).alias("met")
        )
        outcome = _round_pairwise(col("met"), lit(f"{seed}/{len(winners)}"))
        parent = expr(f"node div {fan_in}").alias("node")
        level = materialize(
            nodes.select("tree", parent, inline(array(outcome))), "residuals"
        )
        winners.append(level.select(explode("winners").alias("key")))
        if widest <= fan_in ** (len(winners) - 1):
            break
    roots = level.filter("2 * residual.mass >= residual.size").select("residual.key")
    return reduce(DataFrame.union, winners, roots)


def _round_pairwise(entrants: Column, salt: Column) -> Column:
    """Lets a node's entrants meet in turn. Gives the ``residual`` and the keys of the ``winners``."""

    def outcome(residual: Column, winners: Column) -> Column:
        return struct(residual.alias("residual"), winners.alias("winners"))

    def room(taker: Column, giver: Column) -> Column:
        return least(taker["size"] - taker["mass"], giver["mass"])

    def transfer(taker: Column, giver: Column, winners: Column) -> Column:
        mass = taker["mass"] + giver["mass"]
        filled = outcome(
            giver.withField("mass", mass - taker["size"]),
            array_append(winners, taker["key"]),
        )
        return when(mass >= taker["size"], filled).otherwise(
            outcome(taker.withField("mass", mass), winners)
        )

    def meet(sofar: Column, new: Column) -> Column:
        old, winners = sofar["residual"], sofar["winners"]
        draw = shiftrightunsigned(xxhash64(salt, new["key"]), 11) / float(1 << 53)
        old_takes = draw * (room(old, new) + room(new, old)) < room(new, old)
        return when(old_takes, transfer(old, new, winners)).otherwise(
            transfer(new, old, winners)
        )

    first = outcome(entrants[0], array().cast("array<binary>"))
    return aggregate(F.slice(entrants, 2, F.size(entrants)), first, meet)
