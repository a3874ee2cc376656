"""Connected components, in a number of iterations logarithmic in component size.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): each node is relabelled with the lowest-ranked of itself and its neighbours, which
removes a constant fraction of the nodes per iteration, until no edges remain. The first iteration
ranks nodes by id, which contracts a star centred on its smallest node in one step; later iterations
rank by hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ticketlake.operators.joins import skew_join
from ticketlake.workspace import materialize


def group_by_shared_tokens(
    memberships: DataFrame, member_col: str, token_col: str
) -> DataFrame:
    """Return ``(member_col, group_id)`` for each member that shares a non-null token with another.

    A group holds all members transitively connected by shared tokens, and its id is its smallest
    member. Edges link a token's members only to its smallest member (the anchor), never pairwise.
    """
    anchors = (
        memberships.groupBy(token_col)
        .agg(F.min(member_col).alias("anchor"), F.max(member_col).alias("last"))
        .filter("anchor < last")
    )
    edges = skew_join(memberships, anchors, token_col).select(member_col, "anchor")
    return connected_components(edges).toDF(member_col, "group_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node, labelled by the component's smallest node."""
    labels = materialize(component_labels(edges), "labels")
    return _relabel_nodes(
        labels, "component", labels.groupBy("component").agg(F.min("node"))
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Like ``connected_components``, but a component's label may be any of its nodes."""
    edges = _normalize_edges(edges.toDF("a", "b"))
    label_maps = []
    while not edges.isEmpty():
        label_map = materialize(
            _min_neighbour_labels(edges, len(label_maps)), "renaming"
        )
        label_maps.append(label_map)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", label_map), "b", label_map)
        )

    labels = label_maps.pop() if label_maps else edges.toDF("node", "component")
    for label_map in reversed(label_maps):
        labels = _relabel_nodes(label_map, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter("a < b").distinct(), "edges")


def _min_neighbour_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def build_rank_key(node_col: str) -> Column:
        rank = xxhash64(node_col, lit(iteration)) if iteration else lit(0)
        return struct(rank.alias("rank"), col(node_col).alias("name"))

    min_endpoint = least(build_rank_key("a"), build_rank_key("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["name"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = skew_join(df, label_map.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")
