"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import aggregate_by
from celltally.core.joins import join_aggregate
from celltally.core.scratch import materialize


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step (Kiveris et al. 2014), shortening paths but preserving components.

    The minimum node of a large component becomes a hot key, so both joins are skew-aware.
    """
    edge_count = edges_df.count()
    symmetric_df = edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (node, neighbour)"
    )
    min_neighbour_df = aggregate_by(
        symmetric_df, ["node"], lowest="min(least(node, neighbour))"
    )
    large_star_df = join_aggregate(
        symmetric_df.filter("neighbour > node"),
        min_neighbour_df,
        ["node"],
        2 * edge_count,
    )
    edges_df = large_star_df.selectExpr("neighbour AS node", "lowest AS root")
    small_star_df = join_aggregate(
        edges_df,
        aggregate_by(edges_df, ["node"], lowest="min(root)"),
        ["node"],
        edge_count,
    )
    return small_star_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_leaf)"
    )
    return (
        aggregate_by(endpoints_df, ["node"], unsettled="max(is_leaf) AND count(*) > 1")
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in `edges_df` (a, b) to its `root`, the minimum node of its component.

    Roots themselves have no row. The graph is contracted on the cluster, in a logarithmic number
    of iterations, until it is a star forest.
    """
    contracted_df = materialize(
        edges_df.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(contracted_df):
        contracted_df = materialize(_contract_edges(contracted_df))
    return contracted_df
