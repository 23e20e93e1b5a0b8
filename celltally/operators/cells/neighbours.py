"""Approximate nearest-neighbour search that iteratively refines a k-NN graph within small lists of nearby cells.

Cells are sorted by a locality-sensitive hash of their reduced coordinates and split into equal-sized lists,
so the number of lists grows with the number of cells. Each cell is compared exactly with the members of its
list and all of their current neighbours. Every sweep uses a new random ordering. Sweeps continue until few
edges improve and the target recall is reached on a sample of probe cells, whose true neighbours are found by
brute force. The cost of a sweep is linear in the number of cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import count as count_from
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import (
    with_columns,
    with_columns_once,
    aggregate_by,
    union_all,
)
from celltally.core.joins import join_skewed
from celltally.core.ordering import with_row_number
from celltally.core.scratch import (
    checkpoint,
    checkpoint_and_aggregate,
    collect_aggregates,
)
from celltally.functions.matrices import apply_arrow_udf
from celltally.operators.cells.components import estimates
from celltally.operators.cells.profiles import (
    PREFERRED_MODEL_VALUES,
    ProfileBlock,
    Profiles,
    iter_blocks,
)

CELLS_PER_LIST = 256
REDUCED_DIMENSIONS = 16
REDUCTION_PASSES = 3
SORT_KEY_BITS = 62

# Number of cells sampled to measure recall. An edge counts as correct if its similarity is at most
# `TOLERANCE` below that of the cell's true k-th nearest neighbour.
PROBE_CELLS = 1024
TOLERANCE = 0.01

# Abort the search after this many consecutive sweeps without an improvement in recall.
PATIENCE = 25

GRAPH_SCHEMA = "sample_name string, neighbours array<string>, similarities array<double>, improved long, compared long"


class SweepResult(NamedTuple):
    """The `graph` after a sweep, the number of edges improved beyond the margin, and the number of pairs compared."""

    graph: DataFrame
    improved: int
    compared: int


def _reduce_dimensions(profiles: Profiles) -> DataFrame:
    """Project each cell onto the approximate top principal axes, returning its coordinates as `point`."""
    mean, axes, *_ = next(
        islice(estimates(profiles, REDUCED_DIMENSIONS), REDUCTION_PASSES - 1, None)
    )
    axes = np.pad(axes, ((0, 0), (0, REDUCED_DIMENSIONS - axes.shape[1])))
    projected_mean = mean @ axes

    def project(block: ProfileBlock) -> dict:
        return {
            "sample_name": block.names,
            "point": list(block.times(axes) - projected_mean),
        }

    return checkpoint(
        profiles.transform("sample_name string, point array<double>", project)
    )


def _assign_lists(
    points: DataFrame, cells: int, num_lists: int, seed: int
) -> DataFrame:
    """Assign each cell a `list_no` by sorting on a hash with one bit per random hyperplane, set by the cell's side."""
    hyperplanes = np.random.default_rng(seed).normal(
        size=(REDUCED_DIMENSIONS, SORT_KEY_BITS)
    )

    def hash_points(batch: pa.Array) -> pa.Array:
        sign_bits = (
            batch.flatten().to_numpy().reshape(-1, REDUCED_DIMENSIONS) @ hyperplanes > 0
        )
        return pa.array(sign_bits @ (1 << np.arange(SORT_KEY_BITS)))

    hashed = points.select(
        "sample_name", apply_arrow_udf(hash_points, "long", "point").alias("sides")
    )
    ranked = with_row_number(hashed, ["sides", "sample_name"], "position")
    return ranked.selectExpr(
        "sample_name", f"(position - 1) * {num_lists} div {cells} AS list_no"
    )


def _compute_cosine_similarities(
    block: ProfileBlock, other_block: ProfileBlock
) -> np.ndarray:
    _, gene_indices, other_gene_indices = np.intersect1d(
        block.genes, other_block.genes, assume_unique=True, return_indices=True
    )
    return np.round(
        block.levels[:, gene_indices] @ other_block.levels[:, other_gene_indices].T, 12
    )


def _search_lists(candidates: DataFrame, count: int, margin: float) -> DataFrame:
    """Find each member's top `count` neighbours among its list's candidates. Members have non-null `similarities`."""

    def search_list(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("sample_name").combine_chunks()
        member_indices = np.flatnonzero(pc.is_valid(cells["similarities"]))
        members = cells.take(member_indices)
        names = cells["sample_name"].chunk(0)
        member_blocks = list(iter_blocks(members.to_batches()))
        similarity_matrix = np.hstack(
            [
                np.vstack(
                    [
                        _compute_cosine_similarities(block, other_block)
                        for block in member_blocks
                    ]
                )
                for other_block in iter_blocks(cells.to_batches())
            ]
        )
        similarity_matrix[np.arange(len(member_indices)), member_indices] = -np.inf
        top_indices = np.argsort(-similarity_matrix, axis=1, kind="stable")[:, :count]
        similarities = np.take_along_axis(similarity_matrix, top_indices, axis=1)
        previous_similarities = (
            pc.list_flatten(members["similarities"]).to_numpy().reshape(-1, count)
        )
        columns = {
            "sample_name": members["sample_name"],
            "neighbours": pa.ListArray.from_arrays(
                np.arange(0, top_indices.size + 1, count),
                names.take(top_indices.ravel()),
            ),
            "similarities": list(similarities),
            "improved": np.count_nonzero(
                previous_similarities < similarities[:, -1:] - margin, axis=1
            ),
            "compared": np.full(len(member_indices), len(cells) - 1),
        }
        return pa.table(columns)

    return candidates.groupBy("list_no").applyInArrow(search_list, GRAPH_SCHEMA)


def sweeps(
    profiles: Profiles, count: int, margin: float, list_size: int = CELLS_PER_LIST
) -> Iterator[SweepResult]:
    """Yield successively refined graphs of `count` neighbours per cell. Yields only once if all cells fit one list."""
    norm_expr = (
        "sqrt(aggregate(levels, 0D, (total, one) -> total + one.level * one.level))"
    )
    normalize_expr = (
        "transform(levels, one -> struct(one.gene_no, one.level / norm AS level))"
    )
    unit_vectors = checkpoint(
        with_columns_once(profiles.cells, norm=norm_expr).selectExpr(
            "sample_name", f"{normalize_expr} AS levels"
        )
    )
    points = _reduce_dimensions(replace(profiles, cells=unit_vectors))
    num_lists = math.ceil(profiles.cell_count / max(list_size, 2 * count + 2))
    graph = points.selectExpr(
        "sample_name",
        "array(sample_name) AS neighbours",
        f"array_repeat(-2D, {count}) AS similarities",
    )
    for seed in count_from() if num_lists > 1 else [0]:
        members = _assign_lists(points, profiles.cell_count, num_lists, seed).join(
            graph, "sample_name"
        )
        member_neighbours = members.selectExpr(
            "list_no", "explode(neighbours) AS sample_name"
        )
        candidates = aggregate_by(
            union_all([members, member_neighbours]),
            ["list_no", "sample_name"],
            similarities="max(similarities)",
        )
        updated_graph = _search_lists(
            join_skewed(checkpoint(candidates), unit_vectors, ["sample_name"]),
            count,
            margin,
        )
        graph, totals = checkpoint_and_aggregate(
            updated_graph, improved="sum(improved)", compared="sum(compared)"
        )
        yield SweepResult(graph, **totals)


def _compute_exact_thresholds(profiles: Profiles, count: int) -> DataFrame:
    """Compute `bar`, the exact similarity of each probe cell to its `count`-th nearest neighbour.

    Fewer probe cells are used when there are many genes.
    """
    num_probes = min(PROBE_CELLS, PREFERRED_MODEL_VALUES // profiles.gene_count)
    probe_names, probes = profiles.first(
        num_probes, "xxhash64(sample_name)", "sample_name"
    )
    probes /= np.linalg.norm(probes, axis=0)

    def compute_top_similarities(block: ProfileBlock) -> dict:
        similarities = block.times(probes) / np.linalg.norm(
            block.levels, axis=1, keepdims=True
        )
        top_similarities = np.sort(similarities, axis=0)[-count - 1 :]
        return {
            "sample_name": probe_names * len(top_similarities),
            "bar": top_similarities.ravel(),
        }

    rank_expr = "row_number() OVER (PARTITION BY sample_name ORDER BY bar DESC)"
    ranked = with_columns(
        profiles.transform("sample_name string, bar double", compute_top_similarities),
        rank=rank_expr,
    )
    return checkpoint(ranked.filter(f"rank = {count + 1}"))


def _estimate_recall_lower_bound(graph: DataFrame, thresholds: DataFrame) -> float:
    """Return the mean recall of the probe cells minus two standard errors."""
    recall_expr = f"size(filter(similarities, one -> one >= bar - {TOLERANCE})) / size(similarities)"
    probe_recalls = with_columns(
        graph.join(F.broadcast(thresholds), "sample_name"), share=recall_expr
    )
    return collect_aggregates(
        probe_recalls, recall="avg(share) - 2 * sqrt(var_pop(share) / count(*))"
    )["recall"]


def find_nearest_neighbours(
    profiles: Profiles,
    count: int = 10,
    unsettled: float = 0.05,
    margin: float = 0.005,
    list_size: int = CELLS_PER_LIST,
    recall: float = 0.9,
) -> DataFrame:
    """Return each cell's `count` approximate nearest neighbours as (sample_name, neighbour_no, neighbour, similarity).

    Similarities are exact cosine similarities. The search stops after the first sweep in which the fraction of
    edges improved by more than `margin` is at most `unsettled` and the estimated recall is at least `recall`.
    Raises `ArithmeticError` if recall plateaus below that target.
    """
    count = min(count, profiles.cell_count - 1)
    if count < 1:
        return profiles.cells.selectExpr(
            "sample_name", "0 AS neighbour_no", "'' AS neighbour", "0D AS similarity"
        ).limit(0)
    thresholds = _compute_exact_thresholds(profiles, count)
    recall_history = []
    for sweep in sweeps(profiles, count, margin, list_size):
        if sweep.improved <= unsettled * count * profiles.cell_count:
            recall_history.append(_estimate_recall_lower_bound(sweep.graph, thresholds))
            if recall_history[-1] >= recall:
                break
            if len(recall_history) - np.argmax(recall_history) > PATIENCE:
                raise ArithmeticError(
                    f"the neighbours' recall stays at {max(recall_history):.3f}; use longer lists"
                )
    edges = sweep.graph.selectExpr(
        "sample_name", "similarities", "posexplode(neighbours) AS (place, neighbour)"
    )
    return edges.selectExpr(
        "sample_name",
        "place + 1 AS neighbour_no",
        "neighbour",
        "similarities[place] AS similarity",
    )
