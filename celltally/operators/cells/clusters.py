"""K-means clustering of cell expression profiles."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from celltally.core.frames import aggregate_by
from celltally.core.scratch import checkpoint
from celltally.operators.cells.profiles import ProfileBlock, Profiles

RANDOM_ORDER = ("xxhash64(sample_name)", "sample_name")

# Expression levels are rounded to this step before summing, so sums are exact and independent of row order.
QUANTIZATION_STEP = 2.0**-16


def _make_cluster_assigner(
    centroids: np.ndarray, num_clusters: int
) -> Callable[[ProfileBlock], np.ndarray]:
    """Return a function that finds each cell's nearest centroid in every set of `num_clusters`.

    Ties go to the lowest index.
    """
    squared_norms = (centroids**2).sum(axis=0)
    return (
        lambda block: (squared_norms - 2 * block.times(centroids))
        .reshape(len(block.levels), -1, num_clusters)
        .argmin(axis=2)
    )


def _update_centroids(
    profiles: Profiles, centroids: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and size of each cluster. Empty clusters keep their previous centroid."""
    nearest_centroid = _make_cluster_assigner(centroids, num_clusters)

    def accumulate_cluster_totals(totals: np.ndarray, block: ProfileBlock) -> None:
        membership = np.eye(num_clusters)[nearest_centroid(block)].reshape(
            len(block.levels), -1
        )
        totals[block.genes] += (
            np.round(block.levels / QUANTIZATION_STEP) * QUANTIZATION_STEP
        ).T @ membership
        totals[-1] += membership.sum(axis=0)

    totals = profiles.total(
        (profiles.gene_count + 1, centroids.shape[1]), accumulate_cluster_totals
    )
    sizes = totals[-1]
    return np.where(sizes > 0, totals[:-1] / np.maximum(sizes, 1), centroids), sizes


def refine_centroids(
    profiles: Profiles,
    initial_centroids: np.ndarray,
    num_clusters: int,
    max_iterations: int,
) -> np.ndarray:
    """Run Lloyd's algorithm from several initializations at once and return the best set of centroids.

    Each column of `initial_centroids` is a centroid, and each group of `num_clusters` consecutive columns
    is one initialization. All initializations are updated in the same pass over the data.
    """
    centroids = initial_centroids
    for _ in range(max_iterations):
        previous_centroids = centroids
        centroids, sizes = _update_centroids(profiles, previous_centroids, num_clusters)
        if np.array_equal(previous_centroids, centroids):
            break
    best_run = (
        (sizes * (centroids**2).sum(axis=0))
        .reshape(-1, num_clusters)
        .sum(axis=1)
        .argmax()
    )
    return centroids[:, best_run * num_clusters : (best_run + 1) * num_clusters]


def cluster_cells(
    profiles: Profiles,
    num_clusters: int = 5,
    restarts: int = 7,
    max_iterations: int = 10,
) -> DataFrame:
    """Assign each cell a `cluster_no`, numbered from 1 by descending cluster size, then by lowest sample name.

    One initialization uses the first cells by name, and up to `restarts` more are sampled by a hash of the
    name, so the result is deterministic regardless of partitioning.
    """
    num_clusters = min(num_clusters, profiles.cell_count)
    if not num_clusters:
        return profiles.cells.selectExpr("sample_name", "1 AS cluster_no")
    num_sampled = min(restarts, profiles.cell_count // num_clusters) * num_clusters
    initial_centroids = np.hstack(
        [
            profiles.first(num_clusters, "sample_name")[1],
            profiles.first(num_sampled, *RANDOM_ORDER)[1],
        ]
    )
    nearest_centroid = _make_cluster_assigner(
        refine_centroids(profiles, initial_centroids, num_clusters, max_iterations),
        num_clusters,
    )

    def assign_clusters(block: ProfileBlock) -> dict:
        return {"sample_name": block.names, "centre": nearest_centroid(block).ravel()}

    assignments = checkpoint(
        profiles.transform("sample_name string, centre bigint", assign_clusters)
    )
    cluster_stats = aggregate_by(
        assignments, ["centre"], size="count(*)", first="min(sample_name)"
    ).collect()
    cluster_order = ", ".join(
        f"{row.centre}L"
        for row in sorted(cluster_stats, key=lambda row: (-row.size, row.first))
    )
    return assignments.selectExpr(
        "sample_name",
        f"int(array_position(array({cluster_order}), centre)) AS cluster_no",
    )
