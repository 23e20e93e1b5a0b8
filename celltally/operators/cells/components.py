"""Principal component analysis (PCA) of cell expression profiles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from celltally.operators.cells.profiles import ProfileBlock, Profiles

OVERSAMPLING_DIRECTIONS = 38
MAX_BASIS_BLOCKS = 3

# Relative tolerance on each component's variance.
TOLERANCE = 0.005

# Absolute tolerance: smaller residuals are treated as rounding error, even when the variance is zero.
EPSILON = 1e-9


class PCAEstimate(NamedTuple):
    """Per-gene means and orthonormal directions (columns) in descending order of variance, with residual norms."""

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    residuals: np.ndarray


def _multiply_by_covariance(
    profiles: Profiles, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the per-gene means and the product of the gene covariance matrix and `basis` in a single pass."""

    def accumulate_moments(moments: np.ndarray, block: ProfileBlock) -> None:
        moments[block.genes] += np.column_stack(
            [block.levels.sum(axis=0), block.levels.T @ block.times(basis)]
        )

    moments = (
        profiles.total((profiles.gene_count, basis.shape[1] + 1), accumulate_moments)
        / profiles.cell_count
    )
    mean = moments[:, 0]
    return mean, moments[:, 1:] - np.outer(mean, mean @ basis)


def estimates(profiles: Profiles, width: int) -> Iterator[PCAEstimate]:
    """Yield successive PCA estimates using thick-restart block Lanczos. Each takes one pass over the cells."""
    num_genes = profiles.gene_count
    basis = cov_basis = np.zeros((num_genes, 0))
    new_vectors = np.random.default_rng(0).normal(size=(num_genes, width))
    while True:
        new_vectors = np.linalg.qr(np.hstack([basis, new_vectors])).Q[
            :, basis.shape[1] :
        ]
        mean, cov_new_vectors = _multiply_by_covariance(profiles, new_vectors)
        basis = np.hstack([basis, new_vectors])
        cov_basis = np.hstack([cov_basis, cov_new_vectors])
        variances, rotation = np.linalg.eigh(basis.T @ cov_basis)
        top_indices = np.argsort(-variances)[: MAX_BASIS_BLOCKS * width]
        basis = basis @ rotation[:, top_indices]
        cov_basis = cov_basis @ rotation[:, top_indices]
        variances = variances[top_indices[:width]]
        new_vectors = cov_basis[:, :width] - basis[:, :width] * variances
        yield PCAEstimate(
            mean, basis[:, :width], variances, np.linalg.norm(new_vectors, axis=0)
        )


def _compute_principal_axes(
    profiles: Profiles, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-gene means and the top `count` directions once all their residuals are within tolerance.

    A small residual does not rule out a higher-variance direction with little weight in the random
    initialization. Until enough passes have run to reveal any such direction (Kuczynski and Wozniakowski 1992),
    the tolerance is scaled down by that direction's expected initial weight.
    """
    num_genes = profiles.gene_count
    width = count + OVERSAMPLING_DIRECTIONS
    sufficient_passes = math.ceil(
        math.log(4 * math.sqrt(num_genes)) / (2 * math.sqrt(TOLERANCE))
    )
    for num_passes, estimate in enumerate(
        islice(estimates(profiles, width), 4 * sufficient_passes), start=1
    ):
        tolerance = TOLERANCE * (
            1
            if num_passes >= sufficient_passes
            else min(math.sqrt(width / num_genes), 1)
        )
        if (
            estimate.residuals[:count]
            <= tolerance * estimate.variances[:count] + EPSILON
        ).all():
            return estimate.mean, estimate.directions[:, :count]
    raise ArithmeticError(
        f"the components did not converge in {4 * sufficient_passes} passes"
    )


def compute_principal_components(profiles: Profiles, count: int = 10) -> DataFrame:
    """Project the centred profiles onto the top principal axes, returning (sample_name, component, score).

    `count` is capped at the number of genes and at the number of cells minus one.
    """
    count = min(count, profiles.gene_count, profiles.cell_count - 1)
    if count < 1:
        return profiles.cells.selectExpr(
            "sample_name", "0 AS component", "0D AS score"
        ).limit(0)
    mean, directions = _compute_principal_axes(profiles, count)
    directions = directions * np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(count)]
    )
    projected_mean = mean @ directions

    def project(block: ProfileBlock) -> dict:
        return {
            "sample_name": block.names,
            "scores": list(block.times(directions) - projected_mean),
        }

    scores = profiles.transform("sample_name string, scores array<double>", project)
    return scores.selectExpr(
        "sample_name", "posexplode(scores) AS (place, score)"
    ).selectExpr("sample_name", "place + 1 AS component", "score")
