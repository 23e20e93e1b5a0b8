"""LSH forest (Bawa, Condie and Ganesan 2005) over MinHash signatures, with each tree stored as a sorted list of labels.

Each tree labels every set with `TREE_DEPTH` digits of its signature. After sorting by label, the sets under
any tree node are contiguous, and the longest common prefixes (LCP) of adjacent labels mark the node boundaries.
A set's region is its shallowest node that is not oversized, so sparse parts of a tree are searched
with short prefixes and dense parts with long ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.core.ordering import with_row_number
from celltally.functions.matrices import apply_arrow_udf
from celltally.llm.arrays import (
    split_at_offsets,
    mix64,
    ragged_indices,
    flatten_text_bytes,
    rebatch_by_group,
)
from celltally.llm.corpus import Batches, limit_arrow_batches

# Number of digits per label. Each digit is one byte of a MinHash value.
TREE_DEPTH = 8
MAX_TREES = 255

# Number of sorted labels searched per block.
BLOCK_LABELS = 8192

# Discard candidate pairs whose signature agreement is more than this many standard deviations below the threshold.
SIGNATURE_DEVIATIONS = 5


@dataclass(frozen=True)
class ForestSettings:
    """Near-duplicate threshold and search parameters for the LSH forest.

    Attributes:
        percent: Minimum Jaccard similarity for two sets to be linked, as an integer percentage.
        recall: Minimum probability that a pair at that similarity becomes a candidate, even if every tree is
            searched at full depth. Determines the number of trees.
        min_depth: Minimum number of leading digits that candidates must share, even in the sparsest region.
        region_sets: Maximum number of sets in a node before it is considered oversized.
        tile_shingles: Approximate number of shingles on each side of a comparison that a task processes at once.
    """

    percent: int = 85
    shingle_words: int = 5
    recall: float = 0.9999
    min_depth: int = 5
    region_sets: int = 16
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.recall < 1
            and 0 < self.min_depth <= TREE_DEPTH
        ):
            raise ValueError(
                f"percent must be from 1 to 100, recall below 1, and min_depth from 1 to {TREE_DEPTH}"
            )
        if min(self.shingle_words, self.region_sets, self.tile_shingles) < 1:
            raise ValueError(
                "shingle_words, region_sets and tile_shingles must be positive"
            )
        if self.trees > MAX_TREES:
            raise ValueError(
                f"this recall at this similarity would take over {MAX_TREES} trees"
            )

    @property
    def trees(self) -> int:
        """Number of trees needed to reach the target recall."""
        collision_probability = min((self.percent / 100) ** TREE_DEPTH, self.recall)
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_probability))

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching signature digits for two sets to be compared."""
        num_digits = self.trees * TREE_DEPTH
        threshold = self.percent / 100
        return num_digits * threshold - SIGNATURE_DEVIATIONS * math.sqrt(
            num_digits * threshold * (1 - threshold) + 1
        )


def compute_signatures(
    shingles: np.ndarray, set_offsets: np.ndarray, num_trees: int
) -> pa.BinaryArray:
    """Compute each set's MinHash signature, the concatenation of its labels in all trees.

    `set_offsets` gives the start of each set in `shingles`. Sets must be non-empty.
    """
    hashes = mix64(shingles).astype(np.uint32)
    multipliers = mix64(np.arange(1, num_trees * TREE_DEPTH + 1)).astype(np.uint32) | 1
    min_hashes = np.stack(
        [
            np.minimum.reduceat(hashes * multiplier, set_offsets)
            for multiplier in multipliers
        ],
        axis=1,
    )
    digits = mix64(min_hashes).astype(np.uint8)
    return split_at_offsets(
        digits.ravel(), np.arange(len(set_offsets) + 1) * len(multipliers)
    ).view(pa.binary())


def find_region_boundaries(
    lcp_lengths: np.ndarray, settings: ForestSettings
) -> np.ndarray:
    """Return each region's start offset and the last region's end, given the LCP lengths of adjacent sorted labels.

    Two adjacent labels diverge at an oversized node if and only if their LCP is the minimum of some window of
    `region_sets` adjacent pairs that includes them. Equal labels are never split, so only a leaf can be an
    oversized region.
    """
    window_size = settings.region_sets
    oversized_depths = sliding_window_view(
        np.pad(lcp_lengths, window_size, constant_values=-1), window_size
    ).min(axis=1)
    max_oversized_depths = sliding_window_view(oversized_depths, window_size).max(
        axis=1
    )[1:-1]
    is_same_region = (lcp_lengths == TREE_DEPTH) | (
        lcp_lengths >= np.maximum(max_oversized_depths + 1, settings.min_depth)
    )
    return np.flatnonzero(np.concatenate([[True], ~is_same_region, [True]]))


def _search_block(block: pa.RecordBatch, settings: ForestSettings) -> pa.RecordBatch:
    labels = flatten_text_bytes(block["label"])[0].reshape(-1, TREE_DEPTH + 1)
    set_ids = block["set_id"].to_numpy()
    lcp_lengths = (
        np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
            axis=1, dtype=np.int8
        )
        - 1
    )
    region_sizes = np.diff(find_region_boundaries(lcp_lengths, settings))
    region_ids, positions = ragged_indices(region_sizes)
    is_own = block["is_own"].to_numpy(zero_copy_only=False)
    is_oversized = region_sizes[region_ids] > settings.region_sets

    pair_rows, partner_offsets = ragged_indices(
        np.where(is_own & ~is_oversized, positions, 0)
    )
    pair_set_ids = set_ids[pair_rows], set_ids[pair_rows - partner_offsets - 1]
    oversized_rows = np.flatnonzero(is_own & is_oversized)
    leaf_ids = (
        mix64(labels[oversized_rows, 1:].ravel().view(np.uint64)).view(np.int64)
        + labels[oversized_rows, 0]
    )
    pair_columns = {
        "a": np.append(np.minimum(*pair_set_ids), set_ids[oversized_rows]),
        "b": np.append(np.maximum(*pair_set_ids), leaf_ids),
    }
    return pa.record_batch(
        pair_columns
        | {"is_leaf": np.repeat([False, True], [len(pair_rows), len(oversized_rows)])}
    )


def _search_blocks(batches: Batches, settings: ForestSettings) -> Batches:
    for batch, blocks in rebatch_by_group(batches, "block"):
        yield from (_search_block(batch[block], settings) for block in blocks)


def find_candidate_pairs(sets: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return all pairs of sets `a` < `b` that share a region in any tree. `sets` must have `set_id` and `signature`.

    Sets in an oversized leaf are not paired. Each is emitted as `a`, with the leaf ID as `b` and `is_leaf` true.
    All trees are range-partitioned and sorted together, then split into blocks that overlap their neighbors by
    one region's width. Oversized nodes therefore cause no task skew, and block boundaries do not affect the result.
    """
    label_expr = f"concat(unhex(hex(tree)), substr(signature, tree * {TREE_DEPTH} + 1, {TREE_DEPTH})) AS label"
    labels_df = sets.selectExpr(
        "*", f"explode(sequence(0, {settings.trees - 1})) AS tree"
    ).selectExpr(label_expr, "set_id")
    block_bounds = (
        f"(position + {offset}) div {BLOCK_LABELS}"
        for offset in (-settings.region_sets, settings.region_sets)
    )
    blocks_df = with_row_number(labels_df, ["label", "set_id"], "position").selectExpr(
        "*", f"explode(sequence({', '.join(block_bounds)})) AS block"
    )
    sorted_df = blocks_df.repartition("block").sortWithinPartitions("block", "position")
    flagged_df = sorted_df.selectExpr(
        "block", "label", "set_id", f"position div {BLOCK_LABELS} = block AS is_own"
    )
    return flagged_df.mapInArrow(
        partial(_search_blocks, settings=settings), "a long, b long, is_leaf boolean"
    )


def filter_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Return the distinct `pairs` that pass the set size and full-signature agreement filters.

    Each set appears in a bounded number of pairs.
    """
    num_digits = settings.trees * TREE_DEPTH

    def count_matching_digits(
        signatures_a: pa.Array, signatures_b: pa.Array
    ) -> pa.Array:
        return pa.array(
            (flatten_text_bytes(signatures_a)[0] == flatten_text_bytes(signatures_b)[0])
            .reshape(-1, num_digits)
            .sum(axis=1)
        )

    limit_arrow_batches(sets.sparkSession)
    pairs = pairs.select("a", "b").repartition("a").distinct()
    for side in ("a", "b"):
        signatures_df = sets.select("set_id", "size", "signature").toDF(
            side, f"size_{side}", f"of_{side}"
        )
        pairs = pairs.join(signatures_df.hint("merge"), side)
    size_filtered_df = pairs.filter(
        f"100 * least(size_a, size_b) >= {settings.percent} * greatest(size_a, size_b)"
    )
    scored_df = size_filtered_df.select(
        "a",
        "b",
        apply_arrow_udf(count_matching_digits, "long", "of_a", "of_b").alias(
            "agreement"
        ),
    )
    return scored_df.filter(F.col("agreement") >= settings.least_agreement).drop(
        "agreement"
    )
