"""MinHash near-duplicate removal: an LSH forest generates candidates, which are verified on the full shingle sets.

Documents with identical sets are deduplicated before the search. Sets connected by candidate pairs form a
*cluster*, which is verified in tiles of bounded size, so a set is shuffled once per tile rather than once
per pair. Each tile emits only a spanning forest of its edges.

All sets in an oversized leaf are candidates for each other, and two exact pruning steps avoid most of those
comparisons. Sets that match their cluster's representative set (the *hub*) form its *core* and are already
connected. Sets with too many unique shingles cannot match any other set in the oversized leaves. Only the
remaining sets, the *rim*, are compared with the whole core and rim.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by, union_all
from celltally.core.graphs import connected_components
from celltally.core.joins import join_aggregate, join_lookup, join_skewed
from celltally.core.scratch import checkpoint, materialize
from celltally.llm.arrays import (
    SpanHasher,
    WordSpans,
    to_list_array,
    from_lists,
    mix64,
    counts_to_offsets,
    ragged_indices,
    rebatch_by_group,
)
from celltally.llm.corpus import (
    DOC_KEY,
    Batches,
    join_on_doc_key,
    select_with_doc_key,
    map_slices,
    working_space,
)
from celltally.llm.lsh_forest import (
    ForestSettings,
    filter_candidate_pairs,
    find_candidate_pairs,
    compute_signatures,
)
from celltally.llm.set_matrices import (
    label_connected_components,
    compute_intersection_sizes,
)

# A set's role in its cluster. Each role is partitioned separately, and `part % len(ROLES)` gives the role.
ROLES = RIM, CORE, OUTSIDE = range(3)

# Fixed per-set cost, in shingles, added when sizing partitions. It also bounds the number of sets per tile.
SET_OVERHEAD = 512

TILE_KEY = ["cluster", "low_part", "high_part"]


def _compute_shingle_sets(texts: pa.Array, size: int) -> pa.ListArray:
    """Return the distinct 64-bit shingle hashes of each text."""
    words = WordSpans.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    text_indices, positions = ragged_indices(
        np.maximum(word_counts - size + 1, word_counts > 0)
    )
    starts = words.offsets[text_indices] + positions
    hashes = SpanHasher(words.hashes())(
        starts, np.minimum(starts + size, words.offsets[text_indices + 1])
    )
    is_first = ~pd.Index(hashes + text_indices).duplicated()
    return to_list_array(
        counts_to_offsets(np.bincount(text_indices[is_first], minlength=len(texts))),
        hashes[is_first],
    )


def _compute_minhash_batches(batches: Batches, settings: ForestSettings) -> Batches:
    """Yield the shingle set's hash (`set_id`), `size` and `signature` for each document with at least one word."""
    for batch in batches:
        shingles, offsets = from_lists(
            _compute_shingle_sets(batch["text"], settings.shingle_words)
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        set_columns = {
            "set_id": np.add.reduceat(mix64(shingles), offsets[non_empty]).view(
                np.int64
            ),
            "size": np.diff(offsets)[non_empty],
            "signature": compute_signatures(
                shingles, offsets[non_empty], settings.trees
            ),
        }
        yield pa.record_batch(
            {name: batch[name].take(non_empty) for name in DOC_KEY} | set_columns
        )


def _compute_shingle_batches(batches: Batches, size: int) -> Batches:
    for batch in batches:
        yield batch.drop_columns("text").append_column(
            "shingles", _compute_shingle_sets(batch["text"], size)
        )


def _members(
    docs: DataFrame, sets: DataFrame, pairs: DataFrame, leaves: DataFrame, size: int
) -> DataFrame:
    """Return the sets that have a candidate, with their `cluster`, count of oversized `leaves` and `shingles`."""
    components = connected_components(pairs.union(leaves))
    nodes = [
        components.selectExpr("explode(array(node, root)) AS set_id", "root"),
        leaves.selectExpr("a AS set_id", "b"),
    ]
    clustered = aggregate_by(
        union_all(nodes), ["set_id"], cluster="max(root)", leaves="count(b)"
    )
    member_keys = clustered.join(
        sets.select("set_id", *DOC_KEY).hint("merge"), "set_id"
    )
    texts = (
        select_with_doc_key(docs, "text")
        .join(member_keys.hint("shuffle_hash"), DOC_KEY)
        .dropDuplicates(DOC_KEY)
    )
    schema = "set_id long, cluster long, leaves long, shingles array<long>"
    return map_slices(
        texts.select("set_id", "cluster", "leaves", "text"),
        partial(_compute_shingle_batches, size=size),
        schema,
    )


def _assign_roles(members: DataFrame, percent: int) -> DataFrame:
    """Return the `role` and `load` of each set in the materialized `members`, plus the `hub` of each core set."""
    leaf_members = members.where("leaves > 0")
    representatives = aggregate_by(
        leaf_members,
        ["cluster"],
        typical="max_by(struct(set_id, shingles), struct(leaves, set_id))",
    )
    hubs = representatives.selectExpr(
        "cluster", "typical.set_id AS hub", "typical.shingles AS hub_shingles"
    )
    overlaps = with_columns(
        join_lookup(leaf_members, hubs, ["cluster"]),
        shared="size(array_intersect(shingles, hub_shingles))",
    )
    core = overlaps.where(
        f"{100 + percent}L * shared >= {percent}L * (size(shingles) + size(hub_shingles))"
    )

    postings = leaf_members.selectExpr("set_id", "explode(shingles) AS shingle")
    unique_shingles = aggregate_by(
        postings, ["shingle"], set_id="min(set_id)", holders="count(*)"
    ).where("holders = 1")
    set_sizes = members.selectExpr(
        "set_id", "cluster", "leaves", "bigint(size(shingles)) AS size"
    )
    role_sql = f"""CASE WHEN max(hub) IS NOT NULL THEN {CORE}
        WHEN max(leaves) > 0 AND 100 * count(shingle) <= {100 - percent} * max(size) THEN {RIM} ELSE {OUTSIDE} END"""
    set_attributes = union_all(
        [set_sizes, core.select("set_id", "hub"), unique_shingles]
    )
    load_sql = f"max(size) + {SET_OVERHEAD}"
    return aggregate_by(
        set_attributes,
        ["set_id"],
        cluster="max(cluster)",
        hub="max(hub)",
        role=role_sql,
        load=load_sql,
    )


def _assign_parts(roles: DataFrame, tile_shingles: int) -> DataFrame:
    """Add each set's partition (`part`) and its cluster's partition count per role (`parts`)."""
    count_exprs = (
        f"least(ceil(sum(int(role = {role}) * load) / {tile_shingles}), count_if(role = {role}))"
        for role in ROLES
    )
    with_counts = join_aggregate(
        roles,
        aggregate_by(roles, ["cluster"], parts=f"array({', '.join(count_exprs)})"),
        ["cluster"],
    )
    return with_columns(
        with_counts, part=f"pmod(set_id, parts[role]) * {len(ROLES)} + role"
    )


def _meetings(dealt: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each set with the partitions (`other_parts`) that contain a potential match for it."""

    def explode_parts_sql(role: int) -> str:
        return f"explode(transform(array_repeat({role}, int(parts[{role}])), (own, at) -> at * {len(ROLES)}L + own))"

    for side in ("a", "b"):
        pairs = pairs.join(
            dealt.selectExpr(
                f"set_id AS {side}", f"struct(role, part) AS of_{side}"
            ).hint("merge"),
            side,
        )
    unresolved_pairs = pairs.where(f"of_a.role != {CORE} OR of_b.role != {CORE}")
    part_mappings = [
        dealt.select("set_id", "part"),
        dealt.where(f"role != {OUTSIDE}").selectExpr(
            "set_id", f"{explode_parts_sql(RIM)} AS other_part"
        ),
        dealt.where(f"role = {RIM}").selectExpr(
            "set_id", f"{explode_parts_sql(CORE)} AS other_part"
        ),
        unresolved_pairs.selectExpr(
            "stack(2, a, of_b.part, b, of_a.part) AS (set_id, other_part)"
        ),
    ]
    return aggregate_by(
        union_all(part_mappings),
        ["set_id"],
        part="max(part)",
        other_parts="collect_set(other_part)",
    )


def _verify_tiles(batches: Batches, percent: int) -> Batches:
    """Yield an edge from each matched set `a` to the smallest set id `b` in its connected component within the tile."""
    for batch, tiles in rebatch_by_group(batches, *TILE_KEY):
        sets = batch["shingles"]
        set_ids = batch["set_id"].to_numpy()
        parts = batch["part"].to_numpy()
        low = batch["low_part"].to_numpy()
        high = batch["high_part"].to_numpy()
        sizes = np.diff(from_lists(sets)[1])
        roots = set_ids.copy()
        for tile in tiles:
            left = np.flatnonzero(parts[tile] == low[tile])
            right = np.flatnonzero(parts[tile] == high[tile])
            size_sums = sizes[tile][left, None] + sizes[tile][right]
            left_idx, right_idx = np.nonzero(
                (100 + percent) * compute_intersection_sizes(sets[tile], left, right)
                >= percent * size_sums
            )
            roots[tile] = set_ids[tile][
                label_connected_components(
                    tile.stop - tile.start, left[left_idx], right[right_idx]
                )
            ]
        yield pa.record_batch({"a": set_ids, "b": roots}).filter(set_ids != roots)


def _build_verified_edges(
    docs: DataFrame, sets: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Return edges (a, b) between `sets` that give the same connected components as all verified matches."""
    candidates = materialize(find_candidate_pairs(sets, settings))
    pairs = materialize(
        filter_candidate_pairs(candidates.where("NOT is_leaf"), sets, settings)
    )
    members = materialize(
        _members(
            docs,
            sets,
            pairs,
            candidates.where("is_leaf").drop("is_leaf"),
            settings.shingle_words,
        )
    )
    assignments = _assign_parts(
        materialize(_assign_roles(members, settings.percent)), settings.tile_shingles
    )
    with_parts = members.join(
        _meetings(assignments, pairs).hint("shuffle_hash"), "set_id"
    )
    replicated = with_parts.selectExpr(
        "cluster", "part", "set_id", "shingles", "explode(other_parts) AS other"
    )
    tiled = with_columns(
        replicated, low_part="least(part, other)", high_part="greatest(part, other)"
    )
    sorted_tiles = tiled.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "set_id"
    )
    tile_edges = sorted_tiles.mapInArrow(
        partial(_verify_tiles, percent=settings.percent), "a long, b long"
    )
    return tile_edges.union(
        assignments.where("hub IS NOT NULL").select("set_id", "hub")
    )


def _find_connected_components(docs: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` by `DOC_KEY` for each document with at least one word."""
    min_key_sql = "min(struct(doc, version))"
    with working_space(docs.sparkSession):
        schema = "doc long, version long, set_id long, size long, signature binary"
        signatures = materialize(
            map_slices(
                select_with_doc_key(docs, "text"),
                partial(_compute_minhash_batches, settings=settings),
                schema,
            )
        )
        sets = aggregate_by(
            signatures,
            ["set_id"],
            first=min_key_sql,
            size="max(size)",
            signature="first(signature)",
        )
        sets = materialize(sets.select("set_id", "first.*", "size", "signature"))

        roots = connected_components(_build_verified_edges(docs, sets, settings)).toDF(
            "set_id", "root"
        )
        doc_roots = join_skewed(
            signatures.drop("signature"), roots.hint("merge"), ["set_id"], "left"
        )
        doc_roots = materialize(
            doc_roots.selectExpr(
                *DOC_KEY, "size", "coalesce(root, set_id) AS root"
            ).distinct()
        )
        with_min_key = join_aggregate(
            doc_roots, aggregate_by(doc_roots, ["root"], first=min_key_sql), ["root"]
        )
        result_exprs = (
            f"nullif(first.doc, {(1 << 63) - 1}) AS component_id",
            "first = struct(doc, version) AS kept",
        )
        return checkpoint(
            with_min_key.selectExpr(*DOC_KEY, "size AS n_shingles", *result_exprs)
        )


def mark_near_duplicates(
    docs: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Mark near-duplicate documents by adding `n_shingles`, `component_id` and `kept`.

    Two documents match if the Jaccard similarity of their shingle sets, verified on the full sets, is at
    least `settings.percent` percent. `component_id` is the smallest `doc_id` in the connected component, and
    `kept` marks that document. If several texts share an id, the one with the smallest hash is kept.
    Duplicate rows get identical results, so both may be `kept`. Null ids sort last.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Texts are never truncated, and a
    text shorter than the shingle size produces one shingle. A null text, or one without words, has no
    shingles and forms a singleton component. Shingles and full sets are identified by 64-bit hashes.
    """
    defaults = {"n_shingles": "0", "component_id": "doc_id", "kept": "true"}
    marked = join_on_doc_key(docs, _find_connected_components(docs, settings))
    return with_columns(
        marked,
        **{name: f"coalesce({name}, {value})" for name, value in defaults.items()},
    )
