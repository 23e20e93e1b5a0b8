"""Jaccard similarity self-join on word shingles, using Chosen Path (Christiani, Pagh and Sivertsen 2018).

Each shingle set is represented by a MinHash signature of `NUM_SAMPLED_TOKENS` tokens. A run starts with all
sets in one bucket. Each bucket picks one or more signature positions at random and splits on the token at
each position, so two sets land in the same child bucket with probability equal to their similarity.
Oversized buckets are split again, and the rest are compared by brute force. Runs are repeated until the
target recall is reached, and every link (similar pair) is verified against the full sets.

Documents with identical sets are deduplicated before the join. Pairs are never materialized as rows: each is
counted only in the lowest-id bucket its sets share, so a bucket can aggregate its link counts locally and emit
just a spanning forest. A near-duplicate family larger than a tile is first reduced by the exact shortcuts
in `set_families`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import with_columns, aggregate_by, union_all
from celltally.core.graphs import connected_components
from celltally.core.joins import join_aggregate, join_totals
from celltally.core.scratch import checkpoint, materialize
from celltally.llm.arrays import (
    SpanHasher,
    WordSpans,
    to_list_array,
    from_lists,
    mix64,
    ragged_indices,
    find_run_boundaries,
    flatten_text_bytes,
    slice_by_text_size,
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
from celltally.llm.set_families import SetFamilies, assign_families
from celltally.llm.set_matrices import (
    label_connected_components,
    compute_intersection_sizes,
)

NUM_SAMPLED_TOKENS = 64

# Splits applied to oversized buckets before sizes are recounted. Buckets still oversized after the last pass are tiled.
SPLITS_PER_PASS = (1, 2, 3)

# Skip verification for pairs whose sketch similarity is this many standard deviations below the threshold.
SKETCH_DEVIATIONS = 5

SHINGLE_BITS = 52

# When buckets are partitioned into tiles, a set adds one extra unit of load per this many shingles.
SET_UNIT = 1024

TILE_KEY = ["path", "low_part", "high_part"]


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. `recall` is the minimum probability of finding a pair at `threshold`; closer pairs do better.

    Buckets with more than `bucket_sets` sets are oversized. A tile compares about `tile_sets` by `tile_sets` sets.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_sets: int = 128
    tile_sets: int = 512

    def __post_init__(self) -> None:
        if not (
            0.3 <= self.threshold <= 1
            and 0 < self.recall <= 0.99999
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must be from 0.3 to 1, recall at most 0.99999, and shingle_words positive"
            )

    def runs(self) -> int:
        """Return the number of runs needed to reach `recall`, even for a pair that goes through every split."""
        match_counts = np.arange(NUM_SAMPLED_TOKENS + 1)
        match_pmf = np.polynomial.polynomial.polypow(
            [1 - self.threshold, self.threshold], NUM_SAMPLED_TOKENS
        )
        extra_prob, num_branches = math.modf(1 / self.threshold)
        miss_prob = np.zeros(NUM_SAMPLED_TOKENS + 1)
        for _ in range(sum(SPLITS_PER_PASS)):
            branch_miss_prob = 1 - match_counts / NUM_SAMPLED_TOKENS * (1 - miss_prob)
            miss_prob = branch_miss_prob**num_branches * (
                1 - extra_prob + extra_prob * branch_miss_prob
            )
        return next(
            num_runs
            for num_runs in count(1)
            if np.dot(match_pmf, miss_prob**num_runs) <= 1 - self.recall
        )

    def least_agreement(self) -> float:
        """Return the minimum number of matching signature tokens for a pair to be verified."""
        stddev = math.sqrt(
            NUM_SAMPLED_TOKENS * self.threshold * (1 - self.threshold) + 1
        )
        return NUM_SAMPLED_TOKENS * self.threshold - SKETCH_DEVIATIONS * stddev


def _compute_shingle_sets(texts: pa.Array, size: int) -> pa.ListArray:
    """Return the distinct shingle hashes of each text in a single slice."""
    words = WordSpans.of(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets)
    row_ids, positions = ragged_indices(np.maximum(lengths - size + 1, lengths > 0))
    starts = words.offsets[row_ids] + positions
    hashes = SpanHasher(words.hashes())(
        starts, np.minimum(starts + size, words.offsets[row_ids + 1])
    )
    packed_keys = np.sort(
        (row_ids << SHINGLE_BITS).view(np.uint64)
        | hashes.view(np.uint64) >> (64 - SHINGLE_BITS)
    )
    packed_keys = packed_keys[find_run_boundaries(packed_keys)[:-1]]
    offsets = np.searchsorted(
        packed_keys >> SHINGLE_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    return to_list_array(offsets, packed_keys & ((1 << SHINGLE_BITS) - 1))


def _sample_tokens(batches: Batches, shingle_words: int) -> Batches:
    """Compute the shingle set's hash (`set_id`), `size` and MinHash `tokens` for each document that has words."""
    permutations = mix64(np.arange(1, NUM_SAMPLED_TOKENS + 1)) | 1
    for batch in batches:
        shingles, offsets = from_lists(
            _compute_shingle_sets(batch["text"], shingle_words)
        )
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        hashes, starts = mix64(shingles), offsets[nonempty_rows]
        tokens = mix64(
            np.stack(
                [
                    np.minimum.reduceat(hashes * factor, starts)
                    for factor in permutations
                ],
                axis=1,
            )
        )
        set_columns = {
            "set_id": np.add.reduceat(hashes, starts).view(np.int64),
            "size": np.diff(offsets)[nonempty_rows],
            "tokens": to_list_array(
                np.arange(len(nonempty_rows) + 1) * NUM_SAMPLED_TOKENS,
                tokens.view(np.int64).ravel(),
            ),
        }
        yield pa.record_batch(
            {name: batch[name].take(nonempty_rows) for name in DOC_KEY} | set_columns
        )


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each set in bucket `path` to an average of 1 / `threshold` child buckets."""
    extra_prob, num_branches = math.modf(1 / threshold)
    branches_expr = f"sequence(1, {int(num_branches)} + int(pmod(xxhash64(path), 65536) < {extra_prob * 65536}))"
    branches = members.selectExpr("*", f"explode({branches_expr}) AS choice")
    token_expr = f"tokens[int(pmod(xxhash64(path, choice), {NUM_SAMPLED_TOKENS}))]"
    return branches.selectExpr(
        "set_id", "size", "tokens", f"xxhash64(path, choice, {token_expr}) AS path"
    )


def _assign_buckets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each set's final buckets across all runs, with the bucket id as `path` and its set count as `n`."""
    pending = with_columns(sets, paths=f"sequence(1L, {settings.runs()})")
    finalized = []
    for pass_number, num_splits in enumerate(SPLITS_PER_PASS, start=1):
        members = pending.selectExpr(
            "set_id", "size", "tokens", "explode(paths) AS path"
        )
        for _ in range(num_splits):
            members = _split_buckets(members, settings.threshold)
        bucket_sizes = materialize(
            aggregate_by(members, ["path"], n="count(*)").filter("n > 1")
        )
        placed = materialize(
            join_totals(members.select("set_id", "path"), bucket_sizes, ["path"], "n")
        )
        oversized = placed.filter(f"n > {settings.bucket_sets}")
        if pass_number == len(SPLITS_PER_PASS) or oversized.isEmpty():
            break
        finalized.append(placed.filter(f"n <= {settings.bucket_sets}"))
        paths = aggregate_by(oversized, ["set_id"], paths="collect_list(path)")
        pending = materialize(
            pending.select("set_id", "size", "tokens").join(paths, "set_id")
        )
    return union_all([*finalized, placed])


def _find_candidate_pairs(
    tile: pa.RecordBatch, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right rows, and a mask of likely matches that share no clique or lower-id bucket."""
    parts = tile["part"].to_numpy()
    sketches = flatten_text_bytes(tile["sketch"])[0].reshape(-1, NUM_SAMPLED_TOKENS)
    low_part = tile["low_part"][0].as_py()
    high_part = tile["high_part"][0].as_py()
    left = np.flatnonzero(parts == low_part)
    right = np.flatnonzero(parts == high_part)
    is_candidate = (sketches[left, None] == sketches[None, right]).sum(
        axis=2, dtype=np.uint8
    ) >= settings.least_agreement()
    cliques = tile["clique"].to_numpy()
    is_candidate &= cliques[left, None] != cliques[right]
    if low_part == high_part:
        is_candidate = np.triu(is_candidate, 1)
    if is_candidate.any():
        is_candidate &= (
            compute_intersection_sizes(tile["lesser_paths"], left, right) == 0
        )
    return left, right, is_candidate


def _screen_tiles(batches: Batches, settings: JoinSettings) -> Batches:
    """Keep only the rows that belong to a candidate pair and therefore need their text for verification."""
    for batch, tiles in rebatch_by_group(batches, *TILE_KEY):
        needs_text = np.zeros(len(batch), bool)
        min_paths = batch["least_path"].to_numpy()
        paths = batch["path"].to_numpy()
        for tile in tiles:
            if not min_paths[tile].min() == min_paths[tile].max() < paths[tile.start]:
                left, right, is_candidate = _find_candidate_pairs(batch[tile], settings)
                needs_text[tile][left[is_candidate.any(axis=1)]] = needs_text[tile][
                    right[is_candidate.any(axis=0)]
                ] = True
        yield batch.filter(needs_text)


def _verify_tiles(batches: Batches, settings: JoinSettings) -> Batches:
    """Verify candidates and emit, per tile and linked set, its linked document count and component's minimum set id."""
    for batch, tiles in rebatch_by_group(batches, *TILE_KEY):
        texts = batch["text"]
        sets = pa.concat_arrays(
            [
                _compute_shingle_sets(texts[chunk], settings.shingle_words)
                for chunk in slice_by_text_size(texts)
            ]
        )
        set_ids, sizes, doc_counts = (
            batch[name].to_numpy() for name in ("set_id", "size", "copies")
        )
        link_counts = np.zeros(len(batch), np.int64)
        roots = set_ids.copy()
        for tile in tiles:
            left, right, is_linked = _find_candidate_pairs(batch[tile], settings)
            overlap = compute_intersection_sizes(sets[tile], left, right)
            is_linked &= (
                overlap / (sizes[tile][left, None] + sizes[tile][right] - overlap)
                >= settings.threshold
            )
            link_counts[tile][left] += is_linked @ doc_counts[tile][right]
            link_counts[tile][right] += doc_counts[tile][left] @ is_linked
            left_idx, right_idx = is_linked.nonzero()
            roots[tile] = set_ids[tile][
                label_connected_components(
                    tile.stop - tile.start, left[left_idx], right[right_idx]
                )
            ]
        yield pa.record_batch(
            {"set_id": set_ids, "links": link_counts, "root": roots}
        ).filter(link_counts > 0)


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "set_id")


def _join_texts(sets: DataFrame, docs: DataFrame) -> DataFrame:
    texts = select_with_doc_key(docs, "text").join(
        sets.select(*DOC_KEY).distinct().hint("shuffle_hash"), DOC_KEY, "left_semi"
    )
    return sets.join(materialize(texts.distinct()), DOC_KEY)


def _partition_buckets(placed: DataFrame, sets: DataFrame, tile_sets: int) -> DataFrame:
    """Assign each set a partition (`part`) per bucket and the number of leading partitions (`parts`) to compare with.

    A clique larger than a tile can be the bucket's core. Its partitions come last and are not compared with each other.
    """
    members = materialize(
        placed.select("set_id", "path").join(
            sets.select("set_id", "size", "clique"), "set_id"
        )
    )
    clique_stats = aggregate_by(
        members,
        ["path", "clique"],
        sets="count(*)",
        load=f"sum(1 + size div {SET_UNIT})",
    )
    core_expr = f"max(if(sets > {tile_sets}, struct(load, clique), NULL))"
    bucket_stats = aggregate_by(
        clique_stats,
        ["path"],
        n="sum(sets)",
        cliques="count(*)",
        load="sum(load)",
        core=core_expr,
    )
    with_part_counts = with_columns(
        join_totals(
            members, materialize(bucket_stats.filter("cliques > 1")), ["path"], "n"
        ),
        in_core="clique <=> core.clique",
        core_parts=f"least(ceil(coalesce(core.load, 0) / {tile_sets}), n)",
        rim_parts=f"least(ceil((load - coalesce(core.load, 0)) / {tile_sets}), n)",
    )
    part_expr = "if(in_core, rim_parts + pmod(set_id, core_parts), pmod(set_id, rim_parts)) AS part"
    return with_part_counts.selectExpr(
        "set_id", "path", part_expr, "rim_parts + if(in_core, 0, core_parts) AS parts"
    )


def _compare_buckets(
    docs: DataFrame, sets: DataFrame, placed: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compare all pairs in each bucket: filter on sketches, then verify the remaining sets against their texts."""
    partitioned = _partition_buckets(placed, sets, settings.tile_sets)
    buckets = aggregate_by(
        partitioned, ["set_id"], buckets="collect_set(struct(path, part, parts))"
    )
    sketch_expr = "unhex(array_join(transform(tokens, token -> lpad(hex(token & 255), 2, '0')), ''))"
    with_sketches = with_columns(
        sets.join(buckets, "set_id"), sketch=sketch_expr, paths="buckets.path"
    ).drop("tokens")
    members = with_columns(
        with_sketches.selectExpr("* EXCEPT (buckets)", "inline(buckets)"),
        least_path="array_min(paths)",
        lesser_paths="filter(paths, other -> other < path)",
    ).selectExpr(
        "* EXCEPT (paths, parts)", "explode(sequence(0L, parts - 1)) AS other_part"
    )
    tiled = with_columns(
        members,
        low_part="least(part, other_part)",
        high_part="greatest(part, other_part)",
    )
    candidates = materialize(
        _by_tile(tiled).mapInArrow(
            partial(_screen_tiles, settings=settings), tiled.schema
        )
    )
    verify = partial(_verify_tiles, settings=settings)
    return materialize(
        _by_tile(_join_texts(candidates, docs)).mapInArrow(
            verify, "set_id long, links long, root long"
        )
    )


def _add_shingles(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        shingles = _compute_shingle_sets(batch["text"], shingle_words).cast(
            pa.list_(pa.int64())
        )
        yield batch.drop_columns("text").append_column("shingles", shingles)


def _link_sets(docs: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return materialized (set_id, links, root) rows. A set's `links` sum to its linked documents in other sets."""
    placed = _assign_buckets(sets, settings)
    if placed.filter(f"n > {settings.tile_sets}").isEmpty():
        return _compare_buckets(
            docs, with_columns(sets, clique="set_id"), placed, settings
        )

    family_members = materialize(
        sets.drop("tokens").join(assign_families(placed, settings.tile_sets), "set_id")
    )
    texts = _join_texts(family_members, docs).select(
        "set_id", "family", "size", "copies", "text"
    )
    schema = "set_id long, family long, size long, copies long, shingles array<long>"
    shingled = materialize(
        map_slices(
            texts, partial(_add_shingles, shingle_words=settings.shingle_words), schema
        )
    )
    families = SetFamilies.of(shingled, settings.threshold)
    return families.complete(
        _compare_buckets(docs, families.representatives(sets), placed, settings)
    )


def _find_linked_documents(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return `class_id`, `n_links` and `kept` for every document with at least one link, keyed by `DOC_KEY`."""
    first_doc_expr = "min(struct(doc, version))"
    with working_space(docs.sparkSession):
        compute_signatures = partial(
            _sample_tokens, shingle_words=settings.shingle_words
        )
        schema = "doc long, version long, set_id long, size long, tokens array<long>"
        signatures = materialize(
            map_slices(select_with_doc_key(docs, "text"), compute_signatures, schema)
        )
        sets = aggregate_by(
            signatures,
            ["set_id"],
            first=first_doc_expr,
            size="max(size)",
            tokens="first(tokens)",
            copies="count(*)",
        )
        sets = materialize(sets.select("set_id", "first.*", "size", "tokens", "copies"))
        links = _link_sets(docs, sets, settings)

        roots = connected_components(
            links.selectExpr("set_id AS a", "root AS b")
        ).withColumnRenamed("node", "set_id")
        partials = [
            sets.selectExpr("set_id", *DOC_KEY, "copies - 1 AS links"),
            links.select("set_id", "links"),
            roots,
        ]
        aggregations = dict(
            doc="max(doc)",
            version="max(version)",
            n_links="sum(links)",
            root="coalesce(max(root), set_id)",
        )
        linked_sets = materialize(
            aggregate_by(union_all(partials), ["set_id"], **aggregations).filter(
                "n_links > 0"
            )
        )
        clusters = join_aggregate(
            linked_sets.drop(*DOC_KEY),
            aggregate_by(linked_sets, ["root"], first=first_doc_expr),
            ["root"],
        )
        members = join_aggregate(
            signatures.select(*DOC_KEY, "set_id").distinct(),
            clusters,
            ["set_id"],
            signatures.count(),
        )
        class_id_expr = f"nullif(first.doc, {(1 << 63) - 1}) AS class_id"
        return checkpoint(
            members.selectExpr(
                *DOC_KEY,
                class_id_expr,
                "n_links",
                "first = struct(doc, version) AS kept",
            )
        )


def join_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Add `n_links` (the number of other rows with similarity of at least `threshold`), `class_id` and `kept`.

    A cluster is a connected component of linked documents, and its `class_id` is its minimum `doc_id`.
    `kept` marks the cluster's first document, breaking ties on id by the lowest text hash. Duplicate rows
    are linked to each other and get identical results, so more than one row may be `kept`.

    Texts are lowercased and split on ASCII whitespace. A text shorter than a shingle becomes a single
    shingle. A text that is null or has no words matches nothing and forms a singleton cluster.
    Shingles are identified by 52-bit hashes and whole sets by 64-bit hashes.
    """
    singleton_defaults = dict(
        class_id="coalesce(class_id, doc_id)",
        n_links="coalesce(n_links, 0)",
        kept="coalesce(kept, true)",
    )
    return with_columns(
        join_on_doc_key(docs, _find_linked_documents(docs, settings)),
        **singleton_defaults,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate to exactly one row per `join_near_duplicates` cluster, chosen arbitrarily from its `kept` rows."""
    keep_flags = (
        _find_linked_documents(docs, settings)
        .select(*DOC_KEY, "kept")
        .hint("shuffle_hash")
    )
    rows = select_with_doc_key(docs, F.struct("*").alias("row")).join(
        keep_flags, DOC_KEY, "left"
    )
    return rows.filter("kept IS NOT false").dropDuplicates(DOC_KEY).select("row.*")
