"""Exact and fuzzy line deduplication using a partition-based edit distance join (Pass-Join, Li et al. 2011).

If a line is split into k + 1 disjoint segments, any line within k edits contains one of them unchanged,
at nearly the same position. Lines are indexed by their segments and probe the index with the few
substrings that could match a segment. Only lines that share a bucket are compared.

This holds for any choice of k + 1 segments. When many distinct lines share a segment, as templated lines
do, they are resegmented at the positions where they differ. A short variable field has too few such
positions for a single segment to be selective. It is split into k + t segments, at least t of which
remain unchanged, and lines are indexed by every combination of t segments.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations, islice, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import with_columns, aggregate_by, union_all
from celltally.core.joins import Lookup, join_totals
from celltally.core.scratch import checkpoint, materialize
from celltally.llm.arrays import (
    SpanHasher,
    to_code_points,
    mix64,
    slice_by_text_size,
    rebatch_by_group,
)
from celltally.llm.bit_filter import build_bit_filter, passing
from celltally.llm.corpus import (
    DOC_KEY,
    Batches,
    join_on_doc_key,
    select_with_doc_key,
    map_slices,
    with_struct_fields,
    working_space,
)
from celltally.llm.edit_distance import is_within_edit_distance
from celltally.llm.expressions import let

MAX_EDIT_DISTANCE = 3
MIN_FUZZY_MATCH_LENGTH = 30

# Approximate number of lines per tile on each side (probe and index).
# A long line counts as one extra line for every `LINE_UNIT` characters.
MAX_LINES_PER_TILE = 1024
LINE_UNIT = 2048

# Maximum number of times an oversized bucket is resegmented. Buckets that are still oversized are compared in tiles.
MAX_RESEGMENT_ROUNDS = 2

# Maximum number of pieces in a new segment. Each piece distinguishes the largest achievable fraction of lines listed
# in `PIECES_BY_SHARE`. The smaller that fraction, the more pieces a bucket key needs.
PIECES_PER_SEGMENT = 8
PIECES_BY_SHARE = {1: 1, 0.995: 2, 0.8: 4}

# Limit segment combinations so that a line probes at most this many new buckets per oversized bucket.
MAX_PROBES = 512

HISTOGRAM_BINS = 32
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
LINE_KEY = [*DOC_KEY, "line_no"]


def _compute_segment_size(lengths: np.ndarray, num_segments: int) -> np.ndarray:
    """Divide each length evenly and keep the three most significant bits, so that similar lengths share an index."""
    sizes = lengths // num_segments
    dropped_bits = np.maximum(np.frexp(sizes)[1] - 3, 0)
    return sizes >> dropped_bits << dropped_bits


def _generate_index_entries(
    batches: Batches, max_edits: int, only: Broadcast | None
) -> Batches:
    """Yield the buckets that each line probes, optionally restricted by the bit filter `only`.

    `holds` marks the buckets of the line's own segments. The leading segments are at fixed offsets from
    the start of the line and the rest from its end. At least one unchanged segment has no more edits than
    segments between it and its end of the line, which bounds how far it can have shifted.
    """
    num_segments = max_edits + 1
    for batch in batches:
        code_points, offsets = to_code_points(batch["text"])
        hash_spans = SpanHasher(code_points)
        lengths = np.diff(offsets) - 1
        line_ids = batch["line_id"].to_numpy()
        candidate_sizes = _compute_segment_size(
            lengths[:, None] + np.arange(-max_edits, max_edits + 1), num_segments
        )
        line_indices, size_indices = np.nonzero(np.diff(candidate_sizes, prepend=-1))
        sizes = candidate_sizes[line_indices, size_indices]
        lengths = lengths[line_indices]
        entry_batches = []
        for segment in range(num_segments):
            max_shift = min(segment, max_edits - segment)
            base_starts = (
                segment * sizes
                if segment == max_shift
                else lengths - (max_shift + 1) * sizes
            )
            for shift in range(-max_shift, max_shift + 1):
                starts = offsets[line_indices] + np.clip(
                    base_starts + shift, 0, lengths - sizes
                )
                entries = {
                    "bucket": hash_spans(starts, starts + sizes)
                    ^ mix64(sizes * num_segments + segment).view(np.int64),
                    "line_id": line_ids[line_indices],
                    "holds": (sizes == candidate_sizes[line_indices, max_edits])
                    & (shift == 0),
                    "load": (1 + lengths // LINE_UNIT).astype(np.int32),
                }
                entry_batches.append(pa.record_batch(entries))
        all_entries = pa.concat_batches(entry_batches)
        yield (
            all_entries
            if only is None
            else all_entries.take(passing(all_entries["bucket"].to_numpy(), only))
        )


def _meetings(entries: DataFrame, several: str = "count(*) > 1") -> DataFrame:
    """Materialize the buckets that have multiple lines and at least one indexed segment, with their `total_load`.

    `several` is the SQL aggregate predicate that tests whether a bucket has multiple lines.
    """
    bucket_stats = aggregate_by(
        entries,
        ["bucket"],
        is_shared=several,
        is_held="bool_or(holds)",
        total_load="sum(load)",
    )
    return materialize(
        bucket_stats.filter("is_shared AND is_held").select("bucket", "total_load")
    )


def _collect_candidate_buckets(
    entries: DataFrame, shared_buckets: DataFrame
) -> DataFrame:
    """Collect the entries in `shared_buckets` into a `buckets` array per `line_id`, and materialize the result."""
    shared_entries = join_totals(entries, shared_buckets, ["bucket"], "total_load")
    return materialize(
        aggregate_by(
            shared_entries,
            ["line_id"],
            buckets="collect_list(struct(bucket, holds, load, total_load))",
        )
    )


def _build_segment_buckets(lines: DataFrame, max_edits: int) -> DataFrame:
    """Build each line's candidate buckets from equal-sized segments.

    Most entries share a bucket with no other entry, so they are filtered out before the join.
    """

    def build_entries(only: Broadcast | None = None) -> DataFrame:
        generate_entries = partial(
            _generate_index_entries, max_edits=max_edits, only=only
        )
        return map_slices(
            lines.select("line_id", "text"),
            generate_entries,
            "bucket long, line_id long, holds boolean, load int",
        )

    shared_buckets = _meetings(build_entries())
    return _collect_candidate_buckets(
        build_entries(build_bit_filter(shared_buckets, "bucket")), shared_buckets
    )


def _generate_probes(
    num_segments: int, max_edits: int
) -> Iterator[list[tuple[int, int]]]:
    """Yield (segment, shift) lists for every combination of all but `max_edits` segments and every shift to probe.

    Scan a line with a counter that increments for each edit and decrements for each segment. Every new minimum
    occurs at an unchanged segment, after exactly as many edits as skipped segments, which bounds its shift.
    """
    for selected in combinations(range(num_segments), num_segments - max_edits):
        gaps = [
            current - previous - 1 for previous, current in pairwise((-1, *selected))
        ]
        for shift_deltas in product(*(range(-gap, gap + 1) for gap in gaps)):
            yield list(zip(selected, accumulate(shift_deltas)))


def _get_segment_counts(max_edits: int) -> list[int]:
    """Return the allowed segment counts for resegmenting the lines of an oversized bucket."""
    counts = range(max_edits + 2, max_edits + max(PIECES_BY_SHARE.values()) + 1)
    return [
        max_edits + 1,
        *(
            count
            for count in counts
            if not any(islice(_generate_probes(count, max_edits), MAX_PROBES, None))
        ),
    ]


def _find_selective_boundaries(texts: pa.Array, max_edits: int) -> list[int] | None:
    """Find boundaries for the fewest segments that distinguish adjacent `texts` with any `max_edits` segments omitted."""
    code_points, offsets = to_code_points(texts)
    max_length = np.diff(offsets).max()
    pairs = list(pairwise(np.split(code_points, offsets[1:-1])))
    if not pairs:
        return None
    pair_offsets = np.arange(len(pairs)) * (max_length + 1)
    diffs_by_pair = [
        np.append(np.flatnonzero(left[: len(right)] != right[: len(left)]), max_length)
        for left, right in pairs
    ]
    diff_positions = np.concatenate(
        [offset + positions for offset, positions in zip(pair_offsets, diffs_by_pair)]
    )
    segment_counts = _get_segment_counts(max_edits)
    boundaries = None
    for fraction, required_pieces in PIECES_BY_SHARE.items():
        piece_boundaries = [0]
        while len(piece_boundaries) <= PIECES_PER_SEGMENT * (max_edits + 1):
            next_diffs = (
                diff_positions[
                    diff_positions.searchsorted(pair_offsets + piece_boundaries[-1])
                ]
                - pair_offsets
            )
            if (
                piece_end := int(np.quantile(next_diffs, fraction, method="higher"))
            ) == max_length:
                break
            piece_boundaries.append(piece_end + 1)
        num_pieces = len(piece_boundaries) - 1
        for num_segments in (count for count in segment_counts if count <= num_pieces):
            boundaries = [
                piece_boundaries[num_pieces * i // num_segments]
                for i in range(num_segments + 1)
            ]
            if (num_segments - max_edits) * (
                num_pieces // num_segments
            ) >= required_pieces:
                return boundaries
    return boundaries


def _choose_segment_boundaries(probes: DataFrame, max_edits: int) -> DataFrame:
    """Choose new segment boundaries (`cuts`) for buckets that resegmenting would shrink, sampling one part of each.

    The boundaries affect only performance, not results. The sample's first line ID becomes the bucket's
    `family`, which buckets from the same template usually share.
    """

    def choose_boundaries(batches: Batches) -> Batches:
        for batch, groups in rebatch_by_group(batches, "bucket"):
            boundaries = [
                _find_selective_boundaries(batch["text"][group], max_edits)
                for group in groups
            ]
            first_rows = batch.select(["bucket", "line_id"]).take(
                [group.start for group in groups]
            )
            bucket_families = first_rows.rename_columns(["bucket", "family"])
            yield bucket_families.append_column(
                "cuts", pa.array(boundaries, pa.list_(pa.int32()))
            ).drop_null()

    sample_df = probes.filter(
        "probe_parts > 1 AND pmod(line_id, probe_parts) = 0"
    ).select("bucket", "line_id", "text")
    sorted_df = (
        sample_df.repartition("bucket")
        .distinct()
        .sortWithinPartitions("bucket", "line_id")
    )
    return sorted_df.mapInArrow(
        choose_boundaries, "bucket long, family long, cuts array<int>"
    )


def _resegment_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Build new candidate buckets from the segments defined by each bucket's `cuts`.

    Segments past the end of a line are truncated or empty. A line is segmented only once for all buckets in its
    `family`. Each line produces many entries, so the partition count is set explicitly to prevent coalescing.
    """
    repartitioned_df = members.repartition(
        int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), "line_id"
    )
    lines = aggregate_by(
        repartitioned_df,
        ["line_id", "family", "cuts", "load", "text"],
        holds="bool_or(holds)",
    )
    probes_by_count = {
        count: [
            [{"segment": segment, "shift": shift} for segment, shift in probe]
            for probe in _generate_probes(count, max_edits)
        ]
        for count in _get_segment_counts(max_edits)
    }
    probe_map = F.from_json(
        F.lit(json.dumps(probes_by_count)),
        "map<string, array<array<struct<segment: int, shift: int>>>>",
    )
    probes_df = lines.withColumn(
        "probe", F.explode(probe_map[F.expr("string(size(cuts) - 1)")])
    )
    segment_expr = "substr(text, cuts[one.segment] + one.shift + 1, cuts[one.segment + 1] - cuts[one.segment])"
    bucket_expr = f"xxhash64(family, cuts, probe.segment, transform(probe, one -> {segment_expr})) AS bucket"
    entries = probes_df.selectExpr(
        bucket_expr,
        "line_id",
        "holds AND forall(probe, one -> one.shift = 0) AS holds",
        "load",
    )
    # With segments this short, two probes from the same line often hash to the same bucket, so require distinct lines.
    return _collect_candidate_buckets(
        entries, _meetings(entries, several="min(line_id) < max(line_id)")
    )


def _compute_char_histograms(texts: pa.Array) -> np.ndarray:
    """Return each text's binned character counts and length. One edit changes the L1 distance by at most 2."""
    histograms = []
    for chunk in slice_by_text_size(texts):
        code_points, offsets = to_code_points(texts[chunk])
        row_offsets = np.arange(len(offsets) - 1) * HISTOGRAM_BINS
        bin_indices = (
            np.repeat(row_offsets, np.diff(offsets)) + code_points % HISTOGRAM_BINS
        )
        counts = np.bincount(
            bin_indices, minlength=len(row_offsets) * HISTOGRAM_BINS
        ).reshape(-1, HISTOGRAM_BINS)
        histograms.append(np.column_stack([counts, np.diff(offsets)]).astype(np.int32))
    return np.concatenate(histograms)


def _verify_tiles(batches: Batches, max_edits: int) -> Batches:
    """Yield the keys of probe lines within `max_edits` of an earlier indexed line, stopping at each line's first match."""
    for batch, tiles in rebatch_by_group(batches, "bucket", "probe_part", "index_part"):
        (code_points, offsets), histograms = to_code_points(
            batch["text"]
        ), _compute_char_histograms(batch["text"])
        is_indexed = batch["indexed"].to_numpy(zero_copy_only=False)
        duplicate_rows = []
        for tile in tiles:
            indexed = tile.start + np.flatnonzero(is_indexed[tile])
            probes = tile.start + np.flatnonzero(~is_indexed[tile])
            indexed_histograms = histograms[indexed]
            for probe, num_earlier in zip(
                probes.tolist(), indexed.searchsorted(probes).tolist()
            ):
                if not num_earlier:
                    continue
                candidates = indexed[:num_earlier][
                    abs(indexed_histograms[:num_earlier] - histograms[probe]).sum(
                        axis=1
                    )
                    <= 2 * max_edits
                ]
                line = code_points[offsets[probe] : offsets[probe + 1]]
                if any(
                    is_within_edit_distance(
                        line, code_points[offsets[row] : offsets[row + 1]], max_edits
                    )
                    for row in candidates
                ):
                    duplicate_rows.append(probe)
        yield batch.select(LINE_KEY).take(np.array(duplicate_rows, np.int64))


def _compare(probes: DataFrame, indexed: DataFrame, max_edits: int) -> DataFrame:
    """Compare each probe with the indexed lines in its bucket, using a grid of `probe_parts` by `index_parts` tiles."""

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        part_expr = f"pmod(line_id, {side}_parts) AS {side}_part"
        replicate_expr = (
            f"explode(sequence(0L, {other_side}_parts - 1)) AS {other_side}_part"
        )
        return df.selectExpr(
            "bucket",
            *LINE_KEY,
            "text",
            f"{side == 'index'} AS indexed",
            part_expr,
            replicate_expr,
        )

    tile_key = ["bucket", "probe_part", "index_part"]
    tiled_df = union_all(
        [
            assign_tiles(probes, "probe", "index"),
            assign_tiles(indexed, "index", "probe"),
        ]
    )
    sorted_df = tiled_df.repartition(*tile_key).sortWithinPartitions(
        *tile_key, *LINE_KEY, "indexed"
    )
    return sorted_df.mapInArrow(
        partial(_verify_tiles, max_edits=max_edits),
        "doc long, version long, line_no int",
    )


def _find_near_duplicate_lines(
    lines: DataFrame,
    buckets: DataFrame,
    max_edits: int,
    tile_lines: int,
    remaining_rounds: int,
) -> DataFrame:
    """Return the keys of the distinct `lines` that are within `max_edits` of an earlier line in one of their `buckets`.

    A bucket that fits in one tile is resolved in a single pass. In an oversized bucket, each line is first
    compared only with the earliest indexed line, which resolves large groups of near duplicates in linear time.
    If many lines remain, the bucket is resegmented where they differ. If that would not help, they are
    compared with all of the bucket's indexed lines in tiles.
    """
    candidate_lines = materialize(lines.join(buckets.hint("shuffle_hash"), "line_id"))
    members = candidate_lines.selectExpr("* EXCEPT (buckets)", "inline(buckets)")
    members = with_columns(
        members, probe_parts=f"ceil(total_load / {tile_lines})", index_parts="1"
    )
    oversized_df = members.filter("probe_parts > 1")
    earliest_expr = (
        f"min(struct({', '.join(LINE_KEY)}, line_id, text, probe_parts, index_parts))"
    )
    earliest_lines = aggregate_by(
        oversized_df.filter("holds"), ["bucket"], leader=earliest_expr
    ).select("bucket", "leader.*")
    duplicates_df = materialize(
        _compare(
            members,
            union_all([members.filter("holds AND probe_parts = 1"), earliest_lines]),
            max_edits,
        )
    )
    if oversized_df.isEmpty():
        return duplicates_df

    oversized_df = with_columns(oversized_df, index_parts="probe_parts").drop(
        "probe_parts"
    )
    unmatched_df = materialize(oversized_df.join(duplicates_df, LINE_KEY, "left_anti"))
    grid_lookup = Lookup.of(
        aggregate_by(
            unmatched_df, ["bucket"], probe_parts=f"ceil(sum(load) / {tile_lines})"
        )
    )
    if (
        remaining_rounds
        and not (
            boundary_lookup := Lookup.of(
                _choose_segment_boundaries(
                    grid_lookup.join(unmatched_df, ["bucket"]), max_edits
                )
            )
        ).is_empty
    ):
        refined_buckets = _resegment_buckets(
            boundary_lookup.join(oversized_df, ["bucket"]), max_edits
        )
        duplicates_df = duplicates_df.union(
            _find_near_duplicate_lines(
                candidate_lines.drop("buckets"),
                refined_buckets,
                max_edits,
                tile_lines,
                remaining_rounds - 1,
            )
        )
        grid_lookup = Lookup.of(
            grid_lookup.table.join(boundary_lookup.table, "bucket", "left_anti")
        )
    probes, indexed = (
        grid_lookup.join(df, ["bucket"])
        for df in (unmatched_df, oversized_df.filter("holds"))
    )
    return duplicates_df.union(_compare(probes, indexed, max_edits))


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDIT_DISTANCE,
    min_near_length: int = MIN_FUZZY_MATCH_LENGTH,
    tile_lines: int = MAX_LINES_PER_TILE,
) -> DataFrame:
    """Add `kept_text`, the document text without lines that duplicate an earlier line in the corpus.

    Lines are split on line feeds and ordered by `doc_id` and position. Two lines are duplicates if they are
    equal, or if both have at least `min_near_length` characters and are within `max_edits` edits. Lines are
    compared against the original input, so the earlier line may itself be removed. Blank lines are always
    kept. `n_lines` counts the non-blank lines and `n_removed` counts the removed lines.

    Null text produces an empty string. Texts with the same ID are ordered by hash. Duplicate rows are treated
    as one document and all keep the same lines. `tile_lines` limits memory per task and does not affect the result.
    """
    if not 0 <= 2 * max_edits < min_near_length:
        raise ValueError(
            "min_near_length must be more than twice max_edits, which cannot be negative"
        )
    with working_space(docs.sparkSession):
        lines = select_with_doc_key(docs, "text").select(
            *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "text")
        )
        non_blank_lines = lines.filter(F.col("text").rlike(NON_WHITESPACE_PATTERN))
        first_occurrences = aggregate_by(
            non_blank_lines, ["text"], place=f"min(struct({', '.join(LINE_KEY)}))"
        )
        first_occurrences = materialize(
            first_occurrences.selectExpr("place.*", "xxhash64(text) AS line_id", "text")
        )
        eligible_lines = first_occurrences.filter(F.length("text") >= min_near_length)
        near_duplicates = _find_near_duplicate_lines(
            eligible_lines,
            _build_segment_buckets(eligible_lines, max_edits),
            max_edits,
            tile_lines,
            MAX_RESEGMENT_ROUNDS,
        )
        retained_lines = first_occurrences.select(*LINE_KEY).join(
            near_duplicates, LINE_KEY, "left_anti"
        )
        # `kept_text` temporarily stores the retained line numbers and is overwritten with the text below.
        retained_by_doc = checkpoint(
            aggregate_by(retained_lines, DOC_KEY, kept_text="collect_list(line_no)")
        )

    def build_output_struct(lines: Column) -> Column:
        blank_line_nos = F.array_compact(
            F.transform(
                lines,
                lambda line, line_no: F.when(
                    ~line.rlike(NON_WHITESPACE_PATTERN), line_no
                ),
            )
        )
        retained_line_nos = F.coalesce("kept_text", F.array())
        n_lines = (F.size(lines) - F.size(blank_line_nos)).cast("long")
        text = F.concat_ws(
            "\n",
            F.transform(
                F.sort_array(F.concat(blank_line_nos, retained_line_nos)),
                lambda line_no: lines[line_no],
            ),
        )
        n_removed = n_lines - F.size(retained_line_nos)
        return F.struct(
            n_lines.alias("n_lines"),
            n_removed.alias("n_removed"),
            text.alias("kept_text"),
        )

    return with_struct_fields(
        join_on_doc_key(docs, retained_by_doc),
        let(F.split(F.coalesce("text", F.lit("")), "\n"), build_output_struct),
    )
