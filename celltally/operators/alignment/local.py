"""Local alignment to the genome, with insertions, deletions, clipped ends and any number of introns.

Seed matches give each read its candidate loci. Loci are then grouped into bundles by genomic region, and each
bundle is cogrouped with its reference region once, so a task can search around all its loci for short read segments.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from celltally.core.frames import (
    run_concurrently,
    with_columns,
    aggregate_by,
    union_all,
)
from celltally.core.joins import Lookup
from celltally.core.scratch import checkpoint
from celltally.functions.base_matching import gapless_score, is_reverse
from celltally.functions.chaining import (
    LOCUS_BITS,
    MISMATCH_PENALTY,
    Diagonals,
    find_best_alignments,
)
from celltally.functions.extension import extend
from celltally.functions.matrices import (
    byte_lengths,
    group_by_length,
    to_oriented_matrix,
)
from celltally.functions.stretches import ReferenceRegion
from celltally.operators.alignment.introns import build_junction_kmers, splice_sites
from celltally.operators.alignment.mates import SEQ_HASH_SQL, AlignerSettings, Mates
from celltally.operators.alignment.seeds import (
    FREQUENT_ABOVE,
    READ_LENGTH_SQL,
    SEED_LENGTH,
    Index,
    SeedOccurrences,
    add_diagonal_columns,
    extract_seeds,
)
from celltally.operators.intervals import IntervalIndex
from celltally.operators.sequences import SequenceTiles
from celltally.sources.fasta import TILE_STEP

MIN_SCORE = 30

# Distance in bases between seed starts. It is halved for short reads, which have few seeds.
SEED_STRIDE = 8
SHORT_READ_LENGTH = 64

# Drop a locus if another locus of the same read has more than this many times as many distinct seeds.
SUPPORT_RATIO = 4

# A bundle's loci start in the same 2^19-base region, and total about BUNDLE_BASES read bases over all diagonals.
REGION_BITS = 19
BUNDLE_BASES = 1 << 20

# Each bundle re-indexes its region, so once a region has one bundle per core, bundles grow up to this size.
LARGE_BUNDLE_BASES = 1 << 23

# Bundles are small but slow and skewed, so use more tasks than there are shuffle partitions, without coalescing.
TASKS_PER_PARTITION = 4

DIAGONAL_KEY = ["digest", "strand", "contig", "length", "start"]
BUNDLE_KEY = ["contig", "stretch", "salt"]
HITS_SCHEMA = """seq string, strand string, contig string,
    pos long, end_pos long, cigar string, mismatches int, score int"""


def _diagonals(matches: DataFrame) -> DataFrame:
    """Return the diagonal of each match, with its seed encoded as one bit of a 64-bit mask."""
    seed_bit_sql = "shiftleft(1L, int(offset * 64L div greatest(length, 64))) AS seeds"
    return add_diagonal_columns(matches).selectExpr(
        "seq AS digest", "length", "strand", "contig", "start", seed_bit_sql
    )


def _unproven(
    seeds: DataFrame, anchored: DataFrame, sequences: DataFrame, genome: SequenceTiles
) -> DataFrame:
    """Return the frequent `seeds` of reads that could align equally well at a locus where no other seed matches.

    Such a locus incurs a mismatch in each of the other disjoint seeds, or a clipped base at an end of the
    read, which bounds its score. A read that exceeds this bound on an `anchored` diagonal has no such locus.
    If a k-mer recurs within the read, as in a simple repeat, only its first and last seeds are kept.
    """
    is_disjoint = f"occurrences IS NULL AND offset % {SEED_LENGTH} = 0"
    penalty_sql = f"least({1 + MISMATCH_PENALTY}, 1 + offset, 1 + length - offset - {SEED_LENGTH})"
    reads = aggregate_by(
        seeds.withColumnRenamed("seq", "digest"),
        ["digest"],
        ceiling=f"max(length) - sum(if({is_disjoint}, {penalty_sql}, 0))",
        frequent="collect_list(nvl2(occurrences, struct(length, offset, word, side, occurrences), NULL))",
    ).filter("size(frequent) > 0")
    candidates = (
        reads.select("digest")
        .join(sequences.hint("merge"), "digest")
        .join(anchored.hint("merge"), "digest")
    )
    with_reference = genome.with_padded_bases(candidates, "start", "length", "bases")
    scored = with_reference.withColumn(
        "score", gapless_score("seq", "strand", "bases", MISMATCH_PENALTY)
    )
    with_best_score = reads.join(
        aggregate_by(scored, ["digest"], score="max(score)").hint("merge"),
        "digest",
        "left",
    )
    required_seeds = with_best_score.filter("coalesce(score, 0) <= ceiling").selectExpr(
        "digest AS seq", "inline(frequent)"
    )
    group_keys = ["seq", "length", "word", "side", "occurrences"]
    outermost_seeds = aggregate_by(
        required_seeds,
        group_keys,
        offsets="array_distinct(array(min(offset), max(offset)))",
    )
    return outermost_seeds.selectExpr(*group_keys, "explode(offsets) AS offset")


def _find_seed_diagonals(
    sequences: DataFrame,
    offsets: str,
    places: SeedOccurrences,
    genome: SequenceTiles,
    junction_kmers: Lookup,
) -> DataFrame:
    """Return the diagonals of all seeds, skipping frequent seeds that provably cannot add a best locus.

    A frequent k-mer first matches one placeholder row with a null contig, flagging the few reads that need a second pass.
    """

    def extract_counted_seeds(reads: DataFrame) -> DataFrame:
        return places.counted(extract_seeds(reads, offsets, SEQ_HASH_SQL, MIN_SCORE))

    extra_lookup = Lookup.of_stored(
        union_all([junction_kmers.table, places.frequent.table.select("word")])
    )
    matched = _diagonals(
        places.rare_matches(
            extract_counted_seeds(sequences), FREQUENT_ABOVE, extra_lookup
        )
    )
    diagonals = checkpoint(aggregate_by(matched, DIAGONAL_KEY, seeds="bit_or(seeds)"))
    anchored = diagonals.filter("contig IS NOT NULL")
    flagged_digests = Lookup.of(
        diagonals.filter("contig IS NULL").select("digest").distinct()
    )
    reads, flagged_diagonals = (
        flagged_digests.join(df, ["digest"], "left_semi")
        for df in (sequences, anchored)
    )
    reads = checkpoint(reads)
    return union_all(
        [
            anchored,
            _diagonals(
                places.matches(
                    _unproven(
                        extract_counted_seeds(reads), flagged_diagonals, reads, genome
                    )
                )
            ),
        ]
    )


def _extend_across_long_introns(
    diagonals: DataFrame, sites: IntervalIndex
) -> DataFrame:
    """Add the diagonals across the splice `sites` and deduplicate, recording the `farthest` diagonal each links to."""
    intervals = with_columns(
        diagonals, start_pos="start + 1", end_pos="start + length - 1"
    )
    linked = sites.join(intervals, "left").selectExpr(
        *("digest", "length", "strand", "contig", "seeds"),
        "start - shift + gap AS farthest",
        "explode(nvl2(gap, array(start - shift, start - shift + gap), array(start))) AS start",
    )
    return aggregate_by(
        linked.repartition(*DIAGONAL_KEY[:3]),
        DIAGONAL_KEY,
        seeds="bit_or(seeds)",
        farthest="max(farthest)",
    )


def _group_into_loci(diagonals: DataFrame, max_intron: int) -> DataFrame:
    """Group diagonals that are within two introns of each other into loci, with their sorted `starts`.

    An alignment changes diagonal at most once per seed length, which limits its span. A longer locus, such as
    a tandem repeat, is split into pieces that overlap by that span, so every alignment fits within one piece.
    """
    read_window = "PARTITION BY digest, strand, contig"
    ordered_window = f"{read_window} ORDER BY start"
    reach_sql = f"greatest(start + {2 * max_intron}, farthest)"
    previous_reach_sql = f"max({reach_sql}) OVER ({ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_locus_starts = with_columns(
        diagonals, opening=f"if(start <= {previous_reach_sql}, NULL, start)"
    )
    with_spans = with_columns(
        with_locus_starts,
        origin=f"max(opening) OVER ({ordered_window})",
        span=f"length div {SEED_LENGTH} * max({reach_sql} - start) OVER ({read_window})",
    )
    last_piece = "(start - origin) div span"
    loci = aggregate_by(
        with_spans.selectExpr(
            "*",
            f"explode(sequence(greatest({last_piece} - 1, 0), {last_piece})) AS piece",
        ),
        ["digest", "strand", "contig", "origin", "piece"],
        starts="sort_array(collect_set(start))",
        support="bit_count(bit_or(seeds))",
    )
    with_best_support = with_columns(
        loci, best_support="max(support) OVER (PARTITION BY digest)"
    )
    return with_best_support.filter(
        f"support * {SUPPORT_RATIO} >= best_support"
    ).select("digest", "strand", "contig", "starts")


def _build_reference_region(parts: pa.Table, first: int, last: int) -> ReferenceRegion:
    """Build the reference region from position `first` to `last` out of a bundle's tile and intron rows."""
    bases = np.full(last - first + 1, ord("N"), np.uint8)
    is_tile = parts["bases"].is_valid()
    for tile in parts.filter(is_tile).select(["tile", "bases"]).to_pylist():
        start = tile["tile"] * TILE_STEP + 1 - first
        tile_slice = np.frombuffer(tile["bases"], np.uint8)[
            max(-start, 0) : max(len(bases) - start, 0)
        ]
        bases[max(start, 0) :][: len(tile_slice)] = tile_slice
    intron_rows = parts.filter(pc.invert(is_tile))
    introns = (
        np.stack(
            [
                intron_rows["first_pos"].to_numpy(),
                intron_rows["last_pos"].to_numpy() + 1,
            ]
        )
        - first
    )
    return ReferenceRegion(first, bases, introns[:, introns[1] < len(bases)])


def _align_bundle(
    loci: pa.Table, parts: pa.Table, settings: AlignerSettings
) -> pa.Table:
    """Align one bundle and return its `HITS_SCHEMA` rows. Reads of similar length are aligned together."""
    margin = settings.max_intron
    intron_lengths = range(settings.min_intron, settings.max_intron + 1)
    hit_tables = []
    for batch in filter(len, loci.combine_chunks().to_batches()):
        lengths = byte_lengths(batch["seq"])
        starts = batch["starts"]
        reverse = is_reverse(batch["strand"])
        extent = pc.min_max(starts.flatten()).as_py()
        region = _build_reference_region(
            parts, extent["min"] - margin, extent["max"] + lengths.max() + margin
        )
        for row_indices, width in group_by_length(
            lengths, copies=starts.value_lengths().to_numpy()
        ):
            group_starts = starts.take(row_indices)
            reads = to_oriented_matrix(batch["seq"], reverse, row_indices, width)
            keys = (
                (group_starts.value_parent_indices().to_numpy() << LOCUS_BITS)
                + group_starts.flatten().to_numpy()
                - region.origin
            )
            extended = extend(
                Diagonals(region, reads, lengths[row_indices], keys), intron_lengths
            )
            if alignments := find_best_alignments(extended, intron_lengths, MIN_SCORE):
                read_columns = {
                    name: batch[name].take(row_indices[alignments["locus"]])
                    for name in ("seq", "strand", "contig")
                }
                hit_tables.append(
                    pa.table(
                        read_columns
                        | {
                            name: alignments[name]
                            for name in alignments.column_names[1:]
                        }
                    )
                )
    return pa.concat_tables(hit_tables) if hit_tables else pa.table({})


def _align_bundles(
    loci: DataFrame,
    genome: SequenceTiles,
    introns: DataFrame,
    settings: AlignerSettings,
) -> DataFrame:
    """Return the best alignments at each of the checkpointed `loci`. Highly expressed genes are salted into many bundles."""
    margin = settings.max_intron
    cores = loci.sparkSession.sparkContext.defaultParallelism
    total_bases_sql = f"sum(bigint(size(starts)) * {READ_LENGTH_SQL})"
    loci_with_region = with_columns(
        loci, stretch=f"shiftright(greatest(starts[0], 0), {REGION_BITS})"
    )
    extents = aggregate_by(
        loci_with_region,
        ["contig", "stretch"],
        first_tile=f"greatest(min(starts[0]) - {margin + 1}, 0) div {TILE_STEP}",
        last_tile=f"greatest(max(element_at(starts, -1) + {READ_LENGTH_SQL}) + {margin}, 0) div {TILE_STEP}",
        salts=f"greatest(least({total_bases_sql} div {BUNDLE_BASES}, {cores}), {total_bases_sql} div {LARGE_BUNDLE_BASES}) + 1",
    )
    regions = Lookup.of(extents)
    tiles = genome.narrowest.selectExpr(
        "contig", "tile", f"substr(tile_bases, 1, {TILE_STEP}) AS bases"
    )
    reference_rows = union_all(
        [tiles, with_columns(introns, tile=f"(first_pos - 1) div {TILE_STEP}")]
    )
    required_tiles = regions.table.selectExpr(
        "*", "explode(sequence(first_tile, last_tile)) AS tile"
    )
    salted_reference = reference_rows.join(
        required_tiles.hint("shuffle_hash"), ["contig", "tile"]
    ).selectExpr(
        "contig",
        "stretch",
        "explode(sequence(0L, salts - 1)) AS salt",
        "tile",
        "bases",
        "first_pos",
        "last_pos",
    )
    salted_loci = regions.join(loci_with_region, ["contig", "stretch"]).selectExpr(
        "contig", "stretch", "pmod(digest, salts) AS salt", "seq", "strand", "starts"
    )
    num_partitions = TASKS_PER_PARTITION * int(
        loci.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    reads, reference = (
        df.toDF(*df.columns).repartition(num_partitions, *BUNDLE_KEY)
        for df in (salted_loci, salted_reference)
    )
    bundles = reads.groupBy(*BUNDLE_KEY).cogroup(reference.groupBy(*BUNDLE_KEY))
    return bundles.applyInArrow(
        lambda bundle_loci, bundle_reference: _align_bundle(
            bundle_loci, bundle_reference, settings
        ),
        HITS_SCHEMA,
    )


def find_best_local_hits(
    mates: Mates,
    index: Index,
    introns: DataFrame,
    settings: AlignerSettings = AlignerSettings(),
) -> DataFrame:
    """Return the best placements of each distinct `seq`, as checkpointed `HITS_SCHEMA` rows with a count of `ties`.

    A placement scores its matches minus the penalties in `functions.chaining`, and must reach `MIN_SCORE`. Unlike
    `align_to_genome` this is a heuristic: a locus is found only if some seed matches there exactly. A
    read's result does not depend on the other reads, nor on how often its seeds occur elsewhere.
    """
    last_offset = f"{READ_LENGTH_SQL} - {SEED_LENGTH}"
    stride = f"if({READ_LENGTH_SQL} > {SHORT_READ_LENGTH}, {SEED_STRIDE}, {SEED_STRIDE // 2})"
    offsets = f"array_append(sequence(0, {last_offset} - 1, {stride}), {last_offset})"
    sequences, seed_occurrences, genome, junction_kmers, long_introns = (
        run_concurrently(
            introns.sparkSession,
            lambda: checkpoint(
                mates.sequences().selectExpr("seq", f"{SEQ_HASH_SQL} AS digest")
            ),
            lambda: index.look_up(
                extract_seeds(mates.rows, offsets, shortest=MIN_SCORE), mates.count
            ),
            lambda: index.tiles.reaching(mates.longest),
            lambda: build_junction_kmers(introns, index.tiles),
            lambda: splice_sites(
                introns.filter(f"last_pos - first_pos >= {settings.max_intron}")
            ),
        )
    )
    seed_diagonals = _find_seed_diagonals(
        sequences, offsets, seed_occurrences, genome, junction_kmers
    )
    loci = _group_into_loci(
        _extend_across_long_introns(seed_diagonals, long_introns), settings.max_intron
    )
    hits = _align_bundles(
        checkpoint(loci.join(sequences.hint("merge"), "digest")),
        index.tiles,
        introns,
        settings,
    )
    ranked = with_columns(
        hits, rank="rank() OVER (PARTITION BY seq ORDER BY score DESC)"
    )
    best_hits = ranked.filter("rank = 1").drop("rank").distinct()
    return checkpoint(with_columns(best_hits, ties="count(*) OVER (PARTITION BY seq)"))
