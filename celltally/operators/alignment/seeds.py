"""Find candidate read locations by joining some of their 16-base k-mers, the seeds, to an index.

A read with at most k mismatches matches exactly in one of any k + 1 disjoint seeds. Using only its
rarest seeds is therefore lossless, and repeats are expensive only for reads that lie entirely within them.
A k-mer and its reverse complement share a key (`word`), so one lookup serves both strands.

Occurrences are keyed by `slot`: the k-mer hash, salted into many slices if the k-mer is very frequent. A stored
index is bucketed and sorted by slot, so only the seeds are shuffled. An index built for a single run is
prefiltered by the hashes of the seeds in use, and only the k-mers that pass are shuffled. When the occurrences
are small enough to broadcast, the seeds are not shuffled either.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from celltally.core.frames import (
    with_columns,
    with_columns_once,
    ensure_min_partitions,
    aggregate_by,
    union_all,
)
from celltally.core.joins import Lookup, join_lookup, can_broadcast, prefilter_by_hash
from celltally.core.scratch import checkpoint
from celltally.functions.base_matching import compare_read
from celltally.functions.reads import reverse_complement
from celltally.operators.sequences import SequenceTiles
from celltally.sources.fasta import TILE_OVERLAP, TILE_STEP

SEED_LENGTH = 16
MIN_READ_LENGTH = 2 * SEED_LENGTH
READ_LENGTH_SQL = "octet_length(seq)"
MAX_CANDIDATE_SEEDS = 16
FREQUENT_ABOVE = 32
OCCURRENCES_PER_SLICE = 1024

# Occurrences of a k-mer within the same band of 2^15 positions share a slice.
BAND_BITS = 15

# Size of one occurrence in a broadcast hash table, including the table's spare capacity.
BYTES_PER_OCCURRENCE = 128

# Adding one read's seeds to the prefilter costs about as much as keeping this many extra k-mers.
KMERS_PER_READ = 8

# A seed's offset within its read, in the contig's orientation.
STRAND_OFFSET_SQL = f"if(strand = '+', offset, length - {SEED_LENGTH} - offset)"


def mismatch_budget_sql(max_mismatches: int) -> str:
    """Return SQL for a read's allowed mismatches, which are always fewer than its disjoint seeds."""
    return f"least({max_mismatches}, {READ_LENGTH_SQL} div {SEED_LENGTH} - 1)"


def _kmer_offsets_sql(k: int) -> str:
    return f"explode(sequence(0, least(length(tile_bases) - {k}, {TILE_STEP - 1}))) AS offset"


def build_seed_table(
    genome: SequenceTiles, k: int = SEED_LENGTH, max_occurrences: int = 50
) -> DataFrame:
    """Return (contig, pos, kmer, occurrences) for each k-mer without an N, excluding very frequent k-mers.

    Those are counted map-side and removed before the occurrences are shuffled, so no k-mer is a hot key.
    """
    if not 1 <= k <= TILE_OVERLAP:
        raise ValueError(f"words must have 1 to {TILE_OVERLAP} bases")
    tiles = ensure_min_partitions(genome.narrowest).filter(f"length(tile_bases) >= {k}")
    kmers = (
        tiles.selectExpr("*", _kmer_offsets_sql(k))
        .selectExpr(
            "contig",
            f"tile * {TILE_STEP} + offset + 1 AS pos",
            f"string(substr(tile_bases, offset + 1, {k})) AS kmer",
        )
        .filter("NOT contains(kmer, 'N')")
    )
    frequent_kmers = aggregate_by(kmers, ["kmer"], seen="count(*)").filter(
        f"seen > {max_occurrences}"
    )
    rare_kmers = join_lookup(kmers, frequent_kmers, ["kmer"], "left_anti")
    return with_columns(
        rare_kmers, occurrences="int(count(*) OVER (PARTITION BY kmer))"
    )


def hash_kmers(df: DataFrame, bases: str, offsets: str) -> DataFrame:
    """Hash the k-mer of the string `bases` at each `offset` produced by the SQL generator `offsets`, one row each.

    `word` is the canonical hash: the smaller of the hashes of the k-mer and its reverse complement, or null if
    it contains an N. `side` is 1 if the forward hash is smaller, -1 if the reverse is, and 0 if they are equal.
    A hash collision only adds a candidate that verification then rejects.
    """
    both_strands = with_columns_once(
        df, _ahead=f"binary({bases})", _back=f"binary({reverse_complement(bases)})"
    )
    hashed = both_strands.selectExpr("*", offsets).selectExpr(
        "* EXCEPT (_ahead, _back)",
        f"xxhash64(substr(_ahead, offset + 1, {SEED_LENGTH})) AS ahead",
        f"xxhash64(substr(_back, -offset - {SEED_LENGTH}, {SEED_LENGTH})) AS back",
        f"contains(substr(_ahead, offset + 1, {SEED_LENGTH}), binary('N')) AS unknown",
    )
    return hashed.selectExpr(
        "* EXCEPT (ahead, back, unknown)",
        "if(unknown, NULL, least(ahead, back)) AS word",
        "int(ahead < back) - int(ahead > back) AS side",
    )


def extract_seeds(
    sequences: DataFrame,
    offsets: str,
    key: str = "seq",
    shortest: int = MIN_READ_LENGTH,
) -> DataFrame:
    """Extract each alignable `seq`'s seeds at a SQL array of `offsets`, with its `length`. The SQL `key` replaces `seq`."""
    alignable = sequences.select("seq").filter(f"{READ_LENGTH_SQL} >= {shortest}")
    # Pass a plain `seq` through without aliasing, so that Spark preserves the known partitioning.
    if key != "seq":
        alignable = with_columns_once(alignable, _key=key)
        key = "_key AS seq"
    seeds = hash_kmers(alignable, "seq", f"explode({offsets}) AS offset")
    return seeds.selectExpr(
        key, f"{READ_LENGTH_SQL} AS length", "offset", "word", "side"
    )


def disjoint_offsets_sql(max_mismatches: int) -> str:
    """Return SQL for the offsets of a read's disjoint candidate seeds, which include both ends of the read."""
    last_offset = f"{READ_LENGTH_SQL} - {SEED_LENGTH}"
    stride = f"greatest({SEED_LENGTH}, int({READ_LENGTH_SQL} div {max_mismatches + MAX_CANDIDATE_SEEDS}))"
    return f"array_append(sequence(0, {last_offset} - {SEED_LENGTH}, {stride}), {last_offset})"


def add_salt_counts(seeds: DataFrame) -> DataFrame:
    """Add `parts`, the number of salt values for a read's candidates, so that a repeat does not skew a single task."""
    return with_columns(
        seeds,
        parts=f"coalesce(sum(occurrences) OVER (PARTITION BY seq), 0) div {OCCURRENCES_PER_SLICE} + 1",
    )


def _slice_count_sql() -> str:
    return f"coalesce(occurrences div {OCCURRENCES_PER_SLICE}, 0) + 1"


def _slot_sql(band: str = f"shiftright(pos, {BAND_BITS})") -> str:
    """Return SQL for the salted join key of a `word` in a `band` of a `contig`. Requires the `occurrences` column."""
    return f"word ^ pmod(xxhash64(contig, {band}), {_slice_count_sql()})"


@dataclass(frozen=True)
class SeedIndex:
    """Reference sequences, with the (contig, pos, word, side) of all their k-mers in `words`."""

    tiles: SequenceTiles
    words: DataFrame

    @classmethod
    def of(cls, tiles: SequenceTiles) -> SeedIndex:
        """Build an index whose k-mers are hashed lazily."""
        indexable_tiles = ensure_min_partitions(tiles.narrowest).filter(
            f"length(tile_bases) >= {SEED_LENGTH}"
        )
        kmers = hash_kmers(
            indexable_tiles, "string(tile_bases)", _kmer_offsets_sql(SEED_LENGTH)
        ).filter("word IS NOT NULL")
        return cls(
            tiles,
            kmers.selectExpr(
                "contig", f"tile * {TILE_STEP} + offset + 1 AS pos", "word", "side"
            ),
        )

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the tables backing a `StoredSeedIndex`: all k-mer occurrences, and the counts of frequent k-mers.

        Each occurrence also has its k-mer's count on both strands (`occurrences`) and in its own orientation (`as_written`).
        """
        strand_counts = aggregate_by(
            self.words, ["word", "side"], as_written="count(*)"
        )
        counts = with_columns(
            strand_counts, occurrences="sum(as_written) OVER (PARTITION BY word)"
        )
        repeated = Lookup.of(counts.filter("occurrences > 1"))
        with_counts = repeated.join(self.words, ["word", "side"], "left").fillna(
            1, ["as_written", "occurrences"]
        )
        frequent = (
            repeated.table.filter(f"occurrences > {FREQUENT_ABOVE}")
            .select("word", "occurrences")
            .distinct()
        )
        return with_columns(with_counts, slot=_slot_sql()).drop("word"), frequent

    def look_up(self, seeds: DataFrame, reads: int = 0) -> SeedOccurrences:
        """Scan the reference for the k-mers of `seeds`. A few false positives are kept, and later match nothing.

        A small reference keeps all its k-mers if the number of `reads` is so large that prefiltering would cost more.
        """
        max_kmers = self.tiles.lookup.measured["size"] or 0
        skip_prefilter = max_kmers < KMERS_PER_READ * reads and can_broadcast(
            self.words, BYTES_PER_OCCURRENCE * max_kmers
        )
        kmers = checkpoint(
            self.words
            if skip_prefilter
            else prefilter_by_hash(self.words, seeds, "word")
        )
        frequent_counts = aggregate_by(kmers, ["word"], occurrences="count(*)").filter(
            f"occurrences > {FREQUENT_ABOVE}"
        )
        without_slots = SeedOccurrences.of(kmers, checkpoint(frequent_counts))
        return replace(
            without_slots,
            words=with_columns(without_slots.counted(kmers), slot=_slot_sql()),
        )


@dataclass(frozen=True)
class StoredSeedIndex:
    """Reference sequences, with the occurrences (`places`) of all their k-mers in a table bucketed by slot."""

    tiles: SequenceTiles
    places: SeedOccurrences

    def look_up(self, seeds: DataFrame, reads: int = 0) -> SeedOccurrences:
        """Return all occurrences, since bucketed joins do not shuffle them. Buckets with no seeds are not read."""
        return self.places


Index = SeedIndex | StoredSeedIndex


@dataclass(frozen=True)
class SeedOccurrences:
    """The (slot, contig, pos, side) of at least the k-mers a set of seeds needs, and the counts of the `frequent` ones."""

    words: DataFrame
    frequent: Lookup

    @classmethod
    def of(cls, words: DataFrame, frequent: DataFrame) -> SeedOccurrences:
        """Create an instance, computing statistics on the materialized (word, occurrences) table `frequent`."""
        return cls(
            words, Lookup.of_stored(frequent, most="coalesce(max(occurrences), 0)")
        )

    @cached_property
    def is_small(self) -> bool:
        """Whether the occurrences are small enough to broadcast."""
        return can_broadcast(self.words, BYTES_PER_OCCURRENCE * self.words.count())

    def counted(self, df: DataFrame) -> DataFrame:
        """Add the `occurrences` count of each `word`, or null if it is not frequent."""
        return self.frequent.join(df, ["word"], "left")

    def rarest_seeds(self, seeds: DataFrame, max_mismatches: int) -> DataFrame:
        """Select just enough of the rarest disjoint `seeds` to find every placement. `is_anchor` flags the rarer end."""
        is_end = f"offset IN (0, length - {SEED_LENGTH})"
        rarity_window = (
            f"PARTITION BY seq ORDER BY occurrences NULLS FIRST, NOT {is_end}, offset"
        )
        ranked = with_columns(
            self.counted(seeds),
            place=f"row_number() OVER ({rarity_window})",
            ends_so_far=f"sum(int({is_end})) OVER ({rarity_window} ROWS UNBOUNDED PRECEDING)",
        )
        flagged = with_columns(ranked, is_anchor=f"{is_end} AND ends_so_far = 1")
        max_rank_sql = f"{mismatch_budget_sql(max_mismatches)} + least(ends_so_far, 1)"
        return add_salt_counts(flagged.filter(f"is_anchor OR place <= {max_rank_sql}"))

    def matches(self, seeds: DataFrame) -> DataFrame:
        """Join each `counted` seed to every (contig, pos, found_side) of its k-mer.

        A very frequent k-mer is salted across many slots to spread its work over many tasks.
        """
        salted_seeds = seeds.filter("word IS NOT NULL").selectExpr(
            "*", f"explode(sequence(0L, {_slice_count_sql()} - 1)) AS slot"
        )
        index_rows = self.words.selectExpr(
            "slot", "contig", "pos", "side AS found_side"
        )
        return with_columns(salted_seeds, slot="word ^ slot").join(
            index_rows.hint("merge"), "slot"
        )

    def rare_matches(
        self, seeds: DataFrame, most: int, extra_lookup: Lookup
    ) -> DataFrame:
        """Return the `matches` of `counted` seeds with up to `most` occurrences, plus all seeds joined to `extra_lookup`.

        If both tables are small they are broadcast together, so the seeds are scanned once and not shuffled.
        """
        is_rare = f"coalesce(occurrences, 0) <= {most}"
        if not (self.is_small and extra_lookup.is_small):
            seeds = checkpoint(seeds)
            return union_all(
                [
                    self.matches(seeds.filter(is_rare)).drop("slot"),
                    extra_lookup.join(seeds, ["word"]),
                ]
            )
        # XOR is its own inverse, so applying the slot expression to a slot recovers the `word`.
        rare_kmers = with_columns(self.words.filter(is_rare), word="slot")
        index_rows = rare_kmers.selectExpr(
            f"{_slot_sql()} AS word", "contig", "pos", "side AS found_side"
        )
        return seeds.join(
            union_all([index_rows, extra_lookup.table]).hint("broadcast"), "word"
        )

    def matches_between(self, seeds: DataFrame, low: str, high: str) -> DataFrame:
        """Join each seed to every `pos` between two SQL bounds on its `contig` where it matches in the same orientation.

        Only the slots of the bands in that range are probed, so this stays cheap even if the k-mer is common elsewhere.
        """
        bands = (
            f"sequence(shiftright({low}, {BAND_BITS}), shiftright({high}, {BAND_BITS}))"
        )
        slots = f"nvl2(occurrences, array_distinct(transform({bands}, one -> {_slot_sql('one')})), array(word))"
        probes = self.counted(seeds.filter("word IS NOT NULL")).selectExpr(
            "*", f"explode({slots}) AS slot"
        )
        index_rows = self.words.selectExpr(
            "slot", "contig AS found_contig", "pos", "side AS found_side"
        )
        # Plain equalities would become join keys, forcing a shuffle of the stored index.
        in_range = f"if(found_contig = contig AND found_side = side, pos, NULL) BETWEEN {low} AND {high}"
        return (
            probes.join(index_rows.hint("merge"), "slot")
            .filter(in_range)
            .select(*seeds.columns, "pos")
        )


def add_diagonal_columns(matches: DataFrame) -> DataFrame:
    """Add the `strand` and the ungapped `start` position that each seed match implies for its read."""
    strands = "CASE side * found_side WHEN 1 THEN array('+') WHEN -1 THEN array('-') ELSE array('+', '-') END"
    return with_columns(
        matches.selectExpr("*", f"explode({strands}) AS strand"),
        start=f"pos - {STRAND_OFFSET_SQL}",
    )


def get_distinct_diagonals(matches: DataFrame, in_place: bool = False) -> DataFrame:
    """Deduplicate `matches` on (seq, length, strand, contig, start), partitioned by `seq` and `part`.

    Where the anchor seed matches, `at_head` says whether it is the read's first end in the contig's orientation;
    elsewhere it is null. Set `in_place` to skip the repartition if matches are few per read and partitioned by `seq`.
    """
    diagonals = with_columns(
        add_diagonal_columns(matches),
        part="pmod(xxhash64(contig, start), parts)",
        at_head=f"if(is_anchor, {STRAND_OFFSET_SQL} = 0, NULL)",
    )
    keys = ["seq", "part", "length", "strand", "contig", "start"]
    diagonals = diagonals.select(*keys, "at_head")
    return aggregate_by(
        diagonals if in_place else diagonals.repartition("seq", "part"),
        keys,
        at_head="max(at_head)",
    )


def verify(
    diagonals: DataFrame, tiles: SequenceTiles, max_mismatches: int
) -> DataFrame:
    """Keep the diagonals that lie entirely within their contig, adding `mismatches` and `reach` from `compare_read`."""
    with_reference = tiles.with_bases(
        diagonals, "start", READ_LENGTH_SQL, "bases"
    ).filter(f"length(bases) = {READ_LENGTH_SQL}")
    compared = with_reference.withColumn(
        "found", compare_read("seq", "strand", "bases", "at_head", max_mismatches)
    )
    return compared.select(*diagonals.columns, "found.*")
