"""Discover adapter sequences de novo from read-through on short inserts.

A read's insert is its longest prefix that matches the genome, and the rest is its tail. Sequencing errors and
introns also end an insert, but those tails are locus-specific; only an adapter follows many distinct insert
suffixes. The adapter's start k-mer is the one that follows the most suffixes. The rest is assembled by walking
the de Bruijn graph of the tails that start with that k-mer, which corrects their errors by consensus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, with_columns_once, aggregate_by
from celltally.core.joins import Lookup, join_lookup
from celltally.core.scratch import checkpoint
from celltally.functions.base_matching import compare_read
from celltally.operators.alignment.mates import Mates
from celltally.operators.alignment.seeds import (
    READ_LENGTH_SQL,
    SEED_LENGTH,
    Index,
    add_diagonal_columns,
    extract_seeds,
)

LIBRARY_KEY = ["sample_name", "mate"]

MIN_INSERT_LENGTH = 24
INSERT_SUFFIX_LENGTH = 12
KMER_LENGTH = 16
MAX_ADAPTER_LENGTH = 64

# Distinct insert suffixes a start k-mer must follow. One fewer suffices if it reaches `POOLED_SUPPORT` across libraries.
MIN_SUPPORT = 3
POOLED_SUPPORT = 8

# Edges need at least two tails and 1/`RARE_EDGE_RATIO` of all tails, which bounds a library's graph size at any depth.
RARE_EDGE_RATIO = 20


def infer_insert_lengths(mates: Mates, index: Index) -> DataFrame:
    """Return the `insert_length` of each distinct `seq` that has an insert followed by at least one full k-mer.

    A seed at either end of the minimum-length insert finds all of its loci, so only the rarer seed is matched.
    """
    offsets_sql = f"array(0, {MIN_INSERT_LENGTH - SEED_LENGTH})"
    min_read_length = MIN_INSERT_LENGTH + KMER_LENGTH
    occurrences = index.look_up(
        extract_seeds(mates.rows, offsets_sql, shortest=min_read_length)
    )
    seeds = occurrences.counted(
        extract_seeds(mates.sequences(), offsets_sql, shortest=min_read_length)
    )
    ranked_seeds = with_columns(
        seeds,
        rank="row_number() OVER (PARTITION BY seq ORDER BY occurrences NULLS FIRST, offset)",
    )
    diagonals = with_columns(
        add_diagonal_columns(occurrences.matches(ranked_seeds.filter("rank = 1"))),
        at_head="strand = '+'",
    )
    with_reference = index.tiles.reaching(mates.longest).with_padded_bases(
        diagonals, "start", "length", "bases"
    )
    comparisons = with_reference.select(
        "seq", compare_read("seq", "strand", "bases", "at_head", 0).alias("found")
    )
    insert_lengths = aggregate_by(
        comparisons, ["seq"], insert_length="max(found.reach[0])"
    )
    return insert_lengths.filter(
        f"insert_length BETWEEN {MIN_INSERT_LENGTH} AND {READ_LENGTH_SQL} - {KMER_LENGTH}"
    )


def _extract_read_tails(mates: Mates, index: Index) -> DataFrame:
    """Return each library's distinct insert suffixes (`ending`) with the `tail` up to any N and its first k-mer (`word`)."""
    inserts = mates.join(infer_insert_lengths(mates, index)).filter(
        "insert_length IS NOT NULL"
    )
    tails = inserts.selectExpr(
        *LIBRARY_KEY,
        f"substr(seq, insert_length - {INSERT_SUFFIX_LENGTH - 1}, {INSERT_SUFFIX_LENGTH}) AS ending",
        f"substring_index(substr(seq, insert_length + 1, {MAX_ADAPTER_LENGTH}), 'N', 1) AS tail",
    )
    return with_columns(
        tails.filter(f"length(tail) >= {KMER_LENGTH}").distinct(),
        word=f"left(tail, {KMER_LENGTH})",
    )


def _select_start_kmers(tails: DataFrame) -> DataFrame:
    """Select each library's best-supported start k-mer (`word`) that meets the thresholds, with its count of `tails`."""
    support_sql = "count(DISTINCT ending)"
    library_support = aggregate_by(
        tails, [*LIBRARY_KEY, "word"], support=support_sql, tails="count(*)"
    ).filter(f"support >= {MIN_SUPPORT - 1}")
    pooled_support = aggregate_by(tails, ["word"], pooled=support_sql).filter(
        f"pooled >= {MIN_SUPPORT}"
    )
    candidates = library_support.join(pooled_support, "word").filter(
        f"support >= {MIN_SUPPORT} OR pooled >= {POOLED_SUPPORT}"
    )
    best_kmers = aggregate_by(
        candidates, LIBRARY_KEY, best="max(struct(support, pooled, word, tails))"
    )
    return best_kmers.select(*LIBRARY_KEY, "best.word", "best.tails")


def _assemble_adapters(tails: DataFrame) -> DataFrame:
    """Assemble each library's `path` by following the heaviest de Bruijn graph edges from its start k-mer."""
    kmer_positions = tails.filter(f"length(tail) > {KMER_LENGTH}").selectExpr(
        "*", f"explode(sequence(1, length(tail) - {KMER_LENGTH})) AS at"
    )
    transitions = with_columns(
        kmer_positions,
        node=f"substr(tail, at, {KMER_LENGTH})",
        base=f"substr(tail, at + {KMER_LENGTH}, 1)",
    )
    edges = aggregate_by(
        transitions, [*LIBRARY_KEY, "word", "tails", "node", "base"], weight="count(*)"
    )
    solid_edges = edges.filter(
        f"weight > 1 AND weight * {RARE_EDGE_RATIO} >= tails"
    ).repartition(*LIBRARY_KEY)
    heaviest_edges = aggregate_by(
        solid_edges,
        [*LIBRARY_KEY, "word", "node"],
        base="max(struct(weight, base)).base",
    )
    graphs = aggregate_by(
        heaviest_edges,
        [*LIBRARY_KEY, "word"],
        graph="map_from_entries(collect_list(struct(node, base)))",
    )
    extend_path_sql = f"(path, step) -> concat_ws('', path, try_element_at(graph, right(path, {KMER_LENGTH})))"
    return graphs.selectExpr(
        *LIBRARY_KEY,
        f"aggregate(sequence({KMER_LENGTH + 1}, {MAX_ADAPTER_LENGTH}), word, {extend_path_sql}) AS path",
    )


def discover_adapters(mates: Mates, index: Index) -> DataFrame:
    """Return the `adapter`, `hits` (reads containing its start k-mer) and `total_reads` per sample and mate.

    An adapter has 16 to 64 bases and is truncated to the longest prefix that a single read contains. It is null,
    with zero hits, when no k-mer follows enough distinct inserts, as in adapter-free reads.
    """
    tails = checkpoint(_extract_read_tails(mates, index))
    adapter_tails = join_lookup(
        tails, _select_start_kmers(tails), [*LIBRARY_KEY, "word"]
    )
    prefix_length_sql = f"array_max(filter(sequence({KMER_LENGTH}, length(tail)), size -> startswith(path, left(tail, size))))"
    prefix_matches = with_columns_once(
        join_lookup(
            adapter_tails, _assemble_adapters(adapter_tails), LIBRARY_KEY, "left"
        ),
        held=f"coalesce({prefix_length_sql}, {KMER_LENGTH})",
    )
    adapters = Lookup.of(
        aggregate_by(prefix_matches, LIBRARY_KEY, adapter="max(left(tail, held))")
    )
    return aggregate_by(
        adapters.join(mates.rows.select(*LIBRARY_KEY, "seq"), LIBRARY_KEY, "left"),
        [*LIBRARY_KEY, "adapter"],
        hits=f"count_if(contains(seq, left(adapter, {KMER_LENGTH})))",
        total_reads="count(*)",
    )
