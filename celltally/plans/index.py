"""Build an organism's reference index once for reuse in later runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.frames import run_concurrently, aggregate_by, union_all
from celltally.core.joins import join_lookup
from celltally.core.receipts import Run
from celltally.operators.alignment.seeds import SEED_LENGTH, SeedIndex, build_seed_table
from celltally.operators.alignment.transcriptome import build_transcript_index
from celltally.operators.sequences import SequenceTiles
from celltally.plans.organism import INDEX_LAYOUT, Organism, StoredIndex
from celltally.sinks.files import Mode, open_outputs
from celltally.sinks.table import StoredTable, write_table
from celltally.sources.fasta import TILE_STEP
from celltally.sources.lines import read_lines

KMERS_PER_BUCKET = 1 << 20


def _find_out_of_bounds_annotations(
    exons_df: DataFrame, transcripts_df: DataFrame, genome: SequenceTiles
) -> DataFrame:
    """Return exons and transcripts that extend past the end of their contig or whose contig is not in the genome."""
    annotations_df = exons_df.selectExpr(
        "'exon' AS kind", "line_no", "gene", "contig", "end_pos"
    ).union(
        transcripts_df.selectExpr(
            "'transcript'", "line_no", "gene", "contig", "element_at(exons, -1).end_pos"
        )
    )
    return join_lookup(annotations_df, genome.lengths(), ["contig"], "left").filter(
        "end_pos > coalesce(seq_length, 0)"
    )


def _write_kmer_index(
    index: SeedIndex, run: Run, table_prefix: str, words_per_bucket: int
) -> None:
    tiles_df = write_table(index.tiles.narrowest, run, f"{table_prefix}_tiles")
    spark, (occurrences_df, frequent_kmers_df) = tiles_df.sparkSession, index.tables()
    num_buckets = max(
        tiles_df.count() * TILE_STEP // words_per_bucket,
        spark.sparkContext.defaultParallelism,
    )
    StoredTable(
        spark, storage.join(run.folder, f"{table_prefix}_words")
    ).replace_sorted(occurrences_df, "slot", num_buckets, run.run_id)
    write_table(frequent_kmers_df, run, f"{table_prefix}_frequent")


def build_index(
    spark: SparkSession,
    organism: Organism,
    output: str,
    mode: Mode | str = Mode.ERROR,
    words_per_bucket: int = KMERS_PER_BUCKET,
) -> StoredIndex:
    """Store an organism's sequences, annotation and k-mers so that any aligner can run without the source files.

    K-mers are stored in sorted buckets, at least one per core, and each bucket is probed by one task.
    Out-of-bounds annotations are stored too, and reported in the `stray` table. The index is
    marked complete only after all its tables have been written.
    """
    (run,) = open_outputs(
        [output], mode, job="index", organism=organism, layout=INDEX_LAYOUT
    )
    targets, exons_df = run_concurrently(
        spark, lambda: organism.targets(spark, "genome"), lambda: organism.exons(spark)
    )
    run_concurrently(
        spark,
        lambda: _write_kmer_index(targets.index, run, "genome", words_per_bucket),
        lambda: _write_kmer_index(
            build_transcript_index(targets.transcripts, targets.genome),
            run,
            "transcriptome",
            words_per_bucket,
        ),
        lambda: write_table(exons_df, run, "exons"),
        lambda: write_table(targets.transcripts, run, "transcripts"),
        lambda: write_table(targets.introns, run, "introns"),
        lambda: write_table(
            _find_out_of_bounds_annotations(
                exons_df, targets.transcripts, targets.genome
            ),
            run,
            "stray",
        ),
    )
    run.mark_complete()
    return StoredIndex(output)


def summarize_index(spark: SparkSession, index: StoredIndex) -> DataFrame:
    """Return summary statistics for each contig in a stored index's genome or annotation."""
    out_of_bounds_df = index.table(spark, "stray")
    transcripts_df = index.table(spark, "transcripts")
    spliced_lengths_df = (
        index.tiles(spark, "transcriptome").lengths().toDF("line_no", "spliced_length")
    )
    metric_specs = [
        (
            index.table(spark, "genome_words"),
            {"words": "count(*)", "unique_words": "count_if(as_written = 1)"},
        ),
        (index.table(spark, "exons"), {"genes": "count(DISTINCT gene)"}),
        (transcripts_df, {"transcripts": "count(*)"}),
        (index.table(spark, "introns"), {"introns": "count(*)"}),
        (
            transcripts_df.join(spliced_lengths_df, "line_no"),
            {"transcript_bases": "sum(spliced_length)"},
        ),
        (
            out_of_bounds_df,
            {
                f"stray_{kind}s": f"count_if(kind = '{kind}')"
                for kind in ("exon", "transcript")
            },
        ),
    ]
    metric_dfs = [aggregate_by(df, ["contig"], **aggs) for df, aggs in metric_specs]
    total_aggs = {
        name: f"coalesce(sum({name}), 0)" for _, aggs in metric_specs for name in aggs
    }
    contig_lengths_df = index.tiles(spark, "genome").lengths()
    return aggregate_by(
        union_all([contig_lengths_df, *metric_dfs]),
        ["contig"],
        seq_length="max(seq_length)",
        **total_aggs,
    )


def write_seed_table(
    spark: SparkSession,
    genome: str,
    output: str,
    k: int = SEED_LENGTH,
    max_occurrences: int = 50,
    mode: Mode | str = Mode.ERROR,
) -> DataFrame:
    """Write the k-mer positions of a FASTA genome to the `seeds` table, and return the table."""
    lines_df = read_lines(spark, genome)
    (run,) = open_outputs(
        [output], mode, job="seeds", genome=genome, k=k, max_occurrences=max_occurrences
    )
    seeds_df = write_table(
        build_seed_table(SequenceTiles.from_fasta(lines_df), k, max_occurrences),
        run,
        "seeds",
    )
    run.mark_complete()
    return seeds_df
