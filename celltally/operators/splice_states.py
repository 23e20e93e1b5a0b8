"""Count spliced and unspliced fragments per gene, for nuclear RNA and RNA velocity studies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, with_columns_once, aggregate_by
from celltally.functions.alignments import aligned_blocks
from celltally.operators.fragments import FRAGMENT_KEY
from celltally.operators.intervals import IntervalIndex
from celltally.sources.refflat import INTRONS


def count_splice_states(fragments: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Count `spliced`, `unspliced` and `ambiguous` uniquely mapped fragments per sample and gene.

    Each fragment is matched to the transcripts, on either strand, that span all its aligned blocks, and is
    counted only if they belong to a single gene. It is spliced if it is fully exonic in every matching
    transcript, unspliced if in none, and ambiguous otherwise. Genes with no counted fragments are omitted.
    """
    transcript_models_df = transcripts.selectExpr(
        *(
            "contig",
            "gene",
            "tx_start AS start_pos",
            "tx_end AS end_pos",
            f"{INTRONS} AS introns",
        ),
        "exons[0].start_pos AS first_exonic",
        "element_at(exons, -1).end_pos AS last_exonic",
    )
    mate_blocks_sql = ", ".join(
        aligned_blocks(f"mate{mate}.pos", f"mate{mate}.cigar") for mate in (1, 2)
    )
    mapped_df = with_columns_once(
        fragments.filter("is_unique AND coalesce(mate1.contig = mate2.contig, true)"),
        contig="coalesce(mate1.contig, mate2.contig)",
        blocks=f"flatten(array_compact(array({mate_blocks_sql})))",
    )
    spans_df = with_columns(
        mapped_df,
        start_pos="array_min(blocks.start_pos)",
        last_pos="array_max(blocks.end_pos)",
    )
    probes_df = spans_df.selectExpr(
        *FRAGMENT_KEY,
        "contig",
        "blocks",
        "start_pos",
        "start_pos AS end_pos",
        "last_pos",
    )
    matched_df = with_columns(
        IntervalIndex.of(transcript_models_df).join(
            probes_df, where="last_pos <= feature_end"
        ),
        is_exonic="""start_pos >= first_exonic AND last_pos <= last_exonic AND NOT exists(introns, intron ->
            exists(blocks, block -> block.start_pos <= intron.end_pos AND intron.start_pos <= block.end_pos))""",
    )
    fragment_aggs = dict(
        gene="min(gene)",
        last_gene="max(gene)",
        in_all="every(is_exonic)",
        in_any="any(is_exonic)",
    )
    return aggregate_by(
        aggregate_by(matched_df, FRAGMENT_KEY, **fragment_aggs).filter(
            "gene = last_gene"
        ),
        ["sample_name", "gene"],
        spliced="count_if(in_all)",
        unspliced="count_if(NOT in_any)",
        ambiguous="count_if(in_any AND NOT in_all)",
    )
