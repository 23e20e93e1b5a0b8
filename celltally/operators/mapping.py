"""Per-sample mapping and splice junction metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import Lookup
from celltally.operators.fragments import (
    FRAGMENT_KEY,
    explode_introns,
    explode_mate_records,
)
from celltally.operators.measures import (
    INPUT_READS,
    UNIQUE_READS,
    aggregate_sample_metrics,
)
from celltally.operators.sequences import SequenceTiles

JUNCTION_KEY = ["contig", "first_pos", "last_pos"]
NON_CANONICAL = "Non-canonical"

# The first two and last two intron bases for each splice motif, on the forward and reverse strands.
MOTIFS = {
    "GT/AG": ("GTAG", "CTAC"),
    "GC/AG": ("GCAG", "CTGC"),
    "AT/AC": ("ATAC", "GTAT"),
}


def mapping_metrics(fragments: DataFrame, max_loci: int = 10) -> DataFrame:
    """Count each sample's input, uniquely mapped and multi-mapped fragments, and those mapped to too many loci."""
    return aggregate_sample_metrics(
        fragments,
        {
            INPUT_READS: "count(*)",
            UNIQUE_READS: "count_if(is_unique)",
            "QC_STAR_Number_of_reads_mapped_to_multiple_loci": "count_if(loci > 1)",
            "QC_STAR_Number_of_reads_mapped_to_too_many_loci": (
                f"count_if(loci IS NULL AND greatest(mate1.nh, mate2.nh) > {max_loci})"
            ),
        },
    )


def annotate_junctions(
    junctions: DataFrame, genome: SequenceTiles, introns: DataFrame
) -> DataFrame:
    """Add each junction's `motif` and whether it is `annotated` in `introns`, which must be distinct and is scanned twice."""
    splice_sites = genome.with_bases(
        genome.with_bases(junctions, "first_pos", "2", "donor"),
        "last_pos - 1",
        "2",
        "acceptor",
    )
    when_clauses = " ".join(
        f"WHEN string(concat(donor, acceptor)) IN {bases} THEN '{name}'"
        for name, bases in MOTIFS.items()
    )
    return (
        Lookup.of_stored(with_columns(introns, known="true"))
        .join(splice_sites, JUNCTION_KEY, "left")
        .selectExpr(
            *junctions.columns,
            f"coalesce(CASE WHEN last_pos - first_pos < 3 THEN NULL {when_clauses} END, '{NON_CANONICAL}') AS motif",
            "known IS NOT NULL AS annotated",
        )
    )


def count_junction_support(fragments: DataFrame) -> DataFrame:
    """Count unique_fragments, other_fragments and samples for every splice junction in the primary records."""
    splices = explode_introns(explode_mate_records(fragments)).filter(
        "first_pos IS NOT NULL"
    )
    return aggregate_by(
        splices.select(*FRAGMENT_KEY, "is_unique", *JUNCTION_KEY).distinct(),
        JUNCTION_KEY,
        unique_fragments="count_if(is_unique)",
        other_fragments="count_if(NOT is_unique)",
        samples="count(DISTINCT sample_name)",
    )


def splice_metrics(
    fragments: DataFrame, genome: SequenceTiles, introns: DataFrame
) -> DataFrame:
    """Count each sample's splices in uniquely mapped fragments: total, annotated and by motif."""
    splices = explode_introns(
        with_columns(
            explode_mate_records(fragments), cigar="if(is_unique, cigar, NULL)"
        )
    )
    junction_counts = aggregate_by(
        splices, ["sample_name", *JUNCTION_KEY], splices="count(first_pos)"
    )
    conditions = {"Total": "true", "Annotated_(sjdb)": "annotated"}
    conditions |= {name: f"motif = '{name}'" for name in (*MOTIFS, NON_CANONICAL)}
    return aggregate_sample_metrics(
        annotate_junctions(junction_counts, genome, introns),
        {
            f"QC_STAR_Number_of_splices:_{name}": f"sum(if({condition}, splices, 0))"
            for name, condition in conditions.items()
        },
    )
