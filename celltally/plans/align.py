"""Align chunks and save the alignments for recounting, genome browsers and external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core.frames import run_concurrently
from celltally.operators.alignment.mates import Mates
from celltally.operators.quantification import Analysis, align
from celltally.plans.organism import Organism, StoredIndex
from celltally.sinks.files import Mode, validate_outputs, check_no_stale_files
from celltally.sinks.sam import (
    SAM_FILE_EXPR,
    SAM_NAME_PATTERN,
    to_sam_records,
    write_sam,
)
from celltally.sinks.table import REJECTED_TABLE, write_table
from celltally.sources.chunks import ValidatedChunks, read_chunk_lines


def align_chunks(
    spark: SparkSession,
    source: str,
    output: str,
    organism: Organism | StoredIndex,
    analysis: Analysis = Analysis(),
    mode: Mode | str = Mode.ERROR,
) -> DataFrame:
    """Align the chunks at `source` with the aligner configured in `analysis`, and return the SAM records.

    Writes the `rejected` table to `output`, plus `<sample>_part0.sam` for each sample with at least one fragment.
    """
    organism.check(spark)
    start_runs = validate_outputs(
        [output], mode, job="align", source=source, organism=organism, analysis=analysis
    )
    validated_chunks, targets = run_concurrently(
        spark,
        lambda: ValidatedChunks.of(read_chunk_lines(spark, source)).stored(),
        lambda: organism.targets(spark, analysis.method),
    )
    mates = Mates.of(validated_chunks.reads(), qual="qual{m}")
    check_no_stale_files(
        output, mates.rows.selectExpr(SAM_FILE_EXPR).distinct(), SAM_NAME_PATTERN
    )
    (run,) = start_runs()
    write_table(validated_chunks.rejected(), run, REJECTED_TABLE)
    records_df = to_sam_records(align(mates, targets, analysis))
    write_sam(records_df, targets.genome.lengths(), run)
    run.mark_complete()
    return records_df
