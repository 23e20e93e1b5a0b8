"""Align chunks and call each sample's variants against the reference genome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core.frames import run_concurrently
from celltally.core.scratch import checkpoint
from celltally.operators.alignment.mates import AlignerSettings, Mates
from celltally.operators.quantification import Analysis, align
from celltally.operators.variants import CallerSettings, call_variants
from celltally.plans.organism import Organism, StoredIndex
from celltally.sinks.files import Mode, validate_outputs, check_no_stale_files
from celltally.sinks.table import REJECTED_TABLE, write_table
from celltally.sinks.vcf import VCF_FILE_EXPR, VCF_NAME_PATTERN, write_vcf
from celltally.sources.chunks import ValidatedChunks, read_chunk_lines


def find_variants(
    spark: SparkSession,
    source: str,
    output: str,
    organism: Organism | StoredIndex,
    calling: CallerSettings = CallerSettings(),
    alignment: AlignerSettings = AlignerSettings(),
    mode: Mode | str = Mode.ERROR,
) -> DataFrame:
    """Align the chunks at `source` with the local aligner, and return the called variants.

    Writes the `rejected` table to `output`, along with a `<sample>.vcf` for every sample with at least one fragment.
    """
    organism.check(spark)
    settings = {
        "source": source,
        "organism": organism,
        "calling": calling,
        "alignment": alignment,
    }
    start_runs = validate_outputs([output], mode, job="variants", **settings)
    analysis = Analysis("local", alignment=alignment)
    validated, targets = run_concurrently(
        spark,
        lambda: ValidatedChunks.of(read_chunk_lines(spark, source)).stored(),
        lambda: organism.targets(spark, analysis.method),
    )
    mates = Mates.of(validated.reads(), qual="qual{m}")
    samples = mates.rows.select("sample_name").distinct()
    check_no_stale_files(output, samples.selectExpr(VCF_FILE_EXPR), VCF_NAME_PATTERN)
    (run,) = start_runs()
    hits, genome, _ = run_concurrently(
        spark,
        lambda: align(mates, targets, analysis),
        lambda: targets.genome.reaching(mates.longest),
        lambda: write_table(validated.rejected(), run, REJECTED_TABLE),
    )
    variants = checkpoint(call_variants(hits, genome, calling))
    write_vcf(variants, samples, targets.genome.lengths(), run)
    run.mark_complete()
    return variants
