"""Build the expression matrix and the QC report from chunks or from externally produced alignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.frames import run_concurrently
from celltally.core.receipts import Run
from celltally.core.scratch import checkpoint
from celltally.operators.assignment import assign
from celltally.operators.fragments import build_primary_fragments
from celltally.operators.mapping import mapping_metrics
from celltally.operators.measures import union_measures
from celltally.operators.quantification import Analysis, compute_counter_measures
from celltally.operators.recipes import Recipe
from celltally.plans.organism import Annotation, Organism, StoredIndex
from celltally.plans.waves import SAMPLES_PER_WAVE, Ledger, Quantifier
from celltally.sinks.files import Mode, open_outputs
from celltally.sinks.matrix import build_matrix_segments, write_matrix_segments
from celltally.sinks.table import REJECTED_TABLE, write_table
from celltally.sources import sam
from celltally.sources.lines import validate_location, read_lines, get_rejected_lines

WAVES_FOLDER = "waves"


def publish_measures(measures: DataFrame, run: Run) -> DataFrame:
    """End a run by writing samples_expression.csv and samples_qc_report.csv; returns the stored measures."""
    measures = checkpoint(measures)
    write_matrix_segments(build_matrix_segments(measures), run)
    run.mark_complete()
    return measures


def quantify_chunks(
    spark: SparkSession,
    source: str,
    output: str,
    organism: Organism | StoredIndex,
    analysis: Analysis = Analysis(),
    mode: Mode | str = Mode.ERROR,
    recipe: Recipe | None = None,
    samples_per_wave: int = SAMPLES_PER_WAVE,
) -> DataFrame:
    """Align and count the chunks at `source` with the built-in methods, and return the measures.

    If a `recipe` is given, reads are cleaned on the fly without writing cleaned chunks. Both CSV files
    and the `rejected` table are written to `output`. A missing or empty source folder raises an error.

    Samples are processed in batches (waves), and a resumed run skips the committed ones. The two-pass
    aligner needs all samples at once, so it runs in a single wave.
    """
    organism.check(spark)
    validate_location(spark, source)
    settings = {
        "source": source,
        "organism": organism,
        "analysis": analysis,
        "recipe": recipe,
    }
    (run,) = open_outputs([output], mode, job="quantify", **settings)
    ledger = Ledger(spark, storage.join(run.folder, WAVES_FOLDER, run.run_id))
    wave_size = None if analysis.method == "two-pass" else samples_per_wave
    measures = Quantifier(ledger, organism, analysis, recipe).add(
        source, source, wave_size
    )
    write_table(ledger.read(REJECTED_TABLE).drop("origin"), run, REJECTED_TABLE)
    return publish_measures(measures, run)


def count_alignments(
    spark: SparkSession,
    source: str,
    output: str,
    annotation: Annotation,
    analysis: Analysis = Analysis(),
    mode: Mode | str = Mode.ERROR,
) -> DataFrame:
    """Count the alignments in the SAM files at `source` with the configured counter, and return the measures.

    Both CSV files and the `rejected` table are written to `output`.
    """
    validated = sam.validate_sam_lines(read_lines(spark, source))
    (run,) = open_outputs(
        [output],
        mode,
        job="count",
        source=source,
        annotation=annotation,
        analysis=analysis,
    )
    exons = annotation.load(spark)
    assigned, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            assign(
                build_primary_fragments(sam.get_valid_records(validated)),
                exons,
                analysis.counting,
            )
        ),
        lambda: write_table(get_rejected_lines(validated), run, REJECTED_TABLE),
    )
    mapping_measures = mapping_metrics(assigned, analysis.alignment.max_loci)
    return publish_measures(
        union_measures(
            compute_counter_measures(assigned, exons, analysis), mapping_measures
        ),
        run,
    )
