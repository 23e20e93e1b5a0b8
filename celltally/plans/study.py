"""Incrementally update a study's expression matrix and QC report as new chunks arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.receipts import Run
from celltally.operators.quantification import Analysis
from celltally.plans.organism import StoredIndex
from celltally.plans.quantify import publish_measures
from celltally.plans.waves import SAMPLES_PER_WAVE, Ledger, Quantifier
from celltally.sinks.files import Mode, validate_outputs, open_outputs
from celltally.sources.lines import validate_location

# Real reads contain indels and ends that need soft clipping, which only the local aligner handles.
DEFAULT_STUDY_ANALYSIS = Analysis("local", rna_metrics=True)


def analyse_study(
    spark: SparkSession,
    source: str,
    index: StoredIndex,
    study: str,
    output: str,
    samples_per_wave: int = SAMPLES_PER_WAVE,
    analysis: Analysis = DEFAULT_STUDY_ANALYSIS,
    origin: str | None = None,
    mode: Mode | str = Mode.ERROR,
) -> DataFrame:
    """Add the chunks at `source` to the ledger in the `study` folder, and return the whole study's measures.

    Chunks are keyed by file name and `origin`, which defaults to `source`. Committed chunks are skipped,
    so the call is idempotent and can be rerun after an interruption or once more files have landed. Counts
    do not depend on delivery order or wave size, and are summed for a sample that spans several deliveries.
    The index and the analysis are fixed by the study's first run; passing different ones raises an error.

    Both CSV files are written to `output`, overwriting this study's previous ones; `mode` applies to other content.
    """
    if analysis.method == "two-pass":
        raise ValueError(
            "the two-pass aligner learns from all samples at once, so a study cannot grow with it"
        )
    index.check(spark)
    validate_location(spark, source)
    study_path = storage.canonical(study)
    previous_run = Run.current(output)
    is_same_study = (
        previous_run is not None and previous_run.settings.get("study") == study_path
    )
    start_reports = validate_outputs(
        [output],
        Mode.OVERWRITE if is_same_study else mode,
        study=study_path,
        source=source,
    )
    if storage.is_same_location(study, output):
        raise ValueError("a study and its reports need a folder each")
    open_outputs(
        [study],
        Mode.RESUME,
        job="study",
        index=Run.current(index.folder).run_id,
        analysis=analysis,
    )

    quantifier = Quantifier(Ledger(spark, study), index, analysis)
    measures = quantifier.add(
        source, origin or storage.canonical(source), samples_per_wave
    )
    return publish_measures(measures, *start_reports())
