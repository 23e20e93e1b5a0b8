"""Command-line interface with one subcommand for each job in `celltally.plans`."""

from __future__ import annotations

import inspect
import logging
import shlex
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from celltally.core.scratch import temporary_tables
from celltally.core.session import build_session
from celltally.operators.alignment.mates import AlignerSettings
from celltally.operators.assignment import SET_MODES, STRANDEDNESS_CONDITIONS
from celltally.operators.chunking import DEFAULT_CHUNK_BYTES
from celltally.operators.programs import ScriptRecipe
from celltally.operators.quantification import ALIGNERS, COUNTERS, Analysis
from celltally.operators.recipes import AdapterRecipe, ComplexityRecipe, Recipe
from celltally.operators.rna_metrics import SPECIFICITIES
from celltally.operators.variants import CallerSettings
from celltally.plans import (
    align,
    clean,
    download,
    duplicates,
    external,
    full_run,
    index,
    merge,
    quantify,
    split,
    study,
    variants,
)
from celltally.plans.organism import Annotation, Organism, StoredIndex
from celltally.plans.waves import SAMPLES_PER_WAVE
from celltally.queries import (
    alignments,
    cells,
    cleaning,
    genome,
    ingest,
    matrix,
    reports,
)
from celltally.sinks.files import Mode, open_outputs
from celltally.sinks.table import write_table
from celltally.sources.archive import FolderArchive
from celltally.sources.fasta import read_adapters
from celltally.sources.lines import read_lines

OptionAdder = Callable[[ArgumentParser], object]
Handler = Callable[[SparkSession, Namespace], object]


def _make_option(flag: str, help_text: str, **kwargs: object) -> OptionAdder:
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def _combine_options(*options: OptionAdder) -> OptionAdder:
    return lambda parser: [add_option(parser) for add_option in options]


OUTPUT_OPTIONS = _combine_options(
    _make_option("--output", "folder for the results", required=True),
    _make_option(
        "--overwrite",
        "replace existing output",
        dest="mode",
        action="store_const",
        const=Mode.OVERWRITE,
    ),
    _make_option(
        "--resume",
        "go on with a run that stopped",
        dest="mode",
        action="store_const",
        const=Mode.RESUME,
    ),
)
INPUT_OPTION = _make_option(
    "--input", "folder of input files, or a Parquet table of their lines", required=True
)
REPORT_OPTION = _make_option(
    "--report",
    "folder for lists of what was written and what was rejected",
    required=True,
)
SAMPLE_MANIFEST_OPTION = _make_option(
    "--manifest",
    "one FASTQ file name per line, or two for a paired sample",
    required=True,
)
CHUNK_MANIFEST_OPTION = _make_option(
    "--manifest", "the chunk names to take; by default all"
)
CHUNK_BYTES_OPTION = _make_option(
    "--chunk-bytes",
    "uncompressed size of a chunk",
    type=int,
    default=DEFAULT_CHUNK_BYTES,
)
FILES_OPTION = _make_option(
    "--files", "supporting files to put beside each chunk", nargs="*", default=[]
)
GENOME_OPTION = _make_option("--genome", "FASTA file")
TRANSCRIPTS_OPTION = _make_option("--transcripts", "refFlat file")
ANNOTATION_OPTIONS = _combine_options(
    _make_option("--annotation", "GTF file"),
    _make_option("--feature-type", "the annotation's rows to count", default="exon"),
    _make_option(
        "--gene-attribute", "the attribute that names their gene", default="gene_name"
    ),
)
STRAND_SPECIFICITY_OPTION = _make_option(
    "--strand-specificity", "for the RNA metrics", choices=SPECIFICITIES, default="NONE"
)
THRESHOLD_HELP = {
    "min_length": "the shortest mate to keep",
    "end_quality": "bases below this quality are trimmed from the ends",
    "window": "adapters: the bases in the sliding window",
    "window_quality": "adapters: the lowest mean quality of a window",
    "crop": "complexity: the bases to remove from the start",
    "min_cropped_length": "complexity: the shortest mate to keep after cropping",
    "min_complexity": "complexity: the lowest entropy score, from 0 to 100",
    "tail_quality": "complexity: the quality at which tails are cut",
}
CLEANING_OPTIONS = _combine_options(
    _make_option(
        "--recipe",
        "how to clean",
        choices=("adapters", "complexity", "script"),
        default="adapters",
    ),
    _make_option(
        "--adapters",
        "FASTA file of the adapters to clip, or of the candidates to detect",
    ),
    _make_option(
        "--script", "executable that overwrites the one or two FASTQ files it is given"
    ),
    FILES_OPTION,
    *(
        _make_option(f"--{name.replace('_', '-')}", help_text, type=int)
        for name, help_text in THRESHOLD_HELP.items()
    ),
)
COUNTING_OPTIONS = _combine_options(
    _make_option(
        "--counter",
        "how to assign fragments to genes",
        type=str.lower,
        choices=COUNTERS,
        default="overlap",
    ),
    _make_option(
        "--strandedness",
        "the strand that mate 1 is expected on",
        choices=STRANDEDNESS_CONDITIONS,
    ),
    _make_option("--min-mapq", "the lowest mapping quality to count", type=int),
    _make_option(
        "--min-overlap",
        "for the overlap counter: bases shared with a gene",
        type=int,
        default=1,
    ),
    _make_option(
        "--set-mode", "for the set counter", choices=SET_MODES, default="union"
    ),
    _make_option(
        "--no-zeros",
        "leave genes without fragments empty",
        dest="zeros",
        action="store_false",
    ),
)
INDEX_OPTION = _make_option(
    "--index", "folder that the index command made, in place of the organism's files"
)
ALIGNER_OPTION = _make_option(
    "--aligner",
    "how to place reads",
    type=str.lower,
    choices=ALIGNERS,
    default="genome",
)
ALIGNER_LIMIT_OPTIONS = _combine_options(
    _make_option(
        "--max-mismatches", "per mate", type=int, default=AlignerSettings.max_mismatches
    ),
    _make_option(
        "--max-loci",
        "the most placements of a mapped mate",
        type=int,
        default=AlignerSettings.max_loci,
    ),
    _make_option(
        "--max-intron",
        "the longest new intron",
        type=int,
        default=AlignerSettings.max_intron,
    ),
)
ALIGNMENT_OPTIONS = _combine_options(
    INDEX_OPTION,
    GENOME_OPTION,
    TRANSCRIPTS_OPTION,
    ALIGNER_OPTION,
    ALIGNER_LIMIT_OPTIONS,
)
SAMPLE_BATCH_OPTION = _make_option(
    "--samples-per-wave",
    "how many to align and commit at a time",
    type=int,
    default=SAMPLES_PER_WAVE,
)
VARIANT_CALLING_OPTIONS = _combine_options(
    _make_option(
        "--min-quality",
        "of a base that shows a substitution",
        type=int,
        default=CallerSettings.min_quality,
    ),
    _make_option(
        "--min-support",
        "the fragments that must show a variant",
        type=int,
        default=CallerSettings.min_support,
    ),
    _make_option(
        "--min-percent",
        "their least share of those at its place",
        type=int,
        default=CallerSettings.min_percent,
    ),
)
RNA_METRICS_OPTIONS = _combine_options(
    _make_option(
        "--rna-metrics",
        "also count bases by region and reads by strand",
        action="store_true",
    ),
    _make_option(
        "--ribosomal-type", "the gene_type whose exons are ribosomal, such as rRNA"
    ),
    _make_option("--ribosomal-intervals", "interval list of ribosomal stretches"),
    _make_option(
        "--ignored-contigs",
        "contigs whose reads are not judged by strand",
        nargs="*",
        default=(),
    ),
    STRAND_SPECIFICITY_OPTION,
)
EXTERNAL_TOOL_OPTIONS = _combine_options(
    _make_option(
        "--aligner",
        "the aligner's interface",
        type=str.lower,
        choices=external.ALIGNERS,
        default="star",
    ),
    _make_option(
        "--counter",
        "the counter's interface",
        type=str.lower,
        choices=external.COUNTERS,
        default="featurecounts",
    ),
    _make_option(
        "--index", "the aligner's index, as the executors see it", required=True
    ),
    _make_option("--annotation", "GTF file", required=True),
    _make_option("--transcripts", "refFlat file; with it, RNA metrics are collected"),
    STRAND_SPECIFICITY_OPTION,
    *(
        _make_option(f"--{role}-command", f"how to start the {role} program")
        for role in ("aligner", "counter", "metrics")
    ),
    *(
        _make_option(f"--{role}-args", "more arguments for it", default="")
        for role in ("aligner", "counter", "metrics")
    ),
    FILES_OPTION,
)


def build_recipe(spark: SparkSession, args: Namespace) -> Recipe:
    """Build the cleaning recipe from the parsed arguments."""
    if not (args.script if args.recipe == "script" else args.adapters):
        raise SystemExit(
            "give --script for the script recipe, and --adapters for the others"
        )
    if args.recipe == "script":
        return ScriptRecipe(args.script, args.files)
    adapters = read_adapters(read_lines(spark, args.adapters))
    recipe = (
        AdapterRecipe.from_adapters(adapters)
        if args.recipe == "adapters"
        else ComplexityRecipe(adapters)
    )
    overrides = {
        name: getattr(args, name)
        for name in THRESHOLD_HELP
        if getattr(args, name) is not None
    }
    if unsupported := [name for name in overrides if not hasattr(recipe, name)]:
        raise SystemExit(f"the {args.recipe} recipe has no {', '.join(unsupported)}")
    return replace(recipe, **overrides)


def _require_options(args: Namespace, *names: str) -> None:
    if missing := [f"--{name}" for name in names if not getattr(args, name)]:
        raise SystemExit(
            f"give {', '.join(missing)}" + (", or --index" if "index" in args else "")
        )


def _build_annotation(args: Namespace) -> Annotation:
    _require_options(args, "annotation")
    return Annotation(args.annotation, args.feature_type, args.gene_attribute)


def _build_organism(args: Namespace) -> Organism | StoredIndex:
    if getattr(args, "index", None):
        if args.genome or args.transcripts or getattr(args, "annotation", None):
            raise SystemExit(
                "an index has its own genome and annotation; give one or the other"
            )
        return StoredIndex(args.index)
    _require_options(args, "genome", "transcripts")
    return Organism(
        args.genome,
        _build_annotation(args) if "annotation" in args else None,
        args.transcripts,
    )


def _build_settings(settings_cls: type, args: Namespace, **kwargs: object) -> Any:
    """Instantiate the dataclass `settings_cls` from the arguments that match its field names."""
    fields = inspect.signature(settings_cls).parameters
    return settings_cls(
        **{name: value for name, value in vars(args).items() if name in fields},
        **kwargs,
    )


def _build_analysis(args: Namespace) -> Analysis:
    return _build_settings(
        Analysis, args, alignment=_build_settings(AlignerSettings, args)
    )


def get_named_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `celltally.queries`, keyed by name."""
    return {
        name: function
        for module in (ingest, cleaning, genome, alignments, reports, matrix, cells)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _download(spark: SparkSession, args: Namespace) -> None:
    """Fetch runs by accession from a mirror and split them into chunks."""
    locations = args.accessions, FolderArchive(args.archive), args.output, args.report
    download.download_runs(
        spark, *locations, args.download_only, args.chunk_bytes, args.mode
    )


def _split(spark: SparkSession, args: Namespace) -> None:
    """Split FASTQ files into gzip chunks with one fragment per line."""
    split.split_fastq(
        spark,
        args.manifest,
        args.input,
        args.output,
        args.report,
        args.chunk_bytes,
        args.mode,
    )


def _check(spark: SparkSession, args: Namespace) -> None:
    """Check every chunk's name, layout and lines."""
    clean.check_chunks(spark, args.input, args.output, args.manifest, args.mode)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Trim and filter chunks."""
    clean.clean_chunks(
        spark,
        args.input,
        args.output,
        args.report,
        build_recipe(spark, args),
        args.manifest,
        args.mode,
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Turn chunks back into FASTQ files."""
    clean.export_fastq(spark, args.input, args.output, args.manifest, args.mode)


def _align(spark: SparkSession, args: Namespace) -> None:
    """Align chunks and write one position-sorted SAM file per sample."""
    align.align_chunks(
        spark,
        args.input,
        args.output,
        _build_organism(args),
        _build_analysis(args),
        args.mode,
    )


def _quantify(spark: SparkSession, args: Namespace) -> None:
    """Align and count chunks with the built-in methods; given --adapters or --script, clean them first."""
    recipe = build_recipe(spark, args) if args.adapters or args.script else None
    configs = _build_organism(args), _build_analysis(args)
    quantify.quantify_chunks(
        spark,
        args.input,
        args.output,
        *configs,
        args.mode,
        recipe,
        args.samples_per_wave,
    )


def _study(spark: SparkSession, args: Namespace) -> None:
    """Add a delivery of chunks to a stored study, and bring its two reports up to date."""
    locations = args.input, StoredIndex(args.index), args.study, args.output
    study.analyse_study(
        spark,
        *locations,
        args.samples_per_wave,
        _build_analysis(args),
        args.origin,
        args.mode,
    )


def _variants(spark: SparkSession, args: Namespace) -> None:
    """Align chunks and write each sample's substitutions, insertions and deletions as a VCF file."""
    settings = _build_settings(CallerSettings, args), _build_settings(
        AlignerSettings, args
    )
    variants.find_variants(
        spark, args.input, args.output, _build_organism(args), *settings, args.mode
    )


def _duplicates(spark: SparkSession, args: Namespace) -> None:
    """Copy SAM files with the amplification copies of each molecule flagged."""
    duplicates.mark_duplicates(spark, args.input, args.output, args.mode)


def _tools(spark: SparkSession, args: Namespace) -> None:
    """Align and count chunks with programs that are installed on the executors."""
    (aligner, aligner_name), (counter, counter_name) = (
        external.ALIGNERS[args.aligner],
        external.COUNTERS[args.counter],
    )
    tools = [
        aligner(
            shlex.split(args.aligner_command or aligner_name),
            args.index,
            shlex.split(args.aligner_args),
        ),
        counter(
            shlex.split(args.counter_command or counter_name),
            args.annotation,
            shlex.split(args.counter_args),
        ),
    ]
    if args.transcripts:
        command = shlex.split(args.metrics_command or "picard")
        extra_args = shlex.split(args.metrics_args)
        tools.append(
            external.picard_rna_metrics(
                command, args.transcripts, args.strand_specificity, extra_args
            )
        )
    external.quantify_with_tools(
        spark, args.input, args.output, *tools, files=args.files, mode=args.mode
    )


def _count(spark: SparkSession, args: Namespace) -> None:
    """Count SAM files that were aligned elsewhere."""
    quantify.count_alignments(
        spark,
        args.input,
        args.output,
        _build_annotation(args),
        _build_analysis(args),
        args.mode,
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Split, clean and quantify in one go."""
    configs = build_recipe(spark, args), _build_organism(args), _build_analysis(args)
    full_run.fastq_to_matrix(
        spark,
        args.manifest,
        args.input,
        args.output,
        *configs,
        args.chunk_bytes,
        args.mode,
    )


def _merge_reports(spark: SparkSession, args: Namespace) -> None:
    """Sum the reports that tools wrote for each chunk."""
    merge.merge_reports(spark, args.input, args.output, args.mode)


def _merge_matrices(spark: SparkSession, args: Namespace) -> None:
    """Add up the expression matrices of separate runs."""
    merge.merge_matrices(spark, args.matrices, args.output, args.mode)


def _index(spark: SparkSession, args: Namespace) -> None:
    """Index a genome and its annotation once, for all later runs."""
    index.build_index(spark, _build_organism(args), args.output, args.mode)


def _seeds(spark: SparkSession, args: Namespace) -> None:
    """Store where every 16-base word of a genome lies, as text, less the very frequent ones."""
    _require_options(args, "genome")
    index.write_seed_table(spark, args.genome, args.output, mode=args.mode)


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Store a ready-made analysis of a study's Parquet tables."""
    (run,) = open_outputs([args.output], args.mode, job=args.name, study=args.study)
    write_table(get_named_analyses()[args.name](spark, args.study), run, args.name)
    run.mark_complete()


COMMANDS: dict[str, tuple[Handler, *tuple[OptionAdder, ...]]] = {
    "download": (
        _download,
        _make_option("--accessions", "one accession per line", required=True),
        _make_option("--archive", "root folder of the mirror", required=True),
        _make_option(
            "--download-only",
            "copy the files and write their manifest instead",
            action="store_true",
        ),
        REPORT_OPTION,
        CHUNK_BYTES_OPTION,
    ),
    "split": (
        _split,
        SAMPLE_MANIFEST_OPTION,
        INPUT_OPTION,
        REPORT_OPTION,
        CHUNK_BYTES_OPTION,
    ),
    "check": (_check, INPUT_OPTION, CHUNK_MANIFEST_OPTION),
    "clean": (
        _clean,
        INPUT_OPTION,
        CHUNK_MANIFEST_OPTION,
        REPORT_OPTION,
        CLEANING_OPTIONS,
    ),
    "export": (_export, INPUT_OPTION, CHUNK_MANIFEST_OPTION),
    "align": (_align, INPUT_OPTION, ALIGNMENT_OPTIONS),
    "quantify": (
        _quantify,
        INPUT_OPTION,
        CLEANING_OPTIONS,
        ALIGNMENT_OPTIONS,
        ANNOTATION_OPTIONS,
        COUNTING_OPTIONS,
        RNA_METRICS_OPTIONS,
        SAMPLE_BATCH_OPTION,
    ),
    "study": (
        _study,
        _make_option(
            "--study", "folder that keeps the study between deliveries", required=True
        ),
        _make_option("--index", "folder that the index command made", required=True),
        _make_option(
            "--origin",
            "what tells this delivery's chunks from others of the same names; by default --input",
        ),
        *(
            INPUT_OPTION,
            ALIGNER_OPTION,
            ALIGNER_LIMIT_OPTIONS,
            COUNTING_OPTIONS,
            RNA_METRICS_OPTIONS,
            SAMPLE_BATCH_OPTION,
        ),
        lambda parser: parser.set_defaults(aligner="local"),
    ),
    "variants": (
        _variants,
        INPUT_OPTION,
        INDEX_OPTION,
        GENOME_OPTION,
        TRANSCRIPTS_OPTION,
        ALIGNER_LIMIT_OPTIONS,
        VARIANT_CALLING_OPTIONS,
    ),
    "duplicates": (_duplicates, INPUT_OPTION),
    "tools": (_tools, INPUT_OPTION, EXTERNAL_TOOL_OPTIONS),
    "count": (_count, INPUT_OPTION, ANNOTATION_OPTIONS, COUNTING_OPTIONS),
    "run": (
        _run,
        SAMPLE_MANIFEST_OPTION,
        INPUT_OPTION,
        CHUNK_BYTES_OPTION,
        CLEANING_OPTIONS,
        ALIGNMENT_OPTIONS,
        ANNOTATION_OPTIONS,
        COUNTING_OPTIONS,
        RNA_METRICS_OPTIONS,
    ),
    "merge-reports": (_merge_reports, INPUT_OPTION),
    "merge-matrices": (
        _merge_matrices,
        _make_option("matrices", "the runs' samples_expression.csv files", nargs="+"),
    ),
    "index": (_index, GENOME_OPTION, ANNOTATION_OPTIONS, TRANSCRIPTS_OPTION),
    "seeds": (_seeds, GENOME_OPTION),
    "analyse": (
        _analyse,
        _make_option(
            "name", "one of %(choices)s", choices=get_named_analyses(), metavar="NAME"
        ),
        _make_option("--study", "folder of Parquet tables", required=True),
    ),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="celltally", description="Single-cell RNA-seq quantification on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _combine_options(*options, OUTPUT_OPTIONS)(subparser)
        subparser.set_defaults(handler=handler, mode=Mode.ERROR)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("celltally").setLevel(logging.INFO)
    try:
        with temporary_tables():
            args.handler(SparkSession.getActiveSession() or build_session(), args)
    except (FileExistsError, FileNotFoundError) as exc:
        raise SystemExit(f"celltally: {exc}") from exc
