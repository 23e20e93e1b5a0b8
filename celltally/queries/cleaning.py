"""Queries for individual read-cleaning steps, end-to-end cleaning jobs and statistics for parameter tuning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from celltally.core.frames import run_concurrently, with_columns
from celltally.operators import adapter_discovery, cleaning, read_stats
from celltally.operators.alignment.mates import Mates
from celltally.operators.alignment.seeds import SeedIndex
from celltally.operators.recipes import ComplexityRecipe, Recipe, compare_recipes
from celltally.plans.clean import clean_chunks
from celltally.queries.ingest import READ_COLUMNS
from celltally.queries.study import Study
from celltally.sources.chunks import each_mate

_READ_KEY = ["file_name", "line_no"]


def _add_read_lengths(reads: DataFrame, name: str) -> DataFrame:
    return with_columns(
        reads, **{f"{name}{mate}": f"octet_length(seq{mate})" for mate in (1, 2)}
    )


def _apply_trim_step(
    reads: DataFrame, step: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Apply a trimming step and return one row per mate, with the number of trimmed bases in `removed`."""
    trimmed = step(_add_read_lengths(reads, "before"), *args)
    return each_mate(
        trimmed,
        _READ_KEY,
        seq="seq{m}",
        qual="qual{m}",
        removed="before{m} - octet_length(seq{m})",
    )


def clip_adapters(spark: SparkSession, folder: str) -> DataFrame:
    """Clip each mate at the first match to a known adapter."""
    study = Study(spark, folder)
    reads, recipe = run_concurrently(spark, study.reads, study.adapter_recipe)
    return _apply_trim_step(reads, cleaning.clip_adapters, recipe.clipped)


def clip_read_through(spark: SparkSession, folder: str) -> DataFrame:
    """Clip each read pair to its insert length when the insert is shorter than the reads."""
    study = Study(spark, folder)
    reads, recipe = run_concurrently(spark, study.reads, study.adapter_recipe)
    return cleaning.clip_read_through(
        reads.filter("seq2 IS NOT NULL"), *recipe.prefixes
    ).selectExpr(
        *_READ_KEY,
        "insert_len",
        "insert_score AS score",
        "seq1",
        "qual1",
        "seq2",
        "qual2",
    )


def trim_ends(spark: SparkSession, folder: str, quality: int = 3) -> DataFrame:
    """Trim leading and trailing low-quality bases from each mate."""
    reads = _add_read_lengths(Study(spark, folder).reads(), "before")
    leading_trimmed = _add_read_lengths(
        cleaning.trim_ends(reads, leading=quality), "between"
    )
    return each_mate(
        cleaning.trim_ends(leading_trimmed, trailing=quality),
        _READ_KEY,
        seq="seq{m}",
        qual="qual{m}",
        cut_start="before{m} - between{m}",
        cut_end="between{m} - octet_length(seq{m})",
    )


def trim_sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """Trim each mate at the first four-base window with a mean quality below 15."""
    return _apply_trim_step(Study(spark, folder).reads(), cleaning.trim_sliding_window)


def trim_quality_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Trim the low-quality 3' tail from each mate."""
    return _apply_trim_step(Study(spark, folder).reads(), cleaning.trim_quality_tail)


def crop_and_route_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Crop each fragment and classify it by which mates still meet the minimum length."""
    cropped = ComplexityRecipe(candidates={}).cropped(Study(spark, folder).reads())
    return cleaning.classify_pairs(cropped).select(
        *_READ_KEY, "sample_name", "outcome", "seq1", "qual1", "seq2", "qual2"
    )


def filter_low_complexity(
    spark: SparkSession, folder: str, threshold: float = 65
) -> DataFrame:
    """Return each mate's complexity score and whether it meets `threshold`."""
    scored = cleaning.score_complexity(Study(spark, folder).reads())
    return with_columns(
        each_mate(scored, _READ_KEY, score="complexity{m}"),
        passed=f"score >= {threshold}",
    )


def detect_adapter(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the most likely library adapter for each sample."""
    study = Study(spark, folder)
    reads, recipe = run_concurrently(spark, study.reads, study.complexity_recipe)
    return cleaning.detect_adapter(reads, recipe.candidates)


def discover_adapters(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each sample's adapter sequences from the read tails that do not align to the genome."""
    study = Study(spark, folder)
    mates, genome = run_concurrently(
        spark, lambda: Mates.of(study.reads()), study.genome
    )
    return adapter_discovery.discover_adapters(mates, SeedIndex.of(genome))


def trim_adapter_3p(spark: SparkSession, folder: str) -> DataFrame:
    """Trim each mate at the 3' adapter detected for its sample."""
    study = Study(spark, folder)
    reads, recipe = run_concurrently(spark, study.reads, study.complexity_recipe)
    return _apply_trim_step(
        reads,
        cleaning.trim_adapter_3p,
        cleaning.detect_adapter(reads, recipe.candidates),
    )


def _apply_recipe(study: Study, recipe: Recipe) -> DataFrame:
    output_paths = study.new_output("cleaned"), study.new_output("report")
    cleaned = clean_chunks(
        study.spark,
        study.location("chunk_lines"),
        *output_paths,
        recipe,
        keep_result=True,
    )
    return cleaned.select(*READ_COLUMNS)


def clean_adapters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all chunks with the default adapter recipe and return one row per retained fragment."""
    study = Study(spark, folder)
    return _apply_recipe(study, study.adapter_recipe())


def clean_complexity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all chunks with the complexity recipe and return one row per retained fragment."""
    study = Study(spark, folder)
    return _apply_recipe(study, study.complexity_recipe())


def compare_cleaning_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fragments and bases that each recipe retains per sample."""
    study = Study(spark, folder)
    return compare_recipes(
        *run_concurrently(
            spark, study.reads, study.adapter_recipe, study.complexity_recipe
        )
    )


def cycle_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-cycle quality and base composition for each sample."""
    return read_stats.cycle_quality_profile(Study(spark, folder).reads())


def approx_frequent_kmers(spark: SparkSession, folder: str) -> DataFrame:
    """Find overrepresented 12-mers, which indicate unknown adapters or contamination."""
    return read_stats.find_frequent_kmers(Study(spark, folder).reads())
