"""Streaming jobs over FASTQ files and chunks. All lines of a file must arrive in the same micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from celltally.core import storage
from celltally.core.frames import run_concurrently, with_columns, aggregate_by
from celltally.core.joins import Lookup
from celltally.core.scratch import checkpoint_and_aggregate
from celltally.functions.reads import format_chunk_line
from celltally.functions.text import literal
from celltally.operators.pairing import IS_COMPLETE, pair_by_position
from celltally.operators.read_stats import hourly_yield
from celltally.operators.recipes import Recipe
from celltally.sinks.table import DEFAULT_BUCKETS, REJECTED_TABLE, StoredTable
from celltally.sources.chunks import ValidatedChunks
from celltally.sources.fastq import assign_lines_to_records
from celltally.sources.manifest import list_mate_files, read_manifest
from celltally.streaming.batches import LandingFolder

READS_TABLE = "reads"
FRAGMENTS_TABLE = "fragments"
YIELD_TABLE = "yield"


def clean_chunk_stream(
    spark: SparkSession, source: LandingFolder, output_dir: str, recipe: Recipe
) -> StreamingQuery:
    """Append each micro-batch's cleaned reads to the `reads` table and its invalid files and lines to `rejected`."""
    if recipe.needs_whole_samples:
        raise ValueError(
            "this recipe needs all chunks of a sample at once, so it cannot clean a stream"
        )
    reads_table, rejected_table = (
        StoredTable(spark, storage.join(output_dir, name))
        for name in (READS_TABLE, REJECTED_TABLE)
    )

    def process_batch(lines_df: DataFrame, batch_label: str) -> None:
        validated = ValidatedChunks.of(lines_df).stored()
        run_concurrently(
            spark,
            lambda: rejected_table.append(validated.rejected(), batch_label),
            lambda: reads_table.append(recipe.clean(validated.reads()), batch_label),
        )

    return source.each_batch_of_lines(spark, output_dir, process_batch)


def track_hourly_yield(
    spark: SparkSession,
    source: LandingFolder,
    output_dir: str,
    num_buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Upsert `hourly_yield` totals into the `yield` table. A late file counts toward the hour it was written in."""
    yield_table = StoredTable(spark, storage.join(output_dir, YIELD_TABLE), num_buckets)
    sum_exprs = {
        name: f"sum({name})" for name in ("chunks", "fragments", "bases", "q30_bases")
    }

    def process_batch(lines_df: DataFrame, batch_label: str) -> None:
        yield_df = hourly_yield(ValidatedChunks.of(lines_df).reads("written_at"))
        yield_table.merge(
            yield_df,
            ["hour_start"],
            lambda df: aggregate_by(df, ["sample_name", "hour_start"], **sum_exprs),
            batch_label,
        )

    return source.each_batch_of_lines(spark, output_dir, process_batch)


def pair_mate_stream(
    spark: SparkSession,
    source: LandingFolder,
    output_dir: str,
    manifest_lines: DataFrame,
) -> StreamingQuery:
    """Append a sample's (sample_name, record_no, line_text) rows to `fragments` once all its files have arrived.

    A file whose mate has not arrived is buffered in the `waiting` table rather than in executor memory.
    The small `arrivals` table records each file's micro-batch, so only the required batches are read back.
    """
    file_lookup = Lookup.of(list_mate_files(read_manifest(manifest_lines, files=None)))
    fragments_table, waiting_table, arrivals_table = (
        StoredTable(spark, storage.join(output_dir, name))
        for name in (FRAGMENTS_TABLE, "waiting", "arrivals")
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        lines_df = file_lookup.join(
            assign_lines_to_records(batch_df), ["file_name"]
        ).drop("file_name")
        arrivals_df = with_columns(
            lines_df.select("sample_name", "paired", "mate").distinct(),
            batch=literal(batch_label),
        )
        sample_status_df = aggregate_by(
            arrivals_table.with_rows(arrivals_df),
            ["sample_name"],
            ready="NOT max(paired) OR min(mate) != max(mate)",
            is_new=f"max(batch = {literal(batch_label)})",
            held_in=f"max(nullif(batch, {literal(batch_label)}))",
        )
        ready_samples, aggregates = checkpoint_and_aggregate(
            sample_status_df.filter("ready AND is_new"), batches="collect_set(held_in)"
        )
        ready_samples = Lookup.of(ready_samples.select("sample_name"))
        available_df = waiting_table.with_rows(lines_df, aggregates["batches"])
        pairs_df = pair_by_position(
            ready_samples.join(available_df, ["sample_name"], "left_semi")
        )
        fragments_df = pairs_df.filter(IS_COMPLETE).selectExpr(
            "sample_name", "record_no", f"{format_chunk_line()} AS line_text"
        )
        run_concurrently(
            spark,
            lambda: fragments_table.append(fragments_df, batch_label),
            lambda: waiting_table.append(
                ready_samples.join(lines_df, ["sample_name"], "left_anti"), batch_label
            ),
            lambda: arrivals_table.append(arrivals_df, batch_label),
        )

    return source.each_batch_of_lines(spark, output_dir, process_batch)
