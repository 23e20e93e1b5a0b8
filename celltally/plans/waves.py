"""Quantify chunks in batches of samples (waves), committing each wave before the next one starts.

This bounds intermediate data by wave size rather than study size, and an interruption loses at most one wave.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from concurrent.futures import Future
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.core import storage
from celltally.core.frames import (
    run_concurrently,
    with_columns,
    started,
    aggregate_by,
    union_all,
)
from celltally.core.joins import densify
from celltally.core.scratch import checkpoint, coalesce_if_small, leaving_nothing
from celltally.functions.text import literal
from celltally.operators.alignment.mates import Mates
from celltally.operators.measures import MEASURE_KEY, MEASURES_SCHEMA, union_measures
from celltally.operators.quantification import Analysis, AlignmentTargets, quantify
from celltally.operators.recipes import Recipe
from celltally.plans.organism import Organism, StoredIndex
from celltally.sinks.table import REJECTED_TABLE, StoredTable
from celltally.sources.chunks import (
    CHUNK_NAME_PATTERN,
    ValidatedChunks,
    read_chunk_lines,
)
from celltally.sources.interval_list import read_interval_list
from celltally.sources.lines import list_current_files, list_files, read_lines

SAMPLES_PER_WAVE = 4096

# Each wave repeats the genome lookup and realigns reads it shares with other waves, so small waves are inefficient.
CHUNK_BYTES_PER_WAVE = 1 << 30

LEDGER_SCHEMAS = {
    "chunks": "origin string, file_name string",
    "tallies": MEASURES_SCHEMA,
    REJECTED_TABLE: "file_name string, line_no bigint, reason string, line_text string, origin string",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ledger:
    """A folder of the `LEDGER_SCHEMAS` tables. Each wave appends to all of them under a single wave ID.

    The `chunks` table is appended last and acts as the commit log: only wave IDs found there are read. Its
    small commit file therefore commits the whole wave atomically, and an interrupted wave's writes are ignored.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> StoredTable:
        """Return the named table, including rows from uncommitted waves."""
        return StoredTable(self.spark, storage.join(self.folder, name))

    def read(self, name: str) -> DataFrame:
        """Read the named table's rows from committed waves only."""
        if committed_folders := self.table("chunks").version().folders:
            return self.table(name).read(committed_folders)
        return self.spark.createDataFrame([], LEDGER_SCHEMAS[name]).limit(0)


@dataclass(frozen=True)
class Wave:
    """The chunk `files` of a batch of whole samples, with file names ranging from `first` to `last`."""

    files: DataFrame
    first: str
    last: str

    def lines(self, source: str) -> DataFrame:
        """Read this wave's lines. For tables, pushdown of the range filter skips most row groups of other waves."""
        lines = read_chunk_lines(self.files.sparkSession, source, self.files)
        return lines.filter(F.col("file_name").between(self.first, self.last))


def estimate_samples_per_wave(spark: SparkSession, folder: str) -> int:
    """Estimate how many of a folder's samples fit in `CHUNK_BYTES_PER_WAVE`; returns at least `SAMPLES_PER_WAVE`."""
    files = list_current_files(spark, folder)
    sample_expr = f"regexp_extract(file_name, {CHUNK_NAME_PATTERN}, 1)"
    sample_count, total_bytes = files.selectExpr(
        f"count(DISTINCT {sample_expr})", "greatest(sum(size), 1)"
    ).first()
    return max(
        SAMPLES_PER_WAVE,
        min(sample_count * CHUNK_BYTES_PER_WAVE // total_bytes, sample_count),
    )


def plan_waves(files: DataFrame, samples_per_wave: int | None) -> Iterator[Wave]:
    """Batch `files` into waves in sample name order, or into a single wave if `samples_per_wave` is None."""
    if samples_per_wave is not None and samples_per_wave < 1:
        raise ValueError("a wave needs at least one sample")
    pending = coalesce_if_small(
        checkpoint(
            with_columns(
                files, sample_name=f"regexp_extract(file_name, {CHUNK_NAME_PATTERN}, 1)"
            )
        )
    )
    while True:
        samples = aggregate_by(
            pending, ["sample_name"], low="min(file_name)", high="max(file_name)"
        )
        batch = (
            samples.orderBy("sample_name").limit(samples_per_wave)
            if samples_per_wave
            else samples
        )
        sample_count, last_sample, *file_range = batch.selectExpr(
            "count(*)", "max(sample_name)", "min(low)", "max(high)"
        ).first()
        if sample_count:
            yield Wave(
                pending.filter(F.col("sample_name") <= last_sample).select("file_name"),
                *file_range,
            )
        if sample_count != samples_per_wave:
            return
        pending = pending.filter(F.col("sample_name") > last_sample)


@dataclass(frozen=True)
class Quantifier:
    """Quantifies chunks wave by wave and appends the results to a ledger."""

    ledger: Ledger
    organism: Organism | StoredIndex
    analysis: Analysis
    recipe: Recipe | None = None

    def add(self, source: str, origin: str, samples_per_wave: int | None) -> DataFrame:
        """Align and count the chunks at `source` that are not yet committed to the ledger for this `origin`.

        The organism is loaded once for all waves. Returns the measures of the whole ledger.
        """
        spark = self.ledger.spark
        organism = self.organism
        method = self.analysis.method
        with started(
            spark,
            lambda: organism.targets(spark, method),
            lambda: organism.exons(spark),
        ) as (targets, exons):
            committed = self.ledger.read("chunks").filter(F.col("origin") == origin)
            pending = list_files(spark, source).join(
                committed, "file_name", "left_anti"
            )
            for wave in plan_waves(pending, samples_per_wave):
                with leaving_nothing(spark):
                    self._run(wave, source, origin, targets, exons)
                log.info("committed the chunks from %s to %s", wave.first, wave.last)
            return self._measures(exons.result())

    def _measures(self, exons: DataFrame) -> DataFrame:
        """Sum each sample's counts over all committed waves. Zero gene counts are not stored; fill them in if enabled."""
        totals = aggregate_by(
            self.ledger.read("tallies"), MEASURE_KEY, tally="sum(tally)"
        )
        if not self.analysis.zeros:
            return totals
        counts = with_columns(totals, gene="if(kind = 'gene', feature, NULL)")
        dense_counts = densify(
            counts, "sample_name", "gene", "tally", exons.select("gene").distinct()
        ).fillna(0)
        return union_measures(dense_counts, totals.filter("kind = 'qc'"))

    def _ribosomal_intervals(self, exons: DataFrame) -> DataFrame | None:
        interval_dfs = []
        if self.analysis.ribosomal_type:
            interval_dfs.append(
                exons.filter(exons["gene_type"] == self.analysis.ribosomal_type)
            )
        if self.analysis.ribosomal_intervals:
            interval_dfs.append(
                read_interval_list(
                    read_lines(exons.sparkSession, self.analysis.ribosomal_intervals)
                )
            )
        return union_all(interval_dfs) if interval_dfs else None

    def _run(
        self,
        wave: Wave,
        source: str,
        origin: str,
        targets: Future[AlignmentTargets],
        exons: Future[DataFrame],
    ) -> None:
        wave_id = uuid.uuid4().hex
        validated = ValidatedChunks.of(wave.lines(source)).stored()

        def quantify_wave() -> None:
            mates = Mates.of(
                self.recipe.clean(validated.reads())
                if self.recipe
                else validated.reads()
            )
            sparse_analysis = replace(self.analysis, zeros=False)
            ribosomal = self._ribosomal_intervals(exons.result())
            measures = quantify(
                mates, targets.result(), exons.result(), sparse_analysis, ribosomal
            )
            self.ledger.table("tallies").append(measures, wave_id)

        rejected = with_columns(validated.rejected(), origin=literal(origin))
        run_concurrently(
            self.ledger.spark,
            quantify_wave,
            lambda: self.ledger.table(REJECTED_TABLE).append(rejected, wave_id),
        )
        self.ledger.table("chunks").append(
            with_columns(wave.files, origin=literal(origin)), wave_id
        )
