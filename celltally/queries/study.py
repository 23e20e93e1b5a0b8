"""Accessors for a study's input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.scratch import new_scratch_path
from celltally.operators.cells.labels import LABELS_SCHEMA
from celltally.operators.fragments import build_primary_fragments
from celltally.operators.measures import (
    CHUNK_COUNTS_SCHEMA,
    merge_measures,
    split_measures,
)
from celltally.operators.recipes import AdapterRecipe, ComplexityRecipe
from celltally.operators.sequences import SequenceTiles
from celltally.plans.organism import Annotation, Organism
from celltally.sources.archive import TableArchive
from celltally.sources.chunks import read_chunks
from celltally.sources.fasta import read_adapters
from celltally.sources.gtf import read_gtf
from celltally.sources.lines import list_files, read_lines
from celltally.sources.manifest import read_manifest
from celltally.sources.refflat import read_refflat
from celltally.sources.reports import read_reports
from celltally.sources.sam import read_sam

# Listed in ingestion order. The second table holds reads from donors whose genomes differ from the reference.
CHUNK_TABLES = ("chunk_lines", "donor_chunk_lines")


@dataclass(frozen=True)
class Study:
    """A folder of Parquet tables, each named `<table>.parquet`. A query requires only the tables it reads.

    The tables accession_lines, manifest_lines, fastq_lines, chunk_lines, donor_chunk_lines, sam_lines,
    fasta_lines, gtf_lines and refflat_lines store text files as one row per line. fasta_lines contains
    genome.fa, adapters.fa and candidates.fa. The remaining tables are archive_files, tool_reports,
    chunk_counts and cell_labels.
    """

    spark: SparkSession
    folder: str

    def location(self, table: str, file_name: str | None = None) -> str:
        """Return the path of a table, or of a single file stored in it."""
        return storage.join(self.folder, f"{table}.parquet") + (
            f"#{file_name}" if file_name else ""
        )

    def new_output(self, purpose: str) -> str:
        """Return an unused scratch path for a job's output."""
        return new_scratch_path(self.spark, purpose)

    def lines(self, table: str, file_name: str | None = None) -> DataFrame:
        """Read a table's text lines with their line numbers."""
        return read_lines(self.spark, self.location(table, file_name))

    def archive(self) -> TableArchive:
        """Return the table-backed mirror of the sequencing run archive."""
        return TableArchive(
            self.location("archive_files"), self.location("fastq_lines")
        )

    def manifest(self) -> DataFrame:
        """Read the sample manifest and validate it against the available FASTQ files."""
        return read_manifest(
            self.lines("manifest_lines"),
            list_files(self.spark, self.location("fastq_lines")),
        )

    def reads(self, table: str = "chunk_lines") -> DataFrame:
        """Read the valid fragments from one of the `CHUNK_TABLES`."""
        return read_chunks(self.lines(table))

    def adapter_recipe(self) -> AdapterRecipe:
        """Build the default cleaning recipe from the study's adapters."""
        return AdapterRecipe(read_adapters(self.lines("fasta_lines", "adapters.fa")))

    def complexity_recipe(self) -> ComplexityRecipe:
        """Build the complexity cleaning recipe from the study's candidate adapters."""
        return ComplexityRecipe(
            read_adapters(self.lines("fasta_lines", "candidates.fa"))
        )

    def organism(self) -> Organism:
        """Return an `Organism` with the paths of the reference genome and its annotation."""
        annotation = Annotation(self.location("gtf_lines"))
        return Organism(
            self.location("fasta_lines", "genome.fa"),
            annotation,
            self.location("refflat_lines"),
        )

    def genome(self) -> SequenceTiles:
        """Read the reference genome as sequence tiles."""
        return SequenceTiles.from_fasta(self.lines("fasta_lines", "genome.fa"))

    def exons(self) -> DataFrame:
        """Read the exons from the GTF annotation."""
        return read_gtf(self.lines("gtf_lines"))

    def transcripts(self) -> DataFrame:
        """Read the refFlat transcript models."""
        return read_refflat(self.lines("refflat_lines"))

    def records(self) -> DataFrame:
        """Read the valid SAM records from the externally produced alignments."""
        return read_sam(self.lines("sam_lines"))

    def fragments(self) -> DataFrame:
        """Build fragments from the primary alignments in the SAM records."""
        return build_primary_fragments(self.records())

    def uploads(self) -> DataFrame:
        """Read every uploaded version of the external tool reports."""
        return read_reports(self.spark, self.location("tool_reports"))

    def chunk_counts(self) -> DataFrame:
        """Read the per-chunk counts from all processing attempts."""
        return self.spark.read.schema(CHUNK_COUNTS_SCHEMA).parquet(
            storage.to_uri(self.location("chunk_counts"))
        )

    def measures(self) -> DataFrame:
        """Sum the per-chunk gene counts and QC metrics for each sample."""
        return merge_measures(self.chunk_counts())

    def gene_counts(self) -> DataFrame:
        """Return the gene count rows of the merged measures."""
        return split_measures(self.measures())[0]

    def labels(self) -> DataFrame:
        """Read the manually curated cell labels."""
        return self.spark.read.schema(LABELS_SCHEMA).parquet(
            storage.to_uri(self.location("cell_labels"))
        )
