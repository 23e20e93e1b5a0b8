"""Load a job's reference genome and annotation from source files or from a stored index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.frames import run_concurrently
from celltally.core.joins import Lookup
from celltally.core.receipts import Run, is_complete
from celltally.core.scratch import checkpoint, coalesce_if_small
from celltally.operators.alignment.seeds import (
    BAND_BITS,
    OCCURRENCES_PER_SLICE,
    SeedOccurrences,
    StoredSeedIndex,
)
from celltally.operators.quantification import AlignmentTargets
from celltally.operators.sequences import SequenceTiles
from celltally.sinks.table import StoredTable
from celltally.sources.gtf import read_gtf
from celltally.sources.lines import validate_location, read_lines
from celltally.sources.refflat import read_refflat

# Lookups only match a stored k-mer if they compute its `slot` join key the same way the index did.
INDEX_LAYOUT = f"slots of {OCCURRENCES_PER_SLICE} places in bands of 2^{BAND_BITS}"


@dataclass(frozen=True)
class Annotation:
    """A GTF file location, the feature type to count, and the attribute that identifies the gene."""

    location: str
    feature_type: str = "exon"
    gene_attribute: str = "gene_name"

    def load(self, spark: SparkSession) -> DataFrame:
        """Parse the annotation with `read_gtf` and checkpoint the result."""
        return coalesce_if_small(
            checkpoint(
                read_gtf(
                    read_lines(spark, self.location),
                    self.feature_type,
                    self.gene_attribute,
                )
            )
        )


@dataclass(frozen=True)
class Organism:
    """Locations of an organism's genome (FASTA), gene annotation (GTF) and transcript models (refFlat).

    The gene annotation is not required for alignment.
    """

    genome: str
    annotation: Annotation | None
    transcripts: str

    def check(self, spark: SparkSession) -> None:
        """Raise if a reference file is missing, so that the job fails fast."""
        for location in (
            self.genome,
            self.transcripts,
            self.annotation and self.annotation.location,
        ):
            if location:
                validate_location(spark, location)

    def targets(self, spark: SparkSession, method: str) -> AlignmentTargets:
        """Read and index the reference sequences for a single alignment run."""
        genome, transcripts_df = run_concurrently(
            spark,
            lambda: SequenceTiles.from_fasta(read_lines(spark, self.genome)),
            lambda: coalesce_if_small(
                checkpoint(read_refflat(read_lines(spark, self.transcripts)))
            ),
        )
        return AlignmentTargets.of(genome, transcripts_df, method)

    def exons(self, spark: SparkSession) -> DataFrame:
        """Load the exons from the gene annotation."""
        return self.annotation.load(spark)


@dataclass(frozen=True)
class StoredIndex:
    """Read-only access to an index folder written by `build_index`."""

    folder: str

    def check(self, spark: SparkSession) -> None:
        """Raise unless the folder contains a complete index with a compatible layout."""
        run = Run.current(self.folder)
        if not is_complete(spark, run) or run.settings.get("job") != "index":
            raise FileNotFoundError(f"{self.folder} holds no finished index")
        if run.settings.get("layout") != INDEX_LAYOUT:
            raise ValueError(
                f"the index in {self.folder} has another layout; build it again"
            )

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an index table, such as exons, transcripts, introns, stray, genome_tiles or transcriptome_words."""
        self.check(spark)
        return StoredTable(spark, storage.join(self.folder, name)).read()

    def tiles(self, spark: SparkSession, name: str) -> SequenceTiles:
        """Load the sequence tiles of the genome or the transcriptome."""
        return SequenceTiles(Lookup.of_stored(self.table(spark, f"{name}_tiles")))

    def targets(self, spark: SparkSession, method: str) -> AlignmentTargets:
        """Load the stored sequences and k-mer index required by the alignment `method`."""
        table_prefix = "transcriptome" if method == "transcriptome" else "genome"
        genome = self.tiles(spark, "genome")
        occurrences = SeedOccurrences.of(
            self.table(spark, f"{table_prefix}_words"),
            self.table(spark, f"{table_prefix}_frequent"),
        )
        index = StoredSeedIndex(
            genome if table_prefix == "genome" else self.tiles(spark, table_prefix),
            occurrences,
        )
        return AlignmentTargets(
            genome,
            self.table(spark, "transcripts"),
            self.table(spark, "introns"),
            index,
        )

    def exons(self, spark: SparkSession) -> DataFrame:
        """Read the stored `exons` table."""
        return self.table(spark, "exons")
