"""Look up subsequences of long reference sequences by joining to overlapping tiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import Lookup
from celltally.functions.reads import reverse_complement
from celltally.sources.fasta import TILE_OVERLAP, TILE_STEP, read_fasta

TILE_WIDENING_FACTOR = 8


@dataclass(frozen=True)
class SequenceTiles:
    """Sequences stored as (contig, step, tile, tile_bases) rows, with an overlapping tile every `step` bases.

    A subsequence no longer than the overlap is fully contained in the tile where it starts. Bases
    are stored as binary, which Spark slices without scanning for character boundaries.

    Attributes:
        sizes: The (step, overlap) of each tile size in the table, in ascending order.
    """

    lookup: Lookup
    sizes: tuple[tuple[int, int], ...] = ((TILE_STEP, TILE_OVERLAP),)

    @classmethod
    def from_fasta(cls, lines: DataFrame) -> SequenceTiles:
        """Build tiles from the lines of a single FASTA file."""
        columns = (
            "seq_name AS contig",
            f"(start_pos - 1) div {TILE_STEP} AS tile",
            "binary(seq) AS tile_bases",
        )
        return cls(
            Lookup.of(read_fasta(lines).selectExpr(*columns, f"{TILE_STEP} AS step"))
        )

    @classmethod
    def from_sequences(cls, sequences: DataFrame) -> SequenceTiles:
        """Build tiles from (contig, seq) rows that each hold a complete sequence."""
        exploded_df = with_columns(sequences, seq="binary(seq)").selectExpr(
            "*", f"explode(sequence(0L, (length(seq) - 1) div {TILE_STEP})) AS tile"
        )
        bases_expr = f"substr(seq, tile * {TILE_STEP} + 1, {TILE_STEP + TILE_OVERLAP})"
        return cls(
            Lookup.of(
                exploded_df.selectExpr(
                    "contig",
                    "tile",
                    f"{bases_expr} AS tile_bases",
                    f"{TILE_STEP} AS step",
                )
            )
        )

    @property
    def narrowest(self) -> DataFrame:
        """The smallest tiles, which start every `TILE_STEP` bases."""
        return self.lookup.table.filter(f"step = {TILE_STEP}")

    def lengths(self) -> DataFrame:
        """Return the `seq_length` of each `contig`."""
        return aggregate_by(
            self.narrowest,
            ["contig"],
            seq_length=f"max(tile * {TILE_STEP} + length(tile_bases))",
        )

    def reaching(self, length: int) -> SequenceTiles:
        """Add wider tiles if needed to support lookups of `length` bases. Shorter lookups are not slowed down."""
        max_step, overlap = self.sizes[-1]
        if length <= overlap:
            return self
        step = TILE_WIDENING_FACTOR * max_step
        wide_tile_expr = f"tile div {step // TILE_STEP}"
        segments_df = self.narrowest.selectExpr(
            "contig",
            f"struct(tile AS place, string(substr(tile_bases, 1, {TILE_STEP})) AS bases) AS piece",
            f"explode(sequence(greatest({wide_tile_expr} - 1, 0), {wide_tile_expr})) AS wide",
        )
        concat_expr = "binary(array_join(sort_array(collect_list(piece)).bases, ''))"
        wide_tiles_df = aggregate_by(
            segments_df.withColumnRenamed("wide", "tile"),
            ["contig", "tile"],
            tile_bases=concat_expr,
            step=str(step),
        )
        return SequenceTiles(
            Lookup.of(self.lookup.table.unionByName(wide_tiles_df)),
            (*self.sizes, (step, step)),
        ).reaching(length)

    def with_bases(
        self, df: DataFrame, start: str, length: str, output_col: str
    ) -> DataFrame:
        """Add `output_col` with `length` bases of each row's `contig`, beginning at position `start`.

        `start` and `length` are SQL expressions. The result is truncated at the end of the sequence,
        and is null or empty if `start` is out of bounds.
        """
        when_clauses = " ".join(
            f"WHEN {length} <= {overlap} THEN {step}"
            for step, overlap in self.sizes[:-1]
        )
        step_expr = (
            f"CASE {when_clauses} ELSE {self.sizes[-1][0]} END"
            if when_clauses
            else str(TILE_STEP)
        )
        keyed_df = with_columns(
            df,
            step=step_expr,
            tile=f"if({start} >= 1, ({start} - 1) div {step_expr}, NULL)",
        )
        bases_expr = f"substr(tile_bases, ({start} - 1) % step + 1, {length})"
        return self.lookup.join(
            keyed_df, ["contig", "step", "tile"], "left"
        ).selectExpr(
            "* EXCEPT (step, tile, tile_bases)", f"{bases_expr} AS {output_col}"
        )

    def with_padded_bases(
        self, df: DataFrame, start: str, length: str, output_col: str
    ) -> DataFrame:
        """Add bases as `with_bases` does, padding out-of-bounds positions with N."""
        left_pad_expr = f"repeat('N', int(least(greatest(1 - {start}, 0), {length})))"
        padded_expr = (
            f"rpad(concat_ws('', {left_pad_expr}, string({output_col})), {length}, 'N')"
        )
        return with_columns(
            self.with_bases(df, f"greatest({start}, 1)", length, output_col),
            **{output_col: padded_expr},
        )


def splice_transcripts(transcripts: DataFrame, genome: SequenceTiles) -> DataFrame:
    """Concatenate each transcript's exons into a forward-strand `seq`, dropping out-of-bounds transcripts."""
    step = TILE_STEP
    group_keys = ["line_no", "gene", "transcript", "strand", "length"]
    exons_df = transcripts.selectExpr(*group_keys, "contig", "inline(exons)")
    in_bounds_df = genome.with_bases(exons_df, "end_pos", "1", "last_base").filter(
        "length(last_base) = 1"
    )
    segments_df = with_columns(
        in_bounds_df.selectExpr(
            "*",
            f"explode(sequence((start_pos - 1) div {step}, (end_pos - 1) div {step})) AS part",
        ),
        start_pos=f"greatest(start_pos, part * {step} + 1)",
        end_pos=f"least(end_pos, (part + 1) * {step})",
    )
    spliced_df = aggregate_by(
        genome.with_bases(segments_df, "start_pos", "end_pos - start_pos + 1", "bases"),
        group_keys,
        seq="array_join(sort_array(collect_list(struct(start_pos, string(bases) AS bases))).bases, '')",
    )
    return spliced_df.filter("octet_length(seq) = length")


def transcript_sequences(transcripts: DataFrame, genome: SequenceTiles) -> DataFrame:
    """Return (line_no, gene, transcript, seq, seq_length) per transcript, in the direction of transcription."""
    return splice_transcripts(transcripts, genome).selectExpr(
        "line_no",
        "gene",
        "transcript",
        f"if(strand = '-', {reverse_complement('seq')}, seq) AS seq",
        "length AS seq_length",
    )
