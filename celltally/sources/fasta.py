"""Read FASTA files (a `>name` header, then sequence lines): genomes as tiles, adapters as a dict."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from celltally.core.frames import aggregate_by
from celltally.core.joins import join_lookup
from celltally.core.ordering import with_running_totals
from celltally.core.scratch import checkpoint, checkpoint_and_aggregate
from celltally.sources.lines import filter_content_lines

TILE_STEP = 1000
TILE_OVERLAP = 300
MAX_ADAPTER_FILE_BYTES = 1 << 20

_IS_HEADER = "startswith(line_text, '>')"
_NAME = rf"if({_IS_HEADER}, regexp_extract(line_text, r'\A>\s*(\S*)', 1), NULL)"
_BASES = "upper(regexp_replace(line_text, '[^ACGTacgt]', 'N'))"


def _compute_line_offsets(content_lines: DataFrame) -> DataFrame:
    """Compute (seq_name, seq_length, offset) for each sequence line, using only line lengths."""
    line_sizes = content_lines.selectExpr(
        "file_name",
        "line_no",
        f"{_NAME} AS header",
        f"if({_IS_HEADER}, 0, length(line_text)) AS size",
    )
    total_exprs = {"seq_no": "int(header IS NOT NULL)", "bases_so_far": "size"}
    line_sizes = checkpoint(
        with_running_totals(line_sizes, ["file_name"], "line_no", total_exprs)
    )
    sequences = (
        aggregate_by(
            line_sizes,
            ["file_name", "seq_no"],
            seq_name="max(header)",
            origin="min(bases_so_far)",
            seq_length="sum(size)",
        )
        .filter("seq_name != '' AND seq_length > 0")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY file_name, seq_name ORDER BY seq_no) AS namesake",
        )
        .filter("namesake = 1")
    )
    return join_lookup(
        line_sizes.filter("size > 0"), sequences, ["file_name", "seq_no"]
    ).selectExpr(
        "file_name",
        "line_no",
        "seq_name",
        "seq_length",
        "bases_so_far - size - origin AS offset",
    )


def read_fasta(
    lines: DataFrame, step: int = TILE_STEP, overlap: int = TILE_OVERLAP
) -> DataFrame:
    """Parse sequences into (file_name, seq_name, start_pos, seq, seq_length) tiles.

    Tiling avoids storing a whole chromosome in one row. A tile starts every `step` bases and overlaps
    the next by `overlap` bases. Bases are upper-cased and anything other than ACGT becomes N. Unnamed
    and empty sequences are dropped; the rest are deduplicated by name within each file, keeping the first.
    """
    content_lines = filter_content_lines(lines)
    bases = content_lines.selectExpr(
        "file_name", "line_no", f"binary({_BASES}) AS bases"
    )
    first_tile = f"greatest(offset - {overlap}, 0) div {step}"
    last_tile = f"(offset + length(bases) - 1) div {step}"
    skipped_bases = f"greatest(tile * {step} - offset, 0)"
    segments = (
        bases.join(_compute_line_offsets(content_lines), ["file_name", "line_no"])
        .selectExpr("*", f"explode(sequence({first_tile}, {last_tile})) AS tile")
        .selectExpr(
            "* EXCEPT (bases)",
            f"string(substr(bases, {skipped_bases} + 1, tile * {step} + {step + overlap} - offset - {skipped_bases})) AS piece",
        )
    )
    tiles = aggregate_by(
        segments,
        ["file_name", "seq_name", "seq_length", "tile"],
        seq="array_join(sort_array(collect_list(struct(offset, piece))).piece, '')",
    )
    return tiles.selectExpr(
        "file_name", "seq_name", f"tile * {step} + 1 AS start_pos", "seq", "seq_length"
    )


def read_adapters(lines: DataFrame) -> dict[str, str]:
    """Collect one small FASTA file into a name-to-sequence dict in file order, using the rules of `read_fasta`."""
    parsed_df = filter_content_lines(lines).selectExpr(
        "line_no", f"{_NAME} AS name", f"{_BASES} AS bases"
    )
    parsed_df, stats = checkpoint_and_aggregate(parsed_df, size="sum(length(bases))")
    if (stats["size"] or 0) > MAX_ADAPTER_FILE_BYTES:
        raise ValueError(
            f"an adapter file may hold {MAX_ADAPTER_FILE_BYTES} bytes, not {stats['size']}"
        )
    text = "".join(
        row.bases if row.name is None else f"\n{row.name} "
        for row in sorted(parsed_df.collect())
    )
    adapters: dict[str, str] = {}
    for name, bases in re.findall("\n([^ ]+) ([ACGTN]+)", text):
        adapters.setdefault(name, bases)
    return adapters
