"""SQL expression builders for read headers, sequences and Phred+33 quality strings."""

from __future__ import annotations

from celltally.functions.text import literal, matches

PHRED_OFFSET = 33
MATES = (1, 2)
MATE_FIELDS = ("header", "seq", "plus", "qual")


def mate_columns(mate: int) -> list[str]:
    """Return the four column names for one mate of a fragment, in FASTQ order."""
    return [f"{field}{mate}" for field in MATE_FIELDS]


def format_chunk_line() -> str:
    """Format a fragment as a chunk line of four or eight tab-separated fields."""
    return rf"concat_ws('\t', {', '.join(mate_columns(1) + mate_columns(2))})"


def read_id(header: str) -> str:
    """Extract the id shared by both mates: the header's first word without `@` or a trailing `/1` or `/2`."""
    return rf"regexp_extract({header}, r'\A\s*+@?+(\S*?)(?:/[12])?(?:\s|\z)', 1)"


def has_valid_bases(seq: str) -> str:
    """Check that the sequence is non-empty and contains only A, C, G, T or N (case-insensitive)."""
    return matches(seq, "[ACGTNacgtn]++")


def has_valid_qualities(qual: str, seq: str) -> str:
    """Check that there is one printable quality character per base. Assumes the bases are valid."""
    return (
        f"(octet_length({qual}) = octet_length({seq}) AND {matches(qual, '[!-~]++')})"
    )


def reverse_complement(seq: str) -> str:
    """Reverse-complement an uppercase sequence."""
    return f"reverse(translate({seq}, 'ACGT', 'TGCA'))"


def quality_chars_below(threshold: int) -> str:
    """Return a string literal of all characters that encode a quality below `threshold`."""
    return literal("".join(chr(PHRED_OFFSET + score) for score in range(threshold)))


def count_bases_with_min_quality(qual: str, min_quality: int) -> str:
    """Count the bases whose quality is at least `min_quality`."""
    return rf"octet_length(regexp_replace({qual}, r'[\x00-\x{PHRED_OFFSET + min_quality - 1:02x}]+', ''))"
