"""SQL expression builders for SAM flags and CIGAR strings. Positions are 1-based and ranges are inclusive."""

from __future__ import annotations

# SAM flag bits.
PAIRED = 1
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_MATE = 64
SECOND_MATE = 128
SECONDARY = 256
FAILED_QC = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048

_EMPTY_SPANS_EXPR = "CAST(array() AS array<struct<start_pos: bigint, end_pos: bigint>>)"


def has_flag(bits: int, flag: str = "flag") -> str:
    """Return SQL that checks whether any of `bits` is set."""
    return f"({flag} & {bits} != 0)"


def record_strand(flag: str = "flag") -> str:
    """Return SQL for the strand a record is aligned to."""
    return f"if({has_flag(REVERSE, flag)}, '-', '+')"


def first_mate_strand(flag: str = "flag", mate: str = "mate") -> str:
    """Return SQL for the strand of mate 1 of the record's fragment."""
    return f"if({has_flag(REVERSE, flag)} = ({mate} = 1), '-', '+')"


def is_valid_cigar(cigar: str) -> str:
    """Return SQL that checks a CIGAR has only positive lengths and known operations, and aligns at least one base."""
    return rf"({cigar} RLIKE r'\A(?=[^M=X]*+[M=X])(?:(?!0++[^0-9])[0-9]{{1,12}}+[MIDNSHP=X])++\z')"


def _simple_match_length(cigar: str) -> str:
    """Return SQL for the length of a single-match CIGAR such as `75M`, else null. A fast path for most records."""
    return (
        rf"try_cast(nullif(regexp_extract({cigar}, r'\A([0-9]+)M\z', 1), '') AS bigint)"
    )


def _reference_spans(pos: str, cigar: str, operations: str) -> str:
    """Return SQL for the reference intervals covered by the given CIGAR operations."""
    length = "bigint(substr(op, 1, length(op) - 1))"
    span = f"named_struct('start_pos', walk.next, 'end_pos', walk.next + {length} - 1)"
    return f"""aggregate(
        regexp_extract_all({cigar}, '[0-9]+[MDN=X]', 0),
        named_struct('next', {pos}, 'spans', {_EMPTY_SPANS_EXPR}),
        (walk, op) -> named_struct(
            'next', walk.next + {length},
            'spans', if(contains('{operations}', substr(op, -1)), concat(walk.spans, array({span})), walk.spans)),
        walk -> walk.spans)"""


def aligned_blocks(pos: str = "pos", cigar: str = "cigar") -> str:
    """Return SQL for the reference intervals a record's bases align to, as an array of (start_pos, end_pos)."""
    single_block = f"array(named_struct('start_pos', {pos}, 'end_pos', {pos} + {_simple_match_length(cigar)} - 1))"
    return rf"if({cigar} RLIKE r'\A[0-9]+M\z', {single_block}, {_reference_spans(pos, cigar, 'M=X')})"


def gaps(pos: str = "pos", cigar: str = "cigar") -> str:
    """Return SQL for the introns a record skips, as an array of (start_pos, end_pos)."""
    return f"if(contains({cigar}, 'N'), {_reference_spans(pos, cigar, 'N')}, {_EMPTY_SPANS_EXPR})"


def parse_cigar(pos: str = "pos", cigar: str = "cigar") -> str:
    """Return SQL that parses a CIGAR into an array of (code, size, site, offset).

    `site` and `offset` are each operation's start in the contig and in the read, respectively.
    """
    prev_op = "element_at(walked, -1)"
    next_op = f"""named_struct('code', substr(op, -1), 'size', int(substr(op, 1, length(op) - 1)),
        'site', {prev_op}.site + if(contains('MDN=X', {prev_op}.code), {prev_op}.size, 0),
        'offset', {prev_op}.offset + if(contains('MIS=X', {prev_op}.code), {prev_op}.size, 0))"""
    return f"""aggregate(
        regexp_extract_all({cigar}, '[0-9]+[^0-9]', 0),
        array(named_struct('code', 'P', 'size', 0, 'site', {pos}, 'offset', 0)),
        (walked, op) -> array_append(walked, {next_op}),
        walked -> slice(walked, 2, size(walked)))"""


def cigar_length(operations: str, cigar: str = "cigar") -> str:
    """Return SQL for the total length of the given operations, which must include `M`."""
    lengths = f"regexp_extract_all({cigar}, '([0-9]+)[{operations}]', 1)"
    return f"coalesce({_simple_match_length(cigar)}, aggregate({lengths}, 0L, (total, op) -> total + bigint(op)))"


def end_position(pos: str = "pos", cigar: str = "cigar") -> str:
    """Return SQL for the last reference position a record consumes."""
    return f"({pos} + {cigar_length('MDN=X', cigar)} - 1)"
