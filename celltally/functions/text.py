"""SQL expression builders for the text handling shared by all formats.

Each function takes and returns SQL. Whitespace means the six ASCII whitespace characters. A number
is an unsigned integer of one to twelve digits, so large sums still fit in 64 bits.
"""

from __future__ import annotations

WHITESPACE_SQL = r"' \t\r\n\u000B\u000C'"
NUMBER_PATTERN = "[0-9]{1,12}"
SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9._-]*"


def literal(value: str) -> str:
    """Quote and escape `value` as a SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def strip(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"btrim({text}, {WHITESPACE_SQL})"


def strip_line(column: str = "line_text") -> str:
    """Like `strip`, but for long values: checks the first and last bytes, since most need no trimming."""
    return f"if(ascii({column}) > 32 AND substr(binary({column}), -1) > X'20', {column}, {strip(column)})"


def split_words(stripped_text: str) -> str:
    """Split stripped, non-empty text on whitespace."""
    return rf"split({stripped_text}, r'\s+')"


def to_number(text: str) -> str:
    """Cast the text to bigint, or null if it is not a number."""
    return f"if({matches(text, NUMBER_PATTERN)}, try_cast({text} AS bigint), NULL)"


def is_safe_name(name: str) -> str:
    """Check that a file name is not hidden from Spark and does not allow path traversal."""
    return matches(name, SAFE_NAME_PATTERN)


def percent_decode(name: str) -> str:
    """Decode a URI-encoded file name, as reported by Spark's file sources."""
    return f"url_decode(replace({name}, '+', '%2B'))"


def strip_gz_suffix(name: str) -> str:
    """Remove a trailing `.gz` from a file name."""
    return rf"regexp_replace({name}, r'\.gz\z', '')"


def file_extension(name: str) -> str:
    """Extract the extension before any `.gz`, including the dot; empty if there is none."""
    return rf"regexp_extract({strip_gz_suffix(name)}, r'\.[^.]*\z', 0)"


def file_stem(name: str) -> str:
    """Remove a trailing `.gz` and one extension from a file name."""
    return rf"regexp_replace({strip_gz_suffix(name)}, r'\.[^.]*\z', '')"


def extract_sample_name(name: str) -> str:
    """Extract the sample name: the file name before the last `_part<N>.`, falling back to the stem."""
    part_pattern = r"r'(?s)\A(.*)_part[0-9]+\.'"
    return f"if({name} RLIKE {part_pattern}, regexp_extract({name}, {part_pattern}, 1), {file_stem(name)})"


def escape_csv_cell(text: str) -> str:
    """Escape the text as a CSV cell, quoting only when required."""
    return rf"""if({text} RLIKE r'[,"\r\n]', concat('"', replace({text}, '"', '""'), '"'), {text})"""


def strip_quotes(text: str) -> str:
    """Remove one pair of enclosing double quotes."""
    return rf"""regexp_replace({text}, r'(?s)\A"(.*)"\z', '$1')"""
