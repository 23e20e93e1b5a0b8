"""Text parsing and row helpers shared by the reference implementations."""

import re
from collections import defaultdict
from types import SimpleNamespace

WHITESPACE = " \t\r\n\x0b\x0c"


class Row(SimpleNamespace):
    def pick(self, *columns, **extra_columns):
        return Row(
            **{column: getattr(self, column) for column in columns}, **extra_columns
        )

    def but(self, **overrides):
        return Row(**{**vars(self), **overrides})


def strip(text):
    return (text or "").strip(WHITESPACE)


def tokens(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def is_number(text):
    return re.fullmatch("[0-9]{1,12}", text) is not None


def is_safe(name):
    return re.fullmatch("[A-Za-z0-9][A-Za-z0-9._-]*", name) is not None


def parse_sample_name(name):
    part_matches = list(re.finditer(r"_part[0-9]+\.", name))
    return (
        name[: part_matches[-1].start()]
        if part_matches
        else name.removesuffix(".gz").rsplit(".", 1)[0]
    )


def read_id(header):
    read_name = (tokens(header) or [""])[0].removeprefix("@")
    return read_name[:-2] if read_name.endswith(("/1", "/2")) else read_name


def reverse_complement(bases):
    return bases[::-1].translate(str.maketrans("ACGT", "TGCA"))


def decode_phred_scores(qual):
    return [ord(character) - 33 for character in qual]


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                tuple(getattr(row, column) for column in columns)
                if len(columns) > 1
                else getattr(row, columns[0])
            )
        ].append(row)
    return groups


def group_lines_by_file(lines):
    return group_by(
        sorted(lines, key=lambda row: (row.file_name, row.line_no)), "file_name"
    )


def runs(values_by_position):
    """Merge consecutive positions with equal values into maximal [start, end, value] intervals."""
    intervals = []
    for position in sorted(values_by_position):
        if (
            intervals
            and intervals[-1][1] == position - 1
            and intervals[-1][2] == values_by_position[position]
        ):
            intervals[-1][1] = position
        else:
            intervals.append([position, position, values_by_position[position]])
    return intervals
