"""The fill-in-the-middle (FIM) transformation (Bavarian et al. 2022), using one regular expression per row.

Each text's units are counted and two split points are sampled from a hash of its id. The resulting unit
counts become the quantifiers of a pattern that captures the prefix, middle and suffix in a single match.
The quantifiers are possessive, so matching never backtracks and stack usage does not grow with the unit count.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.llm.corpus import with_struct_fields
from celltally.llm.expressions import let

# Each pattern tokenizes any text into non-empty units with no gaps between them.
UNIT_PATTERNS = {
    "line": r"[^\n]*+\n|[^\n]++",
    "word": r"\S++\s*+|\s++",
    "character": r"(?s:.)",
}

# Output order of the prefix (0), middle (1) and suffix (2) for each form.
SEGMENT_ORDER_BY_FORM = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN_FORM = "plain"


@dataclass(frozen=True)
class InfillSettings:
    """Settings that control how texts are split and formatted.

    Attributes:
        unit: Split granularity: line, word or character.
        seed: Random seed. A document's split points are reproducible across clusters and row orders.
        percent: Percentage of documents to transform.
        spm_percent: Percentage of transformed documents that use suffix-prefix-middle (SPM) order.
        sentinels: Sentinel tokens inserted before the prefix, middle and suffix.
    """

    unit: str = "line"
    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(f"{self.unit!r} is not one of {', '.join(UNIT_PATTERNS)}")
        is_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if is_nested or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise ValueError("sentinels that can overlap could not be found again")

    @property
    def any_sentinel(self) -> str:
        """A regular expression that matches any of the sentinels."""
        return "|".join(map(re.escape, self.sentinels))


def _seeded_random_ints(seed: int) -> Column:
    """Derive an array of pseudorandom unsigned 32-bit integers from the seed and `doc_id`."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return F.transform(
        F.regexp_extract_all(digest, F.lit(".{8}"), 0),
        lambda chunk: F.conv(chunk, 16, 10).cast("long"),
    )


def _select_by_form(form: Column, values: dict[str, Column]) -> Column:
    """Select the value for the row's form, or null for the plain form."""
    return F.coalesce(*(F.when(form == name, value) for name, value in values.items()))


def _plan_splits(text: Column, settings: InfillSettings) -> Column:
    """Return a struct of the text's `n_units`, `form` and `cuts` (the sorted split points, as unit offsets)."""

    def build_plan(count: Column, draws: Column) -> Column:
        is_plain = (
            (count == 0)
            | text.rlike(settings.any_sentinel)
            | (draws[2] % 100 >= settings.percent)
        )
        form = (
            F.when(is_plain, PLAIN_FORM)
            .when(draws[3] % 100 < settings.spm_percent, "spm")
            .otherwise("psm")
        )
        split_points = F.sort_array(
            F.array(draws[0] % (count + 1), draws[1] % (count + 1))
        )
        return F.struct(
            count.alias("n_units"), form.alias("form"), split_points.alias("cuts")
        )

    unit_count = F.regexp_count(text, F.lit(UNIT_PATTERNS[settings.unit])).cast("long")
    return let(
        unit_count,
        lambda count: let(
            _seeded_random_ints(settings.seed), lambda draws: build_plan(count, draws)
        ),
    )


def _build_infill_text(text: Column, plan: Column, settings: InfillSettings) -> Column:
    """Reorder the three segments by form, each preceded by its sentinel. Return null for the plain form."""
    group_template = f"((?:{UNIT_PATTERNS[settings.unit]}){{%d}}+)"
    start = plan["cuts"][0]
    stop = plan["cuts"][1]
    pattern = F.format_string(
        rf"\A{group_template}{group_template}((?s:.*+))", start, stop - start
    )
    replacements = {
        name: F.lit(
            "".join(
                f"{re.escape(settings.sentinels[segment])}${segment + 1}"
                for segment in order
            )
        )
        for name, order in SEGMENT_ORDER_BY_FORM.items()
    }
    return F.regexp_replace(text, pattern, _select_by_form(plan["form"], replacements))


def _parse_segments(
    infill_text: Column, form: Column, settings: InfillSettings
) -> Column:
    """Extract the prefix, middle and suffix from a transformed text. Return null for the plain form."""

    def restore_order(pieces: Column) -> Column:
        positions = {
            name: [order.index(segment) + 1 for segment in range(3)]
            for name, order in SEGMENT_ORDER_BY_FORM.items()
        }
        return _select_by_form(
            form,
            {
                name: F.array(*(F.get(pieces, i) for i in indices))
                for name, indices in positions.items()
            },
        )

    return let(F.split(infill_text, settings.any_sentinel), restore_order)


def fill_in_middle(
    docs: DataFrame, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Add `infill_text` (the text with its middle moved to the end), its `form` and the text's `n_units`.

    `prefix_chars` and `middle_chars` are lengths in code points; any segment may be empty. A text is left
    unchanged, with form `plain` and null lengths, if it is not sampled, is empty or null (treated as empty), or
    contains a sentinel. Long texts are never truncated. Rows with the same id, including null, get the same
    random values, so duplicate rows produce identical output. Requires no shuffle or Python UDF.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def build_result(plan: Column, infill_text: Column) -> Column:
        segment_lengths = F.transform(
            _parse_segments(infill_text, plan["form"], settings),
            lambda segment: F.length(segment).cast("long"),
        )
        return let(
            segment_lengths,
            lambda lengths: F.struct(
                plan["n_units"].alias("n_units"),
                plan["form"].alias("form"),
                lengths[0].alias("prefix_chars"),
                lengths[1].alias("middle_chars"),
                F.coalesce(infill_text, text).alias("infill_text"),
            ),
        )

    def apply_plan(plan: Column) -> Column:
        return let(
            _build_infill_text(text, plan, settings),
            lambda infill_text: build_result(plan, infill_text),
        )

    return with_struct_fields(docs, let(_plan_splits(text, settings), apply_plan))


def restore_texts(
    df: DataFrame, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Add `restored_text`, rebuilt from `infill_text` and `form`; null if either is null or a sentinel is missing."""
    infill_text = F.col("infill_text")
    form = F.col("form")
    restored = let(
        _parse_segments(infill_text, form, settings),
        lambda segments: F.concat(segments[0], segments[1], segments[2]),
    )
    return with_struct_fields(
        df,
        F.struct(
            F.when(form == PLAIN_FORM, infill_text)
            .otherwise(restored)
            .alias("restored_text")
        ),
    )
