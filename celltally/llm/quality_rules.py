"""Line-first cleaning, in built-in functions only.

Punctuation, navigation and boilerplate rules judge every line. Lines that fail are removed, and a
document that loses too much of its text is rejected.

No rule knows any words, so all languages are treated alike. Menus and links are told by their shape. Small
print is told by its place: it is a short line that stands at the head or foot of many different texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import aggregate_by
from celltally.core.joins import join_lookup
from celltally.core.scratch import checkpoint, materialize
from celltally.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    select_with_doc_key,
    with_struct_fields,
    working_space,
)
from celltally.llm.expressions import let, zip_with_offset

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？؟।]"""
MENU_SEPARATORS = "|>»›·•"

# A label that points elsewhere: it trails off, or has an arrow that is not half of a pair of quotation marks.
NAV_LINK_PATTERN = r"^\s*[«‹←][^»›]*$|^[^«‹]*(?:[»›→…]|\.\.\.)\s*$"
COPYRIGHT_PATTERN = r"©|\([cC]\) ?[0-9]{4}"

RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityThresholds:
    """The thresholds of `apply_quality_rules`; percentages are of characters unless they say otherwise.

    A text's margins are its first and last `margin_lines` lines that are not blank. A short line there is
    boilerplate if it stands in the margins of `min_bodies` different bodies.
    """

    min_words: int = 20
    max_repeated_word_percent: int = 30
    max_lost_percent: int = 30
    max_mark_percent: int = 15
    max_menu_item_length: int = 30
    max_boilerplate_length: int = 200
    margin_lines: int = 3
    min_bodies: int = 10


def _count_chars(text: Column, characters: str) -> Column:
    """How many of a text's characters are among `characters`."""
    return F.regexp_count(text, F.lit(f"[{re.escape(characters)}]")).cast("long")


def _count_menu_separators(line: Column) -> Column:
    """How often `MENU_SEPARATORS` stand between spaces. One scan clears most lines."""
    spaced = [
        F.regexp_count(line, F.lit(f" {re.escape(mark)} ")) for mark in MENU_SEPARATORS
    ]
    return F.when(
        line.rlike(f" [{MENU_SEPARATORS}] "), sum(spaced[1:], spaced[0])
    ).otherwise(0)


def _array_sum(items: Column, value: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        items, F.lit(0).cast("long"), lambda total, item: total + value(item)
    )


def _extract_margin_lines(text: Column, limits: QualityThresholds) -> Column:
    """The `line_no` of each short line in a text's margins, with hashes of its `wording` and of the text's `body`.

    All numbers are alike to a wording. The body is the longest line, so copies of one text have one body.
    """

    def described(lines: Column, body: Column) -> Column:
        def is_marginal(one: Column, at: Column) -> Column:
            is_outer = F.least(at, F.size(lines) - 1 - at) < limits.margin_lines
            return is_outer & (one.chars <= limits.max_boilerplate_length)

        def hashed(one: Column) -> Column:
            wording = F.xxhash64(F.regexp_replace(one.line, "[0-9]+", "0"))
            return F.struct(
                one.line_no.alias("line_no"),
                wording.alias("wording"),
                body.alias("body"),
            )

        return F.transform(F.filter(lines, is_marginal), hashed)

    def measured(line: Column, number: Column) -> Column:
        return F.struct(
            F.length(line).alias("chars"), line.alias("line"), number.alias("line_no")
        )

    worded = F.filter(
        F.transform(F.split(text, "\n"), measured),
        lambda one: one.line.rlike(WORD_PATTERN),
    )
    return let(
        worded,
        lambda lines: let(
            F.xxhash64(F.array_max(lines).line), lambda body: described(lines, body)
        ),
    )


def _find_boilerplate_lines(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Per `KEY`, the `line_nos` of the lines that frame many bodies. Only hashes are shuffled to find them."""
    with working_space(docs.sparkSession):
        margins = materialize(
            select_with_doc_key(
                docs, _extract_margin_lines(F.col("text"), limits).alias("own")
            ).select(*DOC_KEY, F.inline_outer("own"))
        )
        framed = aggregate_by(
            margins.dropna(), ["wording"], bodies="count(DISTINCT body)"
        )
        recurring = framed.filter(F.col("bodies") >= limits.min_bodies).select(
            "wording"
        )
        return checkpoint(
            aggregate_by(
                join_lookup(margins, recurring, ["wording"]),
                DOC_KEY,
                line_nos="collect_set(line_no)",
            )
        )


def _get_first_failed_rule(
    line: Column, size: Column, recurs: Column, limits: QualityThresholds
) -> Column:
    """The first of `RULES` that a line of `size` characters breaks, or null. Blank lines break none."""
    is_menu = _count_menu_separators(line) >= F.greatest(
        size / limits.max_menu_item_length - 1, F.lit(1)
    )
    is_link = (size <= limits.max_menu_item_length) & line.rlike(NAV_LINK_PATTERN)
    is_small_print = recurs | (size <= limits.max_boilerplate_length) & line.rlike(
        COPYRIGHT_PATTERN
    )
    is_noisy = 100 * (
        _count_chars(line, f"{SYMBOLS}!?") - 1
    ) > limits.max_mark_percent * size.cast("long")
    return F.when(
        line.rlike(WORD_PATTERN),
        F.when(is_menu | is_link, "navigation")
        .when(is_small_print, "boilerplate")
        .when(is_noisy | ~line.rlike(SENTENCE_END_PATTERN), "punctuation"),
    )


def _compute_window_hashes(words: Column) -> Column:
    """A 64-bit hash of every `REPEAT_WINDOW` words, built by doubling."""
    hashes = words
    for doublings in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = zip_with_offset(hashes, F.xxhash64, 1 << doublings)
    return hashes


def _count_repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice. Sorting brings equal windows together."""
    ordered = F.sort_array(
        F.arrays_zip(
            windows.alias("window"), F.sequence(F.lit(1), F.size(windows)).alias("at")
        )
    )
    twins = zip_with_offset(
        ordered,
        lambda one, other: F.when(
            one.window == other.window, F.array(one.at, other.at)
        ),
    )
    starts = F.sort_array(F.flatten(F.array_compact(twins)))
    steps = zip_with_offset(
        starts, lambda one, other: F.least(other - one, F.lit(REPEAT_WINDOW))
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats, _array_sum(steps, lambda step: step) + REPEAT_WINDOW
    ).otherwise(0)


def _compute_text_metrics(text: Column, words: Column, judged: Column) -> Column:
    worded = F.filter(judged.line, lambda line: line.rlike(WORD_PATTERN))
    failed = F.filter(judged, lambda line: line.rule.isNotNull())
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_chars(text, SYMBOLS).alias("n_symbols"),
        let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
        .cast("long")
        .alias("n_dup_lines"),
        let(_compute_window_hashes(words), _count_repeated_words).alias(
            "n_repeat_words"
        ),
        *(
            (F.size(judged) - F.size(F.array_remove(judged.rule, rule))).alias(
                f"n_{rule}_lines"
            )
            for rule in RULES
        ),
        _array_sum(failed.line, F.length).alias("lost_chars"),
        F.concat_ws("\n", F.filter(judged, lambda line: line.rule.isNull()).line).alias(
            "kept_text"
        ),
    )


def apply_quality_rules(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add `kept_text`, the lines that pass every rule, and `kept`, the verdict on the document.

    Words are runs without ASCII white space, and lines end at line feeds. The other new columns:

    - `n_words`, `word_chars` and `n_symbols` (characters of `SYMBOLS`) of the whole text.
    - `n_dup_lines`: lines with a word that equal an earlier line.
    - `n_repeat_words`: words in 8-word windows that occur twice or more in the text.
    - `n_navigation_lines`, `n_boilerplate_lines`, `n_punctuation_lines` and their `lost_chars`.
    - `base_failed`: too few words or too many repeated ones. Such a document is never kept.

    A null or empty text has zero of everything and fails. A figure exactly at its limit passes. Texts of any
    length are read whole. Repeated rows count as one body and get equal results, columns of these names are
    replaced, and no rows give no rows.
    """

    def judge(line: Column, number: Column) -> Column:
        rule = let(
            F.length(line),
            lambda size: _get_first_failed_rule(
                line, size, F.array_contains("kept_text", number), limits
            ),
        )
        return F.struct(line.alias("line"), rule.alias("rule"))

    # The line numbers wait in the column that the text will replace.
    marked = join_on_doc_key(
        docs,
        _find_boilerplate_lines(docs, limits).withColumnRenamed(
            "line_nos", "kept_text"
        ),
    )
    text = F.coalesce("text", F.lit(""))
    judged = F.transform(F.split(text, "\n"), judge)
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    figures = let(
        all_words,
        lambda words: let(
            judged, lambda lines: _compute_text_metrics(text, words, lines)
        ),
    )
    n_words = F.col("n_words")
    repeated = F.col("n_repeat_words")
    base_failed = (n_words < limits.min_words) | (
        100 * repeated > limits.max_repeated_word_percent * n_words
    )
    lost_little = 100 * F.col("lost_chars") <= limits.max_lost_percent * F.length(
        text
    ).cast("long")
    return with_struct_fields(marked, figures).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & lost_little}
    )
