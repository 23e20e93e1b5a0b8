"""License scanning by the Dice coefficient of word bigrams, in built-in functions only.

Sets A and B have the coefficient 2|A∩B| / (|A| + |B|). It can reach t only if |A| / |B| lies between
t / (2 - t) and its inverse, so a passage is compared only with the templates of about its size.
The same bound holds for |A∩B| / |B|, so only the documents, and then only the blocks of them, that hold
that much of a template are searched for it. A passage is any run of words, whatever the lines and sentences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import with_columns, with_columns_once, aggregate_by
from celltally.core.joins import Lookup, join_lookup
from celltally.core.scratch import checkpoint
from celltally.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    select_with_doc_key,
    with_struct_fields,
)
from celltally.llm.expressions import zip_with_offset
from celltally.llm.license_templates import (
    NEGATION_PATTERN,
    DISTINGUISHING_WORDS,
    load_standard_templates,
)

MIN_DICE = 0.8

# With all its repetitions, a passage may have so many words, or twice the distinct bigrams that any template allows.
PASSAGE_WORDS = 256

# Names, variants and version numbers in normalised text.
_DISTINGUISHING_PATTERN = (
    rf"\b(?:{'|'.join(DISTINGUISHING_WORDS)}|\d \d|\d clause|(?<=version |\bv )\d)\b"
)


def _normalize_text(text: str) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _words(lower_text: Column) -> Column:
    return F.regexp_extract_all(lower_text, F.lit(r"[\p{L}\p{N}]+"), 0)


def _tokenize_masking_negations(text: str) -> Column:
    return _words(F.regexp_replace(_normalize_text(text), NEGATION_PATTERN, " denied "))


def _extract_distinguishing_terms(words: Column) -> Column:
    """What tells the license in some words from its relatives."""
    return F.sort_array(
        F.array_distinct(
            F.regexp_extract_all(
                F.concat_ws(" ", words), F.lit(_DISTINGUISHING_PATTERN), 0
            )
        )
    )


def _build_template_lookup(templates: DataFrame, min_dice: float) -> Lookup:
    """Each distinct template's `wording` in bigrams, with the `least` and `most` that a matching passage can have."""
    words = _tokenize_masking_negations("text")
    named = templates.filter("license IS NOT NULL").select(
        "license",
        F.array_distinct(zip_with_offset(words, F.xxhash64)).alias("wording"),
        _extract_distinguishing_terms(words).alias("telling"),
    )
    ratio = min_dice / (2 - min_dice)
    bounded = with_columns(
        named.distinct().filter("size(wording) > 0"),
        template="xxhash64(license, wording)",
        least=f"floor(size(wording) * {ratio}D)",
        most=f"int(ceil(size(wording) / {ratio}D))",
    )
    return Lookup.of(bounded, most="coalesce(max(most), 0)")


def _find_candidate_texts(texts: DataFrame, known: Lookup) -> DataFrame:
    """The texts that hold enough of some `templates` for a passage to match them."""
    bigrams = F.array_distinct(
        zip_with_offset(_words(_normalize_text("text")), F.xxhash64)
    )
    probes = texts.select(*DOC_KEY, F.explode(bigrams).alias("bigram"))
    index = known.table.selectExpr("template", "least", "explode(wording) AS bigram")
    held = aggregate_by(
        join_lookup(probes, index, ["bigram"]),
        [*DOC_KEY, "template", "least"],
        n="count(*)",
    )
    return join_lookup(
        texts,
        aggregate_by(
            held.filter("n >= least"), DOC_KEY, templates="collect_list(template)"
        ),
        DOC_KEY,
    )


def _split_into_blocks(candidates: DataFrame, known: Lookup, span: int) -> DataFrame:
    """Twice `span` words from every `span`th on, beside each template of which they hold enough."""
    worded = with_struct_fields(
        candidates, F.struct(_tokenize_masking_negations("text").alias("all_words"))
    )
    starts = worded.selectExpr(
        "* EXCEPT (text)", f"explode(sequence(0, size(all_words), {span})) AS skipped"
    )
    cut = with_columns(starts, words=f"slice(all_words, skipped + 1, {2 * span})").drop(
        "all_words"
    )
    hashed = with_struct_fields(
        cut, F.struct(zip_with_offset(F.col("words"), F.xxhash64).alias("bigrams"))
    )
    beside = known.join(
        hashed.selectExpr("* EXCEPT (templates)", "explode(templates) AS template"),
        ["template"],
    )
    return beside.filter("size(array_intersect(bigrams, wording)) >= least")


def _find_matching_passages(blocks: DataFrame, span: int, min_dice: float) -> DataFrame:
    """The closest passage from each place where a run of a template's bigrams begins, if it is close enough.

    No other start can do better. A passage's set is a prefix of the distinct bigrams from its start on,
    so one running count gives the coefficients of all that the size bounds allow.
    """
    is_first = "array_contains(wording, bigrams[at]) AND NOT array_contains(wording, get(bigrams, at - 1)) <=> true"
    firsts = f"filter(sequence(0, least(size(bigrams), {span}) - 1), at -> {is_first})"
    started = blocks.filter("size(bigrams) > 0").selectExpr(
        "*", f"explode({firsts}) AS start"
    )
    ahead = with_columns_once(
        started,
        fresh=f"slice(array_distinct(slice(bigrams, start + 1, {span - 1})), 1, most)",
    )
    sizes = "filter(sequence(1, size(fresh)), size -> array_contains(wording, fresh[size - 1]))"
    best = f"array_max(transform({sizes}, (size, at) -> struct(2 * (at + 1) / (size + size(wording)) AS dice, size)))"
    close = with_columns(
        with_columns_once(ahead, best=best).filter(F.col("best.dice") >= min_dice),
        length=f"int(array_position(slice(bigrams, start + 1, {span}), fresh[best.size - 1])) + 1",
        shared="array_intersect(slice(fresh, 1, best.size), wording)",
    )
    return close.filter(
        _extract_distinguishing_terms(F.expr("slice(words, start + 1, length)"))
        == F.col("telling")
    ).selectExpr(
        *DOC_KEY,
        "skipped + start AS start",
        "skipped + start + length AS stop",
        "shared",
        "struct(-best.dice AS loss, -size(wording) AS shortness, license) AS rank",
    )


def _resolve_overlapping_matches(matches: DataFrame, span: int) -> DataFrame:
    """Drop a match if most of its wording is better explained there by another license, as two BSD clauses by three."""
    merit = "struct(size({0}.shared) * {0}.rank.loss AS weight, {0}.rank)"
    is_outdone = f"""own.rank.license != rival.rank.license AND own.start < rival.stop AND rival.start < own.stop
        AND {merit.format("rival")} < {merit.format("own")}
        AND 2 * size(array_intersect(own.shared, rival.shared)) > size(own.shared)"""
    own = with_columns(matches, bin=f"start div {span}").alias("own")
    rivals = matches.selectExpr(
        "*", f"explode(sequence(start div {span} - 1, stop div {span})) AS bin"
    ).alias("rival")
    condition = " AND ".join(
        [*(f"own.{name} = rival.{name}" for name in (*DOC_KEY, "bin")), is_outdone]
    )
    return own.join(rivals.hint("merge"), F.expr(condition), "left_anti")


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, min_dice: float = MIN_DICE
) -> DataFrame:
    """Add `licenses`, the sorted names of all that a document states, and the best as `license` with its `dice`.

    Every passage is compared with `templates` (`license`, `text`), ignoring case, punctuation and the spelling
    "licence". It states a template's license if it is close enough and names the same versions and
    `TELLING_WORDS`, unless another license explains the same wording better. A clause that denies a license
    states none. Ties go to the longer template, then the first name.

    Without a match, as for a null or empty text, the list is empty and the others are null. Templates
    with a null name or fewer than two words match nothing. The work is linear in a text's length.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    known = _build_template_lookup(
        load_standard_templates(docs.sparkSession) if templates is None else templates,
        min_dice,
    )
    span = max(PASSAGE_WORDS, 2 * known.measured["most"])
    matches = _find_matching_passages(
        _split_into_blocks(
            _find_candidate_texts(select_with_doc_key(docs, "text"), known), known, span
        ),
        span,
        min_dice,
    )
    found = aggregate_by(
        _resolve_overlapping_matches(checkpoint(matches.distinct()), span),
        DOC_KEY,
        license="min(rank).license",
        dice="-min(rank).loss",
        licenses="array_sort(collect_set(rank.license))",
    )
    return with_columns(
        join_on_doc_key(docs, found), licenses="coalesce(licenses, array())"
    )
