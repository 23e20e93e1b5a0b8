"""Read trimming and filtering steps.

Each step preserves the input rows and trims bases and qualities together, so chained steps run
in a single stage. A mate that fails a step is set to an empty string; `classify_pairs` and
`survivors` then classify or drop its fragment.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import join_lookup
from celltally.functions import read_scans
from celltally.functions.reads import MATES, quality_chars_below
from celltally.functions.text import literal
from celltally.sources.chunks import each_mate

NON_EMPTY_MATES_CONDITION = "seq1 != '' AND (seq2 IS NULL OR seq2 != '')"


def _trim_to_length(
    reads: DataFrame, bases: Callable[[int], Column], side: str = "left"
) -> DataFrame:
    """Trim each mate to the length returned by `bases`, keeping its left or right `side`."""
    with_lengths = reads.withColumns({f"_keep{mate}": bases(mate) for mate in MATES})
    trim_exprs = {
        f"{field}{mate}": f"{side}({field}{mate}, _keep{mate})"
        for mate in MATES
        for field in ("seq", "qual")
    }
    return with_columns(with_lengths, **trim_exprs).drop("_keep1", "_keep2")


def _clear_failed_mates(reads: DataFrame, condition: Callable[[int], str]) -> DataFrame:
    """Clear the sequence and qualities of mates that match the SQL `condition`."""
    columns = [(f"{field}{mate}", mate) for mate in MATES for field in ("seq", "qual")]
    return with_columns(
        reads,
        **{
            name: f"if({condition(mate)}, left({name}, 0), {name})"
            for name, mate in columns
        },
    )


def clip_adapters(
    reads: DataFrame,
    adapters: Sequence[str],
    seed_mismatches: int = 2,
    min_score: int = 100,
) -> DataFrame:
    """Trim each mate at the leftmost match of any of `adapters`.

    The first 16 bases of the overlap may contain up to `seed_mismatches` mismatches. The full overlap
    must reach `min_score`, where a match adds 6 and a mismatch subtracts the base's quality.
    """
    return _trim_to_length(
        reads,
        lambda mate: read_scans.adapter_trim_length(
            f"seq{mate}", f"qual{mate}", adapters, seed_mismatches, min_score
        ),
    )


def clip_read_through(
    reads: DataFrame, prefix1: str, prefix2: str, min_score: int = 300
) -> DataFrame:
    """Trim mate 1 to the insert and clear mate 2 when the insert is shorter than the reads.

    With their adapter prefixes prepended, such mates are reverse complements of each other.
    Adds `insert_len` and `insert_score`, which are null for all other fragments.
    """
    best_insert = read_scans.find_best_insert(
        "seq1", "qual1", "seq2", "qual2", prefix1, prefix2
    )
    with_insert = with_columns(
        reads.withColumn("_best", best_insert),
        insert_len=f"if(_best.score >= {min_score}, _best.length, NULL)",
        insert_score=f"if(_best.score >= {min_score}, _best.score, NULL)",
    )
    return with_columns(
        with_insert.drop("_best"),
        seq1="nvl2(insert_len, left(seq1, insert_len), seq1)",
        qual1="nvl2(insert_len, left(qual1, insert_len), qual1)",
        seq2="nvl2(insert_len, '', seq2)",
        qual2="nvl2(insert_len, '', qual2)",
    )


def trim_ends(reads: DataFrame, leading: int = 0, trailing: int = 0) -> DataFrame:
    """Trim leading bases with quality below `leading`, then trailing bases with quality below `trailing`."""
    if leading:
        trim_chars = quality_chars_below(leading)
        reads = _trim_to_length(
            reads,
            lambda mate: F.expr(
                f"octet_length(trim(LEADING {trim_chars} FROM qual{mate}))"
            ),
            "right",
        )
    if trailing:
        trim_chars = quality_chars_below(trailing)
        reads = _trim_to_length(
            reads,
            lambda mate: F.expr(
                f"octet_length(trim(TRAILING {trim_chars} FROM qual{mate}))"
            ),
        )
    return reads


def trim_sliding_window(
    reads: DataFrame, window: int = 4, quality: int = 15
) -> DataFrame:
    """Trim each mate within the first window of `window` bases whose mean quality is below `quality`.

    Bases below `quality` are then removed from the new end. A mate is cleared if its first window
    is below the threshold or it is shorter than one window.
    """
    return _trim_to_length(
        reads,
        lambda mate: read_scans.sliding_window_trim_length(
            f"qual{mate}", window, quality
        ),
    )


def trim_quality_tail(reads: DataFrame, quality: int = 20) -> DataFrame:
    """Trim the suffix with the largest total deficit below `quality`, including any high-quality bases in it."""
    return _trim_to_length(
        reads, lambda mate: read_scans.quality_tail_trim_length(f"qual{mate}", quality)
    )


def crop_head(reads: DataFrame, bases: int = 10) -> DataFrame:
    """Remove the first `bases` of each mate."""
    return _trim_to_length(
        reads, lambda mate: F.expr(f"octet_length(seq{mate}) - {bases}"), "right"
    )


def filter_length(reads: DataFrame, min_length: int) -> DataFrame:
    """Clear mates with fewer than `min_length` bases."""
    return _clear_failed_mates(
        reads, lambda mate: f"octet_length(seq{mate}) < {min_length}"
    )


def score_complexity(reads: DataFrame) -> DataFrame:
    """Add `complexity1` and `complexity2`: 0 for a homopolymer, 100 if no trinucleotide repeats."""
    return reads.withColumns(
        {
            f"complexity{mate}": F.round(
                read_scans.trinucleotide_entropy(f"seq{mate}"), 6
            )
            for mate in MATES
        }
    )


def filter_low_complexity(reads: DataFrame, threshold: float = 65) -> DataFrame:
    """Clear mates that are simple repeats, meaning their complexity is below `threshold`."""
    filtered = _clear_failed_mates(
        score_complexity(reads), lambda mate: f"complexity{mate} < {threshold}"
    )
    return filtered.drop("complexity1", "complexity2")


def detect_adapter(reads: DataFrame, candidates: Mapping[str, str]) -> DataFrame:
    """Select the candidate adapter found in the most reads per sample and mate. Ties go to the first listed.

    The columns are sample_name, mate, adapter_name, adapter, hits and total_reads.
    """
    candidate_exprs = [
        f"struct(count_if(contains(seq, {literal(sequence)})) AS hits, {-index} AS priority,"
        f" {literal(name)} AS adapter_name, {literal(sequence)} AS adapter)"
        for index, (name, sequence) in enumerate(candidates.items())
    ] or ["struct(0L AS hits, string(NULL) AS adapter_name, string(NULL) AS adapter)"]
    best_adapters = aggregate_by(
        each_mate(reads, ["sample_name"], seq="seq{m}"),
        ["sample_name", "mate"],
        best=f"array_max(array({', '.join(candidate_exprs)}))",
        total_reads="count(*)",
    )
    return best_adapters.select(
        "sample_name",
        "mate",
        "best.adapter_name",
        "best.adapter",
        "best.hits",
        "total_reads",
    )


def trim_adapter_3p(
    reads: DataFrame, detected: DataFrame, error_rate: float = 0.1, min_overlap: int = 1
) -> DataFrame:
    """Trim each mate at its sample's `detect_adapter` result, including partial matches at the 3' end."""
    adapters = aggregate_by(
        detected,
        ["sample_name"],
        **{
            f"_adapter{mate}": f"max(if(mate = {mate}, adapter, NULL))"
            for mate in MATES
        },
    )
    trimmed = _trim_to_length(
        join_lookup(reads, adapters, ["sample_name"], "left"),
        lambda mate: read_scans.partial_adapter_trim_length(
            f"seq{mate}", f"_adapter{mate}", error_rate, min_overlap
        ),
    )
    return trimmed.drop("_adapter1", "_adapter2")


def classify_pairs(reads: DataFrame) -> DataFrame:
    """Add `outcome` based on which mates are non-empty: both, r1_only, r2_only, single or dropped."""
    outcome_sql = """CASE
        WHEN seq1 = '' THEN if(seq2 != '', 'r2_only', 'dropped')
        WHEN seq2 IS NULL THEN 'single'
        ELSE if(seq2 = '', 'r1_only', 'both') END"""
    return with_columns(reads, outcome=outcome_sql)


def fail_orphans(reads: DataFrame) -> DataFrame:
    """Clear both mates of a pair if either is empty."""
    return _clear_failed_mates(reads, lambda mate: f"seq{3 - mate} = ''")


def survivors(reads: DataFrame) -> DataFrame:
    """Return the fragments that have no empty mate."""
    return reads.filter(NON_EMPTY_MATES_CONDITION)
