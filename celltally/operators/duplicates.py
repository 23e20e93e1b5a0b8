"""Mark PCR duplicates, using the highest-quality fragment as each molecule's representative."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import join_skewed
from celltally.core.scratch import checkpoint
from celltally.functions.alignments import DUPLICATE, REVERSE, end_position, has_flag
from celltally.operators.fragments import (
    FRAGMENT_KEY,
    IS_PRIMARY_CANDIDATE,
    add_fragment_attributes,
)

MOLECULE_KEY = ["sample_name", "signature"]


def _clipped_length_sql(pattern: str) -> str:
    """Return SQL that sums the operation lengths in the part of a CIGAR that matches `pattern`."""
    lengths_sql = (
        f"regexp_extract_all(regexp_extract(cigar, r'{pattern}', 0), '[0-9]+', 0)"
    )
    return f"if(cigar RLIKE '[SH]', aggregate({lengths_sql}, 0L, (total, one) -> total + bigint(one)), 0)"


def find_molecules(records: DataFrame) -> DataFrame:
    """Return each uniquely mapped fragment with its molecule's `keeper_id` and `copies`.

    `records` must have a summed `quality` column. Within a sample, fragments belong to one molecule
    if their corresponding mates have the same unclipped 5' positions and strands. The representative
    (`keeper_id`) is the fragment with the highest quality, with ties broken by the lowest `read_id`.
    """
    leading_clip = _clipped_length_sql(r"\A(?:[0-9]++[SH])*+")
    trailing_clip = _clipped_length_sql(r"(?<![0-9])(?:[0-9]++[SH])++\z")
    start_sql = f"if({has_flag(REVERSE)}, concat('- ', {end_position()} + {trailing_clip}), concat('+ ', pos - {leading_clip}))"
    record_sql = f"struct(pos, nh, mapq, nvl2(pos, quality, 0) AS quality, concat({start_sql}, ' ', contig) AS start)"
    candidates = with_columns(
        records.filter(IS_PRIMARY_CANDIDATE),
        placed=f"struct(file_name, line_no, {record_sql} AS record)",
    )
    first_record_exprs = {
        f"mate{mate}": f"min(if(mate = {mate}, placed, NULL)).record" for mate in (1, 2)
    }
    uniquely_mapped = add_fragment_attributes(
        aggregate_by(candidates, FRAGMENT_KEY, **first_record_exprs)
    ).filter("is_unique")
    fragments = checkpoint(
        uniquely_mapped.selectExpr(
            *FRAGMENT_KEY,
            r"concat(coalesce(mate1.start, ''), '\t', coalesce(mate2.start, '')) AS signature",
            "coalesce(mate1.quality, 0) + coalesce(mate2.quality, 0) AS quality",
        )
    )
    molecules = aggregate_by(
        fragments,
        MOLECULE_KEY,
        keeper_id="min(struct(-quality, read_id)).read_id",
        copies="count(*)",
    )
    return join_skewed(fragments, molecules, MOLECULE_KEY).select(
        *FRAGMENT_KEY, "keeper_id", "copies"
    )


def flag_duplicates(records: DataFrame, molecules: DataFrame) -> DataFrame:
    """Left-join materialised `records` to `find_molecules` output and flag only non-representatives as duplicates."""
    flag_sql = f"if(keeper_id != read_id, flag | {DUPLICATE}, flag & ~{DUPLICATE})"
    return with_columns(
        join_skewed(records, molecules, FRAGMENT_KEY, "left"), flag=flag_sql
    )


def compute_duplication_metrics(records: DataFrame, molecules: DataFrame) -> DataFrame:
    """Count uniquely mapped `fragments` and distinct `molecules` for every sample in `records`."""
    combined = molecules.unionByName(
        records.select("sample_name"), allowMissingColumns=True
    )
    return aggregate_by(
        combined,
        ["sample_name"],
        fragments="count(keeper_id)",
        molecules="count_if(keeper_id = read_id)",
    )
