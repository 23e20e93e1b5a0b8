"""Coverage depth, library complexity and sequencing saturation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.functions.alignments import REVERSE, end_position, has_flag
from celltally.operators.fragments import explode_aligned_blocks, explode_mate_records
from celltally.operators.intervals import compute_depth_runs

# 2^16 registers give a standard error of 0.4%; sketches of small samples stay small and exact.
HLL_PRECISION_BITS = 16
NUM_SAMPLING_BUCKETS = 1_000_000


def coverage_depth(fragments: DataFrame) -> DataFrame:
    """Return the pooled read depth of uniquely mapped fragments as (contig, start_pos, end_pos, depth) runs."""
    blocks = explode_aligned_blocks(explode_mate_records(fragments.filter("is_unique")))
    return compute_depth_runs(blocks.filter("start_pos IS NOT NULL"), depth="1")


def library_complexity(fragments: DataFrame) -> DataFrame:
    """Count uniquely mapped `fragments` per sample and estimate the distinct `molecules` with HyperLogLog.

    Fragments are duplicates of one molecule if their mates have the same 5' positions.
    """
    five_prime_exprs = [
        f"coalesce({mate}.contig, '*'), coalesce(if({has_flag(REVERSE, f'{mate}.flag')},"
        f" -{end_position(f'{mate}.pos', f'{mate}.cigar')}, {mate}.pos), 0)"
        for mate in ("mate1", "mate2")
    ]
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg(xxhash64({', '.join(five_prime_exprs)}), {HLL_PRECISION_BITS}))"
    return aggregate_by(
        fragments.filter("is_unique"),
        ["sample_name"],
        fragments="count(*)",
        molecules=f"least({estimate_sql}, count(*))",
    )


def saturation_curve(
    assigned: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 100), seed: int = 0
) -> DataFrame:
    """Downsample each sample to each of `percents` and count the fragments `kept` and the `genes_detected`.

    Sampling hashes the fragment key, so smaller subsamples are nested within larger ones and the
    result is deterministic across reruns and task retries.
    """
    bucketed = with_columns(
        assigned.filter("status = 'assigned'"),
        draw=f"pmod(xxhash64({seed}, sample_name, read_id), {NUM_SAMPLING_BUCKETS})",
    )
    count_exprs = {
        f"kept_{percent}": f"count_if(draw < {percent * NUM_SAMPLING_BUCKETS // 100})"
        for percent in percents
    }
    gene_counts = aggregate_by(
        bucketed, ["sample_name", "gene"], fragments="count(*)", **count_exprs
    )
    stack_args = ", ".join(f"{percent}, kept_{percent}" for percent in percents)
    return aggregate_by(
        gene_counts.selectExpr(
            "sample_name",
            "fragments",
            f"stack({len(percents)}, {stack_args}) AS (pct, kept)",
        ),
        ["sample_name", "pct"],
        assigned="sum(fragments)",
        kept="sum(kept)",
        genes_detected="count_if(kept > 0)",
    )
