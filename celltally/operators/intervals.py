"""Overlap joins and sweep-line operations over closed intervals (contig, start_pos, end_pos)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import Lookup
from celltally.core.ordering import with_running_totals

BIN_BITS = 10

# Upper bound on SAM positions. Larger ones are clamped to one bin so invalid coordinates stay cheap.
LAST_BINNED_POSITION = 1 << 31


def _bin_index_sql(position: str, max_position: int) -> str:
    return f"int(shiftright(if({position} > {max_position}, {max_position}, {position}), {BIN_BITS}))"


def _explode_bins(intervals: DataFrame, max_position: int) -> DataFrame:
    bins_sql = f"sequence({_bin_index_sql('start_pos', max_position)}, {_bin_index_sql('end_pos', max_position)})"
    return intervals.selectExpr("*", f"explode_outer({bins_sql}) AS _bin")


@dataclass(frozen=True)
class IntervalIndex:
    """Features indexed by every fixed-width bin they overlap, which turns a range join into an equi-join."""

    bins: Lookup

    @classmethod
    def of(cls, features: DataFrame) -> IntervalIndex:
        """Index `features`, renaming their bounds to `feature_start` and `feature_end`."""
        column_mapping = {"start_pos": "feature_start", "end_pos": "feature_end"}
        binned = _explode_bins(features, LAST_BINNED_POSITION).withColumnsRenamed(
            column_mapping
        )
        return cls(Lookup.of(binned, last_position="max(feature_end)"))

    def join(
        self, intervals: DataFrame, how: str = "inner", where: str = "true"
    ) -> DataFrame:
        """Join `intervals` to the features they overlap, adding the `overlap` length.

        A match is kept only in the bin where its overlap starts, so no `distinct` is needed to
        deduplicate. A left join may repeat a row with null features, once per unmatched bin.
        """
        max_position = min(
            self.bins.measured["last_position"] or 0, LAST_BINNED_POSITION
        )
        overlap_start = "greatest(start_pos, feature_start)"
        overlap_end = "least(end_pos, feature_end)"
        condition = f"{overlap_start} <= {overlap_end} AND _bin = {_bin_index_sql(overlap_start, max_position)} AND ({where})"
        joined = self.bins.join(
            _explode_bins(intervals, max_position), ["contig", "_bin"], how, condition
        )
        return joined.selectExpr(
            "* EXCEPT (_bin)",
            f"nvl2(feature_start, {overlap_end} - {overlap_start} + 1, NULL) AS overlap",
        )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent intervals within small groups, such as a gene's exons."""
    group_keys = ["contig", *keys]
    window_spec = f"PARTITION BY {', '.join(group_keys)} ORDER BY start_pos, end_pos"
    prev_max_end_sql = f"max(end_pos) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    deduplicated = intervals.select(*group_keys, "start_pos", "end_pos").distinct()
    with_run_starts = with_columns(
        deduplicated,
        opening=f"if(start_pos <= {prev_max_end_sql} + 1, NULL, start_pos)",
    )
    runs = with_columns(
        with_run_starts,
        run_start=f"max(opening) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
    )
    return aggregate_by(
        runs, [*group_keys, "run_start"], end_pos="max(end_pos)"
    ).withColumnRenamed("run_start", "start_pos")


def compute_depth_runs(intervals: DataFrame, **weights: str) -> DataFrame:
    """Return the maximal runs of positions over which each summed weight of the covering intervals is constant.

    Every interval becomes a start event and an end event. Events at the same position are summed
    before the shuffle, so later stages are bounded by genome size regardless of coverage depth.
    Runs where all sums are 0 are omitted.
    """
    events = intervals.selectExpr(
        "contig",
        "stack(2, start_pos, 1, end_pos + 1, -1) AS (position, sign)",
        *(f"{sql} AS {name}" for name, sql in weights.items()),
    )
    deltas = aggregate_by(
        events,
        ["contig", "position"],
        **{f"{name}_step": f"sum(sign * {name})" for name in weights},
    )
    depths = with_running_totals(
        deltas.filter(" OR ".join(f"{name}_step != 0" for name in weights)),
        ["contig"],
        "position",
        {name: f"{name}_step" for name in weights},
        next_order="next_position",
    )
    covered = depths.filter(" OR ".join(f"{name} != 0" for name in weights))
    return covered.selectExpr(
        "contig", "position AS start_pos", "next_position - 1 AS end_pos", *weights
    )
