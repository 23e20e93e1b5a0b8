"""Exact cell and gene statistics. Zero counts are handled analytically, so the matrix stays sparse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import densify, join_lookup
from celltally.core.ordering import with_running_totals
from celltally.core.scratch import checkpoint_and_aggregate
from celltally.operators.measures import (
    ASSIGNED_READS,
    INPUT_READS,
    UNIQUE_READS,
    add_sample_fractions,
)

MITOCHONDRIAL_PREFIX = "MT-"


def _qc_metric_sql(feature: str) -> str:
    return f"max(if(kind = 'qc' AND feature = '{feature}', tally, NULL))"


def compute_cell_metrics(measures: DataFrame) -> DataFrame:
    """Return one row of totals and QC fractions per sample. A fraction is null if it cannot be computed."""
    total_sql = "sum(if(kind = 'gene', tally, 0))"
    mito_sql = f"sum(if(kind = 'gene' AND startswith(feature, '{MITOCHONDRIAL_PREFIX}'), tally, 0))"
    return aggregate_by(
        measures,
        ["sample_name"],
        total_counts=total_sql,
        genes_detected="count_if(kind = 'gene' AND tally > 0)",
        mito_share=f"try_divide({mito_sql}, {total_sql})",
        unique_share=f"try_divide({_qc_metric_sql(UNIQUE_READS)}, {_qc_metric_sql(INPUT_READS)})",
        assigned_share=f"try_divide({_qc_metric_sql(ASSIGNED_READS)}, {_qc_metric_sql(INPUT_READS)})",
        intronic_share=f"try_divide({_qc_metric_sql('QC_picard_intronic_bases')}, {_qc_metric_sql('QC_picard_pf_aligned_bases')})",
    )


def flag_low_depth_cells(cell_metrics: DataFrame, num_mads: float = 3) -> DataFrame:
    """Add `too_shallow`: whether log depth is over `num_mads` median absolute deviations below the median.

    Spark's exact median stores one count per distinct value. That is cheap here, because k distinct
    totals require at least k(k-1)/2 reads: a trillion reads give fewer than 1.5 million of them.
    """
    log_depth_sql = "ln(1 + total_counts)"
    cell_metrics, stats = checkpoint_and_aggregate(
        cell_metrics, median=f"percentile({log_depth_sql}, 0.5)"
    )
    median = F.lit(stats["median"]).cast("double")
    mad = (
        cell_metrics.select(F.median(F.abs(F.expr(log_depth_sql) - median))).first()[0]
        or 0.0
    )
    return cell_metrics.withColumn(
        "too_shallow", F.expr(log_depth_sql) < median - num_mads * mad
    )


def compute_gene_variability(gene_counts: DataFrame) -> DataFrame:
    """Return each detected gene's cells_detected, and its CPM mean, variance and dispersion over all cells."""
    detected = with_columns(
        add_sample_fractions(gene_counts.filter("tally > 0")), cpm="share * 1e6"
    )
    num_cells = detected.select("sample_name").distinct().count()
    gene_stats = aggregate_by(
        detected, ["gene"], n="count(*)", mean="avg(cpm)", variance="var_pop(cpm)"
    )
    # Pool the variance of the non-zero values with the zeros to avoid subtracting two large squares.
    moments = with_columns(gene_stats, share=f"n / {num_cells or 1}").selectExpr(
        "gene",
        "n AS cells_detected",
        "share * mean AS mean_cpm",
        "share * variance + share * (1 - share) * mean * mean AS variance_cpm",
    )
    return with_columns(moments, dispersion="variance_cpm / mean_cpm")


def _compute_rank_sums(fractions: DataFrame) -> DataFrame:
    """Return a `found` struct per gene and cell type: the expressing cells' number, total count and rank sum.

    Cells are ranked by `share`, and ties get their average rank. Ranks are doubled to keep them integers.
    """
    tie_groups = aggregate_by(
        aggregate_by(
            fractions, ["gene", "share", "cell_type"], n="count(*)", tally="sum(tally)"
        ),
        ["gene", "share"],
        tied="sum(n)",
        by_type="collect_list(struct(cell_type, n, tally))",
    )
    ranked = with_running_totals(
        tie_groups,
        ["gene"],
        "share",
        {"so_far": "tied"},
        block="floor(4 * log2(share))",
    )
    return aggregate_by(
        ranked.selectExpr(
            "gene", "2 * so_far - tied + 1 AS twice_rank", "inline(by_type)"
        ),
        ["gene", "cell_type"],
        found="struct(sum(n) AS cells_detected, sum(tally) AS pooled_tally, sum(n * twice_rank) AS twice_ranks)",
    )


def marker_genes(gene_counts: DataFrame, cell_types: DataFrame) -> DataFrame:
    """Score how well each gene's fraction of a cell's counts separates each `cell_type` from the rest.

    `auc` is derived from rank sums (the Mann-Whitney statistic), which avoids pairwise comparisons.
    Cells that do not express the gene all tie for the lowest rank, so only their number is needed.
    """
    labeled = join_lookup(
        gene_counts.filter("tally > 0"),
        cell_types.select("sample_name", "cell_type"),
        ["sample_name"],
    )
    fractions = add_sample_fractions(labeled)
    type_sizes = aggregate_by(
        fractions, ["cell_type"], cells="count(DISTINCT sample_name)"
    )
    type_sizes, stats = checkpoint_and_aggregate(type_sizes, all_cells="sum(cells)")
    total_cells = stats["all_cells"] or 0

    zero_count_sql = f"{total_cells} - sum(found.cells_detected)"
    rank_sums = (
        densify(
            _compute_rank_sums(fractions),
            "gene",
            "cell_type",
            "found",
            type_sizes,
            zeros=zero_count_sql,
        )
        .select("*", "found.*")
        .fillna(0)
    )
    doubled_rank_sum_sql = "twice_ranks + 2 * zeros * cells_detected + (cells - cells_detected) * (zeros + 1)"
    auc_sql = f"try_divide({doubled_rank_sum_sql} - cells * (cells + 1), 2 * cells * ({total_cells} - cells))"
    return rank_sums.selectExpr(
        "cell_type",
        "gene",
        "cells",
        "cells_detected",
        "pooled_tally",
        f"{auc_sql} AS auc",
    )
