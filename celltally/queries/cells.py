"""Downstream analyses of per-cell counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.operators import measures
from celltally.operators.annotation import compute_gene_lengths
from celltally.operators.cells import clusters, components, labels, summaries
from celltally.operators.cells.neighbours import find_nearest_neighbours
from celltally.operators.cells.profiles import Profiles
from celltally.plans.predict import publish_prediction
from celltally.queries.study import Study


def normalize_cpm(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize gene counts to counts per million (CPM) and log expression levels."""
    return measures.normalize_cpm(Study(spark, folder).gene_counts())


def normalize_tpm(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize gene counts to transcripts per million (TPM)."""
    study = Study(spark, folder)
    return measures.normalize_tpm(
        study.gene_counts(), compute_gene_lengths(study.exons())
    )


def cell_qc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of QC metrics per sample, with low-depth outliers flagged."""
    metrics = summaries.compute_cell_metrics(Study(spark, folder).measures())
    return summaries.flag_low_depth_cells(
        metrics.drop("assigned_share", "intronic_share")
    )


def gene_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each gene's detection frequency and variability across cells."""
    return summaries.compute_gene_variability(Study(spark, folder).gene_counts())


def marker_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Score each gene as a marker for each labelled cell type."""
    study = Study(spark, folder)
    return summaries.marker_genes(
        study.gene_counts(), labels.get_consistent_labels(study.labels(), "cell_type")
    )


def principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Project each cell onto the first ten principal components."""
    return components.compute_principal_components(
        Profiles.of(Study(spark, folder).gene_counts())
    )


def cluster_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Group cells into five clusters by expression profile."""
    return clusters.cluster_cells(Profiles.of(Study(spark, folder).gene_counts()))


def approx_nearest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each cell's ten approximate nearest neighbours."""
    return find_nearest_neighbours(Profiles.of(Study(spark, folder).gene_counts()))


def classify_cell_types(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each cell's type, and write the held-out accuracy alongside the predictions."""
    study = Study(spark, folder)
    return publish_prediction(
        labels.classify_cell_types(study.gene_counts(), study.labels()),
        study.new_output("types"),
    )


def predict_damaged_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each sample's risk of being a damaged cell, and write the held-out AUC alongside the predictions."""
    study = Study(spark, folder)
    return publish_prediction(
        labels.predict_damaged_cells(study.measures(), study.labels()),
        study.new_output("damage"),
    )
