"""Supervised prediction of cell type and cell damage from manually curated labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import Lookup, join_lookup
from celltally.core.scratch import checkpoint_and_aggregate
from celltally.operators.cells.summaries import compute_cell_metrics
from celltally.operators.measures import normalize_cpm

LABELS_SCHEMA = (
    "sample_name string, cell_type string, damaged boolean, held_out boolean"
)

# Damaged cells leak cytoplasm: they retain mitochondria and nuclei but have lower counts and mapping rates.
DAMAGE_FEATURES = (
    "mito_share",
    "sqrt(mito_share)",
    "ln(1 + total_counts)",
    "ln(1 + genes_detected)",
    "if(unique_share > 1, NULL, unique_share)",
    "if(assigned_share > 1, NULL, assigned_share)",
    "if(intronic_share > 1, NULL, intronic_share)",
)
DAMAGE_REGULARISATION = 0.02


@dataclass(frozen=True)
class Prediction:
    """Predictions for all cells, with the evaluation score on the held-out cells (None if undefined)."""

    rows: DataFrame
    metric: str
    score: float | None
    test_cells: int


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the label and `subset` of each sample that has exactly one distinct value of `label_col`.

    A sample is in the test subset if any of its rows is held out, and in the train subset otherwise.
    """
    samples = aggregate_by(
        labels,
        ["sample_name"],
        lowest=f"min({label_col})",
        highest=f"max({label_col})",
        subset="if(max(held_out), 'test', 'train')",
    )
    return samples.filter("lowest = highest").selectExpr(
        "sample_name", f"lowest AS {label_col}", "subset"
    )


def _join_labels(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    return join_lookup(
        df, get_consistent_labels(labels, label_col), ["sample_name"], "left"
    ).fillna("unlabelled", ["subset"])


def classify_cell_types(gene_counts: DataFrame, labels: DataFrame) -> Prediction:
    """Set each cell's `predicted_type` to the type whose mean training profile has the highest cosine similarity.

    The model is a (gene, type, weight) table and scoring is a join on gene, so there is no limit on the
    number of cells or genes. The evaluation metric is accuracy.
    """
    expression = _join_labels(
        normalize_cpm(gene_counts).filter("log_level > 0"), labels, "cell_type"
    ).drop("tally", "cpm")
    expression, train_stats = checkpoint_and_aggregate(
        expression, first_type="min(if(subset = 'train', cell_type, NULL))"
    )
    type_totals = aggregate_by(
        expression.filter("subset = 'train'"),
        ["cell_type", "gene"],
        level="sum(log_level)",
    )
    weights = type_totals.selectExpr(
        "gene",
        "cell_type AS candidate",
        "level / sqrt(sum(level * level) OVER (PARTITION BY cell_type)) AS weight",
    )
    cell_keys = ["sample_name", "subset", "cell_type"]
    scores = aggregate_by(
        Lookup.of(weights).join(expression, ["gene"], "left"),
        [*cell_keys, "candidate"],
        score="sum(log_level * weight)",
    )
    best_matches = aggregate_by(
        scores, cell_keys, best="min(struct(-coalesce(score, 0), candidate)).candidate"
    )
    predictions, test_stats = checkpoint_and_aggregate(
        best_matches.withColumn(
            "predicted_type", F.coalesce("best", F.lit(train_stats["first_type"]))
        ),
        cells="count_if(subset = 'test')",
        accuracy="avg(if(subset = 'test', int(predicted_type <=> cell_type), NULL))",
    )
    return Prediction(
        predictions.select("sample_name", "subset", "predicted_type"),
        "accuracy",
        test_stats["accuracy"],
        test_stats["cells"],
    )


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return the predicted probability of `label` as a column expression.

    Missing feature values are imputed with their mean in `train_df`.
    """
    features = [F.expr(sql) for sql in DAMAGE_FEATURES]
    means = train_df.select(*map(F.avg, features)).first()
    imputed_features = [
        F.coalesce(feature, F.lit(mean or 0.0))
        for feature, mean in zip(features, means)
    ]
    examples = train_df.select(
        "label", array_to_vector(F.array(*imputed_features)).alias("features")
    )
    model = LogisticRegression(regParam=DAMAGE_REGULARISATION, tol=1e-4).fit(examples)
    log_odds = sum(
        (
            feature * float(weight)
            for feature, weight in zip(imputed_features, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-log_odds))


def predict_damaged_cells(measures: DataFrame, labels: DataFrame) -> Prediction:
    """Predict each sample's `risk` of being damaged, using a model fitted to the training samples' QC metrics.

    Falls back to the mitochondrial fraction if the training set does not contain both classes. The
    evaluation metric is the area under the ROC curve.
    """
    samples, label_stats = checkpoint_and_aggregate(
        with_columns(
            _join_labels(compute_cell_metrics(measures), labels, "damaged"),
            label="double(damaged)",
        ),
        train_classes="size(collect_set(if(subset = 'train', damaged, NULL)))",
        test_classes="size(collect_set(if(subset = 'test', damaged, NULL)))",
        test_cells="count_if(subset = 'test')",
    )
    if label_stats["train_classes"] == 2:
        scored = samples.withColumn(
            "risk", _fit_risk_model(samples.filter("subset = 'train'"))
        )
    else:
        scored = with_columns(samples, risk="coalesce(mito_share, 0)")

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = (
        evaluator.evaluate(scored.filter("subset = 'test'"))
        if label_stats["test_classes"] == 2
        else None
    )
    return Prediction(
        scored.select("sample_name", "subset", "risk"),
        "auc",
        auc,
        label_stats["test_cells"],
    )
