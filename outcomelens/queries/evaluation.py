"""Queries that evaluate logged holdout predictions and saved models."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.operators import evaluation
from outcomelens.operators.evaluation import CONFUSION_CELLS, METRICS, RUN_AND_MODE
from outcomelens.plans.evaluation import (
    compare_holdouts,
    evaluate_models,
    measure_holdouts,
)
from outcomelens.queries.folder import DataFolder
from outcomelens.sources.scratch import new_scratch_path


def holdout_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return accuracy, precision, recall, F1 and ROC-AUC for each run and model."""
    result = measure_holdouts(
        spark,
        DataFolder(spark, sf_dir).path("test_predictions"),
        new_scratch_path(spark, "metrics"),
    )
    return result.table.select(*RUN_AND_MODE, "row_count", *METRICS.values())


def holdout_confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the confusion matrix for each run and model, including zero-count cells."""
    return evaluation.confusion_matrix(
        evaluation.compute_confusion_counts(_read_valid_predictions(spark, sf_dir))
    )


def holdout_classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-class and averaged precision, recall and F1, with support, for each run and model."""
    return evaluation.classification_report(
        evaluation.compute_confusion_counts(_read_valid_predictions(spark, sf_dir))
    )


def compare_with_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each model's metrics with the baseline from the same run, including deltas."""
    predictions_path = DataFolder(spark, sf_dir).path("test_predictions")
    return compare_holdouts(
        spark, predictions_path, new_scratch_path(spark, "comparisons")
    ).table


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a fast ROC-AUC approximation with bounded error for each run and model."""
    return evaluation.approximate_roc_auc(_read_valid_predictions(spark, sf_dir))


def threshold_for_target_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the highest thresholds that reach 80%, 90% and 95% recall, with precision and false positive rate."""
    return evaluation.recall_thresholds(_read_valid_predictions(spark, sf_dir))


def risk_band_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the observed failure rate in each risk band, per run and model."""
    return evaluation.compute_risk_band_outcomes(_read_valid_predictions(spark, sf_dir))


def holdout_metrics_by_sector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return metrics per run, model and sector to show where a model underperforms."""
    group_columns = [*RUN_AND_MODE, "sector"]
    predictions = evaluation.with_sector(
        _read_valid_predictions(spark, sf_dir), DataFolder(spark, sf_dir).profiles()
    )
    return evaluation.classification_metrics(predictions, group_columns).drop(
        *CONFUSION_CELLS.values()
    )


def model_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize how often each model disagrees with the baseline from the same run, and which is correct."""
    return evaluation.compute_baseline_disagreement(
        DataFolder(spark, sf_dir).table("test_predictions")
    )


def evaluate_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the saved baseline and embedding models on all labelled companies."""
    data = DataFolder(spark, sf_dir)
    result = evaluate_models(
        spark,
        data.path("startup_profiles"),
        [data.model("baseline"), data.model("embedding")],
        new_scratch_path(spark, "saved-models"),
        vectors=data.path("profile_vectors"),
    )
    return result.table.drop("row_count", "failed_count")


def _read_valid_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.get_valid_predictions(
        DataFolder(spark, sf_dir).table("test_predictions")
    )
