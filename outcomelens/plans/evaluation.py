"""Jobs that evaluate models and write their metrics as JSON documents."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from outcomelens.functions.sql import string
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.modeling.scoring import with_log_odds
from outcomelens.operators import evaluation
from outcomelens.operators.labels import labelled
from outcomelens.plans.result import JobResult, publish_report
from outcomelens.schema import TARGET
from outcomelens.session import run_concurrently
from outcomelens.sources import files
from outcomelens.sources.inputs import read_companies, read_vectors
from outcomelens.sources.tables import read_table, write_table


def read_logged_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Read the holdout predictions logged across runs and models."""
    return read_table(
        spark,
        location,
        (*evaluation.PREDICTION_KEY, "true_label", evaluation.PROBABILITY_COLUMN),
    )


def measure_holdouts(spark: SparkSession, predictions: str, output: str) -> JobResult:
    """Write ``metrics`` and ``documents.json`` (one document per run and model), and report the invalid row count."""
    logged_predictions = read_logged_predictions(spark, predictions)
    invalid_keys = (
        logged_predictions.filter(f"({evaluation.IS_VALID_PREDICTION}) IS NOT TRUE")
        .select(*evaluation.PREDICTION_KEY)
        .distinct()
    )
    metrics, invalid_count = run_concurrently(
        spark, lambda: _write_metrics(logged_predictions, output), invalid_keys.count
    )
    write_table(
        evaluation.build_metrics_documents(metrics),
        files.join(output, "documents.json"),
    )
    return publish_report(metrics, {"invalid_rows": invalid_count}, output)


def compare_holdouts(spark: SparkSession, predictions: str, output: str) -> JobResult:
    """Compare each model with its run's baseline and write one document per run to ``comparisons.json``."""
    metrics = _write_metrics(read_logged_predictions(spark, predictions), output)
    write_table(
        evaluation.build_comparison_documents(metrics),
        files.join(output, "comparisons.json"),
    )
    return JobResult(evaluation.compute_baseline_deltas(metrics))


def evaluate_models(
    spark: SparkSession,
    table: str,
    models: Sequence[LinearModel],
    output: str,
    *,
    vectors: str | None = None,
) -> JobResult:
    """Measure saved models on all labelled companies; write ``metrics`` and a ``<mode>_metrics.json`` for each."""
    companies = labelled(
        read_companies(
            spark, table, [TARGET, *(c for model in models for c in model.columns())]
        )
    )
    vector_table = read_vectors(spark, vectors)
    scores = (
        with_log_odds(companies, model, vector_table).selectExpr(
            f"{string(model.mode)} AS model_mode", "true_label", "log_odds"
        )
        for model in models
    )
    computed_metrics = evaluation.classification_metrics(
        reduce(DataFrame.union, scores), ["model_mode"], "log_odds", 0.0
    )
    metrics = write_table(computed_metrics, files.join(output, "metrics"))
    documents = collect_metrics_documents(metrics, "model_mode")
    for mode, document in documents.items():
        files.write_document(
            spark, files.join(output, f"{mode}_metrics.json"), document
        )
    return JobResult(metrics, documents)


def collect_metrics_documents(metrics: DataFrame, group_column: str) -> dict:
    """Collect metrics for a small number of models or folds as dicts, keyed by ``group_column`` value."""
    json_documents = evaluation.build_metrics_documents(
        metrics, [group_column]
    ).selectExpr(group_column, "to_json(struct(*), map('ignoreNullFields', 'false'))")
    return {
        name: json.loads(json_text)
        for name, json_text in sorted(json_documents.collect())
    }


def comparison(documents: Mapping[str, dict]) -> dict:
    """Return each model's summary metrics, with deltas against the 'baseline' model if there is one."""
    models = {
        mode: {name: document.get(name) for name in evaluation.METRICS}
        for mode, document in documents.items()
    }
    baseline = models.get("baseline")
    for metrics in models.values():
        if baseline is not None and metrics is not baseline:
            metrics["delta_vs_baseline"] = {
                name: (
                    None
                    if value is None
                    else round(
                        value - (baseline[name] or 0.0), evaluation.DELTA_DECIMALS
                    )
                )
                for name, value in metrics.items()
            }
    return {"models": models}


def _write_metrics(logged_predictions: DataFrame, output: str) -> DataFrame:
    metrics = evaluation.classification_metrics(
        evaluation.get_valid_predictions(logged_predictions)
    )
    return write_table(metrics, files.join(output, "metrics"))
