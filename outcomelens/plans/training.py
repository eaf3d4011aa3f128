"""Jobs that split a model-ready table, then train and evaluate failure models on it."""

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from outcomelens.functions.sql import string, with_columns
from outcomelens.modeling.feature_sets import BASELINE, FEATURE_SETS, FeatureSet
from outcomelens.modeling.fitting import fit_model
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.modeling.scoring import with_risk
from outcomelens.operators.evaluation import METRICS, classification_metrics
from outcomelens.operators.external import with_external_features
from outcomelens.operators.labels import labelled
from outcomelens.operators.splits import (
    SEED,
    TEST_FRACTION,
    with_folds,
    with_stratified_holdout,
)
from outcomelens.operators.vectors import with_vectors
from outcomelens.plans.enrichment import read_external_companies
from outcomelens.plans.evaluation import collect_metrics_documents, comparison
from outcomelens.plans.result import JobResult, publish_report
from outcomelens.schema import NAME, TARGET, VECTOR_COLUMN, get_row_key
from outcomelens.session import run_concurrently
from outcomelens.sources import files
from outcomelens.sources.inputs import read_companies, read_vectors
from outcomelens.sources.scratch import cached, materialize
from outcomelens.sources.tables import infer_table_format, write_table


def split_companies(
    spark: SparkSession,
    table: str,
    output: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> JobResult:
    """Write a stratified split of the labelled companies to ``companies/split=train`` and ``companies/split=test``."""
    split_df = with_stratified_holdout(
        labelled(read_companies(spark, table, [TARGET])), test_share, seed
    )
    return JobResult(_write_by_split(split_df, files.join(output, "companies")))


def train_model(
    spark: SparkSession,
    table: str,
    output: str,
    features: FeatureSet = BASELINE,
    *,
    vectors: str | None = None,
    baseline_metrics: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> JobResult:
    """Fit a model on a stratified split and evaluate it on the holdout set.

    Writes ``model``, ``feature_importance``, ``metrics.json`` and ``predictions``, whose ``split=test``
    partition contains the holdout predictions. For non-baseline models, also writes
    ``comparison.json``, with deltas if the ``baseline_metrics`` file exists. Text embeddings are read from
    the input table unless ``vectors`` points to a separate one.
    """
    vectors_df = read_vectors(spark, vectors)

    def evaluate(df: DataFrame, model: LinearModel) -> tuple[DataFrame, dict]:
        passthrough_columns = [
            column for column in ("has_external_match",) if column in features.columns
        ]
        scored_df = with_risk(df, model, vectors_df).select(
            *get_row_key(df),
            "true_label",
            *passthrough_columns,
            "is_test",
            "failure_probability",
            "predicted_label",
        )
        written_df = _write_by_split(scored_df, files.join(output, "predictions"))
        holdout_df = with_columns(
            written_df.filter("split = 'test'"), model_mode=string(features.mode)
        )
        return written_df.drop("split"), collect_metrics_documents(
            classification_metrics(holdout_df, ["model_mode"]), "model_mode"
        )

    with _load_labelled_inputs(spark, table, features, vectors_df) as companies:
        split_df = with_stratified_holdout(companies, test_share, seed)
        fit = fit_model(split_df.filter("NOT is_test"), features, vectors_df)
        (predictions, metrics_by_mode), _ = run_concurrently(
            spark,
            partial(evaluate, split_df, fit.model),
            partial(_save_model, spark, fit.model, output),
        )
    if features.mode != BASELINE.mode:
        baseline = (
            files.read_document(spark, baseline_metrics) if baseline_metrics else None
        )
        comparison_report = comparison(
            {BASELINE.mode: baseline, **metrics_by_mode}
            if baseline
            else metrics_by_mode
        )
        files.write_document(
            spark,
            files.join(output, "comparison.json"),
            {**comparison_report, **fit.summary()},
        )
    return publish_report(
        predictions,
        {**metrics_by_mode[features.mode], **fit.summary()},
        output,
        "metrics.json",
    )


def fit_final_model(
    spark: SparkSession,
    table: str,
    output: str,
    features: FeatureSet = BASELINE,
    *,
    vectors: str | None = None,
) -> JobResult:
    """Fit on all labelled companies, with no holdout; write ``model`` and its ``feature_importance``."""
    vectors_df = read_vectors(spark, vectors)
    with _load_labelled_inputs(spark, table, features, vectors_df) as companies:
        fit = fit_model(companies, features, vectors_df)
    return publish_report(_save_model(spark, fit.model, output), fit.summary(), output)


def cross_validate(
    spark: SparkSession,
    table: str,
    output: str,
    features: FeatureSet = BASELINE,
    *,
    vectors: str | None = None,
    folds: int = 5,
    seed: int = SEED,
) -> JobResult:
    """Run stratified k-fold cross-validation, fitting the model and feature statistics on the training folds only.

    Writes out-of-fold ``predictions``, and per-fold metrics to ``metrics.json``.
    """
    vectors_df = read_vectors(spark, vectors)

    def predict_out_of_fold(df: DataFrame, fold: int) -> DataFrame:
        model = fit_model(df.filter(f"fold_no != {fold}"), features, vectors_df).model
        scored_df = with_risk(df.filter(f"fold_no = {fold}"), model, vectors_df)
        return scored_df.select(
            *get_row_key(df), "true_label", "fold_no", "failure_probability"
        )

    with _load_labelled_inputs(spark, table, features, vectors_df) as companies:
        folds_df = with_folds(companies, folds, seed)
        scores = run_concurrently(
            spark,
            *(partial(predict_out_of_fold, folds_df, fold) for fold in range(folds)),
        )
        predictions = write_table(
            reduce(DataFrame.union, scores), files.join(output, "predictions")
        )
    metrics_by_fold = collect_metrics_documents(
        classification_metrics(predictions, ["fold_no"]), "fold_no"
    )
    return publish_report(
        predictions, {"folds": list(metrics_by_fold.values())}, output, "metrics.json"
    )


def compare_feature_sets(
    spark: SparkSession,
    table: str,
    external_companies: str,
    output: str,
    *,
    vectors: str | None = None,
    feature_sets: Mapping[str, FeatureSet] = FEATURE_SETS,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> JobResult:
    """Fit the baseline, enriched and text-vector models on one split; write ``metrics`` and ``comparison.json``."""
    split_df = with_stratified_holdout(
        labelled(read_companies(spark, table, [NAME, TARGET])), test_share, seed
    )
    vectors_df = read_vectors(spark, vectors)

    def fit_and_score_holdout(features: FeatureSet) -> DataFrame:
        df = split_df
        if "has_external_match" in features.columns:
            enriched_df = with_external_features(
                split_df, read_external_companies(spark, external_companies)
            )
            df = materialize(
                enriched_df.selectExpr(
                    *get_row_key(split_df), "true_label", "is_test", *features.columns
                )
            )
        fit = fit_model(df.filter("NOT is_test"), features, vectors_df)
        return with_risk(df.filter("is_test"), fit.model, vectors_df).selectExpr(
            f"{string(features.mode)} AS model_mode",
            f"{fit.train_count}L AS train_count",
            "true_label",
            "failure_probability",
        )

    scores = run_concurrently(
        spark,
        *(
            partial(fit_and_score_holdout, features)
            for features in feature_sets.values()
        ),
    )
    holdout_metrics = classification_metrics(
        reduce(DataFrame.union, scores), ["model_mode", "train_count"]
    )
    metrics = write_table(holdout_metrics, files.join(output, "metrics"))
    baseline_auc = (
        metrics.filter(f"model_mode = {string(BASELINE.mode)}")
        .selectExpr("max(roc_auc)")
        .scalar()
    )
    comparison_df = metrics.withColumn("baseline_auc", baseline_auc).selectExpr(
        "model_mode",
        "train_count",
        "row_count AS test_count",
        *METRICS.values(),
        "roc_auc - baseline_auc AS roc_auc_delta",
    )
    return publish_report(
        comparison_df,
        comparison(collect_metrics_documents(metrics, "model_mode")),
        output,
        "comparison.json",
    )


def _load_labelled_inputs(
    spark: SparkSession, table: str, features: FeatureSet, vectors: DataFrame | None
) -> AbstractContextManager[DataFrame]:
    """Load the training columns of the labelled companies, cached to avoid rescanning the source table.

    A Parquet table that supplies its own vectors is not cached: column pruning skips the vectors when they
    are not needed, and fitting already caches the ones it uses, so caching here would store them twice.
    """
    companies = labelled(read_companies(spark, table, [*features.columns, TARGET]))
    columns = [*get_row_key(companies), "true_label", *features.columns]
    if not features.vector_dimensions or vectors is not None:
        return cached(companies.select(*columns))
    df = with_vectors(companies).select(*columns, VECTOR_COLUMN)
    return nullcontext(df) if infer_table_format(table) == "parquet" else cached(df)


def _write_by_split(df: DataFrame, path: str) -> DataFrame:
    return write_table(
        with_columns(df, split="IF(is_test, 'test', 'train')"),
        path,
        partition_by="split",
    )


def _save_model(spark: SparkSession, model: LinearModel, output: str) -> DataFrame:
    model.save(spark, files.join(output, "model"))
    return write_table(
        model.coefficients(spark).coalesce(1), files.join(output, "feature_importance")
    )
