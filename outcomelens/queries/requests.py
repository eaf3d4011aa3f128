"""Queries that parse, score and monitor JSON scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.functions.risk import probability
from outcomelens.modeling import serving
from outcomelens.modeling.drift import compute_monthly_drift
from outcomelens.modeling.feature_sets import BASELINE, ENRICHED
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.operators.labels import labelled
from outcomelens.operators.requests import compute_field_quality, parse_valid_requests
from outcomelens.operators.rules import (
    RULE_CATEGORICAL_COLUMNS,
    RULE_NUMERIC_COLUMNS,
    with_reasons,
)
from outcomelens.plans.enrichment import enrich_companies, read_external_companies
from outcomelens.plans.result import COMPANIES_TABLE
from outcomelens.plans.runs import run_prediction
from outcomelens.plans.scoring import normalize_requests, score_requests
from outcomelens.plans.training import fit_final_model
from outcomelens.queries.folder import DataFolder
from outcomelens.schema import NAME
from outcomelens.sources import files
from outcomelens.sources.scratch import new_scratch_path
from outcomelens.sources.tables import write_table

_UNROUNDED_PROBABILITY = f"{probability('log_odds')} AS failure_probability"
_EXPLANATION_COLUMNS = ("base_value", "top_contributors")


def normalize_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each request to the baseline model's input schema."""
    return normalize_requests(
        spark,
        DataFolder(spark, sf_dir).path("score_requests"),
        new_scratch_path(spark, "requests"),
    ).table


def request_field_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how often each request field is missing or unparseable and falls back to a default."""
    return compute_field_quality(DataFolder(spark, sf_dir).requests())


def score_requests_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score valid requests with the saved baseline model, including risk bands and reason codes."""
    data = DataFolder(spark, sf_dir)
    result = score_requests(
        spark,
        data.path("score_requests"),
        data.model(),
        new_scratch_path(spark, "predictions"),
    )
    return result.table.drop("log_odds", "input_summary")


def score_requests_embedding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score valid requests with the saved embedding model, including risk bands."""
    data = DataFolder(spark, sf_dir)
    model = data.model("embedding")
    encoder = data.encoder()
    result = score_requests(
        spark,
        data.path("score_requests"),
        model,
        new_scratch_path(spark, "predictions"),
        encoder=encoder,
    )
    return result.table.select("request_id", *serving.PREDICTION_COLUMNS, "risk_band")


def serve_enriched_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, save and reload the enriched model, then enrich and score valid requests with explanations."""
    data = DataFolder(spark, sf_dir)
    output_dir = new_scratch_path(spark, "enriched-service")
    external_path, enrichment_dir, training_dir = (
        files.join(output_dir, step) for step in ("external", "enrich", "train")
    )
    external_df = write_table(
        read_external_companies(spark, data.path("external_companies")), external_path
    )
    enrich_companies(
        spark, data.path("startup_profiles"), external_path, enrichment_dir
    )
    fit_final_model(
        spark, files.join(enrichment_dir, COMPANIES_TABLE), training_dir, ENRICHED
    )
    model = LinearModel.load(spark, files.join(training_dir, "model"))
    result = score_requests(
        spark,
        data.path("score_requests"),
        model,
        files.join(output_dir, "serve"),
        external=external_df,
        explain=True,
    )
    return result.table.selectExpr(
        "request_id",
        "has_external_match",
        "record_id",
        "log_odds",
        _UNROUNDED_PROBABILITY,
        "risk_band",
        *_EXPLANATION_COLUMNS,
    )


def predict_unlabelled_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare the raw data as CSV, train on it, then score unlabelled companies with reason codes."""
    data = DataFolder(spark, sf_dir)
    result = run_prediction(
        spark,
        data.path("raw_companies"),
        new_scratch_path(spark, "prediction-run"),
        **data.lookups(),
    )
    input_exprs = (
        f"string(parse_json(input_summary.{name})) AS {name}"
        for name in ("sector", "stage", "region")
    )
    return result.table.selectExpr(
        "request_id AS row_id",
        NAME,
        *input_exprs,
        _UNROUNDED_PROBABILITY,
        "predicted_label",
        "risk_band",
        *serving.REASON_COLUMNS,
    )


def request_feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly drift between requests and labelled companies for each baseline feature."""
    data = DataFolder(spark, sf_dir)
    return compute_monthly_drift(
        data.requests(),
        labelled(data.profiles()),
        BASELINE.numbers,
        BASELINE.categories,
    )


def request_risk_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first four risk factors and the total risk factor count for each valid request."""
    return _get_request_reasons(spark, sf_dir).select(
        "request_id", "top_risk_factors", "risk_count"
    )


def request_strengths_and_advice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first four positive signals, total signal count and recommendations for each valid request."""
    return _get_request_reasons(spark, sf_dir).select(
        "request_id", "positive_signals", "signal_count", "recommendations"
    )


def train_serve_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requests whose baseline score depends on zero-filling missing values at serving time."""
    data = DataFolder(spark, sf_dir)
    return serving.compute_serving_skew(data.requests(), data.model())


def unseen_request_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find request categories that the saved baseline model ignores because they were unseen in training."""
    data = DataFolder(spark, sf_dir)
    return serving.find_unseen_categories(data.requests(), data.model())


def _get_request_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_reasons(
        parse_valid_requests(
            DataFolder(spark, sf_dir).requests(),
            RULE_NUMERIC_COLUMNS,
            RULE_CATEGORICAL_COLUMNS,
        )
    )
