"""Queries that score the company table with the saved models and risk rules."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.modeling import portfolio
from outcomelens.modeling.features import with_named_features
from outcomelens.modeling.scoring import with_risk
from outcomelens.operators.rules import compute_rule_outcomes
from outcomelens.plans.scoring import score_companies
from outcomelens.queries.folder import DataFolder
from outcomelens.sources.scratch import new_scratch_path


def score_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each company's score, predicted label and risk band with the saved baseline model."""
    data = DataFolder(spark, sf_dir)
    return score_companies(
        spark,
        data.path("startup_profiles"),
        data.model(),
        new_scratch_path(spark, "scores"),
    ).table


def score_profiles_with_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each company with the saved embedding model and report the contribution of the text features."""
    data = DataFolder(spark, sf_dir)
    profiles_path = data.path("startup_profiles")
    vectors_path = data.path("profile_vectors")
    return score_companies(
        spark,
        profiles_path,
        data.model("embedding"),
        new_scratch_path(spark, "scores"),
        vectors=vectors_path,
    ).table


def transform_named_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's feature values for the saved baseline model, with feature names in column metadata."""
    data = DataFolder(spark, sf_dir)
    return with_named_features(data.profiles(spread=True), data.model()).select(
        "profile_id", "feature_values", "active_categories"
    )


def risk_rule_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and failure rate of labelled companies flagged by each risk rule."""
    return compute_rule_outcomes(DataFolder(spark, sf_dir).profiles())


def due_diligence_shortlist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-risk companies per sector that have not failed, each with its main risk driver."""
    data = DataFolder(spark, sf_dir)
    return portfolio.get_riskiest_per_sector(data.profiles(), data.model())


def portfolio_risk_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate predicted risk and funding at risk by sector and stage, with rollup totals."""
    data = DataFolder(spark, sf_dir)
    return portfolio.summarize_risk(with_risk(data.profiles(), data.model()))
