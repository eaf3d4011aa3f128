"""Queries that explain the scores of the saved models using SHAP values."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.modeling import attribution
from outcomelens.modeling.attribution import CHART_ENTRIES, Explainer
from outcomelens.modeling.serving import explain_requests
from outcomelens.operators.splits import SAMPLE_SIZE, SEED, uniform_sample
from outcomelens.operators.vectors import with_vectors
from outcomelens.plans.explanation import explain_companies
from outcomelens.queries.folder import DataFolder
from outcomelens.schema import NAME, TARGET
from outcomelens.session import run_concurrently
from outcomelens.sources.scratch import materialize, new_scratch_path
from outcomelens.sources.tables import write_table


def explain_baseline_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's baseline model score with its top ten contributions by magnitude."""
    data = DataFolder(spark, sf_dir)
    return explain_companies(
        spark,
        data.path("startup_profiles"),
        data.model(),
        new_scratch_path(spark, "explain"),
    ).table


def explain_embedding_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's embedding model score with its top ten contributions by magnitude."""
    data = DataFolder(spark, sf_dir)
    profiles_path = data.path("startup_profiles")
    vectors_path = data.path("profile_vectors")
    return explain_companies(
        spark,
        profiles_path,
        data.model("embedding"),
        new_scratch_path(spark, "explain"),
        vectors=vectors_path,
    ).table


def explanation_sample(
    spark: SparkSession, sf_dir: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return the deterministic uniform sample of companies used as SHAP background and chart data."""
    profiles = DataFolder(spark, sf_dir).profiles().select("profile_id", NAME, TARGET)
    return uniform_sample(profiles, size, seed)


def sample_contribution_points(
    spark: SparkSession, sf_dir: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return beeswarm chart data: the sample's contributions for its 15 most important baseline features.

    The sample is also used as the background dataset, so the chart needs only one table scan.
    """
    data = DataFolder(spark, sf_dir)
    model = data.model()
    sample = materialize(
        uniform_sample(
            data.profiles().select("profile_id", *model.columns()), size, seed
        )
    )
    explainer = Explainer.against(sample, model)
    return explainer.contributions(
        sample, attribution.get_top_features(explainer.importance(sample))
    )


def feature_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return baseline model contributions in long format, one row per company and feature."""
    profiles, explainer = _build_baseline_explainer(spark, sf_dir)
    return write_table(
        explainer.contributions(profiles), new_scratch_path(spark, "contributions")
    )


def global_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the features of both saved models by mean absolute contribution, capped at the chart's entry limit."""
    data = DataFolder(spark, sf_dir)

    def build_chart_data(mode: str, companies: DataFrame) -> DataFrame:
        model = data.model(mode)
        return attribution.importance_chart(
            attribution.compute_self_background_importance(companies, model), model
        )

    baseline_df, embedding_df = run_concurrently(
        spark,
        lambda: build_chart_data("baseline", data.profiles()),
        lambda: build_chart_data(
            "embedding",
            with_vectors(data.profiles(spread=True), data.table("profile_vectors")),
        ),
    )
    return baseline_df.union(embedding_df)


def contribution_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of contributions across companies for the 15 most important baseline features."""
    profiles, explainer = _build_baseline_explainer(spark, sf_dir)
    return explainer.distribution(
        profiles, attribution.get_top_features(explainer.importance(profiles))
    )


def contribution_waterfall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ordered waterfall steps from the mean baseline score to each company's score."""
    profiles, explainer = _build_baseline_explainer(spark, sf_dir)
    return explainer.waterfall(explainer.with_ranked(profiles, CHART_ENTRIES))


def importance_by_source_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the source columns and the text embedding by importance for each saved model."""
    data = DataFolder(spark, sf_dir)
    profiles = data.profiles()
    baseline_df, embedding_df = run_concurrently(
        spark,
        lambda: attribution.compute_source_importance(profiles, data.model("baseline")),
        lambda: attribution.compute_source_importance(
            profiles, data.model("embedding"), data.table("profile_vectors")
        ),
    )
    return baseline_df.union(embedding_df)


def explain_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the features that raise or lower each request's baseline risk, with company profiles as background."""
    data = DataFolder(spark, sf_dir)
    return explain_requests(
        data.requests(), Explainer.against(data.profiles(), data.model())
    )


def _build_baseline_explainer(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, Explainer]:
    data = DataFolder(spark, sf_dir)
    return data.profiles(spread=True), Explainer.against(data.profiles(), data.model())
