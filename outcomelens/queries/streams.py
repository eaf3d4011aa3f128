"""Queries that run a streaming job over the currently available data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.plans.enrichment import read_external_companies
from outcomelens.queries.folder import DataFolder
from outcomelens.schema import NAME, TARGET
from outcomelens.sources.scratch import new_scratch_path
from outcomelens.streaming import holdouts, raw_feed, requests
from outcomelens.streaming.runner import FileStreamSource


def stream_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each valid request exactly once with the saved baseline model."""
    data = DataFolder(spark, sf_dir)
    source = FileStreamSource(data.path("score_requests"))
    return requests.score_arrivals(
        spark, source, data.model(), new_scratch_path(spark, "score-stream")
    ).read()


def stream_daily_risk_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests per day and risk band, including late and invalid requests."""
    data = DataFolder(spark, sf_dir)
    source = FileStreamSource(data.path("score_requests"))
    return requests.count_daily_bands(
        spark, source, data.model(), new_scratch_path(spark, "band-stream")
    ).read()


def stream_latest_company_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's latest score and whether its risk band rose since the previous request."""
    data = DataFolder(spark, sf_dir)
    source = FileStreamSource(data.path("score_requests"))
    latest_risk_table = requests.watch_companies(
        spark, source, data.model(), new_scratch_path(spark, "watch-stream")
    )
    return latest_risk_table.read().drop("previous_request")


def stream_enrich_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each valid request with its company's external features."""
    data = DataFolder(spark, sf_dir)
    source = FileStreamSource(data.path("score_requests"))
    external_df = read_external_companies(spark, data.path("external_companies"))
    enriched_table = requests.enrich_arrivals(
        spark, source, external_df, new_scratch_path(spark, "enrich-stream")
    )
    return enriched_table.read().drop("requested_at", NAME)


def stream_prepare_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label and deduplicate companies from the raw feed and return their main columns."""
    data = DataFolder(spark, sf_dir)
    source = FileStreamSource(data.path("raw_companies"))
    output_dir = new_scratch_path(spark, "prepare-stream")
    companies_table = raw_feed.prepare_arrivals(
        spark, source, output_dir, status_labels=data.status_labels()
    )
    funding_columns = ("funding_total_usd", "funding_rounds", "funding_per_round_usd")
    return companies_table.read().select(
        NAME,
        "row_id",
        "sector",
        *funding_columns,
        "company_age_years",
        TARGET,
        "labelled_rows"
    )


def stream_raw_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily data quality metrics for the raw feed."""
    data = DataFolder(spark, sf_dir)
    source = FileStreamSource(data.path("raw_companies"))
    output_dir = new_scratch_path(spark, "feed-stream")
    return raw_feed.monitor_feed(
        spark, source, output_dir, status_labels=data.status_labels()
    ).read()


def stream_holdout_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confusion matrix counts and classification metrics per run and model."""
    source = FileStreamSource(DataFolder(spark, sf_dir).path("test_predictions"))
    return holdouts.track_metrics(
        spark, source, new_scratch_path(spark, "metric-stream")
    ).read()
