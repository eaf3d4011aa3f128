"""Queries that merge the external company datasets and join them to the labelled companies."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.operators import external
from outcomelens.plans import enrichment
from outcomelens.queries.folder import DataFolder
from outcomelens.schema import NAME
from outcomelens.sources.scratch import new_scratch_path


def merge_external_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the external datasets and deduplicate to one row per company."""
    source_path = DataFolder(spark, sf_dir).path("external_companies")
    return enrichment.merge_external_sources(
        spark, source_path, new_scratch_path(spark, "merge")
    ).table


def enrich_labeled_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each company with the founding year, funding, age, sector and region of its external match."""
    data = DataFolder(spark, sf_dir)
    result = enrichment.enrich_companies(
        spark,
        data.path("startup_profiles"),
        data.path("external_companies"),
        new_scratch_path(spark, "enrich"),
    )
    return result.table.select(
        "profile_id", NAME, "has_external_match", *external.BEST_RECORD_COLUMNS
    )


def refresh_external_table(
    spark: SparkSession, sf_dir: str, delivered_from: str = "2026-03-01"
) -> DataFrame:
    """Upsert records updated on or after ``delivered_from`` into a table built from the rest; report the changes."""
    records = DataFolder(spark, sf_dir).external_records()
    is_new = (records.updated_at >= delivered_from).eqNullSafe(True)
    target_path = new_scratch_path(spark, "refresh")
    enrichment.refresh_external_companies(spark, records.filter(~is_new), target_path)
    return enrichment.refresh_external_companies(
        spark, records.filter(is_new), target_path
    ).table.select(
        "name_key",
        "record_id",
        "external_funding_total_usd",
        "record_count",
        "previous_record_id",
        "change_type",
    )


def external_match_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the external match rate of labelled companies per sector, with matched and unmatched failure rates."""
    data = DataFolder(spark, sf_dir)
    return external.compute_match_coverage(data.profiles(), data.external_records())


def approx_external_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct company and duplicate counts, per external source and overall."""
    return external.estimate_duplicates(DataFolder(spark, sf_dir).external_records())
