"""Data quality and profiling queries for the company tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outcomelens.functions.sql import string
from outcomelens.operators import profiling
from outcomelens.plans.health import check_health
from outcomelens.queries.folder import DataFolder
from outcomelens.schema import TEXT_COLUMNS
from outcomelens.sources.scratch import new_scratch_path
from outcomelens.vocabulary import LEAKAGE_WORDS


def feature_health_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the role, missing values and sparsity of each column in the model-ready table."""
    return check_health(
        spark,
        DataFolder(spark, sf_dir).path("startup_profiles"),
        new_scratch_path(spark, "health"),
    ).table


def target_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count companies per label value, including missing and unexpected values."""
    return profiling.target_distribution(DataFolder(spark, sf_dir).profiles())


def text_leak_audit(
    spark: SparkSession, sf_dir: str, words: Sequence[str] = LEAKAGE_WORDS
) -> DataFrame:
    """Audit the raw and model-ready text columns for words that cause target leakage."""
    data = DataFolder(spark, sf_dir)

    def audit_table(table_name: str, columns: Sequence[str]) -> DataFrame:
        return profiling.audit_target_leakage(
            data.table(table_name), columns, words
        ).selectExpr(f"{string(table_name)} AS table_name", "*")

    return audit_table("raw_companies", ["description"]).union(
        audit_table("startup_profiles", TEXT_COLUMNS)
    )


def duplicate_profile_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate company names and flag those with conflicting labels."""
    return profiling.find_duplicate_names(DataFolder(spark, sf_dir).profiles())


def failure_rate_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the company count and failure rate for each sector, stage, region and business model."""
    return profiling.compute_category_failure_rates(
        DataFolder(spark, sf_dir).profiles()
    )


def approx_numeric_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the range, approximate quartiles and approximate distinct count of each numeric column."""
    return profiling.compute_approximate_profile(
        DataFolder(spark, sf_dir).profiles(spread=True)
    )
