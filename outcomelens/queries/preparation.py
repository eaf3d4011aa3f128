"""End-to-end and per-step preparation queries for raw company data and CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.functions.text import first_non_blank_or_unknown
from outcomelens.operators import companies, exports, labels, profiling
from outcomelens.plans import preparation
from outcomelens.queries.folder import DataFolder
from outcomelens.schema import (
    AS_OF_YEAR,
    DERIVED_NUMERIC_COLUMNS,
    NAME,
    RAW_NUMERIC_COLUMNS,
    TARGET,
    TEXT_COLUMNS,
)
from outcomelens.sources import files
from outcomelens.sources.scratch import new_scratch_path


def prepare_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the model-ready table from raw companies: labelled, deduplicated and free of target leakage."""
    data = DataFolder(spark, sf_dir)
    return preparation.prepare_companies(
        spark,
        data.path("raw_companies"),
        new_scratch_path(spark, "prepare"),
        **data.lookups(),
    ).table


def failure_rate_by_sector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and failure rate of distinct labelled companies per sector in the raw data."""
    data = DataFolder(spark, sf_dir)
    labelled_df = labels.with_label(data.raw_companies(), data.status_labels()).filter(
        labels.IS_LABELLED
    )
    deduplicated_df = companies.deduplicate_by_name(
        labelled_df.select("row_id", NAME, "sector", TARGET)
    )
    return aggregate(
        with_columns(deduplicated_df, sector=first_non_blank_or_unknown("sector")),
        ["sector"],
        company_count="count(*)",
        failed_count=labels.LABEL_COUNTS["failed_count"],
        failure_rate=f"avg({TARGET})",
    )


def derive_failure_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw row's failure label, or the reason it is unlabelled."""
    data = DataFolder(spark, sf_dir)
    return labels.classify_label_states(
        data.table("raw_companies"), data.status_labels()
    )


def top_raw_status_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent raw statuses with their labels, for validating the mapping."""
    data = DataFolder(spark, sf_dir)
    return labels.get_top_statuses(data.table("raw_companies"), data.status_labels())


def label_funnel_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows by label before filtering, after the label filter and after deduplication."""
    data = DataFolder(spark, sf_dir)
    return labels.compute_label_funnel(data.raw_companies(), data.status_labels())


def numeric_coercion_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report successful and failed safe casts for each raw numeric column."""
    return profiling.build_coercion_report(
        DataFolder(spark, sf_dir).table("raw_companies", spread=True),
        RAW_NUMERIC_COLUMNS,
    )


def resolve_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw row's region and whether it was derived from the state or the location."""
    data = DataFolder(spark, sf_dir)
    return companies.with_region(data.raw_companies(), data.state_regions()).select(
        "row_id", "region", "region_source"
    )


def derive_funding_features(
    spark: SparkSession, sf_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Derive company age, funding per round, milestones per year and years to funding for each raw row."""
    return companies.with_numeric_features(
        DataFolder(spark, sf_dir).raw_companies(), as_of_year
    ).select("row_id", *DERIVED_NUMERIC_COLUMNS)


def build_neutral_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate three templated text fields for each raw row, free of target leakage."""
    features_df = companies.with_numeric_features(
        DataFolder(spark, sf_dir).raw_companies()
    )
    return companies.with_neutral_texts(features_df).select("row_id", *TEXT_COLUMNS)


def keep_first_company_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first raw row per company name, with a summary of the dropped duplicates."""
    return companies.summarize_duplicates(DataFolder(spark, sf_dir).raw_companies())


def prepare_csv_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine all CSV exports into one model-ready table and return its lineage and main columns."""
    data = DataFolder(spark, sf_dir)
    result = preparation.prepare_exports(
        spark,
        data.path("export_lines"),
        new_scratch_path(spark, "exports"),
        **data.lookups(),
    )
    return result.table.select(
        "file_id",
        "line_no",
        NAME,
        "sector",
        "funding_total_usd",
        "funding_rounds",
        TARGET,
    )


def read_csv_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse CSV export lines into cells, flagging blank and malformed lines."""
    result = preparation.ingest_exports(
        spark,
        DataFolder(spark, sf_dir).path("export_lines"),
        new_scratch_path(spark, "lines"),
    )
    return result.table.select("file_id", "line_no", "line_state", "cells")


def csv_header_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each export header to its normalized and canonical names, flagging collisions."""
    return exports.build_header_mapping(DataFolder(spark, sf_dir).table("export_lines"))


def csv_required_columns_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each export for the columns required by baseline training and list any that are missing."""
    return exports.Exports.of(
        DataFolder(spark, sf_dir).export_lines()
    ).missing_columns()


def csv_label_and_leak_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each export's label column, label counts and columns to drop for target leakage."""
    data = DataFolder(spark, sf_dir)
    return exports.Exports.of(data.export_lines()).label_report(data.status_labels())


def model_table_csv_handoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the model-ready table to CSV and read it back."""
    output_path = files.join(new_scratch_path(spark, "handoff"), "companies.csv")
    return preparation.convert_table(
        spark, DataFolder(spark, sf_dir).path("startup_profiles"), output_path
    ).table
