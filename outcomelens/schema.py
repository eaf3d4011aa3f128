"""Column names, column groups and schemas for the tables shared between jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from outcomelens.errors import MissingColumnsError

AS_OF_YEAR = 2026
VECTOR_DIMENSIONS = 384
VECTOR_PREFIX = "emb_"

NAME = "startup_name"
TARGET = "failed_within_24_months"
VECTOR_COLUMN = "embedding"
CATEGORICAL_COLUMNS = ("sector", "stage", "region", "business_model")
TEXT_COLUMNS = ("description", "founder_bios", "recent_update")

# Numeric columns of a model-ready table, in schema order and grouped by usage.
OPERATING_NUMERIC_COLUMNS = (
    "founded_year",
    "team_size",
    "founder_count",
    "founder_experience_years",
    "has_technical_founder",
    "funding_total_usd",
    "monthly_burn_usd",
    "runway_months",
    "revenue_growth_pct",
    "customer_growth_pct",
    "churn_pct",
    "burn_multiple",
    "annual_revenue_run_rate",
)
TRACTION_NUMERIC_COLUMNS = (
    "funding_rounds",
    "milestones",
    "relationships",
    "avg_participants",
)
DERIVED_NUMERIC_COLUMNS = (
    "company_age_years",
    "funding_per_round_usd",
    "milestones_per_year",
    "years_to_first_funding",
    "years_to_last_funding",
)
FLAG_COLUMNS = (
    "has_vc",
    "has_angel",
    "has_rounda",
    "has_roundb",
    "has_roundc",
    "has_roundd",
    "is_top500",
)
COORDINATE_COLUMNS = ("latitude", "longitude")

NUMERIC_COLUMNS = (
    *OPERATING_NUMERIC_COLUMNS,
    *TRACTION_NUMERIC_COLUMNS,
    *DERIVED_NUMERIC_COLUMNS,
    *FLAG_COLUMNS,
    *COORDINATE_COLUMNS,
)
SOURCE_NUMERIC_COLUMNS = tuple(
    column for column in NUMERIC_COLUMNS if column not in DERIVED_NUMERIC_COLUMNS
)
BASELINE_NUMERIC_COLUMNS = (
    "funding_total_usd",
    *TRACTION_NUMERIC_COLUMNS,
    "funding_per_round_usd",
    *FLAG_COLUMNS,
    *COORDINATE_COLUMNS,
)

# A model-ready table has 40 columns, in this order: the 39 company fields, then the label.
COMPANY_FIELDS = (NAME, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, *TEXT_COLUMNS)
MODEL_COLUMNS = (*COMPANY_FIELDS, TARGET)

# Raw string columns used to build a model-ready row.
RAW_FIELDS = (
    NAME,
    *CATEGORICAL_COLUMNS,
    "location",
    "first_funding_at",
    "last_funding_at",
    *SOURCE_NUMERIC_COLUMNS,
)

# Stored model-ready tables capitalise the funding series letter; in-memory column names are all lowercase.
STORED_NAMES = {
    "has_rounda": "has_roundA",
    "has_roundb": "has_roundB",
    "has_roundc": "has_roundC",
    "has_roundd": "has_roundD",
}

EXTERNAL_NUMERIC_COLUMNS = (
    "external_founded_year",
    "external_funding_total_usd",
    "external_funding_rounds",
    "external_startup_age_years",
)
EXTERNAL_CATEGORICAL_COLUMNS = ("external_sector", "external_region")
EXTERNAL_FEATURES = (
    *EXTERNAL_NUMERIC_COLUMNS,
    "has_external_match",
    *EXTERNAL_CATEGORICAL_COLUMNS,
)

# Column types for model-ready tables stored in schemaless formats. Unlisted columns are strings.
DECLARED_TYPES = {
    **dict.fromkeys(("profile_id", "row_id", "file_id", "record_id"), "bigint"),
    **dict.fromkeys(("line_no", "has_external_match"), "int"),
    **dict.fromkeys((*NUMERIC_COLUMNS, *EXTERNAL_NUMERIC_COLUMNS, TARGET), "double"),
}

RAW_NUMERIC_COLUMNS = (
    "founded_year",
    "funding_total_usd",
    *TRACTION_NUMERIC_COLUMNS,
    *FLAG_COLUMNS,
    *COORDINATE_COLUMNS,
    "team_size",
)
RAW_COMPANIES_SCHEMA = (
    "row_id bigint, ingested_at timestamp_ntz, company_name string, category_code string, "
    "funding_round_code string, business_model string, state_code string, location string, status string, "
    "first_funding_at string, last_funding_at string, description string, "
    + ", ".join(f"{column} string" for column in RAW_NUMERIC_COLUMNS)
)
SCORE_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp_ntz, payload string"
HOLDOUT_PREDICTIONS_SCHEMA = (
    "profile_id bigint, run_name string, model_mode string, true_label int, "
    "failure_probability double, scored_at timestamp_ntz"
)
EXTERNAL_RECORD_TYPES = {
    "record_id": "bigint",
    "source_name": "string",
    "updated_at": "timestamp_ntz",
    "company_name": "string",
    "market": "string",
    "state_code": "string",
    "founded_year": "string",
    "funding_total_usd": "string",
    "funding_rounds": "string",
}

_ROW_KEYS = (("row_id",), ("profile_id",), ("file_id", "line_no"), ("request_id",))


def has_row_key(df: DataFrame) -> bool:
    """Return whether the DataFrame has a row key that ``get_row_key`` recognises."""
    return any(set(df.columns).issuperset(key) for key in _ROW_KEYS)


def get_row_key(df: DataFrame) -> list[str]:
    """Return the key columns that identify a row in a company or request table."""
    available_columns = set(df.columns)
    for key in _ROW_KEYS:
        if available_columns.issuperset(key):
            return list(key)
    raise MissingColumnsError([" or ".join(" + ".join(key) for key in _ROW_KEYS)])


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str = "the table"
) -> None:
    """Raise ``MissingColumnsError`` listing all missing columns, if any. Only the schema is inspected."""
    available_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column
        for column in dict.fromkeys(columns)
        if column.lower() not in available_columns
    ]
    if missing_columns:
        raise MissingColumnsError(missing_columns, description)
