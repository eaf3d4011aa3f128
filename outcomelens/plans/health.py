"""Data quality checks to run on a model-ready table before training."""

from pyspark.sql import SparkSession

from outcomelens.operators import profiling
from outcomelens.plans.result import JobResult, publish_report
from outcomelens.schema import MODEL_COLUMNS, NAME, OPERATING_NUMERIC_COLUMNS, TARGET
from outcomelens.session import run_concurrently
from outcomelens.sources import files
from outcomelens.sources.inputs import read_companies
from outcomelens.sources.tables import write_table

_MAX_SPARSE_COLUMNS_LISTED = 20
# Operating metrics that are rarely populated in public company datasets.
_SPARSE_COLUMNS = tuple(
    column
    for column in OPERATING_NUMERIC_COLUMNS
    if column not in ("founded_year", "funding_total_usd")
)


def check_health(spark: SparkSession, table: str, output: str) -> JobResult:
    """Write ``columns``, ``target_distribution``, ``preview`` and ``report.json``. Absent columns are skipped."""
    companies = read_companies(spark, table, [TARGET])
    column_health, _, _ = run_concurrently(
        spark,
        lambda: write_table(
            profiling.compute_column_health(companies), files.join(output, "columns")
        ),
        lambda: write_table(
            profiling.target_distribution(companies),
            files.join(output, "target_distribution"),
        ),
        lambda: write_table(
            profiling.preview(companies), files.join(output, "preview")
        ),
    )
    column_stats = {
        row.column_name: row for row in column_health.take(len(MODEL_COLUMNS))
    }
    numeric_stats = sorted(
        (c for c in column_stats.values() if c.column_role == "numeric"),
        key=lambda c: c.sparsity_rank,
    )
    report = {
        "rows": column_stats[TARGET].row_count,
        "columns": len(companies.columns),
        "absent_columns": [name for name in MODEL_COLUMNS if name not in column_stats],
        "duplicate_name_rows": (
            column_stats[NAME].duplicate_rows if NAME in column_stats else None
        ),
        "sparsest_numeric_columns": [
            {
                "column_name": c.column_name,
                "non_null_count": c.non_null_count,
                "missing_rate": c.missing_rate,
            }
            for c in numeric_stats[:_MAX_SPARSE_COLUMNS_LISTED]
        ],
        **{
            f"all_null_{role}_columns": sorted(
                name
                for name, c in column_stats.items()
                if c.all_null and c.column_role == role
            )
            for role in ("numeric", "categorical")
        },
        "operating_non_null_counts": {
            name: column_stats[name].non_null_count
            for name in _SPARSE_COLUMNS
            if name in column_stats
        },
    }
    return publish_report(column_health, report, output)
