"""Job result type and report publishing."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from outcomelens.sources import files

# Output subdirectory where a job writes the company table for downstream jobs.
COMPANIES_TABLE = "companies"
COMPANIES_CSV = "companies.csv"

_LOG = logging.getLogger("outcomelens")


@dataclass(frozen=True)
class JobResult:
    """A job's main output table, read back from storage, and its report."""

    table: DataFrame
    report: dict = field(default_factory=dict)


def publish_report(
    df: DataFrame, report: dict, output: str, filename: str = "report.json"
) -> JobResult:
    """Write the report to the output directory, log it and return the job result."""
    files.write_document(df.sparkSession, files.join(output, filename), report)
    _LOG.info("%s: %s", files.join(output, filename), report)
    return JobResult(df, report)
