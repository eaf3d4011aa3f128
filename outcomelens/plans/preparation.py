"""Jobs that transform raw company data into the model-ready table."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.errors import UnusableDataError
from outcomelens.functions.sql import aggregate, string, with_columns
from outcomelens.operators.companies import deduplicate_by_name, build_model_input
from outcomelens.operators.exports import IS_RECORD, Exports
from outcomelens.operators.joins import Lookup
from outcomelens.operators.labels import (
    IS_LABELLED,
    LABEL_COUNTS,
    is_outcome_stage,
    label_source,
    with_label,
)
from outcomelens.operators.profiling import leak_findings
from outcomelens.plans.result import (
    COMPANIES_TABLE,
    COMPANIES_CSV,
    JobResult,
    publish_report,
)
from outcomelens.schema import (
    AS_OF_YEAR,
    MODEL_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_FIELDS,
    STORED_NAMES,
    TARGET,
    TEXT_COLUMNS,
    get_row_key,
)
from outcomelens.session import run_concurrently
from outcomelens.sources import files
from outcomelens.sources.csv_files import CsvFiles
from outcomelens.sources.inputs import (
    extract_raw_records,
    read_export_lines,
    read_raw_companies,
)
from outcomelens.sources.tables import read_table, infer_table_format, write_table
from outcomelens.vocabulary import LABEL_COLUMNS, STATE_REGIONS, STATUS_LABELS


def prepare_companies(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    status_labels: Lookup = STATUS_LABELS,
    state_regions: Lookup = STATE_REGIONS,
    as_of_year: int = AS_OF_YEAR,
    keep_unknown_names: bool = False,
    multiline: bool = True,
    to_csv: bool = False,
) -> JobResult:
    """Label and deduplicate raw CSV or Parquet data, remove target leakage, and write ``companies``.

    Unlabelled rows are dropped before deduplication so they cannot displace a labelled row for the
    same company. Malformed CSV records go to ``quarantine``, and ``report.json`` accounts for every
    line. If ``multiline`` is false, a quoted value that spans lines is also malformed. If ``to_csv``
    is set, only the 40 model columns are written, as ``companies.csv``.
    """
    csv_files = (
        CsvFiles.read(spark, source, multiline=multiline)
        if infer_table_format(source) == "csv"
        else None
    )
    raw = (
        extract_raw_records(csv_files)
        if csv_files
        else read_raw_companies(spark, source)
    )
    source_column = label_source(raw)
    records = with_label(raw, status_labels, source_column)
    stage_leakage_sql = f"bool_or({IS_LABELLED} AND {is_outcome_stage('stage')})"
    label_counts = (
        aggregate(records, [], stage_leaks=stage_leakage_sql, **LABEL_COUNTS)
        .first()
        .asDict()
    )
    stage_dropped = bool(label_counts.pop("stage_leaks"))
    _require_labelled_rows(label_counts, source)

    labelled_records = records.filter(IS_LABELLED).selectExpr(
        *get_row_key(raw), *RAW_FIELDS, TARGET
    )
    deduplicated = deduplicate_by_name(
        labelled_records, keep_unknown=keep_unknown_names
    )
    model_input = build_model_input(
        deduplicated,
        state_regions,
        drop_stage=str(stage_dropped),
        as_of_year=as_of_year,
    )
    companies = (
        _write_companies(model_input.select(*MODEL_COLUMNS), output, COMPANIES_CSV)
        if to_csv
        else _write_companies(model_input, output)
    )
    report = {
        "label_source": source_column,
        "dropped_leaky_columns": [
            column for column in LABEL_COLUMNS if column in raw.columns
        ],
        "stage_dropped": stage_dropped,
        **_audit_prepared_companies(companies, label_counts),
    }
    if csv_files:
        write_table(csv_files.quarantined(), files.join(output, "quarantine"))
        report["lines"] = csv_files.line_counts()
    return publish_report(companies, report, output)


def prepare_exports(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    status_labels: Lookup = STATUS_LABELS,
    state_regions: Lookup = STATE_REGIONS,
    as_of_year: int = AS_OF_YEAR,
) -> JobResult:
    """Build one ``companies`` table from CSV exports with differing headers and label columns.

    Malformed lines go to ``quarantine``. The ``files`` table records each export's label source,
    any columns dropped for target leakage and, in ``problem``, the reason if it yielded no companies.
    """
    exports = Exports.of(read_export_lines(spark, source))
    problem_sql = """CASE
        WHEN label_source IS NULL THEN 'no_label_source'
        WHEN failed_count + survived_count = 0 THEN 'no_labelled_record'
    END"""
    malformed = (
        exports.cells()
        .filter("line_state = 'malformed'")
        .select("file_id", "line_no", "line_text")
    )
    file_report, quarantine = run_concurrently(
        spark,
        lambda: write_table(
            _with_file_paths(
                with_columns(exports.label_report(status_labels), problem=problem_sql),
                exports,
            ),
            files.join(output, "files"),
        ),
        lambda: write_table(malformed, files.join(output, "quarantine")),
    )
    file_count_exprs = {
        "files": "count(*)",
        "files_without_label_source": "count_if(problem = 'no_label_source')",
        "files_without_labelled_record": "count_if(problem = 'no_labelled_record')",
        "files_with_stage_dropped": "count_if(stage_dropped)",
    }
    totals = aggregate(
        file_report,
        [],
        **file_count_exprs,
        **{name: f"coalesce(sum({name}), 0)" for name in LABEL_COUNTS},
    ).first()
    label_counts = {name: totals[name] for name in LABEL_COUNTS}
    _require_labelled_rows(label_counts, source)

    records = deduplicate_by_name(exports.labelled_records(file_report, status_labels))
    companies = _write_companies(
        build_model_input(
            records, state_regions, drop_stage="stage_dropped", as_of_year=as_of_year
        ),
        output,
    )
    audit, malformed_count = run_concurrently(
        spark,
        lambda: _audit_prepared_companies(companies, label_counts),
        quarantine.count,
    )
    report = {
        **{name: totals[name] for name in file_count_exprs},
        "malformed_lines": malformed_count,
        **audit,
    }
    return publish_report(companies, report, output)


def ingest_exports(spark: SparkSession, source: str, output: str) -> JobResult:
    """Parse CSV exports into fields in a single pass.

    Records are written to ``lines/kind=record``, malformed lines with their raw text to
    ``lines/kind=quarantine``, and the line numbers of blank lines to ``lines/kind=blank``.
    """
    lines = with_columns(
        Exports.of(read_export_lines(spark, source)).cells(),
        line_text="IF(line_state = 'malformed', line_text, NULL)",
        kind=f"CASE WHEN {IS_RECORD} THEN 'record' WHEN line_state = 'blank' THEN 'blank' ELSE 'quarantine' END",
    )
    return JobResult(
        write_table(lines, files.join(output, "lines"), partition_by="kind")
    )


def convert_table(spark: SparkSession, source: str, destination: str) -> JobResult:
    """Convert a model-ready table to the format given by the destination's extension, and read it back.

    A CSV round trip is lossless, except that empty strings and NaN are read back as null.
    """
    write_table(read_table(spark, source, spread=True), destination)
    return JobResult(read_table(spark, destination))


def _with_file_paths(file_report: DataFrame, exports: Exports) -> DataFrame:
    if "file_path" not in exports.lines.columns:
        return file_report
    return file_report.join(
        exports.lines.filter("line_no = 0").select("file_id", "file_path"),
        "file_id",
        "left",
    )


def _require_labelled_rows(label_counts: dict[str, int], source: str) -> None:
    if not label_counts["failed_count"] + label_counts["survived_count"]:
        raise UnusableDataError(
            f"No row of {source} has a label; check its label column against the status words"
        )


def _write_companies(
    companies: DataFrame, output: str, table_name: str = COMPANIES_TABLE
) -> DataFrame:
    written = write_table(
        companies.withColumnsRenamed(STORED_NAMES), files.join(output, table_name)
    )
    return written.toDF(*companies.columns)


def _audit_prepared_companies(companies: DataFrame, raw_counts: dict[str, int]) -> dict:
    """Audit the written table in one pass: label counts, target leakage in text, and all-null numeric columns."""
    all_null_columns_sql = ", ".join(
        f"IF(count({column}) = 0, {string(column)}, NULL)" for column in NUMERIC_COLUMNS
    )
    stats = aggregate(
        companies,
        [],
        texts=f"array({', '.join(map(leak_findings, TEXT_COLUMNS))})",
        empty=f"array_compact(array({all_null_columns_sql}))",
        **LABEL_COUNTS,
    ).first()
    count_columns = ("failed_count", "survived_count")
    return {
        "rows": sum(stats[name] for name in count_columns),
        "labels_before_filter": raw_counts,
        "labels_after_filter": {name: raw_counts[name] for name in count_columns},
        "labels_written": {name: stats[name] for name in count_columns},
        "duplicates_removed": sum(
            raw_counts[name] - stats[name] for name in count_columns
        ),
        "text_audit": [finding.asDict() for finding in stats.texts],
        "all_null_numeric_columns": stats.empty,
    }
