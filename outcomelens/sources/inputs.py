"""Readers for job inputs. Row IDs are assigned in source order when the files have none."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from outcomelens.errors import UnusableDataError
from outcomelens.functions.csv_fields import normalize_null
from outcomelens.functions.sql import string
from outcomelens.functions.text import is_blank
from outcomelens.operators.columns import canonicalize_columns, normalize_column_names
from outcomelens.operators.joins import Lookup, as_lookup
from outcomelens.schema import (
    EXTERNAL_RECORD_TYPES,
    NAME,
    VECTOR_COLUMN,
    require_columns,
)
from outcomelens.sources import files
from outcomelens.sources.csv_files import CsvFiles
from outcomelens.sources.source_order import with_source_order
from outcomelens.sources.tables import read_table, infer_table_format
from outcomelens.sources.versioned import VersionedTable
from outcomelens.vocabulary import COLUMN_ALIASES

_EXTERNAL_ALIASES = {
    "company_name": COLUMN_ALIASES["startup_name"],
    "market": COLUMN_ALIASES["sector"],
    "state_code": COLUMN_ALIASES["region"],
}


def read_raw_companies(spark: SparkSession, location: str) -> DataFrame:
    """Read raw company data with any header style into canonically named string columns plus a ``row_id``.

    CSV files must share one header and contain no malformed records. Use ``read_export_lines`` for
    files with differing headers, and ``extract_raw_records`` when quarantining malformed records.
    """
    if infer_table_format(location) != "csv":
        return canonicalize_columns(read_companies(spark, location))
    parsed_csv = CsvFiles.read(spark, location)
    parsed_csv.require_intact()
    return extract_raw_records(parsed_csv)


def extract_raw_records(parsed_csv: CsvFiles) -> DataFrame:
    """Return the valid CSV records in the same format as ``read_raw_companies``."""
    field_exprs = (
        normalize_null(f"get(fields, {index})")
        for index in range(len(parsed_csv.header))
    )
    return canonicalize_columns(
        parsed_csv.records()
        .selectExpr("row_id", *field_exprs)
        .toDF("row_id", *parsed_csv.header)
    )


def read_companies(
    spark: SparkSession,
    location: str,
    required_columns: Iterable[str] = (),
    *,
    spread: bool = False,
) -> DataFrame:
    """Read a company table with a row key, using the latest snapshot if a streaming job maintains it."""
    versioned_table = VersionedTable(spark, location, [NAME])
    if versioned_table.next_version():
        snapshot_df = versioned_table.read()
        require_columns(snapshot_df, required_columns, str(location))
        return snapshot_df
    return read_table(spark, location, required_columns, spread=spread, keyed=True)


def read_vectors(spark: SparkSession, location: str | None) -> DataFrame | None:
    """Read a table of row keys and text embeddings, or return None if no location is given."""
    return read_table(spark, location, [VECTOR_COLUMN]) if location else None


def read_export_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV exports as ``file_id``, ``line_no`` and ``line_text``, from raw files or a table with those columns."""
    if infer_table_format(location) != "csv":
        return read_table(
            spark, location, ("file_id", "line_no", "line_text"), spread=True
        )
    files.require_exists(spark, location, "CSV exports")
    return with_source_order(spark.read.text(str(location))).selectExpr(
        "file_id", "line_no", "value AS line_text", "file_path"
    )


def read_external_records(
    spark: SparkSession, locations: str | Sequence[str]
) -> DataFrame:
    """Read one or more external datasets, cast them to a common schema and union them.

    Each must have a company name column and a globally unique ``record_id``. Other columns are
    optional, and ``source_name`` defaults to the dataset's location.
    """

    def read_and_align_schema(location: str) -> DataFrame:
        source_df = normalize_column_names(
            read_table(spark, location, ["record_id"], spread=True)
        )
        column_exprs = {"source_name": string(str(location))}
        for column in EXTERNAL_RECORD_TYPES:
            matching_columns = [
                name
                for name in (column, *_EXTERNAL_ALIASES.get(column, ()))
                if name in source_df.columns
            ]
            column_exprs.update(
                {column: matching_columns[0]} if matching_columns else {}
            )
        if "company_name" not in column_exprs:
            raise UnusableDataError(f"{location} has no column with company names")
        return source_df.selectExpr(
            *(
                f"CAST({column_exprs.get(column, 'NULL')} AS {data_type}) AS {column}"
                for column, data_type in EXTERNAL_RECORD_TYPES.items()
            )
        )

    return reduce(
        DataFrame.union,
        map(
            read_and_align_schema,
            [locations] if isinstance(locations, str) else locations,
        ),
    )


def read_requests(
    spark: SparkSession, location: str, *, id_field: str | None = None
) -> DataFrame:
    """Read scoring requests as ``request_id``, ``requested_at`` and ``payload``.

    Accepts a table with those columns, ``.jsonl`` files (one record per line) or ``.json`` files (one per file).
    JSON records are numbered in source order unless ``id_field`` names the field that holds their IDs.
    In that case, a record without a valid ID gets a negative one derived from a hash of its payload.
    """
    if infer_table_format(location) != "json":
        return read_table(
            spark, location, ("request_id", "requested_at", "payload"), spread=True
        )
    files.require_exists(spark, location, "scoring records")
    raw_df = spark.read.text(
        str(location),
        wholetext=".jsonl" not in str(location).rstrip("/").rpartition("/")[2],
    )
    requests_df = raw_df.filter(f"NOT {is_blank('value')}").selectExpr(
        "value AS payload",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS requested_at",
    )
    if id_field:
        payload_id_expr = (
            f"try_cast(get_json_object(payload, {string(f'$.{id_field}')}) AS bigint)"
        )
        fallback_id_expr = "-1 - shiftrightunsigned(xxhash64(payload), 1)"
        return requests_df.selectExpr(
            f"coalesce({payload_id_expr}, {fallback_id_expr}) AS request_id",
            "requested_at",
            "payload",
        )
    return with_source_order(requests_df).selectExpr(
        "row_id AS request_id", "requested_at", "payload"
    )


def read_status_labels(spark: SparkSession, location: str) -> Lookup:
    """Read the lookup table that maps ``status_word`` to ``failure_label``."""
    return _read_lookup(spark, location, "status_word", "failure_label")


def read_state_regions(spark: SparkSession, location: str) -> Lookup:
    """Read the lookup table that maps ``state_code`` to ``region``."""
    return _read_lookup(spark, location, "state_code", "region")


def _read_lookup(
    spark: SparkSession, location: str, key_column: str, value_column: str
) -> Lookup:
    return as_lookup(
        read_table(spark, location, (key_column, value_column)).select(
            key_column, value_column
        )
    )
