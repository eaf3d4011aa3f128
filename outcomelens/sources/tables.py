"""Read and write typed tables as Parquet, CSV or JSON Lines, inferring the format from the path suffix."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outcomelens.functions.sql import identifier, with_columns
from outcomelens.schema import (
    DECLARED_TYPES,
    STORED_NAMES,
    has_row_key,
    require_columns,
)
from outcomelens.sources import files
from outcomelens.sources.csv_files import CsvFiles
from outcomelens.sources.source_order import with_source_order

# Quoting every value and pinning the line separator lets any text round-trip, including carriage returns.
_CSV_DIALECT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        **_CSV_DIALECT,
        "quoteAll": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Most readers cannot split multiline CSV files, so keep each file small.
        "maxRecordsPerFile": 250_000,
    },
}
# Always overwrite all partitions and write a _SUCCESS marker, regardless of cluster defaults.
_COMMIT_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {**_CSV_DIALECT, "multiLine": True, "enforceSchema": False},
}

# Thresholds for repartitioning an input into more partitions than it has files.
_FEW_FILES_THRESHOLD = 4
_MIN_PARTITION_BYTES = 64 * 1024
_MAX_UNSPLIT_BYTES = 16 * 1024 * 1024
_MAX_REPARTITION_BYTES = 512 * 1024 * 1024


def infer_table_format(location: str) -> str:
    """Return 'csv' or 'json' based on the path suffix, defaulting to 'parquet'."""
    suffix = str(location).rstrip("/").lower().removesuffix(".gz").rpartition(".")[2]
    return {"csv": "csv", "json": "json", "jsonl": "json"}.get(suffix, "parquet")


def read_table(
    spark: SparkSession,
    location: str,
    required: Iterable[str] = (),
    *,
    spread: bool = False,
    keyed: bool = False,
) -> DataFrame:
    """Read a table, raising if it or any ``required`` column is missing, or if a CSV record is malformed.

    CSV columns are cast to their declared types by name, without schema inference. ``spread`` is for
    jobs with expensive per-row work: it repartitions an input of a few small files so that cores
    do not sit idle. Large tables are never repartitioned. If ``keyed`` is set, a table
    without a row key gets a ``row_id`` in source order.
    """
    files.require_exists(spark, location, "table")
    if infer_table_format(location) == "csv":
        table = _read_csv(spark, location, keyed)
    else:
        table = spark.read.load(str(location), infer_table_format(location))
        if keyed and not has_row_key(table):
            table = with_source_order(table).drop("file_id", "line_no", "file_path")
        elif spread:
            table = repartition_small_input(table, location)
    if capitalized_columns := set(table.columns).intersection(STORED_NAMES.values()):
        table = table.withColumnsRenamed(
            {name: name.lower() for name in capitalized_columns}
        )
    require_columns(table, required, str(location))
    return table


def write_table(
    table: DataFrame, location: str, *, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``location`` and return a DataFrame that reads the written files.

    With ``partition_by``, each partition directory can be read as a separate table, so a single
    pass over the input can write, for example, both valid and quarantined rows.
    """
    spark = table.sparkSession
    _check_safe_to_overwrite(location, table)
    file_format = infer_table_format(location)
    if file_format == "csv":
        table = _replace_nan_with_null(table)
    writer = (
        table.write.format(file_format)
        .options(**_WRITE_OPTIONS[file_format])
        .mode("overwrite")
    )
    writer.save(str(location), partitionBy=partition_by, **_COMMIT_OPTIONS)
    return (
        spark.read.format(file_format)
        .options(**_READ_OPTIONS[file_format])
        .schema(table.schema)
        .load(str(location))
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as statistics or model terms, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_small_input(table: DataFrame, location: str) -> DataFrame:
    """Repartition a table read from a few small files if it would otherwise underuse the available cores."""
    spark = table.sparkSession
    size_bytes = files.get_size_if_few_files(spark, location, _FEW_FILES_THRESHOLD) or 0
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_PARTITION_BYTES
    )
    if num_partitions <= 1 or size_bytes > _MAX_REPARTITION_BYTES:
        return table
    if size_bytes > _MAX_UNSPLIT_BYTES and not table.isStreaming:
        # Spark splits larger files, but each Parquet row group belongs to one split, so some splits may be empty.
        nonempty_splits = (
            table.select("_metadata.file_path", "_metadata.file_block_start")
            .distinct()
            .count()
        )
        if 2 * nonempty_splits > num_partitions:
            return table
    return table.repartition(num_partitions)


def _read_csv(spark: SparkSession, location: str, keyed: bool) -> DataFrame:
    parsed = CsvFiles.read(spark, location)
    parsed.require_intact()
    column_types = [
        DECLARED_TYPES.get(name.lower(), "string") for name in parsed.header
    ]
    cast_exprs = [
        f"try_cast(nullif(get(fields, {index}), '') AS {column_types[index]}) AS {identifier(name)}"
        for index, name in enumerate(parsed.header)
        if name
    ]
    table = parsed.records().selectExpr(*cast_exprs)
    return (
        parsed.records().selectExpr(*cast_exprs, "row_id")
        if keyed and not has_row_key(table)
        else table
    )


def _replace_nan_with_null(table: DataFrame) -> DataFrame:
    float_columns = [
        name for name, dtype in table.dtypes if dtype in ("double", "float")
    ]
    return with_columns(
        table,
        **{name: f"nullif({identifier(name)}, float('nan'))" for name in float_columns},
    )


def _check_safe_to_overwrite(location: str, table: DataFrame) -> None:
    """Raise if ``location`` holds anything other than Spark output, or is an input of ``table``.

    This prevents data loss from a mistyped output path.
    """
    spark = table.sparkSession
    paths = list(files.matching(spark, files.join(location, "*")))
    names = (path.rpartition("/")[2] for path in paths)
    has_non_spark_files = any(
        not name.startswith(("part-", "_", ".")) and "=" not in name for name in names
    )
    if has_non_spark_files or files.get_file_size(spark, location) is not None:
        raise FileExistsError(
            f"{location} holds something other than a table written by Spark; it is left as it is"
        )
    if paths:
        folder = urlsplit(paths[0]).path.rpartition("/")[0] + "/"
        if any(
            unquote(urlsplit(input_file).path).startswith(folder)
            for input_file in table.inputFiles()
        ):
            raise FileExistsError(
                f"{location} is an input of the table that would replace it; choose another output"
            )
