"""Shared test helpers."""

import math
import os
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from outcomelens.sources.tables import create_small_dataframe


def get_data_folder(scale: str) -> str:
    """Return the test data directory for the given scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the test tables in {scale}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def evaluate(
    spark: SparkSession, expression: str, values: list, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression with each value as column ``v`` and return the results in input order."""
    df = create_small_dataframe(
        spark, enumerate(values), f"n int, v {data_type}"
    ).repartition(1)
    return [
        row[1]
        for row in sorted(
            df.selectExpr("n", expression).collect(), key=lambda row: row[0]
        )
    ]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect rows into a dict mapping a unique key to a column value, or to a tuple for multiple columns."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        tolerance = 1e-6 if "float" in str(actual[name].type) else 1e-9
        for row_index, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _is_close(
                left, right, tolerance
            ), f"{name} at {actual[0][row_index]}: {left!r} != {right!r}"


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-11)
            or math.isnan(left)
            and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            list(left.values()), list(right.values()), tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    return False
