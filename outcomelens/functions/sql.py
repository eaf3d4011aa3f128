"""Helpers for rendering Python values as Spark SQL and applying SQL expressions to DataFrames."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from string import Formatter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# "$" is escaped because the SQL parser would expand "${name}" even inside a literal.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and keywords are safe."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.translate(_ESCAPES) + "'"


def string_literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(string, values))


def double(value: float) -> str:
    """Return a full-precision double literal; a bare ``0.5`` would be parsed as a decimal."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def constant(value: Any, data_type: str) -> str:
    """Render a nested list or dict as an array, map or struct that the optimizer constant-folds into a literal."""
    return f"from_json({string(json.dumps(value))}, {string(data_type)})"


def template(text: str, expressions: Mapping[str, str]) -> str:
    """Replace each ``{placeholder}`` in the text with the value of its SQL expression."""
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(text):
        parts += (
            [string(literal), expressions[placeholder]]
            if placeholder
            else [string(literal)]
        )
    return f"concat({', '.join(parts)})"


def with_columns(table: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    return table.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def with_column_evaluated_once(
    table: DataFrame, name: str, expression: str
) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream operations.

    Catalyst pushes filters through projections by inlining the projected expression into them,
    which would parse the same text several times. It does not push them through a generator.
    """
    return table.selectExpr("*", f"explode(array({expression})) AS {identifier(name)}")


def aggregate(table: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the ``keys`` columns (empty for a global aggregation) and compute the named aggregates."""
    return table.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {identifier(name)}") for name, expr in aggregates.items())
    )
