"""Compute exact statistics for imputation, standardisation and encoding without loading a column into a single task."""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from outcomelens.functions.kernels import filled, to_matrix
from outcomelens.functions.numbers import INFINITY, finite_or_null, finite_or, is_finite
from outcomelens.functions.sql import (
    aggregate,
    constant,
    double,
    identifier,
    string,
    string_literals,
    with_columns,
)
from outcomelens.operators.ordering import running_sum_sql, with_running_totals
from outcomelens.operators.profiling import QUANTILE_ACCURACY, unpivot_columns
from outcomelens.schema import VECTOR_COLUMN, VECTOR_DIMENSIONS, VECTOR_PREFIX
from outcomelens.session import run_concurrently
from outcomelens.sources.tables import create_small_dataframe

# Half-width of the quantile interval guaranteed to contain the median: three times the sketch's error.
_BRACKET_MARGIN = 3 / QUANTILE_ACCURACY
# Squaring values beyond _HUGE_VALUE could overflow, so they are divided by _HUGE_UNIT when computing moments.
_HUGE_VALUE, _HUGE_UNIT = 1e140, 2.0**600

MOST_FREQUENT = "min_by(category_value, IF(category_value IS NULL, NULL, struct(-observed_count, category_value)))"


class NumericScaling(NamedTuple):
    """A column's median and post-imputation mean and population standard deviation; None if all values are missing."""

    column_name: str
    observed_count: int
    fill_value: float | None = None
    center: float | None = None
    spread: float | None = None


def fit_numeric_scalings(df: DataFrame, columns: Sequence[str]) -> list[NumericScaling]:
    """Fit imputation and scaling parameters for each column in at most two passes.

    The first pass computes moments and bounds the median with a quantile sketch. The second counts the few
    values within those bounds to find the exact median. Post-imputation moments are then derived analytically.
    """
    if not columns:
        return []

    def build_overflow_safe_agg(agg_func: str) -> str:
        scaled_expr = f"{agg_func}(value / {double(_HUGE_UNIT)}) * {double(_HUGE_UNIT)}"
        return f"IF(max(abs(value)) < {double(_HUGE_VALUE)}, {agg_func}(value), {scaled_expr})"

    quantiles_expr = (
        f"array({double(0.5 - _BRACKET_MARGIN)}, {double(0.5 + _BRACKET_MARGIN)})"
    )
    moments_df = aggregate(
        with_columns(
            unpivot_columns(df, columns, "DOUBLE"), value=finite_or_null("value")
        ),
        ["column_name"],
        total="count_if(is_cell)",
        observed="count(value)",
        mean=build_overflow_safe_agg("avg"),
        deviation=build_overflow_safe_agg("stddev_pop"),
        is_constant="min(value) = max(value)",
        bracket=f"approx_percentile(value, {quantiles_expr}, {QUANTILE_ACCURACY})",
    )
    summaries = {summary.column_name: summary for summary in moments_df.collect()}
    medians = _compute_exact_medians(
        df, {name: summary for name, summary in summaries.items() if summary.observed}
    )
    return [
        _compute_imputed_scaling(summaries[column], medians.get(column))
        for column in columns
    ]


def numeric_scaling_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``fit_numeric_scalings`` as a DataFrame, with ``is_dropped`` flagging columns with no observed values."""
    schema = "column_name string, observed_count bigint, fill_value double, center double, spread double"
    scalings_df = create_small_dataframe(
        df.sparkSession, fit_numeric_scalings(df, columns), schema
    )
    return with_columns(scalings_df, is_dropped="observed_count = 0")


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each distinct value per categorical column, always including a row for null."""
    unpivoted_df = unpivot_columns(df, columns, "STRING").withColumnRenamed(
        "value", "category_value"
    )
    return aggregate(
        unpivoted_df,
        ["column_name", "category_value"],
        observed_count="count_if(is_cell)",
    )


def category_encoding(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the one-hot encoding table: one row per category, with its slot index and whether it imputes nulls."""
    counts_df = with_columns(
        count_categories(df, columns), slots="int(category_value IS NOT NULL)"
    )
    ranked_df = with_running_totals(
        counts_df, ["column_name"], "category_value", ["slots"]
    )
    column_stats_df = aggregate(
        ranked_df,
        ["column_name"],
        usual=MOST_FREQUENT,
        null_count="sum(IF(category_value IS NULL, observed_count, 0))",
        width="sum(slots)",
    )
    column_order = f"array_position(array({string_literals(columns)}), column_name)"
    offsets_df = with_columns(
        column_stats_df,
        first_slot=f"{running_sum_sql('width', ['0'], column_order)} - width",
    )
    # Broadcast the offsets, which have only one row per categorical column.
    categories_df = ranked_df.filter("category_value IS NOT NULL").join(
        broadcast(offsets_df), "column_name"
    )
    return categories_df.selectExpr(
        "column_name",
        "category_value",
        "concat('cat__', column_name, '_', category_value) AS feature",
        "int(first_slot + slots_so_far - 1) AS slot_no",
        "observed_count",
        "category_value = usual AS is_fill_value",
        "observed_count + IF(category_value = usual, null_count, 0) AS encoded_count",
    )


def vector_scaling(df: DataFrame, dimensions: int = VECTOR_DIMENSIONS) -> DataFrame:
    """Compute the mean and population standard deviation of each vector dimension, treating missing elements as 0.

    Moments are computed per Arrow batch and then pooled in Spark.
    """

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            raw_values = to_matrix(batch[VECTOR_COLUMN], dimensions)
            values = filled(raw_values, 0.0)
            counts = {
                "n": np.full(dimensions, len(values)),
                "gaps": (~np.isfinite(raw_values)).sum(axis=0),
            }
            stats = {
                "mean": values.mean(0),
                "variance": values.var(0),
                "low": values.min(0),
                "high": values.max(0),
            }
            yield pa.record_batch(
                {
                    "dimension_no": np.arange(dimensions, dtype=np.int32),
                    **counts,
                    **stats,
                }
            )

    schema = "dimension_no int, n long, gaps long, mean double, variance double, low double, high double"
    pooled_mean_expr = "sum(n * mean) OVER (PARTITION BY dimension_no) / sum(n) OVER (PARTITION BY dimension_no)"
    moments_df = aggregate(
        with_columns(
            df.select(VECTOR_COLUMN).mapInArrow(compute_batch_moments, schema),
            overall=pooled_mean_expr,
        ),
        ["dimension_no"],
        filled_count="sum(gaps)",
        center="IF(abs(max(overall)) < 1e-12D, 0D, max(overall))",
        spread="IF(min(low) = max(high), 1D, sqrt(sum(n * (variance + pow(mean - overall, 2))) / sum(n)))",
    )
    feature_expr = f"concat('emb__{VECTOR_PREFIX}', string(dimension_no)) AS feature"
    return moments_df.selectExpr(
        "dimension_no", feature_expr, "filled_count", "center", "spread"
    )


def count_rows_per_class(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for ``true_label`` 0 and 1, in that order."""
    return tuple(
        df.selectExpr("count_if(true_label = 0)", "count_if(true_label = 1)").first()
    )


def class_weight(class_counts: Sequence[int]) -> str:
    """Return a SQL expression for sample weights that balance the two classes and sum to the row count."""
    return f"try_divide({sum(class_counts)}L, 2 * IF(true_label = 1, {class_counts[1]}L, {class_counts[0]}L))"


def training_matrix(
    df: DataFrame, numeric_columns: Sequence[str], categorical_columns: Sequence[str]
) -> DataFrame:
    """Add ``class_weight``, standardised ``numeric_features`` and ``active_categories``, all fitted on ``df``."""
    modes_df = aggregate(
        count_categories(df, categorical_columns), ["column_name"], usual=MOST_FREQUENT
    )
    scalings, column_modes, class_counts = run_concurrently(
        df.sparkSession,
        lambda: fit_numeric_scalings(df, numeric_columns),
        lambda: dict(modes_df.collect()),
        lambda: count_rows_per_class(df),
    )
    scaled_exprs = (
        f"({finite_or(identifier(s.column_name), double(s.fill_value))} - {double(s.center)}) / {double(s.spread)}"
        for s in scalings
        if s.observed_count
    )
    category_exprs = (
        f"concat({string(f'cat__{column}_')}, coalesce({identifier(column)}, {string(column_modes[column])}))"
        for column in categorical_columns
        if column_modes[column] is not None
    )
    return with_columns(
        df,
        class_weight=class_weight(class_counts),
        numeric_features=f"CAST(array({', '.join(scaled_exprs)}) AS array<double>)",
        active_categories=f"CAST(array({', '.join(category_exprs)}) AS array<string>)",
    )


def _compute_exact_medians(
    df: DataFrame, summaries: Mapping[str, Row]
) -> dict[str, float]:
    """Compute each column's exact median, selecting by rank only when its lower and upper quantile bounds differ."""
    medians = {name: summary.bracket[0] for name, summary in summaries.items()}
    brackets = {
        name: summary.bracket
        for name, summary in summaries.items()
        if summary.bracket[0] < summary.bracket[1]
    }
    if not brackets:
        return medians
    columns_sql = ", ".join(f"double({identifier(name)})" for name in brackets)
    values_df = df.selectExpr(
        f"posexplode(array({columns_sql})) AS (column_no, value)"
    ).filter(is_finite("value"))
    # Map out-of-bounds values to +/- infinity so they aggregate into one count per side before the shuffle.
    lower, upper = (
        f"{constant(bounds, 'array<double>')}[column_no]"
        for bounds in zip(*brackets.values())
    )
    bucket_expr = f"CASE WHEN value < {lower} THEN -{INFINITY} WHEN value > {upper} THEN {INFINITY} ELSE value END"
    counts_df = aggregate(
        with_columns(values_df, value=bucket_expr), ["column_no", "value"], n="count(*)"
    )
    max_group_rows = 4 + math.ceil(
        3 * _BRACKET_MARGIN * max(summary.observed for summary in summaries.values())
    )
    ranked_df = with_running_totals(
        counts_df, ["column_no"], "value", ["n"], max_group_rows=max_group_rows
    )
    middle_df = ranked_df.filter(
        "2 * n_so_far >= n_total AND 2 * (n_so_far - n) <= n_total"
    )
    name = f"{constant(list(brackets), 'array<string>')}[column_no]"
    medians_df = aggregate(
        middle_df, ["column_no"], median="min(value) / 2 + max(value) / 2"
    ).selectExpr(name, "median")
    return medians | dict(medians_df.collect())


def _compute_imputed_scaling(summary: Row, median: float | None) -> NumericScaling:
    """Compute scaling parameters by pooling the moments of the observed and median-imputed values."""
    if median is None:
        return NumericScaling(summary.column_name, 0)
    if summary.is_constant:
        return NumericScaling(
            summary.column_name, summary.observed, median, median, 1.0
        )
    observed_share = summary.observed / summary.total
    imputed_share = 1 - observed_share
    center = observed_share * summary.mean + imputed_share * median
    within_std = math.sqrt(observed_share) * summary.deviation
    between_std = math.sqrt(observed_share * imputed_share) * (summary.mean - median)
    return NumericScaling(
        summary.column_name,
        summary.observed,
        median,
        center,
        math.hypot(within_std, between_std) or 1.0,
    )
