"""Score batch or streaming DataFrames with a model. Each row is scored independently."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from outcomelens.functions import risk
from outcomelens.functions.kernels import filled, to_matrix
from outcomelens.functions.numbers import finite_or
from outcomelens.functions.sql import (
    aggregate,
    double,
    identifier,
    string,
    with_columns,
)
from outcomelens.modeling.linear_model import SCALE, IndicatorTotals, LinearModel, Term
from outcomelens.operators.joins import Lookup, as_lookup, with_lookup
from outcomelens.operators.vectors import with_vectors
from outcomelens.schema import VECTOR_COLUMN, require_columns, get_row_key

TEXT_SOURCE = "text_vector"


def centered_numeric_input(term: Term) -> str:
    """Return a SQL expression for the imputed, centered input of a 'num' term."""
    return f"({finite_or(identifier(term.source_column), double(term.fill_value))} - {double(term.center)})"


def with_source_effects(
    df: DataFrame, model: LinearModel, vectors_df: DataFrame | None = None
) -> tuple[DataFrame, dict[str, str]]:
    """Add a log-odds contribution column per model input; return the DataFrame and an input-to-column mapping.

    Each categorical column needs one lookup regardless of cardinality. Text vectors are read from
    ``df`` or from ``vectors_df``, where each is reduced to a scalar before the join.
    """
    require_columns(df, model.columns())
    effect_columns = {
        column: f"_effect_{index}" for index, column in enumerate(model.columns())
    }
    effect_exprs: dict[str, list[str]] = {column: [] for column in effect_columns}
    for term in model.terms_reading("num"):
        slope = double(term.weight / term.scale)
        effect_exprs[term.source_column].append(
            f"{slope} * {centered_numeric_input(term)}"
        )
    delta_columns = []
    for column, lookup, totals in _build_category_lookups(model):
        delta_columns.append(f"_step_{len(delta_columns)}")
        df = with_lookup(
            df, delta_columns[-1], f"string({identifier(column)})", lookup, "double"
        )
        non_null_expr = (
            f"{double(totals.unseen_effect)} + coalesce({delta_columns[-1]}, 0D)"
        )
        effect_exprs[column].append(
            f"IF({identifier(column)} IS NULL, {double(totals.null_effect)}, {non_null_expr})"
        )
    df = with_columns(
        df,
        **{
            effect_columns[column]: " + ".join(exprs)
            for column, exprs in effect_exprs.items()
        },
    ).drop(*delta_columns)
    if model.reads_vector:
        return _with_text_effect(df, model, vectors_df), {
            **effect_columns,
            TEXT_SOURCE: "text_log_odds",
        }
    return df, effect_columns


def with_log_odds(
    df: DataFrame, model: LinearModel, vectors_df: DataFrame | None = None
) -> DataFrame:
    """Add ``log_odds``; if the model uses text vectors, also add ``has_vector`` and their effect ``text_log_odds``."""
    df, effect_columns = with_source_effects(df, model, vectors_df)
    constant_terms = [
        term
        for term in model.terms_reading("fixed")
        if term.kind != "emb" or not model.reads_vector
    ]
    scored_df = with_columns(
        df,
        log_odds=" + ".join(
            [_default_effect(constant_terms), *effect_columns.values()]
        ),
    )
    return scored_df.drop(
        *(name for source, name in effect_columns.items() if source != TEXT_SOURCE)
    )


def with_risk(
    df: DataFrame, model: LinearModel, vectors_df: DataFrame | None = None
) -> DataFrame:
    """Add to ``with_log_odds`` the unrounded ``failure_probability``, ``predicted_label`` and ``risk_band``."""
    scored_df = with_columns(
        with_log_odds(df, model, vectors_df),
        failure_probability=risk.probability("log_odds"),
    )
    return with_columns(
        scored_df,
        predicted_label=risk.predicted_label("log_odds", 0.0),
        risk_band=risk.risk_band("failure_probability"),
    )


def _build_category_lookups(
    model: LinearModel,
) -> Iterator[tuple[str, Lookup, IndicatorTotals]]:
    """Yield ``(column, lookup, totals)`` for the in-memory indicators, then for the indicator table.

    Each lookup maps a category to its log-odds delta relative to an unseen category.
    """
    for column in model.columns("cat"):
        if indicators := model.indicators(column):
            deltas: dict[str, float] = {}
            for term in indicators:
                if term.category is not None:
                    deltas[term.category] = (
                        deltas.get(term.category, 0.0) + term.weight / term.scale
                    )
            unseen_effect = sum(t.effect(0.0) for t in indicators)
            null_effect = sum(t.effect(t.fill_value) for t in indicators)
            yield column, deltas, IndicatorTotals(
                len(indicators), unseen_effect, null_effect
            )
    for column, totals in model.table_totals.items():
        indicators_df = model.indicator_table.filter(
            f"source_column = {string(column)} AND category IS NOT NULL"
        )
        yield column, as_lookup(
            aggregate(indicators_df, ["category"], step=f"sum(weight / {SCALE})")
        ), totals


def _default_effect(terms: Iterable[Term]) -> str:
    return double(sum(term.effect(term.default_input) for term in terms))


def _with_text_effect(
    df: DataFrame, model: LinearModel, vectors_df: DataFrame | None
) -> DataFrame:
    columns = {
        "has_vector": expr(f"{VECTOR_COLUMN} IS NOT NULL"),
        "text_log_odds": _vector_effect(model),
    }
    if vectors_df is None:
        return with_vectors(df).withColumns(columns)
    join_keys = get_row_key(df)
    joined_df = df.drop(*columns).join(
        vectors_df.withColumns(columns).select(*join_keys, *columns), join_keys, "left"
    )
    baseline_expr = _default_effect(term for term in model.terms if term.kind == "emb")
    return with_columns(
        joined_df,
        has_vector="coalesce(has_vector, false)",
        text_log_odds=f"coalesce(text_log_odds, {baseline_expr})",
    )


def _vector_effect(model: LinearModel) -> Column:
    """Return the total effect of the 'emb' terms, computed as the missing-vector baseline plus per-element deltas.

    This gives null and absent vectors exactly the same score, so identical companies tie in rankings.
    """
    terms = model.terms_reading("emb")
    indices = np.array([term.element for term in terms])
    fill_values = np.array([term.fill_value for term in terms])
    slopes = np.array([term.weight / term.scale for term in terms])
    baseline_effect = sum(
        term.effect(term.default_input) for term in model.terms if term.kind == "emb"
    )

    @arrow_udf("double")
    def vector_effect(vectors: pa.Array) -> pa.Array:
        inputs = filled(
            to_matrix(vectors, indices.max() + 1).take(indices, axis=1), fill_values
        )
        return pa.array(
            baseline_effect + np.einsum("ij,j->i", inputs - fill_values, slopes)
        )

    return vector_effect(VECTOR_COLUMN)
