"""Compute SHAP values for a model's indicator table at a per-row cost independent of the number of indicators.

An indicator's contribution is one of three constants, depending on its state: ``on`` (the column matches
its category), ``off`` (it has another value) or ``gap`` (it is null). Statistics can therefore be derived from
value counts, and each row has at most one indicator per column whose contribution differs from most other rows.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from outcomelens.functions.sql import (
    aggregate,
    constant,
    double,
    identifier,
    string,
    with_columns,
)
from outcomelens.modeling.linear_model import SCALE, LinearModel
from outcomelens.modeling.preprocessing import count_categories
from outcomelens.operators.joins import with_lookup
from outcomelens.sources.scratch import materialize

_VALUES = {
    state: f"({value} - center) / {SCALE}"
    for state, value in (("on", 1), ("off", 0), ("gap", "fill_value"))
}
_CONTRIBUTIONS = {state: f"weight * ({expr} - mean)" for state, expr in _VALUES.items()}
_ACTIVE_TYPE = (
    "struct<term_no: int, feature: string, shap_value: double, change: double>"
)


def with_background_means(model: LinearModel, background_df: DataFrame) -> DataFrame:
    """Return the model's indicator table with ``mean`` computed over the background dataset."""
    means_df = with_columns(
        _with_state_shares(model, background_df), mean=_expected_value(_VALUES)
    )
    return materialize(means_df.select(*model.indicator_table.columns))


def importance(model: LinearModel, df: DataFrame) -> DataFrame:
    """Return each indicator's ``term_no``, ``feature`` and mean absolute SHAP value over ``df``."""
    mean_abs_expr = _expected_value(
        {state: f"abs({expr})" for state, expr in _CONTRIBUTIONS.items()}
    )
    shares_df = _with_state_shares(model, df).filter(
        "on_share + off_share + gap_share > 0"
    )
    return shares_df.selectExpr(
        "term_no", "feature", f"{mean_abs_expr} AS mean_abs_shap"
    )


def find_top_k_candidates(
    model: LinearModel, score_templates: Iterable[str], k: int, tiebreaker: str
) -> set[str]:
    """Return the features that can rank in a row's top ``k`` while inactive.

    Each ranking keeps one extra candidate because one of its indicators may be active.
    ``score_templates`` are SQL templates that turn a contribution ``{}`` into a ranking score.
    """
    score_exprs = [
        template.format(_CONTRIBUTIONS[state])
        for template in score_templates
        for state in ("off", "gap")
    ]
    scores_df = model.indicator_table.selectExpr(
        "*", f"posexplode(array({', '.join(score_exprs)})) AS (way, strength)"
    )
    rank_expr = f"row_number() OVER (PARTITION BY source_column, way ORDER BY strength DESC, {tiebreaker})"
    return {
        row.feature
        for row in with_columns(scores_df, place=rank_expr)
        .filter(f"place <= {k + 1}")
        .collect()
    }


def with_active_indicators(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``_active`` (each row's active indicators) and ``_indicator_shap`` (the SHAP sum over all indicators)."""
    agg_exprs = {state: f"sum({_CONTRIBUTIONS[state]})" for state in ("off", "gap")}
    totals = sorted(
        aggregate(model.indicator_table, ["source_column"], **agg_exprs).collect()
    )
    struct_expr = f"struct(term_no, feature, {_CONTRIBUTIONS['on']}, weight / {SCALE})"
    temp_columns = [f"_active_{index}" for index in range(len(totals))]
    shap_exprs = ["0D"]
    for temp_column, (column, off_total, null_total) in zip(temp_columns, totals):
        indicators_df = model.indicator_table.filter(
            f"source_column = {string(column)}"
        )
        lookup_df = aggregate(
            indicators_df, ["category"], terms=f"collect_list({struct_expr})"
        )
        df = with_lookup(
            df,
            temp_column,
            f"string({identifier(column)})",
            lookup_df,
            f"array<{_ACTIVE_TYPE}>",
        )
        delta_expr = f"coalesce(aggregate({temp_column}.change, 0D, (total, change) -> total + change), 0D)"
        shap_exprs.append(
            f"IF({identifier(column)} IS NULL, {double(null_total)}, {double(off_total)} + {delta_expr})"
        )
    active_expr = f"flatten(array_compact(CAST(array({', '.join(temp_columns)}) AS array<array<{_ACTIVE_TYPE}>>)))"
    return with_columns(
        df, _active=active_expr, _indicator_shap=" + ".join(shap_exprs)
    ).drop(*temp_columns)


def _with_state_shares(model: LinearModel, df: DataFrame) -> DataFrame:
    """Return the indicator table with the fraction of ``df`` rows in each state (``on``, ``off`` and ``gap``)."""
    columns = list(model.table_totals)
    counts_df = materialize(count_categories(df, columns)).toDF(
        "source_column", "category", "on_rows"
    )
    totals = aggregate(
        counts_df,
        ["source_column"],
        rows="sum(on_rows)",
        gaps="sum(IF(category IS NULL, on_rows, 0))",
    )
    totals = totals.collect()
    row_count = totals[0].rows
    null_count = f"{constant({row.source_column: row.gaps for row in totals}, 'map<string, bigint>')}[source_column]"
    count_exprs = {
        "on": "coalesce(on_rows, 0)",
        "off": f"({row_count}L - coalesce(on_rows, 0) - {null_count})",
        "gap": null_count,
    }
    joined_df = model.indicator_table.join(
        counts_df, ["source_column", "category"], "left"
    )
    return with_columns(
        joined_df,
        **{
            f"{state}_share": f"{expr} / {max(row_count, 1)}"
            for state, expr in count_exprs.items()
        },
    )


def _expected_value(exprs_by_state: dict[str, str]) -> str:
    return " + ".join(
        f"{state}_share * {expr}" for state, expr in exprs_by_state.items()
    )
