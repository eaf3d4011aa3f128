"""Additive feature attributions (SHAP values) for a model's scores.

In a linear model a feature's Shapley value is ``weight * (x - mean x)``, where the mean is computed
over a background dataset (Lundberg and Lee, 2017). A company's contributions and the background's
mean log-odds, the *base value*, sum to the company's log-odds.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from outcomelens.errors import UnusableDataError
from outcomelens.functions.kernels import apply_in_slices, top_k_indices, to_lists
from outcomelens.functions.sql import (
    aggregate,
    constant,
    double,
    identifier,
    string,
    with_columns,
)
from outcomelens.modeling import indicator_attribution
from outcomelens.modeling.features import (
    feature_matrix,
    explode_features,
    aggregate_feature_stats,
)
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.modeling.scoring import TEXT_SOURCE, with_source_effects
from outcomelens.operators.ordering import with_row_number, with_ranks
from outcomelens.operators.profiling import QUANTILE_ACCURACY
from outcomelens.schema import NAME, VECTOR_COLUMN, require_columns, get_row_key
from outcomelens.sources.scratch import kept_on_disk, materialize

CHART_ENTRIES = 15
TOP_CONTRIBUTORS = 10
OTHER_FEATURES = "other_features"
# Contributions smaller than this are treated as floating-point error.
NEGLIGIBLE_CONTRIBUTION = 1e-12

# The sort score of a contribution for each ranking, as a NumPy function and a SQL template.
_RANKINGS = {
    "strongest": (np.abs, "abs({})"),
    "raising": (np.positive, "({})"),
    "lowering": (np.negative, "-({})"),
}
_PERCENTILES = (5, 25, 50, 75, 95)


@dataclass(frozen=True)
class Explainer:
    """SHAP explainer for a linear model whose terms store their background ``mean``.

    Input DataFrames must contain the model's columns, plus ``embedding`` if the model uses text embeddings.
    """

    model: LinearModel

    @classmethod
    def against(cls, background_df: DataFrame, model: LinearModel) -> "Explainer":
        """Create an explainer from feature means computed over the full background dataset."""
        stats_df = aggregate_feature_stats(background_df, model)
        # Averaging a constant feature adds floating-point error, which would show up as a contribution.
        mean_expr = (
            f"IF(min(low) = max(high), min(low), {_mean_over_companies('total')})"
        )
        means_by_position = dict(
            aggregate(stats_df, ["position"], mean=mean_expr).collect()
        )
        means = {
            term: means_by_position.get(position, 0.0)
            for position, term in enumerate(model.features)
        }
        terms = tuple(term._replace(mean=means.get(term)) for term in model.terms)
        indicator_df = (
            indicator_attribution.with_background_means(model, background_df)
            if model.table_totals
            else None
        )
        return cls(LinearModel(model.mode, terms, indicator_df))

    @classmethod
    def against_training(cls, model: LinearModel) -> "Explainer":
        """Create an explainer from the training means saved with the model."""
        if any(term.mean is None for term in model.features):
            raise UnusableDataError(
                f"The {model.mode} model was saved without its training means; train it again"
            )
        return cls(model)

    @cached_property
    def base_value(self) -> float:
        """The mean log-odds over the background dataset."""
        base = sum(
            t.effect(1.0) if t.kind == "intercept" else t.weight * t.mean
            for t in self.model.terms
        )
        indicator_df = self.model.indicator_table
        return (
            base
            if indicator_df is None
            else base
            + (indicator_df.selectExpr("sum(weight * mean)").first()[0] or 0.0)
        )

    def contributions(
        self, df: DataFrame, features: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the feature value and SHAP value per company and feature, optionally limited to ``features``."""
        key_cols = get_row_key(df)
        shap_expr = f"IF(abs(shap_value) < {double(NEGLIGIBLE_CONTRIBUTION)}, 0D, shap_value) AS shap_value"
        explainer = Explainer(self.model.holding(features))
        shap_df = explainer._with_shap(
            explode_features(
                df, explainer.model, key_cols, explainer._positions(features)
            )
        )
        return shap_df.selectExpr(
            *key_cols, explainer._feature_name(), "feature_value", shap_expr
        )

    def importance(self, df: DataFrame) -> DataFrame:
        """Rank all features by mean absolute SHAP value, returning it with ``term_no`` and ``rank_no``."""
        stats_df = aggregate_feature_stats(
            df, self.model, "abs(shap_value)", self._with_shap
        )
        term_no = f"{constant([term.term_no for term in self.model.features], 'array<int>')}[position] AS term_no"
        means_df = aggregate(
            stats_df, ["position"], mean_abs_shap=_mean_over_companies("total")
        )
        means_df = means_df.selectExpr(term_no, self._feature_name(), "mean_abs_shap")
        if self.model.table_totals:
            means_df = means_df.union(indicator_attribution.importance(self.model, df))
        return with_ranks(
            means_df,
            "rank_no",
            ["0 - mean_abs_shap", "term_no", "feature"],
            rows=self.model.feature_count,
        )

    def distribution(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Return the range, sign counts and percentiles of SHAP values for ``features``, ranked in input order."""
        quantiles = constant(
            [percentile / 100 for percentile in _PERCENTILES], "array<double>"
        )
        explainer = Explainer(self.model.holding(features))
        positions = explainer._positions(features)
        stats_df = aggregate(
            explainer._with_shap(
                explode_features(df, explainer.model, positions=positions)
            ),
            ["position"],
            min_shap="min(shap_value)",
            max_shap="max(shap_value)",
            raising_count=f"count_if(shap_value > {double(NEGLIGIBLE_CONTRIBUTION)})",
            lowering_count=f"count_if(shap_value < {double(-NEGLIGIBLE_CONTRIBUTION)})",
            percentiles=f"approx_percentile(shap_value, {quantiles}, {QUANTILE_ACCURACY})",
        )
        return stats_df.selectExpr(
            explainer._feature_name(),
            f"int(array_position({constant(positions, 'array<int>')}, position)) AS rank_no",
            "* EXCEPT (position, percentiles)",
            *(
                f"percentiles[{i}] AS shap_p{percentile:02d}"
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )

    def with_ranked(
        self,
        df: DataFrame,
        k: int,
        rankings: Sequence[str] = ("strongest",),
        tie: str = "term_no",
    ) -> DataFrame:
        """Add ``base_value``, ``log_odds`` and each row's top-k ``<ranking>_features`` and ``<ranking>_values``.

        'strongest' sorts contributions by magnitude, 'raising' descending and 'lowering' ascending.
        Ties are broken by ``tie``, either 'term_no' or 'feature'. Ranking is done within each row. Only
        top-k candidates from the indicator table are considered, so its size does not affect per-row cost.
        """
        if not self.model.table_totals:
            return _with_top_contributors(
                df, self.model, self.base_value, k, rankings, tie
            )
        templates = {ranking: _RANKINGS[ranking][1] for ranking in rankings}
        model = self.model.holding(
            indicator_attribution.find_top_k_candidates(
                self.model, templates.values(), k, tie
            )
        )
        ranked_df = _with_top_contributors(df, model, self.base_value, k, rankings, tie)
        ranked_df = with_columns(
            indicator_attribution.with_active_indicators(ranked_df, model),
            log_odds="log_odds + _indicator_shap",
        )
        term_nos = constant(
            {term.feature: term.term_no for term in model.features}, "map<string, int>"
        )
        zip_lambda = f"(name, shap) -> struct({term_nos}[name] AS term_no, name AS feature, shap AS shap_value, 0D AS change)"
        for ranking, template in templates.items():
            features = f"{ranking}_features"
            values = f"{ranking}_values"
            sort_key = f"struct(0 - {template.format('term.shap_value')} AS weakness, term.{tie} AS tie, term AS term)"
            merged_expr = f"sort_array(transform(concat(zip_with({features}, {values}, {zip_lambda}), _active), term -> {sort_key}))"
            ranked_df = with_columns(
                ranked_df, _leading=f"slice({merged_expr}, 1, {k}).term"
            )
            ranked_df = with_columns(
                ranked_df,
                **{features: "_leading.feature", values: "_leading.shap_value"},
            )
        return ranked_df.drop("_leading", "_active", "_indicator_shap")

    def waterfall(self, ranked_df: DataFrame, steps: int = CHART_ENTRIES) -> DataFrame:
        """Return each company's waterfall steps from the base value to its log-odds.

        Requires rows ranked with ``k >= steps``. If there are more features than steps, the last step sums the rest.
        """
        features = "strongest_features"
        values = "strongest_values"
        if self.model.feature_count > steps:
            top_values = f"slice({values}, 1, {steps - 1})"
            features = f"concat(slice({features}, 1, {steps - 1}), array({string(OTHER_FEATURES)}))"
            values = f"concat({top_values}, array(aggregate({top_values}, log_odds - base_value, (rest, value) -> rest - value)))"
        key_cols = get_row_key(ranked_df)
        steps_expr = """transform(amounts, (amount, done) -> named_struct(
            'step_no', done + 1,
            'feature', features[done],
            'shap_value', amount,
            'start_value', aggregate(slice(amounts, 1, done), base_value, (total, value) -> total + value)))"""
        arrays_df = ranked_df.selectExpr(
            *key_cols, "base_value", f"{features} AS features", f"{values} AS amounts"
        )
        return with_columns(
            arrays_df.selectExpr(*key_cols, f"inline({steps_expr})"),
            end_value="start_value + shap_value",
        )

    def _positions(self, features: Sequence[str] | None) -> list[int]:
        positions = {
            term.feature: position for position, term in enumerate(self.model.features)
        }
        return (
            list(positions.values())
            if features is None
            else [positions[feature] for feature in features]
        )

    def _feature_name(self) -> str:
        return f"{constant([term.feature for term in self.model.features], 'array<string>')}[position] AS feature"

    def _with_shap(self, df: DataFrame) -> DataFrame:
        weights = constant(
            [term.weight for term in self.model.features], "array<double>"
        )
        means = constant([term.mean for term in self.model.features], "array<double>")
        return with_columns(
            df, shap_value=f"{weights}[position] * (feature_value - {means}[position])"
        )


def top_contributors(k: int = TOP_CONTRIBUTORS) -> str:
    """Build a SQL expression for the top-k contributors of a row from ``Explainer.with_ranked``."""
    return f"""transform(slice(strongest_values, 1, {k}), (value, place) -> named_struct(
        'feature', strongest_features[place], 'shap_value', value, 'abs_shap_value', abs(value)))"""


def explanations(ranked_df: DataFrame, k: int = TOP_CONTRIBUTORS) -> DataFrame:
    """Convert ``Explainer.with_ranked`` output to one explanation per company, with its top-k contributors."""
    key_cols = get_row_key(ranked_df)
    fallback_name = f"concat_ws('_', 'row', {', '.join(f'string({column})' for column in key_cols)})"
    return ranked_df.selectExpr(
        *key_cols,
        f"coalesce({NAME if NAME in ranked_df.columns else 'NULL'}, {fallback_name}) AS {NAME}",
        "base_value",
        "log_odds AS approx_model_output",
        f"{top_contributors(k)} AS top_contributors",
    )


def compute_self_background_importance(df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute ``Explainer.importance`` using ``df`` as its own background dataset.

    This takes two passes, one for the means and one for the contributions. Embeddings are expensive
    to read and join, so if the model uses them, both passes share one on-disk copy of its inputs.
    """
    if not model.reads_vector:
        return Explainer.against(df, model).importance(df)
    input_cols = [*model.columns(), VECTOR_COLUMN]
    require_columns(df, input_cols)
    with kept_on_disk(df.selectExpr(*map(identifier, input_cols))) as persisted_df:
        return materialize(
            Explainer.against(persisted_df, model).importance(persisted_df)
        )


def get_top_features(importance_df: DataFrame, k: int = CHART_ENTRIES) -> list[str]:
    """Return the top-k feature names from ``Explainer.importance`` output, in rank order."""
    top_df = importance_df.filter(f"rank_no <= {k}").select("rank_no", "feature")
    return [row.feature for row in sorted(top_df.collect())]


def importance_chart(
    importance_df: DataFrame, model: LinearModel, entries: int = CHART_ENTRIES
) -> DataFrame:
    """Limit ``Explainer.importance`` output to ``entries`` bars, summing any remaining features into the last."""
    is_other = f"rank_no >= {entries}" if model.feature_count > entries else "false"
    bars_df = with_columns(
        importance_df,
        rank_no=f"least(rank_no, {entries})",
        feature=f"IF({is_other}, {string(OTHER_FEATURES)}, feature)",
    )
    chart_df = aggregate(
        bars_df,
        ["rank_no", "feature"],
        mean_abs_shap="sum(mean_abs_shap)",
        feature_count="int(count(*))",
    )
    return chart_df.selectExpr(f"{string(model.mode)} AS model_mode", "*")


def compute_source_importance(
    df: DataFrame, model: LinearModel, vectors_df: DataFrame | None = None
) -> DataFrame:
    """Rank inputs by mean absolute SHAP value, treating each categorical column or embedding as a single input."""
    scored_df, effects = with_source_effects(df, model, vectors_df)
    term_counts = Counter(
        TEXT_SOURCE if term.kind == "emb" else term.source_column
        for term in model.features
    )
    term_counts.update(
        {column: totals.count for column, totals in model.table_totals.items()}
    )
    effects_df = scored_df.selectExpr(
        f"array({', '.join(effects.get(source, '0D') for source in term_counts)}) AS effects"
    )
    if model.reads_vector:
        effects_df = materialize(effects_df)
    exploded_df = effects_df.selectExpr("posexplode(effects) AS (position, effect)")
    means = [
        mean
        for _, mean in sorted(
            aggregate(exploded_df, ["position"], mean="avg(effect)").collect()
        )
    ]
    deviation_expr = f"avg(abs(effect - {constant(means, 'array<double>')}[position]))"
    sources_df = aggregate(
        exploded_df, ["position"], deviation=deviation_expr
    ).selectExpr(
        f"{string(model.mode)} AS model_mode",
        f"{constant(list(term_counts), 'array<string>')}[position] AS source_name",
        f"{constant(list(term_counts.values()), 'array<int>')}[position] AS term_count",
        "IF(deviation < 1e-9D, 0D, deviation) AS mean_abs_shap",
    )
    ranked_df = with_row_number(
        sources_df, "rank_no", "mean_abs_shap DESC, source_name NULLS LAST"
    )
    return ranked_df.select(*sources_df.columns, "rank_no")


def _with_top_contributors(
    df: DataFrame,
    model: LinearModel,
    base_value: float,
    k: int,
    rankings: Sequence[str],
    tie: str,
) -> DataFrame:
    """Compute ``Explainer.with_ranked`` for the model's in-memory terms."""
    model = LinearModel(model.mode, tuple(sorted(model.terms, key=attrgetter(tie))))
    inputs_expr, to_features = feature_matrix(df, model)
    weights, means = (
        np.array([(term.weight, term.mean) for term in model.features]).reshape(-1, 2).T
    )
    names = pa.array([term.feature for term in model.features], pa.string())
    k = min(k, len(names))
    score_fns = {ranking: _RANKINGS[ranking][0] for ranking in rankings}

    def rank_batch(inputs: pa.StructArray) -> pa.StructArray:
        shap = weights * (to_features(inputs) - means)
        fields = {"log_odds": pa.array(base_value + shap.sum(axis=1))}
        for ranking, score_fn in score_fns.items():
            top_indices = top_k_indices(score_fn(shap), k)
            values = to_lists(np.take_along_axis(shap, top_indices, axis=1))
            fields[f"{ranking}_features"] = pa.ListArray.from_arrays(
                values.offsets, names.take(top_indices.ravel())
            )
            fields[f"{ranking}_values"] = values
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    fields_ddl = "".join(
        f", {r}_features: array<string>, {r}_values: array<double>" for r in rankings
    )

    @arrow_udf(f"struct<log_odds: double{fields_ddl}>")
    def rank_contributions(inputs: pa.Array) -> pa.Array:
        return apply_in_slices(rank_batch, inputs, len(names))

    ranked_df = df.drop("log_odds").withColumn(
        "_ranked", rank_contributions(expr(inputs_expr))
    )
    return ranked_df.selectExpr(
        "* EXCEPT (_ranked)", f"{double(base_value)} AS base_value", "_ranked.*"
    )


def _mean_over_companies(total_col: str) -> str:
    """Build a SQL expression for the mean over all companies from a sum column of ``aggregate_feature_stats``."""
    return f"sum({total_col}) / sum(companies)"
