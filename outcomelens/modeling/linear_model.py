"""A logistic regression model and its preprocessing parameters, stored as a table with one row per term."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from outcomelens.errors import MissingInputError, UnusableDataError
from outcomelens.functions.sql import aggregate, string, string_literals, with_columns
from outcomelens.operators.ordering import with_ranks
from outcomelens.schema import (
    EXTERNAL_CATEGORICAL_COLUMNS,
    EXTERNAL_FEATURES,
    EXTERNAL_NUMERIC_COLUMNS,
    VECTOR_PREFIX,
)
from outcomelens.sources import files
from outcomelens.sources.scratch import materialize
from outcomelens.sources.tables import read_table, create_small_dataframe, write_table

# Maximum number of indicators kept on the driver and inlined in query plans. Larger sets are joined as a DataFrame.
MAX_HELD_INDICATORS = 512

# SQL expression for a term's scaling divisor; a spread of 0 is treated as 1.
SCALE = "IF(spread = 0, 1D, spread)"
TERM_SCHEMA = (
    "term_no int, feature string, kind string, source_column string, category string, "
    "fill_value double, center double, spread double, weight double, mean double"
)
_ELEMENT = re.compile(f"(?:emb__)?{VECTOR_PREFIX}([0-9]+)")


class Term(NamedTuple):
    """One additive term of the log-odds: ``weight * (input - center) / spread``.

    The input depends on ``kind``: 1 ('intercept'), the value of ``source_column`` ('num'), a 0/1 indicator
    of whether that column equals ``category`` ('cat'), or the referenced vector element ('emb').
    Missing inputs are imputed with ``fill_value``. ``mean``, if known, is the average of
    ``(input - center) / spread`` over the training set or another background dataset.
    """

    term_no: int
    feature: str
    kind: str
    source_column: str | None = None
    category: str | None = None
    fill_value: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    weight: float = 0.0
    mean: float | None = None

    @property
    def scale(self) -> float:
        """The scaling divisor; a spread of 0 is treated as 1."""
        return self.spread or 1.0

    @property
    def element(self) -> int | None:
        """The vector index of an 'emb' term, parsed from ``source_column`` or, if that is None, from ``feature``."""
        match = _ELEMENT.fullmatch(
            self.feature if self.source_column is None else self.source_column
        )
        if not match and self.source_column is not None:
            raise UnusableDataError(
                f"Term {self.feature} reads {self.source_column!r}, which is no vector element"
            )
        return int(match[1]) if match else None

    @property
    def input_kind(self) -> str:
        """The term's ``kind``, or 'fixed' if it has no input source and is therefore constant across rows."""
        source = self.element if self.kind == "emb" else self.source_column
        return "fixed" if self.kind == "intercept" or source is None else self.kind

    @property
    def default_input(self) -> float:
        """The input used when no value is available."""
        return 1.0 if self.kind == "intercept" else self.fill_value

    def effect(self, value: float) -> float:
        """Return the term's log-odds contribution for the given input value."""
        return self.weight * (value - self.center) / self.scale


class IndicatorTotals(NamedTuple):
    """A column's indicator count and its total log-odds contributions for unseen and null values."""

    count: int
    unseen_effect: float
    null_effect: float


@dataclass(frozen=True)
class LinearModel:
    """A model defined by its terms, which hold all scoring and attribution parameters, including the feature list.

    Categorical cardinality can grow with the data. High-cardinality models store their indicator terms in
    ``indicator_table``, whose columns match the fields of ``Term``; ``terms`` holds all other terms, in order.
    """

    mode: str
    terms: tuple[Term, ...]
    indicator_table: DataFrame | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, mode: str | None = None
    ) -> "LinearModel":
        """Load a saved model; ``mode`` selects one if the table contains several."""
        files.require_exists(spark, location, "saved model")
        terms_df = read_table(spark, location, ("model_mode", *Term._fields[:-1]))
        terms_df = (
            terms_df
            if "mean" in terms_df.columns
            else with_columns(terms_df, mean="double(NULL)")
        )
        terms_df = terms_df.filter(f"model_mode = {string(mode)}") if mode else terms_df
        terms_df = terms_df.selectExpr("model_mode", *Term._fields)

        rows, indicators_df = terms_df.take(MAX_HELD_INDICATORS + 1), None
        if len(rows) > MAX_HELD_INDICATORS:
            is_indicator = "kind = 'cat' AND source_column IS NOT NULL"
            rows = terms_df.filter(is_indicator).take(MAX_HELD_INDICATORS + 1)
            if len(rows) > MAX_HELD_INDICATORS:
                # Materialize a copy so that retraining can overwrite the saved model while this one is in use.
                rows, indicators_df = [], materialize(
                    terms_df.filter(is_indicator).distinct()
                )
            rows += terms_df.filter(f"NOT ({is_indicator})").collect()
        modes = {row.model_mode for row in rows}
        if indicators_df is not None:
            modes |= {
                row.model_mode
                for row in indicators_df.select("model_mode").distinct().collect()
            }
        if not modes:
            raise MissingInputError(
                f"No {mode or 'saved'} model at {location}; train it first"
            )
        if len(modes) > 1:
            choices = ", ".join(sorted(modes))
            raise UnusableDataError(
                f"{location} holds several models; choose one of the modes {choices}"
            )
        terms = _sort_distinct_terms(Term(*row[1:]) for row in rows)
        return cls(
            modes.pop(),
            terms,
            None if indicators_df is None else indicators_df.drop("model_mode"),
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the terms table, overwriting any existing model at ``location``."""
        write_table(
            self.term_table(spark).selectExpr(
                f"{string(self.mode)} AS model_mode", "*"
            ),
            location,
        )

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Return the union of the in-memory terms and the indicator table."""
        terms_df = create_small_dataframe(spark, self.terms, TERM_SCHEMA).coalesce(1)
        return (
            terms_df
            if self.indicator_table is None
            else terms_df.union(self.indicator_table)
        )

    def holding(self, features: Iterable[str] | None = None) -> "LinearModel":
        """Return an equivalent model with the named indicators collected into ``terms``.

        If ``features`` is None, collect all indicators, as needed for outputs that list every feature in every row.
        """
        if self.indicator_table is None:
            return self
        predicate = (
            "true"
            if features is None
            else f"(feature IN ({string_literals(features) or 'NULL'})) IS TRUE"
        )
        terms = _sort_distinct_terms(
            [
                *self.terms,
                *map(Term._make, self.indicator_table.filter(predicate).collect()),
            ]
        )
        remaining_df = (
            None
            if features is None
            else self.indicator_table.filter(f"NOT ({predicate})")
        )
        return LinearModel(self.mode, terms, remaining_df)

    @property
    def features(self) -> list[Term]:
        """The in-memory terms, excluding the intercept."""
        return [term for term in self.terms if term.kind != "intercept"]

    @property
    def feature_count(self) -> int:
        """The total number of features, including those in ``indicator_table``."""
        return len(self.features) + sum(
            totals.count for totals in self.table_totals.values()
        )

    @cached_property
    def table_totals(self) -> dict[str, IndicatorTotals]:
        """The totals of ``indicator_table``, keyed by source column."""
        if self.indicator_table is None:
            return {}
        totals_df = aggregate(
            self.indicator_table,
            ["source_column"],
            count="count(*)",
            unseen_effect=f"sum(weight * (0 - center) / {SCALE})",
            null_effect=f"sum(weight * (fill_value - center) / {SCALE})",
        )
        return {
            column: IndicatorTotals(*values)
            for column, *values in sorted(totals_df.collect())
        }

    def terms_reading(self, input_kind: str) -> list[Term]:
        """Return the in-memory terms with the given ``Term.input_kind``."""
        return [term for term in self.terms if term.input_kind == input_kind]

    def indicators(self, column: str) -> list[Term]:
        """Return the in-memory 'cat' terms for ``column``."""
        return [
            term
            for term in self.terms
            if term.kind == "cat" and term.source_column == column
        ]

    def columns(self, *kinds: str) -> list[str]:
        """Return the model's input columns, optionally filtered by kind ('num' or 'cat')."""
        selected_kinds = kinds or ("num", "cat")
        term_columns = [
            term.source_column
            for term in self.terms
            if term.kind in selected_kinds and term.source_column is not None
        ]
        return list(
            dict.fromkeys(
                [*term_columns, *(self.table_totals if "cat" in selected_kinds else ())]
            )
        )

    @property
    def reads_vector(self) -> bool:
        """Whether the model requires a text vector."""
        return any(term.input_kind == "emb" for term in self.terms)

    @property
    def reads_external(self) -> bool:
        """Whether the model requires features from external datasets."""
        return not set(EXTERNAL_FEATURES).isdisjoint(self.columns())

    def for_serving(self) -> "LinearModel":
        """Return a copy for serving, in which missing numeric values are 0 and missing categories match no indicator.

        External features are not part of a request, so they keep their training-time imputation.
        """
        external_columns = (*EXTERNAL_NUMERIC_COLUMNS, *EXTERNAL_CATEGORICAL_COLUMNS)
        terms = (
            (
                t._replace(fill_value=0.0)
                if t.kind in ("num", "cat") and t.source_column not in external_columns
                else t
            )
            for t in self.terms
        )
        df = self.indicator_table
        if df is not None:
            df = with_columns(
                df,
                fill_value=f"IF(source_column IN ({string_literals(external_columns)}), fill_value, 0D)",
            )
        return replace(self, terms=tuple(terms), indicator_table=df)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the weights ranked by absolute value; the intercept has a null rank."""
        weights_df = self.term_table(spark).selectExpr(
            "feature", "kind", "weight", "abs(weight) AS abs_weight"
        )
        sort_keys = ["kind = 'intercept'", "0 - abs_weight", "feature"]
        ranked_df = with_ranks(
            weights_df, "rank_no", sort_keys, rows=self.feature_count + 1
        )
        return with_columns(ranked_df, rank_no="IF(kind = 'intercept', NULL, rank_no)")


def _sort_distinct_terms(terms: Iterable[Term]) -> tuple[Term, ...]:
    return tuple(sorted(set(terms), key=lambda term: term[:2]))
