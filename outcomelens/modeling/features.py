"""The imputed and standardised values that a model sees for a row: as an array, as long rows or as a matrix.

A feature's *position* is its index in ``LinearModel.features``.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from outcomelens.functions.kernels import filled, apply_in_slices, to_lists, to_matrix
from outcomelens.functions.numbers import finite_or_null
from outcomelens.functions.sql import aggregate, constant, identifier, with_columns
from outcomelens.modeling.linear_model import LinearModel, Term
from outcomelens.schema import VECTOR_COLUMN, require_columns

# What a term reads: its kind, and the table column.
_Source = tuple[str, str]

_TERMS_TYPE = (
    "array<struct<position: int, reader: int, element: int, category: string, "
    "fill: double, center: double, scale: double>>"
)


def with_named_features(table: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``feature_values`` in term order, with their names as its metadata, and the ``active_categories``."""
    model = model.holding()
    row_inputs, to_features = feature_matrix(table, model)
    names = [term.feature for term in model.features]
    when_active = np.array(
        [
            (1 - term.center) / term.scale if term.kind == "cat" else np.nan
            for term in model.features
        ]
    )

    def name_features(inputs: pa.StructArray) -> pa.StructArray:
        values = to_features(inputs)
        rows, positions = np.nonzero(values == when_active)
        offsets = np.searchsorted(rows, np.arange(len(inputs) + 1))
        active = pa.ListArray.from_arrays(
            offsets, pa.array(names, pa.string()).take(positions)
        )
        return pa.StructArray.from_arrays(
            [to_lists(values), active], ["feature_values", "active_categories"]
        )

    @arrow_udf(
        "struct<feature_values: array<double>, active_categories: array<string>>"
    )
    def named_features(inputs: pa.Array) -> pa.Array:
        return apply_in_slices(name_features, inputs, len(names))

    named = table.withColumn("_named", named_features(expr(row_inputs))).selectExpr(
        "* EXCEPT (_named)", "_named.*"
    )
    return named.withMetadata("feature_values", {"feature_names": names})


def explode_features(
    table: DataFrame,
    model: LinearModel,
    keep: Sequence[str] = (),
    positions: Iterable[int] | None = None,
) -> DataFrame:
    """The ``keep`` columns with one ``position`` and ``feature_value`` per row, for all features or some.

    The terms are one array literal that generated code loops over. The plan is thus as small for
    a thousand features as for ten, and an aggregate on top never stores these rows.
    """
    features = model.features
    chosen = (
        dict(enumerate(features))
        if positions is None
        else {place: features[place] for place in positions}
    )
    sources = _get_sources(chosen.values())
    require_columns(table, (column for _, column in sources))
    cells = table.withColumn(
        "term", expr(f"explode({_terms_literal(chosen, sources)})")
    )
    value = f"({_term_input(sources)} - term.center) / term.scale"
    return cells.selectExpr(*keep, "term.position", f"{value} AS feature_value")


def aggregate_feature_stats(
    table: DataFrame,
    model: LinearModel,
    measure: str = "feature_value",
    extend: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Per ``position``, groups of ``companies`` with the ``low``, ``high`` and ``total`` of a measure, in one pass.

    ``measure`` is SQL over the columns of ``feature_rows`` and those that ``extend`` adds to them.
    Indicators are most of a model's features, but depend on one category each. They are worked out
    once per value that the model knows, and not once per company.
    """
    _require_inputs(table, model)
    indicators = {
        position: term
        for position, term in enumerate(model.features)
        if term.input_kind == "cat"
    }
    others = [
        position
        for position in range(len(model.features))
        if position not in indicators
    ]
    tally = {
        "companies": "count(*)",
        "low": f"min({measure})",
        "high": f"max({measure})",
        "total": f"sum({measure})",
    }
    if not indicators:
        return aggregate(extend(explode_features(table, model)), ["position"], **tally)

    # During the pass, one indicator stands in for all those of its column and is tallied by the column's value.
    stand_ins = {
        _get_term_source(term): position for position, term in indicators.items()
    }
    known = [
        [term.category for term in model.indicators(column)] for _, column in stand_ins
    ]
    rows = explode_features(
        table,
        model,
        [f"{_category_value_index(stand_ins, known)} AS value_no"],
        [*others, *stand_ins.values()],
    )
    groups = aggregate(extend(rows), ["position", "value_no"], **tally)

    # A stand-in's group then becomes one per indicator of its column. Other groups get no term and stay as they are.
    reader = f"array_position({constant(list(stand_ins.values()), 'array<int>')}, position) - 1"
    own_terms = f"filter({_terms_literal(indicators, list(stand_ins))}, term -> term.reader = {reader})"
    value = f"get({constant(known, 'array<array<string>>')}[term.reader], int(value_no) - 1)"
    pairs = with_columns(
        with_columns(groups, term=f"explode_outer({own_terms})"),
        position="coalesce(term.position, position)",
        feature_value=f"(IF(value_no < 0, term.fill, IF({value} = term.category, 1D, 0D)) - term.center) / term.scale",
    )
    of_indicator = {
        "low": measure,
        "high": measure,
        "total": f"companies * ({measure})",
    }
    columns = (
        f"IF(term IS NULL, {name}, {text}) AS {name}"
        for name, text in of_indicator.items()
    )
    return extend(pairs).selectExpr("position", "companies", *columns)


def feature_matrix(
    table: DataFrame, model: LinearModel
) -> tuple[str, Callable[[pa.StructArray], np.ndarray]]:
    """For Arrow functions: SQL for a row's inputs, and a function from a batch of them to its feature values."""
    _require_inputs(table, model)
    features = model.features
    fill = np.array([term.fill_value for term in features])
    center = np.array([term.center for term in features])
    scale = np.array([term.scale for term in features])
    places: dict[_Source, list[int]] = {source: [] for source in _get_sources(features)}
    for position, term in enumerate(features):
        if term.input_kind != "fixed":
            places[_get_term_source(term)].append(position)
    categories = pa.array([term.category for term in features], pa.string())
    elements = [term.element for term in model.terms_reading("emb")]

    def to_features(inputs: pa.StructArray) -> np.ndarray:
        values = np.full((len(fill), len(inputs)), np.nan)
        for field, ((kind, _), positions) in enumerate(places.items()):
            if kind == "num":
                values[positions] = inputs.field(field).to_numpy(zero_copy_only=False)
            elif kind == "emb":
                values[positions] = to_matrix(inputs.field(field), max(elements) + 1).T[
                    elements
                ]
            else:
                encoded = inputs.field(field).dictionary_encode()
                codes = encoded.indices.fill_null(-1).to_numpy()
                wanted = (
                    pc.index_in(categories.take(positions), encoded.dictionary)
                    .fill_null(-1)
                    .to_numpy()
                )
                values[positions] = np.where(
                    codes < 0, np.nan, codes == wanted[:, None]
                )
        return (filled(values.T, fill) - center) / scale

    types = {"num": "double", "cat": "string", "emb": "array<float>"}
    fields = [f"CAST({identifier(column)} AS {types[kind]})" for kind, column in places]
    return f"struct({', '.join(fields) or 'true'})", to_features


def _require_inputs(table: DataFrame, model: LinearModel) -> None:
    require_columns(table, (column for _, column in _get_sources(model.terms)))


def _get_term_source(term: Term) -> _Source:
    return term.kind, VECTOR_COLUMN if term.kind == "emb" else term.source_column


def _get_sources(terms: Iterable[Term]) -> list[_Source]:
    """What the terms read, the sources of most terms first, since they are tested in this order."""
    uses = Counter(
        _get_term_source(term) for term in terms if term.input_kind != "fixed"
    )
    return [source for source, _ in uses.most_common()]


def _category_value_index(
    stand_ins: Mapping[_Source, int], known: Sequence[list[str | None]]
) -> str:
    """SQL for the place, from 1, of the value that a stand-in ``term`` reads among the ``known`` ones of its column.

    Values that no term names behave alike, so they all get 0. Null gets -1, as does any other term.
    """
    branches = (
        f"WHEN {position} THEN array_position({constant(values, 'array<string>')}, string({identifier(column)}))"
        for ((_, column), position), values in zip(stand_ins.items(), known)
    )
    return f"coalesce(CASE term.position {' '.join(branches)} END, -1)"


def _terms_literal(terms: Mapping[int, Term], sources: Sequence[_Source]) -> str:
    """Terms by position as an array literal; ``reader`` is the index of a term's source."""
    entries = [
        {
            "position": position,
            "reader": (
                -1
                if term.input_kind == "fixed"
                else sources.index(_get_term_source(term))
            ),
            "element": term.element if term.input_kind == "emb" else -1,
            "category": term.category,
            "fill": term.fill_value,
            "center": term.center,
            "scale": term.scale,
        }
        for position, term in terms.items()
    ]
    return constant(entries, _TERMS_TYPE)


def _term_input(sources: Sequence[_Source]) -> str:
    """SQL for the input, in the current row, of the entry ``term`` of such a literal."""

    def read(kind: str, column: str) -> str:
        if kind == "cat":
            return f"IF({column} IS NULL, NULL, double(string({column}) <=> term.category))"
        return finite_or_null(
            f"get({column}, term.element)" if kind == "emb" else column
        )

    branches = (
        f"WHEN {n} THEN {read(kind, identifier(column))}"
        for n, (kind, column) in enumerate(sources)
    )
    return f"coalesce(CASE term.reader {' '.join(branches)} WHEN -1 THEN NULL END, term.fill)"
