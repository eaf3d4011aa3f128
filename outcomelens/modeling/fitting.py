"""Fit a class-balanced logistic regression model and its preprocessing parameters."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from outcomelens.errors import UnusableDataError
from outcomelens.functions.kernels import filled, apply_in_slices, to_matrix, to_packed
from outcomelens.functions.sql import double, with_columns
from outcomelens.modeling import preprocessing
from outcomelens.modeling.category_slots import CategorySlots
from outcomelens.modeling.feature_sets import FeatureSet
from outcomelens.modeling.linear_model import LinearModel, Term
from outcomelens.modeling.scoring import centered_numeric_input
from outcomelens.modeling.solvers import DesignMatrix, SolverResult, solve
from outcomelens.operators.vectors import with_vectors
from outcomelens.schema import VECTOR_COLUMN, VECTOR_PREFIX, require_columns
from outcomelens.session import run_concurrently
from outcomelens.sources.scratch import cached

_VALUES_PER_TASK = 250_000
_MAX_MOVED_VALUES = 50_000_000

_LOG = logging.getLogger("outcomelens")


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training metadata."""

    model: LinearModel
    train_count: int
    iterations: int
    converged: bool
    dropped_numbers: list[str]
    dropped_categories: list[str]

    def summary(self) -> dict:
        """Return the training metadata as a JSON-serialisable dict."""
        return {
            "train_count": self.train_count,
            "iterations": self.iterations,
            "converged": self.converged,
            "dropped_all_null_numeric_columns": self.dropped_numbers,
            "dropped_all_null_categorical_columns": self.dropped_categories,
        }


def fit_model(
    rows: DataFrame,
    features: FeatureSet,
    vectors: DataFrame | None = None,
    solver: Callable[[DesignMatrix, int], SolverResult] = solve,
) -> FitResult:
    """Fit preprocessing parameters and weights using only ``rows``, which must have a ``true_label`` column.

    The objective is the summed class-balanced log loss plus an L2 penalty of half the sum of squared weights;
    the intercept is not penalised. All-null columns are dropped, and categorical columns may have
    any cardinality. Text vectors are read from ``rows`` or joined from ``vectors``.
    """
    require_columns(rows, [*features.columns, "true_label"])
    train_df = (
        with_vectors(rows, vectors)
        if features.vector_dimensions
        else with_columns(rows, **{VECTOR_COLUMN: "array()"})
    )
    class_counts, numeric_terms, slots = run_concurrently(
        rows.sparkSession,
        lambda: preprocessing.count_rows_per_class(rows),
        lambda: _build_numeric_terms(rows, features.numbers),
        lambda: CategorySlots.learn(
            rows, features.categories, features.min_category_rows
        ),
    )
    if not all(class_counts):
        raise UnusableDataError(
            f"Training needs both classes, but has {class_counts[0]} survivors and {class_counts[1]} failures"
        )

    design_df = _select_design_columns(
        slots.with_slots(train_df), numeric_terms, class_counts
    )
    if features.vector_dimensions:
        design_df = _with_packed_vectors(design_df, features.vector_dimensions)
    with cached(
        _repartition_for_training(
            design_df,
            sum(class_counts) * (len(numeric_terms) + features.vector_dimensions),
        )
    ) as design_df:
        vector_terms = _build_vector_terms(design_df, features.vector_dimensions)
        design_matrix = DesignMatrix(
            design_df,
            number_count=len(numeric_terms),
            category_count=len(slots.columns),
            slot_count=slots.count,
            frequent_slots=slots.most_frequent(),
            vector_centers=[term.center for term in vector_terms],
            vector_scales=[term.scale for term in vector_terms],
        )
        solution = solver(design_matrix, features.max_iterations)
    if not solution.converged:
        _LOG.warning(
            "The %s model has not converged after %d iterations",
            features.mode,
            solution.iterations,
        )
    model = _assemble_model(
        features.mode,
        numeric_terms,
        vector_terms,
        slots,
        solution.weights,
        sum(class_counts),
    )
    used_columns = set(model.columns())
    return FitResult(
        model,
        train_count=sum(class_counts),
        iterations=solution.iterations,
        converged=solution.converged,
        dropped_numbers=[
            column for column in features.numbers if column not in used_columns
        ],
        dropped_categories=[
            column for column in features.categories if column not in used_columns
        ],
    )


def _build_numeric_terms(rows: DataFrame, columns: Sequence[str]) -> list[Term]:
    return [
        Term(
            0,
            f"num__{s.column_name}",
            "num",
            s.column_name,
            None,
            s.fill_value,
            s.center,
            s.spread,
            mean=0.0,
        )
        for s in preprocessing.fit_numeric_scalings(rows, columns)
        if s.observed_count
    ]


def _build_vector_terms(rows: DataFrame, dimensions: int) -> list[Term]:
    scalings = (
        sorted(preprocessing.vector_scaling(rows, dimensions).collect())
        if dimensions
        else []
    )
    return [
        Term(
            0,
            s.feature,
            "emb",
            f"{VECTOR_PREFIX}{s.dimension_no}",
            None,
            0.0,
            s.center,
            s.spread,
            mean=0.0,
        )
        for s in scalings
    ]


def _select_design_columns(
    rows: DataFrame, numbers: Sequence[Term], class_counts: Sequence[int]
) -> DataFrame:
    """Select the columns that ``DesignMatrix`` expects, leaving the vector as an unpacked array."""
    scaled_exprs = (
        f"{centered_numeric_input(term)} / {double(term.scale)}" for term in numbers
    )
    return rows.selectExpr(
        "true_label",
        f"{preprocessing.class_weight(class_counts)} AS class_weight",
        f"CAST(array({', '.join(scaled_exprs)}) AS array<double>) AS numbers",
        "slots",
        f"CAST({VECTOR_COLUMN} AS array<float>) AS {VECTOR_COLUMN}",
    )


def _with_packed_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    """Pack each vector into a single binary value, filling missing elements with 0.

    Spark serialises arrays to Python element by element, which would dominate the cost of each
    training pass. Binary values are copied in bulk.
    """

    @arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda chunk: to_packed(filled(to_matrix(chunk, dimensions), 0.0)),
            vectors,
            dimensions,
        )

    return rows.withColumn(VECTOR_COLUMN, pack(VECTOR_COLUMN))


def _repartition_for_training(rows: DataFrame, value_count: int) -> DataFrame:
    """Repartition the training set if it is large enough to benefit from parallelism but still cheap to shuffle."""
    num_partitions = min(
        value_count // _VALUES_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and value_count <= _MAX_MOVED_VALUES
        else rows
    )


def _assemble_model(
    mode: str,
    numbers: list[Term],
    vector_terms: list[Term],
    slots: CategorySlots,
    weights: np.ndarray,
    row_count: int,
) -> LinearModel:
    """Build the model from fitted weights, numbering terms in the order intercept, numeric, indicator, vector."""
    indicator_offset = 1 + len(numbers)
    dense_width = 1 + len(numbers) + len(vector_terms)
    indicators_df, intercept_adjustment = slots.terms(
        weights[dense_width:], indicator_offset, row_count
    )
    dense_weights = [weights[0] + intercept_adjustment, *weights[1:dense_width]]
    dense_terms = [
        Term(0, "intercept", "intercept", fill_value=1.0, mean=1.0),
        *numbers,
        *vector_terms,
    ]
    terms = tuple(
        term._replace(
            term_no=index + slots.value_count * (index >= indicator_offset),
            weight=float(weight),
        )
        for index, (term, weight) in enumerate(
            zip(dense_terms, dense_weights, strict=True)
        )
    )
    model = LinearModel(mode, terms, indicators_df)
    return model.holding() if slots.are_few else model
