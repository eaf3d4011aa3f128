"""Minimising the weighted log loss plus half the sum of squared weights by Newton's method.

Passes over the data are what a fit costs, and Newton's method needs about five. Each pass sums the
gradient and the *core* of the Hessian: its block for the dense features and the most frequent
indicators. Conjugate gradients then find the step, with the core and the diagonal of the rest as
their preconditioner. They need no further pass while the core is the whole Hessian, and some when
it is not. The method and its tolerance are the same for a model of any width.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outcomelens.errors import UnusableDataError
from outcomelens.functions.kernels import LogisticBatch, to_matrix
from outcomelens.schema import VECTOR_COLUMN

# A fit has converged once a step changes no weight by more. It takes that step, which leaves about its square.
STEP_TOLERANCE = 2e-3

_RESIDUAL_TOLERANCE = 1e-2
_MAX_CG_ITERATIONS = 200
_BATCH_ROWS = 2_048
_TREE_REDUCE_FAN_IN = 16

_LinearOperator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DesignMatrix:
    """Cached training rows in compact form.

    ``rows`` has ``true_label``, ``class_weight``, the standardised ``numbers``, the indicator of each
    of the ``category_count`` columns in ``slots``, and the ``embedding``, packed and without gaps, which
    is standardised as it is read. Weights are ordered: intercept, numbers, vector elements, indicators.
    """

    rows: DataFrame
    number_count: int
    category_count: int
    slot_count: int
    frequent_slots: Sequence[int]
    vector_centers: Sequence[float]
    vector_scales: Sequence[float]

    @property
    def dense_width(self) -> int:
        """The number of weights before the indicators."""
        return 1 + self.number_count + len(self.vector_scales)

    @property
    def width(self) -> int:
        """The number of weights."""
        return self.dense_width + self.slot_count

    @property
    def core(self) -> np.ndarray:
        """The ascending positions of the weights whose Hessian is summed in full."""
        return np.array(
            [
                *range(self.dense_width),
                *(self.dense_width + slot for slot in sorted(self.frequent_slots)),
            ]
        )

    @cached_property
    def tasks(self) -> int:
        """How many tasks make a pass."""
        return self.rows.rdd.getNumPartitions()


class SolverResult(NamedTuple):
    """The weights in the order of the design, how many Newton steps found them, and whether they converged."""

    weights: np.ndarray
    iterations: int
    converged: bool


def solve(design: DesignMatrix, max_iterations: int) -> SolverResult:
    """Take Newton steps from zero; a step that raises the loss is halved."""
    penalty = np.array([0.0] + [1.0] * (design.width - 1))
    weights = step = np.zeros(design.width)
    best_loss = math.inf
    for iteration in range(1, max_iterations + 1):
        trial = weights + step
        loss, gradient, precondition = _compute_loss_and_derivatives(
            design, trial, penalty
        )
        if loss > best_loss * (1 + 1e-12):
            step = step / 2
            continue
        weights, best_loss = trial, loss
        if len(design.core) == design.width:
            step = precondition(-gradient)
        else:
            step = _solve_conjugate_gradient(
                _build_hessian_operator(design, weights, penalty),
                precondition,
                -gradient,
            )
        if np.abs(step).max() <= STEP_TOLERANCE:
            return SolverResult(weights + step, iteration, True)
    return SolverResult(weights, max_iterations, False)


def _compute_loss_and_derivatives(
    design: DesignMatrix, weights: np.ndarray, penalty: np.ndarray
) -> tuple[float, np.ndarray, _LinearOperator]:
    """From one pass: the penalised loss, its gradient, and the inverse of the Hessian's core and diagonal."""
    width, core = design.width, design.core

    def summands(slices: Iterable[LogisticBatch]) -> np.ndarray:
        loss = 0.0
        gradient = np.zeros(width)
        diagonal = np.zeros(width)
        block = np.zeros((len(core) + 1,) * 2)
        for rows in slices:
            row_loss, residuals, curvatures = rows.derivatives(weights)
            loss += row_loss
            rows.add_weighted(gradient, residuals)
            np.add.at(diagonal, rows.indicators, curvatures[:, None])
            rows.add_outer_products(block, core, curvatures)
        return np.concatenate(
            [[loss], gradient, diagonal, block[np.tril_indices(len(core))]]
        )

    sums = _tree_sum(design, summands)
    if not np.isfinite(sums).all():
        raise UnusableDataError("Some feature values are too large to be standardised")
    (loss,), gradient, diagonal, triangle = np.split(sums, np.cumsum([1, width, width]))
    block = np.diag(penalty[core])
    block[np.tril_indices(len(core))] += triangle
    block += np.tril(block, -1).T

    def precondition(vector: np.ndarray) -> np.ndarray:
        result = vector / (diagonal + 1)
        result[core] = np.linalg.solve(block, vector[core])
        return result

    return (
        loss + penalty @ np.square(weights) / 2,
        gradient + penalty * weights,
        precondition,
    )


def _build_hessian_operator(
    design: DesignMatrix, weights: np.ndarray, penalty: np.ndarray
) -> _LinearOperator:
    """Multiplication by the Hessian, at one pass each."""

    def times(vector: np.ndarray) -> np.ndarray:
        def summands(slices: Iterable[LogisticBatch]) -> np.ndarray:
            product = np.zeros(len(vector))
            for rows in slices:
                rows.add_weighted(
                    product, rows.derivatives(weights)[2] * rows.times(vector)
                )
            return product

        return _tree_sum(design, summands) + penalty * vector

    return times


def _solve_conjugate_gradient(
    times: _LinearOperator, precondition: _LinearOperator, target: np.ndarray
) -> np.ndarray:
    """The vector that ``times`` takes to ``target``, until the correction still due is a small share of it."""
    solution, residual = np.zeros(len(target)), target
    direction = correction = precondition(residual)
    for _ in range(_MAX_CG_ITERATIONS):
        if np.abs(correction).max() <= _RESIDUAL_TOLERANCE * np.abs(solution).max():
            break
        product = times(direction)
        energy = residual @ correction
        length = energy / (direction @ product)
        solution = solution + length * direction
        residual = residual - length * product
        correction = precondition(residual)
        direction = correction + residual @ correction / energy * direction
    return solution


def _tree_sum(
    design: DesignMatrix, summands: Callable[[Iterable[LogisticBatch]], np.ndarray]
) -> np.ndarray:
    """The sum of one vector per task, added up in a tree."""
    number_count = design.number_count
    category_count = design.category_count
    dense_width = design.dense_width
    dimensions = len(design.vector_scales)
    centers = np.concatenate([np.zeros(1 + number_count), design.vector_centers])
    scales = np.concatenate([np.ones(1 + number_count), design.vector_scales])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[LogisticBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = batch.slice(start, _BATCH_ROWS)
                numbers = to_matrix(rows["numbers"], number_count)
                elements = to_matrix(rows[VECTOR_COLUMN], dimensions)
                dense = np.hstack([np.ones((len(rows), 1)), numbers, elements])
                dense -= centers
                dense /= scales
                indicators = to_matrix(rows["slots"], category_count) + dense_width
                yield LogisticBatch(
                    dense,
                    indicators,
                    rows["true_label"].to_numpy(),
                    rows["class_weight"].to_numpy(),
                )

    def sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"sums": [summands(unpack(batches)).tobytes()]})

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(part.as_buffer())
            for batch in batches
            for part in batch["sums"]
        )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(parts(batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"sums": [total.tobytes()]})

    partial_sums = design.rows.mapInArrow(sum_rows, "sums binary")
    tasks = design.tasks
    while tasks > _TREE_REDUCE_FAN_IN:
        tasks = math.ceil(tasks / _TREE_REDUCE_FAN_IN)
        partial_sums = partial_sums.repartition(tasks).mapInArrow(add_up, "sums binary")
    return sum(parts(partial_sums.toArrow().to_batches()))
