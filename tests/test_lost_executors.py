"""Tests that results are unchanged when executors lose all cached blocks and shuffle output between actions."""

import pytest

from outcomelens.modeling import solvers
from outcomelens.modeling.feature_sets import EMBEDDING
from outcomelens.modeling.fitting import fit_model
from outcomelens.operators import evaluation
from outcomelens.operators.labels import labelled
from tests.support import simulate_executor_loss

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_fit_recomputes_cached_rows_after_executor_loss(spark, tiny):
    solutions = []

    def solve_before_and_after_executor_loss(design, max_iterations):
        solutions.append(solvers.solve(design, max_iterations))
        simulate_executor_loss(spark)
        solutions.append(solvers.solve(design, max_iterations))
        return solutions[-1]

    fit_model(
        labelled(tiny.profiles()),
        EMBEDDING,
        tiny.table("profile_vectors"),
        solve_before_and_after_executor_loss,
    )
    assert solutions[1].weights == pytest.approx(solutions[0].weights, abs=1e-9)


@pytest.mark.parametrize(
    "measure", [evaluation.classification_metrics, evaluation.recall_thresholds]
)
def test_range_partitioned_metrics_are_unchanged_after_executor_loss(
    spark, rough, measure
):
    metrics_df = measure(
        evaluation.get_valid_predictions(rough.table("test_predictions"))
    )
    before = set(metrics_df.collect())
    simulate_executor_loss(spark)
    assert set(metrics_df.collect()) == before
