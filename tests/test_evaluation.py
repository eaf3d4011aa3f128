"""Tests for evaluation metrics against known values and brute-force pairwise AUC."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from outcomelens.operators import evaluation
from outcomelens.plans.evaluation import compare_holdouts, measure_holdouts
from outcomelens.queries.evaluation import approx_roc_auc
from outcomelens.sources.tables import create_small_dataframe
from tests.brute_force import compute_pairwise_auc
from tests.support import collect_by_key, get_physical_plan

PREDICTIONS_SCHEMA = "profile_id bigint, run_name string, model_mode string, true_label int, failure_probability double"


def make_predictions_df(spark, rows):
    return create_small_dataframe(
        spark,
        [(profile_id, *row) for profile_id, row in enumerate(rows)],
        PREDICTIONS_SCHEMA,
    )


def make_confusion_matrix_rows(run: str, mode: str, matrix) -> list[tuple]:
    """Build prediction rows that produce the given confusion matrix. A score of exactly 0.5 predicts survival."""
    return [
        (run, mode, label, p)
        for label, counts in enumerate(matrix)
        for p, n in zip((0.5, 0.9), counts)
        for _ in range(n)
    ]


def documents(spark, location: str) -> list[dict]:
    return [json.loads(row.value) for row in spark.read.text(location).collect()]


@pytest.fixture
def hard_scores(spark):
    """Return predictions and expected AUCs for dispersed, tied and clustered scores, plus a single-class holdout."""
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 6_000)
    base_scores = 1 / (1 + np.exp(-rng.normal(labels)))
    scores = {
        "spread": base_scores,
        "tied": base_scores.round(1),
        "crowded": 0.5 + base_scores * 1e-9,
    }
    rows = [
        ("run", mode, int(label), float(p))
        for mode, values in scores.items()
        for label, p in zip(labels, values)
    ]
    expected = {
        mode: compute_pairwise_auc(labels, values) for mode, values in scores.items()
    }
    return make_predictions_df(spark, [*rows, ("run", "one class", 1, 0.3)]), {
        **expected,
        "one class": None,
    }


def test_metric_documents_match_known_confusion_matrix(spark, stored, output):
    invalid_rows = [
        ("a", "baseline", None, 0.2),
        ("a", "baseline", 1, math.nan),
        ("a", "baseline", 2, 0.5),
        ("a", "baseline", 0, 1.1),
    ]
    predictions = make_predictions_df(
        spark,
        make_confusion_matrix_rows("a", "baseline", [[84, 36], [12, 53]])
        + invalid_rows,
    )
    result = measure_holdouts(spark, stored(predictions.union(predictions)), output)

    (document,) = documents(spark, f"{output}/documents.json")
    assert result.report == {"invalid_rows": 4}
    assert document["confusion_matrix"] == [[84, 36], [12, 53]]
    summary_metrics = [
        document[name] for name in ("accuracy", "precision", "recall", "f1")
    ]
    assert summary_metrics == pytest.approx(
        [0.740541, 0.595506, 0.815385, 0.688312], abs=1e-6
    )
    assert {
        name: list(row.values())
        for name, row in document["classification_report"].items()
    } == {
        "0": pytest.approx([0.875, 0.7, 0.777778, 120], abs=1e-6),
        "1": pytest.approx([0.595506, 0.815385, 0.688312, 65], abs=1e-6),
        "macro avg": pytest.approx([0.735253, 0.757692, 0.733045, 185], abs=1e-6),
        "weighted avg": pytest.approx([0.776799, 0.740541, 0.746344, 185], abs=1e-6),
    }


def test_deltas_use_baseline_from_same_run(spark, stored, output):
    rows = [
        *make_confusion_matrix_rows("both", "baseline", [[84, 36], [12, 53]]),
        *make_confusion_matrix_rows("both", "embedding", [[85, 35], [15, 50]]),
        *make_confusion_matrix_rows("alone", "embedding", [[1, 0], [0, 1]]),
        *make_confusion_matrix_rows("one class", "baseline", [[2, 0], [0, 0]]),
        *make_confusion_matrix_rows("one class", "embedding", [[1, 0], [0, 1]]),
    ]
    comparison_df = compare_holdouts(
        spark, stored(make_predictions_df(spark, rows)), output
    ).table
    deltas = {
        (row.run_name, row.metric_name): row.delta for row in comparison_df.collect()
    }
    expected = {
        "accuracy": -0.010811,
        "precision": -0.00727,
        "recall": -0.046154,
        "f1": -0.021645,
    }
    assert {name: deltas["both", name] for name in expected} == expected
    assert (deltas["alone", "f1"], deltas["one class", "roc_auc"]) == (None, 1.0)
    runs = {
        document["run_name"]: document["models"]
        for document in documents(spark, f"{output}/comparisons.json")
    }
    assert runs["both"]["embedding"]["delta_vs_baseline"].items() >= expected.items()
    assert runs["alone"]["embedding"]["delta_vs_baseline"] is None


@pytest.mark.usefixtures("as_on_a_cluster")
def test_roc_auc_across_range_partitions_matches_pairwise_auc(hard_scores):
    predictions, expected = hard_scores
    assert collect_by_key(
        evaluation.classification_metrics(predictions), "model_mode", "roc_auc"
    ) == pytest.approx(expected, abs=1e-12)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_approximate_auc_is_within_error_bound_for_tied_and_clustered_scores(
    hard_scores,
):
    predictions, expected = hard_scores
    estimates = collect_by_key(
        evaluation.approximate_roc_auc(predictions), "model_mode", "roc_auc_estimate"
    )
    assert estimates == pytest.approx(expected, abs=0.0012)


def test_approximate_auc_counts_each_logged_prediction_once(spark, rough):
    groups = (
        evaluation.get_valid_predictions(rough.table("test_predictions"))
        .toPandas()
        .groupby(["run_name", "model_mode"])
    )
    estimates = approx_roc_auc(spark, rough.location).collect()
    assert len(estimates) == len(groups)
    for run, mode, failed_count, survived_count, estimate in estimates:
        rows = groups.get_group((run, mode))
        assert (failed_count, failed_count + survived_count) == (
            rows.true_label.sum(),
            len(rows),
        )
        assert estimate == pytest.approx(
            compute_pairwise_auc(rows.true_label, rows.failure_probability), abs=0.0012
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recall_thresholds_across_range_partitions_match_in_memory_sort(hard_scores):
    predictions, _ = hard_scores
    predictions_pdf: pd.DataFrame = predictions.toPandas()
    thresholds = evaluation.recall_thresholds(predictions).collect()
    assert len(thresholds) == 3 * predictions_pdf.model_mode.nunique()
    for row in thresholds:
        rows = predictions_pdf[predictions_pdf.model_mode == row.model_mode]
        positive_scores = np.sort(rows.failure_probability[rows.true_label == 1])[::-1]
        assert (
            row.threshold
            == positive_scores[
                math.ceil(len(positive_scores) * row.target_recall_pct / 100) - 1
            ]
        )
        assert row.flagged_count == (rows.failure_probability >= row.threshold).sum()


def test_exact_auc_shuffles_distinct_scores_only_for_range_partitioning(spark, capsys):
    plan = get_physical_plan(
        evaluation.classification_metrics(
            make_predictions_df(spark, [("r", "m", 1, 0.5)])
        ),
        capsys,
    )
    plan_nodes = [
        line for line in plan.splitlines() if "Exchange" in line or "partial_" in line
    ][::-1]
    node_after_range_shuffle = plan_nodes[
        [("rangepartitioning" in node) for node in plan_nodes].index(True) + 1
    ]
    assert (
        "partial_sum" in node_after_range_shuffle
        and "Exchange" not in node_after_range_shuffle
    )
