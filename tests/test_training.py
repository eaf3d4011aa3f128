"""Compare fitted models with an exact in-memory reference solution and check training job outputs."""

import json
import math
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from outcomelens.errors import MissingColumnsError, MissingInputError, UnusableDataError
from outcomelens.functions.kernels import to_matrix, to_packed
from outcomelens.functions.sql import with_columns
from outcomelens.modeling import fitting, linear_model, solvers
from outcomelens.modeling.feature_sets import BASELINE, EMBEDDING, ENRICHED, FeatureSet
from outcomelens.modeling.fitting import fit_model
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.modeling.preprocessing import fit_numeric_scalings
from outcomelens.modeling.scoring import with_risk
from outcomelens.operators import ordering
from outcomelens.operators.labels import labelled
from outcomelens.operators.vectors import expand_vector_to_columns, with_vectors
from outcomelens.plans.training import fit_final_model, train_model
from outcomelens.queries import training as queries
from outcomelens.queries.enrichment import enrich_labeled_companies
from outcomelens.schema import EXTERNAL_FEATURES, TARGET
from outcomelens.sources.tables import create_small_dataframe
from tests.brute_force import (
    build_feature_matrix,
    predict_optimal_probabilities,
    fit_optimal_weights,
    compute_pairwise_auc,
)
from tests.support import collect_by_key

EDGE_CASE_FEATURES = FeatureSet(
    "odd",
    ("amount", "constant", "empty"),
    ("town", "single", "blank"),
    vector_dimensions=3,
)


def make_edge_case_companies(spark, towns: int = 6):
    """Build synthetic companies with missing values, infinities, constant and all-null columns and invalid vectors."""
    rng = np.random.default_rng(5)
    invalid_vectors = [None, [0.5], [math.nan, 1.0, None, 9.0]]
    rows = []
    for profile_id in range(max(900, 2 * towns)):
        amount = rng.lognormal(12, 1)
        vector = (rng.normal(0.3, 1, 3)).tolist()
        label = int(rng.logistic() < vector[0] - amount / 3e5)
        amount = (
            [None, math.inf, math.nan][profile_id % 3]
            if profile_id % 11 == 0
            else amount
        )
        vector = invalid_vectors[profile_id % 3] if profile_id % 13 == 0 else vector
        town = None if profile_id % 17 == 0 else f"O'Town {profile_id % towns}"
        rows.append(
            (
                profile_id,
                label,
                float(label),
                amount,
                7.0,
                None,
                town,
                "only",
                None,
                vector,
            )
        )
    schema = (
        f"profile_id bigint, true_label int, {TARGET} double, amount double, constant double, empty double, "
        "town string, single string, blank string, embedding array<float>"
    )
    return create_small_dataframe(spark, rows, schema)


def collect_with_profiles(predictions_df, dataset) -> pd.DataFrame:
    return predictions_df.join(
        with_vectors(dataset.profiles(), dataset.table("profile_vectors")), "profile_id"
    ).toPandas()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("one_task_rows", [0, ordering.ONE_TASK_ROWS])
def test_medians_are_exact_despite_quantile_sketch_error(
    spark, monkeypatch, one_task_rows
):
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", one_task_rows)
    df = spark.range(0, 60_000, 1, 7).selectExpr(
        "exp(randn(1) * 3) AS even",
        "IF(id = 0, NULL, randn(2)) AS odd",
        "IF(id % 3 = 0, 0.1D, randn(3)) AS tied",
        "double(id % 2) AS halves",
        "IF(id < 4, id * id, double('nan')) AS sparse",
    )
    pdf = df.toPandas()
    for scaling in fit_numeric_scalings(df, df.columns):
        column = pdf[scaling.column_name]
        imputed = column.fillna(column.median())
        assert scaling[1:3] == (column.count(), column.median())
        assert scaling[3:] == pytest.approx(
            (imputed.mean(), imputed.std(ddof=0)), rel=1e-9
        )


@pytest.mark.parametrize(
    ("towns", "tasks"), [(6, 20), (300, 1), (1_900, 1), (2_300, 2)]
)
def test_fit_matches_reference_on_edge_cases_across_feature_counts(
    spark, monkeypatch, towns, tasks
):
    monkeypatch.setattr(fitting, "_MAX_MOVED_VALUES", 0)
    df = make_edge_case_companies(spark, towns)
    fit = fit_model(df.repartition(tasks), EDGE_CASE_FEATURES)
    pdf = df.toPandas()
    feature_matrix = build_feature_matrix(pdf, pdf.profile_id >= 0, EDGE_CASE_FEATURES)
    terms = fit.model.holding().terms
    assert [(term.term_no, term.feature) for term in terms] == list(
        enumerate(feature_matrix.columns)
    )
    assert [term.weight for term in terms] == pytest.approx(
        list(fit_optimal_weights(feature_matrix, pdf.true_label)), abs=1e-4
    )
    assert [term.mean for term in terms] == pytest.approx(
        list(feature_matrix.mean()), abs=1e-9
    )
    assert (fit.converged, fit.dropped_numbers, fit.dropped_categories) == (
        True,
        ["empty"],
        ["blank"],
    )
    assert (len(fit.model.terms) < 10) == (towns > linear_model.MAX_HELD_INDICATORS)


def test_training_caches_vectors_once_as_packed_binary(
    spark, monkeypatch, stored, output
):
    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_cached_rdd_ids()
    observed = []

    def solver_spy(design, max_iterations):
        observed.append(
            (
                len(get_cached_rdd_ids() - initial_rdd_ids),
                dict(design.rows.dtypes)["embedding"],
            )
        )
        return solvers.solve(design, max_iterations)

    monkeypatch.setattr(
        "outcomelens.plans.training.fit_model", partial(fit_model, solver=solver_spy)
    )
    companies_df = make_edge_case_companies(spark).drop("true_label")
    pdf = (
        train_model(spark, stored(companies_df), output, EDGE_CASE_FEATURES)
        .table.join(companies_df, "profile_id")
        .toPandas()
    )
    assert observed == [(1, "binary")]
    assert (
        pdf.failure_probability
        - predict_optimal_probabilities(pdf, ~pdf.is_test, EDGE_CASE_FEATURES)
    ).abs().max() < 1e-4


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_packed_vector_slices_round_trip(kind):
    matrix = np.random.default_rng(5).normal(size=(9, 3)).astype(np.float32)
    packed = to_packed(matrix).cast(kind)
    for row_slice in (slice(0, 9), slice(4, 7), slice(9, 9)):
        assert np.array_equal(to_matrix(packed[row_slice], 3), matrix[row_slice])


def test_fit_reports_non_convergence(spark, caplog):
    fit = fit_model(
        make_edge_case_companies(spark), replace(EDGE_CASE_FEATURES, max_iterations=2)
    )
    assert fit.summary()["converged"] is False and "has not converged" in caplog.text


def test_extreme_value_is_standardised_without_overflow(spark):
    df = spark.range(0, 4, 1, 2).selectExpr(
        "int(id % 2) AS true_label", "1e200D * (id div 3) AS x"
    )
    (scaling,) = fit_numeric_scalings(df, ["x"])
    assert scaling[2:] == pytest.approx((0, 1e200 / 4, 1e200 * math.sqrt(3) / 4))
    assert fit_model(df, FeatureSet("huge", ("x",), ())).converged


@pytest.mark.parametrize("held_indicators", [3, linear_model.MAX_HELD_INDICATORS])
def test_rare_categories_are_scored_as_single_category(
    spark, monkeypatch, held_indicators
):
    monkeypatch.setattr(linear_model, "MAX_HELD_INDICATORS", held_indicators)
    town_template = (
        "IF(profile_id % 4 = 0 OR town IS NULL AND profile_id % 2 = 0, {}, town)"
    )
    rare_df = with_columns(
        make_edge_case_companies(spark), town=town_template.format("string(profile_id)")
    ).where("town IS NOT NULL")
    pooled_pdf = (
        with_columns(
            make_edge_case_companies(spark), town=town_template.format("'rare'")
        )
        .where("town IS NOT NULL")
        .toPandas()
    )
    model = fit_model(rare_df, replace(EDGE_CASE_FEATURES, min_category_rows=2)).model
    expected = predict_optimal_probabilities(
        pooled_pdf, pooled_pdf.profile_id >= 0, EDGE_CASE_FEATURES
    )
    assert len(model.holding().indicators("town")) == 6
    actual = collect_by_key(
        with_risk(rare_df, model), "profile_id", "failure_probability"
    )
    assert actual == pytest.approx(dict(zip(pooled_pdf.profile_id, expected)), abs=1e-4)


def test_perfectly_separated_classes_give_finite_weights(spark):
    df = spark.range(0, 400, 1, 1).selectExpr(
        "id AS profile_id", "int(id < 5) AS true_label", "double(id < 5) AS amount"
    )
    features = FeatureSet("separable", ("amount",), ())
    pdf = df.toPandas()
    expected = fit_optimal_weights(
        build_feature_matrix(pdf, pdf.profile_id >= 0, features), pdf.true_label
    )
    assert [
        term.weight for term in fit_model(df, features).model.terms
    ] == pytest.approx(list(expected), abs=1e-4)


@pytest.mark.parametrize(
    ("query", "features"),
    [
        (queries.train_baseline_model, BASELINE),
        (queries.train_embedding_model, EMBEDDING),
    ],
)
def test_predicted_probabilities_match_reference(spark, rough, query, features):
    pdf = collect_with_profiles(query(spark, rough.location), rough)
    assert len(pdf) == labelled(rough.profiles()).count()
    assert pdf.is_test.sum() == math.ceil(len(pdf) / 5)
    assert (
        pdf.failure_probability
        - predict_optimal_probabilities(pdf, ~pdf.is_test, features)
    ).abs().max() < 1e-4
    assert (pdf.predicted_label == (pdf.failure_probability > 0.5)).all()


def test_out_of_fold_predictions_match_reference(spark, rough):
    pdf = collect_with_profiles(
        queries.cross_validate_baseline(spark, rough.location), rough
    )
    assert sorted(set(pdf.fold_no)) == [0, 1, 2, 3, 4] and pdf.profile_id.is_unique
    for fold in range(5):
        errors = pdf.failure_probability - predict_optimal_probabilities(
            pdf, pdf.fold_no != fold, BASELINE
        )
        assert errors[pdf.fold_no == fold].abs().max() < 1e-4


def test_final_coefficients_match_reference_and_are_ranked_by_magnitude(spark, rough):
    pdf = labelled(rough.profiles()).toPandas()
    expected = fit_optimal_weights(
        build_feature_matrix(pdf, pdf.profile_id.notna(), BASELINE), pdf.true_label
    )
    coefficients = (
        queries.fit_baseline_coefficients(spark, rough.location)
        .toPandas()
        .set_index("feature")
    )
    assert coefficients.weight.to_dict() == pytest.approx(expected.to_dict(), abs=1e-4)
    ranked = coefficients.drop("intercept").sort_values("rank_no")
    assert (
        list(ranked.rank_no) == list(range(1, len(coefficients)))
        and ranked.abs_weight.is_monotonic_decreasing
    )


def test_feature_sets_are_compared_on_same_split(spark, rough):
    metrics_by_mode = {
        row.model_mode: row
        for row in queries.compare_feature_sets(spark, rough.location).collect()
    }
    total = labelled(rough.profiles()).count()
    assert metrics_by_mode.keys() == {"baseline", "enriched", "embedding"}
    for row in metrics_by_mode.values():
        assert (row.train_count + row.test_count, row.test_count) == (
            total,
            math.ceil(total / 5),
        )
        assert row.roc_auc_delta == pytest.approx(
            row.roc_auc - metrics_by_mode["baseline"].roc_auc
        )
    split_pdf = collect_with_profiles(
        queries.stratified_holdout_split(spark, rough.location), rough
    )
    external_df = enrich_labeled_companies(spark, rough.location).select(
        "profile_id", *EXTERNAL_FEATURES
    )
    split_pdf = split_pdf.merge(external_df.toPandas())
    for features in (BASELINE, ENRICHED, EMBEDDING):
        scores = predict_optimal_probabilities(split_pdf, ~split_pdf.is_test, features)[
            split_pdf.is_test
        ]
        assert metrics_by_mode[features.mode].roc_auc == pytest.approx(
            compute_pairwise_auc(split_pdf.true_label[split_pdf.is_test], scores),
            abs=1e-3,
        )


def test_training_on_wide_table_saves_model_metrics_and_baseline_comparison(
    spark, stored, output, tmp_path
):
    df = make_edge_case_companies(spark).drop("true_label")
    baseline_path = tmp_path / "baseline.json"
    baseline_path.write_text(
        json.dumps(
            {
                "accuracy": 0.5,
                "precision": 0.5,
                "recall": 0.5,
                "f1": 0.5,
                "roc_auc": None,
            }
        )
    )
    result = train_model(
        spark,
        stored(expand_vector_to_columns(df, 3)),
        output,
        EDGE_CASE_FEATURES,
        baseline_metrics=str(baseline_path),
    )

    rescored_df = with_risk(df, LinearModel.load(spark, f"{output}/model"))
    assert collect_by_key(
        rescored_df, "profile_id", "failure_probability"
    ) == collect_by_key(result.table, "profile_id", "failure_probability")

    holdout = spark.read.parquet(f"{output}/predictions/split=test").toPandas()
    metrics = json.loads(Path(output, "metrics.json").read_text())
    assert (
        metrics["confusion_matrix"]
        == pd.crosstab(holdout.true_label, holdout.predicted_label).to_numpy().tolist()
    )
    assert metrics["roc_auc"] == pytest.approx(
        compute_pairwise_auc(holdout.true_label, holdout.failure_probability)
    )
    assert metrics["dropped_all_null_numeric_columns"] == ["empty"]
    assert (
        collect_by_key(
            spark.read.parquet(f"{output}/feature_importance"), "feature", "rank_no"
        )["intercept"]
        is None
    )

    deltas = json.loads(Path(output, "comparison.json").read_text())["models"]["odd"][
        "delta_vs_baseline"
    ]
    assert deltas["accuracy"] == round(metrics["accuracy"] - 0.5, 6)
    assert deltas["roc_auc"] == round(metrics["roc_auc"], 6)


def test_training_raises_descriptive_errors_on_invalid_input(
    spark, tiny, stored, output
):
    with pytest.raises(MissingColumnsError) as exc_info:
        train_model(
            spark, stored(tiny.profiles().drop("latitude", "stage", TARGET)), output
        )
    assert exc_info.value.columns == ["latitude", "stage", TARGET]
    with pytest.raises(MissingColumnsError, match="emb_"):
        train_model(spark, tiny.path("startup_profiles"), output, EMBEDDING)
    with pytest.raises(MissingInputError):
        train_model(
            spark,
            tiny.path("startup_profiles"),
            output,
            EMBEDDING,
            vectors=f"{output}/absent",
        )
    with pytest.raises(UnusableDataError, match="both classes"):
        fit_final_model(spark, stored(tiny.profiles().where(f"{TARGET} = 0")), output)
