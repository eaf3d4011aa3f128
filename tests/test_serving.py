"""End-to-end serving tests against exact in-memory reference fits, plus payloads that hit parser limits."""

import json
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from outcomelens.errors import MissingInputError
from outcomelens.modeling import serving
from outcomelens.modeling.attribution import Explainer
from outcomelens.modeling.feature_sets import BASELINE, ENRICHED, FeatureSet
from outcomelens.modeling.fitting import fit_model
from outcomelens.modeling.linear_model import LinearModel, Term
from outcomelens.modeling.scoring import with_log_odds
from outcomelens.operators.external import with_external_features
from outcomelens.operators.labels import labelled
from outcomelens.plans.enrichment import read_external_companies
from outcomelens.plans.scoring import normalize_requests, score_requests
from outcomelens.queries import requests as queries
from outcomelens.queries.preparation_sql import PREPARED_COMPANIES
from outcomelens.queries.shared_sql import EXTERNAL_CTE, RAW_CTE, REQUESTS_CTE, name_key
from outcomelens.schema import (
    BASELINE_NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    NAME,
    SCORE_REQUESTS_SCHEMA,
    TARGET,
)
from outcomelens.sources.scratch import materialize
from outcomelens.sources.tables import create_small_dataframe
from outcomelens.streaming.requests import score_arrivals
from outcomelens.streaming.runner import FileStreamSource
from outcomelens.vocabulary import OUTCOME_STAGES
from tests.brute_force import build_feature_matrix, fit_optimal_weights
from tests.support import collect_by_key, connect_duckdb, get_physical_plan

ROUND_A_MODEL = LinearModel(
    "flags",
    (
        Term(0, "num__has_rounda", "num", "has_rounda", weight=2.0, mean=0.0),
        Term(1, "num__milestones", "num", "milestones", weight=0.0, mean=0.0),
        Term(2, "cat__sector_web", "cat", "sector", "web", mean=0.0),
    ),
)


def make_requests_df(spark, payloads):
    return create_small_dataframe(
        spark,
        [(i, datetime(2026, 1, 1), payload) for i, payload in enumerate(payloads)],
        SCORE_REQUESTS_SCHEMA,
    )


def build_serving_reference(
    train_pdf: pd.DataFrame, serving_pdf: pd.DataFrame, feature_set: FeatureSet
):
    """Return the optimal weights and the training and serving feature matrices, zero-filling missing serving inputs."""
    serving_pdf = serving_pdf.fillna(
        dict.fromkeys(BASELINE_NUMERIC_COLUMNS, 0.0)
        | dict.fromkeys(CATEGORICAL_COLUMNS, "\0 matches nothing")
    )
    combined_pdf = pd.concat(
        [pdf[list(feature_set.columns)] for pdf in (train_pdf, serving_pdf)],
        ignore_index=True,
    )
    is_train = pd.Series(combined_pdf.index < len(train_pdf))
    features = build_feature_matrix(combined_pdf, is_train, feature_set)
    return (
        fit_optimal_weights(features[is_train], train_pdf[TARGET].astype(int)),
        features[is_train],
        features[~is_train],
    )


def assert_probabilities(rows, log_odds: pd.Series) -> None:
    expected = list(np.exp(-np.logaddexp(0, -log_odds)))
    assert [row.failure_probability for row in rows] == pytest.approx(
        expected, abs=1e-4
    )


def test_enriched_scores_and_explanations_match_reference_fit(spark, rough):
    def enrich_table(table: str) -> pd.DataFrame:
        return conn.sql(
            f"""WITH {EXTERNAL_CTE}, {REQUESTS_CTE} SELECT *, (record_id IS NOT NULL)::INT AS has_external_match
            FROM {table} LEFT JOIN winners ON name_key = {name_key(NAME)} ORDER BY 1"""
        ).df()

    conn = connect_duckdb(rough.location)
    requests_pdf = enrich_table("requests")
    weights, train_features, serving_features = build_serving_reference(
        enrich_table(f"(FROM startup_profiles WHERE {TARGET} IN (0, 1))"),
        requests_pdf,
        ENRICHED,
    )
    rows = sorted(queries.serve_enriched_model(spark, rough.location).collect())
    record_ids = requests_pdf.record_id.astype(object).where(
        requests_pdf.record_id.notna(), None
    )
    assert [row[:3] for row in rows] == list(
        zip(requests_pdf.request_id, requests_pdf.has_external_match, record_ids)
    )
    assert_probabilities(rows, serving_features @ weights)
    for row, (_, shap) in zip(
        rows, ((serving_features - train_features.mean()) * weights).iterrows()
    ):
        assert row.base_value == pytest.approx(
            train_features.mean() @ weights, abs=1e-4
        )
        feature_names, values, magnitudes = zip(*row.top_contributors)
        assert values == pytest.approx(
            list(shap[list(feature_names)]), rel=1e-3, abs=1e-3
        )
        assert magnitudes == pytest.approx(
            list(shap.abs().nlargest(10)), rel=1e-3, abs=1e-3
        )


def test_request_and_table_scores_match_when_no_values_are_missing(
    spark, tiny, stored, output
):
    external_df = materialize(
        read_external_companies(spark, tiny.path("external_companies"))
    )
    companies_df = materialize(with_external_features(tiny.profiles(), external_df))
    model = fit_model(labelled(companies_df), ENRICHED).model
    imputed_df = (
        companies_df.replace([np.inf, -np.inf], 0.0)
        .fillna(0.0, BASELINE_NUMERIC_COLUMNS)
        .fillna("web", CATEGORICAL_COLUMNS)
    )
    payload_expr = f"to_json(struct({', '.join((NAME, *BASELINE.columns))})) AS payload"
    requests_path = stored(
        imputed_df.selectExpr(
            "profile_id AS request_id", "localtimestamp() AS requested_at", payload_expr
        )
    )

    batch_df = score_requests(
        spark, requests_path, model, output, external=external_df
    ).table
    expected_df = with_log_odds(imputed_df, model)
    assert collect_by_key(batch_df, "request_id", "log_odds") == pytest.approx(
        collect_by_key(expected_df, "profile_id", "log_odds")
    )
    assert {row.has_external_match for row in batch_df.collect()} == {0, 1}
    streamed_df = score_arrivals(
        spark,
        FileStreamSource(requests_path),
        model,
        f"{output}/stream",
        external=external_df,
    ).read()
    assert collect_by_key(
        streamed_df, "request_id", "failure_probability"
    ) == collect_by_key(batch_df, "request_id", "failure_probability")
    with pytest.raises(MissingInputError, match="needs the external table"):
        score_requests(spark, requests_path, model, output)


def test_unlabelled_company_predictions_match_reference_fit(spark, rough):
    conn = connect_duckdb(rough.location)
    train_pdf = conn.sql(PREPARED_COMPANIES).df()
    # Assign a dummy status and mask stages that leak the label so unlabelled rows can reuse the preparation query.
    unlabelled_ids = conn.sql(
        f"""WITH {RAW_CTE} SELECT min(row_id) FROM raw GROUP BY {NAME} HAVING count({TARGET}) = 0"""
    ).fetchall()
    is_outcome_stage = f"lower(trim(funding_round_code)) IN {tuple(OUTCOME_STAGES)}"
    conn.execute(
        f"""CREATE OR REPLACE VIEW raw_companies AS
        SELECT * REPLACE ('closed' AS status, if({is_outcome_stage}, 'telling', funding_round_code) AS funding_round_code)
        FROM '{rough.path("raw_companies")}' WHERE row_id IN {tuple(row_id for (row_id,) in unlabelled_ids)}"""
    )
    unlabelled_pdf = conn.sql(
        f"SELECT * REPLACE (nullif(stage, 'telling') AS stage) FROM ({PREPARED_COMPANIES}) ORDER BY 1"
    ).df()
    weights, _, serving_features = build_serving_reference(
        train_pdf, unlabelled_pdf, BASELINE
    )

    rows = sorted(queries.predict_unlabelled_companies(spark, rough.location).collect())
    assert [row[:5] for row in rows] == list(
        unlabelled_pdf[["row_id", NAME, *CATEGORICAL_COLUMNS[:3]]].itertuples(
            index=False, name=None
        )
    )
    assert_probabilities(rows, serving_features @ weights)
    assert any(row.stage is None for row in rows) and any(
        "round_a" in row.positive_signals for row in rows
    )


@pytest.mark.parametrize("allows_repeated_keys", ["true", "false"])
def test_scores_payloads_exceeding_spark_parser_limits_regardless_of_session_config(
    spark, stored, output, configure, allows_repeated_keys
):
    configure("spark.sql.variant.allowDuplicateKeys", allows_repeated_keys)
    # Synthetic payloads: an oversized string, an oversized number, deep nesting and a nested duplicate key.
    extra_fields = [
        f'"{NAME}": "{"x" * 22_000_000}"',
        f'"extra": {"9" * 1100}',
        f'"extra": {"[" * 1100}{"]" * 1100}',
        '"sector": {"a": 1, "a": 2}',
    ]
    requests_path = stored(
        make_requests_df(
            spark, [f'{{"has_rounda": 1, {field}}}' for field in extra_fields]
        )
    )
    expected = dict.fromkeys(range(4), 0.8808)
    batch_df = score_requests(
        spark, requests_path, ROUND_A_MODEL, f"{output}/batch"
    ).table
    streamed_df = score_arrivals(
        spark, FileStreamSource(requests_path), ROUND_A_MODEL, f"{output}/stream"
    ).read()
    assert collect_by_key(batch_df, "request_id", "failure_probability") == expected
    assert collect_by_key(streamed_df, "request_id", "failure_probability") == expected
    assert batch_df.selectExpr(f"max(length({NAME}))").first()[0] == 22_000_000


def test_all_request_readers_accept_stored_round_flag_names(spark, stored, output):
    requests_df = make_requests_df(spark, [json.dumps({"has_roundA": 1})])
    requests_path = stored(requests_df)
    options = {"stored_names": True}
    assert (
        normalize_requests(spark, requests_path, f"{output}/typed", **options)
        .table.first()
        .has_rounda
        == 1
    )
    assert serving.compute_serving_skew(
        requests_df, ROUND_A_MODEL, **options
    ).first().missing_fields == ["milestones", "sector"]
    assert (
        serving.explain_requests(requests_df, Explainer(ROUND_A_MODEL), **options)
        .first()
        .log_odds
        == 2
    )
    assert (
        score_arrivals(
            spark, FileStreamSource(requests_path), ROUND_A_MODEL, output, **options
        )
        .read()
        .first()
        .risk_band
        == "high"
    )

    score_requests(
        spark, requests_path, ROUND_A_MODEL, f"{output}/scored", explain=True, **options
    )
    explanation = spark.read.json(f"{output}/scored/explanations.json").first()
    contributions = [
        (contributor.feature, contributor.shap_value)
        for contributor in explanation.top_contributors
    ]
    assert contributions == [
        ("num__has_rounda", 2),
        ("cat__sector_web", 0),
        ("num__milestones", 0),
    ]


def test_request_deduplication_does_not_shuffle_descriptions(tiny, capsys):
    scored_df = serving.predictions(
        tiny.table("score_requests"), tiny.model("embedding"), tiny.encoder()
    )
    (exchange,) = [
        line
        for line in get_physical_plan(scored_df, capsys).splitlines()
        if "Exchange" in line
    ]
    assert "request_id" in exchange and "description" not in exchange
