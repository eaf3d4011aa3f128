"""Check scores, reasons and contributions against hand-computed values, using synthetic companies and payloads."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from outcomelens.errors import MissingColumnsError, MissingInputError, UnusableDataError
from outcomelens.modeling import attribution, linear_model
from outcomelens.modeling.attribution import Explainer
from outcomelens.modeling.features import aggregate_feature_stats, with_named_features
from outcomelens.modeling.linear_model import LinearModel, Term
from outcomelens.modeling.scoring import with_log_odds, with_risk
from outcomelens.operators.rules import (
    RULE_NUMERIC_COLUMNS,
    REASON_MESSAGES,
    with_reasons,
)
from outcomelens.operators.vectors import with_vectors
from outcomelens.plans.explanation import explain_companies
from outcomelens.plans.preparation import convert_table
from outcomelens.plans.scoring import score_companies, score_requests
from outcomelens.queries.explanation import (
    contribution_distribution,
    explanation_sample,
    feature_contributions,
    global_feature_importance,
    sample_contribution_points,
)
from outcomelens.sources.tables import create_small_dataframe
from tests.brute_force import compute_rank_error
from tests.support import assert_same_rows, collect_by_key, get_physical_plan

# Edge cases: non-adjacent terms for the same column, a spread of 0, and terms with no column or category.
MODEL = LinearModel(
    "odd",
    (
        Term(0, "intercept", "intercept", weight=0.25),
        Term(1, "cat__sector_web", "cat", "sector", "web", fill_value=1.0, weight=1.0),
        Term(
            2,
            "num__team_size",
            "num",
            "team_size",
            fill_value=4.0,
            center=2.0,
            spread=2.0,
            weight=-1.0,
        ),
        Term(
            3,
            "emb__emb_2",
            "emb",
            "emb_2",
            fill_value=0.5,
            center=0.5,
            spread=0.0,
            weight=2.0,
        ),
        Term(
            4, "cat__sector_", "cat", "sector", "", center=1.0, spread=0.5, weight=0.5
        ),
        Term(5, "cat__sector_lost", "cat", "sector", None, fill_value=1.0, weight=3.0),
        Term(6, "emb__lost", "emb", None, fill_value=2.0, weight=0.125),
    ),
)
COMPANIES = [
    (0, "web", 6.0, [0.0, 0.0, 1.5, 9.0]),
    (1, None, math.nan, None),
    (2, "Web", math.inf, [1.0]),
    (3, "", 0.0, [0.0, 0.0, math.nan]),
]
FEATURE_VALUES = np.array(
    [
        [1, 2, 1, -2, 0, 2],
        [1, 1, 0, -2, 1, 2],
        [0, 1, 0, -2, 0, 2],
        [0, -1, 0, 0, 0, 2],
    ],
    float,
)
WEIGHTS = np.array([term.weight for term in MODEL.features])
FEATURE_NAMES = [term.feature for term in MODEL.features]
LOG_ODDS = dict(enumerate(0.25 + FEATURE_VALUES @ WEIGHTS))
CONTRIBUTIONS = WEIGHTS * (FEATURE_VALUES - FEATURE_VALUES.mean(axis=0))

HEALTHY_RECORD = {
    "startup_name": "Kiln Works",
    "sector": "mobile",
    "stage": "seed",
    "funding_total_usd": 3_200_000,
    "funding_rounds": 2,
    "milestones": 3,
    "relationships": 14,
    "avg_participants": 2.25,
    "company_age_years": 4,
    "milestones_per_year": 0.75,
    "years_to_first_funding": 1,
    "has_vc": 1,
    "has_angel": 1,
    "has_roundA": 1,
}


@pytest.fixture
def companies(spark):
    return create_small_dataframe(
        spark,
        COMPANIES,
        "profile_id bigint, sector string, team_size double, embedding array<float>",
    )


def test_named_features_match_model_terms(companies):
    features_df = with_named_features(companies, MODEL)
    assert collect_by_key(features_df, "profile_id", "feature_values") == dict(
        enumerate(FEATURE_VALUES.tolist())
    )
    expected_categories = [
        ["cat__sector_web"],
        ["cat__sector_web", "cat__sector_lost"],
        [],
        ["cat__sector_"],
    ]
    assert collect_by_key(features_df, "profile_id", "active_categories") == dict(
        enumerate(expected_categories)
    )
    assert (
        features_df.schema["feature_values"].metadata["feature_names"] == FEATURE_NAMES
    )


def test_log_odds_match_for_inline_and_joined_embeddings(companies):
    joined_df = with_log_odds(
        companies.drop("embedding"), MODEL, companies.where("embedding IS NOT NULL")
    )
    assert collect_by_key(joined_df, "profile_id", "log_odds") == LOG_ODDS
    assert (
        collect_by_key(with_log_odds(companies, MODEL), "profile_id", "log_odds")
        == LOG_ODDS
    )


def test_baseline_scoring_avoids_shuffles_and_python_udfs(tiny, capsys):
    plan = get_physical_plan(
        with_risk(tiny.profiles(), tiny.model()).select("profile_id", "risk_band"),
        capsys,
    )
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "description"))


def test_model_round_trips_through_save_and_load(spark, output):
    MODEL.save(spark, output)
    assert LinearModel.load(spark, output) == MODEL
    with pytest.raises(MissingInputError, match="No baseline model"):
        LinearModel.load(spark, output, "baseline")


def test_serving_keeps_training_imputation_only_for_external_features():
    columns = ("milestones", "has_external_match", "external_founded_year")
    model = LinearModel(
        "enriched",
        tuple(Term(i, c, "num", c, fill_value=7.0) for i, c in enumerate(columns)),
    )
    assert [term.fill_value for term in model.for_serving().terms] == [0, 0, 7]


def test_scoring_reports_missing_columns_and_missing_encoder(
    spark, tiny, stored, output
):
    with pytest.raises(MissingColumnsError) as exc_info:
        score_companies(spark, stored(spark.range(1).toDF("profile_id")), MODEL, output)
    assert exc_info.value.columns == ["sector", "team_size"]
    with pytest.raises(MissingInputError, match="needs an encoder"):
        score_requests(spark, tiny.path("score_requests"), MODEL, output)


def test_contributions_are_additive_and_ranking_breaks_ties_by_term_order(companies):
    explainer = Explainer.against(companies, MODEL)
    assert explainer.base_value == np.mean(list(LOG_ODDS.values()))
    actual = {
        (row.profile_id, row.feature): row.shap_value
        for row in explainer.contributions(companies).collect()
    }
    assert actual == {
        (i, name): CONTRIBUTIONS[i, j]
        for i in range(4)
        for j, name in enumerate(FEATURE_NAMES)
    }

    ranked_df = explainer.with_ranked(companies, 10)
    order = np.argsort(-np.abs(CONTRIBUTIONS), axis=1, kind="stable")
    assert collect_by_key(ranked_df, "profile_id", "strongest_features") == dict(
        enumerate(np.array(FEATURE_NAMES)[order].tolist())
    )
    assert collect_by_key(
        attribution.explanations(ranked_df), "startup_name", "approx_model_output"
    ) == {f"row_{profile_id}": log_odds for profile_id, log_odds in LOG_ODDS.items()}


@pytest.mark.parametrize("steps", [3, 6, 15])
def test_charts_aggregate_features_beyond_display_limit(companies, steps):
    explainer = Explainer.against(companies, MODEL)
    waterfall = sorted(
        explainer.waterfall(explainer.with_ranked(companies, steps), steps)
        .where("profile_id = 0")
        .collect()
    )
    assert [step.start_value for step in waterfall] == [
        explainer.base_value,
        *(step.end_value for step in waterfall[:-1]),
    ]
    assert (len(waterfall), waterfall[-1].end_value) == (min(steps, 6), LOG_ODDS[0])
    bars = sorted(
        attribution.importance_chart(
            explainer.importance(companies), MODEL, steps
        ).collect()
    )
    assert (
        sum(bar.mean_abs_shap for bar in bars)
        == np.abs(CONTRIBUTIONS).mean(axis=0).sum()
    )
    assert [chart[-1].feature == "other_features" for chart in (waterfall, bars)] == [
        steps < 6
    ] * 2


def test_feature_stats_scan_input_once(spark, companies, stored, capsys):
    df = spark.read.parquet(stored(companies))
    for stats_df in (
        aggregate_feature_stats(df, MODEL),
        Explainer.against(df, MODEL).importance(df),
    ):
        assert get_physical_plan(stats_df, capsys).count("FileScan") == 1


@pytest.mark.parametrize("kinds", [("cat", "num", "emb"), ("cat",), ("num", "emb")])
def test_feature_stats_include_rows_with_duplicate_or_null_ids(companies, kinds):
    model = LinearModel(
        "odd", tuple(term for term in MODEL.terms if term.kind in kinds)
    )
    null_id_df = companies.where("profile_id > 1").selectExpr(
        "bigint(NULL)", "* EXCEPT (profile_id)"
    )
    df = companies.union(companies.where("profile_id IN (1, 3)")).union(null_id_df)
    feature_indices = [FEATURE_NAMES.index(term.feature) for term in model.features]
    values = FEATURE_VALUES[[0, 1, 2, 3, 1, 3, 2, 3]][:, feature_indices]
    importance = np.abs(WEIGHTS[feature_indices] * (values - values.mean(axis=0))).mean(
        axis=0
    )

    explainer = Explainer.against(df, model)
    assert [term.mean for term in explainer.model.features] == values.mean(
        axis=0
    ).tolist()
    assert collect_by_key(explainer.importance(df), "feature", "mean_abs_shap") == {
        term.feature: mean for term, mean in zip(model.features, importance)
    }


def test_empty_input_yields_zero_means_and_no_importance_rows(companies):
    explainer = Explainer.against(companies.limit(0), MODEL)
    assert {term.mean for term in explainer.model.features} == {0}
    assert explainer.importance(companies.limit(0)).collect() == []


def test_global_importance_evaluates_vector_join_once(spark, tiny, monkeypatch):
    joined_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            joined_row_count.add(len(batch))
            yield batch

    def join_and_count_rows(df, vectors_df):
        joined_df = with_vectors(df, vectors_df)
        return joined_df.mapInArrow(count_rows, joined_df.schema)

    monkeypatch.setattr(
        "outcomelens.queries.explanation.with_vectors", join_and_count_rows
    )
    assert len(global_feature_importance(spark, tiny.location).collect()) == 30
    assert joined_row_count.value == tiny.profiles().count()


@pytest.mark.parametrize(
    "profile_ids, expected",
    [
        ([1, 1, 2, 3, None], {**dict.fromkeys(FEATURE_NAMES, 0), "emb__emb_2": 5 / 3}),
        ([], {}),
    ],
)
def test_global_importance_handles_duplicate_null_and_unmatched_join_keys(
    spark, output, profile_ids, expected
):
    """The joined values (1.5, 1.5, 2.5, -0.5 and two imputed as 0.5) have a mean absolute deviation of 5/6."""
    profiles = [(profile_id, None, None) for profile_id in profile_ids]
    vectors = [
        (1, [0, 0, 1.5]),
        (2, [0, 0, 2.5]),
        (2, [0, 0, -0.5]),
        (9, [0, 0, 64.0]),
        (None, [0, 0, 64.0]),
    ]
    terms_df = MODEL.term_table(spark).selectExpr(
        "explode(array('baseline', 'embedding')) AS model_mode", "*"
    )
    tables = {
        "startup_profiles": create_small_dataframe(
            spark, profiles, "profile_id bigint, sector string, team_size double"
        ),
        "profile_vectors": create_small_dataframe(
            spark, vectors, "profile_id bigint, embedding array<float>"
        ),
        "model_terms": terms_df.where("model_mode = 'embedding' OR kind != 'emb'"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output}/{name}.parquet")
    chart_df = global_feature_importance(spark, output).where(
        "model_mode = 'embedding'"
    )
    assert collect_by_key(chart_df, "feature", "mean_abs_shap") == pytest.approx(
        expected
    )


def test_constant_feature_has_all_zero_contribution_distribution(companies):
    rows = (
        Explainer.against(companies, MODEL)
        .distribution(companies, ["num__team_size", "emb__lost"])
        .collect()
    )
    assert set(map(tuple, rows)) == {
        ("num__team_size", 1, -1.25, 1.75, 1, 3, -1.25, -1.25, -0.25, -0.25, 1.75),
        ("emb__lost", 2, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    }


def test_distribution_stats_match_long_format_contributions(spark, rough):
    shap_by_feature = (
        feature_contributions(spark, rough.location)
        .toPandas()
        .groupby("feature")
        .shap_value
    )
    rows = sorted(
        contribution_distribution(spark, rough.location).collect(),
        key=lambda row: row.rank_no,
    )
    assert [row.feature for row in rows] == list(
        shap_by_feature.apply(lambda values: values.abs().mean()).nlargest(15).index
    )
    for row in rows:
        values = shap_by_feature.get_group(row.feature)
        assert tuple(row)[2:6] == pytest.approx(
            (values.min(), values.max(), (values > 0).sum(), (values < 0).sum())
        )
        for percentile in (5, 25, 50, 75, 95):
            assert (
                compute_rank_error(
                    values, row[f"shap_p{percentile:02d}"], percentile / 100
                )
                <= 0.002 * len(values) + 1
            )


def test_chart_points_use_sample_as_shap_background(spark, rough):
    model = rough.model()
    sample_df = rough.profiles().join(
        explanation_sample(spark, rough.location), "profile_id", "left_semi"
    )
    values = pd.DataFrame(
        collect_by_key(
            with_named_features(sample_df, model), "profile_id", "feature_values"
        )
    ).T
    values.columns = [term.feature for term in model.features]
    contributions = (values - values.mean()) * [term.weight for term in model.features]
    expected = (
        contributions[contributions.abs().mean().nlargest(15).index].stack().to_dict()
    )
    points = sample_contribution_points(spark, rough.location).collect()
    assert {
        (point.profile_id, point.feature): point.shap_value for point in points
    } == pytest.approx(expected)


def test_explain_job_writes_all_charts_for_csv_without_ids(
    spark, tiny, stored, output, tmp_path
):
    csv_path = str(tmp_path / "companies.csv")
    row_count = convert_table(
        spark, stored(tiny.profiles().drop("profile_id")), csv_path
    ).table.count()
    result = explain_companies(spark, csv_path, tiny.model(), output)
    assert result.report["base_value"] == pytest.approx(
        Explainer.against(tiny.profiles(), tiny.model()).base_value
    )
    chart_row_counts = {
        name: spark.read.parquet(f"{output}/{name}_chart").count()
        for name in ("importance", "distribution", "waterfall")
    }
    assert chart_row_counts == {
        "importance": 15,
        "distribution": 15,
        "waterfall": 15 * row_count,
    }
    assert (
        spark.read.json(f"{output}/documents.json")
        .where("size(top_contributors) = 10")
        .count()
        == row_count
    )


def test_scoring_json_files_writes_nested_prediction_documents(
    spark, tiny, tmp_path, output
):
    payload = {
        "funding_total_usd": "2.5M",
        "sector": 7,
        "has_vc": False,
        "milestones": [1],
        "relationships": 2.5,
    }
    (tmp_path / "a.json").write_text(json.dumps(HEALTHY_RECORD, indent=2))
    (tmp_path / "b.json").write_text(json.dumps({"has_roundB": True, **payload}))
    (tmp_path / "c.json").write_text('{"cut": "off')
    score_requests(
        spark, str(tmp_path / "*.json"), tiny.model(), output, stored_names=True
    )

    lines = spark.read.text(f"{output}/documents.json").collect()
    healthy_doc, sparse_doc = sorted(
        (json.loads(line.value) for line in lines), key=lambda doc: doc["request_id"]
    )
    assert healthy_doc["reasoning"] == {
        "risk_band": "low",
        "top_risk_factors": [REASON_MESSAGES["balanced"]],
        "positive_signals": [
            REASON_MESSAGES[code]
            for code in (
                "strong_network",
                "quick_first_funding",
                "vc_backed",
                "angel_backed",
            )
        ],
        "recommendations": [REASON_MESSAGES["keep_improving"]],
    }
    assert (healthy_doc["predicted_outcome"], len(healthy_doc["input_summary"])) == (
        "survive_24_months",
        12,
    )
    assert healthy_doc["failure_probability"] + healthy_doc[
        "survival_probability"
    ] == pytest.approx(1)
    assert (
        sparse_doc["startup_name"],
        sparse_doc["reasoning"]["positive_signals"],
    ) == ("Unknown Startup", [REASON_MESSAGES["round_b"]])
    assert {
        name: value
        for name, value in sparse_doc["input_summary"].items()
        if value is not None
    } == payload
    quarantine_df = spark.read.parquet(f"{output}/requests/kind=quarantine")
    assert collect_by_key(quarantine_df, "request_id", "rejected_payload") == {
        3: '{"cut": "off'
    }


def test_risk_rules_trigger_at_exact_thresholds(spark):
    cases = [
        ({}, ["balanced"]),
        (
            {
                "funding_total_usd": 500_000,
                "relationships": 3,
                "avg_participants": 1.5,
                "has_vc": 1.9,
            },
            ["balanced"],
        ),
        (
            {"funding_total_usd": 499_999, "years_to_first_funding": 3.1},
            ["low_funding", "late_first_funding"],
        ),
        ({"funding_total_usd": math.nan, "has_vc": 2}, ["no_funding", "no_vc"]),
        (
            {"funding_total_usd": 249_999, "stage": "Pre_Seed"},
            ["low_funding", "early_thin"],
        ),
        ({"funding_total_usd": 999_999, "sector": "BioTech"}, ["biotech_thin"]),
        ({"funding_total_usd": 999_999, "sector": "biotech "}, ["balanced"]),
        (
            {"milestones": 1, "company_age_years": 8, "stage": "series_b"},
            ["old_stalled", "stage_ahead"],
        ),
        (
            {"milestones": 0, "milestones_per_year": 0.49},
            ["no_milestones", "slow_milestones", "fast_sector_idle"],
        ),
        ({"avg_participants": 1.4}, ["few_participants"]),
        (
            dict.fromkeys(RULE_NUMERIC_COLUMNS),
            ["no_funding", "no_rounds", "no_milestones", "few_relationships"],
        ),
    ]
    assert_reasons(spark, HEALTHY_RECORD, cases, "top_risk_factors")


def test_positive_signals_trigger_at_exact_thresholds(spark):
    thresholds = {
        "large_funding": ("funding_total_usd", 10_000_000),
        "many_rounds": ("funding_rounds", 3),
        "many_milestones": ("milestones", 4),
        "fast_milestones": ("milestones_per_year", 1),
        "strong_network": ("relationships", 10),
        "broad_participation": ("avg_participants", 3),
        "vc_backed": ("has_vc", 1),
        "angel_backed": ("has_angel", 1),
        "round_a": ("has_rounda", 1),
        "round_b": ("has_roundb", 1),
        "late_rounds": ("has_roundc", 1),
        "top500": ("is_top500", 1),
    }
    cases = [
        *(
            ({field: threshold}, [code])
            for code, (field, threshold) in thresholds.items()
        ),
        *(({field: threshold - 0.01}, []) for field, threshold in thresholds.values()),
        ({"funding_rounds": 0.1, "years_to_first_funding": 1}, ["quick_first_funding"]),
        (
            {"funding_rounds": 1, "years_to_first_funding": None},
            ["quick_first_funding"],
        ),
        ({"funding_rounds": 0, "years_to_first_funding": 1}, []),
        ({"has_roundd": 1.99, "has_vc": 2}, ["late_rounds"]),
        (dict(thresholds.values()), list(thresholds)[:4]),
    ]
    assert_reasons(spark, {"years_to_first_funding": 1.01}, cases, "positive_signals")


def test_recommendations_trigger_at_exact_thresholds(spark):
    cases = [
        (
            {"funding_total_usd": 0.01, "milestones": 0.01, "company_age_years": 7.99},
            ["keep_improving"],
        ),
        ({"funding_total_usd": 0}, ["raise_funds"]),
        ({"milestones": 0}, ["reach_milestones"]),
        ({"milestones": 1, "company_age_years": 8}, ["rethink_strategy"]),
        ({"milestones": 1.01, "company_age_years": 8}, ["keep_improving"]),
        (
            {"funding_total_usd": None, "milestones": -1, "company_age_years": 9},
            ["raise_funds", "reach_milestones", "rethink_strategy"],
        ),
    ]
    assert_reasons(spark, HEALTHY_RECORD, cases, "recommendations")


def assert_reasons(
    spark, base_record: dict, cases: list[tuple[dict, list[str]]], column: str
) -> None:
    fields = ("sector", "stage", *RULE_NUMERIC_COLUMNS)
    rows = [
        (case_id, *map((base_record | overrides).get, fields))
        for case_id, (overrides, _) in enumerate(cases)
    ]
    schema = "n int, sector string, stage string, " + ", ".join(
        f"{name} double" for name in RULE_NUMERIC_COLUMNS
    )
    actual = collect_by_key(
        with_reasons(create_small_dataframe(spark, rows, schema)), "n", column
    )
    assert actual == {case_id: codes for case_id, (_, codes) in enumerate(cases)}


def test_embedding_term_without_source_column_parses_index_from_name(companies):
    model = LinearModel(
        "named", (Term(0, "emb__emb_2", "emb", None, fill_value=7.0, weight=1.0),)
    )
    assert collect_by_key(
        with_log_odds(companies, model), "profile_id", "log_odds"
    ) == {0: 1.5, 1: 7, 2: 7, 3: 7}
    with pytest.raises(UnusableDataError, match="no vector element"):
        with_log_odds(
            companies, LinearModel("odd", (Term(0, "emb__emb_2", "emb", "sector"),))
        )


@pytest.mark.parametrize("tie", ["term_no", "feature"])
def test_table_backed_and_in_memory_indicators_give_same_results(
    spark, output, monkeypatch, tie
):
    """Weights are multiples of 0.25 and the row count is a power of two, so floating-point sums and ties are exact."""
    rng = np.random.default_rng(3)
    categories = [
        (column, f"v{i}")
        for i in rng.permutation(40)
        for column in ("sector", "region")
    ]
    terms = [
        Term(0, "intercept", "intercept", weight=0.5),
        Term(1, "num__team_size", "num", "team_size", weight=0.25),
    ]
    terms += [
        Term(
            term_no,
            f"cat__{column}_{value}",
            "cat",
            column,
            value,
            float(value == "v1"),
            weight=numerator / 4,
        )
        for term_no, ((column, value), numerator) in enumerate(
            zip(categories, rng.integers(-3, 4, 80).tolist()), 2
        )
    ]
    in_memory_model = LinearModel("wide", tuple(terms))
    in_memory_model.save(spark, output)
    monkeypatch.setattr(linear_model, "MAX_HELD_INDICATORS", 10)
    table_backed_model = LinearModel.load(spark, output)
    assert (
        len(table_backed_model.terms),
        table_backed_model.feature_count,
        table_backed_model.holding(),
    ) == (2, 81, in_memory_model)

    df = spark.range(0, 128, 1, 1).selectExpr(
        "id AS profile_id",
        "double(id % 3) AS team_size",
        "IF(id % 11 = 0, NULL, concat('v', id % 45)) AS sector",
        "IF(id % 13 = 0, NULL, concat('v', id * id % 7)) AS region",
    )

    def score_and_explain(model: LinearModel) -> list:
        explainer = Explainer(Explainer.against(df, model).model.for_serving())
        importance_df = explainer.importance(df)
        return [
            with_log_odds(df, model),
            explainer.with_ranked(
                df, 4, ["strongest", "raising", "lowering"], tie
            ).drop("sector", "region"),
            importance_df,
            explainer.distribution(df, attribution.get_top_features(importance_df, 5)),
            model.coefficients(spark),
        ]

    for actual_df, expected_df in zip(
        score_and_explain(table_backed_model), score_and_explain(in_memory_model)
    ):
        assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
