"""Check that every query expressible in SQL matches its DuckDB reference on the same `rough` dataset."""

import pytest

from outcomelens.queries import (
    enrichment,
    enrichment_sql,
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    health,
    health_sql,
    preparation,
    preparation_sql,
    requests,
    requests_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    text,
    text_sql,
    training,
    training_sql,
)
from tests.support import assert_same_rows, connect_duckdb

SQL_BY_QUERY = {
    preparation.prepare_companies: preparation_sql.PREPARED_COMPANIES,
    preparation.failure_rate_by_sector: preparation_sql.SECTOR_FAILURE_RATES,
    preparation.derive_failure_label: preparation_sql.FAILURE_LABELS,
    preparation.top_raw_status_values: preparation_sql.TOP_STATUSES,
    preparation.label_funnel_counts: preparation_sql.LABEL_FUNNEL,
    preparation.numeric_coercion_report: preparation_sql.COERCION_REPORT,
    preparation.resolve_regions: preparation_sql.REGIONS,
    preparation.derive_funding_features: preparation_sql.FUNDING_FEATURES,
    preparation.build_neutral_texts: preparation_sql.NEUTRAL_TEXTS,
    preparation.keep_first_company_rows: preparation_sql.FIRST_COMPANY_ROWS,
    preparation.prepare_csv_exports: preparation_sql.PREPARED_EXPORTS,
    preparation.read_csv_exports: preparation_sql.EXPORT_CELLS,
    preparation.csv_header_mapping: preparation_sql.HEADER_MAPPING,
    preparation.csv_required_columns_check: preparation_sql.MISSING_EXPORT_COLUMNS,
    preparation.csv_label_and_leak_report: preparation_sql.EXPORT_LABEL_REPORT,
    preparation.model_table_csv_handoff: preparation_sql.CSV_ROUND_TRIP,
    health.feature_health_report: health_sql.COLUMN_HEALTH,
    health.target_distribution: health_sql.TARGET_DISTRIBUTION,
    health.text_leak_audit: health_sql.LEAK_AUDIT,
    health.duplicate_profile_names: health_sql.DUPLICATE_NAMES,
    health.failure_rate_by_category: health_sql.CATEGORY_FAILURE_RATES,
    enrichment.merge_external_sources: enrichment_sql.MERGED_COMPANIES,
    enrichment.enrich_labeled_companies: enrichment_sql.ENRICHED_COMPANIES,
    enrichment.refresh_external_table: enrichment_sql.REFRESH_CHANGES,
    enrichment.external_match_coverage: enrichment_sql.MATCH_COVERAGE,
    text.combine_profile_texts: text_sql.COMBINED_TEXTS,
    text.encode_profiles: text_sql.ENCODED_PROFILES,
    text.vectors_to_wide_columns: text_sql.WIDE_VECTORS,
    text.attach_profile_vectors: text_sql.VECTOR_STATES,
    training.fit_numeric_preprocessing: training_sql.NUMERIC_SCALING,
    training.fit_category_encoding: training_sql.CATEGORY_ENCODING,
    training.fit_vector_scaling: training_sql.VECTOR_SCALING,
    training.build_training_matrix: training_sql.TRAINING_MATRIX,
    evaluation.holdout_metrics: evaluation_sql.HOLDOUT_METRICS,
    evaluation.holdout_confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.holdout_classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.compare_with_baseline: evaluation_sql.BASELINE_DELTAS,
    evaluation.threshold_for_target_recall: evaluation_sql.RECALL_THRESHOLDS,
    evaluation.risk_band_outcomes: evaluation_sql.BAND_OUTCOMES,
    evaluation.holdout_metrics_by_sector: evaluation_sql.SECTOR_METRICS,
    evaluation.model_disagreement: evaluation_sql.BASELINE_DISAGREEMENT,
    evaluation.evaluate_saved_models: evaluation_sql.SAVED_MODEL_METRICS,
    scoring.score_profiles: scoring_sql.BASELINE_SCORES,
    scoring.score_profiles_with_vectors: scoring_sql.EMBEDDING_SCORES,
    scoring.transform_named_features: scoring_sql.NAMED_FEATURES,
    scoring.risk_rule_outcomes: scoring_sql.RULE_OUTCOMES,
    scoring.due_diligence_shortlist: scoring_sql.SHORTLIST,
    scoring.portfolio_risk_summary: scoring_sql.PORTFOLIO_SUMMARY,
    requests.normalize_score_requests: requests_sql.SERVING_INPUT,
    requests.request_field_quality: requests_sql.FIELD_QUALITY,
    requests.score_requests_baseline: requests_sql.BASELINE_PREDICTIONS,
    requests.score_requests_embedding: requests_sql.EMBEDDING_PREDICTIONS,
    requests.request_risk_factors: requests_sql.RISK_FACTORS,
    requests.request_strengths_and_advice: requests_sql.SIGNALS_AND_RECOMMENDATIONS,
    requests.train_serve_skew: requests_sql.SERVING_SKEW,
    requests.unseen_request_categories: requests_sql.UNSEEN_CATEGORIES,
    requests.request_feature_drift: requests_sql.MONTHLY_DRIFT,
    explanation.explain_baseline_model: explanation_sql.BASELINE_EXPLANATIONS,
    explanation.explain_embedding_model: explanation_sql.EMBEDDING_EXPLANATIONS,
    explanation.feature_contributions: explanation_sql.CONTRIBUTIONS,
    explanation.global_feature_importance: explanation_sql.GLOBAL_IMPORTANCE,
    explanation.contribution_waterfall: explanation_sql.WATERFALL,
    explanation.importance_by_source_column: explanation_sql.SOURCE_IMPORTANCE,
    explanation.explain_score_requests: explanation_sql.REQUEST_EXPLANATIONS,
    streams.stream_score_requests: streams_sql.SCORED_REQUESTS,
    streams.stream_daily_risk_bands: streams_sql.DAILY_BANDS,
    streams.stream_latest_company_risk: streams_sql.WATCH_LIST,
    streams.stream_enrich_requests: streams_sql.ENRICHED_REQUESTS,
    streams.stream_prepare_companies: streams_sql.CURRENT_COMPANIES,
    streams.stream_raw_feed_health: streams_sql.FEED_HEALTH,
    streams.stream_holdout_metrics: streams_sql.RUNNING_METRICS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, rough, query):
    expected = connect_duckdb(rough.location).sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, rough.location).toArrow(), expected)
