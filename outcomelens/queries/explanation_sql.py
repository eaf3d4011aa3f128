"""DuckDB reference SQL for the explanation queries."""

from outcomelens.queries.shared_sql import (
    BOTH_MODES,
    SERVED_CTE,
    profile_terms,
    scores,
    term_rows,
)
from outcomelens.schema import NAME


def contributions(modes: str = "'baseline'") -> str:
    """Build the CTEs for ``shap`` values per profile and feature, feature ``means`` and ``scored`` profiles."""
    return f"""terms AS ({profile_terms(modes)}),
    scored AS (SELECT *, avg(z) OVER (PARTITION BY model_mode) AS base_value
        FROM ({scores("FROM terms", "profile_id")})),
    means AS (SELECT model_mode, feature, favg(x) AS mean_x FROM terms WHERE kind <> 'intercept' GROUP BY 1, 2),
    shap AS (SELECT *, weight * (x - mean_x) AS phi FROM terms JOIN means USING (model_mode, feature))"""


def _explanations_sql(mode: str) -> str:
    return f"""
        WITH {contributions(repr(mode))}, strongest AS (
            SELECT profile_id, list(
                struct_pack(feature, shap_value := phi, abs_shap_value := abs(phi)) ORDER BY abs(phi) DESC, term_no
            )[:10] AS top_contributors FROM shap GROUP BY profile_id)
        SELECT profile_id, coalesce({NAME}, 'row_' || profile_id) AS {NAME}, base_value, z AS approx_model_output,
            top_contributors
        FROM startup_profiles JOIN scored USING (profile_id) JOIN strongest USING (profile_id)"""


BASELINE_EXPLANATIONS = _explanations_sql("baseline")
EMBEDDING_EXPLANATIONS = _explanations_sql("embedding")

CONTRIBUTIONS = f"""
WITH {contributions()}
SELECT profile_id, feature, x AS feature_value, if(abs(phi) < 1e-12, 0, phi) AS shap_value FROM shap"""

GLOBAL_IMPORTANCE = f"""
WITH {contributions(BOTH_MODES)}, ranked AS (
    SELECT model_mode, feature, avg(abs(phi)) AS importance, count(*) OVER (PARTITION BY model_mode) AS features,
        row_number() OVER (PARTITION BY model_mode ORDER BY importance DESC, term_no) AS place
    FROM shap GROUP BY model_mode, feature, term_no)
SELECT model_mode, least(place, 15)::INT AS rank_no,
    if(place >= 15 AND features > 15, 'other_features', feature) AS feature,
    sum(importance) AS mean_abs_shap, count(*)::INT AS feature_count
FROM ranked GROUP BY 1, 2, 3"""

WATERFALL = f"""
WITH {contributions()}, steps AS (
    SELECT profile_id, least(place, 15)::INT AS step_no, if(count(*) > 1, 'other_features', min(feature)) AS feature,
        sum(phi) AS shap_value
    FROM (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY abs(phi) DESC, term_no) AS place FROM shap)
    GROUP BY 1, 2)
SELECT steps.*, base_value + sum(shap_value) OVER so_far - shap_value AS start_value,
    base_value + sum(shap_value) OVER so_far AS end_value
FROM steps JOIN scored USING (profile_id) WINDOW so_far AS (PARTITION BY profile_id ORDER BY step_no)"""

SOURCE_IMPORTANCE = f"""
WITH {contributions(BOTH_MODES)}, per_profile AS (
    SELECT model_mode, if(kind = 'emb', 'text_vector', source_column) AS source_name, profile_id,
        count(*)::INT AS term_count, abs(sum(phi)) AS magnitude
    FROM shap GROUP BY 1, 2, 3)
SELECT model_mode, source_name, term_count, if(avg(magnitude) < 1e-9, 0, avg(magnitude)) AS mean_abs_shap,
    row_number() OVER (PARTITION BY model_mode ORDER BY mean_abs_shap DESC, source_name)::INT AS rank_no
FROM per_profile GROUP BY 1, 2, 3"""

REQUEST_EXPLANATIONS = f"""
WITH {SERVED_CTE}, {contributions()}, directions AS (
    SELECT request_id,
        coalesce(list(feature ORDER BY phi DESC, term_no) FILTER (phi > 1e-12), [])[:5] AS raising_features,
        coalesce(list(feature ORDER BY phi, term_no) FILTER (phi < -1e-12), [])[:5] AS lowering_features
    FROM (SELECT *, weight * (x - mean_x) AS phi
        FROM ({term_rows("requests", "request_id", gap="0")}) JOIN means USING (feature))
    GROUP BY request_id)
SELECT request_id, (SELECT avg(z) FROM scored) AS base_value, z AS log_odds, raising_features, lowering_features
FROM served JOIN directions USING (request_id)"""
