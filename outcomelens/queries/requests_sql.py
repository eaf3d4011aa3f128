"""DuckDB reference SQL for the request queries."""

from collections.abc import Mapping

from outcomelens.queries.shared_sql import (
    REQUESTS_CTE,
    SERVED_CTE,
    risk_band_sql,
    map_columns,
    finite_or_null,
    scores,
    unpivot,
    term_rows,
    trim,
)
from outcomelens.queries.text_sql import with_token_vectors
from outcomelens.schema import (
    BASELINE_NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    COMPANY_FIELDS,
    NAME,
    NUMERIC_COLUMNS,
)

RISK_CONDITIONS = {
    "no_funding": "funding_total_usd <= 0",
    "low_funding": "0 < funding_total_usd AND funding_total_usd < 5e5",
    "no_rounds": "funding_rounds <= 0",
    "no_milestones": "milestones <= 0",
    "slow_milestones": "milestones_per_year < 0.5 AND company_age_years >= 3",
    "few_relationships": "relationships < 3",
    "few_participants": "avg_participants < 1.5 AND funding_rounds > 0",
    "late_first_funding": "years_to_first_funding > 3",
    "old_stalled": "company_age_years >= 8 AND milestones <= 1",
    "no_vc": "trunc(has_vc) <> 1",
    "early_thin": "lower(stage) = 'pre_seed' AND funding_total_usd < 2.5e5",
    "stage_ahead": "lower(stage) IN ('series_a', 'series_b') AND milestones < 2",
    "biotech_thin": "lower(sector) = 'biotech' AND funding_total_usd < 1e6",
    "fast_sector_idle": "lower(sector) IN ('software', 'web', 'mobile') AND milestones = 0",
}
_SIGNAL_CONDITIONS = {
    "large_funding": "funding_total_usd >= 1e7",
    "many_rounds": "funding_rounds >= 3",
    "many_milestones": "milestones >= 4",
    "fast_milestones": "milestones_per_year >= 1",
    "strong_network": "relationships >= 10",
    "broad_participation": "avg_participants >= 3",
    "quick_first_funding": "funding_rounds > 0 AND years_to_first_funding <= 1",
    "vc_backed": "trunc(has_vc) = 1",
    "angel_backed": "trunc(has_angel) = 1",
    "round_a": "trunc(has_rounda) = 1",
    "round_b": "trunc(has_roundb) = 1",
    "late_rounds": "1 IN (trunc(has_roundc), trunc(has_roundd))",
    "top500": "trunc(is_top500) = 1",
}
_RECOMMENDATION_CONDITIONS = {
    "raise_funds": RISK_CONDITIONS["no_funding"],
    "reach_milestones": RISK_CONDITIONS["no_milestones"],
    "rethink_strategy": RISK_CONDITIONS["old_stalled"],
}


def _matching_codes_sql(conditions: Mapping[str, str]) -> str:
    return " || ".join(
        f"if({condition}, ['{code}'], [])" for code, condition in conditions.items()
    )


_REASONS_CTE = f"""reasons AS (
    SELECT request_id, if(risks = [], ['balanced'], risks[:4]) AS top_risk_factors, len(risks)::INT AS risk_count,
        signals[:4] AS positive_signals, len(signals)::INT AS signal_count,
        if(advice = [], ['keep_improving'], advice) AS recommendations
    FROM (
        SELECT request_id, {_matching_codes_sql(RISK_CONDITIONS)} AS risks, {_matching_codes_sql(_SIGNAL_CONDITIONS)} AS signals,
            {_matching_codes_sql(_RECOMMENDATION_CONDITIONS)} AS advice
        FROM (SELECT * REPLACE ({map_columns(NUMERIC_COLUMNS, lambda column: f"coalesce({column}, 0)")}) FROM requests)))"""

RISK_FACTORS = f"WITH {REQUESTS_CTE}, {_REASONS_CTE} SELECT request_id, top_risk_factors, risk_count FROM reasons"

SIGNALS_AND_RECOMMENDATIONS = f"""
WITH {REQUESTS_CTE}, {_REASONS_CTE} SELECT request_id, positive_signals, signal_count, recommendations FROM reasons"""

SERVING_INPUT = f"""
WITH {REQUESTS_CTE}, typed AS (
    SELECT request_id, {map_columns(BASELINE_NUMERIC_COLUMNS, lambda column: f"coalesce({column}, 0)")},
        {map_columns(CATEGORICAL_COLUMNS, lambda column: f"concat({column})")},
        {trim("concat(description, ' ', founder_bios, ' ', recent_update)")} AS combined_text
    FROM requests)
FROM (SELECT request_id, is_valid FROM payloads) LEFT JOIN typed USING (request_id)"""

FIELD_QUALITY = f"""
WITH {REQUESTS_CTE}, fields AS (SELECT unnest({list(COMPANY_FIELDS)}) AS field,
    (SELECT count(*) FROM payloads WHERE is_valid) AS n)
SELECT field AS field_name, n - count(request_id) AS absent_count, count(*) FILTER (is_null) AS null_count,
    if(field IN {NUMERIC_COLUMNS}, count(as_number), count(as_text)) AS readable_count,
    n - absent_count - null_count - readable_count AS unreadable_count,
    1 - readable_count / nullif(n, 0) AS default_rate
FROM fields LEFT JOIN entries USING (field) GROUP BY field, n"""

_PREDICTION_COLUMNS = f"""request_id, coalesce({NAME}, 'Unknown Startup') AS {NAME}, model_mode, (p > 0.5)::INT AS predicted_label,
    if(p > 0.5, 'fail_within_24_months', 'survive_24_months') AS predicted_outcome,
    round(p, 4) AS failure_probability, round(1 - p, 4) AS survival_probability, {risk_band_sql("p")} AS risk_band"""

BASELINE_PREDICTIONS = f"""
WITH {SERVED_CTE}, {_REASONS_CTE}
SELECT {_PREDICTION_COLUMNS}, top_risk_factors, positive_signals, recommendations
FROM requests JOIN served USING (request_id) JOIN reasons USING (request_id)"""

_ENCODED_TERMS = term_rows(
    "encoded", "request_id", "'embedding'", gap="0", vector="s.unit_vector"
)
EMBEDDING_PREDICTIONS = f"""
WITH {REQUESTS_CTE}, encoded AS ({with_token_vectors("requests", "request_id")})
SELECT {_PREDICTION_COLUMNS} FROM requests JOIN ({scores(_ENCODED_TERMS, "request_id")}) USING (request_id)"""

SERVING_SKEW = f"""
WITH {SERVED_CTE}, imputed AS ({scores(term_rows("requests", "request_id"), "request_id")}), gaps AS (
    SELECT request_id, list(DISTINCT source_column ORDER BY source_column) AS missing_fields
    FROM ({term_rows("requests", "request_id", gap="NULL")}) WHERE v IS NULL AND source_column IS NOT NULL GROUP BY 1)
SELECT request_id, missing_fields, s.p AS serving_probability, t.p AS training_probability,
    {risk_band_sql("s.p")} AS serving_band, {risk_band_sql("t.p")} AS training_band, (s.p > 0.5) <> (t.p > 0.5) AS label_flips
FROM gaps JOIN served s USING (request_id) JOIN imputed t USING (request_id)"""

UNSEEN_CATEGORIES = f"""
WITH {REQUESTS_CTE}, seen AS (FROM model_terms WHERE model_mode = 'baseline' AND kind = 'cat'), unseen AS (
    SELECT column_name, v AS category_value, count(*) AS request_count, min(requested_at) AS first_requested_at
    FROM ({unpivot(CATEGORICAL_COLUMNS, "requests", "requested_at")}) ANTI JOIN seen ON source_column = column_name
        AND category = v
    WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT unseen.*, min(category) AS known_spelling FROM unseen
LEFT JOIN seen ON source_column = column_name AND lower({trim("category")}) = lower({trim("category_value")})
GROUP BY ALL"""

_DRIFT_CELLS = ", ".join(
    [
        *(
            f"('{column}', {finite_or_null(column)} + 0, NULL::VARCHAR)"
            for column in BASELINE_NUMERIC_COLUMNS
        ),
        *(f"('{column}', NULL::DOUBLE, {column})" for column in CATEGORICAL_COLUMNS),
    ]
)

MONTHLY_DRIFT = f"""
WITH {REQUESTS_CTE},
sent AS (
    SELECT date_trunc('month', requested_at)::DATE AS request_month, cells.*, 1 AS is_request
    FROM requests, (VALUES {_DRIFT_CELLS}) cells(column_name, number, label)),
trained AS (
    SELECT request_month, cells.*, 0 AS is_request
    FROM (SELECT DISTINCT request_month FROM sent), startup_profiles,
        (VALUES {_DRIFT_CELLS}) cells(column_name, number, label)
    WHERE failed_within_24_months IN (0, 1)),
counts AS (
    SELECT request_month, column_name, number, label, coalesce(number::VARCHAR, label) IS NOT NULL AS is_present,
        sum(is_request) AS r, sum(1 - is_request) AS t
    FROM (FROM sent UNION ALL FROM trained) GROUP BY ALL),
shares AS (
    SELECT *, r / nullif(sum(r) OVER whole, 0) - t / nullif(sum(t) OVER whole, 0) AS excess,
        sum(r) OVER so_far / nullif(sum(r) OVER whole, 0) - sum(t) OVER so_far / nullif(sum(t) OVER whole, 0) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY request_month, column_name, is_present), so_far AS (whole ORDER BY number))
SELECT request_month, column_name,
    sum(t * is_present::INT)::BIGINT AS training_count, sum(r * is_present::INT)::BIGINT AS request_count,
    1 - request_count / sum(r) AS gap_rate,
    coalesce(max(abs(gap)) FILTER (number IS NOT NULL), sum(abs(excess)) FILTER (label IS NOT NULL) / 2) AS distance
FROM shares GROUP BY request_month, column_name"""
