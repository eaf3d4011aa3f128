"""DuckDB reference SQL for the scoring queries."""

from outcomelens.queries.explanation_sql import contributions
from outcomelens.queries.requests_sql import RISK_CONDITIONS
from outcomelens.queries.shared_sql import (
    LABELLED_CTE,
    risk_band_sql,
    map_columns,
    finite_or_null,
    profile_terms,
    scores,
)
from outcomelens.schema import NAME, NUMERIC_COLUMNS, TARGET

_RISK_COLUMNS = f"p AS failure_probability, (z > 0)::INT AS predicted_label, {risk_band_sql('p')} AS risk_band"

BASELINE_SCORES = f"SELECT profile_id, z AS log_odds, {_RISK_COLUMNS} FROM ({scores(profile_terms(), 'profile_id')})"

EMBEDDING_SCORES = f"""
WITH terms AS ({profile_terms("'embedding'")})
SELECT profile_id, embedding IS NOT NULL AS has_vector, z AS log_odds, text_log_odds, {_RISK_COLUMNS}
FROM ({scores("FROM terms", "profile_id")})
JOIN (SELECT profile_id, sum(weight * x) AS text_log_odds FROM terms WHERE kind = 'emb' GROUP BY 1) USING (profile_id)
LEFT JOIN profile_vectors USING (profile_id)"""

NAMED_FEATURES = f"""
SELECT profile_id, list(x ORDER BY term_no) AS feature_values,
    coalesce(list(feature ORDER BY term_no) FILTER (kind = 'cat' AND v = 1), []) AS active_categories
FROM ({profile_terms()}) WHERE kind <> 'intercept' GROUP BY profile_id"""

_ZERO_FILLED_CTE = f"filled AS (SELECT * REPLACE ({map_columns(NUMERIC_COLUMNS, lambda c: f'coalesce({finite_or_null(c)}, 0)')}) FROM labelled)"
RULE_OUTCOMES = f"WITH {LABELLED_CTE}, {_ZERO_FILLED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{code}' AS rule_code, count(*) AS hit_count, avg(true_label) AS failure_rate
    FROM filled WHERE {condition}"""
    for code, condition in RISK_CONDITIONS.items()
)

SHORTLIST = f"""
WITH {contributions()}, main_risks AS (
    SELECT profile_id, first(feature ORDER BY phi DESC, term_no) AS main_driver FROM shap GROUP BY profile_id)
SELECT coalesce(c.sector, 'unknown') AS sector,
    row_number() OVER (PARTITION BY coalesce(c.sector, 'unknown') ORDER BY round(z, 9) DESC, profile_id)::INT
        AS rank_no,
    profile_id, {NAME}, p AS failure_probability, main_driver
FROM startup_profiles c JOIN scored USING (profile_id) JOIN main_risks USING (profile_id)
WHERE {TARGET} IS DISTINCT FROM 1 QUALIFY rank_no <= 10"""

PORTFOLIO_SUMMARY = f"""
SELECT sector, stage, count(*) AS company_count, count(*) FILTER (risk_band = 'high') AS high_count,
    count(*) FILTER (risk_band = 'medium') AS medium_count, count(*) FILTER (risk_band = 'low') AS low_count,
    avg(failure_probability) AS mean_probability, sum(amount) AS funding_usd,
    sum(amount * failure_probability) AS funding_at_risk_usd
FROM (
    SELECT {map_columns(["sector", "stage"], lambda column: f"coalesce({column}, 'unknown')")}, risk_band, failure_probability,
        if(isfinite(funding_total_usd) AND funding_total_usd > 0, funding_total_usd, 0) AS amount
    FROM startup_profiles JOIN ({BASELINE_SCORES}) USING (profile_id))
GROUP BY ROLLUP (sector, stage)"""
