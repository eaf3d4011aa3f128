"""DuckDB SQL for the expected final tables of the streaming jobs."""

from outcomelens.queries.preparation_sql import PREPARED_COMPANIES
from outcomelens.queries.shared_sql import (
    CLASS_METRICS,
    CONFUSION_COUNTS,
    EXTERNAL_CTE,
    PREDICTIONS_CTE,
    RAW_CTE,
    REQUESTS_CTE,
    SERVED_CTE,
    risk_band_sql,
    name_key,
    number,
    trim,
)
from outcomelens.schema import NAME, TARGET

SCORED_REQUESTS = f"""
WITH {SERVED_CTE}
SELECT request_id, requested_at, coalesce({NAME}, 'Unknown Startup') AS {NAME}, round(p, 4) AS failure_probability,
    (p > 0.5)::INT AS predicted_label, {risk_band_sql("p")} AS risk_band
FROM requests JOIN served USING (request_id)"""

DAILY_BANDS = f"""
WITH {SERVED_CTE}
SELECT requested_at::DATE AS request_day, coalesce({risk_band_sql("p")}, 'invalid') AS risk_band,
    count(*) AS request_count, avg(p) AS mean_probability
FROM payloads LEFT JOIN served USING (request_id) GROUP BY 1, 2"""

WATCH_LIST = f"""
WITH {SERVED_CTE}, named AS (
    SELECT {trim(NAME)} AS {NAME}, request_id, requested_at, p AS failure_probability, {risk_band_sql("p")} AS risk_band
    FROM requests JOIN served USING (request_id) WHERE {trim(NAME)} <> '')
SELECT *, lag(risk_band) OVER history AS previous_band,
    coalesce(risk_band <> previous_band AND failure_probability > lag(failure_probability) OVER history, false)
        AS band_rose,
    row_number() OVER history AS request_count
FROM named WINDOW history AS (PARTITION BY {NAME} ORDER BY requested_at, request_id)
QUALIFY lead(request_id) OVER history IS NULL"""

ENRICHED_REQUESTS = f"""
WITH {REQUESTS_CTE}, {EXTERNAL_CTE}
SELECT request_id, (name_key IS NOT NULL)::INT AS has_external_match, winners.* EXCLUDE (name_key)
FROM requests LEFT JOIN winners ON name_key = {name_key(NAME)}"""

CURRENT_COMPANIES = f"""
SELECT {NAME}, row_id, sector, funding_total_usd, funding_rounds, funding_per_round_usd, company_age_years, {TARGET},
    labelled_rows
FROM ({PREPARED_COMPANIES})
JOIN (WITH {RAW_CTE} SELECT {NAME}, count({TARGET}) AS labelled_rows FROM raw GROUP BY 1) USING ({NAME})"""

FEED_HEALTH = f"""
WITH {RAW_CTE}
SELECT ingested_at::DATE AS ingest_day, count(*) AS row_count, count(*) FILTER ({TARGET} = 1) AS failed_count,
    count(*) FILTER ({TARGET} = 0) AS survived_count, count(*) - count({TARGET}) AS unlabelled_count,
    count(*) - count(nullif({trim("company_name")}, '')) AS missing_name_count,
    count(nullif({trim("funding_total_usd")}, '')) - count({number("funding_total_usd")}) AS unreadable_funding_count,
    count(*) FILTER (regexp_matches(description, 'acquired|closed|failed|bankrupt|ipo|shutdown', 'i'))
        AS leaky_text_count
FROM raw GROUP BY 1"""

RUNNING_METRICS = f"""
WITH {PREDICTIONS_CTE}
SELECT run_name, model_mode, {CONFUSION_COUNTS}, {CLASS_METRICS}, max(scored_at) AS last_scored_at
FROM predictions GROUP BY run_name, model_mode"""
