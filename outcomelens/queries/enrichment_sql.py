"""DuckDB reference SQL for the enrichment queries."""

from outcomelens.queries.shared_sql import EXTERNAL_CTE, LABELLED_CTE, name_key
from outcomelens.schema import NAME

_RECORD_COUNTS = """(
    SELECT name_key, count(DISTINCT record_id) AS record_count, count(DISTINCT source_name) AS source_count
    FROM external_records GROUP BY name_key)"""

MERGED_COMPANIES = (
    f"WITH {EXTERNAL_CTE} SELECT * FROM winners JOIN {_RECORD_COUNTS} USING (name_key)"
)

ENRICHED_COMPANIES = f"""
WITH {EXTERNAL_CTE}
SELECT profile_id, {NAME}, (name_key IS NOT NULL)::INT AS has_external_match, winners.* EXCLUDE (name_key)
FROM startup_profiles LEFT JOIN winners ON name_key = {name_key(NAME)}"""

REFRESH_CHANGES = f"""
WITH {EXTERNAL_CTE}, first_load AS (
    SELECT name_key, first(record_id ORDER BY external_funding_total_usd DESC NULLS LAST, record_id)
        AS previous_record_id
    FROM external_records WHERE updated_at IS NULL OR updated_at < TIMESTAMP '2026-03-01' GROUP BY name_key)
SELECT name_key, record_id, external_funding_total_usd, record_count, previous_record_id,
    CASE previous_record_id = record_id WHEN true THEN 'unchanged' WHEN false THEN 'updated'
        ELSE 'inserted' END AS change_type
FROM winners JOIN {_RECORD_COUNTS} USING (name_key) LEFT JOIN first_load USING (name_key)"""

MATCH_COVERAGE = f"""
WITH {EXTERNAL_CTE}, {LABELLED_CTE}
SELECT sector, count(*) AS company_count, count(name_key) AS matched_count, matched_count / company_count AS match_rate,
    avg(true_label) FILTER (name_key IS NOT NULL) AS matched_failure_rate,
    avg(true_label) FILTER (name_key IS NULL) AS unmatched_failure_rate
FROM labelled LEFT JOIN winners ON name_key = {name_key(NAME)} GROUP BY sector"""
