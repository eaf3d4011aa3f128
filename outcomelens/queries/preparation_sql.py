"""DuckDB reference SQL for the preparation queries."""

from collections.abc import Iterable

from outcomelens.queries.shared_sql import (
    RAW_CTE,
    WHITESPACE_PATTERN,
    map_columns,
    trim_or_unknown,
    number,
    unpivot,
    trim,
)
from outcomelens.schema import (
    BASELINE_NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    DERIVED_NUMERIC_COLUMNS,
    MODEL_COLUMNS,
    NAME,
    NUMERIC_COLUMNS,
    RAW_NUMERIC_COLUMNS,
    TARGET,
)


def _parse_year_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({trim(text)}, '\\d{{4}}-\\d\\d-\\d\\d|\\d\\d?/\\d\\d?/\\d{{4}}')
        THEN year(try_strptime({trim(text)}, ['%Y-%m-%d', '%m/%d/%Y'])) END"""


def _format_integer_sql(value: str) -> str:
    return f"coalesce(trunc({value})::HUGEINT::VARCHAR, 'unknown')"


_OUTCOME_STAGES = "('acquired', 'closed', 'failed', 'ipo', 'operating')"
_TYPED_COMPANIES = f"(SELECT * REPLACE ({map_columns(RAW_NUMERIC_COLUMNS, number)}) FROM raw_companies)"
_DEDUPLICATED_CTE = f"""kept AS (
    SELECT * FROM raw WHERE {TARGET} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {NAME} ORDER BY row_id) = 1)"""

FUNDING_FEATURES = f"""
SELECT row_id, 2026 - founded_year AS company_age_years,
    CASE WHEN funding_rounds > 0 THEN funding_total_usd / funding_rounds END AS funding_per_round_usd,
    CASE WHEN company_age_years > 0 THEN milestones / company_age_years END AS milestones_per_year,
    {_parse_year_sql("first_funding_at")} - founded_year AS years_to_first_funding,
    {_parse_year_sql("last_funding_at")} - founded_year AS years_to_last_funding
FROM {_TYPED_COMPANIES}"""

NEUTRAL_TEXTS = f"""
SELECT row_id,
    printf('Startup %s operates in %s and is based in %s.', {trim_or_unknown("company_name")}, {trim_or_unknown("category_code")},
        coalesce(nullif({trim("location")}, ''), {trim_or_unknown("state_code")})) AS description,
    printf('The company has %s relationships, %s milestones, and %s funding rounds.',
        {_format_integer_sql("relationships")}, {_format_integer_sql("milestones")}, {_format_integer_sql("funding_rounds")}) AS founder_bios,
    printf('Founded in %s, with total funding of %s USD and company age of %s years.',
        {_format_integer_sql("founded_year")}, {_format_integer_sql("funding_total_usd")}, {_format_integer_sql("2026 - founded_year")}) AS recent_update
FROM {_TYPED_COMPANIES}"""

REGIONS = f"""
SELECT row_id, if(stated <> 'unknown', stated, coalesce(s.region, place)) AS region,
    CASE WHEN stated <> 'unknown' THEN 'state' WHEN place = 'unknown' THEN 'none'
         WHEN s.region IS NULL THEN 'location_text' ELSE 'location_state' END AS region_source
FROM (SELECT row_id, {trim_or_unknown("state_code")} AS stated, lower({trim_or_unknown("location")}) AS place FROM raw_companies)
LEFT JOIN state_regions s
    ON s.state_code = if(place LIKE '%,%', {trim("split(place, ',')[-1]")},
        regexp_split_to_array(place, '{WHITESPACE_PATTERN}+')[-1])"""


def _prepared_number_sql(column: str) -> str:
    return (
        f"f.{column}"
        if column in DERIVED_NUMERIC_COLUMNS
        else number(column) if column in RAW_NUMERIC_COLUMNS else "NULL::DOUBLE"
    )


PREPARED_COMPANIES = f"""
WITH {RAW_CTE}, {_DEDUPLICATED_CTE}
SELECT row_id, {NAME}, {trim_or_unknown("category_code")} AS sector,
    CASE WHEN NOT EXISTS (FROM raw WHERE {TARGET} IS NOT NULL
        AND lower({trim("funding_round_code")}) IN {_OUTCOME_STAGES})
         THEN {trim_or_unknown("funding_round_code")} END AS stage,
    region, {trim_or_unknown("business_model")} AS business_model, {map_columns(NUMERIC_COLUMNS, _prepared_number_sql)},
    t.description, founder_bios, recent_update, {TARGET}
FROM kept JOIN ({FUNDING_FEATURES}) f USING (row_id) JOIN ({NEUTRAL_TEXTS}) t USING (row_id)
JOIN ({REGIONS}) USING (row_id)"""

SECTOR_FAILURE_RATES = f"""
WITH {RAW_CTE}, {_DEDUPLICATED_CTE}
SELECT {trim_or_unknown("category_code")} AS sector, count(*) AS company_count,
    count(*) FILTER ({TARGET} = 1) AS failed_count, failed_count / company_count AS failure_rate
FROM kept GROUP BY 1"""

FAILURE_LABELS = f"""
WITH {RAW_CTE}
SELECT row_id, lower({trim("coalesce(status, '')")}) AS status_word, {TARGET},
    if({TARGET} IS NULL, if(status_word = '', 'blank', 'unmapped'), 'labelled') AS label_state
FROM raw"""

TOP_STATUSES = f"""
SELECT row_number() OVER (ORDER BY row_count DESC, status NULLS FIRST)::INT AS rank_no, status, row_count, failure_label
FROM (SELECT status, count(*) AS row_count FROM raw_companies GROUP BY status)
LEFT JOIN status_labels ON status_word = lower({trim("status")})
QUALIFY rank_no <= 20"""

LABEL_FUNNEL = f"WITH {RAW_CTE}, {_DEDUPLICATED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{step}' AS step_name, count(*) AS row_count, count(*) FILTER ({TARGET} = 1) AS failed_count,
        count(*) FILTER ({TARGET} = 0) AS survived_count, count(*) - count({TARGET}) AS unlabelled_count,
        avg({TARGET}) AS failure_rate FROM {source}"""
    for step, source in (
        ("raw", "raw"),
        ("labelled", f"raw WHERE {TARGET} IS NOT NULL"),
        ("deduplicated", "kept"),
    )
)

COERCION_REPORT = f"""
WITH cells AS (
    SELECT column_name, coalesce({trim("v")}, '') AS cell, {number("v")} AS parsed
    FROM ({unpivot(RAW_NUMERIC_COLUMNS, "raw_companies")})),
losses AS (
    SELECT column_name, cell AS top_lost_value FROM cells WHERE cell <> '' AND parsed IS NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1)
SELECT column_name, count(*) FILTER (cell = '') AS blank_count, count(parsed) AS readable_count,
    count(*) - blank_count - readable_count AS lost_count, min(parsed) AS min_value, max(parsed) AS max_value,
    top_lost_value
FROM cells LEFT JOIN losses USING (column_name) GROUP BY column_name, top_lost_value"""

FIRST_COMPANY_ROWS = f"""
WITH {RAW_CTE}
SELECT {NAME}, row_id, status, funding_total_usd, count(*) OVER same_name - 1 AS dropped_rows,
    count(DISTINCT nullif(lower({trim("status")}), '')) OVER same_name AS distinct_statuses
FROM raw WINDOW same_name AS (PARTITION BY {NAME}) QUALIFY row_id = min(row_id) OVER same_name"""


def _csv_round_trip_sql(column: str) -> str:
    return (
        f"if(isnan({column}), NULL, {column})"
        if column in (*NUMERIC_COLUMNS, TARGET)
        else f"nullif({column}, '')"
    )


CSV_ROUND_TRIP = f"SELECT profile_id, {map_columns(MODEL_COLUMNS, _csv_round_trip_sql)} FROM startup_profiles"

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_EXPORTS_CTE = f"""split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] END AS fields FROM export_lines),
headers AS (
    SELECT file_id, fields AS raw_headers,
        [trim(regexp_replace(lower(f), '[^a-z0-9]+', '_', 'g'), '_') FOR f IN fields] AS slugs
    FROM split_lines WHERE line_no = 0 AND fields IS NOT NULL),
all_files AS (
    SELECT file_id, coalesce(slugs, []) AS slugs
    FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN headers USING (file_id)),
body AS (
    SELECT file_id, line_no, slugs,
        CASE WHEN {trim("line_text")} = '' THEN 'blank' WHEN fields IS NULL OR len(fields) > len(slugs) THEN 'malformed'
             WHEN len(fields) < len(slugs) THEN 'short' ELSE 'ok' END AS line_state,
        CASE WHEN line_state IN ('ok', 'short') THEN [
            if(fields[i] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None'), NULL, fields[i])
            FOR i IN range(1, len(slugs) + 1)
        ] END AS cells
    FROM split_lines JOIN all_files USING (file_id) WHERE line_no <> 0),
records AS (FROM body WHERE cells IS NOT NULL)"""


def _present_columns_sql(names: Iterable[str]) -> str:
    return f"[n FOR n IN {list(names)} IF list_contains(slugs, n)]"


def _cell(*names: str) -> str:
    return f"cells[list_position(slugs, {_present_columns_sql(names)}[1])]"


_ALIASES = {
    NAME: [NAME, "name", "company_name"],
    "sector": ["sector", "category_code", "market"],
    "region": ["region", "state", "state_code"],
    "stage": ["stage", "funding_round_code"],
}
_FALLBACK_LABEL_COLUMNS = [
    "status",
    "outcome",
    "company_status",
    "operating_status",
    "is_closed",
    "closed",
]
_LABEL_CELL = "cells[list_position(slugs, label_source)]"
_EXPORT_LABELS_CTE = f"""{_EXPORTS_CTE},
label_sources AS (
    SELECT file_id, list_sort({_present_columns_sql(_FALLBACK_LABEL_COLUMNS)}) AS leaky_columns,
        if(file_id IN (SELECT file_id FROM records WHERE {_cell(TARGET)} IS NOT NULL), '{TARGET}',
            {_present_columns_sql(_FALLBACK_LABEL_COLUMNS)}[1])
            AS label_source
    FROM all_files),
labelled_records AS (
    SELECT records.*, if(label_source IN {_FALLBACK_LABEL_COLUMNS[:4]}, failure_label, {number(_LABEL_CELL)}) AS {TARGET}
    FROM records JOIN label_sources USING (file_id) LEFT JOIN status_labels
        ON status_word = lower({trim(_LABEL_CELL)}))"""

EXPORT_CELLS = (
    f"WITH {_EXPORTS_CTE} SELECT file_id, line_no, line_state, cells FROM body"
)

_CANONICAL_NAMES = " ".join(
    f"WHEN clean_name = {_present_columns_sql(aliases)}[1] THEN '{canonical_name}' WHEN clean_name IN {aliases} THEN NULL"
    for canonical_name, aliases in _ALIASES.items()
)
HEADER_MAPPING = f"""
WITH {_EXPORTS_CTE}
SELECT file_id, column_no::INT AS column_no, raw_headers[column_no] AS raw_header, slugs[column_no] AS clean_name,
    list_contains(slugs[:column_no - 1], clean_name) AS is_collision,
    CASE WHEN is_collision THEN NULL {_CANONICAL_NAMES} ELSE nullif(clean_name, '') END AS canonical_name
FROM (SELECT *, generate_subscripts(slugs, 1) AS column_no FROM headers)"""

_REQUIRED_COLUMN_ALIASES = [
    _ALIASES.get(column, [column])
    for column in (*BASELINE_NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, TARGET)
]
MISSING_EXPORT_COLUMNS = f"""
WITH {_EXPORTS_CTE}
SELECT file_id, [a[1] FOR a IN {_REQUIRED_COLUMN_ALIASES} IF NOT list_has_any(slugs, a)] AS missing_columns,
    len(missing_columns) = 0 AS is_complete,
        (SELECT count(*) FROM records r WHERE r.file_id = f.file_id) AS record_count
FROM all_files f"""

EXPORT_LABEL_REPORT = f"""
WITH {_EXPORT_LABELS_CTE}
SELECT file_id, label_source, count(*) FILTER ({TARGET} = 1) AS failed_count,
    count(*) FILTER ({TARGET} = 0) AS survived_count,
    count(line_no) - failed_count - survived_count AS unlabelled_count, leaky_columns,
    count(*) FILTER ({TARGET} IN (0, 1) AND lower({trim(_cell(*_ALIASES["stage"]))}) IN {_OUTCOME_STAGES}) > 0
        AS stage_dropped
FROM label_sources LEFT JOIN labelled_records USING (file_id) GROUP BY file_id, label_source, leaky_columns"""

PREPARED_EXPORTS = f"""
WITH {_EXPORT_LABELS_CTE}
SELECT file_id, line_no, {map_columns([NAME, "sector"], lambda column: trim_or_unknown(_cell(*_ALIASES[column])))},
    {map_columns(["funding_total_usd", "funding_rounds"], lambda column: number(_cell(column)))}, {TARGET}
FROM labelled_records WHERE {TARGET} IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY {NAME} ORDER BY file_id, line_no) = 1"""
