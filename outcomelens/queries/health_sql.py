"""DuckDB reference SQL for the data quality queries."""

from outcomelens.queries.shared_sql import LABELLED_CTE, unpivot
from outcomelens.schema import (
    CATEGORICAL_COLUMNS,
    NAME,
    NUMERIC_COLUMNS,
    TARGET,
    TEXT_COLUMNS,
)

_ROLES = {
    "id": [NAME],
    "target": [TARGET],
    "categorical": CATEGORICAL_COLUMNS,
    "text": TEXT_COLUMNS,
    "numeric": NUMERIC_COLUMNS,
}
_PRESENT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{role}' AS column_role, count(*) AS row_count,
        count({column}) {f"FILTER (NOT isnan({column}))" if role in ("target", "numeric") else ""} AS non_null_count
    FROM startup_profiles"""
    for role, columns in _ROLES.items()
    for column in columns
)

COLUMN_HEALTH = f"""
SELECT *, 1 - non_null_count / nullif(row_count, 0) AS missing_rate, non_null_count = 0 AS all_null,
    if(column_role = 'numeric',
        row_number() OVER (PARTITION BY column_role ORDER BY non_null_count, column_name), NULL)::INT
        AS sparsity_rank,
    if(column_role = 'id', row_count - (SELECT count(DISTINCT [{NAME}]) FROM startup_profiles), NULL) AS duplicate_rows
FROM ({_PRESENT_COUNTS})"""

TARGET_DISTRIBUTION = f"""
SELECT if(isnan({TARGET}), NULL, {TARGET}) AS {TARGET}, count(*) AS row_count FROM startup_profiles GROUP BY 1"""

_WORDS_IN_TEXT = """[
    word FOR word IN ['acquired', 'closed', 'failed', 'bankrupt', 'ipo', 'shutdown']
    IF contains(translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), word)]"""

LEAK_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(v) AS text_count,
        count(*) FILTER (len(words) > 0) AS hit_count, hit_count > 0 AS has_leak,
        coalesce(list_sort(list_distinct(flatten(list(words)))), []) AS words_found
    FROM (SELECT v, {_WORDS_IN_TEXT} AS words FROM (SELECT {column} AS v FROM {table}))"""
    for table, columns in (
        ("raw_companies", ["description"]),
        ("startup_profiles", TEXT_COLUMNS),
    )
    for column in columns
)

DUPLICATE_NAMES = f"""
SELECT min(profile_id) AS first_profile_id, {NAME}, count(*) AS row_count,
    count(*) FILTER ({TARGET} = 1) AS failed_count,
    count(*) FILTER ({TARGET} = 0) AS survived_count, least(failed_count, survived_count) > 0 AS labels_conflict
FROM startup_profiles GROUP BY {NAME} HAVING row_count >= 2"""

CATEGORY_FAILURE_RATES = f"""
WITH {LABELLED_CTE}
SELECT column_name, v AS category_value, count(*) AS row_count, count(*) FILTER ({TARGET} IN (0, 1)) AS labelled_count,
    count(*) FILTER ({TARGET} = 1) AS failed_count, failed_count / nullif(labelled_count, 0) AS failure_rate,
    failure_rate / (SELECT nullif(avg(true_label), 0) FROM labelled) AS lift
FROM ({unpivot(CATEGORICAL_COLUMNS, "startup_profiles", TARGET)}) GROUP BY 1, 2"""
