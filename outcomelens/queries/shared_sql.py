"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Callable, Iterable

from outcomelens.schema import (
    CATEGORICAL_COLUMNS,
    NAME,
    NUMERIC_COLUMNS,
    TARGET,
    TEXT_COLUMNS,
)

WHITESPACE_PATTERN = r"[\t-\r \x{85}\p{Z}]"


def map_columns(columns: Iterable[str], transform: Callable[[str], str]) -> str:
    """Build a select list that applies ``transform`` to each column, preserving column names."""
    return ", ".join(f"{transform(column)} AS {column}" for column in columns)


def unpivot(columns: Iterable[str], source: str, id_columns: str = "1 AS one") -> str:
    """Build SQL that unpivots the columns into ``column_name`` and ``v`` rows."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{column}' AS column_name, {column} AS v FROM {source}"
        for column in columns
    )


def trim(text: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def trim_or_unknown(text: str) -> str:
    """Build SQL that trims the text, defaulting to 'unknown' if it is null or blank."""
    return f"coalesce(nullif({trim(text)}, ''), 'unknown')"


def finite_or_null(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    """Build SQL that parses the text as a finite double, returning null on failure."""
    pattern = rf"^{WHITESPACE_PATTERN}*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?){WHITESPACE_PATTERN}*$"
    return finite_or_null(f"try_cast(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)")


def name_key(name: str) -> str:
    """Build SQL that normalizes a company name to a join key, or null if the key is empty or 'unknown'."""
    return rf"nullif(nullif(trim(regexp_replace(lower({name}), '[^\p{{L}}\p{{N}}]+', '_', 'g'), '_'), ''), 'unknown')"


def risk_band_sql(probability: str) -> str:
    """Build SQL that maps a probability to its risk band."""
    return f"CASE WHEN {probability} < 0.4 THEN 'low' WHEN {probability} < 0.7 THEN 'medium' WHEN {probability} <= 1 THEN 'high' END"


RAW_CTE = f"""raw AS (
    SELECT r.*, {trim_or_unknown("company_name")} AS {NAME}, CASE
        WHEN failure_label IN (0, 1) THEN failure_label::DOUBLE END AS {TARGET}
    FROM raw_companies r LEFT JOIN status_labels ON status_word = lower({trim("status")}))"""

LABELLED_CTE = f"labelled AS (SELECT *, {TARGET}::INT AS true_label FROM startup_profiles WHERE {TARGET} IN (0, 1))"

EXTERNAL_CTE = f"""external_records AS (
    SELECT DISTINCT {name_key("company_name")} AS name_key, record_id, source_name, updated_at,
        {number("founded_year")} AS external_founded_year,
        {number("funding_total_usd")} AS external_funding_total_usd,
        {number("funding_rounds")} AS external_funding_rounds,
        2026 - {number("founded_year")} AS external_startup_age_years,
        {trim_or_unknown("market")} AS external_sector, {trim_or_unknown("state_code")} AS external_region
    FROM external_companies WHERE {name_key("company_name")} IS NOT NULL),
winners AS (
    SELECT * EXCLUDE (source_name, updated_at) FROM external_records
    QUALIFY row_number() OVER (
        PARTITION BY name_key ORDER BY external_funding_total_usd DESC NULLS LAST, record_id) = 1)"""

# ``entries`` holds the last value of each top-level key in a valid request; ``requests`` holds the parsed fields.
REQUESTS_CTE = f"""payloads AS (
    SELECT DISTINCT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_valid
    FROM score_requests),
entries AS (
    SELECT request_id, e.key AS field, e.type = 'NULL' AS is_null,
        CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS as_text,
        CASE WHEN e.type = 'BOOLEAN' THEN ((e.value ->> '$') = 'true')::DOUBLE
             WHEN e.type NOT IN ('ARRAY', 'OBJECT') THEN {number("(e.value ->> '$')")} END AS as_number
    FROM payloads, json_each(CASE WHEN is_valid THEN payload ELSE '{{}}' END) e
    QUALIFY row_number() OVER (PARTITION BY request_id, e.key ORDER BY e.id DESC) = 1),
requests AS (
    SELECT request_id, requested_at,
        {map_columns(NUMERIC_COLUMNS, lambda column: f"max(as_number) FILTER (field = '{column}')")},
        {map_columns((NAME, *CATEGORICAL_COLUMNS, *TEXT_COLUMNS), lambda column: f"max(as_text) FILTER (field = '{column}')")}
    FROM payloads LEFT JOIN entries USING (request_id) WHERE is_valid GROUP BY request_id, requested_at)"""


def term_rows(
    source: str,
    key: str,
    modes: str = "'baseline'",
    gap: str = "fill_value",
    vector: str = "[]::DOUBLE[]",
) -> str:
    """Build SQL that returns the input ``v`` and scaled feature value ``x`` for each source row and model term."""

    def source_value_sql(columns: Iterable[str]) -> str:
        return f"CASE source_column {' '.join(f'WHEN {column!r} THEN s.{column}' for column in columns)} END"

    vector_element = f"({vector})[try_cast(coalesce(source_column[5:], feature[10:]) AS INT) + 1]::DOUBLE"
    return f"""
        SELECT s.{key}, model_mode, term_no, feature, kind, source_column, weight,
            CASE kind
                WHEN 'intercept' THEN 1
                WHEN 'num' THEN coalesce({finite_or_null(source_value_sql(NUMERIC_COLUMNS))}, {gap})
                WHEN 'emb' THEN coalesce({finite_or_null(vector_element)}, fill_value)
                ELSE if({source_value_sql(CATEGORICAL_COLUMNS)} IS NULL, {gap}, ({source_value_sql(CATEGORICAL_COLUMNS)} IS NOT DISTINCT FROM category)::INT)
            END AS v,
            (v - center) / if(spread = 0, 1, spread) AS x
        FROM {source} s JOIN model_terms ON model_mode IN ({modes})"""


def scores(terms_sql: str, key: str) -> str:
    """Build SQL that aggregates term rows into log-odds ``z`` and probability ``p``."""
    return f"""
        SELECT {key}, model_mode, sum(weight * x ORDER BY term_no) AS z, 1 / (1 + exp(-z)) AS p
        FROM ({terms_sql}) GROUP BY {key}, model_mode"""


BOTH_MODES = "'baseline', 'embedding'"


def profile_terms(modes: str = "'baseline'") -> str:
    """Build the ``term_rows`` query for all profiles, left-joined to their embeddings."""
    source = (
        "(SELECT * FROM startup_profiles LEFT JOIN profile_vectors USING (profile_id))"
    )
    return term_rows(source, "profile_id", modes, vector="s.embedding")


SERVED_CTE = f"{REQUESTS_CTE}, served AS ({scores(term_rows('requests', 'request_id', gap='0'), 'request_id')})"

PREDICTIONS_CTE = """predictions AS (
    SELECT DISTINCT *, failure_probability AS score, (failure_probability > 0.5)::INT AS predicted FROM test_predictions
    WHERE true_label IN (0, 1) AND failure_probability BETWEEN 0 AND 1)"""

CONFUSION_COUNTS = """
    count(*) FILTER (true_label = 0 AND predicted = 0) AS true_negatives,
    count(*) FILTER (true_label = 0 AND predicted = 1) AS false_positives,
    count(*) FILTER (true_label = 1 AND predicted = 0) AS false_negatives,
    count(*) FILTER (true_label = 1 AND predicted = 1) AS true_positives"""

CLASS_METRICS = """
    avg((true_label = predicted)::INT) AS accuracy,
    coalesce(avg(true_label) FILTER (predicted = 1), 0) AS precision_score,
    coalesce(avg(predicted) FILTER (true_label = 1), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score"""
