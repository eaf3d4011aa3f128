"""DuckDB SQL for the expected results of the preprocessing queries."""

from outcomelens.queries.shared_sql import LABELLED_CTE, finite_or_null, unpivot
from outcomelens.schema import (
    BASELINE_NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
)

_SCALING_CTE = f"""{LABELLED_CTE},
cells AS (SELECT profile_id, column_name, {finite_or_null("v")} AS observed
    FROM ({unpivot(NUMERIC_COLUMNS, "labelled", "profile_id")})),
imputed AS (
    SELECT *, coalesce(observed, fill_value) AS filled
    FROM cells JOIN (SELECT column_name, median(observed) AS fill_value FROM cells GROUP BY 1) USING (column_name)),
scaling AS (
    SELECT column_name, count(observed) AS observed_count, fill_value, avg(filled) AS center,
        if(count(DISTINCT filled) = 1, 1, stddev_pop(filled)) AS spread, observed_count = 0 AS is_dropped
    FROM imputed GROUP BY column_name, fill_value)"""

NUMERIC_SCALING = f"WITH {_SCALING_CTE} FROM scaling"

_ENCODING_CTE = f"""category_cells AS ({unpivot(CATEGORICAL_COLUMNS, "labelled", "profile_id")}),
encoding AS (
    SELECT column_name, v AS category_value, 'cat__' || column_name || '_' || v AS feature,
        (row_number() OVER (ORDER BY list_position({list(CATEGORICAL_COLUMNS)}, column_name), v) - 1)::INT AS slot_no,
        count(*) AS observed_count,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) = 1 AS is_fill_value
    FROM category_cells WHERE v IS NOT NULL GROUP BY column_name, v),
encoded AS (
    SELECT profile_id, e.* FROM category_cells c JOIN encoding e
        ON c.column_name = e.column_name AND if(v IS NULL, is_fill_value, v = category_value))"""

CATEGORY_ENCODING = f"""
WITH {LABELLED_CTE}, {_ENCODING_CTE}
SELECT * EXCLUDE (profile_id), count(*) AS encoded_count FROM encoded GROUP BY ALL"""

VECTOR_SCALING = f"""
WITH {LABELLED_CTE}, elements AS (
    SELECT unnest(range(384)) AS i, unnest(list_resize(coalesce(embedding, []), 384))::DOUBLE AS e
    FROM labelled LEFT JOIN profile_vectors USING (profile_id))
SELECT i::INT AS dimension_no, 'emb__emb_' || i AS feature, count(*) FILTER (isfinite(e) IS NOT TRUE) AS filled_count,
    if(abs(avg(filled)) < 1e-12, 0, avg(filled)) AS center,
    if(count(DISTINCT filled) = 1, 1, stddev_pop(filled)) AS spread
FROM (SELECT *, coalesce({finite_or_null("e")}, 0) AS filled FROM elements) GROUP BY i"""

TRAINING_MATRIX = f"""
WITH {_SCALING_CTE}, {_ENCODING_CTE}, numbers AS (
    SELECT profile_id, list((filled - center) / spread ORDER BY list_position({list(BASELINE_NUMERIC_COLUMNS)}, column_name))
        AS xs
    FROM imputed JOIN scaling USING (column_name) WHERE column_name IN {BASELINE_NUMERIC_COLUMNS} AND NOT is_dropped
    GROUP BY 1),
indicators AS (SELECT profile_id, list(feature ORDER BY slot_no) AS features FROM encoded GROUP BY 1)
SELECT profile_id, true_label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY true_label)) AS class_weight,
    coalesce(xs, []) AS numeric_features, coalesce(features, []) AS active_categories
FROM labelled LEFT JOIN numbers USING (profile_id) LEFT JOIN indicators USING (profile_id)"""
