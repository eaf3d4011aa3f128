"""DuckDB reference SQL for the evaluation queries."""

from outcomelens.queries.shared_sql import (
    BOTH_MODES,
    CLASS_METRICS,
    CONFUSION_COUNTS,
    LABELLED_CTE,
    PREDICTIONS_CTE,
    risk_band_sql,
    profile_terms,
    scores,
)

_RUN_AND_MODE = "run_name, model_mode"


def _metrics(source: str, group_columns: str, count_exprs: str) -> str:
    """Build the classification metrics query. ROC-AUC uses the rank-sum formula, with average ranks for ties."""
    return f"""
        SELECT {group_columns}, {count_exprs}, {CLASS_METRICS},
            (avg(mean_rank) FILTER (true_label = 1) - (sum(true_label) + 1) / 2) / nullif(sum(1 - true_label), 0)
                AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_columns} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_columns}, score) - 1) / 2 AS mean_rank
            FROM {source})
        GROUP BY {group_columns}"""


HOLDOUT_METRICS = f"WITH {PREDICTIONS_CTE} {_metrics('predictions', _RUN_AND_MODE, 'count(*) AS row_count')}"

SECTOR_METRICS = f"""
WITH {PREDICTIONS_CTE}, by_sector AS (
    SELECT p.*, coalesce(s.sector, 'unknown') AS sector
    FROM predictions p LEFT JOIN startup_profiles s USING (profile_id))
{_metrics("by_sector", f"{_RUN_AND_MODE}, sector", "count(*) AS row_count, sum(true_label)::BIGINT AS failed_count")}"""

SAVED_MODEL_METRICS = f"""
WITH {LABELLED_CTE}, scored AS (
    SELECT model_mode, true_label, z AS score, (z > 0)::INT AS predicted
    FROM ({scores(profile_terms(BOTH_MODES), "profile_id")}) JOIN labelled USING (profile_id))
{_metrics("scored", "model_mode", CONFUSION_COUNTS)}"""

CONFUSION_MATRIX = f"WITH {PREDICTIONS_CTE} " + " UNION ALL ".join(
    f"""SELECT {_RUN_AND_MODE}, {actual} AS true_label, {predicted} AS predicted_label,
        count(*) FILTER (p.true_label = {actual} AND predicted = {predicted}) AS row_count,
        avg((predicted = {predicted})::INT) FILTER (p.true_label = {actual}) AS class_share
    FROM predictions p GROUP BY {_RUN_AND_MODE}"""
    for actual in (0, 1)
    for predicted in (0, 1)
)

CLASSIFICATION_REPORT = f"""
WITH {PREDICTIONS_CTE}, one_against_rest AS (
    SELECT {_RUN_AND_MODE}, '1' AS report_row, true_label, predicted FROM predictions
    UNION ALL SELECT {_RUN_AND_MODE}, '0', 1 - true_label, 1 - predicted FROM predictions),
classes AS (
    SELECT {_RUN_AND_MODE}, report_row, {CLASS_METRICS}, sum(true_label)::BIGINT AS support
    FROM one_against_rest GROUP BY {_RUN_AND_MODE}, report_row HAVING sum(true_label + predicted) > 0)
SELECT * EXCLUDE (accuracy) FROM classes
UNION ALL SELECT {_RUN_AND_MODE}, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
    FROM classes GROUP BY {_RUN_AND_MODE}
UNION ALL SELECT {_RUN_AND_MODE}, 'weighted avg', wavg(precision_score, support), wavg(recall_score, support),
    wavg(f1_score, support),
    sum(support)::BIGINT FROM classes GROUP BY {_RUN_AND_MODE}"""

BASELINE_DELTAS = f"""
WITH long AS (
    SELECT {_RUN_AND_MODE}, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric_name,
        unnest([accuracy, precision_score, recall_score, f1_score, roc_auc]) AS v
    FROM ({HOLDOUT_METRICS}))
SELECT run_name, m.model_mode, metric_name, m.v AS model_value, b.v AS baseline_value,
    CASE WHEN b.model_mode IS NOT NULL THEN round_even(m.v - coalesce(b.v, 0), 6) END AS delta
FROM long m LEFT JOIN (FROM long WHERE model_mode = 'baseline') b USING (run_name, metric_name)
WHERE m.model_mode <> 'baseline'"""

RECALL_THRESHOLDS = f"""
WITH {PREDICTIONS_CTE}, curve AS (
    SELECT DISTINCT {_RUN_AND_MODE}, score, count(*) OVER at_or_above AS flagged, sum(true_label) OVER at_or_above AS caught,
        sum(true_label) OVER whole AS failures, sum(1 - true_label) OVER whole AS survivors
    FROM predictions WINDOW whole AS (PARTITION BY {_RUN_AND_MODE}), at_or_above AS (PARTITION BY {_RUN_AND_MODE} ORDER BY score DESC))
SELECT {_RUN_AND_MODE}, target_recall_pct, score AS threshold, flagged AS flagged_count, caught / failures AS recall_score,
    caught / flagged AS precision_score, (flagged - caught) / nullif(survivors, 0) AS false_positive_rate
FROM (SELECT *, unnest([80, 90, 95]) AS target_recall_pct FROM curve)
WHERE failures > 0 AND 100 * caught >= target_recall_pct * failures
QUALIFY score = max(score) OVER (PARTITION BY {_RUN_AND_MODE}, target_recall_pct)"""

BAND_OUTCOMES = f"""
WITH {PREDICTIONS_CTE}
SELECT {_RUN_AND_MODE}, risk_band, count(*) FILTER (own_band = risk_band) AS row_count,
    count(*) FILTER (own_band = risk_band AND true_label = 1) AS failed_count,
    failed_count / nullif(row_count, 0) AS failure_rate,
    avg(score) FILTER (own_band = risk_band) AS mean_probability,
    failed_count / nullif(sum(true_label), 0) AS share_of_failures
FROM (SELECT *, {risk_band_sql("score")} AS own_band, unnest(['low', 'medium', 'high']) AS risk_band FROM predictions)
GROUP BY {_RUN_AND_MODE}, risk_band"""

BASELINE_DISAGREEMENT = f"""
WITH {PREDICTIONS_CTE}, marked AS (SELECT *, predicted = true_label AS ok, {risk_band_sql("score")} AS band FROM predictions)
SELECT run_name, m.model_mode, count(*) AS pair_count, count(*) FILTER (m.ok AND b.ok) AS both_right,
    count(*) FILTER (m.ok > b.ok) AS only_model_right, count(*) FILTER (m.ok < b.ok) AS only_baseline_right,
    count(*) FILTER (NOT (m.ok OR b.ok)) AS both_wrong, count(*) FILTER (m.band <> b.band) AS band_changes,
    avg(abs(m.score - b.score)) AS mean_abs_difference
FROM marked m JOIN marked b USING (run_name, profile_id)
WHERE m.model_mode <> 'baseline' AND b.model_mode = 'baseline' GROUP BY run_name, m.model_mode"""
