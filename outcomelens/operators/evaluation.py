"""Per-group evaluation metrics for predictions with a score and a ``true_label`` of 0 or 1."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from outcomelens.functions.numbers import ratio_or_null, ratio_or_zero
from outcomelens.functions.risk import (
    DECISION_THRESHOLD,
    RISK_BANDS,
    predicted_label,
    risk_band,
)
from outcomelens.functions.sql import aggregate, constant, double, string, with_columns
from outcomelens.operators.ordering import (
    RANGE_COLUMN,
    partition_into_ranges,
    running_sum_sql,
    with_running_totals,
)

PROBABILITY_COLUMN = "failure_probability"
RUN_AND_MODE = ("run_name", "model_mode")
PREDICTION_KEY = (*RUN_AND_MODE, "profile_id")
IS_VALID_PREDICTION = (
    f"true_label IN (0, 1) AND {PROBABILITY_COLUMN} >= 0 AND {PROBABILITY_COLUMN} <= 1"
)

# Confusion matrix cells, keyed by (true label, predicted label).
CONFUSION_CELLS = {
    (0, 0): "true_negatives",
    (0, 1): "false_positives",
    (1, 0): "false_negatives",
    (1, 1): "true_positives",
}
# Summary metrics, mapping report name to column name.
METRICS = {
    "accuracy": "accuracy",
    "precision": "precision_score",
    "recall": "recall_score",
    "f1": "f1_score",
    "roc_auc": "roc_auc",
}
DELTA_DECIMALS = 6

_ROW_COUNT = " + ".join(CONFUSION_CELLS.values())
_SKETCH_POINTS = 1_000
_SKETCH_ACCURACY = 10_000


def get_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the distinct logged holdout predictions that have a valid label and probability."""
    return (
        prediction_log.filter(IS_VALID_PREDICTION)
        .selectExpr(*PREDICTION_KEY, "true_label", PROBABILITY_COLUMN)
        .distinct()
    )


def with_sector(predictions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the sector from each prediction's profile, defaulting to 'unknown'."""
    joined = predictions.join(
        profiles.select("profile_id", "sector"), "profile_id", "left"
    )
    return with_columns(joined, sector="coalesce(sector, 'unknown')")


def compute_confusion_counts(
    predictions: DataFrame, groups: Sequence[str] = RUN_AND_MODE, **aggregates: str
) -> DataFrame:
    """Compute each group's four confusion matrix counts as columns. Supports streaming DataFrames."""
    count_exprs = {
        cell: f"count_if(true_label = {actual} AND {predicted_label(PROBABILITY_COLUMN)} = {predicted})"
        for (actual, predicted), cell in CONFUSION_CELLS.items()
    }
    return aggregate(predictions, groups, **count_exprs, **aggregates)


def with_classification_scores(counts: DataFrame) -> DataFrame:
    """Add accuracy and positive-class (label 1) precision, recall and F1 to confusion counts."""
    accuracy = ratio_or_null("true_negatives + true_positives", _ROW_COUNT)
    return with_columns(counts, accuracy=accuracy, **_class_metrics_sql(1))


def classification_metrics(
    predictions: DataFrame,
    groups: Sequence[str] = RUN_AND_MODE,
    score: str = PROBABILITY_COLUMN,
    cutoff: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute row counts, confusion counts and the five summary metrics per group. ROC-AUC is exact.

    Rows are counted per distinct score, and the counts are range-partitioned by score. A positive
    (failed) row outranks the lower-scoring negative (survived) rows in its own range plus all negatives
    in lower ranges, so no single task has to sort an entire group.
    """
    partitioned = _with_preceding_survivor_count(
        partition_into_ranges(
            _count_labels_by_score(predictions, groups, score), groups, "score"
        ),
        groups,
    )
    is_predicted_positive = f"score > {double(cutoff)}"
    range_totals = aggregate(
        partitioned,
        [*groups, RANGE_COLUMN],
        # Subtract min(passed): negatives that precede this group in the partition belong to other groups.
        wins="sum(failed * (passed + survived / 2)) - double(sum(failed)) * min(passed)",
        failed="sum(failed)",
        survived="sum(survived)",
        caught=f"sum(IF({is_predicted_positive}, failed, 0))",
        false_alarms=f"sum(IF({is_predicted_positive}, survived, 0))",
    )
    lower_range_negatives = (
        f"{running_sum_sql('survived', groups, RANGE_COLUMN)} - survived"
    )
    totals = aggregate(
        with_columns(
            range_totals, wins=f"wins + double(failed) * ({lower_range_negatives})"
        ),
        groups,
        row_count="sum(failed + survived)",
        failed_count="sum(failed)",
        true_negatives="sum(survived - false_alarms)",
        false_positives="sum(false_alarms)",
        false_negatives="sum(failed - caught)",
        true_positives="sum(caught)",
        roc_auc=ratio_or_null("sum(wins)", "double(sum(failed)) * sum(survived)"),
    )
    return with_classification_scores(totals).selectExpr(
        *groups,
        "row_count",
        "failed_count",
        *CONFUSION_CELLS.values(),
        *METRICS.values(),
    )


def approximate_roc_auc(
    predictions: DataFrame, groups: Sequence[str] = RUN_AND_MODE
) -> DataFrame:
    """Estimate ROC-AUC to within 0.0012, using mergeable quantile sketches instead of a full sort.

    Each class's scores are summarised by 1,000 evenly spaced quantiles, which approximate its CDF
    to within 0.0006 even when scores are tied or tightly clustered.
    """
    quantile_levels = constant(
        [(point + 0.5) / _SKETCH_POINTS for point in range(_SKETCH_POINTS)],
        "array<double>",
    )
    sketches = aggregate(
        predictions,
        [*groups, "true_label"],
        class_rows="count(*)",
        quantiles=f"approx_percentile({PROBABILITY_COLUMN}, {quantile_levels}, {_SKETCH_ACCURACY})",
    )
    quantile_scores = sketches.repartition(*groups).selectExpr(
        *groups, "true_label", "class_rows", "explode(quantiles) AS score"
    )
    counts = _count_labels_by_score(
        quantile_scores,
        groups,
        "score",
        failed_count="max(IF(true_label = 1, class_rows, 0))",
        survived_count="max(IF(true_label = 0, class_rows, 0))",
    )
    return aggregate(
        with_columns(counts, wins=_concordant_pairs_sql(groups)),
        groups,
        failed_count="max(failed_count)",
        survived_count="max(survived_count)",
        roc_auc_estimate=ratio_or_null("sum(wins)", "sum(failed) * sum(survived)"),
    )


def confusion_matrix(
    counts: DataFrame, groups: Sequence[str] = RUN_AND_MODE
) -> DataFrame:
    """Unpivot confusion counts into four rows per group, each with its share of the true class."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {cell}, {ratio_or_null(cell, _support_sql(actual))}"
        for (actual, predicted), cell in CONFUSION_CELLS.items()
    )
    return counts.selectExpr(
        *groups,
        f"stack(4, {stack_args}) AS (true_label, predicted_label, row_count, class_share)",
    )


def classification_report(
    counts: DataFrame, groups: Sequence[str] = RUN_AND_MODE
) -> DataFrame:
    """Convert confusion counts to one row of metrics per observed class, plus macro and weighted averages."""
    return counts.selectExpr(*groups, f"inline({_classification_report_sql()})")


def build_metrics_documents(
    metrics: DataFrame, groups: Sequence[str] = RUN_AND_MODE
) -> DataFrame:
    """Convert ``classification_metrics`` output to nested documents with a confusion matrix and per-class report."""
    scores_expr = "struct(r.precision_score AS precision, r.recall_score AS recall, r.f1_score AS `f1-score`, r.support)"
    return metrics.selectExpr(
        *groups,
        "row_count",
        *(f"{column} AS `{name}`" for name, column in METRICS.items()),
        "array(array(true_negatives, false_positives), array(false_negatives, true_positives)) AS confusion_matrix",
        f"map_from_entries(transform({_classification_report_sql()}, r -> struct(r.report_row, {scores_expr}))) AS classification_report",
    )


def compute_baseline_deltas(metrics: DataFrame) -> DataFrame:
    """Compare each non-baseline model's summary metrics with the baseline from the same run.

    Deltas are null for runs without a baseline. If a baseline exists, its null metrics are treated as 0.
    """
    stack_args = ", ".join(
        f"{string(name)}, {column}" for name, column in METRICS.items()
    )
    unpivoted = metrics.selectExpr(
        *RUN_AND_MODE,
        f"stack({len(METRICS)}, {stack_args}) AS (metric_name, model_value)",
    )
    metric_window = "OVER (PARTITION BY run_name, metric_name)"
    with_baseline = with_columns(
        unpivoted,
        has_baseline=f"bool_or(model_mode = 'baseline') {metric_window}",
        baseline_value=f"max(IF(model_mode = 'baseline', model_value, NULL)) {metric_window}",
    )
    delta = f"IF(has_baseline, bround(model_value - coalesce(baseline_value, 0D), {DELTA_DECIMALS}), NULL)"
    return with_columns(
        with_baseline.filter("model_mode != 'baseline'"), delta=delta
    ).drop("has_baseline")


def build_comparison_documents(metrics: DataFrame) -> DataFrame:
    """Build one document per run with each model's summary metrics and, if a baseline exists, its deltas."""
    deltas = aggregate(
        compute_baseline_deltas(metrics).filter("delta IS NOT NULL"),
        RUN_AND_MODE,
        delta_vs_baseline="map_from_entries(array_sort(collect_list(struct(metric_name, delta))))",
    )
    metric_fields = ", ".join(
        [
            *(f"{column} AS `{name}`" for name, column in METRICS.items()),
            "delta_vs_baseline",
        ]
    )
    return aggregate(
        metrics.join(deltas, list(RUN_AND_MODE), "left"),
        ["run_name"],
        models=f"map_from_entries(collect_list(struct(model_mode, struct({metric_fields}))))",
    )


def recall_thresholds(
    predictions: DataFrame,
    groups: Sequence[str] = RUN_AND_MODE,
    targets_pct: Sequence[int] = (80, 90, 95),
) -> DataFrame:
    """Find the highest threshold that meets each recall target per group, with its precision and false positive rate."""
    cumulative_counts = with_running_totals(
        _count_labels_by_score(predictions, groups, PROBABILITY_COLUMN),
        groups,
        "score",
        ["failed", "survived"],
    )
    candidate_thresholds = with_columns(
        cumulative_counts.filter("failed > 0"),
        caught="failed_total - failed_so_far + failed",
        false_alarms="survived_total - survived_so_far + survived",
        target_recall_pct=f"explode({constant(list(targets_pct), 'array<int>')})",
    )
    scaled_target = "target_recall_pct * failed_total"
    return candidate_thresholds.filter(
        f"100 * caught >= {scaled_target} AND 100 * (caught - failed) < {scaled_target}"
    ).selectExpr(
        *groups,
        "target_recall_pct",
        "score AS threshold",
        "caught + false_alarms AS flagged_count",
        "caught / failed_total AS recall_score",
        "caught / (caught + false_alarms) AS precision_score",
        f"{ratio_or_null('false_alarms', 'survived_total')} AS false_positive_rate",
    )


def compute_risk_band_outcomes(
    predictions: DataFrame, groups: Sequence[str] = RUN_AND_MODE
) -> DataFrame:
    """Compute the observed failure rate per group and risk band, including empty bands."""
    band_structs = ", ".join(
        f"""named_struct(
            'risk_band', {band},
            'row_count', count_if(band = {band}),
            'failed_count', count_if(band = {band} AND true_label = 1),
            'failure_rate', avg(IF(band = {band}, true_label, NULL)),
            'mean_probability', avg(IF(band = {band}, {PROBABILITY_COLUMN}, NULL)))"""
        for band in map(string, RISK_BANDS)
    )
    banded = with_columns(predictions, band=risk_band(PROBABILITY_COLUMN))
    totals = aggregate(
        banded,
        groups,
        failures="count_if(true_label = 1)",
        bands=f"array({band_structs})",
    )
    band_stats = totals.selectExpr(*groups, "failures", "inline(bands)")
    return with_columns(
        band_stats, share_of_failures=ratio_or_null("failed_count", "failures")
    ).drop("failures")


def compute_baseline_disagreement(prediction_log: DataFrame) -> DataFrame:
    """Compare each model with its run's baseline on the companies scored by both.

    A company has only one prediction per mode in a run, so a single shuffle both deduplicates
    the rows and collects them into a small array.
    """
    prediction_expr = f"struct(model_mode, {PROBABILITY_COLUMN} AS p, {predicted_label(PROBABILITY_COLUMN)} = true_label AS correct)"
    company_predictions = aggregate(
        prediction_log.filter(IS_VALID_PREDICTION),
        ["run_name", "profile_id"],
        modes=f"collect_set({prediction_expr})",
    )
    pairs = company_predictions.selectExpr(
        "run_name",
        "get(filter(modes, m -> m.model_mode = 'baseline'), 0) AS baseline",
        "inline(modes)",
    ).filter("baseline IS NOT NULL AND model_mode != 'baseline'")
    return aggregate(
        pairs,
        RUN_AND_MODE,
        pair_count="count(*)",
        both_right="count_if(correct AND baseline.correct)",
        only_model_right="count_if(correct AND NOT baseline.correct)",
        only_baseline_right="count_if(NOT correct AND baseline.correct)",
        both_wrong="count_if(NOT correct AND NOT baseline.correct)",
        band_changes=f"count_if({risk_band('p')} != {risk_band('baseline.p')})",
        mean_abs_difference="avg(abs(p - baseline.p))",
    )


def _count_labels_by_score(
    predictions: DataFrame, groups: Sequence[str], score: str, **aggregates: str
) -> DataFrame:
    count_exprs = {
        "failed": "count_if(true_label = 1)",
        "survived": "count_if(true_label = 0)",
    }
    return aggregate(
        with_columns(predictions, score=score),
        [*groups, "score"],
        **count_exprs,
        **aggregates,
    )


def _with_preceding_survivor_count(
    partitioned: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Add ``passed``, the count of negatives in the partition's preceding rows. A window would add another shuffle."""

    def append_running_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            survived = batch["survived"].to_numpy()
            yield batch.append_column(
                "passed", pa.array(total + survived.cumsum() - survived)
            )
            total += survived.sum()

    schema = with_columns(partitioned, passed="0L").schema.toNullable()
    return partitioned.sortWithinPartitions(*groups, "score").mapInArrow(
        append_running_count, schema
    )


def _concordant_pairs_sql(groups: Sequence[str]) -> str:
    """Return SQL counting the group's concordant pairs for the positives at this score. Ties count as half."""
    return f"failed * ({running_sum_sql('survived', groups, 'score')} - survived / 2)"


def _support_sql(label: int) -> str:
    return f"({CONFUSION_CELLS[label, 0]} + {CONFUSION_CELLS[label, 1]})"


def _predicted_count_sql(label: int) -> str:
    return f"({CONFUSION_CELLS[0, label]} + {CONFUSION_CELLS[1, label]})"


def _class_metrics_sql(label: int) -> dict[str, str]:
    correct_count = CONFUSION_CELLS[label, label]
    return {
        "precision_score": ratio_or_zero(correct_count, _predicted_count_sql(label)),
        "recall_score": ratio_or_zero(correct_count, _support_sql(label)),
        "f1_score": ratio_or_zero(
            f"2 * {correct_count}",
            f"{_support_sql(label)} + {_predicted_count_sql(label)}",
        ),
    }


def _classification_report_sql() -> str:
    """Return SQL for the classification report as an array. Absent classes score 0 and do not affect the averages."""

    def report_row_sql(name: str, scores: dict[str, str], support: str) -> str:
        fields = "".join(f"'{column}', {value}, " for column, value in scores.items())
        return f"named_struct('report_row', '{name}', {fields}'support', {support})"

    def average_metrics_sql(weight_0: str, weight_1: str) -> dict[str, str]:
        return {
            column: ratio_or_null(
                f"{weight_0} * {score} + {weight_1} * {_class_metrics_sql(1)[column]}",
                f"{weight_0} + {weight_1}",
            )
            for column, score in _class_metrics_sql(0).items()
        }

    is_present = [
        f"{_support_sql(label)} + {_predicted_count_sql(label)} > 0" for label in (0, 1)
    ]
    report_rows = [
        *(
            f"IF({is_present[label]}, {report_row_sql(str(label), _class_metrics_sql(label), _support_sql(label))}, NULL)"
            for label in (0, 1)
        ),
        report_row_sql(
            "macro avg",
            average_metrics_sql(f"int({is_present[0]})", f"int({is_present[1]})"),
            _ROW_COUNT,
        ),
        report_row_sql(
            "weighted avg",
            average_metrics_sql(_support_sql(0), _support_sql(1)),
            _ROW_COUNT,
        ),
    ]
    return f"array_compact(array({', '.join(report_rows)}))"
