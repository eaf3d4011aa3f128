"""Derive the failure label and report label coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from outcomelens.errors import UnusableDataError
from outcomelens.functions.numbers import ratio_or_null, parse_number
from outcomelens.functions.sql import aggregate, string_literals, with_columns
from outcomelens.functions.text import normalize_text, first_non_blank_or_unknown
from outcomelens.operators.joins import Lookup, with_lookup
from outcomelens.operators.ordering import with_row_number
from outcomelens.schema import NAME, TARGET
from outcomelens.vocabulary import (
    LABEL_COLUMNS,
    OUTCOME_STAGES,
    STATUS_COLUMNS,
    STATUS_LABELS,
)

IS_LABELLED = f"{TARGET} IN (0, 1)"
LABEL_COUNTS = {
    "failed_count": f"count_if({TARGET} = 1)",
    "survived_count": f"count_if({TARGET} = 0)",
    "unlabelled_count": f"count_if(({IS_LABELLED}) IS NOT TRUE)",
}


def binary_label_sql(value_expr: str) -> str:
    """Build SQL that converts a numeric expression to a 0/1 label, or null for any other value."""
    return f"CASE {value_expr} WHEN 0 THEN 0D WHEN 1 THEN 1D END"


def is_outcome_stage(stage: str) -> str:
    """Build a SQL predicate for whether a stage value leaks the company's outcome."""
    return f"coalesce({normalize_text(stage)} IN ({string_literals(OUTCOME_STAGES)}), false)"


def label_source(raw: DataFrame) -> str:
    """Return the target column if it has a non-null value, otherwise the highest-priority label column present."""
    if TARGET in raw.columns and not raw.filter(f"{TARGET} IS NOT NULL").isEmpty():
        return TARGET
    candidates = [column for column in LABEL_COLUMNS if column in raw.columns]
    if not candidates:
        raise UnusableDataError(
            f"The label needs values in {TARGET} or one of the columns {', '.join(LABEL_COLUMNS)}"
        )
    return candidates[0]


def with_label(
    raw: DataFrame, status_labels: Lookup = STATUS_LABELS, source: str = "status"
) -> DataFrame:
    """Derive the target from a column of statuses or 0/1 strings; unmapped values become null."""
    if source not in STATUS_COLUMNS:
        return with_columns(raw, **{TARGET: binary_label_sql(parse_number(source))})
    mapped = with_lookup(raw, TARGET, normalize_text(source), status_labels, "int")
    return with_columns(mapped, **{TARGET: binary_label_sql(TARGET)})


def labelled(companies: DataFrame) -> DataFrame:
    """Filter to companies labelled 0 or 1 and add the label as the integer ``true_label``."""
    return with_columns(companies.filter(IS_LABELLED), true_label=f"int({TARGET} = 1)")


def classify_label_states(
    raw: DataFrame, status_labels: Lookup = STATUS_LABELS
) -> DataFrame:
    """Return each raw row's normalized status, label and state: 'labelled', 'blank' or 'unmapped'."""
    statuses = with_label(raw, status_labels).selectExpr(
        "row_id", f"coalesce({normalize_text('status')}, '') AS status_word", TARGET
    )
    state_expr = f"CASE WHEN {TARGET} IS NOT NULL THEN 'labelled' WHEN status_word = '' THEN 'blank' ELSE 'unmapped' END"
    return with_columns(statuses, label_state=state_expr)


def get_top_statuses(
    raw: DataFrame, status_labels: Lookup = STATUS_LABELS, limit: int = 20
) -> DataFrame:
    """Return the most frequent raw status values and the label each maps to."""
    counts = aggregate(raw, ["status"], row_count="count(*)", row_id="min(row_id)")
    top_statuses = counts.orderBy(desc("row_count"), "status").limit(limit)
    ranked = with_row_number(top_statuses, "rank_no", "row_count DESC, status")
    return with_lookup(
        ranked, "failure_label", normalize_text("status"), status_labels, "int"
    ).drop("row_id")


def compute_label_funnel(
    raw: DataFrame, status_labels: Lookup = STATUS_LABELS
) -> DataFrame:
    """Count labels at the 'raw', 'labelled' and 'deduplicated' steps in a single pass."""
    rows = with_label(raw, status_labels).selectExpr(
        "row_id", f"{first_non_blank_or_unknown(NAME)} AS {NAME}", TARGET
    )
    name_stats = aggregate(
        rows,
        [NAME],
        kept=f"min_by({TARGET}, IF({IS_LABELLED}, row_id, NULL))",
        **LABEL_COUNTS,
    )
    totals = name_stats.selectExpr(
        "coalesce(sum(failed_count), 0) AS failed",
        "coalesce(sum(survived_count), 0) AS survived",
        "coalesce(sum(unlabelled_count), 0) AS unlabelled",
        "count_if(kept = 1) AS kept_failed",
        "count_if(kept = 0) AS kept_survived",
    )
    steps = totals.selectExpr("""stack(3,
            'raw', failed, survived, unlabelled,
            'labelled', failed, survived, 0L,
            'deduplicated', kept_failed, kept_survived, 0L
        ) AS (step_name, failed_count, survived_count, unlabelled_count)""")
    return steps.selectExpr(
        "step_name",
        "failed_count + survived_count + unlabelled_count AS row_count",
        *LABEL_COUNTS,
        f"{ratio_or_null('failed_count', 'failed_count + survived_count')} AS failure_rate",
    )
