"""Data quality profiling: missing values, coercion failures, duplicates, class balance and target leakage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from outcomelens.functions.numbers import finite_or_null, ratio_or_null, parse_number
from outcomelens.functions.sql import (
    aggregate,
    identifier,
    string,
    string_literals,
    with_columns,
)
from outcomelens.functions.text import contains_any, trim_whitespace
from outcomelens.operators.labels import IS_LABELLED, LABEL_COUNTS
from outcomelens.schema import (
    CATEGORICAL_COLUMNS,
    NAME,
    NUMERIC_COLUMNS,
    TARGET,
    TEXT_COLUMNS,
    get_row_key,
)
from outcomelens.vocabulary import LEAKAGE_WORDS

# 2**14 HyperLogLog registers estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

COLUMN_ROLES = {
    NAME: "id",
    **dict.fromkeys(CATEGORICAL_COLUMNS, "categorical"),
    **dict.fromkeys(NUMERIC_COLUMNS, "numeric"),
    **dict.fromkeys(TEXT_COLUMNS, "text"),
    TARGET: "target",
}


def unpivot_columns(
    table: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot columns into ``column_name``, ``value`` rows so that one aggregation covers them all.

    Each column also gets one null seed row with ``is_cell`` set to false, so that it still appears
    in per-column reports when the table is empty.
    """
    stack_args = ", ".join(
        f"{string(column)}, CAST({identifier(column)} AS {data_type})"
        for column in columns
    )
    seeds = table.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode(array({string_literals(columns)}))",
        f"CAST(NULL AS {data_type})",
        "false",
    )
    return table.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
        "true AS is_cell",
    ).union(seeds)


def compute_column_health(companies: DataFrame) -> DataFrame:
    """Report the role, missing rate and sparsity rank of each model column present, and the duplicate name count."""
    roles = {
        column: role
        for column, role in COLUMN_ROLES.items()
        if column in companies.columns
    }
    float_columns = {
        column for column, dtype in companies.dtypes if dtype in ("double", "float")
    }
    count_exprs = (
        (
            f"count_if({c} IS NOT NULL AND NOT isnan({c}))"
            if c in float_columns
            else f"count({c})"
        )
        for c in roles
    )
    counts = companies.selectExpr(
        "count(*) AS row_count", f"array({', '.join(count_exprs)}) AS present"
    )
    if NAME in roles:
        counts = counts.withColumn(
            "names", companies.select(NAME).distinct().selectExpr("count(*)").scalar()
        )
    column_counts = counts.selectExpr(
        "*", "posexplode(present) AS (position, non_null_count)"
    )
    return with_columns(
        column_counts,
        column_name=f"array({string_literals(roles)})[position]",
        column_role=f"array({string_literals(roles.values())})[position]",
    ).selectExpr(
        "column_name",
        "column_role",
        "row_count",
        "non_null_count",
        f"{ratio_or_null('row_count - non_null_count', 'row_count')} AS missing_rate",
        "non_null_count = 0 AS all_null",
        """CASE WHEN column_role = 'numeric'
            THEN row_number() OVER (PARTITION BY column_role ORDER BY non_null_count, column_name)
        END AS sparsity_rank""",
        f"bigint(IF(column_role = 'id', {'row_count - names' if NAME in roles else 'NULL'}, NULL)) AS duplicate_rows",
    )


def target_distribution(companies: DataFrame) -> DataFrame:
    """Count companies per label value, treating NaN as null."""
    return aggregate(
        companies.selectExpr(f"nanvl(double({TARGET}), NULL) AS {TARGET}"),
        [TARGET],
        row_count="count(*)",
    )


def preview(companies: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first rows with their name, categorical, first eight numeric and text columns, where present."""
    row_key = get_row_key(companies)
    numeric_columns = [
        column for column in NUMERIC_COLUMNS if column in companies.columns
    ][:8]
    columns = [
        column
        for column in (NAME, *CATEGORICAL_COLUMNS, *numeric_columns, *TEXT_COLUMNS)
        if column in companies.columns
    ]
    return companies.selectExpr(*row_key, *columns).orderBy(*row_key).limit(limit)


def find_duplicate_names(profiles: DataFrame) -> DataFrame:
    """Find names shared by multiple profiles and flag conflicting labels."""
    name_stats = aggregate(
        profiles,
        [NAME],
        first_profile_id="min(profile_id)",
        row_count="count(*)",
        **LABEL_COUNTS,
    )
    return name_stats.filter("row_count > 1").selectExpr(
        "first_profile_id",
        NAME,
        "row_count",
        "failed_count",
        "survived_count",
        "failed_count > 0 AND survived_count > 0 AS labels_conflict",
    )


def compute_category_failure_rates(
    companies: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute the company count, failure rate and lift over the overall rate for each categorical value."""
    category_counts = aggregate(
        companies.unpivot(TARGET, list(columns), "column_name", "category_value"),
        ["column_name", "category_value"],
        row_count="count(*)",
        labelled_count=f"count_if({IS_LABELLED})",
        failed_count=LABEL_COUNTS["failed_count"],
    )
    overall_rate = companies.filter(IS_LABELLED).selectExpr(f"avg({TARGET})").scalar()
    rates = with_columns(
        category_counts, failure_rate=ratio_or_null("failed_count", "labelled_count")
    )
    return rates.withColumn("lift", try_divide("failure_rate", overall_rate))


def compute_approximate_profile(
    table: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Profile each column's finite values: exact count and range, approximate quartiles and distinct count."""
    values = with_columns(
        unpivot_columns(table, columns, "DOUBLE"), value=finite_or_null("value")
    )
    sketches = aggregate(
        values,
        ["column_name"],
        value_count="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        quartiles=f"approx_percentile(value, array(0.25D, 0.5D, 0.75D), {QUANTILE_ACCURACY})",
        distinct_values=f"hll_sketch_agg(IF(value IS NULL, NULL, xxhash64(value)), {SKETCH_BITS})",
    )
    return sketches.selectExpr(
        "* EXCEPT (quartiles, distinct_values)",
        "quartiles[0] AS lower_quartile",
        "quartiles[1] AS median_value",
        "quartiles[2] AS upper_quartile",
        "least(hll_sketch_estimate(distinct_values), value_count) AS distinct_estimate",
    )


def build_coercion_report(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report numeric coercion per column: blank, parsed and failed counts, range, and most common failed value."""
    cells = with_columns(
        unpivot_columns(raw, columns, "STRING"),
        text=trim_whitespace("value"),
        number=parse_number("value"),
    )
    stats_by_failed_value = aggregate(
        with_columns(cells, lost="IF(number IS NULL AND text != '', text, NULL)"),
        ["column_name", "lost"],
        cells="count_if(is_cell)",
        readable="count(number)",
        low="min(number)",
        high="max(number)",
    )
    return aggregate(
        stats_by_failed_value,
        ["column_name"],
        blank_count="sum(IF(lost IS NULL, cells - readable, 0))",
        readable_count="sum(readable)",
        lost_count="sum(IF(lost IS NULL, 0, cells))",
        min_value="min(low)",
        max_value="max(high)",
        top_lost_value="min_by(lost, IF(lost IS NULL, NULL, struct(-cells, lost)))",
    )


def leak_findings(column: str, words: Sequence[str] = LEAKAGE_WORDS) -> str:
    """Build a SQL aggregate of a text column's non-null count, rows containing leakage words, and words found."""
    text_column = identifier(column)
    has_match = contains_any(text_column, words)
    word_exprs = (
        f"IF(bool_or({contains_any(text_column, [w])}), {string(w.lower())}, NULL)"
        for w in words
    )
    return f"""named_struct(
        'column_name', {string(column)},
        'text_count', count({text_column}),
        'hit_count', count_if({has_match}),
        'has_leak', count_if({has_match}) > 0,
        'words_found', array_sort(array_compact(array({", ".join(["string(NULL)", *word_exprs])}))))"""


def audit_target_leakage(
    table: DataFrame, columns: Sequence[str], words: Sequence[str] = LEAKAGE_WORDS
) -> DataFrame:
    """Return one row per text column with a target leakage flag, match count and matched words."""
    findings = ", ".join(leak_findings(column, words) for column in columns)
    return table.selectExpr(f"array({findings}) AS findings").selectExpr(
        "inline(findings)"
    )
