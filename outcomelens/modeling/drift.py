"""Measure feature drift between incoming requests and a model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outcomelens.functions.numbers import finite_or_null
from outcomelens.functions.sql import aggregate, constant, identifier, string
from outcomelens.operators.ordering import RANGE_COLUMN, with_running_totals
from outcomelens.operators.requests import parse_valid_requests
from outcomelens.sources.scratch import materialize


def compute_monthly_drift(
    requests_df: DataFrame,
    training_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    *,
    stored_names: bool = False,
) -> DataFrame:
    """Return both datasets' non-null counts, the request null rate and an exact distance per month and column.

    The distance is the Kolmogorov-Smirnov statistic for numeric columns and the total variation distance
    for categorical columns. Both only need evaluating at the values in a month's requests, so the training
    counts are not replicated for each month. The distance is null if either dataset has no values.
    """
    valid_df = parse_valid_requests(
        requests_df, numeric_cols, categorical_cols, stored_names=stored_names
    )
    unpivoted_df = _unpivot_columns(
        valid_df, "trunc(requested_at, 'month')", numeric_cols, categorical_cols
    ).union(_unpivot_columns(training_df, "date(NULL)", numeric_cols, categorical_cols))
    counts_df = materialize(aggregate(unpivoted_df, unpivoted_df.columns, n="count(*)"))
    is_not_null = "value.number IS NOT NULL OR value.text IS NOT NULL"
    is_training = "request_month IS NULL"
    non_null_df = counts_df.filter(is_not_null)

    value_counts_df = aggregate(
        non_null_df, ["column_name", "value"], trained=f"sum(IF({is_training}, n, 0))"
    )
    reference_df = with_running_totals(
        value_counts_df, ["column_name"], "value", ["trained"]
    )
    monthly_df = non_null_df.filter(f"NOT {is_training}").join(
        reference_df.drop(RANGE_COLUMN), ["column_name", "value"]
    )
    cumulative_df = with_running_totals(
        monthly_df, ["request_month", "column_name"], "value", ["n"]
    )

    def proportion_diff(request_count: str, training_count: str) -> str:
        return f"({request_count}) / n_total - ({training_count}) / trained_total"

    cdf_diff = proportion_diff("n_so_far", "trained_so_far")
    left_cdf_diff = proportion_diff("n_so_far - n", "trained_so_far - trained")
    distances_df = aggregate(
        cumulative_df.filter("trained_total > 0"),
        ["request_month", "column_name"],
        distance=f"""least(1D, IF(bool_or(value.text IS NULL),
            max(greatest(abs({cdf_diff}), abs({left_cdf_diff}))), sum(greatest({proportion_diff("n", "trained")}, 0D))))""",
    )

    totals_df = aggregate(
        counts_df,
        ["request_month", "column_name"],
        rows="sum(n)",
        n=f"sum(IF({is_not_null}, n, 0))",
    )
    training_counts = dict(
        totals_df.filter(is_training).select("column_name", "n").collect()
    )
    drift_df = totals_df.filter(f"NOT {is_training}").join(
        distances_df, ["request_month", "column_name"], "left"
    )
    return drift_df.selectExpr(
        "request_month",
        "column_name",
        f"coalesce({constant(training_counts, 'map<string, bigint>')}[column_name], 0) AS training_count",
        "n AS request_count",
        "(rows - n) / rows AS gap_rate",
        "distance",
    )


def _unpivot_columns(
    df: DataFrame,
    month_expr: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    # Adding zero normalises -0.0 to 0.0.
    value_exprs = {
        name: (f"{finite_or_null(identifier(name))} + 0D", "string(NULL)")
        for name in numeric_cols
    }
    value_exprs |= {
        name: ("double(NULL)", identifier(name)) for name in categorical_cols
    }
    structs = ", ".join(
        f"struct({string(name)} AS column_name, struct({number} AS number, {text} AS text) AS value)"
        for name, (number, text) in value_exprs.items()
    )
    return df.selectExpr(f"{month_expr} AS request_month", f"inline(array({structs}))")
