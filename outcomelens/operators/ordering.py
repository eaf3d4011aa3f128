"""Order-dependent operations that avoid shuffling a large group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outcomelens.functions.sql import aggregate, identifier, with_columns
from outcomelens.sources.scratch import materialize

RANGE_COLUMN = "range_no"
ONE_TASK_ROWS = 1_000_000


def keep_first_per_key(
    table: DataFrame, key: str, order: Sequence[str], **group_aggregates: str
) -> DataFrame:
    """Return the first row per key by the ``order`` expressions, with aggregates over all rows of that key.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    value_columns = ", ".join(
        identifier(column) for column in table.columns if column != key
    )
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    grouped = aggregate(
        table,
        [key],
        first_row=f"min_by(struct({value_columns}), {sort_key})",
        **group_aggregates,
    )
    return grouped.select(key, "first_row.*", *group_aggregates)


def running_sum_sql(value: str, group_by: Sequence[str], order: str) -> str:
    """Build SQL for the running sum of ``value`` within each group, including the current row."""
    return f"sum({value}) OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"


def partition_into_ranges(
    table: DataFrame, group_by: Sequence[str], order: str
) -> DataFrame:
    """Range-partition by the ``group_by`` and ``order`` columns, and add the partition id as ``RANGE_COLUMN``."""
    return with_columns(
        table.repartitionByRange(*group_by, order),
        **{RANGE_COLUMN: "spark_partition_id()"},
    )


def with_running_totals(
    table: DataFrame,
    group_by: Sequence[str],
    order: str,
    values: Sequence[str],
    *,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add ``<value>_so_far`` and ``<value>_total`` to a table with one row per group and ``order`` value.

    Running sums are computed per range partition, then offset by the totals of preceding ranges.
    Callers that can guarantee small groups can pass ``max_group_rows`` to skip range partitioning.
    """

    def build_total_exprs(order_by: str) -> dict[str, str]:
        return {
            **{
                f"{value}_so_far": running_sum_sql(value, group_by, order_by)
                for value in values
            },
            **{
                f"{value}_total": f"sum({value}) OVER (PARTITION BY {', '.join(group_by)})"
                for value in values
            },
        }

    if max_group_rows is not None and max_group_rows <= ONE_TASK_ROWS:
        return with_columns(table, **build_total_exprs(order))

    # Range boundaries are sampled, so materialize to give both uses below the same partition assignment.
    partitioned = materialize(partition_into_ranges(table, group_by, order))
    range_sums = aggregate(
        partitioned,
        [*group_by, RANGE_COLUMN],
        **{value: f"sum({value})" for value in values},
    )
    # A struct join key keeps the join null-safe for groups with null values.
    join_key = f"struct({', '.join(group_by)}, {RANGE_COLUMN})"
    offsets = with_columns(range_sums, **build_total_exprs(RANGE_COLUMN)).selectExpr(
        f"{join_key} AS _piece",
        *(f"{value}_so_far - {value} AS {value}_so_far" for value in values),
        *(f"{value}_total" for value in values),
    )
    running_sums = {
        f"{value}_so_far": f"{value}_so_far + {running_sum_sql(value, ['_piece'], order)}"
        for value in values
    }
    return with_columns(
        with_columns(partitioned, _piece=join_key).join(offsets, "_piece"),
        **running_sums,
    ).drop("_piece")


def with_row_number(
    small_table: DataFrame, name: str, order: str, first: int = 1
) -> DataFrame:
    """Add row numbers to a table of bounded size, such as a top-k result, using the SQL ``order`` clause."""
    return small_table.selectExpr(
        f"row_number() OVER (ORDER BY {order}) + {first - 1} AS {name}", "*"
    )


def with_ranks(
    table: DataFrame, name: str, order: Sequence[str], *, rows: int, first: int = 1
) -> DataFrame:
    """Rank a table of any size by ascending ``order`` expressions, which must not tie; ``rows`` is its row count."""
    keyed = with_columns(
        table, _all="0", _order=f"struct({', '.join(order)})", _one="1"
    )
    running_counts = with_running_totals(
        keyed, ["_all"], "_order", ["_one"], max_group_rows=rows
    )
    return running_counts.selectExpr(
        *map(identifier, table.columns), f"int(_one_so_far + {first - 1}) AS {name}"
    )
