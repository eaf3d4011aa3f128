"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outcomelens.functions.sql import aggregate, identifier, string, with_columns
from outcomelens.operators.joins import join_broadcast_or_salted
from outcomelens.operators.ordering import running_sum_sql
from outcomelens.sources.scratch import materialize

# SQL expression that splits the ``text`` column into words on ASCII whitespace.
WORDS = (
    f"array_remove(split(regexp_replace(text, {string(r'[\x09-\x0D]')}, ' '), ' '), '')"
)
WORD_PATTERN = string(r"[^\x20\x09-\x0D]+")


def pack_row(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add the named SQL expressions."""
    return df.selectExpr(
        "struct(*) AS row", *(f"{sql} AS {name}" for name, sql in expressions.items())
    )


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_cols``, which replace input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.selectExpr(
        *(f"row.{identifier(name)} AS {identifier(name)}" for name in input_cols),
        *result_cols,
    )


def let(body: str, /, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, and then evaluates ``body`` with them in scope.

    An expression inlined in an array lambda would otherwise be re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def hash_bucket_bits(spark: SparkSession) -> int:
    """Return the number of leading hash bits needed for a few buckets per shuffle partition."""
    return (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: str,
    *,
    group: str,
    piece: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each ``group``, sorted by ``order``.

    ``piece`` is a SQL bucket expression that must be non-decreasing in ``order``. Rows are sorted only
    within a bucket and offset by the totals of earlier buckets, so large groups are spread across tasks.
    """
    bucketed = with_columns(
        df, _piece=f"named_struct('whole', {group}, 'part', {piece})"
    )
    totals = aggregate(bucketed, ["_piece"], total=f"sum({value})")
    offsets = totals.selectExpr(
        "_piece",
        f"{running_sum_sql('total', ['_piece.whole'], '_piece.part')} - total AS _lift",
    )
    prefix_sum_sql = (
        f"_lift + {running_sum_sql(value, ['_piece'], ', '.join(order))} - {value}"
    )
    joined = join_broadcast_or_salted(
        bucketed, materialize(offsets), "_piece", spread_by=order
    )
    return with_columns(joined, **{output_col: prefix_sum_sql}).drop("_piece", "_lift")
