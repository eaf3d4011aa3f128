"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame

from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.operators.joins import join_broadcast_or_salted
from outcomelens.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given (left_id, right_id) pairs, return (id, component) for every id connected to a smaller one.

    Each iteration hooks every node to its smallest neighbour, shortcuts it to that neighbour's parent,
    and reassigns its other edges to the parents. Path lengths halve and the edge count never grows, so the
    iteration count is logarithmic. High-degree nodes are pre-aggregated before each shuffle and salted in joins.
    """
    while True:
        directed = pairs.selectExpr(
            "greatest(left_id, right_id) AS child", "least(left_id, right_id) AS parent"
        )
        edges = materialize(directed.filter("child > parent").distinct())
        endpoints = edges.selectExpr(
            "inline(array(struct(child AS id, 1 AS up), struct(parent AS id, 0 AS up)))"
        )
        degrees = aggregate(endpoints, ["id"], ups="sum(up)", edges="count(*)")
        if degrees.filter("ups > 0 AND edges > 1").count() == 0:
            return edges.toDF("id", "component")
        parents = materialize(
            aggregate(edges, ["child"], parent="min(parent)").toDF("id", "component")
        )
        labeled_edges = with_component(
            with_component(edges, parents, "child", "hook"),
            parents,
            "parent",
            "right_id",
        )
        pairs = labeled_edges.selectExpr(
            "IF(hook = parent, child, hook) AS left_id", "right_id"
        )


def with_component(
    df: DataFrame, components: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component of each id in ``id_col``; unmatched ids are their own component."""
    joined = join_broadcast_or_salted(
        df, components.toDF(id_col, output_col), id_col, spread_by=df.columns
    )
    return with_columns(joined, **{output_col: f"coalesce({output_col}, {id_col})"})
