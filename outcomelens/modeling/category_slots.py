"""Index the categorical values in the training data and convert their fitted weights to model terms.

Cardinality may grow with the data. High-cardinality values stay in a DataFrame and are looked up
with a join, so only their weights are held on the driver.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outcomelens.functions.sql import (
    aggregate,
    constant,
    identifier,
    string,
    with_columns,
)
from outcomelens.modeling import linear_model, preprocessing
from outcomelens.operators.joins import as_lookup, with_lookup
from outcomelens.operators.ordering import with_ranks
from outcomelens.sources.scratch import materialize
from outcomelens.sources.tables import create_small_dataframe

_VALUES_SCHEMA = (
    "column_name string, category_value string, observed_count bigint, slot_no int"
)


class CategoryColumn(NamedTuple):
    """A column's mode (``usual``, used to impute nulls), indicator count (``size``) and null count."""

    name: str
    usual: str
    size: int
    null_count: int


@dataclass(frozen=True)
class CategorySlots:
    """Category index in which ``values`` maps each value to a ``slot_no``, ordered by column and then by value.

    If rare values are pooled, one shared slot per column is appended for them.
    """

    columns: list[CategoryColumn]
    values: DataFrame
    pools_rare_values: bool

    @classmethod
    def learn(
        cls, df: DataFrame, column_names: Sequence[str], min_rows: int = 1
    ) -> "CategorySlots":
        """Index the values that occur in at least ``min_rows`` rows. Columns with no such value are skipped."""
        spark = df.sparkSession
        limit = linear_model.MAX_HELD_INDICATORS + len(column_names)
        if not column_names:
            return cls([], create_small_dataframe(spark, [], _VALUES_SCHEMA), False)
        counts_df = preprocessing.count_categories(df, column_names)
        counts_df = counts_df.filter(
            f"category_value IS NULL OR observed_count >= {min_rows}"
        )
        count_rows = counts_df.take(limit + 1)
        if len(count_rows) > limit:
            return cls(
                *_assign_slots_in_spark(materialize(counts_df), column_names),
                min_rows > 1,
            )

        columns, rows = [], []
        for name in column_names:
            counts = Counter(
                {value: count for column, value, count in count_rows if column == name}
            )
            null_count = counts.pop(None)
            if counts:
                mode = min(counts, key=lambda value: (-counts[value], value))
                columns.append(CategoryColumn(name, mode, len(counts), null_count))
                rows += [
                    (name, value, counts[value], slot)
                    for slot, value in enumerate(sorted(counts), len(rows))
                ]
        return cls(
            columns, create_small_dataframe(spark, rows, _VALUES_SCHEMA), min_rows > 1
        )

    @property
    def value_count(self) -> int:
        """The number of values that have their own indicator."""
        return sum(column.size for column in self.columns)

    @property
    def count(self) -> int:
        """The total number of slots, including pooled slots."""
        return self.value_count + self.pools_rare_values * len(self.columns)

    @property
    def are_few(self) -> bool:
        """Whether the indicator count is within the model's in-memory limit."""
        return self.value_count <= linear_model.MAX_HELD_INDICATORS

    def most_frequent(self) -> list[int]:
        """Return the slots of the most frequent values, up to the in-memory limit, plus all pooled slots."""
        if self.are_few:
            return list(range(self.count))
        sorted_df = self.values.orderBy(self.values.observed_count.desc(), "slot_no")
        top_slots = [
            row.slot_no for row in sorted_df.take(linear_model.MAX_HELD_INDICATORS)
        ]
        return [*top_slots, *range(self.value_count, self.count)]

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add ``slots``, an array with the slot index of each categorical column's value."""
        slot_exprs = []
        for i, column in enumerate(self.columns):
            lookup_df = self.values.filter(
                f"column_name = {string(column.name)}"
            ).select("category_value", "slot_no")
            imputed_expr = (
                f"coalesce(string({identifier(column.name)}), {string(column.usual)})"
            )
            df = with_lookup(
                df, f"_slot_{i}", imputed_expr, as_lookup(lookup_df), "int"
            )
            slot_exprs.append(f"coalesce(_slot_{i}, {self.value_count + i})")
        return with_columns(
            df, slots=f"CAST(array({', '.join(slot_exprs)}) AS array<int>)"
        )

    def terms(
        self, weights: np.ndarray, first_term_no: int, row_count: int
    ) -> tuple[DataFrame, float]:
        """Convert fitted slot weights to indicator terms and an offset to add to the intercept.

        Exactly one slot per column is 1 in every training row, so moving the pooled slot's weight from each
        of the column's slots to the intercept leaves predictions unchanged. The pooled slot then needs no term.
        """
        value_weights, pooled_weights = np.split(weights, [self.value_count])
        if self.pools_rare_values:
            value_weights = value_weights - np.repeat(
                pooled_weights, [column.size for column in self.columns]
            )
        if self.are_few:
            weighted_df = with_columns(
                self.values,
                weight=f"{constant(value_weights.tolist(), 'array<double>')}[slot_no]",
            )
        else:
            weight_table = pa.table(
                {
                    "slot_no": np.arange(len(value_weights), dtype=np.int32),
                    "weight": value_weights,
                }
            )
            weighted_df = materialize(
                self.values.join(
                    self.values.sparkSession.createDataFrame(weight_table), "slot_no"
                )
            )

        column_stats = {column.name: column._asdict() for column in self.columns}
        stats_expr = f"{constant(column_stats, 'map<string, struct<usual: string, null_count: bigint>>')}[column_name]"
        terms_df = with_columns(
            weighted_df, is_usual=f"int(category_value = {stats_expr}.usual)"
        ).selectExpr(
            f"{first_term_no} + slot_no AS term_no",
            "concat('cat__', column_name, '_', category_value) AS feature",
            "'cat' AS kind",
            "column_name AS source_column",
            "category_value AS category",
            "double(is_usual) AS fill_value",
            "0D AS center",
            "1D AS spread",
            "weight",
            f"(observed_count + is_usual * {stats_expr}.null_count) / {row_count} AS mean",
        )
        return terms_df, float(pooled_weights.sum())


def _assign_slots_in_spark(
    counts_df: DataFrame, column_names: Sequence[str]
) -> tuple[list[CategoryColumn], DataFrame]:
    stats_df = aggregate(
        counts_df,
        ["column_name"],
        usual=preprocessing.MOST_FREQUENT,
        size="count(category_value)",
        null_count="sum(IF(category_value IS NULL, observed_count, 0))",
    )
    column_stats = map(CategoryColumn._make, stats_df.filter("size > 0").collect())
    columns = sorted(column_stats, key=lambda column: column_names.index(column.name))
    order_by = [
        f"array_position({constant(list(column_names), 'array<string>')}, column_name)",
        "category_value",
    ]
    values_df = counts_df.filter("category_value IS NOT NULL")
    indexed_df = with_ranks(
        values_df,
        "slot_no",
        order_by,
        rows=sum(column.size for column in columns),
        first=0,
    )
    return columns, materialize(indexed_df)
