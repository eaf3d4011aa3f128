"""Mix data sources to target weights using hierarchical token budgets, in pure Spark SQL.

The corpus is modelled as a tree, for example by domain, language and source. Each node allocates its
budget to its children by weight. A child's shortfall is redistributed to its siblings, and only
their combined shortfall is redistributed to an ancestor's siblings. Each leaf then fills its budget
by taking documents in seeded order over one or more epochs.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from outcomelens.functions.sql import aggregate, constant, double, with_columns
from outcomelens.llm.frames import (
    WORDS,
    pack_row,
    hash_bucket_bits,
    unpack_row,
    with_exclusive_prefix_sum,
)
from outcomelens.operators.joins import join_broadcast_or_salted
from outcomelens.sources.scratch import materialize

WORD_COUNT = f"size({WORDS})"


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: a SQL expression for a document's node, and node weights relative to their siblings.

    Unlisted nodes, including the null node, default to ``other_weight``. A weight of 0 excludes the node.
    """

    node: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in (*self.weights.values(), self.other_weight)
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight_of(self, node: str) -> str:
        """Return a SQL expression that looks up the weight of a node at this level."""
        weight_map = constant(
            {name: float(weight) for name, weight in self.weights.items()},
            "map<string,double>",
        )
        return f"coalesce(try_element_at({weight_map}, {node}), {double(self.other_weight)})"


@dataclass(frozen=True)
class Mixture:
    """A data mixture defined by its tree levels, token budget and maximum number of epochs.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count, capped at
    what ``max_epochs`` epochs can supply. ``tokens`` is a SQL expression; null or negative counts are treated as 0.
    """

    levels: Sequence[MixtureLevel]
    corpus_share: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 1
    tokens: str = WORD_COUNT
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or self.corpus_share < 0
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "A mixture needs a level, an epoch and a budget that is not negative"
            )

    def budgets(self, documents: DataFrame) -> DataFrame:
        """Return the node ``path``, ``leaf_tokens`` and integer token ``budget`` for each leaf."""
        return self._leaf_budgets(self._described(documents))

    def select(self, documents: DataFrame) -> DataFrame:
        """Return one row each time a document is sampled, with its ``n_tokens`` and zero-based ``epoch``.

        Each leaf runs as many full epochs as its budget allows. The final partial epoch is ordered by a hash
        of seed, epoch and ``doc_id``, and ends with the document that fills the budget; texts are never
        truncated. Rows with the same doc_id, including null, are sampled as a unit. Empty and null texts use
        no budget. Leaves with no tokens and empty inputs produce no rows. Existing columns with the same
        names are replaced. Only the token counts per id and leaf are sorted, never the texts.
        """
        packed = self._described(documents)
        token_counts = materialize(
            aggregate(packed, ["path", "doc_id"], n_tokens="sum(n_tokens)")
        )
        leaf_budgets = self._leaf_budgets(token_counts).filter("budget > 0")
        leaf_epochs = materialize(
            leaf_budgets.selectExpr(
                "path",
                "budget div leaf_tokens AS whole",
                "budget % leaf_tokens AS rest",
            )
        )

        hash_sql = f"xxhash64({self.seed}L, whole, doc_id)"
        partial_epoch = join_broadcast_or_salted(
            token_counts, leaf_epochs, "path", spread_by=["doc_id"]
        ).filter("rest > 0")
        bucket_sql = (
            f"shiftright(draw, {64 - hash_bucket_bits(documents.sparkSession)})"
        )
        prefix_sums = with_exclusive_prefix_sum(
            with_columns(partial_epoch, draw=hash_sql),
            "spent",
            "n_tokens",
            group="path",
            piece=bucket_sql,
            order=["draw"],
        )
        hash_cutoffs = aggregate(
            prefix_sums.filter("spent < rest"), ["path"], last_draw="max(draw)"
        )
        sampling_plan = materialize(leaf_epochs.join(hash_cutoffs, "path", "left"))

        joined = join_broadcast_or_salted(
            packed, sampling_plan, "path", spread_by=["doc_id"]
        )
        sampled = with_columns(
            joined, uses=f"int(whole) + IF({hash_sql} <= last_draw, 1, 0)"
        ).filter("uses > 0")
        return unpack_row(
            with_columns(sampled, epoch="explode(sequence(0, uses - 1))"),
            "n_tokens",
            "epoch",
        )

    def _described(self, documents: DataFrame) -> DataFrame:
        path_sql = (
            f"array({', '.join(f'string({level.node})' for level in self.levels)})"
        )
        return pack_row(
            documents,
            doc_id="doc_id",
            path=path_sql,
            n_tokens=f"greatest(bigint({self.tokens}), 0L)",
        )

    def _leaf_budgets(self, token_counts: DataFrame) -> DataFrame:
        is_included = " AND ".join(
            f"{level.weight_of(f'path[{i}]')} > 0"
            for i, level in enumerate(self.levels)
        )
        leaves = aggregate(token_counts, ["path"], leaf_tokens="sum(n_tokens)")
        leaves = materialize(
            with_columns(
                leaves, supply=f"IF({is_included}, leaf_tokens * {self.max_epochs}, 0)"
            )
        )
        total_budget = self.total_tokens
        if total_budget is None:
            total_budget = round(
                self.corpus_share
                * (leaves.selectExpr("sum(leaf_tokens)").first()[0] or 0)
            )

        budgets = None
        for depth, level in enumerate(self.levels):
            subtrees = with_columns(
                leaves.filter("supply > 0"), path=f"slice(path, 1, {depth + 1})"
            )
            nodes = with_columns(
                aggregate(subtrees, ["path"], supply="sum(supply)"),
                parent=f"slice(path, 1, {depth})",
                weight=level.weight_of(f"path[{depth}]"),
            )
            if budgets is None:
                budgets = _allocate_sibling_budgets(
                    with_columns(nodes, granted=f"{total_budget}L")
                )
            else:
                budgets = _allocate_sibling_budgets(
                    nodes.join(budgets.toDF("parent", "granted"), "parent")
                )
        return leaves.join(budgets, "path", "left").selectExpr(
            "path", "leaf_tokens", "coalesce(budget, 0L) AS budget"
        )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``granted`` budget among its children by water-filling, returning (path, budget).

    Siblings are exhausted in ascending order of supply / weight. Exhausted nodes are allocated their full
    supply, and the others split the remainder by weight, with rounding that preserves the total.
    """
    sibling_window = "PARTITION BY parent"
    ordered_window = f"{sibling_window} ORDER BY supply / weight, path ROWS"
    prefix_window = f"{ordered_window} UNBOUNDED PRECEDING"
    suffix_window = f"{ordered_window} BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    budget_at_exhaustion = f"sum(supply) OVER ({prefix_window}) - supply + supply / weight * sum(weight) OVER ({suffix_window})"
    flagged = with_columns(nodes, is_dry=f"{budget_at_exhaustion} <= granted")
    cumulative_shares = with_columns(
        flagged,
        rest=f"granted - sum(IF(is_dry, supply, 0)) OVER ({sibling_window})",
        reached=f"try_divide(sum(IF(is_dry, 0, weight)) OVER ({prefix_window}), sum(IF(is_dry, 0, weight)) OVER ({sibling_window}))",
    )
    prev_cumulative_share = (
        f"lag(reached, 1, 0D) OVER ({sibling_window} ORDER BY supply / weight, path)"
    )
    allocation = (
        f"bigint(round(rest * reached)) - bigint(round(rest * {prev_cumulative_share}))"
    )
    return cumulative_shares.selectExpr(
        "path", f"IF(is_dry, supply, least({allocation}, supply)) AS budget"
    )
