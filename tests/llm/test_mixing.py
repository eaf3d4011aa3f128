"""Tests comparing hierarchical budgets with hand-computed values and sampling with a sequential scan of each leaf."""

from collections import Counter
from dataclasses import replace

import pytest

from outcomelens.llm.mixing import MixtureLevel, Mixture
from outcomelens.sources.tables import create_small_dataframe
from tests.support import get_physical_plan

ROWS = "doc_id bigint, domain string, source string, length bigint"
LEVELS = (
    MixtureLevel("domain", {"a": 1, "b": 1, "banned": 0}, other_weight=2),
    MixtureLevel("source", {"big": 3}),
)
AVAILABLE_BY_GROUP = {
    ("a", "small"): 10,
    ("a", "big"): 900,
    ("b", "small"): 30,
    ("b", None): 40,
    (None, "x"): 900,
    ("banned", "x"): 50,
}


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        (41, [3, 7, 5, 5, 21, 0]),
        # In domain a, the big source covers the small source's shortfall; domain b is unaffected.
        (240, [10, 50, 30, 30, 120, 0]),
        # Domain b is exhausted, so its shortfall is redistributed to the other domains by weight.
        (670, [10, 190, 30, 40, 400, 0]),
        (9_999, [10, 900, 30, 40, 900, 0]),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark, total, budgets):
    docs_df = create_small_dataframe(
        spark,
        [
            (n, *leaf, tokens)
            for n, (leaf, tokens) in enumerate(AVAILABLE_BY_GROUP.items())
        ],
        ROWS,
    )
    actual = (
        Mixture(LEVELS, total_tokens=total, tokens="length")
        .budgets(docs_df.coalesce(1))
        .collect()
    )
    assert {tuple(row.path): row.budget for row in actual} == dict(
        zip(AVAILABLE_BY_GROUP, budgets)
    )


def test_select_fills_each_leaf_budget_in_seeded_epoch_order(spark, capsys):
    leaves = [("a", "big")] * 12 + [
        ("a", "small"),
        ("b", None),
        (None, "x"),
        ("banned", "x"),
    ]
    rows = [(n, *leaves[n % 16], [None, -1, 3, 8, 20][n % 5]) for n in range(480)]
    rows += [(None, "b", None, 4), (999, "c", "x", 0)]
    docs_df = create_small_dataframe(spark, rows, ROWS).coalesce(3)
    mixture = Mixture(LEVELS, corpus_share=0.5, max_epochs=4, tokens="length", seed=7)

    hashed_rows = docs_df.selectExpr(
        "*", "transform(sequence(0L, 3L), n -> xxhash64(7L, n, doc_id)) AS draws"
    ).collect()
    expected = []
    for path, leaf_tokens, budget in (
        mixture.budgets(docs_df).filter("budget > 0").collect()
    ):
        leaf_rows = [row for row in hashed_rows if [row.domain, row.source] == path]
        full_epochs, remaining_tokens = divmod(budget, leaf_tokens)
        expected += [
            (row.doc_id, epoch) for row in leaf_rows for epoch in range(full_epochs)
        ]
        for row in sorted(leaf_rows, key=lambda row: row.draws[full_epochs % 4]):
            expected += [(row.doc_id, full_epochs)] * (remaining_tokens > 0)
            remaining_tokens -= max(row.length or 0, 0)

    sampled_df = mixture.select(docs_df)
    actual = Counter((row.doc_id, row.epoch) for row in sampled_df.collect())
    assert actual == Counter(expected) and {epoch for _, epoch in actual} == {
        0,
        1,
        2,
        3,
    }
    assert actual != Counter(
        (row.doc_id, row.epoch)
        for row in replace(mixture, seed=8).select(docs_df).collect()
    )
    assert "Python" not in get_physical_plan(sampled_df, capsys)


def test_rows_with_same_id_are_counted_and_sampled_together(spark):
    docs_df = create_small_dataframe(
        spark,
        [(doc_id, "a", "x", 1) for doc_id in (None, 1, 2, 3) for _ in range(50)],
        ROWS,
    )
    sampled_df = Mixture(LEVELS, total_tokens=60, tokens="length").select(
        docs_df.coalesce(2)
    )
    assert list(Counter(row.doc_id for row in sampled_df.collect()).values()) == [
        50,
        50,
    ]


def test_rejects_invalid_mixture_config():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("source", {"a": -1})
    with pytest.raises(ValueError, match="an epoch"):
        Mixture(LEVELS, max_epochs=0)
