"""Tests comparing winnowing with a brute-force lookup of every window. All benchmark items are synthetic."""

import random
from collections import defaultdict

import pytest

from outcomelens.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    WinnowingConfig,
    with_benchmark_spans,
)
from outcomelens.sources.tables import create_small_dataframe
from tests.llm.brute_force import find_benchmark_overlaps
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_by_key, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "max_shipped_bytes", [MAX_BROADCAST_BYTES, 0], ids=["shipped", "joined"]
)
@pytest.mark.parametrize(
    "winnowing",
    [WinnowingConfig(), WinnowingConfig(7, 2)],
    ids=["default", "short_grams"],
)
def test_benchmark_spans_match_brute_force(spark, winnowing, max_shipped_bytes):
    rng = random.Random(4)
    item_text = generate_text(5, 40)

    def generate_noise(length: int) -> str:
        return " ".join(rng.choices(["a", "B", "a,", "b"], k=length))

    items = [
        (n, generate_noise(length))
        for n, length in enumerate([6, 8, 9, 10, 11, 25, 40])
    ]
    items += [
        (20, item_text),
        (20, item_text),
        (21, item_text),
        (None, generate_text(6, 12)),
        (22, None),
        (23, "?!"),
    ]
    items += [(24, "x"), (25, "z " * 30)]
    texts = (
        [generate_noise(length) for length in range(80)]
        + EDGE_CASE_TEXTS
        + [generate_text(6, 12), "z " * 20_000, f"{LONG_TEXT} {item_text}"]
    )
    texts += [
        " ".join(item_text.split()[start : start + length])
        for start in (0, 9, 30)
        for length in (9, 10)
    ]

    spans_df = with_benchmark_spans(
        documents(spark, texts),
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        winnowing,
        max_shipped_bytes=max_shipped_bytes,
    )
    expected = find_benchmark_overlaps(dict(enumerate(texts)), items, winnowing.window)
    actual = collect_by_key(spans_df, "doc_id", "n_words", "n_hit", "spans")
    assert actual.keys() == expected.keys()
    for doc_id, (n_words, n_hit, spans) in actual.items():
        positions_by_item = defaultdict(set)
        for item_id, span_start, span_end in spans:
            positions_by_item[item_id].update(range(span_start, span_end))
        assert (n_words, positions_by_item) == expected[doc_id] and n_hit == len(
            set().union(*positions_by_item.values())
        )


def test_contiguous_match_yields_one_span_without_shuffle(spark, capsys):
    item_text = generate_text(5, 40)
    spans_df = with_benchmark_spans(
        documents(spark, [f"so: {item_text} end"]),
        create_small_dataframe(spark, [(7, item_text)], ITEMS_SCHEMA),
    )
    assert [tuple(span) for span in spans_df.first().spans] == [("7", 1, 41)]
    plan = get_physical_plan(spans_df.filter("n_hit = 0"), capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
