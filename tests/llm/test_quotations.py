"""Tests for quote linking on conversations with known reply trees. All messages are synthetic."""

import random
import textwrap
from collections.abc import Iterator

import pytest

from outcomelens.llm import quotations
from outcomelens.llm.quotations import (
    split_quote_blocks,
    thread_messages,
    build_transcripts,
)
from outcomelens.operators import joins
from outcomelens.sources.scratch import materialize
from outcomelens.sources.tables import create_small_dataframe
from tests.llm.made_up import LONG_TEXT, generate_text
from tests.support import collect_by_key, evaluate, get_physical_plan

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def quote_text(text: str) -> str:
    return textwrap.indent(text, "> ")


def test_splits_blocks_by_quote_level_and_drops_attributions(spark):
    texts = [
        "Kim wrote:\r\n> Lee wrote:\r\n> > one\r\n>>two\r\n >three\r\n\r\na > b\r\nThey wrote:",
        None,
    ]
    blocks = [
        [tuple(block) for block in message_blocks]
        for message_blocks in evaluate(spark, split_quote_blocks("v"), texts)
    ]
    assert blocks == [
        [(2, ["one", "two"]), (1, ["three"]), (0, ["", "a > b", "They wrote:"])],
        [(0, [""])],
    ]


def generate_conversation(
    conv_id: int, n_turns: int
) -> tuple[list[tuple], list[tuple]]:
    """Return messages that quote their parents (rewrapped and uppercased) and the expected threaded rows."""
    rng, messages = random.Random(conv_id), []
    bodies = [generate_text(turn, 30) for turn in range(n_turns)]
    parents = {
        turn: rng.choice([None, *range(max(turn - 5, 0), turn)])
        for turn in range(n_turns)
    }
    for turn, parent in parents.items():
        text = bodies[turn]
        if parent is not None:
            nested_quote = (
                ""
                if parents[parent] is None
                else quote_text(bodies[parents[parent]]) + "\n"
            )
            text = f"Kim wrote:\n{quote_text(nested_quote + textwrap.fill(bodies[parent].upper(), 40))}\n{text}"
        messages.append((conv_id, turn, "user", text))

    def traverse_replies(parent: int | None, depth: int) -> Iterator[tuple]:
        quotes = [
            (level, source)
            for level, source in ((2, parents.get(parent)), (1, parent))
            if source is not None
        ]
        for turn in (turn for turn in parents if parents[turn] == parent):
            yield turn, "user", bodies[turn], parent, depth, quotes
            yield from traverse_replies(turn, depth + 1)

    return messages, [
        (conv_id, position, *row)
        for position, row in enumerate(traverse_replies(None, 0))
    ]


def test_threading_reconstructs_reply_trees_from_quotes(spark, capsys):
    # The conversations share message bodies, but quotes must not be linked across conversations.
    rows, expected = (
        first + second
        for first, second in zip(
            generate_conversation(1, 60), generate_conversation(2, 25)
        )
    )
    rng = random.Random(6)
    threaded_df = thread_messages(
        create_small_dataframe(
            spark, rng.sample(rows, len(rows)), MESSAGES_SCHEMA
        ).coalesce(2)
    )
    assert sorted(map(tuple, threaded_df.collect())) == expected
    plan = get_physical_plan(threaded_df, capsys)
    assert "Python" not in plan and "hashpartitioning(cast(node" not in plan


def test_orders_edge_case_messages_and_splits_long_transcripts(spark):
    rows = [
        (None, 0, "user", "Is it on? Is it plugged in?"),
        (None, 1, "user", "> Written only later.\n> Never written."),
        (None, 2, None, "Written only later."),
        *[
            (
                None,
                3,
                "assistant",
                "> is it plugged in\nYes.\n>> Written only later.\nNo.",
            )
        ]
        * 2,
        (None, None, "user", None),
        (5, 0, "user", LONG_TEXT),
        (5, 1, "assistant", quote_text(LONG_TEXT)),
        (5, 1, "user", ""),
    ]
    messages_df = (
        create_small_dataframe(spark, rows, MESSAGES_SCHEMA)
        .coalesce(1)
        .selectExpr("*", "1 AS node", "2 AS position", "3 AS blocks")
    )
    threaded_df = materialize(thread_messages(messages_df))
    actual = {
        (row.conv_id, row.position): (row.turn, row.reply_to, row.quotes)
        for row in threaded_df.collect()
    }
    assert actual == {
        (None, 0): (0, None, []),
        (None, 1): (3, 0, [(1, 0), (2, 2)]),
        (None, 2): (1, None, [(1, None)]),
        (None, 3): (2, None, []),
        (None, 4): (None, None, []),
        (5, 0): (0, None, []),
        (5, 1): (1, 0, [(1, 0)]),
        (5, 2): (1, None, []),
    }
    assert [
        row.text
        for row in build_transcripts(threaded_df.filter("conv_id IS NULL"), 3)
        .orderBy("part")
        .collect()
    ] == [
        "<|user|>\nIs it on? Is it plugged in?\n<|assistant|>\nYes.\nNo.\n<|user|>\n",
        "<|unknown|>\nWritten only later.\n<|user|>\n",
    ]


@pytest.mark.parametrize("few_excerpts", [True, False])
def test_quote_linking_prefers_full_match_then_largest_overlap(
    spark, monkeypatch, few_excerpts
):
    for module in (joins, quotations):
        monkeypatch.setattr(module, "fits_broadcast", lambda *_: few_excerpts)
    texts = [
        "Try a restart. It often helps.",
        "Try a restart.",
        "The cable is loose. The fan is very loud. The lamp is off.",
        "> TRY a re-\n> start\nDone.",
        "> It often helps. The cable is\n> loose. The fan is very loud.\nI see.",
        "> It often helps.\nGood.\n> The fan is very loud.\nBad.",
    ]
    messages_df = create_small_dataframe(
        spark,
        [(1, turn, "user", text) for turn, text in enumerate(texts)],
        MESSAGES_SCHEMA,
    ).coalesce(1)
    actual = {
        row.turn: (row.reply_to, row.quotes)
        for row in thread_messages(messages_df).filter("turn > 2").collect()
    }
    assert actual == {3: (1, [(1, 1)]), 4: (2, [(1, 2)]), 5: (2, [(1, 0), (1, 2)])}


def test_thread_deeper_than_one_jump_table_is_ordered_depth_first(spark):
    # A chain of 34 replies, then a reply to its second message, which must sort after the whole chain.
    parents = [None, *range(34), 1, None]
    quotes = ["" if parent is None else f"> note {parent}\n" for parent in parents]
    rows = [
        (1, turn, "user", f"{quote}note {turn}") for turn, quote in enumerate(quotes)
    ]
    threaded_df = thread_messages(
        create_small_dataframe(spark, rows, MESSAGES_SCHEMA).coalesce(1)
    )
    depths = [*range(35), 2, 0]
    assert collect_by_key(threaded_df, "turn", "position", "depth") == {
        turn: (turn, depth) for turn, depth in enumerate(depths)
    }


def test_empty_input_returns_no_transcripts(spark):
    assert (
        build_transcripts(
            thread_messages(create_small_dataframe(spark, [], MESSAGES_SCHEMA))
        ).collect()
        == []
    )
