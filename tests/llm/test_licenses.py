"""Tests comparing template automata with regular expressions and checking built-in templates on synthetic notices."""

import random
import re

import pyarrow as pa
import pytest

from outcomelens.llm.licenses import with_licenses
from outcomelens.llm.token_automata import TokenAutomaton
from outcomelens.llm.words import ALPHANUMERIC, split_words
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_TEXTS, documents
from tests.support import collect_by_key

ISC_LICENSE_TEXT = """Copyright (c) 2031 Example Works Ltd.

 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 * THE SOFTWARE IS "PROVIDED" AS IS AND THE GOOD PEOPLE OF EXAMPLE DISCLAIMS ALL WARRANTIES"""


@pytest.mark.parametrize(
    ("markup", "pattern", "mandatory"),
    [
        ("a a", "aa", 2),
        ("a [b] c", "ab?c", 2),
        ("[a <gap 1-2>] b [c [a]]", "(a.{1,2})?b(ca?)?", 1),
        ("(a | b c | c [c]) <gap 0-3> b", "(a|bc|cc?).{0,3}b", 2),
    ],
)
def test_automaton_finds_longest_matches_of_equivalent_regex(
    markup, pattern, mandatory
):
    rng = random.Random(7)
    texts = ["".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(200)]
    words = split_words(pa.array([" ".join(text) for text in texts]), ALPHANUMERIC)
    expected = set()
    for offset, text in zip(words.bounds, texts):
        spans = [
            (i, j)
            for i in range(len(text))
            for j in range(i, len(text) + 1)
            if re.fullmatch(pattern, text[i:j])
        ]
        min_start_by_end = {end: start for start, end in reversed(spans)}
        max_end_by_start = {
            start: end for end, start in sorted(min_start_by_end.items())
        }
        expected |= {
            (offset + start, offset + end) for start, end in max_end_by_start.items()
        }
    automaton = TokenAutomaton(markup)
    assert set(zip(*automaton.matches(words, words.hashes()))) == expected
    assert automaton.mandatory_words == mandatory


@pytest.mark.parametrize(
    "markup", ["", "[a]", "<any 1-2> a", "a [b", "a | b", "a <any>", "a <any 3-1>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template"):
        TokenAutomaton(markup)


def test_only_mandatory_words_require_exact_match(spark):
    cases = {
        ISC_LICENSE_TEXT: ["isc"],
        ISC_LICENSE_TEXT.partition("\n")[2].replace("modify, and", "modify, and/or"): [
            "isc"
        ],
        ISC_LICENSE_TEXT.replace("with or without", "without"): [],
        "Released under the MIT License.": ["mit", "mit"],
        "We dropped the Apache license.": ["apache"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0", "cc-by"],
        f"{LONG_TEXT} under the GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
        "submit license mit": [],
        "license": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    actual = collect_by_key(
        with_licenses(documents(spark, cases, 1)), "doc_id", "matches.label", "score"
    )
    assert [actual[n][0] for n in range(len(cases))] == list(cases.values())
    assert 1 > actual[0][1] > actual[3][1] > actual[4][1] > actual[2][1] == 0
