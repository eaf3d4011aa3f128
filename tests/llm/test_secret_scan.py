"""Tests for guess cost estimation and secret detection. All credentials are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outcomelens.llm.guess_cost import SEGMENT_BITS, GuessCostEstimator, character_bits
from outcomelens.llm.secret_scan import GUESSED_KIND, redact_secrets, with_secrets
from tests.llm.brute_force import find_secrets_by_pattern
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_TEXTS, documents
from tests.support import collect_by_key

GUESSER = GuessCostEstimator()
STRONG_PASSWORD = "k7#Vq9!xT2m"


@settings(deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from(
            ["pass", "w0rd", "qwe", "r", "aa", "1999", "12", "3", "é", "X"]
        ),
        max_size=4,
    )
)
def test_segmentation_minimizes_guess_cost(parts):
    value = "".join(parts)[:11]
    patterns = list(GUESSER.patterns(value))

    def compute_min_cost(start: int) -> float:
        candidates = [
            (end, sum(map(character_bits, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates += [
            (segment.end, segment.bits)
            for segment in patterns
            if segment.start == start
        ]
        return min(
            (SEGMENT_BITS + bits + compute_min_cost(end) for end, bits in candidates),
            default=0,
        )

    assert (
        "".join(
            value[segment.start : segment.end] for segment in GUESSER.cheapest(value)
        )
        == value
    )
    assert GUESSER.bits(value) == pytest.approx(compute_min_cost(0))


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon24.12.1987", ["word", "date"]),
        ("zxcvbnm,./", ["walk"]),
        ("x9Kx9Kx9Kx9K", ["repeat"]),
        (f"abcdefgh{STRONG_PASSWORD}", ["walk", "brute_force"]),
        ("z" * 20_000, ["repeat"]),
    ],
    ids=range(6),
)
def test_detects_each_password_pattern(value, patterns):
    assert [segment.pattern for segment in GUESSER.cheapest(value)] == patterns


def test_fixed_patterns_match_brute_force_with_code_point_offsets(spark):
    texts = [
        f"🚀é Api_Key' = '{'a' * 11} TOKEN:{'b' * 12} {'c' * 15} {'d' * 16}",
        f"{'AKIA'}{'X' * 13} {'AKIA' * 2}{'7' * 16}",
        f"token=token= {'x' * 12} \N{LATIN SMALL LETTER LONG S}ecret={'x' * 12}",
        f"{LONG_TEXT} passwd={'0f' * 9}",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_key(with_secrets(documents(spark, texts)), "doc_id", "secrets")
    for doc_id, text in enumerate(texts):
        assert [
            secret[:3] for secret in actual[doc_id] if secret.kind != GUESSED_KIND
        ] == find_secrets_by_pattern(text)


def test_redacts_high_entropy_values_in_credential_contexts_but_not_placeholders(spark):
    leak_templates = [
        "é pwd: {}, ok",
        '"secret_key" => "{}"',
        "db://kim:{}@host",
        "My password is {} now",
        "run --token {} x",
    ]
    benign_texts = [
        "password: changeme",
        "pwd=qwerty123",
        "token = ${MY_Q7_TOKEN}",
        "The password is complicated.",
    ]
    benign_texts += [
        "pwd=your_api_key_here",
        "Her secret: something nobody knew.",
        STRONG_PASSWORD,
        None,
    ]
    texts = (
        [template.format(STRONG_PASSWORD) for template in leak_templates]
        + benign_texts
        + ["a token=8c1f09e7b2d45a63f0 b"]
    )
    actual = collect_by_key(
        redact_secrets(with_secrets(documents(spark, texts))), "doc_id", "text"
    )
    assert actual == dict(
        enumerate(
            [template.format("[SECRET]") for template in leak_templates]
            + benign_texts
            + ["a [SECRET] b"]
        )
    )
