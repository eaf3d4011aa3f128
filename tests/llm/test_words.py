"""Tests comparing batch word tokenization with regular expressions."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outcomelens.llm import words
from tests.llm import brute_force

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé_9 \n\0🚀", max_size=30), max_size=6
)


@pytest.mark.parametrize("kind", ["NON_SPACE", "ALPHANUMERIC"])
@settings(deadline=None, database=None)
@given(texts=TEXTS_STRATEGY)
def test_tokens_match_regex_and_hash_consistently(kind, texts):
    actual = words.split_words(
        pa.array(["sliced off", *texts], pa.string())[1:], getattr(words, kind)
    )
    expected = [
        getattr(brute_force, kind).findall(brute_force.lowercase_ascii(text))
        for text in texts
    ]
    tokens = [word.decode() for word in actual.spelled(np.arange(len(actual.starts)))]
    assert (actual.counts.tolist(), tokens) == (
        [len(doc_tokens) for doc_tokens in expected],
        sum(expected, []),
    )
    hashes = actual.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_slices_cover_all_texts_in_order():
    texts = pa.array(["a" * 400_000, None, "b" * 2_000_000, "", "c"])
    slices = words.text_slices(texts)
    assert (
        len(slices) == 2
        and pa.concat_arrays([texts[text_slice] for text_slice in slices]) == texts
    )
