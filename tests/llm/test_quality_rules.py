"""Tests comparing quality rules with brute-force metrics and hand-computed distances."""

import math
import random

import pytest

from outcomelens.llm.quality_rules import (
    LanguageReference,
    jensen_shannon_distance,
    fit_language_references,
    with_quality_verdict,
)
from outcomelens.operators import joins
from outcomelens.sources.tables import create_small_dataframe
from tests.llm.brute_force import compute_text_metrics
from tests.llm.made_up import (
    COMMON_WORDS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    generate_text,
)
from tests.support import collect_by_key, evaluate, get_physical_plan

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_metrics_match_brute_force_and_determine_verdict_without_references(spark):
    rng = random.Random(1)
    window = "a b c d e f g h i "
    texts = [
        "".join(rng.choices(["a ", "a ", "a ", "é<", "\n", " \n", "\r"], k=n))
        for n in range(120)
    ]
    # The repeated-word ratio is exactly 30% with 42 filler words and exceeds it with 41.
    texts += [
        window + generate_text(1, n_filler_words) + " " + window
        for n_filler_words in (41, 42)
    ]
    texts += [generate_text(1, 19), generate_text(1, 20), *EDGE_CASE_TEXTS]
    actual = collect_by_key(
        with_quality_verdict(documents(spark, texts), []),
        "doc_id",
        *METRIC_COLUMNS,
        "kept",
    )
    assert actual == {
        n: (*compute_text_metrics(text), not compute_text_metrics(text)[-1])
        for n, text in enumerate(texts)
    }
    assert [actual[n][-1] for n in range(120, 124)] == [False, True, False, True]


def test_jensen_shannon_distance_is_sqrt_of_divergence_in_bits(spark):
    distance_expr = jensen_shannon_distance("v", "array(1D, 0D)")
    actual = evaluate(
        spark, distance_expr, [[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]], "array<double>"
    )
    assert actual == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_fitted_references_reject_junk_and_keep_prose(spark):
    corpus = [
        (n, generate_text(n, 150, lang), lang, None)
        for n, lang in enumerate(["en", "de"] * 40)
    ]
    corpus += [(100 + n, junk(n), "en", None) for n in range(3)]
    corpus += [
        (200, "zu wenig", "xx", None),
        (201, None, None, None),
        (202, generate_text(1, 3_000), None, None),
    ]
    references = fit_language_references(
        create_small_dataframe(spark, corpus, DOCUMENTS_SCHEMA).coalesce(2)
    )
    assert sorted(reference.lang for reference in references) == ["de", "en"]
    assert all(
        set(COMMON_WORDS[reference.lang]) <= set(reference.words)
        for reference in references
    )
    assert all(word.isalpha() for reference in references for word in reference.words)

    cases = [
        (generate_text(900, 300), "en", True),
        (generate_text(901, 25), "en", True),
        (generate_text(902, 300, "de"), "en", True),
        (generate_text(903, 300, "de"), None, True),
        (" ".join(junk(2).split()[:30]), "en", True),
        (junk(2), "xx", False),
        *((junk(n), "en", False) for n in range(4, 8)),
    ]
    docs_df = create_small_dataframe(
        spark,
        [(n, text, lang, None) for n, (text, lang, _) in enumerate(cases)],
        DOCUMENTS_SCHEMA,
    )
    actual = collect_by_key(
        with_quality_verdict(docs_df, references), "doc_id", "kept", "nearest_lang"
    )
    assert [actual[n][0] for n in range(len(cases))] == [
        should_keep for _, _, should_keep in cases
    ]
    assert [actual[n][1] for n in (0, 2, 3)] == ["en", "de", "de"]


def test_rejects_short_keyword_lists_and_keeps_short_prose_with_numbers(spark):
    references = fit_language_references(
        documents(spark, [generate_text(n, 150) for n in range(40)])
    )
    keywords = junk(2).split()
    # The phone and order numbers are synthetic.
    numbers = " +1 (000) 555-0100 1234567890"
    cases = [
        # These lists contain enough common words, so only the character distribution check rejects them.
        *(
            (" | ".join(generate_text(6, length).split()), False)
            for length in (30, 60, 200)
        ),
        (" ".join(keywords[:45]), False),
        (f"{generate_text(1, 40)} {' '.join(keywords[:160])}", False),
        (f"{generate_text(2, 100)} {junk(2)} | {junk(6)}", False),
        (generate_text(3, 22) + numbers, True),
        (generate_text(4, 600) + numbers, True),
        (f"{generate_text(5, 30)} {' '.join(str(7**n) for n in range(9, 17))}", False),
    ]
    verdicts_df = with_quality_verdict(
        documents(spark, [text for text, _ in cases]), references
    )
    assert collect_by_key(verdicts_df, "doc_id", "base_failed", "kept") == {
        n: (False, should_keep) for n, (_, should_keep) in enumerate(cases)
    }


def to_synthetic_language(text: str) -> str:
    """Accent the vowels to simulate a language that shares no common words with the others."""
    return text.translate(str.maketrans("aeiou", "áéíóú"))


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_verdicts_are_independent_of_text_volume_in_other_languages(
    spark, monkeypatch, can_broadcast
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: can_broadcast)
    # The last text has typical characters but no common words, so only its language's word distribution rejects it.
    low_quality_texts = [
        junk(1),
        junk(2),
        " ".join(word for word in generate_text(50, 600).split() if len(word) > 6),
    ]
    texts = [generate_text(n, 150) for n in range(20)] + low_quality_texts
    rare_language_rows = [
        (n, to_synthetic_language(text), "xx", None) for n, text in enumerate(texts)
    ]
    verdicts = []
    for n_english_docs in (0, 100):
        rows = rare_language_rows + [
            (100 + n, generate_text(n, 500), "en", None) for n in range(n_english_docs)
        ]
        docs_df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)
        references = fit_language_references(docs_df, min_language_share=0.2)
        verdicts_df = with_quality_verdict(docs_df, references).filter("lang = 'xx'")
        actual = collect_by_key(
            verdicts_df,
            "doc_id",
            "kept",
            "nearest_lang",
            "class_distance",
            "word_distance",
        )
        assert [actual[n][0] for n in range(len(texts))] == [
            text not in low_quality_texts for text in texts
        ]
        assert "xx" in {reference.lang for reference in references}
        verdicts.append([actual[n] for n in range(20)])
    assert verdicts[0] == verdicts[1]
    assert [reference.lang for reference in references.widespread] == ["en"]


def test_language_with_insufficient_text_falls_back_to_character_classes(spark):
    rows = [(n, generate_text(n, 150), "en", None) for n in range(20)]
    rows += [
        (100 + n, to_synthetic_language(text), "xx", None)
        for n, text in enumerate([generate_text(1, 400), junk(1), junk(2)])
    ]
    docs_df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)
    references = fit_language_references(docs_df)
    assert [reference.lang for reference in references] == ["en"]
    verdicts_df = with_quality_verdict(docs_df, references).filter("lang = 'xx'")
    assert collect_by_key(verdicts_df, "doc_id", "kept") == {
        100: True,
        101: False,
        102: False,
    }


def test_filter_tokenizes_once_without_shuffle_or_python_udf(tiny, capsys):
    references = [LanguageReference("en", [0.2, 0.8, 0, 0, 0, 0, 0, 0], ["the"], [0.1])]
    plan = get_physical_plan(
        with_quality_verdict(tiny.table("documents"), references).filter("kept"), capsys
    )
    assert (
        plan.count("array_remove(split(") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )
