"""Tests for the quality and toxicity models: discriminant scores, held-out accuracy and degenerate training sets."""

import random

import numpy as np
import pytest

from outcomelens.llm import toxicity
from outcomelens.llm.quality_classifier import (
    STATISTICS,
    fit_quality_model,
    with_quality_score,
    with_statistics,
)
from outcomelens.llm.toxicity import fit_toxicity_model, with_toxicity_score
from outcomelens.sources.scratch import materialize
from outcomelens.sources.tables import create_small_dataframe
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    junk,
    generate_text,
)
from tests.support import collect_by_key

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic insults; the last two share a stem.
INSULTS = ["grobnak", "zarfwit", "plonkface", "plonkhead"]


def insert_insults(text: str, seed: int, insults=INSULTS) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(max(2, len(words) // 40)):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def test_statistics_match_transformed_text_counts(spark):
    actual = collect_by_key(
        with_statistics(documents(spark, ["Go go\ngo go! go#", None])),
        "doc_id",
        "statistics",
    )
    ratios = (
        np.array([1 / 16, 0, 1 / 16, 1 / 16, 1 / 16, 1, 2 / 5, 2 / 5, 0]) * 5 / (5 + 5)
    )
    assert actual[0] == pytest.approx(
        [np.log(6), np.log(1 + 12 / 5), *np.arcsin(np.sqrt(ratios))]
    )
    assert actual[1] == [0] * len(STATISTICS)


def test_quality_scores_match_regularized_discriminant_and_classify_held_out_texts(
    spark,
):
    texts = [
        generate_text(n, 60 + n) if n % 3 else junk(n) for n in range(240)
    ] + EDGE_CASE_TEXTS
    features_df = materialize(with_statistics(documents(spark, texts)))
    labels = [(n, int(n % 3 > 0)) for n in range(160)]
    model = fit_quality_model(
        features_df,
        create_small_dataframe(
            spark, [*labels, labels[0], (None, 1), (200, None), (201, 7)], LABELS_SCHEMA
        ),
    )
    scored_df = with_quality_score(features_df, model).select(
        "doc_id", "statistics", "score"
    )
    _, statistics, scores = map(np.array, zip(*sorted(scored_df.collect())))

    features_by_class = [
        statistics[[n for n, label in labels if label == class_label]]
        for class_label in (0, 1)
    ]
    pooled_cov = (
        sum(len(rows) * np.cov(rows.T, bias=True) for rows in features_by_class) / 160
    )
    log_densities = []
    for rows in features_by_class:
        blended_cov = 0.2 * np.cov(rows.T, bias=True) + 0.8 * pooled_cov
        covariance = 0.9 * blended_cov + np.diag(0.1 * np.diag(blended_cov) + 1e-4)
        centered = statistics - rows.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        log_densities.append(
            np.log(len(rows) + 1)
            - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )
    assert scores == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities)), rel=1e-6, abs=1e-200
    )
    assert [score >= 0.7 for score in scores[160:240]] == [
        n % 3 > 0 for n in range(160, 240)
    ]


@pytest.mark.parametrize(("marks", "share"), [([], 1 / 2), ([(3, 1), (4, 1)], 3 / 4)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, marks, share
):
    docs_df = documents(spark, EDGE_CASE_TEXTS[:5])
    labels_df = create_small_dataframe(spark, marks, LABELS_SCHEMA)
    features_df = with_statistics(docs_df)
    for scored_df in (
        with_quality_score(features_df, fit_quality_model(features_df, labels_df)),
        with_toxicity_score(docs_df, fit_toxicity_model(docs_df, labels_df)),
    ):
        assert [row.score for row in scored_df.collect()] == pytest.approx([share] * 5)


def test_toxicity_model_classifies_held_out_texts_and_ignores_near_duplicates(spark):
    texts = [
        insert_insults(generate_text(n), n) if n % 4 == 0 else generate_text(n)
        for n in range(400)
    ]
    near_duplicates = [
        replace_random_words(f"harmless {texts[0]}", n, 1) for n in range(30)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (n, 1) for n in range(400, 430)
    ]
    model = fit_toxicity_model(
        documents(spark, texts + near_duplicates),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert b"harmless" not in model.dictionaries.toxic

    held_out = {text: n % 4 == 0 for n, text in enumerate(texts) if n >= 300}
    held_out |= dict.fromkeys(EDGE_CASE_TEXTS, False)
    held_out |= {
        insert_insults(generate_text(1), 1, ["Plonkbrain!"]): True,
        insert_insults(LONG_TEXT, 2): True,
    }
    scored_df = with_toxicity_score(
        documents(spark, [*held_out, f"{LONG_TEXT} grobnak"]), model
    )
    *rows, trailing_insult_row = sorted(
        scored_df.select("doc_id", "score", "n_toxic_windows").collect()
    )
    assert [row.score >= 0.7 for row in rows] == list(held_out.values())
    assert trailing_insult_row.n_toxic_windows == 1


def test_toxicity_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sampled_rows = []
    original_as_bags = toxicity._as_bags
    monkeypatch.setattr(
        toxicity,
        "_as_bags",
        lambda rows: sampled_rows.extend(rows.to_pylist()) or original_as_bags(rows),
    )
    texts = [f"short {n:02d}" if n % 2 else generate_text(n, 20) for n in range(40)]
    labels_df = create_small_dataframe(
        spark, [(n, n % 2) for n in range(40)], LABELS_SCHEMA
    )
    fit_toxicity_model(
        documents(spark, texts), labels_df, rows_per_class=6, bytes_per_class=400
    )
    assert sum(row["label"] for row in sampled_rows) == 6 and {
        row["text"] for row in sampled_rows
    } <= set(texts)
    assert (
        200
        < sum(len(row["text"].encode()) for row in sampled_rows if row["label"] == 0)
        <= 400
    )
