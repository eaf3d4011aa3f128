"""Classify document quality with regularised quadratic discriminant analysis (QDA) on text statistics.

Good and poor documents are each modelled as a Gaussian with a separate covariance, because
low-quality text deviates from good prose in many different directions. Spark aggregates the moments
of all labelled rows; only two small matrices are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from outcomelens.llm.batches import with_text_columns
from outcomelens.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    ngram_hashes,
    run_start_mask,
    split_words,
)

_CHARACTER_CLASSES = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "punctuation": b".,;:?",
    "exclamation": b"!",
    "symbol": b"#$%&*<>[\\]^`{|}~",
    "line_break": b"\n",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
)
_SHORT_WORD_BYTES = 3
# Smooth shares with this pseudo-count of plain words, so a single symbol in a very short text has little effect.
_PRIOR_WORDS = 5
# Added to every variance to keep the covariance invertible when a feature is constant in the training data.
_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian density of one class. The covariance is factored once; ``whitening`` is the inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> "ClassDensity":
        """Build a density from a mean and covariance, weighted by the class prior."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return each row's prior-weighted log density, up to a constant shared by both classes."""
        squared_mahalanobis = np.square(
            (statistics - self.mean) @ self.whitening.T
        ).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Fitted class densities for poor (label 0) and good (label 1) documents."""

    poor: ClassDensity
    good: ClassDensity

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of statistics."""
        log_odds = self.good.log_density(statistics) - self.poor.log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace ``statistics``, the vector of ``STATISTICS`` features computed over the full ``text``.

    Counts are log-transformed and shares are arcsine-square-root-transformed to bring them closer
    to a normal distribution. Null or empty text yields a zero vector.
    """

    def compute_features(texts: pa.Array) -> list[pa.Array]:
        features = _compute_statistics(split_words(texts, NON_SPACE))
        return [pa.FixedSizeListArray.from_arrays(features.ravel(), len(STATISTICS))]

    return with_text_columns(documents, compute_features, "statistics array<double>")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.8,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on all ``documents`` (doc_id, statistics) labelled 0 or 1 in ``labels`` (doc_id, label).

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk toward its
    diagonal by ``shrinkage``. Null ids and other label values are ignored, and label rows are
    deduplicated. If either class has no rows, every score is the smoothed prior of label 1.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .selectExpr("doc_id", "int(label) AS label")
        .distinct()
    )
    moments = _compute_class_moments(
        documents.select("doc_id", "statistics").join(valid_labels, "doc_id")
    )
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    identity = np.eye(len(STATISTICS))
    if not counts.all():
        return QualityModel(
            *(
                ClassDensity.of(prior, np.zeros(len(STATISTICS)), identity)
                for prior in priors
            )
        )

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    blended = (1 - pooling) * covariances + pooling * np.average(
        covariances, axis=0, weights=counts
    )
    regularised = (
        blended * (1 - shrinkage + shrinkage * identity) + _VARIANCE_FLOOR * identity
    )
    return QualityModel(*map(ClassDensity.of, priors, means, regularised))


def with_quality_score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, to a DataFrame with a ``statistics`` column."""

    @arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(
            model.probability(
                statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
            )
        )

    return documents.withColumn("score", score("statistics"))


def _compute_statistics(words: TokenizedTexts) -> np.ndarray:
    n_texts = len(words.counts)
    word_counts = words.counts
    byte_counts = np.diff(words.byte_bounds)
    word_lengths = words.ends - words.starts
    shares = []
    for class_bytes in _CHARACTER_CLASSES.values():
        mask = words.data.translate(bytes(byte in class_bytes for byte in range(256)))
        offsets = np.flatnonzero(np.frombuffer(mask, bool))
        shares.append(
            np.diff(np.searchsorted(offsets, words.byte_bounds))
            / np.maximum(byte_counts, 1)
        )

    hashes = words.hashes()
    has_trigram = words.has_room(3)
    repeated_words, top_word_repeats = _repeats(hashes, words.owners, n_texts)
    repeated_trigrams, _ = _repeats(
        ngram_hashes(hashes, 3)[has_trigram], words.owners[has_trigram], n_texts
    )
    short_words = np.bincount(words.owners, word_lengths <= _SHORT_WORD_BYTES, n_texts)
    for count in (short_words, top_word_repeats, repeated_words, repeated_trigrams):
        shares.append(count / np.maximum(word_counts, 1))
    mean_length = np.bincount(words.owners, word_lengths, n_texts) / np.maximum(
        word_counts, 1
    )
    smoothed_shares = np.array(shares) * word_counts / (word_counts + _PRIOR_WORDS)
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(mean_length),
            *np.arcsin(np.sqrt(smoothed_shares)),
        ]
    )


def _repeats(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate hashes per text, in total and for the most frequent hash, excluding first occurrences."""
    id_bits = np.uint64(n_texts.bit_length())
    keys = np.sort(text_ids.view(np.uint64) << (64 - id_bits) | hashes >> id_bits)
    starts = np.flatnonzero(run_start_mask(keys))
    run_text_ids = (keys[starts] >> (64 - id_bits)).view(np.int64)
    repeats = np.diff(starts, append=len(keys)) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, repeats)
    return np.bincount(run_text_ids, repeats, n_texts), max_repeats


def _compute_class_moments(labelled: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) per label, giving the count, sums and cross-products in one matrix."""
    width = len(STATISTICS) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = batch["statistics"].flatten().to_numpy().reshape(-1, width - 1)
            rows, labels = (
                np.insert(statistics, 0, 1.0, axis=1),
                batch["label"].to_numpy(),
            )
            sums = np.stack(
                [rows[labels == label].T @ rows[labels == label] for label in (0, 1)]
            )
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    moments = np.zeros(2 * width * width)
    partial_sums = labelled.select("label", "statistics").mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        moments[cell] = value
    return moments.reshape(2, width, width)
