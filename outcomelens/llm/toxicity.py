"""Score toxicity by compression distance: which of two Zstandard dictionaries compresses a text better.

A toxic document is mostly ordinary prose, so dictionaries trained on whole documents end up nearly
identical. These are trained contrastively instead. The toxic dictionary holds words that distinguish
toxic texts, and the ordinary dictionary holds ordinary words that the toxic one would otherwise
compress better. Texts are scored in one-word windows so that a single insult is not diluted, and the
number of windows reaching each of several savings thresholds is calibrated to a probability.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from outcomelens.functions.sql import aggregate
from outcomelens.llm.batches import with_text_columns
from outcomelens.llm.words import ALPHANUMERIC, ngram_hashes, split_words, text_slices
from outcomelens.sources.scratch import materialize

# Minimum bytes the toxic dictionary must save for a window to count; each threshold gets a fitted weight.
SAVINGS_THRESHOLDS = (1, 2, 3, 5)

_WORD_MARKER = b"\x1c\x1d\x1e\x1f"
# Padding: Zstandard stores very short inputs uncompressed and skips match search in the last bytes of any input.
_LEAD, _TAIL = bytes(24), bytes(range(2, 10))
_DICTIONARY_BYTES = 1 << 17
_STEM_BYTES = range(4, 11)
# A stem is toxic if it exceeds both this toxic-to-ordinary frequency ratio and this log-likelihood ratio.
_MIN_RATE_RATIO, _MIN_EVIDENCE = 12, 8
_FOLDS = 3
_RIDGE = 0.1
_WORD_CACHE_SIZE = 200_000


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw contents of the two Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def savings(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per window by using the toxic dictionary instead of the ordinary one."""
        return compressed_lengths(self.ordinary, words) - compressed_lengths(
            self.toxic, words
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The compression dictionaries and the logistic regression weights for the output of ``_extract_features``."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray


@dataclass(frozen=True)
class _TrainingSample:
    """Labelled texts as bags of words: text ``owners[i]`` contains ``vocabulary[words[i]]`` ``counts[i]`` times."""

    labels: np.ndarray
    vocabulary: list[bytes]
    owners: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 4_000,
    bytes_per_class: int = 12 << 20,
) -> ToxicityModel:
    """Fit a model on ``documents`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is toxic and 0 is ordinary.

    Whole texts are sampled by a hash of doc_id, up to ``rows_per_class`` and ``bytes_per_class`` for each
    class. Near-duplicates count once so that their vocabulary is not mistaken for a class signal.
    Thresholds are calibrated on held-out folds. Null ids and other labels are ignored. If a class has
    no rows, every score is the smoothed prior probability of label 1.
    """
    valid_labels = aggregate(
        labels.filter("label IN (0, 1) AND doc_id IS NOT NULL"),
        ["doc_id"],
        label="int(max(label))",
    )
    sample = _as_bags(
        _draw_sample(documents, valid_labels, rows_per_class, bytes_per_class)
    )
    class_counts = Counter(dict(valid_labels.groupBy("label").count().collect()))
    prior_log_odds = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    num_toxic = sample.labels.sum()
    num_texts = len(sample.labels)
    if num_toxic in (0, num_texts):
        return ToxicityModel(
            CompressionDictionaries(
                _build_dictionary_content([]), _build_dictionary_content([])
            ),
            np.array([prior_log_odds] + [0.0] * 2 * len(SAVINGS_THRESHOLDS)),
        )

    folds = np.arange(num_texts) % _FOLDS
    savings = np.zeros(len(sample.words), np.int64)
    for fold in range(_FOLDS):
        is_held_out = folds[sample.owners] == fold
        word_ids, inverse = np.unique(sample.words[is_held_out], return_inverse=True)
        savings[is_held_out] = _train_dictionaries(sample, folds != fold).savings(
            [sample.vocabulary[word_id] for word_id in word_ids]
        )[inverse]
    weights = _fit_logistic_regression(
        _extract_features(savings, sample.owners, sample.counts, num_texts),
        sample.labels,
    )
    weights[0] += prior_log_odds - math.log(
        (num_toxic + 1) / (num_texts - num_toxic + 1)
    )
    return ToxicityModel(_train_dictionaries(sample, np.ones(num_texts, bool)), weights)


def with_toxicity_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``n_toxic_windows``, without a shuffle.

    Null and empty texts score the same as a text with no toxic windows. Duplicate rows get identical
    results, and the new columns replace any of the same name.
    """
    savings_cache: dict[int, int] = {}

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, ALPHANUMERIC)
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        savings = np.array(list(map(savings_cache.get, hashes.tolist())), float)
        is_cache_miss = np.isnan(savings)
        savings[is_cache_miss] = new_savings = model.dictionaries.savings(
            words.spelled(unique_indices[is_cache_miss])
        )
        if len(savings_cache) < _WORD_CACHE_SIZE:
            savings_cache.update(
                zip(hashes[is_cache_miss].tolist(), new_savings.tolist())
            )
        log_odds = (
            _extract_features(
                savings[inverse], words.owners, np.ones(len(inverse)), len(texts)
            )
            @ model.weights
        )
        toxic_windows = np.bincount(
            words.owners[savings[inverse] >= SAVINGS_THRESHOLDS[0]],
            minlength=len(texts),
        )
        return [np.exp(-np.logaddexp(0, -log_odds)), toxic_windows]

    return with_text_columns(
        documents, score_batch, "score double, n_toxic_windows long"
    )


def compressed_lengths(content: bytes, words: Sequence[bytes]) -> np.ndarray:
    """Return the compressed length of each word's window, using ``content`` as the dictionary."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=6,
        window_log=18,
        hash_log=16,
        chain_log=18,
        search_log=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    prefix = _LEAD + _WORD_MARKER
    suffix = b" " + _TAIL
    return np.array([len(compress(prefix + word + suffix)) for word in words], np.int64)


def _build_dictionary_content(words: Iterable[bytes]) -> bytes:
    """Build dictionary content with the first words at the end, where back-references are cheapest."""
    entries = b"".join(_WORD_MARKER + word + b" " for word in reversed(list(words)))
    return b"\x01" * 8 + entries[-_DICTIONARY_BYTES:] + b"\x01" * 8


def _train_dictionaries(
    sample: _TrainingSample, train_mask: np.ndarray
) -> CompressionDictionaries:
    """Train both dictionaries on the texts selected by ``train_mask``."""
    ordinary_freqs, toxic_freqs = (
        _document_frequencies(sample, train_mask & (sample.labels == label))
        for label in (0, 1)
    )
    stems = _find_toxic_stems(ordinary_freqs, toxic_freqs)
    toxic_content = _build_dictionary_content(
        word for word, _ in toxic_freqs.most_common() if _has_stem(word, stems)
    )

    # Add the ordinary words that the toxic dictionary compresses better, most frequent first, until none remain.
    candidates = [
        word for word, _ in ordinary_freqs.most_common() if not _has_stem(word, stems)
    ]
    toxic_lengths = compressed_lengths(toxic_content, candidates)
    selected = []
    while candidates and len(_build_dictionary_content(selected)) < _DICTIONARY_BYTES:
        false_positives = np.flatnonzero(
            compressed_lengths(_build_dictionary_content(selected), candidates)
            > toxic_lengths
        )
        to_add, remaining = np.split(false_positives, [max(len(selected), 64)])
        selected += [candidates[i] for i in to_add]
        candidates, toxic_lengths = [candidates[i] for i in remaining], toxic_lengths[
            remaining
        ]
    return CompressionDictionaries(_build_dictionary_content(selected), toxic_content)


def _document_frequencies(sample: _TrainingSample, texts: np.ndarray) -> Counter:
    """Return each word's document frequency among the texts selected by the boolean mask ``texts``."""
    word_ids, counts = np.unique(sample.words[texts[sample.owners]], return_counts=True)
    return Counter(
        {
            sample.vocabulary[word_id]: count
            for word_id, count in zip(word_ids.tolist(), counts.tolist())
        }
    )


def _find_toxic_stems(ordinary_freqs: Counter, toxic_freqs: Counter) -> set[bytes]:
    """Return word prefixes, or whole words with a trailing space, that are far more frequent in toxic text."""
    if not ordinary_freqs or not toxic_freqs:
        return set()
    toxic_share = toxic_freqs.total() / (toxic_freqs.total() + ordinary_freqs.total())
    stems = set()
    for length in _STEM_BYTES:
        ordinary_stem_counts = Counter()
        toxic_stem_counts = Counter()
        for word_freqs, stem_counts in (
            (ordinary_freqs, ordinary_stem_counts),
            (toxic_freqs, toxic_stem_counts),
        ):
            for word, count in word_freqs.items():
                if len(word) + 1 >= length:
                    stem_counts[(word + b" ")[:length]] += count
        for stem, toxic_count in toxic_stem_counts.items():
            ordinary_count = ordinary_stem_counts[stem]
            if toxic_count / toxic_share > _MIN_RATE_RATIO * (ordinary_count + 0.5) / (
                1 - toxic_share
            ):
                class_stats = (
                    (toxic_count, toxic_share),
                    (ordinary_count, 1 - toxic_share),
                )
                if (
                    sum(
                        n * math.log(n / (toxic_count + ordinary_count) / expected)
                        for n, expected in class_stats
                        if n
                    )
                    > _MIN_EVIDENCE
                ):
                    stems.add(stem)
    return stems


def _has_stem(word: bytes, stems: set[bytes]) -> bool:
    padded = word + b" "
    return not stems.isdisjoint([padded[:length] for length in _STEM_BYTES])


def _extract_features(
    savings: np.ndarray, text_indices: np.ndarray, counts: np.ndarray, texts: int
) -> np.ndarray:
    """Build per-text features: an intercept, and a saturating count and density of windows reaching each threshold."""
    window_counts = np.bincount(text_indices, counts, texts)
    columns = [np.ones(texts)]
    for threshold in SAVINGS_THRESHOLDS:
        meets_threshold = savings >= threshold
        hits = np.bincount(
            text_indices[meets_threshold], counts[meets_threshold], texts
        )
        columns += [hits / (hits + 2), 3 * hits / (hits + (window_counts + 20) / 100)]
    return np.column_stack(columns)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    penalty = _RIDGE * np.eye(features.shape[1])
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - penalty @ weights
        )
        weights += step / max(1, np.abs(step).max())
    return weights


def _draw_sample(
    documents: DataFrame, labels: DataFrame, rows_per_class: int, bytes_per_class: int
) -> pa.Table:
    hashed = labels.selectExpr("doc_id", "label", "xxhash64(doc_id) AS draw")
    ordinary, toxic = (
        hashed.filter(f"label = {label}").orderBy("draw").limit(rows_per_class)
        for label in (0, 1)
    )
    joined = documents.select("doc_id", "text").join(
        broadcast(ordinary.union(toxic)), "doc_id"
    )
    texts = materialize(
        aggregate(joined, ["draw", "label"], text="min(coalesce(string(text), ''))")
    )
    remaining_bytes = [bytes_per_class] * 2
    excluded_hashes = []
    for id_hash, label, size in sorted(
        texts.selectExpr("draw", "label", "octet_length(text)").collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
        else:
            excluded_hashes.append(f"{id_hash}L")
    sampled = (
        texts.filter(f"draw NOT IN ({', '.join(excluded_hashes)})")
        if excluded_hashes
        else texts
    )
    return sampled.toArrow().sort_by([("label", "ascending"), ("draw", "ascending")])


def _as_bags(rows: pa.Table) -> _TrainingSample:
    """Convert texts to bags of words, deduplicating by label and trigram MinHash and keeping the first occurrence."""
    texts = rows["text"].combine_chunks()
    word_to_id = {}
    bags = {}
    for text_slice in text_slices(texts):
        words = split_words(texts[text_slice], ALPHANUMERIC)
        hashes = words.hashes()
        for label, start, end in zip(
            rows["label"][text_slice].to_pylist(), words.bounds, words.bounds[1:]
        ):
            dedup_key = label, min(
                ngram_hashes(hashes[start:end], 3)[: max(end - start - 2, 1)].tolist(),
                default=0,
            )
            if dedup_key not in bags:
                _, unique_indices, counts = np.unique(
                    hashes[start:end], return_index=True, return_counts=True
                )
                word_ids = [
                    word_to_id.setdefault(word, len(word_to_id))
                    for word in words.spelled(start + unique_indices)
                ]
                bags[dedup_key] = np.array(
                    [[len(bags)] * len(word_ids), word_ids, counts], np.int32
                )
    labels = np.array([label for label, _ in bags], np.int64)
    return _TrainingSample(
        labels,
        list(word_to_id),
        *np.hstack([np.empty((3, 0), np.int32), *bags.values()]),
    )
