"""Detect benchmark contamination in training documents using winnowing.

In each window of words, the k-gram with the minimum hash is selected as the fingerprint. Identical
windows select the same k-gram, so every shared window produces a fingerprint hit even though only
about 2/7 of the k-grams are looked up. Each hit is extended word by word to get the matching span.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outcomelens.functions.sql import aggregate
from outcomelens.llm.batches import apply_to_packed, with_text_columns
from outcomelens.llm.frames import pack_row
from outcomelens.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    ngram_hashes,
    group_by_text_index,
    run_start_mask,
    split_words,
    expand_counts,
)
from outcomelens.operators.joins import join_salted

MAX_BROADCAST_BYTES = 16 << 20
_RESULT_SCHEMA = "n_words long, n_hit long, spans array<struct<item_id:string,first_word:long,end_word:long>>"
_ITEM_BYTES = 64
_HITS_PER_CHUNK = 1 << 18
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. Matches of at least ``window`` words are always detected; ``gram`` is the k-gram size."""

    window: int = 10
    gram: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must lie between 1 and window")

    def fingerprints(
        self, words: TokenizedTexts, hashes: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of the minimum-hash k-gram in each window, taking the leftmost on ties."""
        gram_size = min(self.gram, window)
        gram_hashes = ngram_hashes(hashes, gram_size)
        sort_keys = gram_hashes & ~_POSITION_MASK | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        window_min = sort_keys.copy()
        for offset in range(1, window - gram_size + 1):
            np.minimum(
                window_min[:-offset], sort_keys[offset:], out=window_min[:-offset]
            )
        positions = (window_min[words.has_room(window)] & _POSITION_MASK).view(np.int64)
        positions = positions[run_start_mask(positions)]
        return positions, gram_hashes[positions]

    def item_fingerprints(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Return fingerprints keyed by window size and sorted by hash. An item shorter than a window is one window."""
        window_sizes = np.minimum(words.counts, self.window)
        by_window = {}
        for window in np.unique(window_sizes[window_sizes > 0]).tolist():
            positions, fingerprints = self.fingerprints(words, hashes, window)
            indices = np.flatnonzero(window_sizes[words.owners[positions]] == window)
            indices = indices[np.argsort(fingerprints[indices])]
            by_window[window] = positions[indices], fingerprints[indices]
        return by_window


class _BenchmarkIndex:
    """In-memory index of benchmark item fingerprints and word hashes, probed with batches of documents."""

    def __init__(self, items: pa.Table, winnowing: WinnowingConfig):
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        self.winnowing = winnowing
        self.ids = items["item_id"].combine_chunks()
        self.hashes = words.hashes()
        self.bounds = words.bounds
        self.fingerprints = winnowing.item_fingerprints(words, self.hashes)

    def search(self, texts: pa.Array) -> list:
        """Return the word count, matched word count and matching spans for each text."""
        words = split_words(texts, ALPHANUMERIC)
        hashes = words.hashes()
        spans = np.empty((3, 0), np.int64)
        for window, (item_positions, item_fingerprints) in self.fingerprints.items():
            positions, fingerprints = self.winnowing.fingerprints(words, hashes, window)
            lower_bounds = np.searchsorted(item_fingerprints, fingerprints)
            hits = np.flatnonzero(
                item_fingerprints.take(lower_bounds, mode="clip") == fingerprints
            )
            match_counts = (
                np.searchsorted(item_fingerprints, fingerprints[hits], "right")
                - lower_bounds[hits]
            )
            chunk_starts = np.flatnonzero(
                run_start_mask(np.cumsum(match_counts) // _HITS_PER_CHUNK)
            )
            for chunk, counts in zip(
                np.split(hits, chunk_starts)[1:],
                np.split(match_counts, chunk_starts)[1:],
            ):
                hit_idx, offsets = expand_counts(counts)
                text_pos = positions[chunk[hit_idx]]
                item_pos = item_positions[lower_bounds[chunk[hit_idx]] + offsets]
                spans = _merge_spans(
                    np.hstack(
                        [
                            spans,
                            self._extended(words, hashes, text_pos, item_pos, window),
                        ]
                    ),
                    len(hashes),
                )

        item_idx, starts, ends = spans[:, np.argsort(spans[1], kind="stable")]
        newly_covered = np.diff(np.maximum.accumulate(ends), prepend=0).clip(
            max=ends - starts
        )
        text_idx = words.owners[starts]
        fields = [
            self.ids.take(item_idx),
            starts - words.bounds[text_idx],
            ends - words.bounds[text_idx],
        ]
        span_structs = pa.StructArray.from_arrays(
            fields, ["item_id", "first_word", "end_word"]
        )
        n_hit = np.bincount(text_idx, newly_covered, len(texts)).astype(np.int64)
        return [
            words.counts,
            n_hit,
            group_by_text_index(span_structs, text_idx, len(texts)),
        ]

    def _extended(
        self,
        words: TokenizedTexts,
        hashes: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        window: int,
    ) -> np.ndarray:
        """Extend hits in both directions and return item index, start and end for spans of at least ``window`` words.

        Extension is limited to the windows that could have selected the hit; later hits cover the rest of the span.
        """
        text_idx = words.owners[text_pos]
        item_idx = np.searchsorted(self.bounds, item_pos, "right") - 1

        def count_matching_words(offsets: range, max_words: np.ndarray) -> np.ndarray:
            count = np.zeros(len(text_pos), np.int64)
            for i, offset in enumerate(offsets):
                is_match = hashes.take(
                    text_pos + offset, mode="clip"
                ) == self.hashes.take(item_pos + offset, mode="clip")
                count += is_match & (count == i)
            return np.minimum(count, max_words)

        n_before = count_matching_words(
            range(-1, -window, -1),
            np.minimum(
                text_pos - words.bounds[text_idx], item_pos - self.bounds[item_idx]
            ),
        )
        n_after = count_matching_words(
            range(window),
            np.minimum(
                words.bounds[text_idx + 1] - text_pos,
                self.bounds[item_idx + 1] - item_pos,
            ),
        )
        return np.stack([item_idx, text_pos - n_before, text_pos + n_after])[
            :, n_before + n_after >= window
        ]


def with_benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
    *,
    max_shipped_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each row's full ``text`` and ``benchmark`` (item_id, text).

    ``spans`` holds the item_id (as a string), first_word and end_word (exclusive) of each matching passage.
    ``n_hit`` counts the words covered by any span, and ``n_words`` is the total word count. Words are runs
    of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null and empty texts in either
    input have no words. Benchmark items are deduplicated, and an item with a null id produces spans with a
    null id. Duplicate documents get identical results. Existing columns with the same names are replaced.

    If the benchmark's estimated size is at most ``max_shipped_bytes``, it is sent to each task and the
    documents are not shuffled. Larger benchmarks use a Spark join on fingerprints, with the same result.
    """
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "string(item_id)", "string(text)"
    )
    size_bytes = (
        items.selectExpr(
            f"sum(octet_length(concat_ws('', item_id, text)) + {_ITEM_BYTES})"
        ).first()[0]
        or 0
    )
    if size_bytes <= max_shipped_bytes:
        return with_text_columns(
            documents,
            _BenchmarkIndex(_deduplicate_items(items.toArrow()), winnowing).search,
            _RESULT_SCHEMA,
        )

    def search_candidates(texts: pa.Array, candidates: pa.Array) -> list:
        return _BenchmarkIndex(
            _deduplicate_items(pa.Table.from_struct_array(candidates.flatten())),
            winnowing,
        ).search(texts)

    packed = pack_row(documents, text="string(text)", text_key="xxhash64(string(text))")
    candidates = _find_candidate_items(
        packed.select("text_key", "text"), items.distinct(), winnowing
    )
    joined = join_salted(packed, candidates, "text_key", spread_by=["row.doc_id"])
    return apply_to_packed(joined, search_candidates, _RESULT_SCHEMA, "candidates")


def _find_candidate_items(
    texts: DataFrame, items: DataFrame, winnowing: WinnowingConfig
) -> DataFrame:
    """For each text_key, collect the benchmark items that share a fingerprint with the text."""

    def fingerprint_items(batch: pa.Array) -> list:
        words = split_words(batch, ALPHANUMERIC)
        per_window = winnowing.item_fingerprints(words, words.hashes()).values()
        return [
            _group_fingerprints_by_text(words, list(per_window)),
            np.minimum(words.counts, winnowing.window),
        ]

    items = items.selectExpr("item_id", "text", "xxhash64(item_id, text) AS item_key")
    item_fingerprints = with_text_columns(
        items, fingerprint_items, "prints array<long>, window long"
    )
    window_sizes = [
        row.window
        for row in item_fingerprints.select("window")
        .filter("window > 0")
        .distinct()
        .collect()
    ]

    def fingerprint_texts(batch: pa.Array) -> list:
        words = split_words(batch, ALPHANUMERIC)
        hashes = words.hashes()
        return [
            _group_fingerprints_by_text(
                words,
                [
                    winnowing.fingerprints(words, hashes, window)
                    for window in window_sizes
                ],
            )
        ]

    explode_sql = "explode(array_distinct(prints)) AS print"
    text_fingerprints = with_text_columns(
        texts, fingerprint_texts, "prints array<long>"
    ).selectExpr("text_key", explode_sql)
    # In these two joins, AQE splits the partitions skewed by frequent fingerprints and items.
    hits = text_fingerprints.join(
        item_fingerprints.selectExpr("item_key", explode_sql).hint("merge"), "print"
    )
    matched_items = (
        hits.select("text_key", "item_key")
        .distinct()
        .join(items.hint("merge"), "item_key")
    )
    return aggregate(
        matched_items, ["text_key"], candidates="collect_list(struct(item_id, text))"
    )


def _group_fingerprints_by_text(
    words: TokenizedTexts, per_window: Sequence[tuple[np.ndarray, np.ndarray]]
) -> pa.ListArray:
    positions = np.concatenate(
        [np.empty(0, np.int64), *(positions for positions, _ in per_window)]
    )
    fingerprints = np.concatenate(
        [np.empty(0, np.uint64), *(fingerprints for _, fingerprints in per_window)]
    )
    order = np.argsort(positions, kind="stable")
    return group_by_text_index(
        pa.array(fingerprints[order].view(np.int64)),
        words.owners[positions[order]],
        len(words.counts),
    )


def _deduplicate_items(items: pa.Table) -> pa.Table:
    return (
        items.group_by(["item_id", "text"])
        .aggregate([])
        .sort_by([("item_id", "ascending"), ("text", "ascending")])
    )


def _merge_spans(spans: np.ndarray, word_count: int) -> np.ndarray:
    """Merge overlapping spans that belong to the same benchmark item."""
    item_idx, starts, ends = spans[:, np.lexsort(spans[1::-1])]
    item_offsets = item_idx * (word_count + 1)
    running_max_end = np.maximum.accumulate(item_offsets + ends)
    group_starts = np.flatnonzero(
        item_offsets + starts >= np.concatenate([[0], running_max_end])[:-1]
    )
    return np.stack(
        [
            item_idx[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        ]
    )
