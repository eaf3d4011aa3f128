"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations

NON_SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(parts: Iterable[str]) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def build_ngrams(words: Sequence[str], length: int) -> list[tuple[str, ...]]:
    return (
        [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        if length
        else []
    )


def compute_text_metrics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    words = NON_SPACE.findall(text)
    lines = [line for line in text.split("\n") if NON_SPACE.search(line)]
    counts = Counter(build_ngrams(words, 8))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(build_ngrams(words, 8))
        if counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def build_shingle_set(text: str | None, width: int) -> frozenset:
    words = NON_SPACE.findall(lowercase_ascii(text))
    return frozenset(build_ngrams(words, min(width, len(words))))


def find_similar_pairs(
    sets: Mapping[int, frozenset], threshold: float
) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the intersection and union sizes of overlapping pairs with Jaccard similarity >= ``threshold``."""
    min_similarity = Fraction(str(threshold))
    pairs = {}
    for left, right in combinations(sorted(sets), 2):
        intersection = len(sets[left] & sets[right])
        union = len(sets[left]) + len(sets[right]) - intersection
        if (
            intersection
            and intersection * min_similarity.denominator
            >= union * min_similarity.numerator
        ):
            pairs[left, right] = intersection, union
    return pairs


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def find_benchmark_overlaps(
    texts: Mapping, benchmark_items: Iterable[tuple], ngram_size: int = 10
) -> dict:
    """Return each text's word count and, for every benchmark item it overlaps, the matching word positions."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = ALPHANUMERIC.findall(lowercase_ascii(text))
        for ngram in build_ngrams(words, min(ngram_size, len(words))):
            item_ids_by_ngram[ngram].add(item_id if item_id is None else str(item_id))
    lengths = set(map(len, item_ids_by_ngram))
    overlaps = {}
    for key, text in texts.items():
        words = ALPHANUMERIC.findall(lowercase_ascii(text))
        positions_by_item = defaultdict(set)
        for length in lengths:
            for start, ngram in enumerate(build_ngrams(words, length)):
                for item_id in item_ids_by_ngram.get(ngram, ()):
                    positions_by_item[item_id].update(range(start, start + length))
        overlaps[key] = len(words), dict(positions_by_item)
    return overlaps


def compute_min_shard_capacity(sizes: Sequence[int], shards: int) -> int:
    """Return the minimum capacity needed to partition ``sizes`` into at most ``shards`` contiguous shards."""

    @cache
    def min_capacity(start: int, parts: int) -> int:
        if parts == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), min_capacity(end, parts - 1))
            for end in range(start, len(sizes) + 1)
        )

    return min_capacity(0, shards)


def find_license_mentions(text: str | None) -> tuple:
    """Return (n_words, n_base, first_word, last_word, base_labels)."""
    words = ALPHANUMERIC.findall(lowercase_ascii(text))
    mentions = [
        (start, label)
        for name, label in LICENSES.items()
        for start, ngram in enumerate(build_ngrams(words, name.count(" ") + 1))
        if " ".join(ngram) == name
    ]
    starts = [start for start, _ in mentions]
    labels = sorted({label for _, label in mentions})
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", f"(?ai){assignment_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
