"""Deterministic holdout splits, cross-validation folds and samples.

Each row is assigned by a seeded hash of its key, so results do not depend on row order, file
layout or task retries. Exact splits find the hash threshold that yields each class's target row
count; the split itself is then a per-row comparison, and the table is never sorted or shuffled.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outcomelens.functions.sql import with_columns
from outcomelens.operators.ordering import with_row_number
from outcomelens.schema import get_row_key

SEED = 42
TEST_FRACTION = 0.2
SAMPLE_SIZE = 250

_HASH_BITS = 64
_BITS_PER_PASS = 10
_MAX_LISTED_DRAWS = 4_096


def with_stable_holdout(
    rows: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for about ``test_share`` of the rows. Each row is assigned independently."""
    threshold = math.floor(_as_fraction(test_share) * 2**_HASH_BITS) - 2 ** (
        _HASH_BITS - 1
    )
    return with_columns(rows, is_test=f"{_row_hash_sql(rows, seed)} < {threshold}")


def with_stratified_holdout(
    rows: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_share`` of the rows (rounded up), stratified by ``true_label``."""
    test_fraction = _as_fraction(test_share)

    def allocate_test_counts(class_counts: Mapping[int, int]) -> dict[int, list[int]]:
        total = sum(class_counts.values())
        test_count = math.ceil(total * test_fraction)
        positive_count = round(Fraction(test_count * class_counts[1], total or 1))
        return {1: [positive_count], 0: [test_count - positive_count]}

    return with_columns(
        rows, is_test=f"{_build_segment_sql(rows, seed, allocate_test_counts)} = 0"
    )


def with_folds(rows: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold_no``. Within each ``true_label``, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError(f"At least two folds are needed, not {folds}")

    def get_fold_boundaries(class_counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [class_counts[label] * fold // folds for fold in range(1, folds)]
            for label in (0, 1)
        }

    return with_columns(
        rows, fold_no=_build_segment_sql(rows, seed, get_fold_boundaries)
    )


def uniform_sample(
    rows: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement and add a zero-based ``row_index`` in key order."""
    key_columns = get_row_key(rows)
    sampled = rows.orderBy(expr(_row_hash_sql(rows, seed)), *key_columns).limit(size)
    return with_row_number(sampled, "row_index", ", ".join(key_columns), first=0)


class _Search(NamedTuple):
    """Search state for a class's ``rank``-th smallest hash among the ``rows`` hashes in ``[low, high]``."""

    label: int
    rank: int
    low: int = -(2 ** (_HASH_BITS - 1))
    high: int = 2 ** (_HASH_BITS - 1) - 1
    rows: int = 0

    def narrowed(self, histogram: list[tuple[int, int, int]], shift: int) -> "_Search":
        rank = self.rank
        for label, bucket, row_count in histogram:
            if label == self.label and self.low <= bucket << shift <= self.high:
                if rank <= row_count:
                    return _Search(
                        label,
                        rank,
                        bucket << shift,
                        ((bucket + 1) << shift) - 1,
                        row_count,
                    )
                rank -= row_count
        raise RuntimeError("The table changed while it was being split")


def _build_segment_sql(
    rows: DataFrame,
    seed: int,
    get_boundaries: Callable[[Mapping[int, int]], dict[int, list[int]]],
) -> str:
    """Return SQL for a row's segment index within its class.

    Each class is split, in hash order, after the ranks returned by ``get_boundaries``. The hash
    thresholds are found by radix selection: each pass counts hashes by their next leading bits and
    keeps the buckets that contain a boundary, so only small histograms are collected. Two passes
    are enough for millions of rows, and four for a trillion.
    """
    hash_sql = _row_hash_sql(rows, seed)

    def collect_histogram(condition: str, shift: int) -> list[tuple[int, int, int]]:
        buckets = rows.filter(condition).selectExpr(
            "true_label", f"shiftright({hash_sql}, {shift}) AS bucket"
        )
        return sorted(
            map(tuple, buckets.groupBy("true_label", "bucket").count().collect())
        )

    shift = _HASH_BITS - _BITS_PER_PASS
    histogram = collect_histogram("true", shift)
    class_counts: Counter[int] = Counter()
    for label, _, count in histogram:
        class_counts[label] += count
    boundaries = [
        (label, rank)
        for label, ranks in get_boundaries(class_counts).items()
        for rank in ranks
    ]
    searches = [
        _Search(label, rank).narrowed(histogram, shift)
        for label, rank in boundaries
        if rank > 0
    ]
    while any(search.rank < search.rows for search in searches) and shift > 0:
        shift = (
            0
            if max(search.rows for search in searches) <= _MAX_LISTED_DRAWS
            else max(shift - _BITS_PER_PASS, 0)
        )
        range_predicates = (
            f"true_label = {s.label} AND {hash_sql} BETWEEN {s.low} AND {s.high}"
            for s in searches
        )
        histogram = collect_histogram(" OR ".join(range_predicates), shift)
        searches = [search.narrowed(histogram, shift) for search in searches]
    boundary_indicators = [
        f"int(true_label = {search.label} AND {hash_sql} > {search.high})"
        for search in searches
    ]
    boundary_indicators += [
        f"int(true_label = {label})" for label, rank in boundaries if rank == 0
    ]
    return f"({' + '.join(boundary_indicators)})"


def _row_hash_sql(rows: DataFrame, seed: int) -> str:
    return f"xxhash64({int(seed)}L, {', '.join(get_row_key(rows))})"


def _as_fraction(test_share: float) -> Fraction:
    """Convert ``test_share`` to an exact fraction, since in floating point 0.07 * 100 would round up to 8."""
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    return Fraction(str(test_share))
