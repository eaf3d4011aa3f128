"""Split a corpus into contiguous shards, minimizing the largest shard size, using only Spark SQL.

Rows form indivisible groups, which are ordered by a seeded hash. A binary search finds the minimum
capacity at which greedy packing fits all groups into the shards. The search runs on a histogram
holding the total sizes of a bounded number of hash ranges. Spark refines only the ranges that would
contain a cut point, until every cut lies between two groups and the capacity is proven minimal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.llm.frames import (
    pack_row,
    hash_bucket_bits,
    unpack_row,
    with_exclusive_prefix_sum,
)
from outcomelens.sources.scratch import materialize
from outcomelens.sources.tables import write_table

# UTF-8 byte length of the text, plus one separator byte.
TEXT_BYTES = "coalesce(octet_length(text), 0) + 1L"
_MIN_BUCKET_ROWS = 100


class _KeyRange(NamedTuple):
    """An inclusive key range from ``first`` to ``last``, with the total size of its groups."""

    first: int
    last: int
    size: int


class _RangeHistogram:
    """A histogram of group sizes over consecutive key ranges, used to find candidate cut points.

    Any offset inside a multi-group range is assumed to be a valid cut, and the range is recorded in
    ``guessed``. A capacity that is infeasible for the histogram is thus also infeasible for the groups.
    """

    def __init__(self, ranges: Sequence[_KeyRange]):
        self.ranges = ranges
        self.edges = [0, *accumulate(key_range.size for key_range in ranges)]
        self.total = self.edges[-1]
        self.guessed: set[_KeyRange] = set()

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest candidate cut points at or before, and at or after, ``offset``."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self.edges, offset) - 1
        if self.edges[index] == offset:
            return offset, offset
        if self.ranges[index].first == self.ranges[index].last:
            return self.edges[index], self.edges[index + 1]
        self.guessed.add(self.ranges[index])
        return offset, offset

    def fits(self, capacity: int, num_shards: int) -> bool:
        """Return whether greedy packing fits all groups into ``num_shards`` shards of the given capacity."""
        offset = 0
        for _ in range(num_shards):
            offset, _ = self.around(offset + capacity)
        return offset == self.total

    def cuts(self, num_shards: int) -> list[int]:
        """Return cut points for the minimum capacity, balancing the remaining shards where there is slack."""
        capacity = bisect_left(
            range(self.total + 1),
            True,
            key=lambda candidate: self.fits(candidate, num_shards),
        )
        self.guessed.clear()
        min_cuts = [self.total]
        for _ in range(num_shards):
            min_cuts.append(self.around(min_cuts[-1] - capacity)[1])
        cuts = [0]
        for remaining_shards in range(num_shards - 1, 0, -1):
            target = cuts[-1] - (cuts[-1] - self.total) // (remaining_shards + 1)
            before, after = self.around(target)
            nearest = (
                before
                if before > cuts[-1] and target - before <= after - target
                else after
            )
            cuts.append(
                min(
                    max(nearest, min_cuts[remaining_shards]),
                    self.around(cuts[-1] + capacity)[0],
                )
            )
        return cuts[1:]


def with_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    group: str = "text",
    size: str = TEXT_BYTES,
    seed: int = 0,
    outline_ranges: int = 1 << 13,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and ``slot`` (its zero-based position within the shard).

    ``group`` and ``size`` are SQL expressions. Rows with the same ``group``, including null, are adjacent
    in one shard, and a size that is null or below 1 counts as 1. Slots are ordered by group and then by a
    hash of ``doc_id``; duplicate rows get consecutive slots. With fewer groups than shards, the trailing
    shards are empty. The new columns replace any of the same name, and empty input yields empty output.

    Each search iteration collects about ``outline_ranges`` rows; this setting does not affect the result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    packed = pack_row(
        documents,
        key=f"xxhash64({seed}L, {group})",
        size=f"greatest(bigint({size}), 1L)",
        draw=f"xxhash64({seed}L, doc_id)",
    )
    groups = materialize(
        aggregate(packed, ["key"], size="sum(size)", n_rows="count(*)")
    )
    boundaries = _find_shard_boundaries(groups, num_shards, outline_ranges)
    sharded = with_columns(
        packed,
        shard=_lookup_by_key_range(
            boundaries, [str(shard) for shard in range(len(boundaries) + 1)]
        ),
    )
    numbered = with_exclusive_prefix_sum(
        sharded,
        "slot",
        "1L",
        group="shard",
        piece=_piece(groups),
        order=["key", "draw"],
    )
    return unpack_row(numbered, "size", "shard", "slot")


def write_shards(sharded: DataFrame, location: str) -> DataFrame:
    """Write one Parquet partition ``shard=<n>`` per shard, and return each shard's n_rows and size as written."""
    written = write_table(
        sharded.sortWithinPartitions("shard", "slot"), location, partition_by="shard"
    )
    return aggregate(written, ["shard"], n_rows="count(*)", size="sum(size)")


def _find_shard_boundaries(
    groups: DataFrame, num_shards: int, outline_ranges: int
) -> list[int]:
    """Return the start key of each non-empty shard after the first."""
    ranges = set()
    to_refine = {_KeyRange(-(1 << 63), (1 << 63) - 1, 0)}
    while to_refine:
        ranges = (ranges - to_refine) | _split(
            groups, sorted(to_refine), outline_ranges
        )
        histogram = _RangeHistogram(sorted(ranges))
        cuts, to_refine = histogram.cuts(num_shards), histogram.guessed
    return [
        histogram.ranges[bisect_left(histogram.edges, cut)].first
        for cut in cuts
        if cut < histogram.total
    ]


def _split(
    groups: DataFrame, ranges: Sequence[_KeyRange], outline_ranges: int
) -> set[_KeyRange]:
    """Split the given ranges into subranges by aggregating their groups on a longer bit prefix of the key."""
    extra_bits = max((outline_ranges // len(ranges)).bit_length() - 1, 1)
    shift_exprs = [
        f"IF(key <= {r.last}L, {max((r.last - r.first).bit_length() - extra_bits, 0)}, NULL)"
        for r in ranges
    ]
    with_shift = with_columns(
        groups,
        shift=_lookup_by_key_range([r.first for r in ranges], ["NULL", *shift_exprs]),
    )
    with_prefix = with_columns(
        with_shift.filter("shift IS NOT NULL"), leading="shiftright(key, shift)"
    )
    subranges = aggregate(
        with_prefix,
        ["shift", "leading"],
        first="min(key)",
        last="max(key)",
        size="sum(size)",
    )
    return {
        _KeyRange(*row) for row in subranges.select("first", "last", "size").collect()
    }


def _piece(groups: DataFrame) -> str:
    """Build SQL that assigns rows to task-sized buckets in slot order, splitting oversized groups by row hash."""
    bits = hash_bucket_bits(groups.sparkSession)
    rows_per_bucket = max(
        (groups.selectExpr("sum(n_rows)").first()[0] or 0) >> bits, _MIN_BUCKET_ROWS
    )
    # The collect is bounded: fewer than 2 ** bits groups can be this large.
    hot_key_counts = dict(
        groups.filter(f"n_rows > {rows_per_bucket}").select("key", "n_rows").collect()
    )
    hot_keys = sorted(hot_key_counts)
    bucket_exprs = []
    for i, key in enumerate(hot_keys):
        sub_bucket = f"shiftright(draw, {64 - (hot_key_counts[key] // rows_per_bucket).bit_length()})"
        bucket_exprs.append(
            f"IF(key = {key}L, array({2 * i + 1}, {sub_bucket}), array({2 * i + 2}, 0L))"
        )
    return f"concat(array(shiftright(key, {64 - bits})), {_lookup_by_key_range(hot_keys, ['array(0, 0L)', *bucket_exprs])})"


def _lookup_by_key_range(boundaries: Sequence[int], values: Sequence[str]) -> str:
    """Build a SQL binary search for ``values[i]``, where ``i`` counts the ascending boundaries at or below the key."""
    if not boundaries:
        return values[0]
    mid = len(boundaries) // 2
    left = _lookup_by_key_range(boundaries[:mid], values[: mid + 1])
    right = _lookup_by_key_range(boundaries[mid + 1 :], values[mid + 1 :])
    return f"IF(key < {boundaries[mid]}L, {left}, {right})"
