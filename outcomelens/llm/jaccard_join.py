"""Exact Jaccard self-join on word shingles, using a size-aware split into small and large sets.

Two similar sets share at least two of their rarest shingles. Small sets are indexed by every pair of
those shingles and joined on the pair. This is selective even when individual shingles are frequent,
but quadratic in the set size. Large sets instead scan the posting list of each rare shingle. The
size threshold between the two strategies is chosen to minimize the estimated cost.

Identical sets are deduplicated before the join. The only approximation is comparing shingles by 64-bit hash.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.llm.components import connected_components, with_component
from outcomelens.llm.frames import pack_row, unpack_row
from outcomelens.llm.shingles import BITMAP_WORDS, build_shingle_profiles
from outcomelens.operators.joins import (
    join_salted,
    join_broadcast_or_salted,
    filter_by_increment_keys,
)
from outcomelens.operators.ordering import keep_first_per_key
from outcomelens.sources.scratch import materialize

# Approximate cost of shuffling one posting list entry, measured in pairwise entry comparisons.
_ENTRY_COST = 20

_PAIR_ENTRY = (
    "struct(xxhash64(first, second) AS list, size - unshared - j + 1 AS reach)"
)
_PAIR_ENTRIES = f"flatten(transform(prefix, (second, j) -> transform(slice(prefix, 1, j), first -> {_PAIR_ENTRY})))"
_SINGLE_ENTRIES = "transform(prefix, (shingle, j) -> struct(shingle AS list, size - unshared - j AS reach))"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents (doc_id, text) whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words is a
    single shingle; null and empty texts have no shingles and never match. Texts are never truncated.
    Rows with the same doc_id are treated as one document, using the text that sorts first. Rows with a
    null doc_id are excluded, other columns are ignored, and empty input produces empty output.

    ``size_boundary`` (cost-based if None), ``tile_rows`` and ``block_bytes`` (derived from the corpus
    size if None) only affect how the work is distributed.
    """

    width: int = 5
    threshold: float = 0.8
    size_boundary: int | None = None
    tile_rows: int = 256
    block_bytes: int | None = None

    def __post_init__(self) -> None:
        # A threshold above 0.5 guarantees that distinct similar sets share at least two shingles.
        if self.width < 1 or not 0.5 < self._ratio <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0.5 and at most 1"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles, component_id (the connected component's minimum doc_id) and n_rows per document.

        To avoid all-pairs comparison within a near-duplicate cluster, each set is first verified against
        the most frequent centre of its posting lists. Only pairs that are still unconnected are then compared.
        """
        profiles, sets = self._distinct_sets(documents)
        entries = self._list_entries(sets)
        centre_pairs = aggregate(
            entries.filter("id <> centre"), ["id"], centre="mode(centre, true)"
        )
        labels = connected_components(
            self._verified(centre_pairs.toDF("left_id", "right_id"), sets)
        )
        labelled_entries = with_component(
            with_component(entries, labels, "id", "own"), labels, "centre", "central"
        )
        edges = self._verified(self._pairs_across(labelled_entries, sets), sets).select(
            "left_id", "right_id"
        )
        labels = connected_components(edges.union(labels))

        digest_labels = materialize(
            with_component(
                sets.select("digest", "id"), labels, "id", "component_id"
            ).drop("id")
        )
        return _label_members(profiles, digest_labels, "component_id")

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and the mapping from documents to sets.

        Pairs are (left_id, right_id, n_shared, n_union), where both ids are set_ids. The mapping is (doc_id,
        n_shingles, set_id, n_rows), where set_id is the minimum doc_id with the same shingle set.
        """
        profiles, sets = self._distinct_sets(documents)
        entries = with_columns(self._list_entries(sets), own="id", central="centre")
        digest_labels = sets.selectExpr("digest", "id AS set_id")
        return self._verified(self._pairs_across(entries, sets), sets), _label_members(
            profiles, digest_labels, "set_id"
        )

    def deduplicated(self, documents: DataFrame) -> DataFrame:
        """Keep one full row per component, choosing the minimum doc_id. Rows with a null doc_id are also kept."""
        duplicates = self.components(documents).filter(
            "component_id <> doc_id OR n_rows > 1"
        )
        keep_flags = materialize(
            duplicates.selectExpr("doc_id", "component_id = doc_id AS stays")
        )
        flagged = join_broadcast_or_salted(
            pack_row(documents, doc_id="bigint(doc_id)"),
            keep_flags,
            "doc_id",
            spread_by=["row.text"],
        )
        unflagged = unpack_row(flagged.filter("stays IS NULL"))
        if keep_flags.filter("stays").isEmpty():
            return unflagged
        return unflagged.union(
            unpack_row(
                keep_first_per_key(
                    flagged.filter("stays"), "doc_id", ["coalesce(row.text, '')"]
                )
            )
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _distinct_sets(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all documents with their digests, and the profile of each distinct set that could have a match."""
        profiles = materialize(
            build_shingle_profiles(documents, self.width, self._ratio, self.block_bytes)
        )
        candidate_sets = profiles.filter("profile.unshared IS NOT NULL").selectExpr(
            "doc_id AS id", "digest", "n_shingles AS size", "profile.*"
        )
        canonical_ids = materialize(
            aggregate(candidate_sets, ["digest"], id="min(id)").select("id")
        )
        return profiles, filter_by_increment_keys(candidate_sets, canonical_ids, "id")

    def _list_entries(self, sets: DataFrame) -> DataFrame:
        """Return the entries of posting lists with at least two sets, along with each list's ``length`` and ``centre``.

        ``reach`` is an upper bound on the overlap with another set, assuming this list's shingles are
        the first ones they share. ``scans`` is false for small-set entries that are indexed only so
        that large sets can find them.
        """
        size_threshold = (
            _estimate_size_threshold(sets)
            if self.size_boundary is None
            else self.size_boundary
        )
        columns = ("id", "size", "unshared")
        pair_entries = sets.filter(f"size <= {size_threshold}").selectExpr(
            *columns, "true AS scans", f"inline({_PAIR_ENTRIES})"
        )
        single_entries = sets.filter(
            f"size >= {math.ceil(self._ratio * (size_threshold + 1))}"
        ).selectExpr(
            *columns, f"size > {size_threshold} AS scans", f"inline({_SINGLE_ENTRIES})"
        )
        position_filter = (
            f"reach * {self._ratio.denominator} >= size * {self._ratio.numerator}"
        )
        entries = materialize(
            pair_entries.union(single_entries).filter(position_filter)
        )
        list_stats = aggregate(
            entries, ["list"], length="count(*)", centre="min(struct(unshared, id)).id"
        )
        joined = join_salted(
            entries.drop("unshared"),
            materialize(list_stats.filter("length > 1")),
            "list",
            spread_by=["id"],
        )
        return materialize(joined.filter("length IS NOT NULL"))

    def _pairs_across(self, entries: DataFrame, sets: DataFrame) -> DataFrame:
        """Return pairs that share a posting list, have different ``own`` labels and pass the position and bitmap filters.

        At least one set in each pair has a different label from the list's centre, so only those sets
        probe the list. Long lists are split into tiles of about ``tile_rows`` rows per join side.
        """
        probe_counts = materialize(
            aggregate(entries.filter("own <> central"), ["list"], outsiders="count(*)")
        )
        active_entries = join_broadcast_or_salted(
            entries, probe_counts, "list", spread_by=["id"]
        ).filter("outsiders IS NOT NULL")
        bitmap_fields = ", ".join(
            f"bitmap[{i}] AS bits_{i}" for i in range(BITMAP_WORDS)
        )
        tiled = materialize(
            join_salted(
                active_entries, sets.select("id", "bitmap"), "id", spread_by=["list"]
            ).selectExpr(
                "list",
                f"struct(id, size, reach, scans, own, own <> central AS outside, {bitmap_fields}) AS entry",
                f"ceil(outsiders / {self.tile_rows}) AS n_across",
                f"ceil(length / {self.tile_rows}) AS n_down",
            )
        )
        probe_side = tiled.filter("entry.outside").selectExpr(
            "list",
            "entry AS a",
            "pmod(xxhash64(entry.id), n_across) AS x",
            "explode(sequence(0, n_down - 1)) AS y",
        )
        index_side = tiled.selectExpr(
            "list",
            "entry AS b",
            "explode(sequence(0, n_across - 1)) AS x",
            "pmod(xxhash64(entry.id), n_down) AS y",
        )
        hamming_distance = " + ".join(
            f"bit_count(a.bits_{i} ^ b.bits_{i})" for i in range(BITMAP_WORDS)
        )
        max_overlap = (
            f"least(a.reach, b.reach, (a.size + b.size - ({hamming_distance})) div 2)"
        )
        pairs = probe_side.join(index_side, ["list", "x", "y"]).filter(
            "a.own <> b.own AND (a.id < b.id OR NOT b.outside) AND (a.scans OR b.scans)"
            f" AND {self._is_similar(max_overlap, 'a.size + b.size')}"
        )
        return pairs.selectExpr(
            "least(a.id, b.id) AS left_id", "greatest(a.id, b.id) AS right_id"
        ).distinct()

    def _verified(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs whose full sets meet the threshold, with their intersection and union sizes."""
        candidates = pairs = materialize(candidates)
        for side, other_side in (("left", "right"), ("right", "left")):
            shingles = sets.selectExpr(f"id AS {side}_id", f"shingles AS {side}_set")
            candidate_sets = filter_by_increment_keys(
                shingles, candidates, f"{side}_id"
            )
            # Spark greatly underestimates the size of these arrays, so hint a sort-merge join to prevent a broadcast.
            pairs = join_salted(
                pairs,
                candidate_sets.hint("merge"),
                f"{side}_id",
                spread_by=[f"{other_side}_id"],
                like=candidates,
            )
        overlaps = pairs.selectExpr(
            "left_id",
            "right_id",
            "bigint(size(left_set)) + size(right_set) AS total",
            "explode(array(bigint(size(array_intersect(left_set, right_set))))) AS n_shared",
        )
        similar_pairs = overlaps.filter(self._is_similar("n_shared", "total"))
        return similar_pairs.selectExpr(
            "left_id", "right_id", "n_shared", "total - n_shared AS n_union"
        )

    def _is_similar(self, overlap: str, total_size: str) -> str:
        """Return SQL for ``overlap / (total_size - overlap) >= threshold`` using integer arithmetic."""
        return f"{self._ratio.numerator + self._ratio.denominator} * {overlap} >= {self._ratio.numerator} * ({total_size})"


def min_cost_size_threshold(costs: Sequence[tuple[int, float, float]]) -> int:
    """Return the largest size to treat as small (0 if none), given (size, small-set cost, large-set cost) per size class."""
    sorted_costs = sorted(costs)
    cumulative_deltas = accumulate(
        small_cost - large_cost for _, small_cost, large_cost in sorted_costs
    )
    return min(
        [(0, 0), *zip(cumulative_deltas, (size for size, _, _ in sorted_costs))]
    )[1]


def _estimate_size_threshold(sets: DataFrame) -> int:
    """Choose the size threshold from both strategies' entry and comparison costs, using eight size classes per doubling.

    Shingle frequencies give posting list lengths for single shingles but not for pairs: when shingles co-occur, as in
    near-duplicates, a pair is no rarer than either shingle. So for sizes where pair indexing could be cheaper, the
    posting lists of adjacent prefix shingles are counted, each representing n / 2 pairs for a prefix of length n.
    """
    bucketed = with_columns(
        sets, size_class="floor(8 * log2(size))", n="double(size(prefix))"
    )
    costs = aggregate(
        bucketed,
        ["size_class"],
        size="max(size)",
        light=f"sum({_ENTRY_COST} * n * (n - 1) / 2)",
        heavy=f"sum({_ENTRY_COST} * n + scan_cost)",
    ).collect()
    upper_bound = min_cost_size_threshold([row[1:] for row in costs])
    adjacent_pairs_sql = "explode(transform(slice(prefix, 2, size(prefix)), (second, j) -> xxhash64(prefix[j], second)))"
    entries = bucketed.filter(f"size <= {upper_bound}").selectExpr(
        "size_class", "n", f"{adjacent_pairs_sql} AS list"
    )
    list_stats = aggregate(
        entries, ["size_class", "list"], pairs="sum(n / 2) * (count(*) - 1)"
    )
    comparisons = dict(list_stats.groupBy("size_class").sum("pairs").collect())
    return min_cost_size_threshold(
        [
            (size, small_cost + comparisons.get(size_class, 0), large_cost)
            for size_class, size, small_cost, large_cost in costs
            if size <= upper_bound
        ]
    )


def _label_members(
    profiles: DataFrame, digest_labels: DataFrame, label_col: str
) -> DataFrame:
    singletons = with_columns(
        profiles.filter("digest IS NULL"), **{label_col: "doc_id"}
    )
    labelled = join_broadcast_or_salted(
        profiles.filter("digest IS NOT NULL"),
        digest_labels,
        "digest",
        spread_by=["doc_id"],
    )
    columns = ("doc_id", "n_shingles", label_col, "n_rows")
    return singletons.select(*columns).union(labelled.select(*columns))
