"""Tests for join and ordering operators that distribute hot keys and large groups across partitions."""

import itertools
import random

import pytest

from outcomelens.functions.sql import aggregate
from outcomelens.operators.joins import (
    MAX_INLINE_ENTRIES,
    as_lookup,
    join_salted,
    join_broadcast_or_salted,
    apply_bloom_filter,
    filter_by_increment_keys,
    with_lookup,
)
from outcomelens.operators.ordering import (
    RANGE_COLUMN,
    keep_first_per_key,
    with_running_totals,
)
from outcomelens.sources.tables import create_small_dataframe
from tests.support import collect_by_key, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows share one key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'key 0' WHEN 1 THEN concat('key ', string(id)) END AS key"
    return spark.range(6_000).selectExpr("id AS row_id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 3_000, 2).selectExpr(
        "concat('key ', string(id)) AS key", "id AS value"
    )


def test_salted_join_matches_left_join_and_distributes_hot_keys(facts, lookup):
    joined_df = join_salted(facts, lookup, "key", hot_key_rows=500)
    assert collect_by_key(joined_df, "row_id", "key", "value") == collect_by_key(
        facts.join(lookup, "key", "left"), "row_id", "key", "value"
    )
    partition_sizes = aggregate(
        joined_df.selectExpr("spark_partition_id() AS task", "value"),
        ["task"],
        rows="count(*)",
    )
    assert max(collect_by_key(partition_sizes, "task", "rows").values()) < 6_000 / 4


def test_lookup_is_broadcast_only_within_size_limit(facts, lookup, capsys):
    broadcast_df = join_broadcast_or_salted(facts, lookup, "key")
    salted_df = join_broadcast_or_salted(facts, lookup, "key", max_rows=1_000)
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df, capsys)
    assert "Broadcast" not in get_physical_plan(salted_df, capsys)
    assert collect_by_key(broadcast_df, "row_id", "value") == collect_by_key(
        salted_df, "row_id", "value"
    )


def test_filter_by_increment_keys_does_not_shuffle_stored_table(facts, lookup, capsys):
    affected_df = filter_by_increment_keys(lookup, facts.filter("row_id < 12"), "key")
    assert "hashpartitioning" not in get_physical_plan(affected_df, capsys)
    assert collect_by_key(affected_df, "key", "value") == {
        "key 0": 0,
        "key 4": 4,
        "key 10": 10,
    }


def test_bloom_filter_keeps_all_matches_with_few_false_positives(facts, lookup, capsys):
    filtered_df = apply_bloom_filter(lookup, facts, "key", 6_000)
    assert not any(
        keyword in get_physical_plan(filtered_df, capsys)
        for keyword in ("hashpartitioning", "Broadcast")
    )
    retained_rows = set(filtered_df.collect())
    matching_rows = set(lookup.join(facts, "key", "left_semi").collect())
    assert matching_rows <= retained_rows
    assert len(retained_rows - matching_rows) < 0.05 * (
        lookup.count() - len(matching_rows)
    )


def test_bloom_filter_is_skipped_for_too_many_keys_or_mismatched_types(facts, lookup):
    assert apply_bloom_filter(lookup, facts, "key", 10**9) is lookup
    assert (
        apply_bloom_filter(
            lookup, facts.selectExpr("int(row_id) AS value"), "value", 6_000
        )
        is lookup
    )


@pytest.mark.parametrize("entries", [0, 3, MAX_INLINE_ENTRIES + 1])
def test_with_lookup_maps_keys_for_any_lookup_size(spark, facts, entries):
    mapping = {f"key {i}": i for i in range(entries)}
    expected = {row.row_id: mapping.get(row.key) for row in facts.collect()}
    for lookup_source in (
        mapping,
        as_lookup(
            create_small_dataframe(spark, mapping.items(), "word string, number int")
        ),
    ):
        assert (
            collect_by_key(
                with_lookup(facts, "found", "key", lookup_source, "int"),
                "row_id",
                "found",
            )
            == expected
        )


def test_keep_first_per_key_uses_partial_aggregation_and_keeps_rows_intact(
    spark, capsys
):
    df = create_small_dataframe(
        spark,
        [("a", 3, "x"), ("a", 1, None), ("b", 2, "y")],
        "key string, place int, value string",
    )
    deduplicated_df = keep_first_per_key(
        df.repartition(3), "key", ["place"], copies="count(*)"
    )
    assert collect_by_key(deduplicated_df, "key", "place", "value", "copies") == {
        "a": (1, None, 2),
        "b": (2, "y", 1),
    }
    assert "partial_min_by" in get_physical_plan(deduplicated_df, capsys)


def test_running_totals_across_range_partitions_match_cumulative_sum(spark):
    rng = random.Random(3)
    groups = {
        name: [rng.randrange(9) for _ in range(size)]
        for name, size in (("hot", 2_000), (None, 3))
    }
    rows = [
        (f"{name} {position}", name, position, n)
        for name, values in groups.items()
        for position, n in enumerate(values)
    ]
    rng.shuffle(rows)
    totals = with_running_totals(
        create_small_dataframe(spark, rows, "id string, name string, place int, n int"),
        ["name"],
        "place",
        ["n"],
    )
    assert collect_by_key(totals, "id", "n_so_far", "n_total") == {
        f"{name} {position}": (running_total, sum(values))
        for name, values in groups.items()
        for position, running_total in enumerate(itertools.accumulate(values))
    }
    assert totals.filter("name = 'hot'").select(RANGE_COLUMN).distinct().count() == 8
