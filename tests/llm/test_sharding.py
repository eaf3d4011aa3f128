"""Tests comparing minimax sharding with an exhaustive search over split points."""

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outcomelens.llm import sharding
from outcomelens.llm.sharding import with_shards, write_shards
from tests.llm.brute_force import compute_min_shard_capacity
from tests.llm.made_up import documents
from tests.support import collect_by_key, get_physical_plan


@settings(deadline=None, database=None)
@given(
    sizes=st.lists(st.integers(1, 9) | st.integers(1, 500), min_size=1, max_size=14),
    shards=st.integers(1, 7),
)
def test_histogram_boundaries_minimize_max_shard_size(sizes, shards):
    histogram = sharding._RangeHistogram(
        [sharding._KeyRange(key, key, size) for key, size in enumerate(sizes)]
    )
    boundaries = [0, *histogram.cuts(shards), sum(sizes)]
    assert (
        len(boundaries) == shards + 1
        and boundaries == sorted(boundaries)
        and set(boundaries) <= set(histogram.edges)
    )
    assert max(
        end - start for start, end in zip(boundaries, boundaries[1:])
    ) == compute_min_shard_capacity(sizes, shards)


@pytest.mark.parametrize(
    ("shards", "outline_ranges", "copies"), [(5, 4, 3), (7, 8_192, 400), (200, 64, 1)]
)
def test_shards_are_contiguous_minimize_max_size_and_colocate_duplicates(
    spark, capsys, shards, outline_ranges, copies
):
    rng = random.Random(shards)
    texts = (
        [f"{n}é" * rng.randrange(1, 40) for n in range(90)]
        + [None, None, ""]
        + ["hot"] * copies
    )
    sharded_df = with_shards(
        documents(spark, texts), shards, outline_ranges=outline_ranges
    )
    rows = sorted(
        sharded_df.selectExpr(
            "shard", "slot", "xxhash64(0L, text) AS key", "size", "doc_id"
        ).collect()
    )

    doc_sizes = [len((text or "").encode()) + 1 for text in texts]
    assert sorted((row.doc_id, row.size) for row in rows) == list(enumerate(doc_sizes))
    assert [row.key for row in rows] == sorted(row.key for row in rows)
    assert (
        len({(row.key, row.shard) for row in rows}) == len(set(texts))
        and rows[-1].shard < shards
    )
    shard_sizes = Counter()
    for shard, shard_rows in groupby(rows, lambda row: row.shard):
        for slot, row in enumerate(shard_rows):
            shard_sizes[shard] += row.size
            assert row.slot == slot
    group_sizes = [
        sum(row.size for row in group_rows)
        for _, group_rows in groupby(rows, lambda row: row.key)
    ]
    assert max(shard_sizes.values()) == (
        compute_min_shard_capacity(group_sizes, shards)
        if shards < len(group_sizes)
        else max(group_sizes)
    )
    assert "Python" not in get_physical_plan(sharded_df, capsys)


def test_written_shards_contain_all_rows(spark, output):
    summary_df = write_shards(
        with_shards(documents(spark, map(str, range(10, 22))), 3), output
    )
    assert collect_by_key(summary_df, "shard", "n_rows", "size") == dict.fromkeys(
        range(3), (4, 12)
    )
    assert spark.read.parquet(f"{output}/shard=2").count() == 4
