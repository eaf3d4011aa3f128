"""Tests comparing the Jaccard similarity join with a brute-force all-pairs comparison."""

import random

import pytest

from outcomelens.llm import shingles
from outcomelens.llm.components import connected_components
from outcomelens.llm.jaccard_join import JaccardJoin, min_cost_size_threshold
from outcomelens.operators import joins
from outcomelens.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_by_key, simulate_executor_loss


def generate_text_variants() -> list[str | None]:
    """Generate texts above and below any similarity threshold: edits, edit chains, prefixes and tiny-vocabulary texts."""
    rng, texts = random.Random(2), []
    for length in (12, 22, 45, 150):
        edited = base = generate_text(length, length)
        for n in range(9):
            edited = replace_random_words(edited, n, 1)
            texts += [
                edited,
                replace_random_words(base, 50 + n, n // 2),
                " ".join(base.split()[: length - n]),
            ]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(1, 30))) for _ in range(70)]
    return texts + [texts[0].upper(), "X", *EDGE_CASE_TEXTS[:6], *EDGE_CASE_TEXTS[:3]]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(2, 0.6, size_boundary=20, tile_rows=4, block_bytes=4_000),
    ],
    ids=["by_cost", "split_and_tiled"],
)
def test_components_match_brute_force(spark, join):
    shingle_sets = {
        n: brute_force.build_shingle_set(text, join.width)
        for n, text in enumerate(generate_text_variants())
    }
    expected = brute_force.components(
        shingle_sets, brute_force.find_similar_pairs(shingle_sets, join.threshold)
    )
    components_df = join.components(documents(spark, generate_text_variants()))
    simulate_executor_loss(spark)
    assert collect_by_key(components_df, "doc_id", "n_shingles", "component_id") == {
        n: (len(shingle_sets[n]), expected[n]) for n in shingle_sets
    }


@pytest.mark.parametrize("size_boundary", [0, 19, 1_000])
def test_finds_all_similar_pairs_for_any_size_boundary(
    spark, monkeypatch, size_boundary
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    shingle_sets = {
        n: brute_force.build_shingle_set(text, 3)
        for n, text in enumerate(generate_text_variants())
    }
    first_id_by_set = {
        shingle_set: n for n, shingle_set in reversed(shingle_sets.items())
    }
    edges_df, members_df = JaccardJoin(3, 0.7, size_boundary, tile_rows=8).links(
        documents(spark, generate_text_variants())
    )
    expected = brute_force.find_similar_pairs(
        {n: shingle_set for shingle_set, n in first_id_by_set.items()}, 0.7
    )
    assert sorted(map(tuple, edges_df.collect())) == sorted(
        (*pair, *sizes) for pair, sizes in expected.items()
    )
    assert collect_by_key(members_df, "doc_id", "set_id") == {
        n: first_id_by_set[shingle_sets[n]] if shingle_sets[n] else n
        for n in shingle_sets
    }


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    candidate_counts = []
    original_verify = JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda *args: candidate_counts.append(args[1].count())
        or original_verify(*args),
    )
    texts = [replace_random_words(generate_text(1, 200), n, 2) for n in range(500)] + [
        generate_text(1, 200)
    ] * 300
    assert {
        row.component_id
        for row in JaccardJoin(3, 0.9).components(documents(spark, texts)).collect()
    } == {0}
    assert sum(candidate_counts) < 2_000


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1)
    long_text = EDGE_CASE_TEXTS[-1]
    expected = [
        (3, text),
        (7, generate_text(2)),
        (None, text),
        (8, None),
        (9, None),
        (10, long_text),
    ]
    duplicates = [
        (5, replace_random_words(text, 1, 1)),
        (3, text),
        (7, "zz sorts later"),
        (11, replace_random_words(long_text, 1, 900)),
    ]
    docs_df = create_small_dataframe(
        spark, [(*row, None, None) for row in duplicates + expected], DOCUMENTS_SCHEMA
    )
    assert sorted(
        (row[:2] for row in JaccardJoin().deduplicated(docs_df).collect()), key=str
    ) == sorted(expected, key=str)


def test_hot_key_is_preaggregated_to_one_row(spark):
    rows = [(1, "a b c"), (2, "d e f"), (2, "x y z")] + [
        (7, "z z z"),
        (7, "a b c"),
    ] * 2_000
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).coalesce(3)
    assert shingles._preaggregate_hot_keys(docs_df, 8).count() == 4
    actual = collect_by_key(
        JaccardJoin().components(docs_df), "doc_id", "component_id", "n_rows"
    )
    assert actual == {1: (1, 1), 2: (2, 2), 7: (1, 4_000)}


def test_block_size_scales_with_sqrt_of_corpus_size_within_bounds():
    sizes = [
        shingles.choose_block_bytes(total_bytes)
        for total_bytes in (0, 10**11, 10**12, 4 * 10**12, 10**15)
    ]
    assert sizes == [4 << 20, 4 << 20, 10**7, 2 * 10**7, 64 << 20]


def test_connected_components_maps_long_paths_and_hubs_to_roots(spark):
    path = random.Random(3).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (5_000, 5_000),
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_small_dataframe(spark, edges, "left_id bigint, right_id bigint")
    )
    assert collect_by_key(components_df, "id", "component") == {
        node: root for node, root in expected.items() if node != root
    }


def test_size_threshold_minimizes_total_cost():
    assert (
        min_cost_size_threshold([(40, 90, 10), (10, 1, 9), (20, 6, 5), (30, 4, 7)])
        == 30
    )
    assert min_cost_size_threshold([(10, 2, 1)]) == min_cost_size_threshold([]) == 0
    with pytest.raises(ValueError, match="above 0.5"):
        JaccardJoin(threshold=0.5)
