"""Check that holdouts, folds and samples are correctly sized, pseudo-random and independent of partitioning."""

import math
from collections import Counter

import pytest

from outcomelens.operators import splits
from outcomelens.plans.training import split_companies
from outcomelens.queries.explanation import explanation_sample
from outcomelens.queries.training import stable_holdout_split, stratified_holdout_split
from tests.support import collect_by_key, get_physical_plan


def companies(spark, num_survivors: int, num_failures: int):
    return spark.range(num_survivors + num_failures).selectExpr(
        "id AS profile_id", f"int(id >= {num_survivors}) AS true_label"
    )


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ((597, 326), 0.2, (120, 65)),
        ((100, 0), 0.07, (7, 0)),
        ((9, 1), 0.2, (2, 0)),
        ((0, 1), 0.2, (0, 1)),
        ((0, 0), 0.2, (0, 0)),
    ],
)
def test_stratified_holdout_has_exact_class_counts(spark, sizes, share, quotas):
    rows = splits.with_stratified_holdout(companies(spark, *sizes), share).collect()
    test_counts = Counter(row.true_label for row in rows if row.is_test)
    assert (len(rows), test_counts[0], test_counts[1]) == (sum(sizes), *quotas)


def test_multi_pass_holdout_selection_matches_full_sort(spark, monkeypatch, capsys):
    monkeypatch.setattr(splits, "_BITS_PER_PASS", 4)
    monkeypatch.setattr(splits, "_MAX_LISTED_DRAWS", 20)
    df = companies(spark, 20_000, 10_000)
    split_df = splits.with_stratified_holdout(df)
    rank_expr = (
        "row_number() OVER (PARTITION BY true_label ORDER BY xxhash64(42L, profile_id))"
    )
    expected_df = df.selectExpr(
        "profile_id", f"{rank_expr} <= IF(true_label = 0, 4000, 2000) AS is_test"
    )
    assert collect_by_key(split_df, "profile_id", "is_test") == collect_by_key(
        expected_df, "profile_id", "is_test"
    )
    assert "Exchange" not in get_physical_plan(split_df, capsys)


def test_holdout_depends_on_seed_but_not_partitioning(spark):
    def get_holdout_ids(df, seed):
        return {
            row.profile_id
            for row in splits.with_stratified_holdout(df, seed=seed)
            .where("is_test")
            .collect()
        }

    df = companies(spark, 300, 200)
    assert (
        get_holdout_ids(df.coalesce(1), 42)
        == get_holdout_ids(df.repartition(7), 42)
        != get_holdout_ids(df, 43)
    )


def test_fold_sizes_differ_by_at_most_one_within_a_class(spark):
    fold_sizes = Counter(
        (row.true_label, row.fold_no)
        for row in splits.with_folds(companies(spark, 1_003, 3)).collect()
    )
    assert sorted(fold_sizes[0, fold] for fold in range(5)) == [200, 200, 201, 201, 201]
    assert sorted(fold_sizes[1, fold] for fold in range(5)) == [0, 0, 1, 1, 1]


def test_stable_holdout_preserves_assignments_as_table_grows(spark):
    before = collect_by_key(
        splits.with_stable_holdout(companies(spark, 500, 500)), "profile_id", "is_test"
    )
    after = collect_by_key(
        splits.with_stable_holdout(companies(spark, 100, 4_900)),
        "profile_id",
        "is_test",
    )
    assert before.items() <= after.items()


@pytest.mark.parametrize("query", [stable_holdout_split, stratified_holdout_split])
def test_holdout_is_about_20_percent_of_each_class_and_id_range(spark, rough, query):
    split_pdf = query(spark, rough.location).toPandas()
    for group_key in (
        split_pdf.true_label,
        split_pdf.profile_id > split_pdf.profile_id.median(),
    ):
        for _, group in split_pdf.groupby(group_key):
            assert (
                abs(group.is_test.sum() - 0.2 * len(group))
                <= 1.6 * math.sqrt(len(group)) + 1
            )


def test_split_job_writes_train_and_test_partitions(spark, tiny, output):
    row_count = split_companies(
        spark, tiny.path("startup_profiles"), output, test_share=0.5
    ).table.count()
    train_df, test_df = (
        spark.read.parquet(f"{output}/companies/split={split}")
        for split in ("train", "test")
    )
    assert (train_df.count(), test_df.count()) == (
        row_count // 2,
        math.ceil(row_count / 2),
    )
    assert set(tiny.profiles().columns) <= set(test_df.columns)


def test_rejects_out_of_range_holdout_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.with_stable_holdout(companies(spark, 1, 1), 20)


def test_sample_is_uniform_and_indexed_in_id_order(spark, rough, tiny):
    sample = collect_by_key(
        explanation_sample(spark, rough.location), "row_index", "profile_id"
    )
    ids = [sample[index] for index in range(250)]
    assert ids == sorted(set(sample.values()))
    assert sample == collect_by_key(
        splits.uniform_sample(rough.profiles().repartition(5)),
        "row_index",
        "profile_id",
    )
    median_id = rough.profiles().selectExpr("median(profile_id)").first()[0]
    assert 100 <= sum(profile_id > median_id for profile_id in ids) <= 150
    assert explanation_sample(spark, tiny.location).count() == tiny.profiles().count()
