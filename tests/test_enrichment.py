"""Tests for merging, upserting and matching external records. All companies are fictional."""

import re
from collections import Counter

import pytest

from outcomelens.errors import UnusableDataError
from outcomelens.operators.external import estimate_duplicates, merge_company_records
from outcomelens.plans import enrichment
from outcomelens.queries.enrichment import approx_external_duplicates
from outcomelens.schema import NAME
from outcomelens.sources.inputs import read_external_records
from outcomelens.sources.tables import create_small_dataframe, write_table
from outcomelens.sources.versioned import VersionedTable
from tests.support import collect_by_key, get_physical_plan

RECORDS_SCHEMA = "record_id bigint, company_name string, funding_total_usd string"
STATE_COLUMNS = ("record_id", "record_count", "change_type")


@pytest.fixture
def deliver(spark, stored, output):
    def upsert(*rows):
        records = read_external_records(
            spark, stored(create_small_dataframe(spark, rows, RECORDS_SCHEMA))
        )
        return collect_by_key(
            enrichment.refresh_external_companies(spark, records, output).table,
            "name_key",
            *STATE_COLUMNS,
        )

    return upsert


def test_merges_and_matches_sources_with_different_schemas(spark, stored, output):
    registry_rows = [
        (1, "Acme Labs", "junk"),
        (2, "ACME-labs", "-5"),
        (2, "ACME-labs", "-5"),
        (3, "?!", "9"),
        (4, "Bolt", "7"),
    ]
    press_rows = [
        (5, "acme labs.", None, " web "),
        (6, "bolt", 7.0, "games"),
        (7, "Unknown", 1.0, "web"),
    ]
    source_paths = [
        stored(create_small_dataframe(spark, registry_rows, RECORDS_SCHEMA)),
        stored(
            create_small_dataframe(
                spark,
                press_rows,
                "record_id bigint, Name string, funding_total_usd double, category_code string",
            )
        ),
    ]
    merged = enrichment.merge_external_sources(spark, source_paths, f"{output}/merge")
    assert collect_by_key(
        merged.table, "name_key", "record_id", "record_count", "source_count"
    ) == {
        "acme_labs": (2, 3, 2),
        "bolt": (4, 2, 2),
    }
    assert merged.report == {"companies": 2, "merged_records": 5, "nameless_records": 2}

    names = ["Acme  Labs", "acme labs", "unknown", None]
    profiles_path = stored(
        create_small_dataframe(
            spark, enumerate(names), f"profile_id bigint, {NAME} string"
        )
    )
    enriched = enrichment.enrich_companies(
        spark, profiles_path, f"{output}/merge/companies", f"{output}/enrich"
    )
    assert collect_by_key(enriched.table, "profile_id", "record_id") == {
        0: 2,
        1: 2,
        2: None,
        3: None,
    }
    assert enriched.report == {"rows": 4, "matched": 2, "match_rate": 0.5}

    with pytest.raises(UnusableDataError, match="repeats a name key"):
        enrichment.enrich_companies(
            spark,
            profiles_path,
            stored(merged.table.union(merged.table)),
            f"{output}/doubled",
        )


def test_bloom_filter_drops_unmatched_records_before_shuffle(
    spark, tiny, output, monkeypatch, capsys
):
    plans = []

    def capture_plan_and_write(df, location):
        plans.append(get_physical_plan(df, capsys))
        return write_table(df, location)

    monkeypatch.setattr(enrichment, "write_table", capture_plan_and_write)
    enrichment.enrich_companies(
        spark, tiny.path("startup_profiles"), tiny.path("external_companies"), output
    )
    assert "might_contain" in plans[0].partition("partial_min_by")[2]


@pytest.mark.parametrize(
    "matches",
    [
        [
            (1, "ÉCOLE ж", 2),
            (1, "ÉCOLE ж", 2),
            (1, "Bolt", None),
            (None, "école-Ж!", 2),
            (2, None, None),
        ],
        [(1, None, None), (2, "", None), (3, "Unknown", None)],
        [],
    ],
    ids=["repeated and null ids", "no usable name", "no company"],
)
def test_enrichment_preserves_all_rows_in_edge_cases(spark, stored, output, matches):
    records = [
        (1, "école ж", None),
        *[(2, "École  Ж", "3")] * 2,
        (3, None, "9"),
        (4, "unknown", "9"),
        (5, "Cog", "1"),
    ]
    profiles_path = stored(
        create_small_dataframe(
            spark, [row[:2] for row in matches], f"profile_id bigint, {NAME} string"
        )
    )
    result = enrichment.enrich_companies(
        spark,
        profiles_path,
        stored(create_small_dataframe(spark, records, RECORDS_SCHEMA)),
        output,
    )
    assert Counter(
        map(tuple, result.table.select("profile_id", NAME, "record_id").collect())
    ) == Counter(matches)


def test_upsert_is_idempotent_and_handles_overlapping_batches(spark, deliver, output):
    deliver((1, "Acme", "5"), (2, "Bolt", "5"), (3, "Cog", None))
    second_batch = [
        (2, "Bolt", "5"),
        (4, "acme", "6"),
        (5, "bolt", "5"),
        (6, "Dyn", None),
    ]
    assert deliver(*second_batch) == {
        "acme": (4, 2, "updated"),
        "bolt": (2, 2, "unchanged"),
        "cog": (3, 1, "unchanged"),
        "dyn": (6, 1, "inserted"),
    }
    before = sorted(
        enrichment.read_external_companies(spark, f"{output}/companies").collect()
    )
    assert {state[2] for state in deliver(*second_batch).values()} == {"unchanged"}
    assert (
        sorted(
            enrichment.read_external_companies(spark, f"{output}/companies").collect()
        )
        == before
    )


def test_interrupted_upsert_leaves_table_intact_and_can_be_retried(
    spark, deliver, output, monkeypatch
):
    deliver((1, "Acme", "5"))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(VersionedTable, "upsert", raise_interrupted)
        deliver((2, "Acme", "6"))
    assert collect_by_key(
        enrichment.read_external_companies(spark, f"{output}/companies"),
        "name_key",
        "record_id",
    ) == {"acme": 1}
    assert deliver((2, "Acme", "6")) == {"acme": (2, 2, "updated")}


def test_company_in_multiple_sources_counts_once_in_total(spark):
    rows = [
        ("a", "Acme"),
        ("a", "Acme"),
        ("a", "Bolt"),
        ("b", "ACME!"),
        ("b", None),
        ("c", "unknown"),
        ("c", "--"),
    ]
    estimates = estimate_duplicates(
        create_small_dataframe(spark, rows, "source_name string, company_name string")
    )
    assert set(map(tuple, estimates.collect())) == {
        ("a", 3, 2, 1),
        ("b", 1, 1, 0),
        (None, 4, 2, 2),
    }


def test_duplicate_estimates_are_close_to_exact_counts(spark, rough):
    records = rough.external_records().toPandas()
    records["key"] = [
        re.sub(r"[\W_]+", "_", (name or "").lower()).strip("_")
        for name in records.company_name
    ]
    named_records = records[~records.key.isin(["", "unknown"])]
    groups = {None: named_records, **dict(list(named_records.groupby("source_name")))}
    estimates = collect_by_key(
        approx_external_duplicates(spark, rough.location),
        "source_name",
        "row_count",
        "company_estimate",
        "duplicate_estimate",
    )
    assert estimates.keys() == groups.keys()
    for source, (row_count, company_estimate, duplicate_estimate) in estimates.items():
        assert row_count == len(groups[source]) == company_estimate + duplicate_estimate
        assert company_estimate == pytest.approx(groups[source].key.nunique(), rel=0.03)
    assert [
        tuple(row)
        for row in estimate_duplicates(rough.external_records().limit(0)).collect()
    ] == [(None, 0, 0, 0)]


def test_merge_shuffles_once_to_deduplicate_and_once_to_group_by_company(
    spark, tiny, capsys
):
    records = spark.read.parquet(tiny.path("external_companies"))
    assert (
        get_physical_plan(merge_company_records(records), capsys).count("Exchange") == 2
    )
