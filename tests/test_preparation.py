"""Tests for the preparation jobs on small CSV files with synthetic companies and malformed lines."""

import json
import math
from pathlib import Path

import pytest

from outcomelens.errors import MissingInputError, UnusableDataError
from outcomelens.operators.columns import canonicalize_columns
from outcomelens.operators.companies import (
    deduplicate_by_name,
    with_numeric_features,
    with_region,
)
from outcomelens.operators.labels import label_source, with_label
from outcomelens.plans.preparation import (
    ingest_exports,
    prepare_companies,
    prepare_exports,
)
from outcomelens.schema import MODEL_COLUMNS, NAME, TARGET
from outcomelens.sources.tables import read_table, create_small_dataframe
from outcomelens.vocabulary import STATE_REGIONS, STATUS_LABELS
from tests.support import collect_by_key, get_physical_plan

RAW_CSV = """,Name,Company Name,Market,State Code,Location,Status,Funding Round Code,Founded Year,Funding Total (USD),\
Funding Rounds,has_roundA,Description,name
0,Acme,x,web,CA,,paused,ipo,2010,1,1,0,,x
1, Acme ,x,web,,"Austin, TX", Closed ,seed,2016,1000.9,2,1,"It was ""closed""
for good",x
2,Acme,x,web,CA,,operating,seed,2010,1,1,0,,x
3,NA,x,,,Lyon,acquired,,20x0,"1,000",0,N/A,,x
4,,x,,,,operating,,,,,,,x
5,Tripod,x,games,NY,,operating,seed,2030,5,-1,1,,x
"""


def make_raw_df(spark, header: str, *rows):
    schema = ", ".join(
        ["row_id bigint", *(f"{name} string" for name in header.split())]
    )
    return canonicalize_columns(
        create_small_dataframe(
            spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema
        )
    )


def test_prepare_companies_builds_model_table_from_raw_csv(spark, tmp_path, output):
    source = tmp_path / "raw.csv"
    source.write_text(RAW_CSV)
    job = prepare_companies(spark, str(source), output)

    columns = (
        "sector",
        "stage",
        "region",
        "company_age_years",
        "funding_per_round_usd",
        "has_rounda",
        TARGET,
    )
    assert collect_by_key(job.table, NAME, *columns) == {
        "Acme": ("web", "seed", "southwest", 10.0, 500.45, 1.0, 1.0),
        "unknown": ("unknown", "unknown", "lyon", None, None, None, 0.0),
        "Tripod": ("games", "seed", "NY", -4.0, None, 1.0, 0.0),
    }
    assert collect_by_key(
        job.table, NAME, "description", "founder_bios", "recent_update"
    )["Acme"] == (
        "Startup Acme operates in web and is based in Austin, TX.",
        "The company has unknown relationships, unknown milestones, and 2 funding rounds.",
        "Founded in 2016, with total funding of 1000 USD and company age of 10 years.",
    )
    written_columns = spark.read.parquet(f"{output}/companies").columns
    assert [name.lower() for name in written_columns] == ["row_id", *MODEL_COLUMNS]
    assert len(MODEL_COLUMNS) == 40 and "has_roundA" in written_columns

    report = json.loads(Path(output, "report.json").read_text())
    assert report == job.report
    assert report["labels_before_filter"] == {
        "failed_count": 1,
        "survived_count": 4,
        "unlabelled_count": 1,
    }
    assert (report["duplicates_removed"], report["stage_dropped"]) == (2, False)
    assert [audit["words_found"] for audit in report["text_audit"]] == [["ipo"], [], []]
    assert (
        "milestones" in report["all_null_numeric_columns"]
        and "founded_year" not in report["all_null_numeric_columns"]
    )


def test_drops_stage_when_only_a_duplicate_row_leaks_the_outcome(spark, stored, output):
    raw_df = make_raw_df(
        spark,
        "name stage status",
        ("Acme", "seed", "closed"),
        ("Acme", " IPO", "ipo"),
        ("Bolt", "seed", "live"),
    )
    job = prepare_companies(spark, stored(raw_df), output)
    assert collect_by_key(job.table, NAME, "stage") == {"Acme": None, "Bolt": None}
    assert job.report["stage_dropped"]


def test_prepare_companies_raises_on_missing_input_or_labels(
    spark, stored, output, tmp_path
):
    with pytest.raises(MissingInputError):
        prepare_companies(spark, str(tmp_path / "absent.csv"), output)
    with pytest.raises(UnusableDataError, match="has a label"):
        prepare_companies(
            spark, stored(make_raw_df(spark, "name status", ("Acme", "paused"))), output
        )
    with pytest.raises(UnusableDataError, match="is_closed"):
        prepare_companies(spark, stored(make_raw_df(spark, "name", ("Acme",))), output)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("header", "rows", "labels"),
    [
        (
            f"status {TARGET}",
            [("closed", "0.0"), ("closed", None), ("closed", "2")],
            [0.0, None, None],
        ),
        (
            f"outcome status {TARGET}",
            [("live", "Shut Down", None), ("dead", None, None)],
            [1.0, None],
        ),
        ("closed is_closed", [("0", " 1 "), ("1", "yes")], [1.0, None]),
    ],
)
def test_label_uses_highest_priority_column(spark, header, rows, labels):
    df = make_raw_df(spark, header, *rows)
    assert collect_by_key(
        with_label(df, source=label_source(df)), "row_id", TARGET
    ) == dict(enumerate(labels))


def test_region_falls_back_to_location(spark):
    cases = {
        (" ca ", "Boston, MA"): ("ca", "state"),
        ("Unknown", "Boston, MA"): ("Unknown", "state"),
        ("unknown", "Boston,\tMA "): ("northeast", "location_state"),
        (None, "Salt Lake\N{NO-BREAK SPACE}UT"): ("west", "location_state"),
        ("", "Austin TX,"): ("austin tx,", "location_text"),
        (None, "Paris, near TX"): ("paris, near tx", "location_text"),
        (None, " \t"): ("unknown", "none"),
        (None, "UNKNOWN"): ("unknown", "none"),
    }
    resolved_df = with_region(make_raw_df(spark, "state location", *cases))
    assert collect_by_key(resolved_df, "row_id", "region", "region_source") == dict(
        enumerate(cases.values())
    )


def test_built_in_lookups_match_lookup_tables(tiny):
    assert tiny.lookups() == {
        "status_labels": STATUS_LABELS,
        "state_regions": STATE_REGIONS,
    }


def test_deduplication_optionally_keeps_all_rows_with_missing_names(spark):
    raw_df = make_raw_df(
        spark, "name", (None,), (" ",), ("Acme",), ("acme",), ("Acme ",)
    )
    assert set(collect_by_key(deduplicate_by_name(raw_df), "row_id", NAME)) == {0, 2, 3}
    assert set(
        collect_by_key(deduplicate_by_name(raw_df, keep_unknown=True), "row_id", NAME)
    ) == {0, 1, 2, 3}


def test_company_age_uses_as_of_year_and_prunes_unused_columns(spark, tiny, capsys):
    assert collect_by_key(
        with_numeric_features(make_raw_df(spark, "founded_year", ("2020",)), 2030),
        "row_id",
        "company_age_years",
    ) == {0: 10}
    plan = get_physical_plan(
        with_numeric_features(tiny.raw_companies()).select("company_age_years"), capsys
    )
    assert "ReadSchema: struct<founded_year:string>" in plan and "Exchange" not in plan


@pytest.fixture
def exports(tmp_path) -> str:
    contents = {
        "a": 'Name,Stage,Status,Team Size\nAcme,seed,closed,4\n"Bo""lt",seed,live\n\nbro"ken,seed,live\nx,y,z,1,2\n',
        "b": (
            "Failed within 24 months?,COMPANY_NAME,funding_round_code,outcome\n"
            "0,Acme,ipo,dead\n1,Cog,seed,live\n,Dyn,seed,live\n"
        ),
        "c": "name,market\nEel,web\n",
        "d": "name,is_closed\nFig,maybe\n",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_text(content)
    return str(tmp_path / "*.csv")


def test_each_export_is_parsed_with_its_own_header(spark, exports, output):
    job = prepare_exports(spark, exports, output)
    assert job.table.columns == ["file_id", "line_no", *MODEL_COLUMNS]
    assert collect_by_key(job.table, NAME, "file_id", "stage", "team_size", TARGET) == {
        "Acme": (1, "seed", 4.0, 1.0),
        'Bo"lt': (1, "seed", None, 0.0),
        "Cog": (2, None, None, 1.0),
    }
    problems = collect_by_key(
        spark.read.parquet(f"{output}/files"), "file_path", "problem"
    )
    assert {
        Path(path).stem: problem for path, problem in problems.items() if problem
    } == {
        "c": "no_label_source",
        "d": "no_labelled_record",
    }
    assert collect_by_key(
        spark.read.parquet(f"{output}/quarantine"), "line_no", "file_id"
    ) == {4: 1, 5: 1}
    assert (job.report["malformed_lines"], job.report["duplicates_removed"]) == (2, 1)


def test_ingest_writes_records_and_malformed_lines_to_separate_partitions(
    spark, exports, output
):
    ingest_exports(spark, exports, output)
    records_df = spark.read.parquet(f"{output}/lines/kind=record").filter("file_id = 1")
    assert collect_by_key(records_df, "line_no", "cells") == {
        1: ["Acme", "seed", "closed", "4"],
        2: ['Bo"lt', "seed", "live", None],
    }
    quarantine_df = spark.read.parquet(f"{output}/lines/kind=quarantine")
    assert collect_by_key(quarantine_df, "line_no", "line_text") == {
        4: 'bro"ken,seed,live',
        5: "x,y,z,1,2",
    }


def test_label_source_falls_back_to_status_when_target_is_all_nan(spark):
    df = create_small_dataframe(
        spark,
        [(1, "closed", math.nan)],
        f"row_id bigint, status string, {TARGET} double",
    )
    assert label_source(canonicalize_columns(df)) == "status"


def test_prepare_companies_quarantines_malformed_records_and_writes_csv(
    spark, tmp_path, output
):
    source = tmp_path / "raw.csv"
    source.write_bytes(b'name,status\r\nAcme,closed\r\n"Bolt,closed\n\nCog,live\n')
    job = prepare_companies(spark, str(source), output, to_csv=True)
    assert job.report["lines"] == {
        "header": 1,
        "record": 2,
        "blank": 1,
        "quarantined": 1,
    }
    assert collect_by_key(
        spark.read.parquet(f"{output}/quarantine"), "line_no", "text"
    ) == {2: '"Bolt,closed'}
    csv_df = read_table(spark, f"{output}/companies.csv")
    assert (csv_df.columns, collect_by_key(csv_df, NAME, TARGET)) == (
        list(MODEL_COLUMNS),
        {"Acme": 1, "Cog": 0},
    )
