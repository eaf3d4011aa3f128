"""Tests for reading and writing tables. The edge-case strings are synthetic."""

import csv
import itertools
import math
import random
import re
from pathlib import Path

import pytest

from outcomelens.errors import MissingColumnsError, MissingInputError, UnusableDataError
from outcomelens.functions.csv_fields import multiline_quote_flags
from outcomelens.plans.preparation import convert_table
from outcomelens.sources import csv_files, files, inputs
from outcomelens.sources.bucketed import BucketedTable
from outcomelens.sources.csv_files import CsvFiles
from outcomelens.sources.scratch import materialize
from outcomelens.sources.tables import read_table, create_small_dataframe, write_table
from outcomelens.sources.versioned import VersionedTable
from tests.support import collect_by_key, get_physical_plan


def test_csv_round_trips_edge_case_strings_and_doubles(spark, stored, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(' ,"\\\r\n#a\t', repeat=length)
    ]
    texts += [
        "NA",
        "null",
        "NaN",
        "é🚀",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "long\r\n" * 50_000,
        "",
        None,
    ]
    doubles = [
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    rows = [
        (profile_id, text, double, None)
        for profile_id, (text, double) in enumerate(
            zip(texts, itertools.cycle(doubles))
        )
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "profile_id bigint, description string, latitude double, team_size double",
    )

    round_trip_df = convert_table(spark, stored(df), str(tmp_path / "copy.csv")).table
    assert round_trip_df.dtypes == df.dtypes
    assert collect_by_key(round_trip_df, "profile_id", "description", "latitude") == {
        profile_id: (text or None, None if double is math.nan else double)
        for profile_id, text, double, _ in rows
    }


def test_read_table_reports_missing_path_and_all_missing_columns(
    spark, stored, tmp_path
):
    with pytest.raises(MissingInputError, match="nowhere.csv"):
        read_table(spark, str(tmp_path / "nowhere.csv"))
    with pytest.raises(MissingColumnsError) as exc_info:
        read_table(spark, stored(spark.range(1)), ["sector", "id", "stage"])
    assert exc_info.value.columns == ["sector", "stage"]


def test_write_table_overwrites_existing_table_but_not_unrelated_files(
    spark, output, tmp_path
):
    write_table(spark.range(5), output)
    assert write_table(spark.range(2), output).count() == 2
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert notes_path.read_text() == "keep me"


def test_write_table_rejects_overwriting_its_input(spark, tmp_path):
    path = str(tmp_path / "with space")
    df = write_table(spark.range(5), path)
    with pytest.raises(FileExistsError, match="is an input"):
        write_table(df.filter("id > 1"), path)
    assert df.count() == 5


def test_reads_typed_csv_with_crlf_line_endings_and_stored_flag_names(spark, tmp_path):
    path = tmp_path / "companies.csv"
    path.write_bytes(b'description,has_roundA\r\n"two\r\nlines",1.0\r\nplain,\r\n')
    assert collect_by_key(
        read_table(spark, str(path)), "description", "has_rounda"
    ) == {"two\r\nlines": 1.0, "plain": None}


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_lines_are_numbered_in_order_across_files_and_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    line_counts = {"a": 900, "b": 1, "c": 40}
    for name, line_count in line_counts.items():
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(line_count))
        )
    lines_df = inputs.read_export_lines(spark, str(tmp_path / "*.csv"))
    assert collect_by_key(lines_df, "line_text", "file_id", "line_no") == {
        f"{name} {line_no}": (file_id, line_no)
        for file_id, name in enumerate(line_counts, 1)
        for line_no in range(line_counts[name])
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("last_name", ['a "b", c', "line\nbreak"])
def test_csv_with_quoted_or_multiline_values_is_splittable(
    spark, tmp_path, configure, last_name, line_end
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    names = [*(f"company {i}" for i in range(300)), last_name]
    path = tmp_path / "companies.csv"
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("profile_id", "startup_name"), *enumerate(names)]
        )

    df = read_table(spark, str(path))
    assert collect_by_key(df, "profile_id", "startup_name") == dict(enumerate(names))
    assert df.rdd.getNumPartitions() > 1
    names_by_row_id = collect_by_key(
        inputs.read_raw_companies(spark, str(path)), "row_id", "startup_name"
    )
    assert [names_by_row_id[row_id] for row_id in sorted(names_by_row_id)] == names


@pytest.mark.parametrize("piece_lines", [1, 3, 50])
def test_finds_quoted_spans_across_chunks_without_whole_file_window(
    spark, monkeypatch, capsys, piece_lines
):
    monkeypatch.setattr(csv_files, "_PIECE_LINES", piece_lines, raising=False)
    # Synthetic lines with malformed and ambiguous quoting.
    values = random.Random(1).choices(
        ['1,"a', 'b",2', '"', '","', 'c","d', 'e,",",",f', "plain", '"g",3'], k=1500
    )
    rows = [(i, f"file {i // 400}", value) for i, value in enumerate(values)]
    lines_df = create_small_dataframe(
        spark, rows, "row_id bigint, file_path string, value string"
    ).coalesce(2)

    expected, span_start_by_path = [], {}
    quote_flags_df = lines_df.selectExpr(
        "row_id", "file_path", *multiline_quote_flags("value").values()
    )
    for row_id, path, opens, closes, reopens in sorted(quote_flags_df.collect()):
        if path in span_start_by_path and closes:
            expected.append((span_start_by_path.pop(path), row_id))
        elif opens and not (path in span_start_by_path and reopens):
            span_start_by_path[path] = row_id

    spans_df = csv_files._find_quoted_spans(lines_df)
    plan = get_physical_plan(spans_df, capsys)
    assert sorted(map(tuple, spans_df.collect())) == expected
    assert not re.search(r"windowspecdefinition\(file_path#\d+, row_id", plan)


# Each entry pairs raw CSV lines with the expected parsed fields; None marks a malformed record.
MESSY_CSV_LINES = [
    (b"1,crlf\r\n", ["1", "crlf"]),
    (b"2,lf\n", ["2", "lf"]),
    (b"   \r\n", []),
    (b'3,5" disk\n', ["3", '5" disk']),
    (b'4,"two\r\n\nbreaks"\r\n', ["4", "two\r\n\nbreaks"]),
    (b'5,size 7"\n', ["5", 'size 7"']),
    (b'6,"never closed\n', None),
    (b"7\n", ["7"]),
    (b'8,"a, b"\n', ["8", "a, b"]),
    (b'9,size 9"\n', ["9", 'size 9"']),
    (b"10,too,many\n", None),
    (b'"1\n1","\n"\n', ["1\n1", "\n"]),
    (b'12,"bad"quote\n', None),
    (b'13,"open to the end\n', None),
    (b"14,last\n", ["14", "last"]),
]


@pytest.mark.parametrize("split_bytes", ["128m", "90"])
def test_classifies_every_messy_csv_line_regardless_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.maxPartitionNum", "8")
    path = tmp_path / "untidy.csv"
    path.write_bytes(
        b"\xef\xbb\xbfn,text\r\n" + b"".join(lines for lines, _ in MESSY_CSV_LINES * 3)
    )
    parsed = CsvFiles.read(spark, str(path))
    assert parsed.header == ["n", "text"]
    assert [row.fields for row in sorted(parsed.records().collect())] == [
        f for _, f in MESSY_CSV_LINES if f
    ] * 3
    malformed_lines = [
        lines.decode().rstrip() for lines, fields in MESSY_CSV_LINES if fields is None
    ]
    assert [
        row.text for row in sorted(parsed.quarantined().collect())
    ] == malformed_lines * 3
    assert parsed.line_counts() == {
        "header": 1,
        "record": 42,
        "blank": 3,
        "quarantined": 12,
    }
    assert path.read_bytes().count(b"\n") == 58


def test_multiline_can_be_disabled_and_read_table_rejects_malformed_csv(
    spark, tmp_path
):
    path = tmp_path / "companies.csv"
    path.write_text('n,text\n1,"a\nb"\n2,"c\n')
    counts = CsvFiles.read(spark, str(path), multiline=False).line_counts()
    assert counts == {"header": 1, "record": 1, "blank": 0, "quarantined": 2}
    with pytest.raises(UnusableDataError, match="Line 4 of .*companies.csv"):
        read_table(spark, str(path))


def test_rejects_raw_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,status\nAcme,closed\n")
    (tmp_path / "b.csv").write_text("status,name\nclosed,Bolt\n")
    with pytest.raises(UnusableDataError, match="share one header"):
        inputs.read_raw_companies(spark, str(tmp_path / "*.csv"))


def test_read_requests_preserves_valid_ids_and_assigns_unique_negative_fallbacks(
    spark, tmp_path
):
    (tmp_path / "records.jsonl").write_text('{"id": 7}\n{"id": "x"}\n{"cut\n')
    payloads_by_id = collect_by_key(
        inputs.read_requests(spark, str(tmp_path / "records.jsonl"), id_field="id"),
        "request_id",
        "payload",
    )
    assert (
        payloads_by_id.pop(7) == '{"id": 7}'
        and len(payloads_by_id) == 2
        and max(payloads_by_id) < 0
    )


def test_upserts_keep_one_row_per_key_across_snapshots(spark, output):
    table = VersionedTable(spark, output, ["key"], snapshot_interval=3)
    expected = {}
    for version, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"a": 3, "c": None}, {"b": 4}, {}]
    ):
        table.upsert(
            version,
            create_small_dataframe(spark, changes.items(), "key string, value int"),
        )
        expected |= changes
        assert collect_by_key(table.read(), "key", "value") == expected
    assert collect_by_key(table.read(before=2), "key", "value") == {"a": 2, "b": 1}
    assert len(list(Path(output).glob("*-snapshot"))) == 2


def test_versioned_append_is_atomic_and_idempotent(spark, output):
    table = VersionedTable(spark, output)
    table.append(0, spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.append(
            1,
            spark.range(0, 4, 1, 1).selectExpr(
                "IF(id < 3, id, raise_error('stopped')) AS id"
            ),
        )
    assert (table.read().count(), table.next_version()) == (3, 1)
    for _ in range(2):
        table.append(1, spark.range(4))
    assert table.read().count() == 7


def test_appended_versions_are_compacted_and_read_without_full_directory_listing(
    spark, output, monkeypatch
):
    table = VersionedTable(spark, output, snapshot_interval=3)
    glob_patterns = []
    original_matching = files.matching
    table.append(0, spark.range(0, 1, 1, 1))
    monkeypatch.setattr(
        files,
        "matching",
        lambda spark, pattern: glob_patterns.append(pattern)
        or original_matching(spark, pattern),
    )
    for version in range(1, 13):
        table.append(version, spark.range(version, version + 1, 1, 1))
    expected_folders = [
        "000000000008-since-0",
        "000000000011-since-9",
        "000000000012-changes",
    ]
    assert table.live_folders() == expected_folders
    assert sorted(row.id for row in table.read().collect()) == list(range(13))
    assert not [
        pattern for pattern in glob_patterns if pattern.startswith(f"{output}/*")
    ]

    assert sorted(row.id for row in table.read(before=8).collect()) == list(range(8))
    files.write_bytes(spark, f"{output}/_live.json", b'[["cut off')
    assert table.live_folders() == expected_folders


def test_bucketed_table_prunes_partitions_and_is_reused_until_source_changes(
    spark, output, tmp_path, capsys
):
    def get_bucketed_table():
        return BucketedTable.of(
            read_table(spark, source_path), "key", output, bucket_rows=10
        )

    source_path = str(tmp_path / "source")
    write_table(
        spark.range(0, 50, 1, 1).selectExpr("string(id) AS key", "id AS value"),
        source_path,
    )
    initial_table = get_bucketed_table()
    matched_df = initial_table.rows_for(
        create_small_dataframe(spark, [("7",), ("7",)], "key string")
    )
    assert (initial_table.buckets, collect_by_key(matched_df, "key", "value")) == (
        5,
        {"7": 7},
    )
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(
        matched_df, capsys
    )
    assert sorted(get_bucketed_table().rows.inputFiles()) == sorted(
        initial_table.rows.inputFiles()
    )
    write_table(
        spark.range(0).selectExpr("string(id) AS key", "id AS value"), source_path
    )
    assert get_bucketed_table().rows.count() == 0
