"""Edge-case tests for scalar expressions. All input strings, including malformed ones, are synthetic."""

import csv
import itertools
import json
import math
import re
import sys

import numpy as np
import pyarrow as pa
import pytest

from outcomelens.functions import csv_fields, kernels, numbers, risk, sql, text, vectors
from outcomelens.operators.requests import compute_field_quality, parse_request_fields
from outcomelens.schema import SCORE_REQUESTS_SCHEMA
from outcomelens.sources.tables import create_small_dataframe
from tests.support import collect_by_key, evaluate, get_physical_plan

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"


def assert_expression_results(
    spark, expression: str, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, list(cases), data_type))) == cases
    )


def make_requests_df(spark, payloads):
    return create_small_dataframe(
        spark,
        [(request_id, None, payload) for request_id, payload in enumerate(payloads)],
        SCORE_REQUESTS_SCHEMA,
    )


@pytest.mark.parametrize(
    "value",
    ["it's", "back\\slash\\", "${spark.master}", "line\nbreak", "100%\\_", "🚀"],
)
def test_sql_literals_preserve_special_characters(spark, value):
    literals = (
        f"array({sql.string(value)}, {sql.constant([value], 'array<string>')}[0])"
    )
    assert evaluate(spark, literals, [""]) == [[value, value]]


def test_trim_removes_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    )
    zero_width = "\N{ZERO WIDTH SPACE}a"
    assert_expression_results(
        spark,
        text.trim_whitespace("v"),
        {f"{spaces}a b{spaces}": "a b", spaces: "", zero_width: zero_width, None: None},
    )
    assert_expression_results(spark, text.concat_texts(["v"]), {f"a{spaces}b": "a b"})


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    valid = {
        "12": 12.0,
        f"{NBSP}12\t": 12.0,
        "+1e3": 1000.0,
        ".5": 0.5,
        "5.": 5.0,
        "-2.5E-1": -0.25,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        " ",
        "1,250",
        "$4",
        "2.5M",
        "12f",
        "1d",
        "1_000",
        "0x1A",
        "True",
        "nan",
        "inf",
        "1e999",
        ".",
        "1 2",
        "١٢",
    ]
    assert_expression_results(
        spark, numbers.parse_number("v"), {**valid, **dict.fromkeys([*invalid, None])}
    )


def test_parse_year_accepts_only_valid_iso_and_us_dates(spark):
    valid = {"2008-02-29": 2008, "1/15/2007": 2007, f"{EM_SPACE}12/31/1999 ": 1999}
    invalid = [
        "2007-02-29",
        "13/40/2009",
        "2019",
        "0000-00-00",
        "2019-01-01 10:00",
        "1/2/19",
        "unknown",
        "",
        None,
    ]
    assert_expression_results(
        spark, numbers.parse_year("v"), {**valid, **dict.fromkeys(invalid)}
    )


def test_format_integer_truncates_and_avoids_scientific_notation(spark):
    cases = {
        2.9: "2",
        -2.9: "-2",
        -0.4: "0",
        1e7: "10000000",
        -1e30: str(int(-1e30)),
        1e40: "1" + "0" * 40,
        None: "unknown",
    }
    assert_expression_results(spark, numbers.format_integer("v"), cases, "double")


def test_name_keys_ignore_case_and_separators(spark):
    valid = {
        " Acme--Labs, Inc. ": "acme_labs_inc",
        "ÉCOLE_42": "école_42",
        "Жук Лаб": "жук_лаб",
        "Unknown 2": "unknown_2",
    }
    assert_expression_results(
        spark,
        text.name_key("v"),
        {**valid, **dict.fromkeys(["", " ?! ", "(UNKNOWN)", None])},
    )


def test_contains_any_matches_substrings_with_ascii_only_case_folding(spark):
    cases = {
        "a TRIPOD": True,
        "x\nBankrupt": True,
        "ban\N{KELVIN SIGN}rupt": False,
        "a.b": True,
        "axb": False,
        None: False,
    }
    assert_expression_results(
        spark, text.contains_any("v", ["ipo", "bankrupt", "a.b"]), cases
    )


def test_risk_band_lower_bounds_are_inclusive(spark):
    assert_expression_results(
        spark,
        risk.risk_band("v"),
        {0.3999999: "low", 0.4: "medium", 0.6999999: "medium", 0.7: "high"},
        "double",
    )
    assert_expression_results(
        spark, risk.probability("v"), {-1e9: 0.0, 0.0: 0.5, 1e9: 1.0}, "double"
    )


def test_vectors_are_padded_truncated_and_imputed(spark):
    inputs = [
        [1.0, 2.0, 3.0],
        [1.0],
        None,
        [],
        [1.0, 2.0, 3.0, math.nan],
        [None, 2.0, 3.0],
        [1.0, math.nan, 3.0],
        [-math.inf] * 3,
    ]
    expected = [
        [1, 2, 3],
        [1, 0, 0],
        [0, 0, 0],
        [0, 0, 0],
        [1, 2, 3],
        [0, 2, 3],
        [1, 0, 3],
        [0, 0, 0],
    ]
    assert (
        evaluate(spark, vectors.fill_missing_elements("v", 3), inputs, "array<float>")
        == expected
    )
    sliced = pa.array([[9.0], *inputs], pa.list_(pa.float32())).slice(1)
    assert kernels.filled(kernels.to_matrix(sliced, 3), 0.0).tolist() == expected


def test_top_k_indices_match_stable_sort():
    scores = np.random.default_rng(1).integers(0, 4, (200, 12)).astype(float)
    assert (
        kernels.top_k_indices(scores, 5)
        == np.argsort(-scores, axis=1, kind="stable")[:, :5]
    ).all()


def test_split_fields_matches_stdlib_csv_and_rejects_malformed_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    well_formed = re.compile(r'("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
    assert_expression_results(
        spark,
        csv_fields.split_fields("v"),
        {s: next(csv.reader([s])) if well_formed.fullmatch(s) else None for s in lines},
    )


def test_split_fields_does_not_truncate_long_lines(spark):
    line = ",".join(['"' + 'a""' * 50_000 + '"', *['"b"'] * 20_000])
    assert evaluate(spark, csv_fields.split_fields("v"), [line]) == [
        ['a"' * 50_000, *["b"] * 20_000]
    ]


def test_payload_must_be_single_complete_json_object(spark):
    valid = [
        "{}",
        ' {\n "a": [1, {"b": null}]\n} ',
        '{"extra": {"k": 1, "k": 2}}',
        '{"sector": {"k": 1, "k": 2}}',
    ]
    invalid = [
        None,
        "",
        "null",
        "42",
        "[]",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    parsed_df = parse_request_fields(
        make_requests_df(spark, valid + invalid), texts=["sector"]
    )
    expected = [(True, None)] * len(valid) + [(False, payload) for payload in invalid]
    assert collect_by_key(
        parsed_df, "request_id", "is_valid", "rejected_payload"
    ) == dict(enumerate(expected))


@pytest.mark.parametrize("extra", ["0", "9" * 1100], ids=["by_spark", "read_again"])
def test_json_fields_are_parsed_by_type(spark, extra):
    cases = {
        "2.5": (2.5, None),
        "1e999": (None, None),
        "true": (1.0, None),
        "false": (0.0, None),
        '"true"': (None, "true"),
        '" 3 "': (3.0, " 3 "),
        '""': (None, ""),
        json.dumps("é🚀"): (None, "é🚀"),
        **dict.fromkeys(["null", "[1]", '{"has_vc": 1}'], (None, None)),
    }
    payloads = [
        f'{{"has_vc": 7, "sector": "first", "has_vc": {v}, "sector": {v}, "Sector": {extra}}}'
        for v in cases
    ]
    parsed_df = parse_request_fields(
        make_requests_df(spark, payloads), ["has_vc"], ["sector"]
    )
    assert collect_by_key(parsed_df, "request_id", "has_vc", "sector") == dict(
        enumerate(cases.values())
    )


def test_deeply_nested_json_is_fully_validated(spark):
    nested_template = (
        '{"sector": "web", "extra": ' + "[" * 50_000 + "%s" + "]" * 50_000 + "}"
    )
    cases = {
        '{"a": "]"}': "web",
        "1 2": None,
        "NaN": None,
        "[": None,
        "]": None,
        "[}": None,
    }
    parsed_df = parse_request_fields(
        make_requests_df(spark, [nested_template % fragment for fragment in cases]),
        texts=["sector"],
    )
    expected = [(sector is not None, sector) for sector in cases.values()]
    assert collect_by_key(parsed_df, "request_id", "is_valid", "sector") == dict(
        enumerate(expected)
    )


def test_field_quality_distinguishes_absent_from_null_and_deduplicates_requests(spark):
    requests = make_requests_df(
        spark,
        ["{}", '{"has_vc": null}', '{"has_vc": "1"}', '{"has_vc": "yes"}', "broken"],
    )
    metric_columns = (
        "absent_count",
        "null_count",
        "readable_count",
        "unreadable_count",
        "default_rate",
    )
    assert collect_by_key(
        compute_field_quality(requests.union(requests), ["has_vc"]),
        "field_name",
        *metric_columns,
    ) == {"has_vc": (1, 1, 1, 1, 0.75)}
    assert collect_by_key(
        compute_field_quality(requests.limit(0), ["has_vc"]),
        "field_name",
        *metric_columns,
    ) == {"has_vc": (0, 0, 0, 0, None)}


def test_payload_is_parsed_once_when_filtering_on_parsed_fields(tiny, capsys):
    parsed_df = parse_request_fields(
        tiny.requests(), ["milestones"], ["sector"]
    ).filter("is_valid AND milestones > 1")
    assert get_physical_plan(parsed_df, capsys).count("from_json") == 1
