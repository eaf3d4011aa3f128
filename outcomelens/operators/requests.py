"""Parse the JSON payloads of scoring requests into typed fields and report field quality."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from outcomelens.functions.json_fields import (
    get_field,
    is_single_object,
    extract_numbers,
    parse_envelope,
    extract_strings,
)
from outcomelens.functions.json_reparse import REPARSED_TYPE, reparse
from outcomelens.functions.numbers import ratio_or_null, parse_number
from outcomelens.functions.sql import (
    aggregate,
    identifier,
    string_literals,
    with_columns,
    with_column_evaluated_once,
)
from outcomelens.functions.text import concat_texts
from outcomelens.schema import (
    BASELINE_NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    COMPANY_FIELDS,
    NUMERIC_COLUMNS,
    STORED_NAMES,
    TEXT_COLUMNS,
)

_FIELD_STATES = ("absent", "null", "readable", "unreadable")


def parse_request_fields(
    requests: DataFrame,
    numbers: Iterable[str] = (),
    texts: Iterable[str] = (),
    *,
    echoed: Sequence[str] = (),
    stored_names: bool = False,
) -> DataFrame:
    """Parse each payload once and return the named fields, with null for missing or unparseable values.

    ``is_valid`` flags payloads that are JSON objects; all others are kept in ``rejected_payload``.
    The ``as_sent`` struct holds the JSON text of the ``echoed`` fields, whether or not they parse.
    Keys are case-sensitive; ``stored_names`` expects ``has_roundA`` instead of ``has_rounda``.
    Supports streaming. Duplicates are kept so callers can deduplicate later, when rows are much smaller.
    """
    fields = {
        "numbers": list(dict.fromkeys(numbers)),
        "texts": list(dict.fromkeys(texts)),
        "sources": echoed,
    }
    columns = {
        kind: [
            f"get(typed.{kind}, {index}) AS {identifier(name)}"
            for index, name in enumerate(names)
        ]
        for kind, names in fields.items()
    }
    as_sent = [f"struct({', '.join(columns['sources'])}) AS as_sent"] if echoed else []
    return _with_typed_values(requests, **fields, stored_names=stored_names).selectExpr(
        "request_id",
        "requested_at",
        "is_valid",
        "rejected_payload",
        *columns["numbers"],
        *columns["texts"],
        *as_sent,
    )


def parse_valid_requests(
    requests: DataFrame,
    numbers: Iterable[str] = (),
    texts: Iterable[str] = (),
    *,
    stored_names: bool = False,
) -> DataFrame:
    """Parse the named fields of requests whose payload is a JSON object, and deduplicate the rows."""
    fields = parse_request_fields(requests, numbers, texts, stored_names=stored_names)
    return fields.filter("is_valid").drop("is_valid", "rejected_payload").distinct()


def build_serving_input(
    requests: DataFrame, *, stored_names: bool = False
) -> DataFrame:
    """Build deduplicated baseline model input, filling nulls with 0 or '' and concatenating the text fields."""
    fields = parse_request_fields(
        requests,
        BASELINE_NUMERIC_COLUMNS,
        (*CATEGORICAL_COLUMNS, *TEXT_COLUMNS),
        stored_names=stored_names,
    )
    feature_exprs = {
        **{column: f"coalesce({column}, 0D)" for column in BASELINE_NUMERIC_COLUMNS},
        **{column: f"coalesce({column}, '')" for column in CATEGORICAL_COLUMNS},
        "combined_text": concat_texts(TEXT_COLUMNS, collapse=False),
    }
    select_exprs = (
        f"IF(is_valid, {expr}, NULL) AS {name}" for name, expr in feature_exprs.items()
    )
    return fields.selectExpr(
        "request_id", "is_valid", *select_exprs, "rejected_payload"
    ).distinct()


def compute_field_quality(
    requests: DataFrame,
    fields: Sequence[str] = COMPANY_FIELDS,
    *,
    stored_names: bool = False,
) -> DataFrame:
    """Count the valid requests in which each field is absent, null, readable or unreadable."""
    numbers = [name for name in fields if name in NUMERIC_COLUMNS]
    texts = [name for name in fields if name not in NUMERIC_COLUMNS]
    valid_requests = _with_typed_values(
        requests, numbers, texts, numbers + texts, stored_names
    ).filter("is_valid")
    # One-letter state codes keep the deduplication shuffle small. The empty seed row keeps every field in the report.
    state_encoder = """(source, is_readable) -> CASE
        WHEN source IS NULL THEN 'a'
        WHEN source = 'null' THEN 'n'
        WHEN is_readable THEN 'r'
        ELSE 'u'
    END"""
    readable_flags = ", ".join(
        f"transform(typed.{kind}, value -> value IS NOT NULL)"
        for kind in ("numbers", "texts")
    )
    state_codes = f"array_join(zip_with(typed.sources, concat({readable_flags}), {state_encoder}), '')"
    states = valid_requests.selectExpr(
        "request_id", f"{state_codes} AS letters"
    ).distinct()
    seed = requests.sparkSession.range(0, 1, 1, 1).selectExpr("id", "''")
    field_names_expr = f"posexplode(array({string_literals(numbers + texts)})) AS (position, field_name)"
    exploded = states.union(seed).selectExpr("letters", field_names_expr)
    count_exprs = {
        f"{state}_count": f"count_if(letter = '{state[0]}')" for state in _FIELD_STATES
    }
    return aggregate(
        with_columns(exploded, letter="substr(letters, position + 1, 1)"),
        ["field_name"],
        **count_exprs,
        default_rate=ratio_or_null(
            "count_if(letter IN ('a', 'n', 'u'))", "count_if(letter != '')"
        ),
    )


def _with_typed_values(
    requests: DataFrame,
    numbers: Sequence[str],
    texts: Sequence[str],
    sources: Sequence[str],
    stored_names: bool,
) -> DataFrame:
    """Add a ``typed`` struct holding the given fields in ``numbers``, ``texts`` and JSON ``sources`` arrays.

    One SQL lambda extracts all fields of each type, because per-field expressions would generate code
    too large for the JVM to compile. Only payloads that Spark's parser rejects fall back to Python.
    """
    key_mapping = STORED_NAMES if stored_names else {}
    names = list(dict.fromkeys([*numbers, *texts, *sources]))
    json_keys = [key_mapping.get(name, name) for name in names]

    def build_variant_array(field_names: Sequence[str]) -> str:
        fields = ", ".join(
            get_field("envelope", key_mapping.get(name, name)) for name in field_names
        )
        return f"CAST(array({fields}) AS array<variant>)"

    def build_fallback_array(field_names: Sequence[str], value_expr: str) -> str:
        fields = ", ".join(f"reparsed[{names.index(name)}]" for name in field_names)
        return f"transform(CAST(array({fields}) AS {REPARSED_TYPE}), field -> {value_expr})"

    @arrow_udf(REPARSED_TYPE)
    def reparse_udf(payloads: pa.Array) -> pa.Array:
        return reparse(payloads, json_keys)

    native_struct = f"""struct(
        {extract_numbers(build_variant_array(numbers))} AS numbers,
        {extract_strings(build_variant_array(texts))} AS texts,
        transform({build_variant_array(sources)}, field -> to_json(field)) AS sources)"""
    parsed_number = parse_number("coalesce(field.text, field.source)")
    number_expr = f"CASE field.source WHEN 'true' THEN 1D WHEN 'false' THEN 0D ELSE {parsed_number} END"
    fallback_struct = f"""struct(
        {build_fallback_array(numbers, number_expr)} AS numbers,
        {build_fallback_array(texts, "field.text")} AS texts,
        {build_fallback_array(sources, "field.source")} AS sources)"""

    parsed = with_column_evaluated_once(
        requests, "envelope", parse_envelope("payload", json_keys)
    )
    extracted = with_column_evaluated_once(
        parsed,
        "typed",
        f"IF({is_single_object('envelope', 'payload')}, {native_struct}, NULL)",
    )
    fallback_input = extracted.selectExpr(
        "request_id",
        "requested_at",
        "typed",
        "IF(typed IS NULL, payload, NULL) AS payload",
    )
    reparsed = fallback_input.withColumn("reparsed", reparse_udf("payload"))
    return with_column_evaluated_once(
        reparsed, "either", f"IF(reparsed IS NULL, typed, {fallback_struct})"
    ).selectExpr(
        "request_id",
        "requested_at",
        "either IS NOT NULL AS is_valid",
        "IF(either IS NULL, payload, NULL) AS rejected_payload",
        "either AS typed",
    )
