"""Strict, type-aware parsing of the top-level fields of JSON records.

Fields are parsed as variants, which distinguish a missing key from a JSON null and the number 5
from the string "5".
"""

from collections.abc import Iterable

from outcomelens.functions.numbers import finite_or_null, parse_number
from outcomelens.functions.sql import identifier, string

_IS_STRING = "schema_of_variant(field) = 'STRING'"
_STRICT = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"""


def parse_envelope(payload: str, fields: Iterable[str]) -> str:
    """Parse a payload once, for use with ``is_single_object`` and ``get_field``.

    ``from_json`` stops at the end of the first value and would accept ``{} junk``. The payload
    is therefore wrapped in an envelope that ends with its checksum, which the parser reaches
    only by reading the whole payload.
    """
    fields_ddl = ", ".join(f"{identifier(field)}: variant" for field in fields)
    schema = f"records array<struct<{fields_ddl}>>, checksum bigint, corrupt string"
    envelope = f"""concat('{{"records":[', {payload}, '],"checksum":', string(xxhash64({payload})), '}}')"""
    return f"from_json({envelope}, {string(schema)}, {_STRICT})"


def is_single_object(envelope: str, payload: str) -> str:
    """Check whether the payload is exactly one complete JSON object."""
    return f"""coalesce(
        {envelope}.corrupt IS NULL AND {envelope}.checksum = xxhash64({payload})
        AND size({envelope}.records) = 1 AND get({envelope}.records, 0) IS NOT NULL, false)"""


def get_field(envelope: str, field: str) -> str:
    """Return a field as a variant, or null if the key is missing."""
    return f"get({envelope}.records, 0).{identifier(field)}"


def extract_strings(variants: str) -> str:
    """Extract the JSON string from each variant in an array; other types become null."""
    return f"transform({variants}, field -> IF({_IS_STRING}, try_cast(field AS STRING), NULL))"


def extract_numbers(variants: str) -> str:
    """Cast a variant array's numbers, booleans (1 or 0) and numeric strings to finite doubles; others become null."""
    number_expr = f"IF({_IS_STRING}, {parse_number('try_cast(field AS STRING)')}, try_cast(field AS DOUBLE))"
    return f"transform(transform({variants}, field -> {number_expr}), number -> {finite_or_null('number')})"


def as_json_value(json_text: str) -> str:
    """Parse JSON text into a variant so it serializes as a JSON value. Unparseable text stays a string."""
    return f"coalesce(try_parse_json({json_text}), CAST({json_text} AS variant))"
