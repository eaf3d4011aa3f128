"""Fallback parser for JSON payloads that Spark rejects. The module is pickled by value for executors.

Spark's parser also rejects some valid JSON: very long strings and numbers, very deep nesting and, in some
sessions, duplicate nested keys. This parser has no such limits.
"""

import json
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPARSED_TYPE = "array<struct<source:string,text:string>>"
_ARROW_TYPE = pa.list_(pa.struct({"source": pa.string(), "text": pa.string()}))
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def reparse(payloads: pa.Array, keys: Sequence[str]) -> pa.Array:
    """For each payload and key, return the value's JSON ``source`` and, for strings, its decoded ``text``.

    Both are null for a missing key, and the whole list is null unless the payload is a single JSON object.
    Nested arrays and objects are returned empty.
    """
    rows = [None] * len(payloads)
    for row_index in pc.indices_nonzero(payloads.is_valid()).to_pylist():
        record = _try_parse(
            payloads[row_index].as_buffer().to_pybytes().decode(errors="replace")
        )
        if isinstance(record, dict):
            rows[row_index] = [
                _described(record[key]) if key in record else {} for key in keys
            ]
    return pa.array(rows, _ARROW_TYPE)


def _try_parse(payload: str) -> object:
    try:
        try:
            return _load_json(payload)
        except RecursionError:
            return _load_json(_collapse_nested_values(payload))
    except ValueError:
        return None


def _load_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=reject_constant,
    )


def _collapse_nested_values(payload: str) -> str:
    """Validate each nested array or object, innermost first, and replace it with an empty one."""
    stack, offset = [[]], 0
    for token in _STRING_OR_BRACKET.finditer(payload):
        if token[0] in "[{":
            stack[-1].append(payload[offset : token.start()])
            stack.append([])
            offset = token.start()
        elif token[0] in "]}" and len(stack) > 2:
            nested_json = "".join(stack.pop()) + payload[offset : token.end()]
            _load_json(nested_json)
            stack[-1].append(nested_json[0] + nested_json[-1])
            offset = token.end()
    if len(stack) > 2:
        raise ValueError("A bracket is not closed")
    return "".join(fragment for level in stack for fragment in level) + payload[offset:]


def _described(value: object) -> dict[str, str]:
    if isinstance(value, _RawNumber):
        return {"source": str(value)}
    if isinstance(value, str):
        # An escaped lone surrogate cannot be encoded as UTF-8.
        return {
            "source": json.dumps(value),
            "text": value.encode(errors="replace").decode(),
        }
    return {
        "source": json.dumps(type(value)() if isinstance(value, list | dict) else value)
    }
