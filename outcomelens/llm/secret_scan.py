"""Detect credentials in documents.

Fixed patterns match long assigned values, access keys and hexadecimal keys. In addition, every value
that appears in a credential context is scored by ``guess_cost``. Hard-to-guess values are reported
as secrets; placeholders and plain words such as "changeme" or "required" are not.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from outcomelens.functions.sql import string, with_columns
from outcomelens.llm.batches import with_text_columns
from outcomelens.llm.guess_cost import SEGMENT_BITS, GuessCostEstimator

PATTERN_KINDS = ("assign", "access", "hex")
GUESSED_KIND = "password"
MIN_GUESS_BITS = 32.0

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_SECRET_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    _IGNORE_CASE_FLAGS,
)
_MIN_ASSIGNED_CHARS = 12
_AWS_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")

_CREDENTIAL = "(?:pass(?:word|wd|phrase|code|wort)|pwd|secret|token|credential|(?:api|access|private)[_-]?key)"
# A plain word in the middle or at the end of a sentence.
_PROSE = r"(?-i:[a-z]+)(?:[.,!?](?:\s|$)| [a-z]+[ .,])"
# Contexts where credentials appear: quoted or unquoted assignments, sentences, CLI options, URLs and auth headers.
_CREDENTIAL_CONTEXTS = re.compile(
    rf"""{_CREDENTIAL}(?:[_-]?key)?["']?[ \t]*(?:=>|[:=])[ \t]*"""
    rf"""(?:"([^"\n]+)"|'([^'\n]+)'|(?!{_PROSE})([^\s"',;]+))"""
    rf"""|pass(?:word|phrase|code) is:? ["']?(?!{_PROSE})([^\s"',;]+)"""
    rf"""|--{_CREDENTIAL} +([^\s"'-][^\s"']*)"""
    r"""|://[^\s/:@]+:([^\s/@]+)@"""
    r"""|authorization: *(?:bearer|basic) +([^\s"',;]+)""",
    _IGNORE_CASE_FLAGS,
)
# Values that only reference a secret: variables, template placeholders, function calls and lookups.
_VARIABLE_REFERENCE = re.compile(
    r"\$[A-Z_]+|\$[{(].*|\{\{.*|<[^>]*>?|%\w+%|[a-z_.]+[(\[][\w.]*[)\]]?"
)
# Texts that do not match this prefilter cannot contain a finding, so they skip the Python scan.
_PREFILTER_PATTERN = f"(?i:{_CREDENTIAL}|authorization:)|AKIA|{_HEX.pattern}|://[^ /]*@"
_RESULT_SCHEMA = "secrets array<struct<kind:string,start:long,end:long,guess_bits:double,patterns:array<string>>>"


def with_secrets(
    documents: DataFrame,
    estimator: GuessCostEstimator | None = None,
    min_guess_bits: float = MIN_GUESS_BITS,
) -> DataFrame:
    """Scan the full ``text`` and add the findings as a ``secrets`` column, without a shuffle.

    Each finding has a kind and start and end (exclusive) offsets in code points. Findings are sorted by
    start, then by kind: 'assign', 'access', 'hex', 'password'. A 'password' finding is a value in a
    credential context with a guess cost of at least ``min_guess_bits``; it includes that cost and the
    patterns of its minimum-cost segmentation. Findings of different kinds may overlap. Null or empty text
    has no findings, duplicate rows get identical results, and an existing ``secrets`` column is replaced.
    """
    estimator = estimator or GuessCostEstimator()

    def scan_batch(texts: pa.Array) -> list[list]:
        findings_by_row = [[] for _ in range(len(texts))]
        binary_texts = texts.cast(pa.large_binary())
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(binary_texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = binary_texts[row_index].as_py().decode(errors="replace")
            findings = [
                *_find_secrets_by_pattern(text),
                *_find_secrets_by_guess_cost(text, estimator, min_guess_bits),
            ]
            findings_by_row[row_index] = sorted(
                findings, key=lambda finding: finding["start"]
            )
        return [findings_by_row]

    return with_text_columns(documents, scan_batch, _RESULT_SCHEMA)


def redact_secrets(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each span of ``text`` covered by ``secrets`` with ``mask``, merging overlapping spans."""
    preceding_text = "substr(text, done.place + 1, secret.start - done.place)"
    masked_chunk = (
        f"IF(secret.start < done.place, '', {preceding_text} || {string(mask)})"
    )
    merge = f"struct(done.text || {masked_chunk} AS text, greatest(done.place, secret.end) AS place)"
    finish = "done -> done.text || substr(text, done.place + 1)"
    masked_text = f"aggregate(secrets, struct('' AS text, 0L AS place), (done, secret) -> {merge}, {finish})"
    return with_columns(scanned, text=masked_text)


def _find_secrets_by_pattern(text: str) -> Iterator[dict]:
    assignments = (
        match
        for match in _SECRET_ASSIGNMENT.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_CHARS
    )
    for kind, matches in zip(
        PATTERN_KINDS,
        (assignments, _AWS_ACCESS_KEY.finditer(text), _HEX.finditer(text)),
    ):
        yield from (
            {"kind": kind, "start": match.start(), "end": match.end()}
            for match in matches
        )


def _find_secrets_by_guess_cost(
    text: str, estimator: GuessCostEstimator, min_guess_bits: float
) -> Iterator[dict]:
    for match in _CREDENTIAL_CONTEXTS.finditer(text):
        start, end = match.span(match.lastindex)
        if _VARIABLE_REFERENCE.fullmatch(text, start, end):
            continue
        segments = estimator.cheapest(text[start:end])
        bits = sum(segment.bits + SEGMENT_BITS for segment in segments)
        if bits >= min_guess_bits:
            patterns = [segment.pattern for segment in segments]
            yield {
                "kind": GUESSED_KIND,
                "start": start,
                "end": end,
                "guess_bits": bits,
                "patterns": patterns,
            }
