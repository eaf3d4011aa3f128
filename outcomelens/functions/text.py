"""Text cleaning, join key normalization and concatenation."""

import re
from collections.abc import Iterable

from outcomelens.functions.sql import string

# The Unicode whitespace characters, which ``(?U)\s`` also matches. SQL's default trim strips only spaces.
_CONTROL_SPACES = [*range(0x09, 0x0E), 0x85]
_SEPARATORS = [
    0x20,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _CONTROL_SPACES + _SEPARATORS))

NOT_ASCII_WORD = "[^a-z0-9]+"

_WHITE_SPACE_RUN = r"(?U)\s+"
_LAST_WORD = r"(?sU)\A(?:.*\s)?(\S*)\z"
_NAME_SEPARATORS = r"[^\p{L}\p{N}]+"
_PLACEHOLDER_NAME = r"\A[^\p{L}\p{N}]*+(?iu:unknown)?[^\p{L}\p{N}]*+\z"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {string(WHITE_SPACE)})"


def normalize_text(text: str) -> str:
    """Trim and lowercase the text for use as a lookup key."""
    return f"lower({trim_whitespace(text)})"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    return f"coalesce({trim_whitespace(text)} = '', true)"


def first_non_blank_or_unknown(*texts: str) -> str:
    """Return the first non-blank text, trimmed, or 'unknown' if all are blank."""
    candidates = ", ".join(f"nullif({trim_whitespace(text)}, '')" for text in texts)
    return f"coalesce({candidates}, 'unknown')"


def last_word(text: str) -> str:
    """Extract the text after the last whitespace character."""
    return f"regexp_extract({text}, {string(_LAST_WORD)}, 1)"


def normalize_header(text: str) -> str:
    """Convert a header to a column name: ' Funding Total (USD)' becomes 'funding_total_usd'."""
    return _slugify(text, NOT_ASCII_WORD)


def is_usable_name(name: str) -> str:
    """Check whether a company name contains a letter or digit and is not the placeholder 'unknown'."""
    return f"coalesce({name} NOT RLIKE {string(_PLACEHOLDER_NAME)}, false)"


def name_key(name: str) -> str:
    """Build a join key from a company name, ignoring case and separators; return null if the name is unusable."""
    return (
        f"CASE WHEN {is_usable_name(name)} THEN {_slugify(name, _NAME_SEPARATORS)} END"
    )


def concat_texts(
    texts: Iterable[str], *, collapse: bool = True, skip_nulls: bool = False
) -> str:
    """Concatenate the texts with spaces and trim the result, which is never null.

    Nulls are treated as empty strings unless ``skip_nulls`` is set. ``collapse`` replaces
    consecutive whitespace with a single space.
    """
    parts = texts if skip_nulls else (f"coalesce({text}, '')" for text in texts)
    joined = f"concat_ws({', '.join([string(' '), *parts])})"
    return trim_whitespace(
        f"regexp_replace({joined}, {string(_WHITE_SPACE_RUN)}, ' ')"
        if collapse
        else joined
    )


def tokens(text: str) -> str:
    """Tokenize the lowercased text into runs of a-z and 0-9."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), '[a-z0-9]+', 0)"


def contains_any(text: str, words: Iterable[str]) -> str:
    """Check whether the text contains any of the words as a substring, ignoring ASCII case."""
    # The substring check is a much faster prefilter; the regex then restricts case folding to ASCII.
    predicates = [
        f"contains(lower({text}), {string(w.lower())}) AND {text} RLIKE {string('(?i)' + re.escape(w))}"
        for w in words
    ]
    return f"coalesce({' OR '.join(predicates) or 'false'}, false)"


def _slugify(text: str, separator_pattern: str) -> str:
    return (
        f"btrim(regexp_replace(lower({text}), {string(separator_pattern)}, '_'), '_')"
    )
