"""Regex-based CSV field parsing.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting. Column counts vary by
file and malformed records must be quarantined, so records are matched against a grammar instead.
"""

from outcomelens.functions.sql import string, string_literals
from outcomelens.vocabulary import NULL_MARKERS

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_STRICT_FIELD = rf'(?>"{_QUOTED_CONTENT}"|[^",]*+)'
_FIELD = rf'(?>"{_QUOTED_CONTENT}"|(?!")[^,]*+)'

_ENDS_IN_OPEN_QUOTE = rf'(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_OPENS_RECORD = rf"\A{_ENDS_IN_OPEN_QUOTE}"
_CLOSES_RECORD = rf'\A{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?\z'
_REOPENS_RECORD = rf'\A{_QUOTED_CONTENT}",{_ENDS_IN_OPEN_QUOTE}'


def split_fields(line: str, *, strict: bool = True) -> str:
    """Split a line into unquoted, untrimmed fields; return null if its quoting is malformed.

    Unless ``strict``, a quote inside an unquoted field, as in ``5" disk``, is treated as a literal character.
    """
    field_pattern = _STRICT_FIELD if strict else _FIELD
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE {string(rf"\A{field_pattern}(?:,{field_pattern})*+\z")} THEN transform(
            regexp_extract_all(concat({line}, ','), {string(f"({field_pattern}),")}, 1),
            field -> IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
    END"""


def multiline_quote_flags(line: str) -> dict[str, str]:
    """Return predicates for the roles a line can have in a multiline record.

    ``opens`` means the line ends inside quotes. For a line that starts inside quotes, ``closes`` means it
    ends the record, and ``reopens`` means it closes one quoted field and ends inside another.
    """
    patterns = {
        "opens": _OPENS_RECORD,
        "closes": _CLOSES_RECORD,
        "reopens": _REOPENS_RECORD,
    }
    return {
        flag: f"{line} RLIKE {string(pattern)}" for flag, pattern in patterns.items()
    }


def normalize_null(field: str) -> str:
    """Replace the field with null if it matches one of ``NULL_MARKERS``."""
    return f"IF(array_contains(array({string_literals(NULL_MARKERS)}), {field}), NULL, {field})"
