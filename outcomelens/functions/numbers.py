"""Parse numbers and dates from untrusted text. These expressions never raise, even in ANSI mode."""

from outcomelens.functions.sql import double, string
from outcomelens.functions.text import trim_whitespace

INFINITY = "double('inf')"

# Spark's casts also accept '12f', '1d', 'nan' and a bare year, so the format is validated first.
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_YEAR_FIRST_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_FIRST_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def is_finite(number: str) -> str:
    """Return false for infinities and for NaN, which Spark sorts above infinity."""
    return f"abs({number}) < {INFINITY}"


def finite_or_null(number: str) -> str:
    """Return the number as a double, or null if it is NaN or infinite."""
    value = f"double({number})"
    return f"CASE WHEN {is_finite(value)} THEN {value} END"


def finite_or(number: str, default: str) -> str:
    """Return the number, or ``default`` if it is null, NaN or infinite."""
    return f"coalesce({finite_or_null(number)}, {default})"


def parse_number(text: str) -> str:
    """Parse decimal or scientific notation as a finite double; return null for anything else."""
    trimmed = trim_whitespace(text)
    value = f"try_cast({trimmed} AS DOUBLE)"
    return f"CASE WHEN {trimmed} RLIKE {string(_NUMBER)} AND {is_finite(value)} THEN {value} END"


def parse_year(text: str) -> str:
    """Extract the year from a valid YYYY-MM-DD or M/D/YYYY date; return null for anything else."""
    trimmed = trim_whitespace(text)
    month_first = string(_MONTH_FIRST_DATE)
    return f"""year(try_cast(CASE
        WHEN {trimmed} RLIKE {string(_YEAR_FIRST_DATE)} THEN {trimmed}
        WHEN {trimmed} RLIKE {month_first} THEN regexp_replace({trimmed}, {month_first}, '$3-$1-$2')
    END AS DATE))"""


def ratio_or_null(numerator: str, denominator: str) -> str:
    """Return the ratio if the denominator is positive, otherwise null."""
    return f"CASE WHEN ({denominator}) > 0 THEN ({numerator}) / ({denominator}) END"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if an operand is null or the denominator is not positive."""
    return f"coalesce({ratio_or_null(numerator, denominator)}, 0D)"


def format_integer(number: str) -> str:
    """Truncate the number toward zero and format it without scientific notation; return 'unknown' if null."""
    # Casting and formatting round a double to 17 digits, so values beyond BIGINT are rebuilt from two exact parts.
    base = double(2**62)
    high = f"try_cast({number} / {base} AS BIGINT)"
    low = f"try_cast({number} % {base} AS BIGINT)"
    return f"""CASE
        WHEN {number} IS NULL THEN 'unknown'
        WHEN abs({number}) < {base} THEN string(try_cast({number} AS BIGINT))
        WHEN abs({number}) < {base} * {base} THEN string({high} * {2**62}BD + {low})
        ELSE format_string('%.0f', {number})
    END"""
