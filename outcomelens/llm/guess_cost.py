"""Estimate password strength as the minimum-cost segmentation into patterns that attackers try first.

Costs are measured in bits (log2 of the number of guesses), so they are additive across consecutive
segments. Time and memory are linear in the length of the input.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Common passwords, sample config placeholders and everyday words, most likely first.
COMMON_WORDS = """
    password secret admin test example changeme default none null true false your my the token key api here
    pass user root guest login welcome letmein master hello dummy sample demo placeholder redacted hidden
    required optional string value change me insert enter replace this with new old not set empty unknown
    undefined invalid incorrect wrong missing expired valid correct access private public auth bearer
    client server database local dev prod temp todo foo bar baz name and for you is in to of goes
    love iloveyou monkey dragon football baseball soccer princess sunshine shadow superman batman starwars
    freedom whatever trust computer internet summer winter spring autumn flower orange purple cookie cheese
    coffee pepper ginger tiger horse battery staple hunter killer ninja angel lucky happy money magic
    michael jordan thomas robert daniel jessica jennifer charlie andrew michelle
""".split()

# US keyboard rows, unshifted and shifted. A leading space offsets a row relative to the one above.
_KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = " -._"
# Normalizes uppercase letters and leetspeak substitutions to lowercase letters.
_LEET_TO_PLAIN = str.maketrans(_ALPHABET.upper() + "@4310$57!", _ALPHABET + "aaeiossti")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_PATTERNS = (
    (re.compile(f"(?=({_YEAR}))"), 200),
    (re.compile(rf"(?=({_YEAR}([-./_]?){_MONTH}\2{_DAY}))"), 200 * 366),
    (re.compile(rf"(?=({_DAY}([-./_]?){_MONTH}\2(?:{_YEAR}|[0-9]{{2}})))"), 200 * 366),
    (re.compile(rf"(?=({_MONTH}([-./_]?){_DAY}\2(?:{_YEAR}|[0-9]{{2}})))"), 200 * 366),
)
# Maximum length of a repeated unit. Also caps the length of a single keyboard walk segment.
_MAX_REPEAT_UNIT_CHARS = 16
_REPEAT_PATTERNS = [
    re.compile(rf"(.{{{length}}})\1++", re.DOTALL)
    for length in range(1, _MAX_REPEAT_UNIT_CHARS + 1)
]
# Per-segment overhead for choosing one of the five pattern types.
SEGMENT_BITS = math.log2(5)


class Segment(NamedTuple):
    """A substring from ``start`` to ``end`` (exclusive) that is guessed as a single pattern."""

    start: int
    end: int
    pattern: str
    bits: float


class _KeyPosition(NamedTuple):
    row: int
    column: int
    shifted: bool


def _build_layout(
    unshifted_rows: Sequence[str], shifted_rows: Sequence[str]
) -> dict[str, _KeyPosition]:
    return {
        char: _KeyPosition(row, column, rows is shifted_rows)
        for rows in (unshifted_rows, shifted_rows)
        for row, chars in enumerate(rows)
        for column, char in enumerate(chars)
        if char != " "
    }


# Alphabetic and numeric sequences are modelled as walks on single-row keyboards.
_LAYOUTS = (
    _build_layout(_KEY_ROWS, _SHIFTED_KEY_ROWS),
    _build_layout([_ALPHABET, "", "0123456789"], [_ALPHABET.upper()]),
)


def character_bits(char: str) -> float:
    """Return the cost in bits of brute-forcing one character within its character class."""
    if char.isascii():
        return math.log2(
            10
            if char.isdigit()
            else 26 if char.isalpha() else 4 if char in _SEPARATORS else 33
        )
    return math.log2(100)


class GuessCostEstimator:
    """Estimates guess cost using a ranked dictionary, dates, repeats and keyboard walks."""

    def __init__(self, ranked_words: Sequence[str] = COMMON_WORDS):
        self.ranks: dict[str, int] = {}
        for rank, word in enumerate(ranked_words, 1):
            self.ranks.setdefault(word.translate(_LEET_TO_PLAIN), rank)
        self.beginnings = {
            word[:end] for word in self.ranks for end in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return the total bits of the minimum-cost segmentation."""
        return sum(segment.bits + SEGMENT_BITS for segment in self.cheapest(value))

    def cheapest(self, value: str) -> list[Segment]:
        """Find the minimum-cost segmentation using dynamic programming over the prefixes of ``value``."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)

        # The first i characters cost ``min_cost[i]`` and end in ``last_segment[i]``; ``suffix`` is the best brute-force suffix.
        min_cost = [0.0]
        last_segment = [None]
        suffix = Segment(0, 0, "brute_force", 0.0)
        for end, char in enumerate(value, 1):
            start, bits = (
                (suffix.start, suffix.bits)
                if min_cost[suffix.start] + suffix.bits <= min_cost[-1]
                else (end - 1, 0.0)
            )
            suffix = Segment(start, end, "brute_force", bits + character_bits(char))
            last_segment.append(
                min(
                    [suffix, *segments_by_end.pop(end, ())],
                    key=lambda segment: min_cost[segment.start] + segment.bits,
                )
            )
            min_cost.append(
                min_cost[last_segment[-1].start] + last_segment[-1].bits + SEGMENT_BITS
            )

        segments, end = [], len(value)
        while end:
            segments.append(last_segment[end])
            end = last_segment[end].start
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield every segment of ``value`` that matches a pattern. Segments may overlap."""
        yield from self._words(value)
        yield from self._repeats(value)
        for pattern, guesses in _DATE_PATTERNS:
            yield from (
                Segment(*match.span(1), "date", math.log2(guesses))
                for match in pattern.finditer(value)
            )
        for layout in _LAYOUTS:
            yield from _find_keyboard_walks([layout.get(char) for char in value])

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_LEET_TO_PLAIN)
        for start in range(len(value)):
            end = start + 1
            while end <= len(value) and normalized[start:end] in self.beginnings:
                if rank := self.ranks.get(normalized[start:end]):
                    raw_word = value[start:end]
                    case_bits = (
                        1 if raw_word.isupper() else sum(map(str.isupper, raw_word))
                    )
                    leet_bits = len(raw_word) - sum(map(str.isalpha, raw_word))
                    bits = math.log2(rank) + case_bits + leet_bits
                    yield Segment(start, end, "word", bits)
                    if start and value[start - 1] in _SEPARATORS:
                        yield Segment(start - 1, end, "word", bits + 1)
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for pattern in _REPEAT_PATTERNS[: len(value) // 2]:
            for match in pattern.finditer(value):
                unit = match[1]
                is_shortest_unit = (unit + unit).find(unit, 1) == len(unit)
                if is_shortest_unit:
                    bits = (
                        self.bits(unit)
                        - SEGMENT_BITS
                        + math.log2(len(match[0]) / len(unit))
                    )
                    yield Segment(*match.span(), "repeat", bits)


def _find_keyboard_walks(keys: Sequence[_KeyPosition | None]) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys, scored by starting key, length, direction changes and shift toggles."""
    for start, key in enumerate(keys):
        bits, direction = math.log2(47), None
        for end in range(start + 2, min(start + _MAX_REPEAT_UNIT_CHARS, len(keys)) + 1):
            next_key = keys[end - 1]
            step = (
                key
                and next_key
                and (next_key.row - key.row, next_key.column - key.column)
            )
            if step not in _NEIGHBOUR_OFFSETS:
                break
            bits += math.log2(len(_NEIGHBOUR_OFFSETS)) * (step != direction) + (
                next_key.shifted != key.shifted
            )
            key, direction = next_key, step
            if end - start >= 3:
                yield Segment(start, end, "walk", bits + math.log2(end - start))
