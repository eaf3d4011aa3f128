"""Compile text templates with optional sections and wildcards into word-level automata.

In a template, ``[words]`` is optional, ``(these | those)`` is an alternation, and ``<name 1-8>`` matches
any one to eight words. Groups can be nested. All other words are required and must match exactly;
ASCII punctuation and ASCII case are ignored in both templates and texts.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from outcomelens.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    run_start_mask,
    split_words,
)

_TEMPLATE_TOKEN = re.compile(r"<\w+ (\d+)-(\d+)>|[\[\]()|<>]|[^\[\]()|<>]+")


class _Transition(NamedTuple):
    """A forward transition that consumes ``length`` words. ``word`` is the hash to match, or None for any word."""

    target: int
    length: int
    word: np.uint64 | None = None


class TokenAutomaton:
    """An acyclic NFA with states numbered in topological order; the last is the accepting state."""

    def __init__(self, template: str):
        self.edges: list[list[_Transition]] = [[]]
        self._compile(_TEMPLATE_TOKEN.finditer(template), closers=("",))
        self.first_words = self._first_words(0)
        min_literals = [0] * len(self.edges)
        for state in reversed(range(len(self.edges) - 1)):
            min_literals[state] = min(
                min_literals[edge.target] + (edge.word is not None)
                for edge in self.edges[state]
            )
        self.mandatory_words = min_literals[0]

    def matches(self, words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Return the longest matches as two rows of start and end word indices. Matches never cross text boundaries.

        All partial matches advance together. When several reach the same state and position in a text,
        only the earliest start is kept, which limits each state to about one candidate per word.
        """
        starts = np.concatenate(
            [np.flatnonzero(hashes == word_hash) for word_hash in self.first_words]
        )
        pending = defaultdict(list, {0: [np.stack([starts, starts])]})
        while pending:
            state = min(pending)
            candidates = np.hstack(pending.pop(state))
            candidates = candidates[:, np.lexsort(candidates)]
            starts, positions = candidates = candidates[
                :,
                run_start_mask(candidates[1])
                | run_start_mask(words.owners[candidates[0]]),
            ]
            if state == len(self.edges) - 1:
                longest_first = candidates[:, np.lexsort([-positions, starts])]
                return longest_first[:, run_start_mask(longest_first[0])]
            remaining_words = words.bounds[words.owners[starts] + 1] - positions
            for edge in self.edges[state]:
                can_advance = remaining_words >= edge.length
                if edge.word is not None:
                    can_advance &= hashes.take(positions, mode="clip") == edge.word
                if can_advance.any():
                    pending[edge.target].append(
                        np.stack(
                            [starts[can_advance], positions[can_advance] + edge.length]
                        )
                    )
        return np.empty((2, 0), np.int64)

    def _compile(self, tokens: Iterator[re.Match], closers: tuple[str, ...]) -> str:
        """Compile tokens into states until a delimiter in ``closers`` is reached, and return that delimiter."""
        for token in tokens:
            state = len(self.edges) - 1
            if token[0] in closers:
                return token[0]
            if token[0] == "[":
                self._compile(tokens, closers=("]",))
                self._join([state, len(self.edges) - 1])
            elif token[0] == "(":
                branch_ends, closer = [], "|"
                while closer == "|":
                    self._join([state])
                    closer = self._compile(tokens, closers=("|", ")"))
                    branch_ends.append(len(self.edges) - 1)
                self._join(branch_ends)
            elif token[1] and int(token[1]) <= int(token[2]):
                self.edges[state] += [
                    _Transition(state + 1, length)
                    for length in range(int(token[1]), int(token[2]) + 1)
                ]
                self.edges.append([])
            elif token[0][0] in "])|<>":
                raise ValueError(
                    f"Unexpected {token[0]!r} at character {token.start()} of a template"
                )
            else:
                for word_hash in split_words(
                    pa.array([token[0]]), ALPHANUMERIC
                ).hashes():
                    self.edges[-1].append(_Transition(len(self.edges), 1, word_hash))
                    self.edges.append([])
        if "" not in closers:
            raise ValueError(f"A template ends before its closing {closers[-1]!r}")
        return ""

    def _join(self, states: list[int]) -> None:
        """Add a state with an epsilon transition from each of the given states."""
        for state in set(states):
            self.edges[state].append(_Transition(len(self.edges), 0))
        self.edges.append([])

    def _first_words(self, state: int) -> set[np.uint64]:
        edges = self.edges[state]
        if not edges or any(edge.length and edge.word is None for edge in edges):
            raise ValueError(
                "Every reading of a template must begin with fixed wording"
            )
        return set().union(
            *(
                {edge.word} if edge.length else self._first_words(edge.target)
                for edge in edges
            )
        )
