"""Vectorized word tokenization and hashing for operators that work on Arrow batches.

Words and n-grams are compared by 64-bit hashes, so a collision occurs about once in
10**19 comparisons.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
# Masks of the UTF-8 bytes allowed in a word: all except ASCII whitespace, or all except non-alphanumeric ASCII.
NON_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = (_BYTES >= 0x80) | np.array(
    [bytes([byte]).isalnum() for byte in range(256)]
)

_SLICE_SIZE_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as flat arrays.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` spans the words from
    ``bounds[t]`` to ``bounds[t + 1]`` and the bytes from ``byte_bounds[t]`` to ``byte_bounds[t + 1]``.
    """

    data: bytes
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash each ASCII-lowercased word by summing the hashes of its eight-byte chunks."""
        padded = self.data.lower() + bytes(8)
        uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        chunk_counts = (self.ends - self.starts + 7) >> 3
        word_indices, chunk_indices = expand_counts(chunk_counts)
        offsets = self.starts[word_indices] + 8 * chunk_indices
        chunks = (
            uint64_windows[offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[word_indices] - offsets, 8)]
        )
        bytes_to_end = (self.ends[word_indices] - offsets).view(np.uint64)
        return np.add.reduceat(
            mix64(mix64(chunks) + bytes_to_end * _HASH_MULTIPLIER),
            np.cumsum(chunk_counts) - chunk_counts,
        )

    def spelled(self, places: np.ndarray) -> list[bytes]:
        """Return the ASCII-lowercased words at the given indices."""
        spans = zip(self.starts[places].tolist(), self.ends[places].tolist())
        return [self.data[start:end].lower() for start, end in spans]

    def has_room(self, length: int) -> np.ndarray:
        """Return a mask of the word positions where an n-gram of ``length`` words fits within the text."""
        return np.arange(len(self.starts)) + length <= self.bounds[1:][self.owners]


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> TokenizedTexts:
    """Tokenize each text into maximal runs of bytes allowed by ``word_byte_mask``. Null texts yield no words."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    data = data_buffer[offsets[0] : offsets[-1]].to_pybytes() if data_buffer else b""
    byte_bounds = offsets - offsets[0]

    is_word_byte = np.frombuffer(data.translate(word_byte_mask.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[byte_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    bounds = np.searchsorted(starts, byte_bounds)
    return TokenizedTexts(
        data,
        byte_bounds,
        starts,
        ends,
        bounds,
        np.repeat(np.arange(len(texts)), np.diff(bounds)),
    )


def text_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of whole texts, each small enough to be processed within the CPU cache."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // _SLICE_SIZE_BYTES)
    ).tolist() or [0]
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each word, ignoring text boundaries."""
    ngrams = mix64(word_hashes)
    for step in range(1, min(length, len(ngrams))):
        ngrams[:-step] = mix64(ngrams[:-step] + word_hashes[step:])
    return ngrams


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand counts such as [2, 0, 1] into group indices ([0, 0, 2]) and positions within each group ([0, 1, 0])."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def group_by_text_index(
    values: pa.Array, text_indices: np.ndarray, count: int
) -> pa.ListArray:
    """Group values into one list for each of ``count`` texts. The values must already be sorted by text index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(count + 1)).astype(np.int32), values
    )
