"""Vectorized tokenization and word hashing for batches of texts within a task.

A Python loop over words costs more than the rest of these jobs combined, so words are stored as
byte offsets and 64-bit hashes in NumPy arrays. Hashes are deterministic across processes and runs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

ASCII_SEPARATORS_TO_SPACES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts, indexed consecutively across all texts."""

    data: (
        np.ndarray
    )  # Concatenated text bytes, with a space before and after each text.
    text_starts: (
        np.ndarray
    )  # Start offset of each text in data, plus a trailing sentinel.
    starts: np.ndarray  # Start offset of each word in data.
    hashes: np.ndarray
    bounds: np.ndarray  # Text i contains the words in [bounds[i], bounds[i + 1]).
    text_no: np.ndarray  # Index of the text that each word belongs to.


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about 1 MB to bound the size of a task's arrays."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(ends, ends[start] + SLICE_BYTES)), start + SLICE_ROWS
        )
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace without normalization. Null texts produce no words."""
    return _tokenize(texts.fill_null("").cast(pa.large_binary()).to_pylist())


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric terms, treating punctuation as a separator."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), NON_ASCII_SEPARATOR_PATTERN, " "
    )
    encoded = normalized.cast(pa.large_binary()).to_pylist()
    return _tokenize([text.translate(ASCII_SEPARATORS_TO_SPACES) for text in encoded])


def _tokenize(texts: list[bytes]) -> TokenizedTexts:
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    # Read each word in 8-byte chunks; the shift discards bytes past the end of the word.
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    def hash_chunks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        chunk = uint64_view[offsets] << (8 * np.maximum(8 - n_remaining, 0)).view(
            np.uint64
        )
        return mix64(chunk + n_remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    word_idx, chunk_idx = expand_ranges(np.ones_like(lengths), (lengths - 1) >> 3)
    tail_hashes = hash_chunks(
        starts[word_idx] + 8 * chunk_idx, lengths[word_idx] - 8 * chunk_idx
    )
    np.add.at(hashes, word_idx, tail_hashes)

    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, text_starts)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return TokenizedTexts(data, text_starts, starts, hashes, bounds, text_idx)


def hash_ngrams(
    words: TokenizedTexts, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each start index, truncated at the end of its text."""
    n_remaining = words.bounds[words.text_no[starts] + 1] - starts
    all_full_length = bool((n_remaining >= length).all())
    hashes = np.full(len(starts), seed, np.uint64)
    for offset in range(length):
        word_hashes = words.hashes.take(starts + offset, mode="clip")
        hashes += (
            word_hashes if all_full_length else word_hashes * (offset < n_remaining)
        )
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> np.uint64(32)
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed pseudorandom permutation of the uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )


def build_sorted_sets(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return each text's distinct hashes as ascending int64 values. ``text_idx`` must be sorted."""
    values = hashes.view(np.int64).copy()
    for text_hashes in np.split(
        values, np.searchsorted(text_idx, np.arange(1, n_texts))
    ):
        text_hashes.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (text_idx[1:] != text_idx[:-1])
    offsets = np.searchsorted(text_idx[is_first], np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values[is_first])
