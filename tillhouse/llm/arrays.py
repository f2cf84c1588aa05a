"""Executor-side NumPy helpers for hashing, run detection and tokenizing Arrow string arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Process text in slices of roughly this size to keep temporary arrays small.
_SLICE_BYTES = 1 << 19


class TokenizedTexts(NamedTuple):
    """Bytes and word offsets for a batch of texts. Words are delimited by ASCII whitespace."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    counts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def bytes_to_matrix(rows: list[bytes], dtype: type) -> np.ndarray:
    """Decode equal-length byte strings into the rows of a matrix."""
    return np.frombuffer(b"".join(rows), dtype).reshape(len(rows), -1)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Encode a matrix as an Arrow binary array with one value per row."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries based on the byte size of their ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries(np.cumsum(sizes) // _SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. Text i has ``counts[i]`` words starting at index ``first[i]``; nulls have none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    in_word = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    first_word_indices = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        data,
        offsets,
        starts,
        ends,
        first_word_indices[:-1],
        np.diff(first_word_indices),
    )


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Compute a 64-bit hash of each full word, processing it in 8-byte chunks."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (words.ends - words.starts + 7) // 8
    chunk_offsets = np.repeat(words.starts, chunk_counts) + 8 * concat_ranges(
        0, chunk_counts
    )
    remaining_bytes = (np.repeat(words.ends, chunk_counts) - chunk_offsets).astype(
        np.uint64
    )
    chunks = uint64_view[chunk_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix64(chunks ^ (remaining_bytes * GOLDEN_GAMMA)),
        np.cumsum(chunk_counts) - chunk_counts,
    )


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of ``window_size`` hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(window_size, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)
