"""Vectorized tokenization and hashing of text batches within a task."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Slice a batch at text boundaries into chunks of about `chunk_bytes` bytes to bound a task's memory usage."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // chunk_bytes
    )
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive offsets into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def split_letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like `split_words`, but words are lowercased sequences of Unicode letters and combining marks."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to unsigned 64-bit hashes using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each full string, processed in 8-byte blocks."""
    data, offsets = to_utf8_buffer(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    u64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_rows = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_rows] - 1) // 8
    rows = np.repeat(long_rows, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    blocks = (
        u64_view[starts[rows] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[rows] - block_offsets, 8)]
    )
    np.add.at(hashes, rows, mix64(blocks ^ mix64(block_offsets)))
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes. Results are indexed by the window's start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)
