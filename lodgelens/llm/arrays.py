"""Vectorised steps that tasks share: ragged arrays, words, and hashes of words and windows.

A ragged array is a flat array with ``bounds``: item ``i`` spans ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers: the golden ratio, and the two of the SplitMix64 finaliser.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB
# What a row costs beside its text, so that a chunk of empty texts is bounded too.
ROW_BYTES = 64


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element of a ragged array, the item that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start:start + size``, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each item of a ragged array of whole numbers or flags."""
    return np.diff(sizes_to_offsets(values)[bounds])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Flags the first element and each at which any key differs from the element before."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def range_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Flags the positions that lie in at least one of the ranges ``start:end``."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(steps[:length]) > 0


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``max_bytes`` of ``text``, or of one longer text."""
    for batch in batches:
        ends = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        start = 0
        while start < batch.num_rows:
            stop = max(
                np.searchsorted(ends, ends[start] + max_bytes, "right") - 1, start + 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def to_ragged_bytes(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binaries without nulls as a ragged array of bytes."""
    values = combine_chunks(values.cast(pa.large_binary()))
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The items of a ragged array as Arrow binaries."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def regex_match_mask(strings: pa.Array, pattern: str) -> np.ndarray:
    """Flags the strings in which an RE2 pattern is found."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


class WordBatch(NamedTuple):
    """The words of several texts, one after the other."""

    strings: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray) -> WordBatch:
        """Words are what lies between spaces and the control characters from tab to return."""
        pieces = pc.ascii_split_whitespace(combine_chunks(texts))
        strings = pieces.flatten()
        is_word = pc.binary_length(strings).to_numpy() > 0
        bounds = sizes_to_offsets(is_word)[
            sizes_to_offsets(pieces.value_lengths().to_numpy())
        ]
        return cls(strings if is_word.all() else strings.filter(is_word), bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's position among the distinct words, and those."""
        encoded = self.strings.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(MIX_2)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task. Strings are read 8 bytes at a time."""
    data, bounds = to_ragged_bytes(strings)
    sizes = np.diff(bounds)
    lane_bounds = sizes_to_offsets((sizes + 7) >> 3)
    string = parent_indices(lane_bounds)
    offset = 8 * (np.arange(len(string)) - lane_bounds[string])
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[
        bounds[string] + offset
    ]
    remaining = (sizes[string] - offset).astype(np.uint64)
    lanes <<= 64 - 8 * np.minimum(remaining, 8)
    totals = np.zeros(len(lanes) + 1, np.uint64)
    np.cumsum(mix64(mix64(lanes) + remaining * np.uint64(GOLDEN)), out=totals[1:])
    return np.diff(totals[lane_bounds])


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """The positions at which ``width`` consecutive elements lie within one item."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def hash_windows(hashes: np.ndarray, width: int, base: int = GOLDEN) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive hashes, by repeated doubling."""
    count = max(len(hashes) - width + 1, 0)
    result = np.zeros(count, np.uint64)
    taken = 0
    span = 1
    while count and taken < width:
        factor = np.uint64(pow(base, span, 2**64))
        if width & span:
            result = result * factor + hashes[taken : taken + count]
            taken += span
        if taken < width:
            hashes = hashes[:-span] * factor + hashes[span:]
            span = 2 * span
    return mix64(result)
