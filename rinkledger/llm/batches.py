"""Vectorized helpers for processing text batches as flat arrays within a task, avoiding per-word Python loops.

A ragged array is a flat array of values plus row offsets (`bounds`): row i holds `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 16
PADDING_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_text_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF over texts. `transform_factory` runs once per task and returns the per-slice transform."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            yield from map(transform, iter_text_slices(batch, slice_bytes))

    return arrow_udf(transform_batches, return_type)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `slice_bytes`, or of one oversized text. Nulls become empty strings."""
    texts = texts.fill_null("")
    bounds = counts_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop_by_size = np.searchsorted(bounds, bounds[start] + slice_bytes, "right") - 1
        stop = int(np.clip(stop_by_size, start + 1, start + SLICE_ROWS))
        yield texts[start:stop]
        start = stop


def counts_to_offsets(counts) -> np.ndarray:
    """Convert per-row value counts to row offsets (prefix sums starting at zero)."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur in `sorted_values`, which must be in ascending order."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack a ragged array into one binary value per row, which Spark transfers as opaque bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and row offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_padded_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return UTF-8 bytes and row offsets, with `PADDING_BYTES` spaces before the first text and after each text."""
    empty = pa.scalar("", texts.type)
    padding = pa.scalar(" " * PADDING_BYTES, texts.type)
    data, bounds = from_binary(
        pc.binary_join_element_wise(texts.fill_null(""), empty, padding)
    )
    return (
        np.concatenate([np.full(PADDING_BYTES, ord(" "), np.uint8), data]),
        bounds + PADDING_BYTES,
    )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


@dataclass(frozen=True)
class Words:
    """The words of a batch as byte ranges of `data`. `bounds` holds each text's offsets into the word arrays."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, data: np.ndarray, bounds: np.ndarray) -> Words:
        """Tokenize the output of `to_padded_bytes` on ASCII whitespace."""
        return cls._of_runs(
            data, bounds, (data != ord(" ")) & ~between(data, "\t", "\r")
        )

    @classmethod
    def without_punctuation(cls, data: np.ndarray, bounds: np.ndarray) -> Words:
        """Tokenize the output of `to_padded_bytes` into alphanumeric runs. The input must be lowercase.

        Outside ASCII, only Latin-1 symbols (U+0080-00BF) and general punctuation (U+2000-203F) separate words.
        """
        word_mask = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
        symbol_starts = np.flatnonzero(data == 0xC2)
        punct_candidates = np.flatnonzero(data == 0xE2)
        word_mask[symbol_starts[:, None] + np.arange(2)] = False
        word_mask[
            punct_candidates[data[punct_candidates + 1] == 0x80, None] + np.arange(3)
        ] = False
        return cls._of_runs(data, bounds, word_mask)

    @classmethod
    def _of_runs(
        cls, data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = edges[::2] + 1
        return cls(
            data, starts, edges[1::2] - edges[::2], np.searchsorted(starts, bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.lengths)

    def spelt(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given ascending indices as strings.

        Splits `data` at their boundaries and takes every other segment.
        """
        edges = np.column_stack(
            [self.starts[indices], self.starts[indices] + self.lengths[indices]]
        )
        return (
            to_binary(self.data, np.append(0, edges))
            .take(np.arange(1, edges.size, 2))
            .view(pa.string())
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in 8-byte blocks. `data` must include its trailing padding."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_block(pos: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[pos] & _LOW_BYTE_MASKS.take(n_left, mode="clip"))
            + n_left.astype(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_block(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_extra_blocks)
    offsets = 8 * ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        range_ids,
        hash_block(starts[range_ids] + offsets, lengths[range_ids] - offsets),
    )
    return hashes


def hash_windows(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash the sliding window of `length` values starting at each position. Incomplete windows are undefined."""
    windows = mix64(hashes + np.uint64(seed))
    width = 1
    while width < length:
        step = min(width, length - width)
        combined = windows * _HASH_MULTIPLIER
        combined[:-step] += windows[step:]
        windows, width = mix64(combined), width + step
    return windows
