"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Segment layout (all integers are little-endian):

    header: "PFR1", value count (4 bytes)
    index: byte offset of each block within the segment (4 bytes each)
    blocks: 256 values each; the last block is padded by repeating the last value

Block layout:

    header: minimum (4 bytes), then bit width, exception count and bytes per exception (1 byte each)
    data: low bits of each value minus the minimum, as one 32-byte bit plane per bit
    exceptions: positions (1 byte each), then the high bits that exceed the bit width
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rinkledger.llm.batches import counts_to_offsets, ranges

MAGIC = b"PFR1"
BLOCK = 256
BLOCK_HEADER = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)

_PLANE_BYTES = BLOCK // 8
_INDEX_START = len(MAGIC) + 4


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode a segment, giving each block the smallest bit width that fits `percentile` percent of its values."""
    blocks = (
        np.append(values, np.repeat(values[-1:], -len(values) % BLOCK))
        .astype(np.uint32)
        .reshape(-1, BLOCK)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minimum, cutoff, maximum = sorted_blocks[
        :, [0, max(math.ceil(BLOCK * percentile / 100) - 1, 0), -1]
    ].T
    residuals = blocks - minimum[:, None]
    widths = _bit_length(cutoff - minimum)
    exception_indices = np.flatnonzero(
        residuals > ((1 << widths) - 1).astype(np.uint32)[:, None]
    )
    block_ids, positions = np.divmod(exception_indices, BLOCK)
    n_exceptions = np.bincount(block_ids, minlength=len(blocks))
    exception_bytes = (_bit_length(maximum - minimum) - widths + 7) // 8
    headers = np.rec.fromarrays(
        [minimum, widths, n_exceptions, exception_bytes], dtype=BLOCK_HEADER
    )

    sizes = (
        BLOCK_HEADER.itemsize
        + _PLANE_BYTES * widths
        + n_exceptions * (1 + exception_bytes)
    )
    offsets = _INDEX_START + 4 * len(blocks) + counts_to_offsets(sizes)
    starts = offsets[:-1]
    segment = np.zeros(offsets[-1], np.uint8)
    segment[: offsets[0]] = np.frombuffer(
        MAGIC + np.append(len(values), starts).astype("<u4").tobytes(), np.uint8
    )
    segment[(starts[:, None] + np.arange(BLOCK_HEADER.itemsize)).ravel()] = (
        np.frombuffer(headers.tobytes(), np.uint8)
    )
    for bit in range(widths.max(initial=0)):
        planes = np.packbits(residuals & (1 << bit) != 0).reshape(-1, _PLANE_BYTES)
        mask = widths > bit
        sliding_window_view(segment, _PLANE_BYTES, writeable=True)[
            _bit_plane_offsets(starts[mask], bit)
        ] = planes[mask]
    position_offsets, high_offsets, high_bytes = _locate_exceptions(starts, headers)
    segment[position_offsets] = positions
    high_bits = residuals.ravel()[exception_indices] >> widths[block_ids]
    segment[ranges(high_offsets, high_bytes)] = (
        np.repeat(high_bits, high_bytes) >> 8 * ranges(0, high_bytes) & 0xFF
    )
    return segment.tobytes()


def decode(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values from `start` to `stop` (exclusive), using the index to read only the required blocks."""
    count, starts = read_index(segment)
    stop = count if stop is None else min(stop, count)
    data = np.frombuffer(segment, np.uint8)
    starts = starts[start // BLOCK : -(-stop // BLOCK)]
    headers = read_headers(segment, starts)
    widths = headers["width"].astype(np.int64)
    blocks = np.zeros((len(starts), BLOCK), np.uint32)
    for bit in reversed(range(widths.max(initial=0))):
        planes = np.zeros((len(starts), _PLANE_BYTES), np.uint8)
        mask = widths > bit
        planes[mask] = sliding_window_view(data, _PLANE_BYTES)[
            _bit_plane_offsets(starts[mask], bit)
        ]
        blocks <<= 1
        blocks |= np.unpackbits(planes).reshape(-1, BLOCK)
    position_offsets, high_offsets, high_bytes = _locate_exceptions(starts, headers)
    shifted_bytes = data[ranges(high_offsets, high_bytes)].astype(
        np.int64
    ) << 8 * ranges(0, high_bytes)
    block_ids = np.repeat(np.arange(len(starts)), headers["n_exceptions"])
    patches = (
        np.add.reduceat(shifted_bytes, counts_to_offsets(high_bytes)[:-1])
        << widths[block_ids]
    )
    blocks[block_ids, data[position_offsets]] |= patches.astype(np.uint32)
    blocks += headers["minimum"][:, None]
    return blocks.ravel()[start % BLOCK :][: max(stop - start, 0)]


def read_index(segment: bytes) -> tuple[int, np.ndarray]:
    """Return a segment's value count and the byte offsets of its blocks."""
    if segment[: len(MAGIC)] != MAGIC:
        raise ValueError("Not a segment of patched frame-of-reference blocks")
    count = int.from_bytes(segment[len(MAGIC) : _INDEX_START], "little")
    return count, np.frombuffer(
        segment, "<u4", -(-count // BLOCK), _INDEX_START
    ).astype(np.int64)


def read_headers(segment: bytes, starts: np.ndarray) -> np.ndarray:
    """Read the block headers at the given byte offsets."""
    byte_offsets = (starts[:, None] + np.arange(BLOCK_HEADER.itemsize)).ravel()
    return np.frombuffer(segment, np.uint8)[byte_offsets].view(BLOCK_HEADER)


def _bit_plane_offsets(starts: np.ndarray, bit: np.ndarray | int) -> np.ndarray:
    return starts + BLOCK_HEADER.itemsize + _PLANE_BYTES * bit


def _locate_exceptions(
    starts: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset of each exception's position byte, and the offset and byte length of its high bits."""
    widths, counts, sizes = (
        headers[name].astype(np.int64)
        for name in ("width", "n_exceptions", "exception_bytes")
    )
    list_starts = _bit_plane_offsets(starts, widths)
    sizes = np.repeat(sizes, counts)
    return (
        ranges(list_starts, counts),
        np.repeat(list_starts + counts, counts) + ranges(0, counts) * sizes,
        sizes,
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
