"""Sliding-window SimHash fingerprints, and an index that finds all fingerprints within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from rinkledger.llm.batches import counts_to_offsets, is_run_start, ranges

MAX_WEIGHT = 8
# The per-bit vote totals of a window must fit in 16 bits.
MAX_WINDOW = 2048

# The (shift, width) of each bit block of a fingerprint.
_BIT_BLOCKS = ((0, 21), (21, 21), (42, 22))
# Each window's counters take 128 bytes and should stay in the CPU cache until they are bit-packed.
_WINDOW_BATCH_SIZE = 2048


class SlidingSimHash:
    """Computes the 64-bit SimHash of every window over hashed features with weights from 1 to `MAX_WEIGHT`.

    Each feature casts a weighted vote for or against each bit. Votes are stored as prefix sums, so a window of any
    length takes one subtraction. Four 16-bit counters are packed into each uint64; carries between them cancel out.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        signs = (
            np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
                np.int16
            )
            * 2
            - 1
        )
        votes_by_byte = (
            MAX_WEIGHT
            + np.arange(MAX_WEIGHT + 1, dtype=np.int16)[:, None, None] * signs
        ).reshape(-1, 8)
        votes = votes_by_byte.take(
            np.repeat(256 * weights, 8) + hashes.view(np.uint8), axis=0
        )
        self._sums = np.zeros((len(hashes) + 1, 16), np.uint64)
        np.cumsum(votes.view(np.uint64).reshape(-1, 16), axis=0, out=self._sums[1:])

    def fingerprints(self, length: int) -> np.ndarray:
        """Return one fingerprint per complete window of `length` features, ordered by start position."""
        start_sums = self._sums[:-length]
        end_sums = self._sums[length:]
        fingerprints = np.empty(len(start_sums), np.uint64)
        for batch_start in range(0, len(fingerprints), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            vote_totals = (end_sums[batch] - start_sums[batch]).view(np.uint16)
            fingerprints[batch] = np.packbits(vote_totals > MAX_WEIGHT * length).view(
                np.uint64
            )
        return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over three bit blocks.

    Two fingerprints within `radius` differ by at most `radius // 3` bits in at least one block. Each block's table
    indexes a fingerprint under every key within that distance, so three exact lookups give no false negatives. A bitmap
    of the indexed keys, small enough for the CPU cache, answers most lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for shift, width in _BIT_BLOCKS:
            n_flips = range(radius // len(_BIT_BLOCKS) + 1)
            masks = np.array(
                [
                    sum(1 << bit for bit in bits)
                    for n in n_flips
                    for bits in combinations(range(width), n)
                ]
            )
            keys = (_block(fingerprints, shift, width)[:, None] ^ masks).ravel()
            order = np.argsort(keys)
            occupied = np.zeros(1 << width, bool)
            occupied[keys] = True
            bitmap = np.packbits(occupied, bitorder="little")
            offsets = np.append(np.flatnonzero(is_run_start(keys[order])), len(keys))
            lookups = (
                counts_to_offsets(np.bitwise_count(bitmap)),
                offsets,
                order // len(masks),
            )
            self._tables.append(
                (bitmap, *(values.astype(np.int32) for values in lookups))
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, fingerprint indices and distances of all pairs within the radius.

        The same pair may be returned up to once per block.
        """
        results = []
        for (shift, width), (bitmap, byte_ranks, offsets, postings) in zip(
            _BIT_BLOCKS, self._tables
        ):
            keys = _block(queries, shift, width)
            byte_idx = keys >> 3
            bit_idx = keys.astype(np.uint8) & 7
            shifted_bytes = bitmap.take(byte_idx) >> bit_idx
            query_idx = np.flatnonzero((shifted_bytes & 1).view(bool))
            # A key's rank is the number of set bits before it in the bitmap.
            ranks = byte_ranks.take(byte_idx[query_idx] + 1) - np.bitwise_count(
                shifted_bytes[query_idx]
            )
            starts = offsets.take(ranks)
            counts = offsets.take(ranks + 1) - starts
            query_idx = np.repeat(query_idx, counts)
            candidate_idx = postings.take(ranges(starts, counts))
            distances = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(candidate_idx)
            )
            match_idx = np.flatnonzero(distances <= self._radius)
            results.append(
                (query_idx[match_idx], candidate_idx[match_idx], distances[match_idx])
            )
        return tuple(map(np.concatenate, zip(*results)))


def _block(fingerprints: np.ndarray, shift: int, width: int) -> np.ndarray:
    return ((fingerprints >> shift) & ((1 << width) - 1)).view(np.int64)
