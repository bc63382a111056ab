"""SetSketch (Ertl, 2021) with one-byte registers, supporting set union and similarity estimation.

Each register draws an exponential variate for every element and keeps the minimum, rounded to a power of `BASE` and
clipped to a byte. A larger register value represents a smaller minimum, so the sketch of a union is the element-wise
maximum of the sketches. The fraction of equal registers approximates the Jaccard similarity of two sets.
"""

from __future__ import annotations

import numpy as np

from rinkledger.llm.batches import mix64

BASE = 1.1
RATE = 20.0
GRID_POINTS = 64


def build_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Build one row of registers for each set in a ragged array of 64-bit hashes. Empty sets get all zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    # Multiplying by an odd number permutes the odd 32-bit integers, which gives each register its own permutation.
    odd_hashes = hashes.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, n_registers + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.empty((n_registers, len(non_empty)), np.uint32)
    permuted = np.empty_like(odd_hashes)
    for register, multiplier in zip(min_hashes, multipliers):
        np.minimum.reduceat(
            np.multiply(odd_hashes, multiplier, out=permuted), starts, out=register
        )
    minima = -np.log1p(min_hashes.T / -(2.0**32)) / RATE
    registers = np.zeros((len(offsets) - 1, n_registers), np.uint8)
    registers[non_empty] = np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 255)
    return registers


def merge(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches into the sketch of the union of their sets."""
    return sketches.max(axis=0)


def estimate_jaccard(
    sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set with each of several others, given their exact cardinalities.

    The likelihood is based on the number of registers in which `sketch` is larger, smaller and equal. It is
    maximized by grid search over the similarities that are feasible for the two cardinalities.
    """
    n_larger = (sketch > others).sum(axis=1, keepdims=True)
    n_smaller = (sketch < others).sum(axis=1, keepdims=True)
    frac = (size / (size + other_sizes))[:, None]
    other_frac = 1 - frac
    grid = (
        np.minimum(frac / other_frac, other_frac / frac)
        * (np.arange(GRID_POINTS) + 0.5)
        / GRID_POINTS
    )
    p_larger = _larger_register_probability(frac - other_frac * grid)
    p_smaller = _larger_register_probability(other_frac - frac * grid)
    log_likelihood = n_larger * np.log(p_larger) + n_smaller * np.log(p_smaller)
    log_likelihood += (len(sketch) - n_larger - n_smaller) * np.log1p(
        -p_larger - p_smaller
    )
    return grid[np.arange(len(grid)), log_likelihood.argmax(axis=1)]


def _larger_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is larger, given the fraction of the union unique to that set."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
