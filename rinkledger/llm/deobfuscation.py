"""Deobfuscate leetspeak, letter spacing and repeated characters with a noisy-channel model.

The input is modeled as plain text passed through a channel that replaces letters with leet characters, inserts
separators and repeats characters. Each potentially obfuscated character gets one lattice arc per candidate output.
Viterbi decoding finds the path with the lowest combined cost under the channel model and a character 4-gram language
model fitted on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkledger.llm.batches import (
    PADDING_BYTES,
    between,
    is_run_start,
    ranges,
    to_padded_bytes,
    iter_text_slices,
    to_binary,
)

# Candidate letters for each leet character, and the separators inserted between letters to break up a word.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*"

ORDER, SYMBOL_BITS = 4, 5
N_SYMBOLS = 1 << SYMBOL_BITS
N_GRAMS = N_SYMBOLS**ORDER

# Channel costs, in nats. Keeping a leet character that precedes a letter costs more than substituting it.
_SWAP, _SIGN_IN_WORD = 1.5, 4.0
_SKIP_SPACING = 0.3
_SKIP_BREAK = 2.5
_SKIP_DOUBLE = 4.5
_SKIP_FURTHER = 0.3
_SPACING_AS_WRITTEN, _DOUBLE_IN_STRETCH = 2.0, 0.7
# Uniform smoothing weight, so that one unlikely transition cannot outweigh a whole word.
_NOVELTY = 1e-3
# Longer ambiguous spans are split into chunks of this many bytes and decoded in parallel.
_MAX_STEPS = 128
# Sentinel for deleted bytes; it never occurs in valid UTF-8.
SKIP_BYTE = 0xFF


def symbol_of(byte: int) -> int:
    """Map a byte to the model alphabet: a-z, one separator class, one digit class and four non-ASCII classes."""
    if byte >= 0x80:
        return 28 if byte >= 0xC0 else 29 + byte % 3
    return byte - ord("a") if chr(byte).islower() else 27 if chr(byte).isdigit() else 26


_BYTE_TO_SYMBOL = bytes(map(symbol_of, range(256)))
_BYTE_FLAGS = bytes(
    (chr(byte) in LEETSPEAK) + 2 * (chr(byte) in SEPARATORS) for byte in range(256)
)
_LEET_CANDIDATES = np.array(
    [
        list(LEETSPEAK.get(chr(byte), "").encode().ljust(2, b"\0"))
        for byte in range(256)
    ],
    np.uint8,
).T


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on all texts.

    Returns the negative log probability of each symbol given the previous three: `N_GRAMS` entries for any corpus.
    """
    partial_counts_df = docs.select("text").mapInArrow(
        _count_ngrams, "gram bigint, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(N_GRAMS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return _witten_bell_costs(counts * ~_build_obfuscated_ngram_mask())


def deobfuscate(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Return the most likely original of each text, lowercased."""
    data, bounds = to_padded_bytes(pc.utf8_lower(texts))
    decoded = Lattice(data).decode(model)
    decoded[ranges(bounds - PADDING_BYTES, np.full(len(bounds), PADDING_BYTES))] = (
        SKIP_BYTE
    )
    skip_mask = decoded == SKIP_BYTE
    return to_binary(
        decoded[~skip_mask], bounds - np.searchsorted(np.flatnonzero(skip_mask), bounds)
    ).view(pa.string())


def _translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_GRAMS, np.int64)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            symbols = _translate(
                to_padded_bytes(pc.utf8_lower(texts))[0], _BYTE_TO_SYMBOL
            )
            ngrams = np.zeros(len(symbols) - PADDING_BYTES, np.int32)
            for lag in reversed(range(ORDER)):
                ngrams <<= SYMBOL_BITS
                ngrams |= symbols[PADDING_BYTES - lag : len(symbols) - lag]
            counts += np.bincount(ngrams, minlength=N_GRAMS)
    observed_ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed_ngrams, "count": counts[observed_ngrams]})


def _build_obfuscated_ngram_mask() -> np.ndarray:
    """Return a mask of n-grams with a digit next to a letter, or the same letter three times in a row.

    These are excluded from training so that the model does not learn the obfuscation patterns.
    """
    symbols = np.indices((N_SYMBOLS,) * ORDER, np.uint8).reshape(ORDER, -1)
    is_letter = symbols < 26
    is_digit = symbols == symbol_of(ord("0"))
    is_repeat = symbols[1:] == symbols[:-1]
    is_mixed = (is_letter[1:] & is_digit[:-1]) | (is_digit[1:] & is_letter[:-1])
    return is_mixed.any(axis=0) | (is_letter[2:] & is_repeat[1:] & is_repeat[:-1]).any(
        axis=0
    )


def _witten_bell_costs(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to negative log probabilities with Witten-Bell smoothing.

    Contexts with more distinct successors give more interpolation weight to the next lower order.
    """
    probs = np.full((1, N_SYMBOLS), 1 / N_SYMBOLS)
    for context_length in range(ORDER):
        ngram_counts = counts.reshape(-1, N_SYMBOLS**context_length, N_SYMBOLS).sum(
            axis=0
        )
        n_successors = np.maximum(
            np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1
        )
        backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
        probs = (ngram_counts + n_successors * backoff_probs) / (
            ngram_counts.sum(axis=1, keepdims=True) + n_successors
        )
    return (
        -np.log((1 - _NOVELTY) * probs + _NOVELTY / N_SYMBOLS)
        .astype(np.float32)
        .ravel()
    )


class Lattice:
    """Decoding lattice in which each byte is kept, replaced by a letter if `swappable`, or deleted if skippable."""

    def __init__(self, data: np.ndarray):
        def lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
            return np.roll(values, offset)

        def lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
            return np.roll(values, -offset)

        byte_flags = _translate(data, _BYTE_FLAGS)
        is_letter = between(data, "a", "z")
        is_leet = byte_flags == 1
        is_separator = byte_flags == 2
        is_token_char = is_letter | is_leet | between(data, "0", "9") | (data >= 0x80)
        is_isolated = (is_letter | is_leet) & ~lag(is_token_char) & ~lead(is_token_char)
        is_spacing = is_separator & lag(is_isolated) & lead(is_isolated)
        is_spacing &= lag(is_spacing, 2) | lead(is_spacing, 2)
        # Leet characters are only ambiguous when connected to a letter, so numbers are left unchanged.
        in_word = is_letter
        for _ in range(3):
            is_connected = in_word | (is_spacing & (lag(in_word) | lead(in_word)))
            in_word = in_word | (is_leet & (lag(is_connected) | lead(is_connected)))
        is_inner_separator = is_separator & lag(in_word) & lead(in_word)
        is_spacing &= is_inner_separator
        is_repeat = in_word & (data == lag(data))

        self.data = data
        self.swappable = (
            is_leet
            & in_word
            & ((data != ord("!")) | lead(in_word & (data != ord("!"))))
        )
        self.written_cost, self.skip_cost = np.zeros((2, len(data)), np.float32)
        self.written_cost[self.swappable & lead(is_letter)] = _SIGN_IN_WORD
        self.written_cost[is_spacing] = _SPACING_AS_WRITTEN
        self.skip_cost[is_inner_separator & (data != ord(" "))] = _SKIP_BREAK
        self.skip_cost[is_spacing] = _SKIP_SPACING
        self.skip_cost[is_repeat] = _SKIP_DOUBLE
        self.skip_cost[is_repeat & lead(is_repeat)] = _DOUBLE_IN_STRETCH
        self.skip_cost[is_repeat & lag(is_repeat)] = _SKIP_FURTHER

    def decode(self, model: np.ndarray) -> np.ndarray:
        """Return the bytes on the lowest-cost Viterbi path, advancing all ambiguous spans together byte by byte."""
        starts, ends = self._stretches()
        span = np.arange(len(starts))
        cost = np.zeros(len(starts))
        context = np.zeros(len(starts), np.int64)
        for lag in range(ORDER - 1, 0, -1):
            context = context << SYMBOL_BITS | _translate(
                self.data[starts - lag], _BYTE_TO_SYMBOL
            )
        steps, active = [], np.arange(len(starts))
        while len(active):
            path, output, channel_cost = self.arcs(starts[span[active]] + len(steps))
            parent = active[path]
            ngram = context[parent] << SYMBOL_BITS | _translate(output, _BYTE_TO_SYMBOL)
            is_skip = output == SKIP_BYTE
            cost = cost[parent] + channel_cost + np.where(is_skip, 0, model[ngram])
            context = np.where(is_skip, context[parent], ngram % (N_GRAMS // N_SYMBOLS))
            best = _argmin_by_key(span[parent] * N_GRAMS + context, cost)
            span = span[parent[best]]
            cost = cost[best]
            context = context[best]
            position = starts[span] + len(steps)
            at_end = position + 1 == ends[span]
            finished = np.flatnonzero(at_end)
            active = np.flatnonzero(~at_end)
            steps.append(
                (
                    position,
                    output[best],
                    parent[best],
                    finished[_argmin_by_key(span[finished], cost[finished])],
                )
            )

        decoded = self.data.copy()
        states = np.zeros(0, np.int64)
        for position, output, parent, best_final_states in reversed(steps):
            states = np.concatenate([states, best_final_states])
            decoded[position[states]] = output[states]
            states = parent[states]
        return decoded

    def _stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return spans to decode independently. All paths converge to one state after three unambiguous bytes."""
        ambiguous = np.flatnonzero(self.swappable | (self.skip_cost > 0))
        starts = ambiguous[np.diff(ambiguous, prepend=-ORDER) >= ORDER]
        ends = (
            ambiguous[np.diff(ambiguous, append=len(self.data) + ORDER) >= ORDER]
            + ORDER
        )
        n_chunks = -((starts - ends) // _MAX_STEPS)
        starts = np.repeat(starts, n_chunks) + _MAX_STEPS * ranges(0, n_chunks)
        return starts, np.minimum(np.repeat(ends, n_chunks), starts + _MAX_STEPS)

    def arcs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source (an index into `positions`), output byte and channel cost of every outgoing arc."""
        observed = self.data[positions]
        skip_cost = self.skip_cost[positions]
        skips = np.flatnonzero(skip_cost > 0)
        leet_indices = np.flatnonzero(self.swappable[positions])
        arcs = [
            (np.arange(len(positions)), observed, self.written_cost[positions]),
            (skips, np.full(len(skips), SKIP_BYTE, np.uint8), skip_cost[skips]),
        ]
        for letters in _LEET_CANDIDATES:
            substituted = leet_indices[letters[observed[leet_indices]] > 0]
            arcs.append(
                (
                    substituted,
                    letters[observed[substituted]],
                    np.full(len(substituted), _SWAP, np.float32),
                )
            )
        return tuple(map(np.concatenate, zip(*arcs)))


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, sorted by key. Ties go to the first occurrence."""
    order = np.argsort(keys, kind="stable")
    group_ids = np.cumsum(is_run_start(keys[order])) - 1
    min_costs = np.full(len(keys), np.inf)
    np.minimum.at(min_costs, group_ids, costs[order])
    min_indices = np.flatnonzero(costs[order] == min_costs[group_ids])
    return order[min_indices[is_run_start(group_ids[min_indices])]]
