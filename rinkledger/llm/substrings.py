"""Substring deduplication: remove repeated passages by doubling the word window length at each level.

A window can repeat only if every shorter window inside it repeats. Short windows are therefore counted first, and only
runs of repeated windows are extended to twice the length, until the target length is reached or no candidates remain.

Documents are hash-partitioned into chunks once. At each level, candidate fingerprints are shuffled to buckets, which
return the duplicates to their chunks. Positions are never shuffled, and a chunk emits each fingerprint at most twice,
so even a passage that makes up a third of the corpus adds only two entries per chunk to its bucket.

Rows with the same id and text all hash to one chunk. When this skew could exceed the chunk size, only two
representative rows are processed, and the result is joined back to every duplicate.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from rinkledger.llm.batches import (
    Words,
    isin_sorted,
    is_run_start,
    from_binary,
    to_padded_bytes,
    to_binary,
    to_lists,
    to_struct,
    hash_windows,
)
from rinkledger.llm.expressions import compute_group_count, coalesce_empty
from rinkledger.operators.joins import broadcast_if_small, null_safe_join
from rinkledger.storage.workspace import materialize_as_parquet

_CHUNKS_PER_BUCKET = 8
# Per-row overhead in a chunk, excluding the text.
_ROW_BYTES = 24
_ROW_KEY = ("doc_id", "text_hash")
_PACKET = "chunk bigint, bucket bigint, fingerprints binary"
_RESULT = (
    "doc_id bigint, text_hash bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start:bigint,end:bigint>>"
)


@dataclass(frozen=True)
class Level:
    """The window length and fingerprint dtype of one doubling level."""

    length: int
    dtype: type


def build_doubling_levels(first_length: int, window: int) -> list[Level]:
    """Return levels whose lengths double from `first_length`, capped at `window`.

    Intermediate levels use 32-bit fingerprints, since a collision only keeps a false positive for one more level. The
    last level determines the output, so two windows must match on both 64 bits and a bucket derived from a second hash.
    """
    if first_length >= window:
        return [Level(window, np.uint64)]
    return [
        Level(first_length, np.uint32),
        *build_doubling_levels(2 * first_length, window),
    ]


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, first_length: int = 9, chunk_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including the
    first and repeats within one document. Returns one row per input row: `doc_id`, `text` (the remaining words joined
    by single spaces), `n_words`, `n_removed` and `removed` (word index ranges, end exclusive).

    Null text is treated as empty. Ids are passed through, including nulls, and duplicate rows count as repeats of each
    other. A text is never split, so one longer than `chunk_bytes` enlarges its chunk. Empty input gives empty output.
    """
    if min(window, first_length) < 1:
        raise ValueError("A window needs at least one word")
    levels = build_doubling_levels(first_length, window)
    texts = docs.select(
        col("doc_id").cast("bigint"), coalesce_empty("text")
    ).withColumn("text_hash", xxhash64("text"))
    key_stats = texts.groupBy(*_ROW_KEY).agg(
        count("*").alias("copies"),
        F.sum(octet_length("text") + _ROW_BYTES).alias("bytes"),
    )
    is_hot_key = (col("copies") > 2) & (col("bytes") > chunk_bytes)
    size, n_hot_keys = key_stats.agg(
        coalesce(F.sum("bytes"), lit(0)), count_if(is_hot_key)
    ).first()
    if not n_hot_keys:
        return _doubled(texts, levels, size, chunk_bytes).drop("text_hash")

    hot_keys = broadcast_if_small(key_stats.filter(is_hot_key).select(*_ROW_KEY))
    hot_rows, other_rows = (
        null_safe_join(texts, hot_keys, _ROW_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    deduped = hot_rows.distinct()
    results = materialize_as_parquet(
        _doubled(other_rows.union(deduped).union(deduped), levels, size, chunk_bytes)
    )
    hot_results, other_results = (
        null_safe_join(results, hot_keys, _ROW_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    return other_results.unionByName(
        null_safe_join(hot_rows.select(*_ROW_KEY), hot_results.distinct(), _ROW_KEY)
    ).drop("text_hash")


def _doubled(
    texts: DataFrame, levels: list[Level], size: int, chunk_bytes: int
) -> DataFrame:
    """Run all doubling levels and remove repeats, keeping `text_hash`. `size` is the estimated input size in bytes."""
    n_chunks, n_buckets = (
        compute_group_count(texts, size, n * chunk_bytes)
        for n in (1, _CHUNKS_PER_BUCKET)
    )
    # Every level reuses the output of this shuffle.
    chunks = texts.withColumn("chunk", pmod(xxhash64(*_ROW_KEY), n_chunks)).repartition(
        "chunk"
    )

    def cogroup_with_repeats(candidates: DataFrame, level: Level):
        repeats = candidates.groupBy("bucket").applyInArrow(
            lambda bucket: _find_duplicate_fingerprints(bucket, level), _PACKET
        )
        return chunks.groupBy("chunk").cogroup(repeats.groupBy("chunk"))

    def extend_candidates(
        candidates: DataFrame, level: Level, next_level: Level
    ) -> DataFrame:
        return cogroup_with_repeats(candidates, level).applyInArrow(
            lambda chunk, repeats: _extend_repeated_windows(
                chunk, repeats, level, next_level, n_buckets
            ),
            _PACKET,
        )

    candidates = chunks.groupBy("chunk").applyInArrow(
        lambda chunk: _fingerprint_all_windows(chunk, levels[0], n_buckets), _PACKET
    )
    for level, next_level in pairwise(levels):
        candidates = extend_candidates(candidates, level, next_level)
    last_level = levels[-1]
    return cogroup_with_repeats(candidates, last_level).applyInArrow(
        lambda chunk, repeats: _remove_repeated_words(chunk, repeats, last_level),
        _RESULT,
    )


def _fingerprint_all_windows(chunk: pa.Table, level: Level, n_buckets: int) -> pa.Table:
    words = Words.between_spaces(*to_padded_bytes(chunk["text"]))
    return _bucket_fingerprints(
        chunk,
        words.hashes(),
        np.flatnonzero(words.room() >= level.length),
        level,
        n_buckets,
    )


def _extend_repeated_windows(
    chunk: pa.Table, repeats: pa.Table, level: Level, next_level: Level, n_buckets: int
) -> pa.Table:
    """Fingerprint the chunk's `next_level` windows whose subwindows at `level` all repeat."""
    if not repeats.num_rows:
        return repeats
    words = Words.between_spaces(*to_padded_bytes(chunk["text"]))
    hashes = words.hashes()
    starts = _find_repeated_starts(words, hashes, repeats, level)
    delta = next_level.length - level.length
    candidates = starts[:-delta][starts[delta:] - starts[:-delta] == delta]
    return _bucket_fingerprints(
        chunk,
        hashes,
        candidates[words.room()[candidates] >= next_level.length],
        next_level,
        n_buckets,
    )


def _bucket_fingerprints(
    chunk: pa.Table,
    hashes: np.ndarray,
    starts: np.ndarray,
    level: Level,
    n_buckets: int,
) -> pa.Table:
    """Return one row per bucket with the fingerprints of the windows at `starts`, keeping at most two of each."""
    window_hashes = hash_windows(hashes, level.length)
    starts = starts[np.argsort(window_hashes[starts])]
    starts = np.delete(
        starts,
        2 + np.flatnonzero(window_hashes[starts[2:]] == window_hashes[starts[:-2]]),
    )
    buckets = (hash_windows(hashes, level.length, seed=1)[starts] % n_buckets).astype(
        np.int64
    )
    order = np.argsort(buckets)
    run_starts = np.flatnonzero(is_run_start(buckets[order]))
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(run_starts)),
            "bucket": buckets[order[run_starts]],
            "fingerprints": to_binary(
                window_hashes[starts[order]].astype(level.dtype),
                np.append(run_starts, len(order)),
            ),
        }
    )


def _find_duplicate_fingerprints(bucket: pa.Table, level: Level) -> pa.Table:
    """Keep only the fingerprints that occur more than once in the bucket, and drop rows left empty."""
    fingerprints, offsets = from_binary(bucket["fingerprints"], level.dtype)
    sorted_fingerprints = np.sort(fingerprints)
    duplicate_idx = np.flatnonzero(
        isin_sorted(
            fingerprints, sorted_fingerprints[~is_run_start(sorted_fingerprints)]
        )
    )
    offsets = np.searchsorted(duplicate_idx, offsets)
    repeats = bucket.drop_columns("fingerprints").append_column(
        "fingerprints", to_binary(fingerprints[duplicate_idx], offsets)
    )
    return repeats.filter(np.diff(offsets) > 0)


def _find_repeated_starts(
    words: Words, hashes: np.ndarray, repeats: pa.Table, level: Level
) -> np.ndarray:
    duplicates = np.sort(from_binary(repeats["fingerprints"], level.dtype)[0])
    is_repeated = isin_sorted(
        hash_windows(hashes, level.length).astype(level.dtype), duplicates
    )
    return np.flatnonzero(is_repeated & (words.room() >= level.length))


def _remove_repeated_words(
    chunk: pa.Table, repeats: pa.Table, level: Level
) -> pa.Table:
    words = Words.between_spaces(*to_padded_bytes(chunk["text"]))
    starts = _find_repeated_starts(words, words.hashes(), repeats, level)
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + level.length] -= 1
    is_covered = np.cumsum(coverage_deltas[:-1]) > 0
    retained_idx = np.flatnonzero(~is_covered)
    retained_offsets = np.searchsorted(retained_idx, words.bounds)
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "text": pc.binary_join(
                to_lists(words.spelt(retained_idx), retained_offsets), " "
            ),
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(retained_offsets),
            "removed": _positions_to_ranges(np.flatnonzero(is_covered), words.bounds),
        }
    )


def _positions_to_ranges(positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Merge consecutive positions into ranges for each text, relative to its first word."""
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    run_starts = np.flatnonzero(
        is_run_start(positions - np.arange(len(positions))) | is_run_start(text_idx)
    )
    starts = positions[run_starts] - offsets[text_idx[run_starts]]
    runs = to_struct(
        start=starts, end=starts + np.diff(run_starts, append=len(positions))
    )
    return to_lists(runs, np.searchsorted(positions[run_starts], offsets))
