"""Detect benchmark contamination in documents using SimHash over sliding windows.

Windows of each item size slide over every document one word at a time. A multi-index returns all items whose
fingerprint is within a Hamming radius of the window's, and these candidates are verified by exact weighted shingle
similarity. Sizes are rounded down to four buckets per doubling, so cost grows logarithmically with the range of item
lengths. Each item is also indexed by its shortest prefix and suffix that could meet the similarity threshold, since
quotations are often truncated.

An edit inside an item can move its fingerprint beyond any practical search radius. Each item therefore also has
anchors: enough of its rarest shingles that any matching window must contain at least one. Windows around anchor hits
are verified too, so there are no false negatives.

The benchmark is broadcast in blocks of bounded size. The corpus is scanned once per block and never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, pmod, xxhash64

from rinkledger.llm.batches import (
    Words,
    counts_to_offsets,
    isin_sorted,
    ranges,
    to_padded_bytes,
    make_text_udf,
    hash_windows,
)
from rinkledger.llm.expressions import count_text_bytes
from rinkledger.llm.simhash import MAX_WEIGHT, MAX_WINDOW, HammingIndex, SlidingSimHash
from rinkledger.storage.workspace import materialize_as_parquet

_MATCHES_SCHEMA = (
    "array<struct<item_id:bigint,start:bigint,end:bigint,similarity:double>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "similarity": pa.float64(),
    }
)
# Keep slices small because the SimHash accumulators use 128 bytes per word.
_SLICE_BYTES = 256 << 10
_FILTER_BITS = 20


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching document windows against benchmark items.

    Shingles are weighted by the total length of their words, which downweights runs of short, common words. Similarity
    is the weight shared by the window and the item, divided by the larger of their total weights.
    """

    radius: int = 8
    shingle_words: int = 5
    similarity: float = 0.75
    block_bytes: int = 1 << 20

    def window_sizes(self, n_words: int) -> set[int]:
        """Return the window sizes to index: one for the full item and one for the shortest part that could match."""
        overlap_words = min(self.shingle_words - 1, n_words)
        min_words = overlap_words + math.ceil(
            self.similarity * (n_words - overlap_words)
        )
        return {window_size(n_words), window_size(min_words)} - {0}


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) it contains. Clean documents are omitted.

    The output has `doc_id`, `item_id`, and the best window's `start`, `end` (word offsets, end exclusive) and
    `similarity`. Ties are broken by fingerprint distance within the radius, then by earliest window. Case and
    punctuation are ignored. An item matches whenever a window of its length meets the similarity threshold, whether the
    occurrence is verbatim, truncated or edited.

    Null texts and texts with no words never match, on either side. IDs are passed through, including nulls. Duplicate
    documents are each reported; items are deduplicated. Texts are searched in full regardless of length. Empty input
    produces no rows.
    """
    blocks = _broadcast_benchmark_blocks(benchmark, config.block_bytes)
    match_dfs = (
        docs.select("doc_id", _build_matches_column(block, config).alias("found"))
        for block in blocks
    )
    return reduce(DataFrame.union, match_dfs).select("doc_id", inline("found"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows for which `find_benchmark_matches` finds no match, preserving all columns."""
    for block_idx, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, config.block_bytes)
    ):
        # Materialize between blocks so that a task never holds more than one block's indexes in memory.
        docs = (materialize_as_parquet(docs) if block_idx else docs).filter(
            F.size(_build_matches_column(block, config)) == 0
        )
    return docs


def window_size(n_words: int) -> int:
    """Round an item length down to its three most significant bits (losing under 20%), then cap it at `MAX_WINDOW`."""
    dropped_bits = max(n_words.bit_length() - 3, 0)
    return min(n_words >> dropped_bits << dropped_bits, MAX_WINDOW)


def _build_matches_column(block: Broadcast, config: OverlapConfig) -> Column:
    match_udf = make_text_udf(
        lambda: BenchmarkMatcher(block.value, config).find,
        _MATCHES_SCHEMA,
        _SLICE_BYTES,
    )
    # Mark the UDF nondeterministic so that the optimizer does not duplicate it in an inferred filter.
    return match_udf.asNondeterministic()("text")


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Hash-partition the distinct items into one or more blocks of about `block_bytes` and broadcast each block."""
    items_df = benchmark.select(col("item_id").cast("bigint"), "text").filter(
        "text != ''"
    )
    n_blocks = count_text_bytes(items_df) // block_bytes + 1
    for block_idx in range(n_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        ).distinct()
        yield benchmark.sparkSession.sparkContext.broadcast(
            list(map(tuple, block_df.collect()))
        )


class BenchmarkMatcher:
    """Matches texts against one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], config: OverlapConfig):
        self._overlap = config
        self._item_ids = [item_id for item_id, _ in items]
        self._items = _TokenizedBatch(
            pa.array([text for _, text in items], pa.string())
        )
        # For each size, index enough windows to cover the whole item: usually one prefix and one suffix.
        windows = [
            (item, offset, size)
            for item, n_words in enumerate(self._items.words.counts.tolist())
            for size in config.window_sizes(n_words)
            for offset in (*range(0, n_words - size, size), n_words - size)
        ]
        windows = np.array(windows, np.int64).reshape(-1, 3)
        self._indexes = {}
        for size in np.unique(windows[:, 2]).tolist():
            item_indices, offsets, _ = windows[windows[:, 2] == size].T
            fingerprints = self._items.simhash.fingerprints(size)[
                self._items.words.bounds[item_indices] + offsets
            ]
            self._indexes[size] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
                offsets,
            )
        self._anchors = _AnchorIndex(self._items, config)

    def find(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the best match of every benchmark item it contains."""
        batch = _TokenizedBatch(texts)
        bounds = batch.words.bounds
        item_bounds = self._items.words.bounds
        best_matches = [{} for _ in range(len(texts))]
        visited = set()
        simhash_candidates = [
            (row, item, start, 1)
            for _, start, row, item in sorted(self._candidates(batch))
        ]
        for row, item, start, upper_bound in chain(
            simhash_candidates, self._anchors.candidates(batch)
        ):
            best_similarity = (
                best_matches[row][item][-1] if item in best_matches[row] else 0
            )
            if best_similarity >= upper_bound or (row, item, start) in visited:
                continue
            visited.add((row, item, start))
            item_start, item_end = item_bounds[item : item + 2]
            start, end = max(start, bounds[row]), min(
                start + item_end - item_start, bounds[row + 1]
            )
            length = min(self._overlap.shingle_words, item_end - item_start)
            item_weights = self._items.shingles(item_start, item_end, length)
            window_weights = batch.shingles(start, end, length)
            similarity = (item_weights & window_weights).total() / max(
                item_weights.total(), window_weights.total()
            )
            if similarity >= self._overlap.similarity and similarity > best_similarity:
                best_matches[row][item] = (
                    self._item_ids[item],
                    start - bounds[row],
                    end - bounds[row],
                    similarity,
                )
        return pa.array(
            [list(matches.values()) for matches in best_matches],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    def _candidates(
        self, batch: _TokenizedBatch
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (distance, implied item start, row, item) for each window within the Hamming radius."""
        bounds = batch.words.bounds
        for size, (index, item_indices, offsets) in self._indexes.items():
            starts, windows, distances = index.search(batch.simhash.fingerprints(size))
            rows = np.searchsorted(bounds, starts, "right") - 1
            in_bounds = starts + size <= bounds[rows + 1]
            columns = (
                distances,
                starts - offsets[windows],
                rows,
                item_indices[windows],
            )
            yield from zip(*(column[in_bounds].tolist() for column in columns))


class _AnchorIndex:
    """Inverted index of each item's rarest shingles that finds every window that could match (prefix filtering).

    Items shorter than one shingle have no anchors and can only match exactly.
    """

    def __init__(self, items: _TokenizedBatch, config: OverlapConfig):
        self._length = config.shingle_words
        self._similarity = config.similarity
        self._spans = items.words.counts - self._length + 1
        shingles = [
            items.shingles(start, end, self._length)
            for start, end in pairwise(items.words.bounds)
        ]
        self._totals = [weights.total() for weights in shingles]
        self._shingles = [np.array(sorted(weights), np.uint64) for weights in shingles]
        frequencies = Counter(chain.from_iterable(shingles))
        anchors = []
        for item, weights in enumerate(shingles):
            remaining_weight = self._totals[item]
            for shingle in sorted(
                weights, key=lambda shingle: (frequencies[shingle], -weights[shingle])
            ):
                anchors.append((shingle, item))
                remaining_weight -= weights[shingle]
                if remaining_weight / self._totals[item] < self._similarity:
                    break
        self._anchors, self._owners = (
            np.array(sorted(anchors), np.uint64).reshape(-1, 2).T.copy()
        )
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[self._anchors >> (64 - _FILTER_BITS)] = True

    def candidates(
        self, batch: _TokenizedBatch
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (row, item, window start, similarity upper bound) for each candidate window."""
        shingles = hash_windows(batch.hashes, self._length)
        bounds = batch.words.bounds
        cumsum = counts_to_offsets(batch.words.lengths)
        for row, item, first_hit, last_hit in self._runs(shingles, bounds):
            span = self._spans[item]
            starts = np.arange(first_hit - span + 1, last_hit + 1)
            pos = np.arange(
                max(starts[0], bounds[row]),
                min(last_hit + span, bounds[row + 1] - self._length + 1),
            )
            weights = (cumsum[pos + self._length] - cumsum[pos]) * isin_sorted(
                shingles[pos], self._shingles[item]
            )
            start_sums, end_sums = counts_to_offsets(weights)[
                np.searchsorted(pos, [starts, starts + span])
            ]
            upper_bounds = np.minimum((end_sums - start_sums) / self._totals[item], 1)
            for window in np.flatnonzero(upper_bounds >= self._similarity):
                yield row, item, starts[window], upper_bounds[window]

    def _runs(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> list[tuple[int, int, int, int]]:
        """Merge anchor hits less than a window apart into runs of (row, item, first position, last position)."""
        positions = np.flatnonzero(self._possible[shingles >> (64 - _FILTER_BITS)])
        starts, ends = (
            np.searchsorted(self._anchors, shingles[positions], side)
            for side in ("left", "right")
        )
        positions, items = (
            np.repeat(positions, ends - starts),
            self._owners[ranges(starts, ends - starts)],
        )
        rows = np.searchsorted(bounds, positions, "right") - 1
        runs_by_key = defaultdict(list)
        for row, item, pos in zip(rows.tolist(), items.tolist(), positions.tolist()):
            runs = runs_by_key[row, item]
            runs.append(
                (
                    (
                        runs.pop()[0]
                        if runs and pos - runs[-1][1] < self._spans[item]
                        else pos
                    ),
                    pos,
                )
            )
        return [(*key, *run) for key, runs in runs_by_key.items() for run in runs]


class _TokenizedBatch:
    """A batch of texts as hashed words, lowercased and stripped of punctuation."""

    def __init__(self, texts: pa.Array):
        self.words = Words.without_punctuation(*to_padded_bytes(pc.utf8_lower(texts)))
        self.hashes = self.words.hashes()
        self.simhash = SlidingSimHash(
            self.hashes, np.minimum(self.words.lengths, MAX_WEIGHT)
        )

    def shingles(self, start: int, end: int, length: int) -> Counter:
        """Return the total weight of each shingle in a range of words, keyed by shingle hash."""
        cumsum = counts_to_offsets(self.words.lengths[start:end])
        shingles = hash_windows(self.hashes[start:end], length).tolist()
        weights = Counter()
        for shingle, weight in zip(
            shingles, (cumsum[length:] - cumsum[:-length]).tolist()
        ):
            weights[shingle] += weight
        return weights
