"""Near-duplicate document detection using locality-sensitive hashing (LSH) on SetSketch registers.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further work.
2. Nodes that match on a full band of registers share a bucket and become candidate pairs.
3. Buckets are merged into neighbourhoods around central nodes (pivots). Each node is then shuffled once per
   neighbourhood rather than once per band or per pair.
4. Neighbourhoods are partitioned into tiles of bounded size. Each task filters a tile's candidates by maximum-likelihood
   similarity, verifies the rest on their full sets, and returns a spanning forest. Pairs are never materialized as rows.
5. The connected components of those forests are the duplicate groups.

A large cluster of near-duplicates takes linear work, since members linked to their pivot need not be compared with each
other. Members with too many unique shingles are pruned. Only the remaining members are compared with the whole cluster,
tile by tile, so that no candidate is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from rinkledger.llm import setsketch
from rinkledger.llm.batches import (
    Words,
    counts_to_offsets,
    isin_sorted,
    is_run_start,
    from_binary,
    ranges,
    to_padded_bytes,
    make_text_udf,
    to_binary,
    to_lists,
    to_struct,
    hash_windows,
)
from rinkledger.llm.expressions import prefilter_by_bitmap, make_temp_column_name
from rinkledger.operators.graphs.components import connected_components
from rinkledger.operators.joins import null_safe_join
from rinkledger.storage.workspace import materialize_as_parquet

# Fixed overhead added to each node's shingle count, so that a block is bounded in node count as well as in bytes.
_NODE_WEIGHT = 500
_VERIFY_BATCH_SIZE = 32
_SKETCH_SLICE_BYTES = 1 << 19
_FEATURE_TYPES = {
    "n_shingles": "bigint",
    "shingles": "array<bigint>",
    "digest": "binary",
    "registers": "binary",
}
_MEMBER_COLUMNS = ("pivot", "node", "shingles", "registers")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for candidate generation.

    With the default bands, the false negative rate is about 1 in 200,000 for a pair exactly at the threshold, and
    below 1 in 100 million for a pair with 80 percent similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 80
    band_registers: int = 7
    block_shingles: int = 500_000

    def __post_init__(self):
        if not 1 <= self.band_registers <= 8:
            raise ValueError("A band holds one to eight registers")

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_estimate(self) -> float:
        """Cutoff for estimates: five standard errors and one grid step below the threshold, to retain true matches."""
        threshold = self.percent / 100
        return (
            threshold
            - 5 * math.sqrt(threshold * (1 - threshold) / self.registers)
            - 1 / setsketch.GRID_POINTS
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents by linking those whose shingle sets have a Jaccard similarity of at least `config.percent`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle uses its whole word sequence
    as a single shingle. Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    connected component) and `kept` (whether `component_id` equals `doc_id`).

    Null or blank texts are never linked. Duplicate rows get the same result, and different texts with the same id may
    end up in one group. A row with a null id joins the group of a row with an identical shingle set; if there is none,
    it has a null component and is kept. Texts are never truncated. Empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize_as_parquet(
        _compute_shingle_features(texts, config, "n_shingles", "digest", "registers")
    )
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = materialize_as_parquet(
        linkable.groupBy("digest", "n_shingles", "registers").agg(
            F.min("doc_id").alias("node")
        )
    )
    members = materialize_as_parquet(
        _build_neighbourhoods(_find_candidate_buckets(nodes, config))
    )
    edges = _build_spanning_forest(
        materialize_as_parquet(_attach_shingle_sets(members, texts, config)), config
    )
    components = connected_components(
        edges.selectExpr("node AS source", "root AS target")
    )
    labels = nodes.join(components, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS component"
    )
    grouped = null_safe_join(sketches.drop("registers"), labels, ["digest"], "left")
    component = coalesce("component", "doc_id")
    is_canonical = component.eqNullSafe(col("doc_id"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns.

    Rows with the same id are deduplicated to the first in text order. All rows with a null id are kept.
    """
    canonical_ids = group_near_duplicates(docs, config).filter("kept").select("doc_id")
    rank_col = make_temp_column_name()
    canonical_docs = docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    )
    ranked = canonical_docs.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .drop(rank_col)
        .union(docs.filter("doc_id IS NULL"))
    )


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words = Words.between_spaces(*to_padded_bytes(pc.ascii_lower(texts)))
    hashes = words.hashes()
    windows = hash_windows(hashes, shingle_words)
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count < shingle_words:
            yield hash_windows(hashes[start : start + count], count, seed=count)[:1]
        else:
            shingles = np.sort(windows[start : start + count - shingle_words + 1])
            yield shingles[is_run_start(shingles)]


def _compute_shingle_features(
    texts: DataFrame, config: SimilarityConfig, *feature_names: str
) -> DataFrame:
    """Replace `text` with the requested features: any of `n_shingles`, `shingles`, `digest` (128-bit), `registers`."""

    def compute_features(batch: pa.Array) -> pa.Array:
        sets = list(iter_shingle_sets(batch, config.shingle_words))
        shingles = np.concatenate(sets)
        offsets = counts_to_offsets([len(shingle_set) for shingle_set in sets])
        registers = setsketch.build_sketches(shingles, offsets, config.registers)
        fields = {
            "n_shingles": np.diff(offsets),
            "shingles": to_lists(shingles.view(np.int64), offsets),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "registers": to_binary(
                registers, np.arange(len(offsets)) * config.registers
            ),
        }
        return to_struct(**{name: fields[name] for name in feature_names})

    schema = ", ".join(f"{name} {_FEATURE_TYPES[name]}" for name in feature_names)
    features = make_text_udf(lambda: compute_features, schema, _SKETCH_SLICE_BYTES)(
        "text"
    )
    return texts.withColumn("text", features).select("*", "text.*").drop("text")


def _find_candidate_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per node and LSH bucket, excluding singleton buckets. `crowd` is the bucket size."""
    width = config.band_registers
    bands = nodes.withColumn("band", explode(sequence(lit(0), lit(config.bands - 1))))
    bucket = xxhash64("band", substring("registers", col("band") * width + 1, width))
    entries = bands.select("node", "n_shingles", bucket.alias("bucket"))
    sizes = materialize_as_parquet(
        entries.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    return materialize_as_parquet(
        null_safe_join(prefilter_by_bitmap(entries, sizes, "bucket"), sizes, ["bucket"])
    )


def _build_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return (`pivot`, `node`, `n_shingles`) rows such that any two nodes in a bucket share a pivot.

    A node's centrality is the total size of its buckets. Each bucket's leader is its most central node, and its pivot
    is the most central node that shares any bucket with that leader.
    """
    centrality = F.sum("crowd").over(Window.partitionBy("node"))
    ranked = entries.select(
        "bucket", struct(centrality.alias("company"), "node").alias("rank")
    )
    leaders = ranked.groupBy("bucket").agg(F.max("rank").alias("leader"))
    with_leader = materialize_as_parquet(
        null_safe_join(entries, leaders, ["bucket"]).drop("bucket", "crowd").distinct()
    )
    pivots = with_leader.groupBy(col("node").alias("via")).agg(
        F.max("leader")["node"].alias("pivot")
    )
    with_pivot = null_safe_join(
        with_leader.withColumn("via", col("leader.node")), pivots, ["via"]
    )
    return with_pivot.select("pivot", "node", "n_shingles").distinct()


def _attach_shingle_sets(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add each member's `shingles` and `registers`, and its neighbourhood's block count as `n_blocks`."""
    block_counts = members.groupBy("pivot").agg(
        _count_required_blocks(lit(True), config).alias("n_blocks")
    )
    candidates = prefilter_by_bitmap(
        texts.withColumnRenamed("doc_id", "node"), members, "node"
    ).distinct()
    with_text = null_safe_join(
        null_safe_join(members, block_counts, ["pivot"]), candidates, ["node"]
    )
    return _compute_shingle_features(with_text, config, "shingles", "registers")


def _count_required_blocks(condition: Column, config: SimilarityConfig) -> Column:
    weight = when(condition, col("n_shingles") + _NODE_WEIGHT).otherwise(0)
    return ceil(F.sum(weight) / config.block_shingles)


def _build_spanning_forest(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a spanning forest of all verified links as (`pivot`, `node`, `root`) rows."""

    def link_tiles(tile_rows: DataFrame) -> DataFrame:
        tiles = tile_rows.groupBy("pivot", "low", "high")
        schema = "pivot bigint, node bigint, root bigint"
        return materialize_as_parquet(
            tiles.applyInArrow(lambda tile: _link_tile(tile, config), schema)
        )

    forest = link_tiles(_build_pivot_tiles(members))
    multi_block = members.filter("n_blocks > 1")
    if multi_block.isEmpty():
        return forest
    pivot_linked = forest.filter("root = pivot").distinct()
    remaining = null_safe_join(
        _prune_unmatchable_members(multi_block, config),
        pivot_linked,
        ["pivot", "node"],
        "left",
    )
    remaining = materialize_as_parquet(
        remaining.withColumn("settled", expr("node = pivot OR root IS NOT NULL"))
    )
    counts = remaining.groupBy("pivot").agg(
        _count_required_blocks(~col("settled"), config).alias("n_open"),
        _count_required_blocks(col("settled"), config).alias("n_settled"),
    )
    return forest.union(
        link_tiles(
            _build_unlinked_tiles(
                null_safe_join(remaining, counts.filter("n_open > 0"), ["pivot"])
            )
        )
    )


def _prune_unmatchable_members(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot reach the threshold because too many of their shingles appear in no neighbour.

    This eliminates large clusters of otherwise different documents that share a boilerplate passage.
    """
    hashed = members.withColumn("content", xxhash64("shingles"))
    by_shingle = hashed.select(
        "pivot", "content", explode("shingles").alias("shingle")
    ).groupBy("pivot", "shingle")
    unique = by_shingle.agg(
        F.min("content").alias("content"), F.count("*").alias("holders")
    ).filter("holders = 1")
    counts = unique.groupBy("pivot", "content").agg(F.count("*").alias("private"))
    can_match = 100 * coalesce("private", lit(0)) <= (100 - config.percent) * col(
        "n_shingles"
    )
    return (
        null_safe_join(hashed, counts, ["pivot", "content"], "left")
        .filter(can_match)
        .select(members.columns)
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood block, replicating the pivot to every block."""
    blocks = "if(node = pivot, sequence(0L, n_blocks - 1), array(pmod(xxhash64(node), n_blocks)))"
    with_block = members.selectExpr(
        *_MEMBER_COLUMNS, "node = pivot AS settled", f"explode({blocks}) AS block"
    )
    return with_block.selectExpr("*", "block AS low", "block AS high")


def _build_unlinked_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of members not yet linked to their pivot with itself and with every other block."""
    block = "if(settled, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open)) AS block"
    partners = (
        "explode(sequence(0L, n_open + if(settled, 0, n_settled) - 1)) AS partner"
    )
    paired = members.selectExpr(*_MEMBER_COLUMNS, "settled", block, partners)
    return paired.selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )


def _link_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Link similar nodes between the tile's low and high blocks, skipping pairs that are already connected."""
    tile = tile.sort_by(
        [("block", "ascending"), ("settled", "descending"), ("node", "ascending")]
    )
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    sets = _TileSets(tile, config)
    initial_roots = np.where(tile["settled"].to_numpy(), pivot, nodes)
    roots = initial_roots.copy()
    high_start = np.searchsorted(blocks, high)
    for row in np.flatnonzero(blocks == low):
        start = max(row + 1, high_start)
        candidates = sets.plausible(
            row, start + np.flatnonzero(roots[start:] != roots[row])
        )
        while len(candidates):
            matched_roots = roots[
                np.append(sets.confirmed(row, candidates[:_VERIFY_BATCH_SIZE]), row)
            ]
            roots[isin_sorted(roots, np.sort(matched_roots))] = (
                pivot if pivot in matched_roots else matched_roots.min()
            )
            candidates = candidates[_VERIFY_BATCH_SIZE:]
            candidates = candidates[roots[candidates] != roots[row]]
    changed = roots != initial_roots
    return pa.table(
        {
            "pivot": np.full(changed.sum(), pivot),
            "node": nodes[changed],
            "root": roots[changed],
        }
    )


class _TileSets:
    """Sketches and full shingle sets of a tile's nodes, indexed by row number."""

    def __init__(self, tile: pa.Table, config: SimilarityConfig):
        self.likeness = config
        self.shingles = pc.list_flatten(tile["shingles"]).to_numpy().view(np.uint64)
        self.bounds = counts_to_offsets(
            pc.list_value_length(tile["shingles"]).to_numpy()
        )
        self.sizes = np.diff(self.bounds)
        self.registers = from_binary(tile["registers"])[0].reshape(-1, config.registers)
        bands = np.zeros((tile.num_rows, config.bands, 8), np.uint8)
        bands[:, :, : config.band_registers] = self.registers.reshape(
            tile.num_rows, config.bands, -1
        )
        self.bands = bands.view(np.uint64)[:, :, 0]

    def plausible(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates that share a band with `row` and meet the estimate cutoff, most similar first."""
        candidates = candidates[(self.bands[candidates] == self.bands[row]).any(axis=1)]
        if not len(candidates):
            return candidates
        registers, sizes = self.registers, self.sizes
        estimates = setsketch.estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        order = np.argsort(-estimates, kind="stable")
        return candidates[order[estimates[order] >= self.likeness.least_estimate]]

    def confirmed(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates whose exact Jaccard similarity with `row` meets the threshold."""
        row_shingles = self.shingles[self.bounds[row] : self.bounds[row + 1]]
        sizes = self.sizes[candidates]
        is_shared = isin_sorted(
            self.shingles[ranges(self.bounds[candidates], sizes)], row_shingles
        )
        n_shared = np.add.reduceat(
            is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * n_shared
            >= self.likeness.percent * (len(row_shingles) + sizes - n_shared)
        ]
