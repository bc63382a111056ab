"""Iterative message passing along graph edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, expr

from rinkledger.operators.joins import broadcast_if_small

EDGES_PER_PIECE = 50_000
EDGES_PER_TASK = 200_000


@contextmanager
def flows_along(
    edges: DataFrame, by: Sequence[str] = ()
) -> Iterator[Callable[[DataFrame, Column], DataFrame]]:
    """Yield `propagate(nodes, value)`, which returns each target `node` with the sum of its messages as `received`.

    Each message is the source's value times the edge `weight`. Edges are partitioned and sorted once,
    so each iteration's join shuffles only the node values. Edges of high-degree nodes are salted into
    buckets, and the node's value is replicated to each bucket.
    """
    source_keys = [*by, "source"]
    salted_keys = [*by, "source", "piece"]
    bucket_counts = edges.groupBy(source_keys).agg(
        ceil(count("*") / EDGES_PER_PIECE).alias("pieces")
    )
    skewed_sources = broadcast_if_small(bucket_counts.filter("pieces > 1"))

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.join(skewed_sources, source_keys, "left").fillna({"pieces": 1})

    salted = with_bucket_count(edges).selectExpr(
        *source_keys, "pmod(xxhash64(target), pieces) AS piece", "target", "weight"
    )
    # Each iteration runs one task per partition, and each task adds driver overhead, so scale with the edge count.
    n_partitions = edges.count() // EDGES_PER_TASK + 1
    partitioned_edges = (
        salted.repartition(n_partitions, *salted_keys)
        .sortWithinPartitions(*salted_keys)
        .persist()
    )

    def propagate(nodes: DataFrame, value: Column) -> DataFrame:
        values = with_bucket_count(
            nodes.select(*by, col("node").alias("source"), value.alias("value"))
        )
        replicated = values.selectExpr(
            *source_keys, "explode(sequence(0, pieces - 1)) AS piece", "value"
        )
        messages = partitioned_edges.join(
            replicated.hint("merge"), salted_keys
        ).groupBy(*by, col("target").alias("node"))
        return messages.agg(expr("sum(weight * value) AS received"))

    try:
        # Materialize the cache first; the planner cannot rely on its partitioning until then.
        partitioned_edges.count()
        yield propagate
    finally:
        partitioned_edges.unpersist()
