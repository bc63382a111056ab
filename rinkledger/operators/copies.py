"""Row deduplication, assuming that rows with the same non-null integer id are identical.

Duplicates are rare, so an id-only scan first finds the candidate duplicate ids. Only rows matching
a filter built from those ids are shuffled; all other rows keep their partition and order. Each
task aggregates its own duplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    shiftright,
)

from rinkledger.operators.joins import (
    broadcast_if_small,
    build_key_filter,
    build_key_splitter,
)
from rinkledger.storage.workspace import materialize_as_parquet


def deduplicate_with_counts(
    df: DataFrame, id_column: str, reread: bool = False
) -> DataFrame:
    """Deduplicate rows and add a `copies` column with each row's occurrence count.

    Set `reread` if the result will be reused: the shuffled rows are materialized, so each read scans `df` only once.
    """
    unique, deduplicated = split_duplicate_candidates(df, id_column)
    return unique.unionByName(
        materialize_as_parquet(deduplicated) if reread else deduplicated
    )


def split_duplicate_candidates(
    df: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the result of `deduplicate_with_counts` in two parts: unshuffled unique rows and deduplicated candidates."""
    candidates, unique = build_key_splitter(
        _find_candidate_duplicate_ids(df, id_column), [id_column]
    )(df)
    return unique.withColumn("copies", lit(1).cast("bigint")), _count_duplicates(
        candidates
    )


def deduplicate(df: DataFrame, id_column: str, reread: bool = False) -> DataFrame:
    """Remove duplicate rows."""
    return deduplicate_with_counts(df, id_column, reread).drop("copies")


def build_new_id_filter(
    incoming: DataFrame, existing: DataFrame, id_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a null-safe filter that drops rows whose id is in `existing`. It is valid only for ids in `incoming`.

    Ids are compared exactly using a bitmap per `id_block`, so each task shuffles one row of `existing` per block.
    """
    block = id_block(id_column)
    bit = coalesce(id_bit(id_column), lit(1))
    min_id, max_id = incoming.agg(F.min(id_column), F.max(id_column)).first()
    existing_in_range = existing.filter(
        isnull(id_column) | col(id_column).between(min_id, max_id)
    )
    bitmaps = existing_in_range.groupBy(block.alias("_block")).agg(
        bit_or(bit).alias("_known")
    )
    overlapping = broadcast_if_small(
        bitmaps.transform(
            build_key_filter(incoming.select(block.alias("_block")), ["_block"])
        )
    )
    id_exists = block.eqNullSafe(col("_block")) & (col("_known").bitwiseAND(bit) != 0)
    return lambda df: df.join(overlapping, id_exists, "left_anti")


def id_block(id_column: str) -> Column:
    """Return the index of the block of 64 consecutive ids that contains the row's id."""
    return shiftright(id_column, 6)


def id_bit(id_column: str) -> Column:
    """Return the bitmask for the row's id within its `id_block`."""
    return expr(f"shiftleft(1L, int(`{id_column}` & 63))")


def count_distinct_in_block(id_column: str) -> Column:
    """Return a bitmap aggregate for the exact number of distinct ids within one `id_block`."""
    return bit_count(bit_or(id_bit(id_column)))


def _find_candidate_duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return all duplicate ids, possibly with a few false positives.

    An id that occurs an even number of times cancels out of its block's XOR. If those ids do not account for
    all of the block's surplus rows, every id in the block is a candidate.
    """
    bit = id_bit(id_column)
    block_stats = df.groupBy(id_block(id_column).alias("block")).agg(
        (count("*") - count_distinct_in_block(id_column)).alias("surplus"),
        bit_or(bit).alias("present"),
        bit_or(bit).bitwiseXOR(bit_xor(bit)).alias("even"),
    )
    bit_positions = block_stats.filter("surplus > 0").selectExpr(
        "block",
        "if(bit_count(even) = surplus, even, present) AS suspected",
        "explode(sequence(0, 63)) AS place",
    )
    candidate_id = expr("shiftleft(block, 6) + place").cast(
        df.schema[id_column].dataType
    )
    return bit_positions.filter("bit_get(suspected, place) = 1").select(
        candidate_id.alias(id_column)
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))
