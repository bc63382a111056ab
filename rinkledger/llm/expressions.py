"""Column expressions and small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

SIEVE_WORDS = 1 << 19


def coalesce_empty(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col_name, lit("")).alias(col_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not reuse subexpressions across lambda functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty array. Doubling the stride takes O(n log n) steps instead of O(n^2)."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    return let(
        numbers,
        lambda xs: aggregate(
            sequence(lit(0), log2(size(xs)).cast("int")), xs, add_shifted
        ),
    )


def make_temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose `join_key` is in `keys_df`, plus some false positives, to reduce the shuffle of an exact join.

    The filter is a hash bitmap with at most `SIEVE_WORDS` rows of 16 bytes, so it can always be broadcast. Once
    `keys_df` has tens of millions of keys, the bitmap saturates and most rows pass.
    """
    index_col = make_temp_column_name()
    bits_col = make_temp_column_name()
    word_index = pmod(xxhash64(join_key), SIEVE_WORDS)
    mask = expr(f"shiftleft(1L, hash(`{join_key}`) & 63)")
    bitmap_df = broadcast(
        keys_df.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    )
    return df.join(
        bitmap_df,
        (word_index == col(index_col)) & (col(bits_col).bitwiseAND(mask) != 0),
        "left_semi",
    )


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def compute_group_count(df: DataFrame, total_bytes: int, max_group_bytes: int) -> int:
    """Return the number of groups needed to keep each within `max_group_bytes`, with at least one group per core."""
    return max(
        -(-total_bytes // max_group_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )
