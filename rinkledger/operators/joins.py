"""Join helpers for nullable or skewed keys, and size-aware broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnotnull, isnull

from rinkledger.storage.workspace import (
    get_setting_bytes,
    materialize,
    materialize_measured,
)

BYTES_PER_FIELD = 16
SIEVE_WORDS = 1 << 20
# With this many keys, the Bloom filter's false positive rate is about 0.2%.
SIEVE_KEYS = 2 * SIEVE_WORDS


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other.

    A null-safe condition never reuses the partitioning of an upstream aggregate, so each side gets
    its own shuffle. Adaptive query execution needs that plan shape to see a side's actual size and
    either broadcast it or split its skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def build_key_filter(
    lookup_df: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps the rows whose `key` occurs in `lookup_df`.

    The min/max range of each integer key column is also applied as a predicate, which lets a Parquet
    scan skip the files and row groups outside it.
    """
    keys_df = lookup_df.select(*key).distinct()
    integer_cols = [
        name for name, dtype in keys_df.dtypes if dtype in ("int", "bigint")
    ]
    bounds = {
        f"{agg}_{name}": expr(f"{agg}(`{name}`)")
        for name in integer_cols
        for agg in ("min", "max")
    }
    keys_df, metrics = materialize_measured(
        keys_df, size=estimate_size_bytes(keys_df), **bounds
    )

    def filter_by_key(df: DataFrame) -> DataFrame:
        for name in integer_cols:
            df = df.filter(
                isnull(name)
                | col(name).between(metrics[f"min_{name}"], metrics[f"max_{name}"])
            )
        return null_safe_join(
            df, broadcast_within_limit(keys_df, metrics["size"]), key, "left_semi"
        )

    return filter_by_key


def build_key_splitter(
    lookup_df: DataFrame, key: Sequence[str]
) -> Callable[..., tuple[DataFrame, DataFrame]]:
    """Return a function that splits rows, without a shuffle, into those whose `key` may be in `lookup_df` and the rest.

    Only the candidates then need an exact join. The key must have the same types on both sides; nulls match. The
    split uses a Bloom filter of at most `SIEVE_WORDS` rows of 16 bytes, so it can always be broadcast. Its false
    positive rate is about 5% at ten million keys, and over 50% at a hundred million. Rows that satisfy the optional
    `force_include` condition are treated as candidates regardless of their key.
    """
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    word_index = expr(f"pmod({key_hash}, {SIEVE_WORDS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_df = broadcast(
        materialize(
            lookup_df.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_marks")
            )
        )
    )
    might_contain = (word_index == col("_word")) & (
        col("_marks").bitwiseAND(mask) == mask
    )

    def split_by_key(
        df: DataFrame, force_include: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        unmatched = df.join(bloom_df, might_contain, "left_anti")
        if force_include is None:
            return df.join(bloom_df, might_contain, "left_semi"), unmatched
        candidates = (
            df.join(bloom_df, might_contain, "left")
            .filter(isnotnull("_word") | force_include)
            .drop(*bloom_df.columns)
        )
        return candidates, unmatched.filter(~force_include.eqNullSafe(True))

    return split_by_key


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join side and add a broadcast hint if its measured size is within the threshold.

    Knowing the size before the join is planned avoids shuffling the other side. A side that is too
    large is returned without a hint and falls back to a shuffle join.
    """
    materialized_df, metrics = materialize_measured(df, size=estimate_size_bytes(df))
    return broadcast_within_limit(materialized_df, metrics["size"])


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates a flat DataFrame's in-memory size, counting strings at full length."""
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_size = " + ".join([f"{BYTES_PER_FIELD * len(df.columns)}L", *string_sizes])
    return expr(f"coalesce(sum({row_size}), 0)")


def fits_broadcast_threshold(spark: SparkSession, size: int) -> bool:
    """Check whether `size` bytes fit the session's broadcast threshold. A threshold of -1 disables broadcasts."""
    return size <= get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def broadcast_within_limit(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to `df` if its known `size` in bytes is within the session's threshold."""
    return broadcast(df) if fits_broadcast_threshold(df.sparkSession, size) else df
