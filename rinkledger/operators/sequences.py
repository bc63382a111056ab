"""Window calculations over groups that may be too large for one task.

A plain window shuffles a whole group to one task. These operators split each group into slices along
its sort order and give each slice only the context it needs from the preceding ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
)

from rinkledger.storage.workspace import materialize, materialize_measured

# Row count threshold for a skewed slice. Its rows are then sorted in runs of at most 2^20 ids.
CROWD = 100_000
_RUN_BITS = 20
_CENSUS_BUCKETS = 16_384


def with_prefix_sums(
    df: DataFrame, group: Sequence[str], order_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Add the exclusive prefix sum of each non-null integer measure, over the group's strictly preceding rows.

    The slices are range partitions, so they are balanced regardless of the key distribution. They are
    materialized so that a row stays in the same slice if a task is retried.
    """
    range_partitioned = df.withColumns(measures).repartitionByRange(*group, *order_cols)
    sliced = materialize(range_partitioned.withColumn("_slice", spark_partition_id()))

    preceding_slices = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.groupBy(*group, "_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns({name: F.sum(name).over(preceding_slices) for name in measures})
        .dropna(subset=list(measures))
        .withColumn("_opening", lit(True))
    )

    slice_window = Window.partitionBy(*group, "_slice").orderBy(
        asc_nulls_last("_opening"), *order_cols
    )
    ties_window = slice_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        sliced.unionByName(slice_offsets, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(slice_window) - F.sum(name).over(ties_window)
                for name in measures
            }
        )
        .filter("_opening IS NULL")
        .drop("_slice", "_opening")
    )


def with_lookback_columns(
    df: DataFrame,
    group: Sequence[str],
    order_cols: Sequence[str],
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    reach: int,
    slice_width: int,
) -> DataFrame:
    """Add window `columns` that look back at most `reach` along the first sort column.

    That column must hold integers. Rows near the end of a slice are replicated into the next one as
    overlap, and dropped from it afterwards. Rows where it is null are hashed to arbitrary slices,
    in which they sort first.
    """
    position = coalesce(col(order_cols[0]), F.hash(*order_cols)).cast("bigint")
    primary_slice = floor(position / slice_width)
    slices = sequence(primary_slice, floor((position + reach) / slice_width))
    window = Window.partitionBy(*group, "_slice").orderBy(*order_cols)
    return (
        df.withColumn("_slice", explode(slices))
        .withColumns(dict(columns(window)))
        .filter(col("_slice") == primary_slice)
        .drop("_slice")
    )


def with_previous_row(
    df: DataFrame,
    group: Sequence[str],
    time_col: str,
    id_col: str,
    columns: Sequence[str],
    *,
    reach: int,
    slice_width: int,
) -> DataFrame:
    """Deduplicate rows and add the time, id and `columns` of the previous row in the group as `previous_*`.

    Rows are ordered by time and id, and rows with the same id are duplicates. A predecessor is only
    guaranteed to be found if it is at most `reach` earlier, so callers should compare the times. List the
    group's most selective column first. Duplicates sort next to each other, so the shuffle that orders
    the rows also deduplicates them.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"previous_{name}": lag(name).over(window)
            for name in (time_col, id_col, *columns)
        }

    def lag_and_deduplicate(subset_df: DataFrame) -> DataFrame:
        lagged = with_lookback_columns(
            subset_df,
            group,
            [time_col, id_col],
            build_lag_columns,
            reach=reach,
            slice_width=slice_width,
        )
        return lagged.filter(~col(f"previous_{id_col}").eqNullSafe(col(id_col)))

    is_skewed = _build_skew_condition(
        df, F.hash(group[0], floor(col(time_col) / slice_width))
    )
    if is_skewed is None:
        return lag_and_deduplicate(df)

    # Every row of a run except the first has its predecessor in that run. So only the run's first row is
    # processed with the non-skewed rows, along with its last row as a possible predecessor for them.
    run_key = [*group, time_col, "_run"]
    run_window = Window.partitionBy(*run_key).orderBy(id_col)
    flags = {
        "_settled": lag(id_col).over(run_window).isNotNull(),
        "_last": lead(id_col).over(run_window).isNull(),
    }
    runs = (
        df.filter(is_skewed)
        .distinct()
        .withColumn("_run", shiftright(id_col, _RUN_BITS))
        # Fix the partition count: these rows compress so well that adaptive execution would coalesce them again.
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *run_key
        )
        .withColumns({**build_lag_columns(run_window), **flags})
    )
    run_boundaries = runs.filter("NOT _settled OR _last").select(
        *df.columns, "_settled"
    )
    remaining = lag_and_deduplicate(
        df.filter(~is_skewed)
        .withColumn("_settled", lit(False))
        .unionByName(run_boundaries)
    )
    return (
        remaining.filter("NOT _settled")
        .unionByName(runs.filter("_settled").drop("_run", "_last"))
        .drop("_settled")
    )


def _build_skew_condition(df: DataFrame, slice_hash: Column) -> Column | None:
    """Return a predicate covering every skewed slice, or None, from row counts in a fixed number of hash buckets."""
    bucket = pmod(slice_hash, _CENSUS_BUCKETS)
    bucket_counts, metrics = materialize_measured(
        df.groupBy(bucket.alias("bucket")).count(), total=F.sum("count")
    )
    threshold = CROWD + 2 * (metrics["total"] or 0) // _CENSUS_BUCKETS
    skewed_buckets = [
        row.bucket for row in bucket_counts.filter(col("count") > threshold).collect()
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None
