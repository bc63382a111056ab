"""Single-pass approximate aggregations over sales records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

# Per-partition sketches are first merged into this many groups, so no single task merges all of them.
_MERGE_GROUPS = 256


def frequent_publishers(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate record counts for publishers with more than `min_share` of the records, ignoring null publishers.

    A frequent-items sketch keeps the long tail of small publishers out of the shuffle. It is sized for an
    error below `min_share / 4`, and estimated shares of at least `0.75 * min_share` are reported. As a result,
    every publisher above `min_share` is returned, and none below `min_share / 2` is.
    """
    threshold = 0.75 * min_share
    max_items_tracked = math.ceil(15 / min_share)
    top_k = math.ceil(1.5 / threshold)
    summary = (
        sales.filter("Publisher IS NOT NULL")
        .select(
            "Publisher", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("records"),
            expr(f"approx_top_k_accumulate(Publisher, {max_items_tracked}) AS sketch"),
        )
        # Combining sketches fails on an empty partition unless the aggregate has a grouping key.
        .groupBy(lit("all"))
        .agg(
            F.sum("records").alias("total_records"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return summary.select(
        estimates.alias("Publisher", "estimated_records"), "total_records"
    ).filter(col("estimated_records") >= threshold * col("total_records"))
