"""Latency metrics for the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    date_from_unix_date,
    floor,
    unix_micros,
    unix_seconds,
)

_ON_TIME_SECONDS = 60
LATE_AFTER_SECONDS = 600


def summarize_daily_latency(feed: DataFrame) -> DataFrame:
    """Count messages per UTC day of receipt, bucketed by latency from shot to receipt.

    The buckets are mutually exclusive: untimed, early (the rink's clock is ahead), prompt, delayed and late.
    """
    delay = (unix_micros("received_at") - unix_micros("shot_at")) / 1e6
    day = date_from_unix_date(floor(unix_seconds("received_at") / 86_400).cast("int"))
    return feed.groupBy(day.alias("day")).agg(
        count("*").alias("messages"),
        count_if(delay.isNull()).alias("untimed"),
        count_if(delay < 0).alias("early"),
        count_if(delay.between(0, _ON_TIME_SECONDS)).alias("prompt"),
        count_if((delay > _ON_TIME_SECONDS) & (delay <= LATE_AFTER_SECONDS)).alias(
            "delayed"
        ),
        count_if(delay > LATE_AFTER_SECONDS).alias("late"),
        F.max(delay).alias("longest_delay_seconds"),
    )
