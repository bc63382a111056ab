"""Detect goals in the live feed that are quickly followed by an opponent's goal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from rinkledger.functions.shots import has_known_side, is_goal
from rinkledger.storage.tables import KeyedTable
from rinkledger.streaming.runner import StreamRun

REPLY_WINDOW_SECONDS = 300
_MICROS_PER_SECOND = 1_000_000
_NUM_BUCKETS = 8
_REPLY_KEY = ("season", "game_id", "goal_shot_id", "reply_shot_id")


def maintain_quick_replies(
    feed: DataFrame, run: StreamRun, window_seconds: int = REPLY_WINDOW_SECONDS
) -> KeyedTable:
    """Maintain the `quick_replies` table: each goal/reply pair within `window_seconds`, with its minimum gap.

    State is keyed by side and time bucket of length `window_seconds`. Each entry holds that side's goals and the
    opponent's goals from the same and the next bucket. Whichever goal of a pair arrives second updates the entry,
    and its pairs are recomputed. Keys are salted to spread a skewed time bucket across several tasks.
    """
    goals = feed.filter(
        is_goal() & has_known_side() & col("shot_at").isNotNull()
    ).selectExpr(
        "season",
        "game_id",
        "team = 'HOME' AS home",
        "named_struct('id', shotID, 'at', unix_micros(shot_at)) AS goal",
        f"unix_micros(shot_at) DIV {window_seconds * _MICROS_PER_SECOND} AS slot",
    )
    goal_key = struct(lit(False), "home", "slot", pmod(F.hash("goal.id"), _NUM_BUCKETS))
    reply_keys = [
        struct(lit(True), ~col("home"), col("slot") - offset, lit(salt))
        for offset in (0, 1)
        for salt in range(_NUM_BUCKETS)
    ]
    key_schema = "struct<replies:boolean,first_home:boolean,first_slot:bigint,lane:int>"
    salted_df = goals.select(
        "*", inline(array(*(key.cast(key_schema) for key in (goal_key, *reply_keys))))
    )
    grouped_df = salted_df.groupBy(
        "season", "game_id", "first_home", "first_slot", "lane"
    ).agg(
        collect_set(when(~col("replies"), col("goal"))).alias("firsts"),
        collect_set(when(col("replies"), col("goal"))).alias("seconds"),
    )
    replies = run.keyed_table(
        "quick_replies", _REPLY_KEY, like=_find_reply_pairs(grouped_df, window_seconds)
    )
    run.for_each_update(
        _find_reply_pairs(grouped_df, window_seconds),
        lambda pairs, batch_id: replies.fold_in(pairs, _merge_min_gaps, batch_id),
    )
    return replies


def _find_reply_pairs(grouped_df: DataFrame, window_seconds: int) -> DataFrame:
    return (
        grouped_df.withColumn("first", explode("firsts"))
        .withColumn("second", explode("seconds"))
        .filter(
            f"first.id <> second.id AND second.at - first.at BETWEEN 1 AND {window_seconds * _MICROS_PER_SECOND}"
        )
        .selectExpr(
            "season",
            "game_id",
            "first.id AS goal_shot_id",
            "second.id AS reply_shot_id",
            f"(second.at - first.at) DIV {_MICROS_PER_SECOND} AS gap_seconds",
        )
    )


def _merge_min_gaps(stored: DataFrame, pairs: DataFrame) -> DataFrame:
    return (
        stored.unionByName(pairs)
        .groupBy(*_REPLY_KEY)
        .agg(F.min("gap_seconds").alias("gap_seconds"))
    )
