"""Event-time tempo metrics for live games: shot rates and play sessions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from rinkledger.functions.shots import is_goal
from rinkledger.hockey.feed_health import LATE_AFTER_SECONDS
from rinkledger.operators.ranking import first_per_group
from rinkledger.operators.tasks import runs_in_tasks
from rinkledger.operators.totals import add_totals
from rinkledger.storage.tables import KeyedTable
from rinkledger.streaming.retractions import with_retractions
from rinkledger.streaming.runner import StreamRun, deduplicate_stream

LIVE_GAME_KEY = ("season", "game_id")
WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
SESSION_GAP_SECONDS = 600
_SESSION_BOUND_COLUMNS = ("first_shot_at", "last_shot_at")
# Each state entry costs a pandas call, so one entry holds up to 2 ** 6 games with consecutive IDs.
_BLOCK_BITS = 6


def maintain_shot_rates(feed: DataFrame, run: StreamRun) -> KeyedTable:
    """Maintain the `shot_rates` table: distinct on-time shots and goals, and late messages, per sliding window.

    Lateness compares a message's `received_at` with its `shot_at`, so it does not depend on batch boundaries.
    """
    is_late = col("received_at") > col("shot_at") + expr(
        f"INTERVAL {LATE_AFTER_SECONDS} SECONDS"
    )
    counters = when(is_late, lit(["late_messages"])).when(
        is_goal(), lit(["n_shots", "n_goals"])
    )
    # Streaming does not support distinct counts, so deduplicate each (counter, id) and count first occurrences.
    events = feed.withColumn(
        "window", window("shot_at", WINDOW_LENGTH, WINDOW_SLIDE)
    ).select(
        *LIVE_GAME_KEY,
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        explode(counters.otherwise(lit(["n_shots"]))).alias("counter"),
        when(is_late, col("msg_id")).otherwise(col("shotID")).alias("id"),
    )
    key = [*LIVE_GAME_KEY, "window_start", "window_end"]
    counts = [
        count_if(col("counter") == name).alias(name)
        for name in ("n_shots", "n_goals", "late_messages")
    ]
    table = run.keyed_table("shot_rates", key, like=events.groupBy(*key).agg(*counts))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.fold_in(
            batch_df,
            lambda stored, new: add_totals(stored, new.groupBy(*key).agg(*counts), key),
            batch_id,
        )

    run.for_each_update(deduplicate_stream(events), process_batch)
    return table


def maintain_play_sessions(feed: DataFrame, run: StreamRun) -> KeyedTable:
    """Maintain the `play_sessions` table by sessionizing each game's messages on inactivity gaps.

    Each message starts as its own session and is merged with the game's other sessions, so a late message can extend
    a session or bridge two. Spark's session windows could only do this by re-emitting every session.
    """
    sessions = feed.where("shot_at IS NOT NULL").select(
        shiftright("game_id", _BLOCK_BITS).alias("block"),
        *LIVE_GAME_KEY,
        *(unix_micros("shot_at").alias(name) for name in _SESSION_BOUND_COLUMNS),
        lit(1).cast("bigint").alias("messages"),
        is_goal().eqNullSafe(True).cast("bigint").alias("goal_messages"),
    )
    merged_df = with_retractions(sessions, ["season", "block"], _merge_sessions).drop(
        "block"
    )
    changes = merged_df.withColumns(
        {name: timestamp_micros(name) for name in _SESSION_BOUND_COLUMNS}
    )
    table = run.keyed_table(
        "play_sessions", [*LIVE_GAME_KEY, "first_shot_at"], like=changes.drop("sign")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            first_per_group(batch_df, table.key, [desc("sign")]),
            delete_when=col("sign") < 0,
            batch=batch_id,
        )

    run.for_each_update(changes, process_batch)
    return table


@runs_in_tasks
def _merge_sessions(spells: pd.DataFrame) -> pd.DataFrame:
    """Merge each game's sessions that overlap or are at most `SESSION_GAP_SECONDS` apart."""
    game_key = list(LIVE_GAME_KEY)
    spells = spells.sort_values([*game_key, "first_shot_at"], ignore_index=True)
    previous_end = np.roll(spells.groupby(game_key)["last_shot_at"].cummax(), 1)
    is_new_session = ~spells.duplicated(game_key) | (
        spells["first_shot_at"] - previous_end > SESSION_GAP_SECONDS * 1_000_000
    )
    aggregations = {
        **dict.fromkeys(["block", *game_key, "first_shot_at"], "first"),
        "last_shot_at": "max",
    }
    return spells.groupby(is_new_session.cumsum()).agg(
        {**aggregations, "messages": "sum", "goal_messages": "sum"}
    )
