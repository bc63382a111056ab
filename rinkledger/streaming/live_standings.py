"""Incrementally maintain the current season's standings, including revisions to shots already counted.

A revision can retract a goal, move a shot to another game or remove a game. Spark's state store holds
the latest version of each shot, and a revision emits a retraction of the old version plus an insert of
the new one. These deltas are applied to the stored scores and propagated to the standings.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, unix_micros, when

from rinkledger.functions.shots import (
    REGULATION_SECONDS,
    TEAM_SEASON_KEY,
    goal_time,
    is_goal,
    is_regular,
)
from rinkledger.hockey.standings import standings
from rinkledger.operators.tasks import runs_in_tasks
from rinkledger.operators.totals import add_totals, subtract_totals
from rinkledger.storage.tables import KeyedTable, hash_partition_expr
from rinkledger.storage.workspace import materialize
from rinkledger.streaming.retractions import with_retractions
from rinkledger.streaming.runner import StreamRun

_MATCHUP_KEY = ("season", "game_id", "homeTeamCode", "awayTeamCode")
# One state entry holds up to 2 ** 8 shots with consecutive IDs.
_BLOCK_BITS = 8
_TEAM_PARTITION_EXPR = hash_partition_expr(TEAM_SEASON_KEY, 16)


def maintain_standings(feed: DataFrame, run: StreamRun) -> KeyedTable:
    """Maintain the `scores` and `standings` tables, counting only the latest received message for each shot."""
    metric_conditions = {
        "shots": lit(True),
        "homeGoals": is_goal("HOME"),
        "awayGoals": is_goal("AWAY"),
        "extra_time_goals": goal_time() > REGULATION_SECONDS,
    }
    versions = feed.select(
        shiftright("shotID", _BLOCK_BITS).alias("block"),
        "shotID",
        unix_micros("received_at").alias("received"),
        "msg_id",
        *_MATCHUP_KEY,
        *(
            (is_regular() & cond).eqNullSafe(True).cast("int").alias(name)
            for name, cond in metric_conditions.items()
        ),
    )
    revisions = with_retractions(versions, ["block"], _get_latest_messages)

    def compute_score_deltas(df: DataFrame) -> DataFrame:
        return df.groupBy(*_MATCHUP_KEY).agg(
            *(F.sum(col(name) * col("sign")).alias(name) for name in metric_conditions)
        )

    scores = run.keyed_table(
        "scores", _MATCHUP_KEY, like=compute_score_deltas(revisions)
    )
    standings_table = run.keyed_table(
        "standings",
        TEAM_SEASON_KEY,
        like=_compute_standings(scores.read()),
        ranges=_TEAM_PARTITION_EXPR,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        score_deltas = materialize(compute_score_deltas(batch_df))
        old_scores = scores.around(score_deltas)
        team_deltas = subtract_totals(
            _compute_standings(_add_scores(old_scores, score_deltas)),
            _compute_standings(old_scores),
            TEAM_SEASON_KEY,
        )
        # Commit the scores last so that, if the job stops between the two writes, the replay reads the old scores.
        standings_table.fold_in(materialize(team_deltas), _add_records, batch_id)
        scores.fold_in(score_deltas, _add_scores, batch_id)

    run.for_each_update(revisions, process_batch)
    return standings_table


@runs_in_tasks
def _get_latest_messages(versions: pd.DataFrame) -> pd.DataFrame:
    return versions.sort_values(["received", "msg_id"]).drop_duplicates(
        "shotID", keep="last"
    )


def _add_scores(scores: DataFrame, changes: DataFrame) -> DataFrame:
    return add_totals(scores, changes, _MATCHUP_KEY).where("shots > 0")


def _add_records(records: DataFrame, changes: DataFrame) -> DataFrame:
    return add_totals(records, changes, TEAM_SEASON_KEY).where("games > 0")


def _compute_standings(scores: DataFrame) -> DataFrame:
    # A placeholder time is enough: points depend only on whether the last goal came after regulation.
    last_goal_time = when(
        col("extra_time_goals") > 0, REGULATION_SECONDS + 1
    ).otherwise(0)
    return standings(
        scores.withColumns({"isPlayOffGame": lit(0), "lastGoalTime": last_goal_time})
    )
