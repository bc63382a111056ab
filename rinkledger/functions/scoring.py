"""Schemes for converting game results to league points."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from rinkledger.functions.shots import REGULATION_SECONDS


@dataclass(frozen=True)
class PointsScheme:
    """Points awarded per result. A game went to extra time if its last goal came after regulation.

    Shootouts are not logged, so tied games are expected. A tied game with an extra-time goal can only
    result from missing data, and earns no points.
    """

    win: int = 3
    extra_time_win: int = 2
    extra_time_loss: int = 1
    level: int = 1
    loss: int = 0
    regulation_seconds: int = REGULATION_SECONDS

    def award(self, side: Column, margin: Column, last_goal_time: Column) -> Column:
        """Return the points for `side` given its goal `margin`. Home and away use the same rules."""
        extra_time_points = _when_result(
            margin, self.extra_time_win, 0, self.extra_time_loss
        )
        regulation_points = _when_result(margin, self.win, self.level, self.loss)
        return when(
            last_goal_time > self.regulation_seconds, extra_time_points
        ).otherwise(regulation_points)


THREE_POINTS = PointsScheme()
TWO_POINTS = PointsScheme(win=2)


def _when_result(
    margin: Column, win_points: int, tie_points: int, loss_points: int
) -> Column:
    return (
        when(margin > 0, win_points).when(margin < 0, loss_points).otherwise(tie_points)
    )
