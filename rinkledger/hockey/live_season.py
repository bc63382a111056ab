"""Archive a completed season from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, lit

from rinkledger.functions.shots import GAME_KEY
from rinkledger.hockey.games import game_results, home_margin
from rinkledger.operators.copies import deduplicate, build_new_id_filter
from rinkledger.operators.joins import broadcast_if_small, null_safe_join
from rinkledger.operators.ranking import first_per_group
from rinkledger.sources.schemas import SHOTS_SCHEMA
from rinkledger.storage.tables import Table
from rinkledger.storage.workspace import materialize_as_parquet


def get_final_shots(feed: DataFrame) -> DataFrame:
    """Return the latest record for each shot, with its `msg_id`. Fill in a null winner unless the game is tied."""
    latest_records = first_per_group(
        feed, ["shotID"], [desc("received_at"), desc("msg_id")]
    )
    shots = materialize_as_parquet(latest_records.select(*SHOTS_SCHEMA, "msg_id"))
    winners = (
        game_results(shots)
        .filter(home_margin() != 0)
        .select(*GAME_KEY, (home_margin() > 0).cast("int").alias("won"))
    )
    shots_with_winner = null_safe_join(
        shots, broadcast_if_small(winners), GAME_KEY, "left"
    )
    return shots_with_winner.withColumn(
        "homeTeamWon", coalesce("homeTeamWon", "won")
    ).drop("won")


def close_season(
    archive: Table, shots: DataFrame, fingerprint: str, feed: DataFrame
) -> None:
    """Append the feed's final shots that are not yet in the archive, without rewriting existing files.

    The archive is initialized from the deduplicated `shots` and rebuilt when the `fingerprint` of their files changes.
    """
    archive.build(
        lambda: deduplicate(shots, "shotID").withColumn(
            "msg_id", lit(None).cast("bigint")
        ),
        fingerprint,
    )
    filter_new_shots = build_new_id_filter(feed, archive.read(), "shotID")
    if not filter_new_shots(feed).isEmpty():
        archive.append(filter_new_shots(get_final_shots(feed)))
