"""Streaming ingestion of the live shot feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rinkledger.functions.shots import is_attempt
from rinkledger.sources.schemas import SHOTS_SCHEMA
from rinkledger.storage.tables import Table
from rinkledger.streaming.runner import StreamRun, deduplicate_stream

_METADATA_COLUMNS = ("msg_id", "received_at")
_PAYLOAD_COLUMNS = ("shot_at", *SHOTS_SCHEMA)


def ingest_feed(feed: DataFrame, run: StreamRun) -> Table:
    """Append deduplicated valid messages to `landed` and all invalid messages to `quarantine`.

    A message is valid if its side and event are known. Deduplication is by payload, so a redelivery
    is dropped however late it arrives, while a revised shot is appended as a new row.
    """
    is_valid = is_attempt().eqNullSafe(True)
    # Only invalid messages keep their delivery metadata, so each one stays distinct during deduplication.
    messages = feed.select(
        *(when(~is_valid, col(name)).alias(name) for name in _METADATA_COLUMNS),
        *_PAYLOAD_COLUMNS,
    )
    landed, quarantine = (
        Table(feed.sparkSession, f"{run.folder}/{name}")
        for name in ("landed", "quarantine")
    )
    landed.create(like=messages.select(*_PAYLOAD_COLUMNS))
    quarantine.create(like=messages)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        landed.append(batch_df.filter(is_valid).select(*_PAYLOAD_COLUMNS), batch_id)
        quarantine.append(batch_df.filter(~is_valid), batch_id)

    run.for_each_update(deduplicate_stream(messages), process_batch)
    return landed
