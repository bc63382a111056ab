"""Write streams to tables with exactly-once semantics.

Spark's checkpoint tracks the input of each micro-batch, and every table records its last committed
batch ID. A batch replayed after a restart is therefore applied only to tables that have not committed it.
No job sets a watermark, because late messages must always be counted.

Job state lives in Spark's state store. The tables only receive results, and a batch
reads and rewrites only the partitions it affects.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from rinkledger.hockey.league_store import GAME_RANGES
from rinkledger.storage.tables import KeyedTable
from rinkledger.storage.workspace import materialize

# State never expires, so keep it on disk in RocksDB and upload only the changelog for each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Prevent queries started from different threads from resetting each other's settings.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Output location, checkpoint location and trigger configuration for a streaming job.

    By default, the job processes all available input and returns; rerun it with the same `folder`
    to resume. With `poll_seconds`, it polls for new input until stopped.
    """

    folder: str
    poll_seconds: int | None = None

    def for_each_update(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `process_batch` with each micro-batch's new or updated rows and its batch ID.

        State advances only when a batch is computed, so each one is materialized exactly once, even
        if `process_batch` skips it or reads it twice.
        """
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").trigger(**trigger)
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: process_batch(materialize(batch_df), batch_id)
        )
        with _query_start_lock, _state_store_defaults(stream.sparkSession):
            query = writer.start(checkpointLocation=f"{self.folder}/progress")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keyed_table(
        self, name: str, key: Sequence[str], like: DataFrame, ranges: str = GAME_RANGES
    ) -> KeyedTable:
        """Return the job's table `name`, creating it empty with the schema of `like` on the first run."""
        table = KeyedTable(like.sparkSession, f"{self.folder}/{name}", key, ranges)
        table.create(like)
        return table

    def keep_current(
        self,
        aggregate_df: DataFrame,
        name: str,
        key: Sequence[str],
        ranges: str = GAME_RANGES,
    ) -> KeyedTable:
        """Upsert a streaming aggregate into a table, rewriting only the partitions each batch changes."""
        table = self.keyed_table(name, key, aggregate_df, ranges)
        self.for_each_update(
            aggregate_df,
            lambda batch_df, batch_id: table.merge(batch_df, batch=batch_id),
        )
        return table


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregate combines them
    map-side first. In a stream, `current_timestamp` is the batch timestamp and is stable across replays.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    unset_keys = [
        name for name in _STATE_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
