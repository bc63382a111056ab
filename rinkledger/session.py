"""SparkSession configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A shot takes about four bytes on disk, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Allow one open writer per season, so writes partitioned by season avoid a sort and spill in every task.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Iterative and streaming jobs checkpoint often; let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Disable the web UI; the same metrics are available in Spark's event log.
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "rinkledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Configure the master and resources through spark-submit or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
