"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

log = logging.getLogger(__name__)

# A row may take only a few bytes in Parquet, so a split of this size can hold millions of rows.
SPLIT_BYTES = 16 << 20

_SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
_PARTITIONS = "spark.sql.shuffle.partitions"
_MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's directory under `spark.checkpoint.dir`. The setting is optional only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="rinkledger-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the directory for a job's tables: `output_dir` if set, else a new path in the checkpoint directory."""
    folder = output_dir or f"{checkpoint_folder(spark)}/output-{uuid.uuid4().hex}"
    log.info("storing tables in %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and truncate the lineage so downstream plans can reuse the result without recomputing it."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate aggregate `metrics` over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(c.alias(name) for name, c in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Use this for large results where each reader needs only a subset."""
    path = scratch_folder(rows.sparkSession)
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{checkpoint_folder(spark)}/rows-{uuid.uuid4().hex}"


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as `10MB`, in bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def small_split_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap input splits at `SPLIT_BYTES`, regardless of input size."""
    return {_SPLIT_SIZE: min(get_setting_bytes(spark, _SPLIT_SIZE), SPLIT_BYTES)}


def small_shuffle_settings(spark: SparkSession, partitions: int) -> dict[str, int]:
    """Return settings for at least `partitions` shuffle partitions, with AQE coalescing capped at `SPLIT_BYTES`."""
    return {
        _PARTITIONS: max(int(spark.conf.get(_PARTITIONS)), partitions),
        _MERGED_SIZE: min(get_setting_bytes(spark, _MERGED_SIZE), SPLIT_BYTES),
    }


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override session settings for the actions inside the block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a query finishes instead of waiting for garbage collection."""
    original_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, True)
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, original_value)
