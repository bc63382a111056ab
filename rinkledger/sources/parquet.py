"""Readers for Parquet input.

In a data directory, table NAME is the Parquet file or directory NAME.parquet. Any other path is treated as the table
itself: a file, a flat or nested directory of files, or a table written by one of this library's jobs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from rinkledger.sources.schemas import TABLE_SCHEMAS, enforce_schema, to_ddl
from rinkledger.storage.files import Location
from rinkledger.storage.tables import Table, open_table


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path from either a data directory or a direct path to the table."""
    location = Location(spark, data_dir)
    is_data_dir = not location.is_file() and any(
        location.contains(f"{table}.parquet") for table in (name, *TABLE_SCHEMAS)
    )
    return f"{data_dir}/{name}.parquet" if is_data_dir else data_dir


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table and enforce its declared schema. Only `columns` (default: all) are required and returned."""
    schema = TABLE_SCHEMAS[name]
    path = resolve_table_path(spark, data_dir, name)
    return enforce_schema(
        _open(spark, path), {c: schema[c] for c in columns or schema}, path
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream using its declared schema.

    Streaming reads silently fill missing columns with nulls, so the oldest and newest files are validated first.
    """
    path = resolve_table_path(spark, data_dir, name)
    sample_files = (
        _list_files(spark, path)
        .selectExpr("min_by(path, modificationTime)", "max_by(path, modificationTime)")
        .first()
    )
    is_file = Location(spark, path).is_file()
    for file in set(sample_files) - {None}:
        reader = spark.read if is_file else spark.read.option("basePath", path)
        enforce_schema(
            reader.parquet(uri_to_literal_path(file)), TABLE_SCHEMAS[name], file
        )

    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    # By default Spark skips files a week older than the newest one, but late-arriving files must always be processed.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so convert a single file's path to a glob.
    pattern = re.sub("[^/]+$", r"{\g<0>}", path) if is_file else path
    return reader.parquet(pattern, recursiveFileLookup=not _has_partitions(spark, path))


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when any of the table's files is added, removed or rewritten.

    Only file paths, sizes and modification times are read.
    """
    listing = _list_files(spark, resolve_table_path(spark, data_dir, name))
    file_count, digest = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{file_count} files, {digest}"


def uri_to_literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _open(spark: SparkSession, path: str) -> DataFrame:
    if not Location(spark, path).is_file() and Table(spark, path).exists():
        return open_table(spark, path).read()
    return spark.read.parquet(
        path, recursiveFileLookup=not _has_partitions(spark, path)
    )


def _has_partitions(spark: SparkSession, path: str) -> bool:
    """Check for Hive-style partitions such as `season=2021`. Other subdirectories are only searched for files."""
    return Location(spark, path).has_match("*=*")


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return listing.selectExpr(
        "_metadata.file_path AS path", "length", "modificationTime"
    )
