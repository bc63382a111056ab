"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory and is then committed by a small numbered JSON manifest that lists the
table's data directories. An interrupted job leaves only an unreferenced directory, a job can read the table
it is modifying, and files are never overwritten or deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import bisect
import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, expr, lit, spark_partition_id

from rinkledger.operators.joins import (
    SIEVE_KEYS,
    broadcast_if_small,
    null_safe_join,
    build_key_splitter,
)
from rinkledger.sources.schemas import to_ddl
from rinkledger.storage.files import Location
from rinkledger.storage.workspace import (
    materialize,
    materialize_as_parquet,
    small_split_settings,
    using_settings,
)

MAX_PENDING = 32
MAX_RANGES = 4096
# Skip the shuffle on write only if at least this fraction of the files would reach MIN_ROWS_PER_FILE rows.
MIN_FULL_FILES = 1 / 8
MIN_ROWS_PER_FILE = 1 << 15

# Concurrent writers keep one file open per partition, so tasks can skip sorting by partition before writing.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 32}
_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"


class StaleTableError(RuntimeError):
    """Raised when a table is out of date with its input and the job is not allowed to rebuild it."""


@dataclass(frozen=True)
class Version:
    """Metadata for a committed table snapshot. Version 0 represents a table that has never been written.

    `epoch` is the version number of the most recent full overwrite.
    """

    number: int = 0
    epoch: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    ranges: str | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    built_from: str | None = None
    last_batch: int = -1


class Table:
    """A versioned Parquet table, optionally partitioned by the `partition_by` column.

    Methods that take a `batch` ID skip batches that are already committed, which makes
    micro-batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        max_pending: int = MAX_PENDING,
    ):
        if max_pending < 2:
            raise ValueError("folders can only be gathered two or more at a time")
        self.spark = spark
        self.path = path
        self.key: list[str] = []
        self.ranges: str | None = None
        self.partition_by = partition_by
        self.max_pending = max_pending
        self._location = Location(spark, path)

    def version(self) -> Version:
        """Return the latest version. Raise on a key or partitioning mismatch, which would cause incorrect reads."""
        layout = {
            "key": self.key,
            "ranges": self.ranges,
            "partition_by": self.partition_by,
        }
        version = _find_latest_version(self._location) or Version(**layout)
        if replace(version, **layout) != version:
            partitioning = version.ranges or version.partition_by
            raise ValueError(
                f"{self.path} has the key {version.key} and is partitioned by {partitioning}"
            )
        return version

    def exists(self) -> bool:
        return self._location.contains(_version_file_path(1))

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later commits do not affect the returned DataFrame."""
        version = self._existing_version()
        return self._scan(version.folders, version.columns)

    def create(self, like: DataFrame) -> None:
        """Create an empty table with the schema of `like` if the table does not exist."""
        if not self.exists():
            self._publish(replace(self.version(), columns=dict(like.dtypes)))

    def write(self, df: DataFrame, built_from: str | None = None) -> None:
        """Overwrite the table with `df`. `built_from` identifies the input it was derived from."""
        self._restart(
            self.version(),
            columns=dict(df.dtypes),
            folders=self._store(df),
            built_from=built_from,
        )

    def build(self, build_df: Callable[[], DataFrame], built_from: str) -> None:
        """Overwrite the table with `build_df()`, unless it was already built from the same input."""
        if self.version().built_from != built_from:
            self.write(build_df(), built_from)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append `df`, which must match the table schema.

        Unpartitioned tables use tiered compaction: whenever `max_pending` directories accumulate in a tier, they are
        compacted into one in the next. This keeps directory count and write amplification low for long-running streams.
        """
        version = self._existing_version()
        if not _is_new(batch, version):
            return
        folders = version.folders + self._store(df)
        count = version.number
        while not self.partition_by and count % self.max_pending == 0:
            to_compact = slice(-self.max_pending, None)
            folders[to_compact] = self._store(
                self._scan(folders[to_compact], version.columns)
            )
            count //= self.max_pending
        self._publish(replace(version, folders=folders), batch)

    def replace_partition(self, value: int, df: DataFrame) -> None:
        """Overwrite one partition with the matching rows of `df`, leaving other partitions' files untouched."""
        if self.partition_by is None:
            raise ValueError(f"{self.path} must be partitioned")
        version = self._existing_version()
        partition_df = df.filter(col(self.partition_by) == value).select(
            *version.columns
        )
        self._swap(version, [value], self._store(partition_df))

    def compact(self) -> None:
        """Rewrite the table to compact small files."""
        self._publish(replace(self.version(), folders=self._store(self.read())))

    def unused_folders(self) -> list[str]:
        """List directories left by older versions and interrupted writes, which a retention policy may expire."""
        all_folders = []
        for folder in self._location.subfolders("data"):
            all_folders += (
                self._location.subfolders(folder) if self.partition_by else [folder]
            )
        unused = set(all_folders) - set(self.version().folders)
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def _existing_version(self) -> Version:
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return version

    def _folders_of(self, version: Version, partitions: Sequence[int]) -> list[str]:
        dir_names = {f"{self.partition_by}={value}" for value in partitions}
        return [
            folder
            for folder in version.folders
            if folder.rpartition("/")[2] in dir_names
        ]

    def _restart(self, version: Version, **overrides: object) -> None:
        self._publish(
            replace(version, epoch=version.number + 1, last_batch=-1, **overrides)
        )

    def _swap(
        self,
        version: Version,
        partitions: Sequence[int],
        folders: list[str],
        batch: int | None = None,
    ) -> None:
        retained_folders = set(version.folders) - set(
            self._folders_of(version, partitions)
        )
        self._publish(
            replace(version, folders=sorted(retained_folders) + folders), batch
        )

    def _store(self, df: DataFrame) -> list[str]:
        # Hive-style partition naming lets a single scan cover the directories of multiple writes.
        folder = f"data/write={uuid.uuid4()}"
        # Use small splits, since a task that exceeds the concurrent writer limit sorts its remaining rows.
        settings = (
            _CONCURRENT_WRITER_SETTINGS | small_split_settings(df.sparkSession)
            if self.partition_by
            else {}
        )
        # Default to zstd: every table version stays on disk, and with Snappy, IDs take up half of an archive's size.
        codec = df.sparkSession.conf.get(_CODEC_CONFIG_KEY, "zstd")
        with using_settings(df.sparkSession, settings):
            df.write.parquet(
                f"{self.path}/{folder}",
                partitionBy=self.partition_by,
                compression=codec,
            )
        return self._location.subfolders(folder) if self.partition_by else [folder]

    def _scan(self, folders: Sequence[str], columns: dict[str, str]) -> DataFrame:
        if not folders:
            typed_nulls = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            )
            return self.spark.range(1).selectExpr(*typed_nulls).limit(0)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            *columns
        )

    def _publish(self, version: Version, batch: int | None = None) -> None:
        last_batch = version.last_batch if batch is None else batch
        next_version = replace(
            version, number=version.number + 1, last_batch=last_batch
        )
        self._location.publish_text(
            _version_file_path(next_version.number), json.dumps(asdict(next_version))
        )


class KeyedTable(Table):
    """A table that supports upserts and deletes by key.

    It is partitioned by `ranges`, a SQL expression over the key (see `id_range_partition_expr`, `hash_partition_expr`).
    Updates are copy-on-write: they read and rewrite only the affected partitions, so reads are always a plain scan.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], ranges: str):
        super().__init__(spark, path, partition_by="key_range")
        self.key, self.ranges = list(key), ranges

    def load(self, base_df: DataFrame, extra_df: DataFrame, built_from: str) -> None:
        """Overwrite the table with both inputs. `base_df` should be cheap to scan twice and may already be sorted."""
        version = self.version()
        columns = dict(base_df.dtypes)
        folders = self._store_unmoved(
            base_df, extra_df, self._would_fill_files(base_df)
        )
        self._restart(version, columns=columns, folders=folders, built_from=built_from)

    def around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the keys in `df` map to."""
        version = self._existing_version()
        return self._scan_ranges(
            version, self._ranges_of(df) if version.folders else []
        )

    def fold_in(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Overwrite the partitions that `df` maps to with `combine(existing, df)`. Materialize `df` before calling."""
        version = self._existing_version()
        if _is_new(batch, version) and (affected_partitions := self._ranges_of(df)):
            combined_df = combine(
                self._scan_ranges(version, affected_partitions), df
            ).select(*version.columns)
            self._swap(version, affected_partitions, self._store(combined_df), batch)

    def merge(
        self,
        changes: DataFrame,
        delete_when: Column | None = None,
        batch: int | None = None,
        materialized: bool = False,
    ) -> None:
        """Apply upserts and deletes. Each change, at most one per key, replaces or deletes all rows with that key.

        Unchanged partitions are not rewritten. In the rest, only rows that match a key prefilter are joined with the
        changes. Large change sets are merged in chunks and committed atomically.
        `changes` is read several times, so it is materialized first unless `materialized` is true.
        """
        version = self._existing_version()
        if not _is_new(batch, version):
            return
        is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        if not version.folders:
            self._swap(
                version,
                [],
                self._store(changes.filter(~is_deleted).select(*version.columns)),
                batch,
            )
            return
        changes = changes.select(*version.columns, is_deleted.alias("_deleted"))
        changed_partitions, folders = [], []
        for partitions, chunk_df in self._portions(
            changes if materialized else materialize(changes)
        ):
            rewritten_partitions, new_folders = self._rewrite(
                version, partitions, chunk_df
            )
            changed_partitions += rewritten_partitions
            folders += new_folders
        if changed_partitions:
            self._swap(version, changed_partitions, folders, batch)

    def _portions(self, changes: DataFrame) -> Iterator[tuple[list[int], DataFrame]]:
        """Yield (partitions, changes) chunks of at most `SIEVE_KEYS` rows, unless a single partition has more.

        A single prefilter over all keys would saturate, matching a growing fraction of rows as the table grows.
        """
        partitioned_df = changes.withColumn(self.partition_by, expr(self.ranges))
        chunks, remaining_capacity = [], 0
        for partition, count in sorted(
            partitioned_df.groupBy(self.partition_by).count().dropna().collect()
        ):
            if count > remaining_capacity:
                chunks.append([])
                remaining_capacity = SIEVE_KEYS
            chunks[-1].append(partition)
            remaining_capacity -= count
        if len(chunks) > 1:
            # Sort by partition so that each chunk's scan can skip the Parquet pages of other chunks.
            partitioned_df = materialize_as_parquet(
                partitioned_df.sortWithinPartitions(self.partition_by)
            )
        for ids in chunks:
            yield ids, partitioned_df.filter(
                col(self.partition_by).between(ids[0], ids[-1])
            ).drop(self.partition_by)

    def _rewrite(
        self, version: Version, partitions: Sequence[int], changes: DataFrame
    ) -> tuple[list[int], list[str]]:
        """Rewrite the `partitions` that `changes` actually modifies. Return them and their uncommitted directories."""
        keys = broadcast_if_small(changes.select(*self.key))
        upserts = changes.filter("NOT _deleted").drop("_deleted")
        split_by_key = build_key_splitter(
            changes.select(
                *(col(name).cast(version.columns[name]) for name in self.key)
            ),
            self.key,
        )
        candidates, _ = split_by_key(self._scan_ranges(version, partitions))
        joined = materialize(
            null_safe_join(
                candidates, keys.withColumn("_changed", lit(True)), self.key, "left"
            )
        )
        replaced = joined.filter("_changed").drop("_changed")
        row_deltas = upserts.withColumn("_rows", lit(1)).unionByName(
            replaced.withColumn("_rows", lit(-1))
        )
        net_changes = (
            row_deltas.groupBy(*version.columns)
            .agg(F.sum("_rows").alias("_rows"))
            .filter("_rows <> 0")
        )
        if not (to_rewrite := self._ranges_of(net_changes)):
            return [], []
        _, passthrough_df = split_by_key(self._scan_ranges(version, to_rewrite))
        unmatched = joined.filter("_changed IS NULL").drop("_changed")
        in_scope = expr(self.ranges).isin(to_rewrite)
        extra_df = unmatched.filter(in_scope).unionByName(upserts.filter(in_scope))
        return to_rewrite, self._store_unmoved(
            passthrough_df, extra_df, self._has_full_files(version, to_rewrite)
        )

    def _ranges_of(self, df: DataFrame) -> list[int]:
        return df.agg(collect_set(expr(self.ranges))).first()[0]

    def _scan_ranges(self, version: Version, ranges: Sequence[int]) -> DataFrame:
        return self._scan(self._folders_of(version, ranges), version.columns)

    def _store(self, df: DataFrame) -> list[str]:
        return super()._store(self._gathered(df))

    def _store_unmoved(
        self, base_df: DataFrame, extra_df: DataFrame, skip_shuffle: bool
    ) -> list[str]:
        """Write both inputs, skipping the shuffle for `base_df` unless that would produce many small files."""
        if not skip_shuffle:
            return self._store(base_df.unionByName(extra_df))
        partitioned_df = base_df.withColumn(self.partition_by, expr(self.ranges))
        return super()._store(partitioned_df.unionByName(self._gathered(extra_df)))

    def _would_fill_files(self, df: DataFrame) -> bool:
        """Return whether enough files would reach `MIN_ROWS_PER_FILE` if `df` were written without a shuffle."""
        partition_values = df.select(expr(self.ranges).alias(self.partition_by))
        rows_per_file = partition_values.groupBy(
            self.partition_by, spark_partition_id()
        ).count()
        with using_settings(df.sparkSession, small_split_settings(df.sparkSession)):
            full_fraction = (
                rows_per_file.agg(
                    avg((col("count") >= MIN_ROWS_PER_FILE).cast("int"))
                ).first()[0]
                or 0
            )
        return full_fraction >= MIN_FULL_FILES

    def _has_full_files(self, version: Version, partitions: Sequence[int]) -> bool:
        """Return whether enough files reach `MIN_ROWS_PER_FILE`, checking only the file at the size quantile cutoff."""
        files = [
            file
            for folder in self._folders_of(version, partitions)
            for file in self._location.files(folder)
        ]
        largest_files = sorted(files, key=lambda file: -file.size)[
            : math.ceil(MIN_FULL_FILES * len(files))
        ]
        return (
            bool(largest_files)
            and self._location.row_count(largest_files[-1].name) >= MIN_ROWS_PER_FILE
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Shuffle by the partition column to avoid writing one file per task in every partition."""
        partitioned_df = df.withColumn(self.partition_by, expr(self.ranges))
        # The rebalance hint is ignored without AQE, which Spark disables for stateful streaming micro-batches.
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return partitioned_df.hint("rebalance", self.partition_by)
        return partitioned_df.repartition(self.partition_by)


def id_range_partition_expr(column: str, width: int) -> str:
    """Return a SQL expression that buckets IDs into ranges of `width`, modulo `MAX_RANGES` to cap partition count."""
    return f"pmod(coalesce(`{column}`, 0) DIV {width}, {MAX_RANGES})"


def hash_partition_expr(columns: Sequence[str], num_partitions: int) -> str:
    """Return a SQL expression that hashes rows evenly into `num_partitions`, for keys with no useful ordering."""
    return f"pmod(xxhash64({', '.join(f'`{column}`' for column in columns)}), {num_partitions})"


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table using the key and partitioning recorded in its manifest."""
    version = _find_latest_version(Location(spark, path))
    if version is None:
        raise FileNotFoundError(f"no table is stored at {path}")
    if version.key:
        return KeyedTable(spark, path, version.key, version.ranges)
    return Table(spark, path, version.partition_by)


def _find_latest_version(location: Location) -> Version | None:
    """Find the latest version by binary search. Version numbers are contiguous, so no listing is needed."""

    def is_missing(number: int) -> bool:
        return not location.contains(_version_file_path(number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest = bisect.bisect_left(range(1, upper_bound), True, key=is_missing)
    return (
        Version(**json.loads(location.read_text(_version_file_path(latest))))
        if latest
        else None
    )


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"


def _is_new(batch: int | None, version: Version) -> bool:
    return batch is None or batch > version.last_batch
