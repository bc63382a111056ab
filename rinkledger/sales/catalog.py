"""The persisted sales table, maintained by upserts from CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from rinkledger.operators.ranking import first_per_group
from rinkledger.storage.tables import KeyedTable, hash_partition_expr

TITLE_KEY = ["Name", "Platform"]


class SalesCatalog:
    """Sales records keyed by title and platform.

    `action` describes each row relative to the initial load: kept, updated or inserted. It does not depend
    on how many times an export was applied, so upserts are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, num_partitions: int):
        self.table = KeyedTable(
            spark, path, TITLE_KEY, hash_partition_expr(TITLE_KEY, num_partitions)
        )

    def load(self, sales: DataFrame, fingerprint: str) -> None:
        """Initialize from `sales`, keeping duplicates and null keys. Skipped if this fingerprint is already loaded."""
        self.table.build(lambda: sales.withColumn("action", lit("kept")), fingerprint)

    def upsert(self, records: DataFrame) -> None:
        """Upsert the latest exported record per title and platform, replacing all existing rows with that key."""
        latest = first_per_group(
            records.dropna(subset=TITLE_KEY), TITLE_KEY, [desc("line_id")]
        )
        initial_keys = (
            self.table.read()
            .filter("action <> 'inserted'")
            .select(*TITLE_KEY)
            .distinct()
        )
        changes = latest.join(
            initial_keys.withColumn("action", lit("updated")), TITLE_KEY, "left"
        )
        self.table.merge(changes.fillna({"action": "inserted"}))

    def records(self) -> DataFrame:
        return self.table.read()
