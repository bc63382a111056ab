"""Schemas and readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from rinkledger.sources.schemas import enforce_schema
from rinkledger.storage.files import Location

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "labels": {"doc_id": "bigint", "toxic": "bigint"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}

_SMALL_FILE_BYTES = 128 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read `columns` from a table and validate their types. Defaults to all columns in the declared schema."""
    path = f"{data_dir}/{table}.parquet"
    return enforce_schema(
        spark.read.parquet(path),
        {c: TABLES[table][c] for c in columns or TABLES[table]},
        path,
    )


def read_texts(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read a text table. A single small file may load as one partition, so it is repartitioned across all cores."""
    df = read_corpus_table(spark, data_dir, table, *columns)
    if (
        len(df.inputFiles()) == 1
        and Location(spark, data_dir).size(f"{table}.parquet") < _SMALL_FILE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())
