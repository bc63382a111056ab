"""Word statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinkledger.sources.parquet import read_table
from rinkledger.text import words


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's occurrence count, document frequency and rank."""
    return words.word_frequencies(_texts(spark, data_dir))


def word_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word length distribution and the most frequent word of each length."""
    return words.word_length_profile(_texts(spark, data_dir))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document text, repartitioning if the scan has few splits, since shuffling is cheaper than tokenizing."""
    documents = read_table(spark, data_dir, "documents", ["text"])
    parallelism = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(parallelism)
        if documents.rdd.getNumPartitions() <= parallelism
        else documents
    )
