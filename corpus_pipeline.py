"""From raw documents to training tokens: drop toxic ones, near duplicates and benchmark leaks, mask secrets, encode.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory that also contains `labels` and
`benchmark`. All stages except the last preserve the input columns, including extra ones. Null text is treated as empty
and stays null until encoding. Text is never truncated, and empty input produces empty output.

This script is part of `rinkledger.llm`. Run it as `python corpus_pipeline.py DATA_DIR RESULT_DIR`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when, xxhash64

from rinkledger.llm.decontamination import drop_contaminated
from rinkledger.llm.expressions import make_temp_column_name
from rinkledger.llm.inputs import read_corpus_table, read_texts, read_training_labels
from rinkledger.llm.near_duplicates import drop_near_duplicates
from rinkledger.llm.pieces import encode_pieces
from rinkledger.llm.secret_scan import redact_secrets
from rinkledger.llm.toxicity import drop_toxic, fit_toxicity
from rinkledger.session import build_session
from rinkledger.storage.workspace import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Rows with null ids and duplicates are scored as usual."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id or no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null ids and duplicates are checked as usual."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in every row and recompute `n_chars` where the text changed. No rows are dropped."""
    original_hash_col = make_temp_column_name()
    masked = redact_secrets(docs.withColumn(original_hash_col, xxhash64("text")))
    n_chars = when(
        xxhash64("text") == col(original_hash_col), col("n_chars")
    ).otherwise(length("text"))
    return masked.withColumn("n_chars", n_chars).drop(original_hash_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids` with their byte spans, the decoded `text` and `n_tokens`."""
    return encode_pieces(docs, decoded=True).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written to the shared checkpoint directory and read back."""
    docs = read_texts(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "result_dir", help="new Parquet folder for the encoded documents"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.result_dir
    )
