"""Runnable corpus jobs. Each applies one operator to a whole table and returns a few summary columns per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rinkledger.llm.decontamination import find_benchmark_matches
from rinkledger.llm.inputs import (
    held_out,
    read_corpus_table,
    read_texts,
    read_training_labels,
)
from rinkledger.llm.licenses import scan_licenses
from rinkledger.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from rinkledger.llm.pieces import encode_pieces
from rinkledger.llm.quality import score_quality
from rinkledger.llm.secret_scan import HIGH_CONFIDENCE_KINDS, DETECTORS, scan_secrets
from rinkledger.llm.substrings import remove_repeated_passages
from rinkledger.llm.token_files import read_token_files, write_token_files
from rinkledger.llm.toxicity import fit_toxicity, score_toxicity
from rinkledger.llm.wrappers import extract_main_text
from rinkledger.storage.workspace import output_folder


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document and count those that look live or are widely copied examples.

    Each document is treated as a repository and its source as the owner. `spans` lists all findings as kind:start:end.
    `base_sha256` hashes only the high-confidence findings, which are identified by pattern alone. Their spans cover the
    full match, including the variable name in an assignment.
    """

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = when(
            kind.isin(*HIGH_CONFIDENCE_KINDS), secret["match_start"]
        ).otherwise(secret["start"])
        rank = array_position(lit([detector.kind for detector in DETECTORS]), kind)
        return struct(
            start.alias("start"),
            rank.alias("rank"),
            secret["end"].alias("end"),
            kind.alias("kind"),
        )

    def format_spans(secrets: Column) -> Column:
        spans = sort_array(transform(secrets, to_span))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(_read_documents(spark, data_dir, "source")).select(
        "doc_id",
        *(
            size(filter_by("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        sha2(format_spans(filter_by("kind", *HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(
            size(filter_by("verdict", label)).cast("bigint").alias(f"n_{label}")
            for label in ("live", "example")
        ),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses, with the offsets of every notice and its differences from the template."""
    return scan_licenses(_read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts_df = extract_main_text(read_texts(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_training_rows: int = 100_000
) -> DataFrame:
    """Predict each document's probability of being toxic, using a model trained without the 20% holdout labels."""
    docs_df = _read_documents(spark, data_dir)
    scores_df = score_toxicity(
        docs_df,
        fit_toxicity(docs_df, read_training_labels(spark, data_dir), max_training_rows),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document with a SentencePiece model, and hash the token ids and decoded text."""
    return encode_pieces(
        _read_documents(spark, data_dir), model_path, decoded=True, as_bytes=True
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "bigint(element_at(ends, -2) - element_at(starts, 2)) AS bytes_spanned",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Remove passages repeated in the corpus, returning per-document word counts and a hash of the remaining text."""
    cleaned_df = remove_repeated_passages(_read_documents(spark, data_dir), window)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus as packed token ids, then read back each document's offset, token count and checksum."""
    tokens_dir = f"{output_folder(spark, output_dir)}/tokens"
    write_token_files(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text"),
        tokens_dir,
        tokenizer_path,
    )
    tokens_df = read_token_files(spark, tokens_dir, as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 75) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(percent=percent)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination, returning the position and similarity for each matching document and item."""
    return find_benchmark_matches(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its probability of being high quality, and whether to keep it."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scores_df = score_quality(_read_documents(spark, data_dir))
    return scores_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_texts(spark, data_dir, "documents", "doc_id", "text", *columns)
