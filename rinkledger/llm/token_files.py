"""Write and read a tokenized corpus compressed with patched frame-of-reference (PFOR) encoding.

A token folder holds two tables, so that Spark's commit protocol handles task failures on any file system:

- `segments` has one file per shard, a range of document ids. Each row is one segment (see `pfor`) with the ids and
  lengths of its documents, and its `offset`: the number of tokens that precede it in its shard.
- `shards` has each shard's global token offset, `shard_start`. It is written last and marks the folder as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rinkledger.llm import pfor
from rinkledger.llm.batches import counts_to_offsets, to_binary, to_lists
from rinkledger.llm.expressions import (
    compute_group_count,
    coalesce_empty,
    count_text_bytes,
)
from rinkledger.llm.text_encoder import TextEncoder
from rinkledger.llm.vocabularies import broadcast_vocabulary
from rinkledger.operators.joins import BYTES_PER_FIELD, broadcast_within_limit
from rinkledger.operators.sequences import with_prefix_sums
from rinkledger.storage.workspace import get_setting_bytes, using_settings

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_SEGMENTS = (
    "shard bigint, offset bigint, n_ids bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, blocks binary"
)
_SHARDS = "shard bigint, shard_start bigint"
_SEGMENT_TEXT_BYTES = 2 << 20
# Approximate buffer size per task. Smaller Arrow batches are coalesced so that short texts still fill segments.
_BATCH_BYTES = 8 << 20
_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    percentile: float = 90,
    shard_bytes: int = 64 << 20,
) -> None:
    """Tokenize each text without special tokens, append `end_id`, and write the token ids sorted by `doc_id`.

    `folder` must not already contain token files. Each shard covers about `shard_bytes` of text. `tokenizer_path`
    points to a `tokenizers` file and defaults to `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`.

    Null text is treated as empty and produces only `end_id`. Null ids sort first. Rows with duplicate ids are all
    written, ordered by text. A text is never split across segments. Empty input produces a valid, empty token folder.
    """
    spark = docs.sparkSession
    vocabulary = broadcast_vocabulary(spark, tokenizer_path, DEFAULT_TOKENIZER)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(vocabulary)
        offset = 0
        for table in _gathered(batches):
            row_idx = 0
            for ids, doc_offsets in encoder.encode(table["text"], _SEGMENT_TEXT_BYTES):
                doc_ids = (
                    table["doc_id"]
                    .slice(row_idx, len(doc_offsets) - 1)
                    .combine_chunks()
                )
                ids = np.insert(ids, doc_offsets[1:], end_id)
                yield _segment(
                    offset,
                    doc_ids,
                    np.diff(doc_offsets) + 1,
                    pfor.encode(ids, percentile),
                )
                row_idx = row_idx + len(doc_ids)
                offset = offset + len(ids)

    texts = docs.select(col("doc_id").cast("bigint"), coalesce_empty("text"))
    shards = texts.repartitionByRange(
        compute_group_count(docs, count_text_bytes(docs), shard_bytes), "doc_id"
    )
    segments = shards.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_segments, _SEGMENTS
    )
    # Segments are large and already compressed: flush pages and row groups after few rows, and skip further encoding.
    options = {
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    with using_settings(
        spark, {_BATCH_SIZE: min(get_setting_bytes(spark, _BATCH_SIZE), _BATCH_BYTES)}
    ):
        segments.write.options(**options).parquet(
            f"{folder}/segments", compression="none"
        )

    totals = (
        spark.read.schema(_SEGMENTS)
        .parquet(f"{folder}/segments")
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n"))
    )
    shard_starts = with_prefix_sums(totals, [], ["shard"], shard_start=col("n"))
    shard_starts.select("shard", "shard_start").write.parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_id_range: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (its global token offset) and `ids`.

    With an inclusive `doc_id_range`, only overlapping segments are read, and only the blocks in range are decoded.
    `as_bytes` returns the ids as little-endian uint32 bytes, the format training loaders expect, instead of an array.
    """
    segments = spark.read.schema(_SEGMENTS).parquet(f"{folder}/segments")
    if doc_id_range:
        min_doc_id, max_doc_id = doc_id_range
        segments = segments.filter(
            (col("last_doc_id") >= min_doc_id) & (col("first_doc_id") <= max_doc_id)
        )
    shards = spark.read.schema(_SHARDS).parquet(f"{folder}/shards")
    shards = broadcast_within_limit(
        shards, shards.count() * len(shards.columns) * BYTES_PER_FIELD
    )
    joined = segments.join(shards, "shard").selectExpr(
        "shard_start + offset AS start", "doc_ids", "lengths", "blocks"
    )

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, blocks in zip(*batch.columns):
                doc_ids = doc_ids.values
                doc_offsets = counts_to_offsets(lengths.values.to_numpy())
                if doc_id_range:
                    non_null_ids = doc_ids.drop_null().to_numpy()
                    start_idx = doc_ids.null_count + np.searchsorted(
                        non_null_ids, min_doc_id
                    )
                    end_idx = max(
                        start_idx,
                        doc_ids.null_count
                        + np.searchsorted(non_null_ids, max_doc_id, "right"),
                    )
                    doc_ids = doc_ids[start_idx:end_idx]
                    doc_offsets = doc_offsets[start_idx : end_idx + 1]
                values = pfor.decode(
                    blocks.as_py(), doc_offsets[0], doc_offsets[-1]
                ).astype("<i4")
                ids = (to_binary if as_bytes else to_lists)(
                    values, doc_offsets - doc_offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start.as_py() + doc_offsets[:-1],
                        "ids": ids,
                    }
                )

    return joined.mapInArrow(
        decode_segments,
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}",
    )


def _get_cached_encoder(vocabulary: Broadcast) -> TextEncoder:
    """Return an encoder shared by all tasks of a worker, cached for as long as the worker keeps the broadcast.

    This reuses the word cache across shards and avoids a leak: `tokenizers` never frees a dropped tokenizer's cache.
    """
    if not hasattr(vocabulary, "encoder"):
        vocabulary.encoder = TextEncoder(vocabulary.value)
    return vocabulary.encoder


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered_batch.nbytes for buffered_batch in buffer) >= _BATCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _segment(
    offset: int, doc_ids: pa.Array, lengths: np.ndarray, blocks: bytes
) -> pa.RecordBatch:
    list_offsets = np.array([0, len(doc_ids)])
    return pa.record_batch(
        {
            "shard": [TaskContext.get().partitionId()],
            "offset": [offset],
            "n_ids": [lengths.sum()],
            "first_doc_id": pa.repeat(pc.min(doc_ids), 1),
            "last_doc_id": pa.repeat(pc.max(doc_ids), 1),
            "doc_ids": to_lists(doc_ids, list_offsets),
            "lengths": to_lists(lengths, list_offsets),
            "blocks": [blocks],
        }
    )
