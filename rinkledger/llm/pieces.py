"""SentencePiece encoding with offset mapping to the original text, and decoding.

Normalisation runs here so that the alignment with the source is known. The sentencepiece library only segments the
normalised text. The byte length of each piece is then mapped through that alignment to a span in the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from rinkledger.llm.batches import (
    counts_to_offsets,
    make_text_udf,
    to_binary,
    to_lists,
    to_struct,
)
from rinkledger.llm.charmap import SPACE_MARK, Normalizer, disable_normalization
from rinkledger.llm.vocabularies import broadcast_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    decoded: bool = False,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids`, and each token's UTF-8 byte span as `starts` and `ends`.

    Token ids match the sentencepiece library and are wrapped in BOS and EOS ids, which have empty spans. When several
    pieces share one source character, as with byte fallback, the last piece gets the span. `decoded` adds the decoded
    `text`, and `as_bytes` packs the ids as little-endian unsigned 32-bit integers instead of returning an array.

    Null text is treated as empty and yields only BOS and EOS. Null ids and duplicate rows are preserved. Texts are never
    truncated. Empty input produces empty output. `model_path` defaults to `DEFAULT_MODEL` in `TOKENIZER_DIR`.
    """
    model = broadcast_vocabulary(docs.sparkSession, model_path, DEFAULT_MODEL)
    schema = f"ids {'binary' if as_bytes else 'array<int>'}, starts array<int>, ends array<int>"
    encoded = make_text_udf(
        lambda: partial(
            PieceEncoder(model.value).encode, decoded=decoded, as_bytes=as_bytes
        ),
        f"{schema}, text string" if decoded else schema,
    )("text")
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def make_piece_decoder(
    spark: SparkSession, model_path: str | None = None
) -> Callable[[Column | str], Column]:
    """Return a UDF that decodes arrays of token ids to text. A null array decodes to an empty string."""
    model = broadcast_vocabulary(spark, model_path, DEFAULT_MODEL)

    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            offsets = counts_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            yield _decode(processor, batch.flatten().to_numpy(), offsets)

    return arrow_udf(decode_pieces, "string")


class PieceEncoder:
    """Encodes batches of texts with a SentencePiece model."""

    def __init__(self, model: bytes):
        self._normalizer = Normalizer(model)
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=disable_normalization(model)
        )
        if min(segmenter.bos_id(), segmenter.eos_id()) < 0:
            raise ValueError("The model has no begin or no end id")
        ids = list(range(segmenter.vocab_size()))
        self._widths = np.where(
            segmenter.is_byte(ids),
            1,
            list(map(_piece_byte_length, segmenter.id_to_piece(ids))),
        )

    def encode(
        self, texts: pa.Array, decoded: bool = False, as_bytes: bool = False
    ) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        source_starts = counts_to_offsets(sizes)[:-1]
        normalized = self._normalizer.normalize(texts)
        ids, offsets, byte_lengths = self._segment(
            to_binary(normalized.data, normalized.bounds).to_pylist()
        )
        counts = np.diff(offsets)
        starts = normalized.origins[counts_to_offsets(byte_lengths)[:-1]] - np.repeat(
            source_starts, counts
        )
        ends = np.roll(starts, -1)
        ends[offsets[1:][counts > 0] - 1] = (normalized.source_ends - source_starts)[
            counts > 0
        ]

        output_offsets = offsets + 2 * np.arange(len(offsets))
        bos_idx = output_offsets[:-1]
        eos_idx = output_offsets[1:] - 1
        is_content = np.ones(output_offsets[-1], bool)
        is_content[bos_idx] = is_content[eos_idx] = False

        def add_bos_eos(
            bos_value: int, values: np.ndarray, eos_value: np.ndarray | int
        ) -> np.ndarray:
            flat = np.empty(len(is_content), "<i4")
            flat[bos_idx], flat[is_content], flat[eos_idx] = (
                bos_value,
                values,
                eos_value,
            )
            return flat

        ids = add_bos_eos(self._segmenter.bos_id(), ids, self._segmenter.eos_id())
        return to_struct(
            ids=(to_binary if as_bytes else to_lists)(ids, output_offsets),
            starts=to_lists(add_bos_eos(0, starts, sizes), output_offsets),
            ends=to_lists(add_bos_eos(0, ends, sizes), output_offsets),
            **(
                {"text": _decode(self._decoder, ids, output_offsets)} if decoded else {}
            ),
        )

    def _segment(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize normalised texts, returning flat token ids, row offsets and each token's byte length."""
        sequences = self._segmenter.encode_as_numpy(texts, num_threads=1)
        ids = np.concatenate(sequences)
        offsets = counts_to_offsets([len(sequence) for sequence in sequences])
        byte_lengths = self._widths[ids]
        # The unknown token has no fixed length, so re-encode the affected texts as pieces to measure it.
        for row in set(
            np.searchsorted(
                offsets, np.flatnonzero(ids == self._segmenter.unk_id()), "right"
            )
            - 1
        ):
            pieces = self._segmenter.encode_as_pieces(texts[row].decode())
            byte_lengths[offsets[row] : offsets[row + 1]] = list(
                map(_piece_byte_length, pieces)
            )
        return ids, offsets, byte_lengths


def _decode(
    processor: SentencePieceProcessor, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.array(
        (processor.decode(sequence) for sequence in np.split(ids, offsets[1:-1])),
        pa.string(),
    )


def _piece_byte_length(piece: str) -> int:
    return len(piece.replace(SPACE_MARK, " ").encode())
