import gc
import os
import random
import struct
import uuid
import zlib
from itertools import accumulate
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, size
from tokenizers import Tokenizer

from rinkledger.llm import jobs, pfor, text_encoder, token_files
from rinkledger.llm.text_encoder import TextEncoder
from rinkledger.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import documents, read_sample_texts, generate_text
from tests.support import collect_sorted_rows


def vocabulary(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def tokenize_with_reference_library(rows):
    """Return the expected (doc_id, start, ids) tuples. `rows` must already be sorted."""
    tokenizer = Tokenizer.from_buffer(vocabulary())
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, sequences), initial=0),
            sequences,
        )
    )


@settings(deadline=None)
@given(
    st.integers(0, 900),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.data(),
)
def test_pfor_round_trips_full_segments_and_slices(
    count, typical_bits, outlier_bits, percentile, data
):
    rng = np.random.default_rng(count)
    values = rng.integers(
        0, 2 ** np.where(rng.random(count) < 0.05, outlier_bits, typical_bits)
    )
    segment = pfor.encode(values, percentile)
    start = data.draw(st.integers(0, count))
    stop = data.draw(st.integers(0, count + 5))
    assert pfor.decode(segment).tolist() == values.tolist()
    assert pfor.decode(segment, start, stop).tolist() == values[start:stop].tolist()


def test_pfor_uses_typical_bit_width_and_stores_outliers_as_exceptions():
    values = 70_000 + np.arange(256) % 8
    values[[5, 200]] = 2**32 - 1
    segment = pfor.encode(values)
    assert pfor.read_headers(segment, pfor.read_index(segment)[1]).tolist() == [
        (70_000, 3, 2, 4)
    ]
    assert len(segment) == 8 + 4 + 7 + 3 * 32 + 2 * (1 + 4)


def test_pfor_decode_rejects_invalid_segment():
    with pytest.raises(ValueError, match="Not a segment"):
        pfor.decode(b"something else")


@pytest.mark.parametrize(
    ("name", "by_word"), [(DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_batch_encoding_matches_reference_tokenizer(name, by_word):
    fragments = [
        "The",
        "ΟΔΟΣ",
        "'s",
        "'",
        " ",
        "  ",
        "\n",
        "\v",
        "\x1c",
        "\x85",
        "\xa0",
        "12",
        "!",
        "😀",
        "\0",
        "ß",
        "_",
    ]
    fragments += [
        "\N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
        "<|startoftext|",
        ".",
        ",",
        "a.",
        "t",
        "e,",
    ]
    rng = random.Random(8)
    reference = Tokenizer.from_buffer(vocabulary(name))
    encoder = TextEncoder(vocabulary(name))
    assert encoder.by_word == by_word
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
    ]
    # Lowercasing the last word expands its first character to a letter and a combining mark, which splits the word.
    for texts in (random_texts, [""], [" ", ""], ["?"], ["two words", "İstanbul"]):
        slices = encoder.encode(
            pa.chunked_array([texts[:1], texts[1:]], pa.string()), slice_bytes=5000
        )
        actual = [
            sequence.tolist()
            for ids, offsets in slices
            for sequence in np.split(ids, offsets[1:-1])
        ]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_peak_encoding_memory_does_not_grow_with_input_size():
    batch = pa.array([generate_text(100, i) for i in range(100)])

    def measure_peak_bytes(n_batches):
        encoder = TextEncoder(vocabulary())
        baseline_bytes = pa.total_allocated_bytes()
        slices = encoder.encode(
            pa.chunked_array([batch] * n_batches), slice_bytes=20_000
        )
        return max(pa.total_allocated_bytes() for _ in slices) - baseline_bytes

    gc.collect()
    assert measure_peak_bytes(50) < 1.5 * measure_peak_bytes(2)


def test_cached_words_are_not_reencoded():
    encoder = TextEncoder(vocabulary())
    texts = pa.chunked_array([["red green", "green blue", "blue red"]])
    with mock.patch.object(
        encoder, "_encode_words", wraps=encoder._encode_words
    ) as encode_words:
        for _ in range(2):
            list(encoder.encode(texts, slice_bytes=10))
    assert [
        word.as_py() for call in encode_words.call_args_list for word in call.args[0]
    ] == ["red", "green", "blue"]


def test_word_cache_eviction_bounds_size_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(text_encoder, "_KNOWN_WORDS_BYTES", 10_000)
    reference = Tokenizer.from_buffer(vocabulary())
    encoder = TextEncoder(vocabulary())
    texts = [generate_text(100, i % 40) for i in range(80)]
    for text, (ids, _) in zip(
        texts, encoder.encode(pa.chunked_array([texts]), slice_bytes=1), strict=True
    ):
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert encoder._known.nbytes < 15_000


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(text_encoder, "_SLOTS", 2)
    reference = Tokenizer.from_buffer(vocabulary())
    texts = ["", *(generate_text(100, i % 3) for i in range(6)), " "]
    actual = [
        ids.tolist()
        for ids, _ in TextEncoder(vocabulary()).encode(
            pa.chunked_array([texts]), slice_bytes=1
        )
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_tokenizer_is_loaded_once_per_worker(spark, tmp_path, monkeypatch):
    def make_instrumented_encoder(tokenizer_source):
        encoder = TextEncoder(tokenizer_source)
        instance_id = vars(encoder._tokenizer).setdefault("name", uuid.uuid4().hex)
        (tmp_path / f"{instance_id}.worker").write_text(str(os.getpid()))
        return encoder

    monkeypatch.setattr(token_files, "TextEncoder", make_instrumented_encoder)
    rows = [
        (i, generate_text(20, i))
        for i in range(4 * spark.sparkContext.defaultParallelism)
    ]
    write_token_files(documents(spark, rows), str(tmp_path), shard_bytes=100)
    worker_pids = [report.read_text() for report in tmp_path.glob("*.worker")]
    assert len(worker_pids) == len(set(worker_pids)) > 0
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path))
    ) == tokenize_with_reference_library(rows)


def test_large_shard_is_encoded_in_bounded_batches(spark, tmp_path, monkeypatch):
    class InstrumentedEncoder(TextEncoder):
        def encode(self, texts, slice_bytes):
            (tmp_path / f"{uuid.uuid4().hex}.held").write_text(str(texts.nbytes))
            return super().encode(texts, slice_bytes)

    monkeypatch.setattr(token_files, "TextEncoder", InstrumentedEncoder)
    text = generate_text(1000, "copied")
    write_token_files(
        spark.range(8000).select(lit(1).alias("doc_id"), lit(text).alias("text")),
        str(tmp_path),
    )
    batch_bytes = [int(report.read_text()) for report in tmp_path.glob("*.held")]
    assert max(batch_bytes) < 20 << 20 and sum(batch_bytes) > 40 << 20
    n_tokens = len(tokenize_with_reference_library([(1, text)])[0][2])
    stored_df = read_token_files(spark, str(tmp_path)).select("start", size("ids"))
    assert collect_sorted_rows(stored_df) == [
        (i * n_tokens, n_tokens) for i in range(8000)
    ]


def test_edge_case_rows_are_stored_in_order_and_readable_by_id_range(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-4, "below zero"),
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "b"),
        (3, "b"),
    ]
    rows += [
        (4, generate_text(400_000, "long")),
        *((i, generate_text(300, i)) for i in range(10, 60)),
    ]
    write_token_files(documents(spark, rows[::-1]), str(tmp_path))
    expected = tokenize_with_reference_library(rows)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected
    assert (
        collect_sorted_rows(read_token_files(spark, str(tmp_path), (-9, 2)))
        == expected[1:4]
    )
    assert (
        collect_sorted_rows(read_token_files(spark, str(tmp_path), (21, 33)))
        == expected[19:32]
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path), (6, 7))) == []


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, ["text"]), str(tmp_path))


def test_token_export_job_matches_reference_tokenizer(spark, sample_dir):
    tokenized = tokenize_with_reference_library(
        sorted(read_sample_texts(sample_dir).items())
    )
    expected = [
        (i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for i, start, ids in tokenized
    ]
    assert collect_sorted_rows(jobs.token_export(spark, sample_dir)) == expected
