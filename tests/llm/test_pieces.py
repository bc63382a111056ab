import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from rinkledger.llm import jobs
from rinkledger.llm.pieces import (
    DEFAULT_MODEL,
    PieceEncoder,
    encode_pieces,
    make_piece_decoder,
)
from tests.llm.corpus import documents, records, read_sample_texts, generate_text
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    "the",
    " word",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "▁",
    "é",
    "ﬁ",
    "Ｔｏ",
    "½",
    "ｶﾞ",
    "¨",
    "😀",
    "ꙮ",
]
TEXT_FRAGMENTS += [
    "\0",
    "\x01",
    "<s>",
    "12",
    "e\u0301",
    "\u3000",
    "\u1112\u1161\u11ab",
    "\ufdfa",
    "\ufffd",
]


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def with_field(model, field_number, payload):
    """Append an embedded protobuf message to the serialized model, overriding the fields it sets."""
    size, varint_bytes = len(payload), []
    while size or not varint_bytes:
        varint_bytes.append(size & 0x7F | (0x80 if size > 0x7F else 0))
        size >>= 7
    return model + bytes([field_number << 3 | 2, *varint_bytes]) + payload


def with_normalization_rules(model, rule_name, remove_extra_whitespaces):
    normalizer_spec = SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_normalizer_spec()
    return with_field(
        model,
        3,
        normalizer_spec
        + bytes([3 << 3, 1, 4 << 3, remove_extra_whitespaces, 5 << 3, 1]),
    )


def random_texts(fragments):
    rng = random.Random(3)
    return [
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)),
    ]


@pytest.mark.parametrize(
    ("rules", "squeeze"),
    [(None, 0), ("identity", 1), ("nmt_nfkc", 1), ("nmt_nfkc_cf", 0)],
)
def test_ids_and_spans_match_sentencepiece(model, rules, squeeze):
    model = with_normalization_rules(model, rules, squeeze) if rules else model
    processor = SentencePieceProcessor(model_proto=model)
    texts = random_texts(TEXT_FRAGMENTS)
    for text, encoded in zip(
        texts, PieceEncoder(model).encode(pa.array(texts)).to_pylist()
    ):
        assert encoded["ids"] == processor.encode(
            text, add_bos=True, add_eos=True
        ), repr(text)
        spans = list(zip(encoded["starts"], encoded["ends"]))
        assert (spans[0], spans[-1]) == ((0, 0), (len(text.encode()),) * 2)
        # If normalization removes a leading character, SentencePiece includes it in the first word's span; our spans omit it.
        if not (squeeze and "\x01" in text):
            assert (
                spans[1:-1]
                == processor.encode_as_offset_mapping(text.encode())["offsets"]
            ), repr(text)


def test_spans_map_to_unnormalized_text(model):
    text = "  Ｔｈｅ   ﬁrst ".encode()
    [encoded] = (
        PieceEncoder(with_normalization_rules(model, "nmt_nfkc", 1))
        .encode(pa.array([text.decode()]))
        .to_pylist()
    )
    assert [
        text[start:end].decode()
        for start, end in zip(encoded["starts"], encoded["ends"])
    ] == ["", "Ｔｈｅ", "   ﬁrst", ""]


def test_rejects_model_that_treats_whitespace_as_suffix(model):
    with pytest.raises(ValueError, match="start of a piece"):
        PieceEncoder(with_field(model, 2, bytes([0xC0, 0x01, 1])))


def test_edge_case_rows_round_trip(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " twice\n"),
        (3, " twice\n"),
        (4, generate_text(200_000, "long")),
    ]
    encoded = encode_pieces(documents(spark, rows))
    decoded = encoded.select("doc_id", make_piece_decoder(spark)("ids"))
    assert collect_sorted_rows(decoded) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert records(encoded.filter("doc_id = 1")) == [
        {"doc_id": 1, "ids": [1, 2], "starts": [0, 0], "ends": [0, 0]}
    ]


def test_null_and_empty_id_arrays_decode_to_empty_strings(spark):
    ids = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert collect_sorted_rows(ids.select(make_piece_decoder(spark)("ids"))) == [
        ("",),
        ("",),
    ]


def test_empty_input(spark):
    assert (
        encode_pieces(documents(spark, []))
        .select(make_piece_decoder(spark)("ids"))
        .collect()
        == []
    )


def test_job_matches_sentencepiece(spark, sample_dir, model):
    processor = SentencePieceProcessor(model_proto=model)

    def build_expected_row(doc_id, text):
        ids = processor.encode(text, add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), processor.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            len(text.encode()),
        )

    expected = sorted(
        build_expected_row(*row) for row in read_sample_texts(sample_dir).items()
    )
    assert collect_sorted_rows(jobs.piece_round_trip(spark, sample_dir)) == expected
