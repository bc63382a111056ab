import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rinkledger.llm.batches import (
    Words,
    to_padded_bytes,
    iter_text_slices,
    hash_windows,
)
from tests.llm.corpus import split_words


def decode_words(words):
    flat_words = [
        words.data[start : start + n].tobytes().decode()
        for start, n in zip(words.starts, words.lengths)
    ]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab é\0\t\n\v\f\r\x1c\xa0😀", max_size=40), min_size=1)
)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words.between_spaces(*to_padded_bytes(pa.array(texts, pa.string())))
    assert decode_words(words) == [split_words(text) for text in texts]
    flat_words = sum(decode_words(words), [])
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_punctuation_separates_words_but_accents_do_not():
    words = Words.without_punctuation(
        *to_padded_bytes(pa.array(["“déjà-vu”, ¿no?\xa042…", "!!"]))
    )
    assert decode_words(words) == [["déjà", "vu", "no", "42"], []]


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    text = " ".join(
        [
            "a" * 8 + "b" * 8,
            "b" * 8 + "a" * 8,
            "x" * 999 + "y",
            "x" * 999 + "z",
            "x" * 999,
        ]
    )
    assert (
        len(set(Words.between_spaces(*to_padded_bytes(pa.array([text]))).hashes())) == 5
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 11))
def test_window_hashes_are_equal_iff_windows_are_equal(values, length):
    windows = [tuple(values[i : i + length]) for i in range(len(values) - length + 1)]
    hashes = hash_windows(np.array(values, np.uint64), length)[: len(windows)].tolist()
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_slices_preserve_text_boundaries_and_order():
    slices = iter_text_slices(
        pa.array(["abc", None, "de", "f" * 20, "g"]), slice_bytes=5
    )
    assert [text_slice.to_pylist() for text_slice in slices] == [
        ["abc", "", "de"],
        ["f" * 20],
        ["g"],
    ]
