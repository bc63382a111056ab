"""Batch text encoding with the `tokenizers` library, caching token ids per word.

Many tokenizers drop whitespace and never merge across it or across a letter-to-punctuation boundary. A text's ids are
then the concatenation of its words' ids. A probe string detects such tokenizers; all others encode whole texts.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rinkledger.llm.batches import (
    PADDING_BYTES,
    between,
    counts_to_offsets,
    from_binary,
    hash_bytes,
    iter_text_slices,
    to_binary,
)

_WORDS_PER_CALL = 200
_KNOWN_WORDS = pa.schema({"slot": pa.int32(), "word": pa.string(), "ids": pa.binary()})
_KNOWN_WORDS_BYTES = 32 << 20
_SLOTS = 1 << 21
_PROBE = " One  two,\tthree's.\n\n4 5\v(six)...seven\f\N{COMBINING ACUTE ACCENT}e.g., A,B\r\n. "


class TextEncoder:
    """Encodes texts as token ids, without special tokens, truncation or padding."""

    def __init__(self, vocabulary: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        added_tokens = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        punctuation = [
            mark for mark in string.punctuation if mark not in f"'{added_tokens}"
        ]
        self._is_mark = np.isin(np.arange(256), list(map(ord, punctuation)))
        probe = " ".join(
            [_PROBE, added_tokens, *(f"word{mark}{mark}s" for mark in punctuation)]
        )
        self.by_word = np.array_equal(
            self._each([probe])[0],
            self._each(self._split(pa.array([probe]))[0].as_py())[0],
        )

        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        token_to_id = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
        self._ends_word[
            [
                token_to_id[token]
                for token in token_to_id
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._known = pa.record_batch([[], [], []], schema=_KNOWN_WORDS)

    def encode(
        self, texts: pa.ChunkedArray, slice_bytes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lazily encode consecutive slices of `texts`, yielding a ragged array of (ids, offsets) for each."""
        for text_slice in iter_text_slices(texts, slice_bytes):
            yield (
                self._word_by_word(text_slice)
                if self.by_word
                else self._each(text_slice.to_pylist())
            )

    def _word_by_word(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        word_lists = self._split(texts)
        words = pc.dictionary_encode(word_lists.flatten())
        ids, offsets = from_binary(
            self._look_up(words.dictionary).take(words.indices), np.uint32
        )
        return ids, offsets[word_lists.offsets.to_numpy()]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words`, passing only cache misses to `_encode_words`.

        Hash slots only prefilter the cache; a hit requires an exact word match.
        Once the cache reaches `_KNOWN_WORDS_BYTES`, entries not in `words` are evicted.
        """
        data, offsets = from_binary(words)
        slots = (
            hash_bytes(np.pad(data, (0, PADDING_BYTES)), offsets[:-1], np.diff(offsets))
            % _SLOTS
        ).astype(np.int32)
        slot_mask = np.zeros(_SLOTS, bool)
        slot_mask[slots] = True
        candidates = self._known.filter(slot_mask[self._known["slot"].to_numpy()])
        word_idx = pc.index_in(candidates["word"], words)
        hits = candidates.filter(word_idx.is_valid())
        hit_idx = word_idx.drop_null().to_numpy()

        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        misses = words.take(miss_idx)
        new_entries = pa.record_batch(
            [slots[miss_idx], misses, self._encode_words(misses)], schema=_KNOWN_WORDS
        )
        self._known = pa.concat_batches(
            [
                self._known if self._known.nbytes < _KNOWN_WORDS_BYTES else hits,
                new_entries,
            ]
        )
        return pa.concat_arrays([hits["ids"], new_entries["ids"]]).take(
            np.argsort(np.append(hit_idx, miss_idx))
        )

    def _split(self, texts: pa.Array | pa.ChunkedArray) -> pa.Array:
        """Split each text on whitespace, and between an ASCII letter and a following punctuation mark."""
        data, offsets = from_binary(texts)
        is_letter = between(data, "a", "z") | between(data, "A", "Z")
        split_idx = (
            np.flatnonzero(
                is_letter[:-1] & ~is_letter[1:] & between(data[1:], "!", "~")
            )
            + 1
        )
        split_idx = split_idx[self._is_mark[data[split_idx]]]
        spaced_texts = to_binary(
            np.insert(data, split_idx, ord(" ")),
            offsets + np.searchsorted(split_idx, offsets),
        )
        return pc.ascii_split_whitespace(spaced_texts.view(pa.string()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value. Alphabetic words are encoded as one text where possible."""
        joinable = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        encoded = [pa.array([], pa.binary())]
        for subset, encode in (
            (words.filter(joinable), self._as_one_text),
            (words.filter(~joinable), self._each),
        ):
            for start in range(0, len(subset), _WORDS_PER_CALL):
                batch = subset.slice(start, _WORDS_PER_CALL).to_numpy(
                    zero_copy_only=False
                )
                encoded.append(to_binary(*encode(batch.tolist())))
        return pa.concat_arrays(encoded).take(
            np.where(
                joinable, np.cumsum(joinable), joinable.sum() + np.cumsum(~joinable)
            )
            - 1
        )

    def _as_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode `words` as one text and split the ids at end-of-word tokens.

        Falls back to the slower `_each` if the number of end-of-word tokens differs from the word count.
        """
        ids = self._each([" ".join(words)])[0]
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, ends)) if len(ends) == len(words) else self._each(words)
        )

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sequences = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(sequences), np.uint32
        ), counts_to_offsets(list(map(len, sequences)))
