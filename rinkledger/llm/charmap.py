"""SentencePiece normalization with an offset mapping from each output byte back to the source.

A model file stores its rules as a precompiled character map: a double-array trie from source strings to replacements.
The longest match is applied at each position; characters with no matching rule are left unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from rinkledger.llm.batches import from_binary, ranges

SPACE_MARK = "▁"
_SPACE = ord(" ")

# Field numbers and one piece type enum value from the model's protobuf schema.
_MODEL_PIECE, _MODEL_TRAINER, _MODEL_NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED = 3, 4
_TRAINER_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP, _ADD_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5


@dataclass(frozen=True)
class NormalizedBatch:
    """Normalized texts as a ragged byte array, with `SPACE_MARK` represented by a plain space.

    `origins` maps each byte to the start offset of its source string in the input batch. `source_ends` holds the end
    offset of each text's last source string.
    """

    data: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    source_ends: np.ndarray

    def without(self, indices: np.ndarray) -> NormalizedBatch:
        """Return the batch with the bytes at the given ascending indices removed."""
        if not len(indices):
            return self
        bounds = self.bounds - np.searchsorted(indices, self.bounds)
        return NormalizedBatch(
            np.delete(self.data, indices),
            bounds,
            np.delete(self.origins, indices),
            self.source_ends,
        )


class Normalizer:
    """Normalizes text batches using the rules of a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        rules = _parse_proto_message(model, _MODEL_NORMALIZER)
        trainer = _parse_proto_message(model, _MODEL_TRAINER)
        charmap = rules.get(_CHARACTER_MAP, b"")
        self._map = CharacterMap(charmap) if charmap else None
        self._add_prefix = rules.get(_ADD_PREFIX, 1)
        self._squeeze = rules.get(_SQUEEZE_SPACES, 1)
        if trainer.get(_TRAINER_SPACE_AS_SUFFIX) or not rules.get(_ESCAPE_SPACES, 1):
            raise ValueError(
                "Only models that mark a space at the start of a piece are supported"
            )
        pieces = (
            dict(_fields(payload))
            for number, payload in _fields(model)
            if number == _MODEL_PIECE
        )
        if (self._map or self._squeeze) and any(
            piece.get(_PIECE_TYPE) == _USER_DEFINED for piece in pieces
        ):
            raise ValueError(
                "Models that exempt user-defined pieces from normalisation are not supported"
            )

    def normalize(self, texts: pa.Array) -> NormalizedBatch:
        data, bounds = from_binary(texts)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.diff(starts, append=len(data))
        if self._map:
            data, starts, widths = self._map.apply(data, bounds, starts, widths)
        origins = np.repeat(starts, widths)
        batch = NormalizedBatch(
            data, np.searchsorted(origins, bounds), origins, bounds[1:]
        )
        if not self._squeeze:
            batch = _replace_space_marks(batch)
            nonempty_rows = np.flatnonzero(np.diff(bounds))
            prefix_origins = bounds[nonempty_rows]
        else:
            batch = _trim_trailing_spaces(_replace_space_marks(_collapse_spaces(batch)))
            nonempty_rows = np.flatnonzero(np.diff(batch.bounds))
            prefix_origins = batch.origins[batch.bounds[nonempty_rows]]
        return (
            _add_leading_space(batch, nonempty_rows, prefix_origins)
            if self._add_prefix
            else batch
        )


def disable_normalization(model: bytes) -> bytes:
    """Return the serialized model with normalization disabled, for input that is already normalized.

    Appending the overrides is sufficient because protobuf uses the last occurrence of a field.
    """
    overrides = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _ADD_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return model + bytes([_MODEL_NORMALIZER << 3 | 2, len(overrides)]) + overrides


class CharacterMap:
    """A precompiled character map, laid out as the trie size, 32-bit trie units and null-terminated replacements."""

    def __init__(self, charmap: bytes):
        trie_size = int.from_bytes(charmap[:4], "little")
        units = np.frombuffer(charmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._final = units & 0x100 > 0
        self._offsets = units >> 10 << ((units & 0x200) >> 6)
        self._replacements = np.frombuffer(charmap[4 + trie_size :], np.uint8)
        self._zeros = np.flatnonzero(self._replacements == 0)

    def apply(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map the characters at `starts`. Return the output bytes and each source string's start and output width."""
        lengths, targets = self._longest_prefixes(
            data, starts, bounds[np.searchsorted(bounds, starts, "right")]
        )
        keep_mask = np.ones(len(starts), bool)
        match_end = 0
        for char_idx in np.flatnonzero(lengths > widths):
            if starts[char_idx] >= match_end:
                match_end = starts[char_idx] + lengths[char_idx]
                keep_mask[char_idx + 1 : np.searchsorted(starts, match_end)] = False
        starts = starts[keep_mask]
        matched = lengths[keep_mask] > 0
        targets = targets[keep_mask]
        widths = np.where(
            matched,
            self._zeros[np.searchsorted(self._zeros, targets)] - targets,
            widths[keep_mask],
        )
        gather_indices = ranges(np.where(matched, len(data) + targets, starts), widths)
        return (
            np.concatenate([data, self._replacements])[gather_indices],
            starts,
            widths,
        )

    def _longest_prefixes(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all starts at once. Return longest match lengths (or 0) and replacement offsets."""
        lengths, targets = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(active):
            positions = starts[active] + depth
            byte = data.take(positions, mode="clip")
            nodes ^= byte
            has_transition = (positions < ends[active]) & (self._labels[nodes] == byte)
            active = active[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self._final[nodes]
            nodes ^= self._offsets[nodes]
            lengths[active[is_terminal]], targets[active[is_terminal]] = (
                depth,
                self._values[nodes[is_terminal]],
            )
        return lengths, targets


def _collapse_spaces(batch: NormalizedBatch) -> NormalizedBatch:
    """Drop leading spaces and collapse repeated spaces, except inside a replacement."""
    spaces = np.flatnonzero(batch.data == _SPACE)
    non_spaces = np.append(-1, np.flatnonzero(batch.data != _SPACE))
    prev_non_space = non_spaces[np.searchsorted(non_spaces, spaces) - 1]
    is_leading = (
        prev_non_space
        < batch.bounds[np.searchsorted(batch.bounds, spaces, "right") - 1]
    )
    is_repeated = (prev_non_space < spaces - 1) & (
        batch.origins[prev_non_space] != batch.origins[spaces]
    )
    return batch.without(spaces[is_leading | is_repeated])


def _replace_space_marks(batch: NormalizedBatch) -> NormalizedBatch:
    """Replace literal `SPACE_MARK` characters with spaces, since models cannot distinguish the two."""
    first, second, third = SPACE_MARK.encode()
    mark_starts = np.flatnonzero(batch.data == first)
    mark_starts = mark_starts[
        (batch.data[mark_starts + 1] == second) & (batch.data[mark_starts + 2] == third)
    ]
    data = batch.data.copy()
    data[mark_starts] = _SPACE
    return replace(batch, data=data).without((mark_starts[:, None] + [1, 2]).ravel())


def _trim_trailing_spaces(batch: NormalizedBatch) -> NormalizedBatch:
    non_spaces = np.append(-1, np.flatnonzero(batch.data != _SPACE))
    starts, ends = batch.bounds[:-1], batch.bounds[1:]
    trimmed_ends = np.maximum(
        non_spaces[np.searchsorted(non_spaces, ends) - 1] + 1, starts
    )
    source_ends = batch.source_ends.copy()
    source_ends[trimmed_ends < ends] = batch.origins[trimmed_ends[trimmed_ends < ends]]
    return replace(batch, source_ends=source_ends).without(
        ranges(trimmed_ends, ends - trimmed_ends)
    )


def _add_leading_space(
    batch: NormalizedBatch, rows: np.ndarray, origins: np.ndarray
) -> NormalizedBatch:
    positions = batch.bounds[rows]
    bounds = batch.bounds + np.searchsorted(rows, np.arange(len(batch.bounds)))
    data = np.insert(batch.data, positions, _SPACE)
    origins = np.insert(batch.origins, positions, origins)
    return NormalizedBatch(data, bounds, origins, batch.source_ends)


def _parse_proto_message(model: bytes, field_number: int) -> dict[int, int | bytes]:
    return dict(
        _fields(
            b"".join(
                payload for number, payload in _fields(model) if number == field_number
            )
        )
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, message[pos : pos + size]
            pos += size
