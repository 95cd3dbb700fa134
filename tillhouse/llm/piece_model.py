"""Parse the settings in a SentencePiece model file and apply its text normalisation."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import concat_ranges

SPACE = ord(" ")
SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BPE = 3, 24, 2
_CHARACTER_MAP, _ADD_SPACE, _SQUEEZE_SPACES = 2, 3, 4


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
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
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field, message[pos : pos + length]
            pos += length


class CharacterMap:
    """A compiled character map: a double-array trie over byte strings, and a pool of their replacements."""

    def __init__(self, compiled: bytes, user_symbols: list[bytes]):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._children = units >> 10 << ((units & 0x200) >> 6)
        self._ends_key = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._pool = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._pool_ends = np.flatnonzero(self._pool == 0)
        longest_first = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        self._verbatim = (
            re.compile(b"(?=(%s))" % longest_first) if user_symbols else None
        )

    def apply(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Apply longest-match replacements from left to right. Return the output bytes and their source offsets."""
        data = np.frombuffer(text, np.uint8)
        starts, n_read = characters(data)
        sources = starts + len(self._pool)
        n_written = n_read.copy()

        # Traverse the trie from all start positions at once; most fail to match on the first byte.
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        padded = np.append(data, np.uint8(0))
        while len(active):
            labels = padded[starts[active] + depth]
            nodes, depth = nodes ^ labels, depth + 1
            has_transition = (self._labels[nodes] == labels) & (labels > 0)
            active = active[has_transition]
            nodes = nodes[has_transition]
            is_terminal = self._ends_key[nodes]
            nodes = nodes ^ self._children[nodes]
            matched = active[is_terminal]
            values = self._values[nodes[is_terminal]]
            n_read[matched], sources[matched] = depth, values
            n_written[matched] = (
                self._pool_ends[np.searchsorted(self._pool_ends, values)] - values
            )

        for symbol in self._verbatim.finditer(text) if self._verbatim else ():
            idx = np.searchsorted(starts, symbol.start())
            sources[idx] = symbol.start() + len(self._pool)
            n_read[idx] = n_written[idx] = len(symbol[1])

        successors = np.searchsorted(starts, starts + n_read)
        next_unconsumed = 0
        for idx in np.flatnonzero(successors > np.arange(len(starts)) + 1):
            if idx >= next_unconsumed:
                next_unconsumed = successors[idx]
                n_written[idx + 1 : next_unconsumed] = 0
        return np.concatenate([self._pool, data])[
            concat_ranges(sources, n_written)
        ], np.repeat(starts, n_written)


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and byte length of each UTF-8 character."""
    is_boundary = np.append(data & 0xC0 != 0x80, True)
    is_boundary[0] = True
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model and its text preprocessing settings."""

    serialized: bytes
    character_map: CharacterMap | None
    adds_space: bool
    space_is_suffix: bool
    squeezes_spaces: bool
    has_independent_words: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field, value in _fields(serialized):
            if field == _PIECES:
                pieces.append(dict(_fields(value)))
            elif field in specs:
                specs[field].update(_fields(value))
        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        user_symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        compiled = normalizer.get(_CHARACTER_MAP)
        has_multiword_pieces = any(
            SPACE_MARK in piece[_PIECE_TEXT].decode().lstrip(SPACE_MARK)
            for piece in pieces
        )
        return cls(
            serialized,
            character_map=CharacterMap(compiled, user_symbols) if compiled else None,
            adds_space=bool(normalizer.get(_ADD_SPACE, True)),
            space_is_suffix=bool(trainer.get(_SPACE_AS_SUFFIX, False)),
            squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
            has_independent_words=trainer.get(_MODEL_TYPE) == _BPE
            and not has_multiword_pieces,
        )

    def for_normalised_text(self) -> bytes:
        """Return the serialized model with normalisation disabled. Appended protobuf fields override earlier ones."""
        overrides = bytes(
            [_CHARACTER_MAP << 3 | 2, 0, _ADD_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
        )
        return (
            self.serialized + bytes([_NORMALIZER << 3 | 2, len(overrides)]) + overrides
        )

    def normalise(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised bytes and their alignment: each byte's offset in `text`, followed by the end offset.

        The model treats a space and its space marker as equivalent, so both are output as a space.
        """
        if self.character_map:
            data, alignment = self.character_map.apply(text)
        else:
            data = np.frombuffer(text, np.uint8)
            alignment = (
                np.arange(len(text)) if text.isascii() else np.repeat(*characters(data))
            )
        content_start = 0
        if self.squeezes_spaces:
            content_start = _skip_leading_spaces(text, data, alignment)
            data, alignment = _remove_extra_spaces(data, alignment)
        is_blank = content_start == len(text)
        data, alignment = _replace_space_marks(data, alignment)

        alignment = np.append(alignment, len(text))
        if self.adds_space and not self.space_is_suffix and not is_blank:
            data = np.append(np.uint8(SPACE), data)
            alignment = np.append(content_start, alignment)
        if self.squeezes_spaces:
            length = len(bytes(data).rstrip(b" "))
            data = data[:length]
            alignment = alignment[: length + 1]
        if self.adds_space and self.space_is_suffix and not is_blank:
            data = np.append(data, np.uint8(SPACE))
            alignment = np.append(alignment, alignment[-1])
        return data, alignment


def _skip_leading_spaces(text: bytes, data: np.ndarray, alignment: np.ndarray) -> int:
    """Return the offset of the first character in `text` that does not normalise to a single space."""
    starts, _ = characters(np.frombuffer(text, np.uint8))
    output_starts, output_ends = (
        np.searchsorted(alignment, starts, side) for side in ("left", "right")
    )
    is_space = (output_ends - output_starts == 1) & (
        np.append(data, 0)[output_starts] == SPACE
    )
    return np.append(starts[~is_space], len(text))[0]


def _remove_extra_spaces(
    data: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip leading spaces from each replacement that starts the text or follows a space."""
    is_space = data == SPACE
    replacement_starts = np.searchsorted(alignment, alignment)
    n_non_spaces_before = np.append(0, np.cumsum(~is_space))
    is_leading = n_non_spaces_before[1:] == n_non_spaces_before[replacement_starts]
    keep_mask = ~(is_leading & np.append(True, is_space)[replacement_starts])
    return data[keep_mask], alignment[keep_mask]


def _replace_space_marks(
    data: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text, marker = bytes(data), SPACE_MARK.encode()
    if marker not in text:
        return data, alignment
    continuation_idx = [
        pos
        for match in re.finditer(marker, text)
        for pos in range(match.start() + 1, match.end())
    ]
    return np.frombuffer(text.replace(marker, b" "), np.uint8), np.delete(
        alignment, continuation_idx
    )
