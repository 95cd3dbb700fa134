"""SentencePiece encoding and decoding, with byte offsets mapping each piece to the original text."""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import binary_array, list_array, lengths_to_offsets
from tillhouse.llm.corpus import text_or_empty, with_computed_columns
from tillhouse.llm.piece_model import SPACE, SPACE_MARK, PieceModel


def encode_pieces(
    docs: DataFrame, model_path: str, add_end: bool = True, round_trip: bool = False
) -> DataFrame:
    """Add each text's piece `ids`, and their byte spans in the original UTF-8 text as `starts` and `ends`.

    The ids match the sentencepiece library with sampling disabled. Normalisation tracks the source
    offset of each byte, and piece boundaries are mapped back through that alignment. If one character
    yields several pieces, the last gets the span and the others get empty spans, as do the dummy
    space added by the model and the EOS id. `round_trip` also adds the `decoded` text of the ids.

    Each row is encoded independently and in full, regardless of its id or length, with no shuffle. A null
    text is treated as empty and yields only the EOS id. Empty input produces empty output. Other columns
    are preserved, but any that share a name with an output column are overwritten.
    """
    model = _broadcast_model(docs, model_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        codec = _get_codec(model.value)
        columns = codec.encode(texts, add_end)
        return [*columns, codec.decode(columns[0])] if round_trip else columns

    schema = "ids array<int>, starts array<int>, ends array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return with_computed_columns(docs, text_or_empty().cast("binary"), encode, schema)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into a `decoded` text column, overwriting any existing column of that name.

    A null array is treated as empty, and null ids are skipped. Empty input produces empty output.
    """
    model = _broadcast_model(df, model_path)
    ids = coalesce(array_compact("ids"), array())
    return with_computed_columns(
        df,
        ids,
        lambda id_lists: [_get_codec(model.value).decode(id_lists)],
        "decoded string",
    )


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Read the model file once on the driver and broadcast it, so executors do not need a local copy."""
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


class PieceCodec:
    """Encodes and decodes batches of texts with one model."""

    def __init__(self, serialized: bytes):
        self._model = PieceModel.parse(serialized)
        self._decoder = SentencePieceProcessor(model_proto=serialized)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=self._model.for_normalised_text()
        )
        widths = (
            (
                1
                if segmenter.is_byte(id_)
                else _piece_byte_length(segmenter.id_to_piece(id_))
            )
            for id_ in range(len(segmenter))
        )
        self._widths = np.fromiter(widths, np.int32)

    def encode(self, texts: pa.Array, add_end: bool) -> list[pa.Array]:
        """Encode UTF-8 texts into list arrays of piece ids, start offsets and end offsets."""
        sizes, normalised, alignments = [], [], []
        for text in texts.to_pylist():
            data, alignment = self._model.normalise(text)
            sizes.append(len(text))
            normalised.append(data)
            alignments.append(alignment.astype(np.int32))
        piece_ids, widths, bounds = self._segment(normalised)

        offsets = lengths_to_offsets(np.diff(bounds) + add_end)
        ids = np.full(offsets[-1], self._segmenter.eos_id(), np.int32)
        starts = np.repeat(np.array(sizes, np.int32), np.diff(offsets))
        ends = starts.copy()
        for alignment, start, stop, offset in zip(
            alignments, bounds.tolist(), bounds[1:].tolist(), offsets.tolist()
        ):
            byte_offsets = alignment[lengths_to_offsets(widths[start:stop])]
            dest = slice(offset, offset + stop - start)
            ids[dest], starts[dest], ends[dest] = (
                piece_ids[start:stop],
                byte_offsets[:-1],
                byte_offsets[1:],
            )
        return [list_array(values, offsets) for values in (ids, starts, ends)]

    def decode(self, ids: pa.Array) -> pa.Array:
        id_lists = ids.to_numpy(zero_copy_only=False)
        return pa.array(
            [
                self._decoder.decode(row_ids.tolist()) if len(row_ids) else ""
                for row_ids in id_lists
            ],
            pa.string(),
        )

    def _segment(
        self, texts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment normalised texts. Return flat arrays of piece ids and byte widths, and each text's offset into them.

        If no piece can cross a word boundary, words are deduplicated so that each is segmented only once.
        """
        data = np.concatenate(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._model.has_independent_words:
            is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()

        unique_words = words.dictionary.to_pylist()
        ids = pa.array(
            self._segmenter.encode(unique_words, num_threads=1) if unique_words else [],
            pa.list_(pa.int32()),
        )
        flat_ids = ids.flatten().to_numpy()
        id_offsets = ids.offsets.to_numpy()
        flat_widths = self._widths[flat_ids]
        unk_idx = np.flatnonzero(flat_ids == self._segmenter.unk_id())
        for word_idx in np.unique(np.searchsorted(id_offsets, unk_idx, "right") - 1):
            surfaces = self._segmenter.encode(
                unique_words[word_idx].decode(), out_type=str
            )
            flat_widths[id_offsets[word_idx] : id_offsets[word_idx + 1]] = [
                _piece_byte_length(surface) for surface in surfaces
            ]

        pieces = ids.take(words.indices)
        widths = list_array(flat_widths, id_offsets).take(words.indices)
        bounds = pieces.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return pieces.flatten().to_numpy(), widths.flatten().to_numpy(), bounds


def _piece_byte_length(piece: str) -> int:
    return len(piece.replace(SPACE_MARK, " ").encode())


@lru_cache(maxsize=2)
def _get_codec(serialized: bytes) -> PieceCodec:
    return PieceCodec(serialized)
