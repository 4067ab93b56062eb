"""Encode text to SentencePiece token IDs and decode it back. Neither step requires a shuffle."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from farelens.llm.arrow_columns import map_column
from farelens.llm.documents import sanitize_text
from farelens.llm.piece_model import SPACE, PieceModel
from farelens.llm.token_batches import SegmentEncoder, make_cached_loader, text_slices

_UNKNOWN_TEXT = " ⁇ "
_DECODE_BATCH_SIZE = 512


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Replace the ``text`` column with token ``ids`` matching the SentencePiece library's output.

    Null or empty text yields no IDs. Ties between unigram paths are broken in favour of the longer
    last piece. An existing ``ids`` column is overwritten; all rows and other columns are preserved.
    """
    get_encoder = make_cached_loader(docs.sparkSession, model_path, _build_encoder)

    def encode(texts: pa.Array) -> Iterator[pa.Array]:
        return (get_encoder()(texts[batch_slice]) for batch_slice in text_slices(texts))

    return map_column(
        docs.withColumn("text", sanitize_text()), "text", "ids", "array<int>", encode
    )


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into ``text``, overwriting any existing ``text`` column.

    With byte fallback, the result is the normalized original, except that ``▁`` becomes a space.
    Null and control IDs produce no text, out-of-vocabulary IDs are treated as unknown, and invalid
    UTF-8 bytes become U+FFFD. All rows and other columns are preserved.
    """
    get_decoder = make_cached_loader(encoded.sparkSession, model_path, _build_decoder)

    def decode(ids: pa.ListArray) -> Iterator[pa.Array]:
        return get_decoder()(ids)

    return map_column(encoded, "ids", "text", "string", decode, keep_source=True)


def encode_and_verify(docs: DataFrame, model_path: str) -> DataFrame:
    """Like ``encode_texts``, but output an ``encoding`` struct of ``ids`` and ``round_trip``.

    ``round_trip`` is true if the IDs decode to exactly the input text. Both steps run in the same
    Python worker, so the IDs are transferred to Spark only once.
    """
    get_codec = make_cached_loader(
        docs.sparkSession,
        model_path,
        lambda content: (_build_encoder(content), _build_decoder(content)),
    )

    def verify(texts: pa.Array) -> Iterator[pa.Array]:
        encode, decode = get_codec()
        for batch_slice in text_slices(texts):
            ids = encode(texts[batch_slice])
            round_trip_ok = pc.equal(
                pa.concat_arrays(list(decode(ids))), texts[batch_slice]
            )
            yield pc.make_struct(ids, round_trip_ok, field_names=["ids", "round_trip"])

    schema = "struct<ids: array<int>, round_trip: boolean>"
    return map_column(
        docs.withColumn("text", sanitize_text()), "text", "encoding", schema, verify
    )


def _build_encoder(content: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Build a batch encoder from a serialized SentencePiece model.

    If no piece contains a pair of adjacent bytes, every tokenization splits between them,
    regardless of context. Texts are split at these boundaries in one vectorized step, so that a
    repeated word is encoded only once.
    """
    model = PieceModel(content)
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in set(
        chain.from_iterable(pairwise(piece.encode()) for piece in model.ids)
    ):
        can_split[pair] = False

    def tokenize(segments: list[str]) -> pa.ListArray:
        ids, offsets = array("i"), array("i", [0])
        for segment in segments:
            ids.extend(model.encode(segment))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    encode_segments = SegmentEncoder(tokenize)

    def encode(texts: pa.Array) -> pa.ListArray:
        normalized = [
            model.processor.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return _merge_unknowns(
            encode_segments(_split_segments(normalized, can_split)),
            model.processor.unk_id(),
        )

    return encode


def _split_segments(texts: list[bytes], can_split: np.ndarray) -> pa.ListArray:
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )
    return pa.ListArray.from_arrays(np.searchsorted(offsets, text_offsets), segments)


def _merge_unknowns(ids: pa.ListArray, unk_id: int) -> pa.ListArray:
    """Collapse consecutive unknown IDs into one, as SentencePiece does without byte fallback."""
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    unk_positions = np.flatnonzero(values == unk_id)
    repeat_positions = np.setdiff1d(
        unk_positions[1:][np.diff(unk_positions) == 1], offsets
    )
    offsets = offsets - np.searchsorted(repeat_positions, offsets)
    return pa.ListArray.from_arrays(offsets, np.delete(values, repeat_positions))


def _build_decoder(content: bytes) -> Callable[[pa.ListArray], Iterator[pa.Array]]:
    processor = SentencePieceProcessor(model_proto=content)

    def piece_to_bytes(piece_id: int, piece: str) -> bytes:
        if processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:-1])
        if processor.is_unknown(piece_id):
            return _UNKNOWN_TEXT.encode()
        return b"" if processor.is_control(piece_id) else piece.encode()

    pieces = processor.id_to_piece(list(range(len(processor))))
    piece_bytes = pa.array(
        [piece_to_bytes(*entry) for entry in enumerate(pieces)], pa.binary()
    )
    unk_id = pa.scalar(processor.unk_id(), pa.int32())
    added_prefix = SPACE if processor.normalize("a").startswith(SPACE) else ""

    def decode_batch(ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(piece_bytes))
        )
        parts = piece_bytes.take(pc.if_else(in_range, flat_ids, unk_id)).fill_null(b"")
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, parts), b""
        ).to_pylist()
        texts = (
            text.decode(errors="replace").removeprefix(added_prefix) for text in joined
        )
        return pa.array([text.replace(SPACE, " ") for text in texts], pa.string())

    def decode(ids: pa.ListArray) -> Iterator[pa.Array]:
        for start in range(0, len(ids), _DECODE_BATCH_SIZE):
            yield decode_batch(ids.slice(start, _DECODE_BATCH_SIZE))

    return decode
