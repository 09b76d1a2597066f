"""SentencePiece encoding and decoding of a corpus, with the tokenizers library as the backend."""

import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor
from tokenizers import normalizers

from policymart.llm.support.arrays import (
    binary_array,
    lengths_to_bounds,
    to_byte_buffer,
    list_array,
    iter_slabs,
)
from policymart.llm.support.columns import text_or_empty
from policymart.llm.tokens.encoding import (
    ENCODING_SLAB_BYTES,
    Encode,
    SegmentCache,
    encode_each,
    encoding_tasks,
)
from policymart.llm.tokens.piece_model import (
    BYTE,
    CONTROL,
    MARKER,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    Piece,
    PieceModel,
)

VERIFY_EVERY = 20

_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """An encoder and decoder loaded from a SentencePiece file. Executors do not need the file.

    Each task encodes its batches on ``num_threads`` threads. The library fixes its thread pool size
    on first use in a Python worker. Increase ``spark.task.cpus`` along with ``num_threads``.
    """

    def __init__(self, path: str | Path, num_threads: int = 2) -> None:
        self.serialized = Path(path).read_bytes()
        self._threads = num_threads
        self.vocabulary_size = len(PieceModel.parse(self.serialized).pieces)

    def start(self) -> Encode:
        """Rebuild the tokenizer and return an encode function. Call once per task.

        Texts are split between any two bytes that are never adjacent in a piece. No token can cross
        such a boundary, so segments are encoded independently and cached.
        """
        os.environ["RAYON_NUM_THREADS"] = str(self._threads)
        os.environ["TOKENIZERS_PARALLELISM"] = str(self._threads > 1).lower()
        model = PieceModel.parse(self.serialized)
        cache = SegmentCache(partial(encode_each, model.segment_tokenizer()))
        can_split = _splittable_byte_pairs(model)
        unknown_id = model.unknown_id

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, text_bounds = to_byte_buffer(_normalize(model, texts))
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[1:-1] = can_split[data[:-1].astype(np.uint16) << 8 | data[1:]]
            is_boundary[text_bounds] = True
            splits = np.flatnonzero(is_boundary)
            ids, bounds = cache.encode(
                binary_array(data, splits), np.searchsorted(splits, text_bounds)
            )
            # Collapse consecutive unknown tokens into one, even across segment boundaries.
            unknown_indices = np.flatnonzero(ids == unknown_id)
            drop_indices = np.setdiff1d(
                unknown_indices[1:][np.diff(unknown_indices) == 1], bounds
            )
            return np.delete(ids, drop_indices), bounds - np.searchsorted(
                drop_indices, bounds
            )

        return encode

    def start_decoding(self) -> Callable[[pa.ListArray], pa.Array]:
        """Return a function that decodes token id lists. Invalid UTF-8 bytes become U+FFFD."""
        model = PieceModel.parse(self.serialized)
        surface_forms = pa.array(
            [_surface_form(model, piece) for piece in model.pieces], pa.large_binary()
        )

        def prefix_length(ids: np.ndarray) -> int:
            """Count the leading spaces produced by the first word's whitespace marker."""
            length = 0
            for piece in (
                model.pieces[n] for n in ids if model.pieces[n].type != CONTROL
            ):
                length += piece.text.startswith(MARKER)
                if piece.text != MARKER or not model.squeezes_spaces:
                    break
            return length if model.adds_prefix or model.squeezes_spaces else 0

        def decode(id_lists: pa.ListArray) -> pa.Array:
            ids = id_lists.flatten().to_numpy()
            data, bounds = to_byte_buffer(surface_forms.take(ids))
            texts = [
                _decode_utf8(
                    data[
                        bounds[start] + prefix_length(ids[start:end]) : bounds[end]
                    ].tobytes()
                )
                for start, end in pairwise(
                    lengths_to_bounds(id_lists.value_lengths().fill_null(0))
                )
            ]
            return pa.array(texts, pa.string(), mask=id_lists.is_null().to_numpy(False))

        return decode


def encode_documents(
    docs: DataFrame, codec: PieceCodec, verify_every: int = VERIFY_EVERY
) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``ids`` and ``round_trip``.

    Null text is treated as empty and has no token ids. ``round_trip`` indicates whether the ids
    decode to the original text; it is false if the model normalizes the text or cannot represent
    it. One in every ``verify_every`` texts is also encoded with the reference sentencepiece
    library, and the job fails on a mismatch.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec.start()
        decode = codec.start_decoding()
        reference = SentencePieceProcessor(model_proto=codec.serialized)
        for batch in iter_slabs(batches, ENCODING_SLAB_BYTES):
            ids, bounds = encode(batch["text"])
            for row in range(0, len(batch), verify_every):
                expected = reference.encode(batch["text"][row].as_py())
                if ids[bounds[row] : bounds[row + 1]].tolist() != expected:
                    raise ValueError(
                        f"ids differ from sentencepiece's in {batch['doc_id'][row]}"
                    )
            id_lists = list_array(ids.view(np.int32), bounds)
            round_trips = pc.equal(decode(id_lists), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": id_lists, "round_trip": round_trips}
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, ids array<int>, round_trip boolean"
    return texts.coalesce(encoding_tasks(texts)).mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null ``ids`` array decodes to null, and null elements are skipped. An out-of-range token id
    fails the job.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec.start_decoding()
        for batch in iter_slabs(batches, column="ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decode(batch["ids"])}
            )

    rows = encoded.select(col("doc_id").cast("long"), array_compact("ids").alias("ids"))
    return rows.mapInArrow(decode_batches, "doc_id long, text string")


def _normalize(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Apply the model's normalization, using plain spaces instead of whitespace markers."""
    if steps := model.cleaning_steps():
        normalize = normalizers.Sequence(steps).normalize_str
        texts = pa.array([normalize(text) for text in texts.to_pylist()], pa.string())
    texts = pc.replace_substring(texts, MARKER, " ")
    if not model.adds_prefix:
        return texts
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )


def _splittable_byte_pairs(model: PieceModel) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and occur in no piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for piece in model.pieces:
        if piece.type in (NORMAL, USER_DEFINED):
            for pair in pairwise(_surface_form(model, piece)):
                can_split[pair] = False
    return can_split.ravel()


def _surface_form(model: PieceModel, piece: Piece) -> bytes:
    if piece.type == BYTE:
        return bytes.fromhex(piece.text[3:5])
    if piece.type == UNKNOWN:
        return model.unknown_surface.encode()
    return b"" if piece.type == CONTROL else piece.text.replace(MARKER, " ").encode()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE_BYTE.sub("�", data.decode(errors="surrogateescape"))
