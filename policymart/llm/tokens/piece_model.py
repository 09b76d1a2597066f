"""Parse a SentencePiece model protobuf and convert it for the tokenizers library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

MARKER = "▁"

# Piece type and model type enum values from the public sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    type: int


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model fields needed for encoding and decoding."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. The integer keys are protobuf field numbers."""
        fields: dict[int, list[bytes]] = {1: [], 2: [], 3: []}
        for number, value in _iter_fields(serialized):
            fields.setdefault(number, []).append(value)
        trainer, normalizer = (
            dict(_iter_fields(b"".join(fields[number]))) for number in (2, 3)
        )
        if not fields[1] or trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if trainer.get(24) or not normalizer.get(5, True):
            raise ValueError(
                "only models that mark white space at the start of a word are read"
            )
        entries = (
            {2: bytes(4), 3: NORMAL} | dict(_iter_fields(message))
            for message in fields[1]
        )
        return cls(
            pieces=[
                Piece(entry[1].decode(), *struct.unpack("<f", entry[2]), entry[3])
                for entry in entries
            ],
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            adds_prefix=bool(normalizer.get(3, True)),
            squeezes_spaces=bool(normalizer.get(4, True)),
        )

    @property
    def unknown_id(self) -> int:
        """The token id for out-of-vocabulary characters."""
        return [piece.type for piece in self.pieces].index(UNKNOWN)

    def cleaning_steps(self) -> list[normalizers.Normalizer]:
        """Return the model's normalizers, excluding the dummy prefix and whitespace marker steps."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            extra_spaces = Regex(rf"\A +|[ {MARKER}]+\z|(?<= ) +")
            steps.append(normalizers.Replace(extra_spaces, ""))
        return steps

    def segment_tokenizer(self) -> Tokenizer:
        """Build a tokenizer for segments of text that is already normalized and prefixed."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Replace(" ", MARKER)
        user_defined = (
            piece.text for piece in self.pieces if piece.type == USER_DEFINED
        )
        tokenizer.add_tokens(
            [AddedToken(text, normalized=True) for text in user_defined]
        )
        return tokenizer

    def _unigram(self) -> models.Unigram:
        """Build a unigram model in which input text cannot match pieces like <s> or <0x41>.

        Reserved pieces are prefixed with a space, which never occurs once spaces are replaced with
        markers. Byte pieces must keep their names, so they are scored too low to be chosen over
        their individual characters.
        """
        min_score = min(piece.score for piece in self.pieces)

        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.type == BYTE:
                return piece.text, (min_score - 1) * len(piece.text)
            is_reserved = piece.type not in (NORMAL, USER_DEFINED)
            return " " * is_reserved + piece.text, piece.score

        return models.Unigram(
            list(map(to_vocab_entry, self.pieces)), self.unknown_id, self.byte_fallback
        )

    def _bpe(self) -> models.BPE:
        """Build a BPE model with a merge for every pair of pieces that concatenate to a third.

        Merges are ranked by the merged piece's score, highest first. SentencePiece breaks ties by
        merging leftmost first, so it keeps extending a piece it has just merged. Ranking longer
        left pieces first has the same effect.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.type == NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self.unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("the model file is damaged or cut short")
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("the model file is damaged or cut short")
