"""Parse a SentencePiece model file and rebuild the model with components from the ``tokenizers`` library."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

# The character that represents a space inside pieces.
WORD_BOUNDARY_MARKER = "▁"

# Field numbers from the SentencePiece protobuf schema, for the model, piece, trainer spec and normaliser spec.
PIECES = 1
TRAINER = 2
NORMALISER = 3
DENORMALISER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
ALGORITHM = 3
MARKER_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2

# Unigram score for each byte of a user-defined symbol after the first.
SYMBOL_BONUS = 0.1

# Appending these fields to a model file disables its normaliser, because later protobuf fields override earlier ones.
IDENTITY_NORMALISER_SPEC = bytes(
    (
        NORMALISER << 3 | 2,
        6,
        CHARACTER_MAP << 3 | 2,
        0,
        DUMMY_PREFIX << 3,
        0,
        SQUEEZE_SPACES << 3,
        0,
    )
)


class PieceType(IntEnum):
    """Piece types, numbered as in the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding and decoding settings of a unigram or BPE model. A piece's index is its id."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised model. Raise ``ValueError`` if it uses features that cannot be reproduced exactly."""
        fields = list(_iter_proto_fields(content))
        trainer, normaliser, denormaliser = (
            dict(
                _iter_proto_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (TRAINER, NORMALISER, DENORMALISER)
        )
        pieces = [
            _parse_piece(value)
            for field_number, value in fields
            if field_number == PIECES
        ]
        unsupported = {
            "no pieces": not pieces,
            "word or character pieces": trainer.get(ALGORITHM, UNIGRAM)
            not in (UNIGRAM, BPE),
            "spaces kept or marked at word ends": trainer.get(MARKER_AS_SUFFIX)
            or not normaliser.get(ESCAPE_SPACES, 1),
            "denormalisation rules": denormaliser.get(CHARACTER_MAP),
            "unused pieces": any(piece.kind == PieceType.UNUSED for piece in pieces),
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(f"cannot rebuild a model with {', '.join(found)}")
        return cls(
            pieces=pieces,
            algorithm=trainer.get(ALGORITHM, UNIGRAM),
            byte_fallback=bool(trainer.get(BYTE_FALLBACK)),
            unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normaliser.get(CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser.get(DUMMY_PREFIX, 1)),
            squeeze_spaces=bool(normaliser.get(SQUEEZE_SPACES, 1)),
        )

    @property
    def splits_into_words(self) -> bool:
        """True if no piece crosses a word boundary, so words can be encoded independently."""
        return not any(
            re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece.text)
            for piece in self.pieces
        )

    def normaliser(self) -> normalizers.Normalizer:
        """The model's character map, its treatment of extra spaces, and the marker that it puts before a text."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|(?<= ) +|[ {WORD_BOUNDARY_MARKER}]+\z"), ""
                )
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(WORD_BOUNDARY_MARKER))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """A tokenizer for normalised text, with the model's space marker, scores, symbols and byte fallback."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            WORD_BOUNDARY_MARKER, prepend_scheme="never", split=False
        )
        if self.algorithm == BPE:
            symbols = (
                piece.text
                for piece in self.pieces
                if piece.kind == PieceType.USER_DEFINED
            )
            tokenizer.add_tokens(
                [AddedToken(symbol, normalized=False) for symbol in symbols]
            )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each piece, with word boundary markers left in place."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED):
                return piece.text.encode()
            if piece.kind == PieceType.BYTE:
                return bytes([int(piece.text.strip("<>"), 16)])
            return self.unknown_surface if piece.kind == PieceType.UNKNOWN else b""

        return list(map(decode_piece, self.pieces))

    def _names(self) -> list[str]:
        """Return token strings, prefixing special tokens with a space so that space-escaped input never matches them."""
        return [
            (
                f" {piece.text}"
                if piece.kind in (PieceType.UNKNOWN, PieceType.CONTROL)
                else piece.text
            )
            for piece in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model.

        A user-defined symbol outscores any other segmentation of its text. A byte piece never does, so it is only
        selected by byte fallback.
        """
        score_floor = min(piece.score for piece in self.pieces) - 1

        def score_piece(piece: Piece) -> float:
            if piece.kind == PieceType.USER_DEFINED:
                return SYMBOL_BONUS * (len(piece.text.encode()) - 1)
            return (
                score_floor * len(piece.text)
                if piece.kind == PieceType.BYTE
                else piece.score
            )

        scores = map(score_piece, self.pieces)
        return models.Unigram(
            list(zip(self._names(), scores, strict=True)),
            self._unknown_id(),
            self.byte_fallback,
        )

    def _bpe(self) -> models.BPE:
        """Build the BPE model. Any two pieces that concatenate to a third form a merge, ranked by the third's score.

        SentencePiece breaks score ties by merging the leftmost pair, which keeps extending one piece, as in a run of
        spaces. Ranking longer left pieces first reproduces this.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        tokens = self._names()
        vocabulary = {token: piece_id for piece_id, token in enumerate(tokens)}
        unk_token = tokens[self._unknown_id()]
        return models.BPE(
            vocabulary,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_proto_fields(message))
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(
        fields[PIECE_TEXT].decode(),
        score,
        PieceType(fields.get(PIECE_KIND, PieceType.NORMAL)),
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` from a protobuf message: varints as integers, all other values as raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("not a SentencePiece model")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model")
