"""Parse SentencePiece model files and convert them to equivalent `tokenizers` models."""

import enum
import functools
import os
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from blotter.errors import InputError

# The character that represents a space inside pieces.
SPACE_MARKER = "▁"

# Maximum total size of the words in a task's token ID cache. Frequent words tend to be seen before it fills up.
CACHE_BYTES = 2 << 20

Encoder = Callable[[list[str]], list[list[int]]]


class Algorithm(enum.IntEnum):
    UNIGRAM, BPE, WORD, CHARACTER = range(1, 5)


class PieceType(enum.IntEnum):
    NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


def vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return Path(directory, filename)


@dataclass(frozen=True)
class PieceModel:
    """Encoding and decoding settings parsed from the protobuf `content`. A piece's ID is its index in `pieces`."""

    content: bytes
    pieces: tuple[Piece, ...]
    algorithm: Algorithm
    byte_fallback: bool
    character_map: bytes
    adds_leading_space: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized `ModelProto`, using the field numbers from its public protobuf schema."""
        try:
            fields = list(_iter_protobuf_fields(content))
            entries = [
                dict(_iter_protobuf_fields(value))
                for field_number, value in fields
                if field_number == 1
            ]
            trainer, normalizer = (
                dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
                for field_number in (2, 3)
            )
            pieces = tuple(
                Piece(entry[1].decode(), entry.get(2, 0.0), PieceType(entry.get(3, 1)))
                for entry in entries
            )
        except (IndexError, KeyError, TypeError, ValueError, struct.error) as error:
            raise InputError("This is not a SentencePiece model.") from error
        algorithm = trainer.get(3, 1)
        whitespace_as_suffix = trainer.get(24, 0)
        escapes_whitespace = normalizer.get(5, 1)
        if (
            not pieces
            or algorithm > Algorithm.BPE
            or whitespace_as_suffix
            or not escapes_whitespace
        ):
            raise InputError(
                "Only unigram and BPE models that mark the start of words are supported."
            )
        return cls(
            content,
            pieces,
            Algorithm(algorithm),
            byte_fallback=bool(trainer.get(35, 0)),
            character_map=normalizer.get(2, b""),
            adds_leading_space=bool(normalizer.get(3, 1)),
            squeezes_spaces=bool(normalizer.get(4, 1)),
        )

    def ids_of(self, piece_type: PieceType) -> list[int]:
        return [
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == piece_type
        ]

    def rebuild(self) -> Tokenizer:
        """Build an equivalent `Tokenizer`. As in SentencePiece, control strings such as `<s>` are encoded as text."""
        tokenizer = Tokenizer(
            self._unigram()
            if self.algorithm == Algorithm.UNIGRAM
            else self._byte_pairs()
        )
        normalizer_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            normalizer_steps.append(normalizers.Replace(Regex(r"\A +| (?= |\z)"), ""))
        if self.adds_leading_space:
            normalizer_steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*normalizer_steps, normalizers.Replace(" ", SPACE_MARKER)]
        )
        decoder_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decoder_steps, decoders.Strip(" ", left=int(self.adds_leading_space))]
        )
        return tokenizer

    @functools.cached_property
    def keeps_words_apart(self) -> bool:
        """Whether words can be encoded independently: all get the same prefix and no piece crosses a word boundary."""
        spans_words = any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece.text)
            for piece in self.pieces
        )
        return self.adds_leading_space and not self.character_map and not spans_words

    def spellings(self) -> pa.Array:
        """Return the decoded bytes of each piece, indexed by ID."""
        return pa.array(
            (
                bytes.fromhex(text[3:5])
                if piece_type == PieceType.BYTE
                else text.replace(SPACE_MARKER, " ").encode()
            )
            for text, _, piece_type in self.pieces
        )

    def _unigram(self) -> models.Unigram:
        # Special pieces such as `<s>` and `<0x41>` must not match literal text, so they get a prohibitively low score.
        matchable_types = PieceType.NORMAL, PieceType.USER_DEFINED
        scores = [
            (piece.text, piece.score if piece.kind in matchable_types else -1e9)
            for piece in self.pieces
        ]
        return models.Unigram(
            scores, self.ids_of(PieceType.UNKNOWN)[0], self.byte_fallback
        )

    def _byte_pairs(self) -> models.BPE:
        """Build the BPE model. The file has no merge list, so any two pieces forming a third merge, best score first."""
        vocab = {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)}
        # SentencePiece breaks score ties, as in runs of spaces, by merging the leftmost pair first. Preferring the
        # longer left piece is equivalent, because it keeps extending the piece that was just merged.
        ranked_merges = sorted(
            (-score, -split_index, text[:split_index], text[split_index:])
            for text, score, piece_type in self.pieces
            for split_index in range(1, len(text))
            if piece_type == PieceType.NORMAL
            and text[:split_index] in vocab
            and text[split_index:] in vocab
        )
        merges = [(left, right) for _, _, left, right in ranked_merges]
        unk_token = self.pieces[self.ids_of(PieceType.UNKNOWN)[0]].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def load_sentencepiece_encoder(model_proto: bytes) -> Encoder:
    """Load a serialized model as a single-threaded encoder backed by the `sentencepiece` library."""
    return functools.partial(
        SentencePieceProcessor(model_proto=model_proto).encode, num_threads=1
    )


class BatchEncoder:
    """Encodes a task's Arrow batches with each of the given `encoders`.

    With `by_word`, regularly spaced texts are split into words, and token IDs are cached to avoid re-encoding a word.
    """

    def __init__(self, *encoders: Encoder, by_word: bool):
        self._encoders, self._by_word = encoders, by_word
        self._known = pa.array([], pa.string())
        self._known_ids = [pa.array([], pa.list_(pa.int32()))] * len(encoders)

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        texts = texts.cast(pa.string())
        segments = pc.split_pattern(texts, " ", max_splits=None if self._by_word else 0)
        has_irregular_spacing = pc.match_substring_regex(
            texts, f"^ | $|  |{SPACE_MARKER}"
        )
        if has_irregular_spacing.true_count:
            segments = pc.if_else(
                has_irregular_spacing,
                pc.split_pattern(texts, " ", max_splits=0),
                segments,
            )
        dict_encoded = pa.concat_arrays(
            [self._known, segments.flatten()]
        ).dictionary_encode()
        n_cached = len(self._known)
        uncached_segments = dict_encoded.dictionary[n_cached:].to_pylist()
        ids_by_encoder = [
            pa.concat_arrays(
                [cached_ids, pa.array(encode(uncached_segments), cached_ids.type)]
            )
            for encode, cached_ids in zip(self._encoders, self._known_ids)
        ]
        if dict_encoded.dictionary.nbytes <= CACHE_BYTES:
            self._known, self._known_ids = dict_encoded.dictionary, ids_by_encoder
        segment_token_ids = (
            ids.take(dict_encoded.indices[n_cached:]) for ids in ids_by_encoder
        )
        return [
            pa.ListArray.from_arrays(ids.offsets.take(segments.offsets), ids.values)
            for ids in segment_token_ids
        ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message with varint, float and length-delimited fields."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        elif wire_type == 2:
            length, position = _read_varint(message, position)
            value = message[position : position + length]
            position = position + length
        elif wire_type == 5:
            (value,), position = (
                struct.unpack_from("<f", message, position),
                position + 4,
            )
        else:
            raise ValueError(f"Unexpected wire type {wire_type}")
        if position > len(message):
            raise ValueError("The message is cut off")
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] >= 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1
