"""SentencePiece encoding that maps every piece to byte offsets in the original text.

Text is normalised here using the model's precompiled character map, tracking the source offset of
each byte. The sentencepiece library only segments the normalised text, and the piece boundaries
are then mapped back to source offsets. No shuffle is required.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from duebook.llm.batches import sizes_to_offsets, to_list_array
from duebook.llm.character_map import Normaliser, normalise
from duebook.llm.corpus import limit_arrow_batch_size, with_struct_fields

# Protobuf field numbers and piece types used in the model file.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_USER_DEFINED, _BYTE = 4, 6
_WHITESPACE_AS_SUFFIX_FIELD = 24
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5

# Later protobuf fields override earlier ones, so appending this clears the character map and
# disables the three whitespace options.
_NORMALISATION_OFF = bytes.fromhex("1a08 1200 1800 2000 2800")


class PieceModel(NamedTuple):
    """A parsed model: its normaliser, serialized segmenter and the byte length of each piece."""

    normaliser: Normaliser
    segmenter: bytes
    piece_sizes: np.ndarray


def encode_pieces(docs: DataFrame, model_file: str | os.PathLike) -> DataFrame:
    """Tokenize ``text``, adding ``piece_ids``, ``piece_starts`` and ``piece_ends`` columns.

    The ids match the sentencepiece library's output without sampling or BOS/EOS tokens.
    Starts and ends are UTF-8 byte offsets into the original text. When one character produces
    several pieces, the last spans it and the others have empty spans. A null or empty text has no
    pieces. Only ``text`` is read, and each row is encoded independently, without truncation.
    """
    model = parse_model(Path(model_file).read_bytes())
    field_names = ["piece_ids", "piece_starts", "piece_ends"]

    @arrow_udf(", ".join(f"{name} array<int>" for name in field_names))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = SentencePieceProcessor(model_proto=model.segmenter)
        for texts in batches:
            byte_strings = texts.cast(pa.large_binary()).to_pylist()
            encoded = [
                _encode_text(model, segmenter, text or b"") for text in byte_strings
            ]
            offsets = sizes_to_offsets([len(ids) for ids, _, _ in encoded])
            fields = [
                to_list_array(np.concatenate(field), offsets) for field in zip(*encoded)
            ]
            yield pa.StructArray.from_arrays(fields, field_names)

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, encode(make_valid_utf8("text")))


def decode_pieces(df: DataFrame, model_file: str | os.PathLike) -> DataFrame:
    """Decode each row's ``piece_ids`` into a new ``decoded`` text column.

    A null or empty array decodes to an empty string, and null elements are skipped. An
    out-of-vocabulary id raises an error.
    """
    model_proto = Path(model_file).read_bytes()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        for batch in batches:
            non_null_ids = (
                ids.values.drop_null().to_numpy() if ids.is_valid else ()
                for ids in batch
            )
            texts = [
                processor.decode(ids.tolist()) if len(ids) else ""
                for ids in non_null_ids
            ]
            yield pa.array(texts, pa.string())

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("decoded", decode("piece_ids"))


def _encode_text(
    model: PieceModel, segmenter: SentencePieceProcessor, text: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    normalised, source_offsets = normalise(model.normaliser, text)
    ids = np.array(segmenter.encode(normalised), np.int32)
    if segmenter.unk_id() in ids:
        # The unknown token can span any number of bytes, so its size cannot be looked up by id.
        sizes = [
            len(piece.encode())
            for piece in segmenter.encode_as_pieces(normalised.decode())
        ]
    else:
        sizes = model.piece_sizes[ids]
    offsets = source_offsets[sizes_to_offsets(sizes)]
    return ids, offsets[:-1], offsets[1:]


def parse_model(serialized: bytes) -> PieceModel:
    """Parse a serialized SentencePiece model into a ``PieceModel``."""
    model_fields = list(_fields(serialized))
    pieces = [
        dict(_fields(value))
        for field_number, value in model_fields
        if field_number == _PIECE
    ]
    trainer_spec, normaliser_spec = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in model_fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALISER)
    )
    normaliser = Normaliser(
        character_map=normaliser_spec.get(_CHARACTER_MAP, b""),
        verbatim=tuple(
            p[_PIECE_TEXT] for p in pieces if p.get(_PIECE_KIND) == _USER_DEFINED
        ),
        add_space=bool(normaliser_spec.get(_ADD_SPACE, True)),
        space_goes_last=bool(trainer_spec.get(_WHITESPACE_AS_SUFFIX_FIELD, False)),
        squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        mark_spaces=bool(normaliser_spec.get(_MARK_SPACES, True)),
    )
    sizes = [1 if p.get(_PIECE_KIND) == _BYTE else len(p[_PIECE_TEXT]) for p in pieces]
    return PieceModel(
        normaliser, serialized + _NORMALISATION_OFF, np.array(sizes, np.int32)
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
