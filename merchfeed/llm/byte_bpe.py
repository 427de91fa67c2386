"""Byte-level BPE tokenization from a table of merge ranks, backed by SentencePiece.

SentencePiece's BPE merges the lowest-ranked pair first when each piece's score is its negated
rank. It operates on characters, so each byte is mapped to one character and normalisation is
disabled. The model is serialized directly from the ranks, with no training step.
"""

import struct
from base64 import b64decode
from codecs import charmap_decode
from collections.abc import Mapping
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from merchfeed.llm.frames import map_chunks, sanitize_text
from merchfeed.llm.pre_tokens import build_character_classes, pre_tokenize
from merchfeed.llm.shingles import Ragged, matrix_to_arrow

# Per-task size limit of the pre-token cache, and the amount of text encoded per chunk.
REMEMBERED_BYTES, CHUNK_BYTES = 8 << 20, 4 << 20
PRE_TOKENS_PER_LINE = 32

# Map each byte to a non-ASCII character, leaving ASCII free for separators and placeholder pieces.
_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))
_CHARACTER_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(_CHARACTERS)
}
# Enum values from the SentencePiece model format.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_CONTROL_PIECE = 3
_BPE_MODEL = 2


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read merge ranks from a `.tiktoken` file on the driver."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {b64decode(token): int(rank) for token, rank in lines}


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a SentencePiece model in which each piece's id equals its rank."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    if len(tokens_by_rank) < len(ranks) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError("ranks must be distinct and cover all 256 single bytes")
    unk_id = max(tokens_by_rank) + 1

    def serialize_piece(rank: int) -> bytes:
        if rank in tokens_by_rank:
            text = _to_characters(tokens_by_rank[rank])
            piece_type = _NORMAL_PIECE
        else:
            text = f"<{rank}>"
            piece_type = _UNKNOWN_PIECE if rank == unk_id else _CONTROL_PIECE
        return (
            _encode_protobuf_field(1, text.encode())
            + _encode_protobuf_field(2, float(-rank))
            + _encode_protobuf_field(3, piece_type)
        )

    pieces = b"".join(
        _encode_protobuf_field(1, serialize_piece(rank)) for rank in range(unk_id + 1)
    )
    trainer_spec = _encode_protobuf_field(3, _BPE_MODEL) + _encode_protobuf_field(
        40, unk_id
    )
    # Disable add_dummy_prefix (3), remove_extra_whitespaces (4) and escape_whitespaces (5).
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, False)
        + _encode_protobuf_field(4, False)
        + _encode_protobuf_field(5, False)
    )
    return (
        pieces
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normalizer_spec)
    )


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _to_characters(data: bytes) -> str:
    return charmap_decode(data, "strict", _CHARACTERS)[0]


class Tokenizer:
    """Column functions for encoding text to token ids and decoding them back.

    Rows are processed independently and never truncated, so duplicate rows get the same ids, other
    columns are ignored and empty input yields empty output. With `packed`, ids are stored as binary
    (little-endian uint32, the format data loaders read) instead of as an array.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._codec = _Codec(serialize_model(ranks), build_character_classes())

    def encode(self, text: Column, packed: bool = False) -> Column:
        """Encode text to token ids, without special tokens. Null or empty text yields no ids."""
        if packed:
            return map_chunks(
                sanitize_text(text), self._codec.encode_packed, "binary", CHUNK_BYTES
            )
        return map_chunks(
            sanitize_text(text), self._codec.encode, "array<int>", CHUNK_BYTES
        )

    def encode_checked(self, text: Column) -> Column:
        """Return a struct of the encoded `ids` and `intact`, true if they round-trip to the text.

        This uses one Python worker per task, whereas chaining `encode` and `decode` uses two.
        """
        return_type = "ids array<int>, intact boolean"
        return map_chunks(
            sanitize_text(text), self._codec.encode_checked, return_type, CHUNK_BYTES
        )

    def decode(self, ids: Column, packed: bool = False) -> Column:
        """Decode token ids to bytes. Null input or any out-of-vocabulary id yields null."""
        decode_fn = self._codec.decode_packed if packed else self._codec.decode
        return map_chunks(ids, decode_fn, "binary")


class _Codec:
    """Executor-side implementation of `Tokenizer`. The model is loaded lazily."""

    def __init__(self, model: bytes, character_classes: np.ndarray):
        self._model = model
        self._classes = character_classes

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _pieces(self) -> list[str]:
        return self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )

    @cached_property
    def _piece_bytes(self) -> pa.Array:
        return pa.array(
            (
                None
                if piece.isascii()
                else piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")
            )
            for piece in self._pieces
        )

    @cached_property
    def _memory(self) -> tuple[pa.Array, pa.ListArray]:
        """Cache of pre-tokens and their token ids, seeded with the vocabulary.

        A pre-token in the vocabulary maps to a single token, even if no merges would produce it.
        """
        ranks = np.arange(len(self._pieces), dtype=np.int32)
        return self._piece_bytes, matrix_to_arrow(ranks[:, None])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = pre_tokenize(texts, self._classes)
        dict_encoded = pre_tokens.values.dictionary_encode()
        ids = self._ids(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def encode_packed(self, texts: pa.Array) -> pa.Array:
        rows = Ragged.from_arrow(self.encode(texts)).lists()
        return pa.array([ids.astype("<u4").tobytes() for ids in rows], pa.binary())

    def encode_checked(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        round_trips = pc.equal(self.decode(ids), texts.cast(pa.binary())).fill_null(
            False
        )
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "intact"])

    def _ids(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct pre-token, running BPE only on cache misses."""
        cached_pre_tokens, cached_ids = self._memory
        indices = (
            pc.index_in(pre_tokens, cached_pre_tokens).fill_null(-1).to_numpy().copy()
        )
        cache_misses = pre_tokens.filter(indices < 0)
        indices[indices < 0] = len(cached_pre_tokens) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([cached_ids, self._merged(cache_misses)])
        if cached_pre_tokens.nbytes < REMEMBERED_BYTES:
            self._memory = pa.concat_arrays([cached_pre_tokens, cache_misses]), ids
        return ids.take(indices)

    def _merged(self, pre_tokens: pa.Array) -> pa.ListArray:
        # A space encodes to the unknown id, so it can delimit the pre-tokens in a batch.
        batches = batched(
            map(_to_characters, pre_tokens.to_pylist()), PRE_TOKENS_PER_LINE
        )
        encoded = (self._processor.encode(" ".join([*batch, ""])) for batch in batches)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        is_end = ids == self._processor.unk_id()
        return Ragged(
            ids[~is_end], np.diff(np.flatnonzero(is_end), prepend=-1) - 1
        ).to_arrow()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        unk_id = len(self._pieces) - 1
        flat_ids = np.minimum(
            ids.flatten().fill_null(-1).to_numpy().astype(np.uint64), unk_id
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        pieces = pa.ListArray.from_arrays(
            offsets, self._piece_bytes.take(flat_ids), mask=ids.is_null()
        )
        return pc.binary_join(pieces, b"")

    def decode_packed(self, packed: pa.Array) -> pa.Array:
        is_aligned = pc.equal(
            pc.bit_wise_and(pc.binary_length(packed), 3), 0
        ).fill_null(False)
        return pc.if_else(
            is_aligned,
            self.decode(_unpack_token_ids(pc.if_else(is_aligned, packed, b""))),
            None,
        )


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
    return Ragged(ids, pc.binary_length(packed).to_numpy() // ids.itemsize).to_arrow()
