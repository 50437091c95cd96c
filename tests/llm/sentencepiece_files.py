"""Helpers for building minimal SentencePiece model files in the protobuf wire format."""

import struct

_NORMAL, _UNKNOWN = 1, 2


def _encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


# Append this to a model file to set the model type in its trainer spec to unigram.
UNIGRAM_TRAINER_SPEC = _encode_proto_field(2, b"\x18\x01")


def build_unigram_model(scores: dict[str, float]) -> bytes:
    entries = [
        ("<unk>", 0.0, _UNKNOWN),
        *((piece, score, _NORMAL) for piece, score in scores.items()),
    ]
    encoded_pieces = (
        _encode_proto_field(
            1,
            _encode_proto_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in entries
    )
    return b"".join(encoded_pieces) + UNIGRAM_TRAINER_SPEC
