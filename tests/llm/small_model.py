"""A small synthetic SentencePiece model for tests."""

import random
import struct
from collections.abc import Sequence
from itertools import product
from pathlib import Path

_NORMAL, _UNKNOWN, _USER_DEFINED = 1, 2, 4


def write_unigram_model(folder: Path, user_defined: Sequence[str] = ()) -> str:
    """Write a model over a, b and c with random scores and no byte pieces, and return its path."""
    rng = random.Random(1)
    vocab = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    vocab += ["▁", "▁a", "▁bc"]
    normal_pieces = [
        _encode_piece(text, -rng.uniform(1, 3) * len(text), _NORMAL) for text in vocab
    ]
    symbols = [_encode_piece(text, 0, _USER_DEFINED) for text in user_defined]
    path = folder / "unigram.model"
    path.write_bytes(
        b"".join([_encode_piece("<unk>", 0, _UNKNOWN), *normal_pieces, *symbols])
    )
    return str(path)


def _encode_piece(text: str, score: float, piece_type: int) -> bytes:
    return _encode_field(
        1,
        _encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
    )


def _encode_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. The payload must be under 128 bytes."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload
