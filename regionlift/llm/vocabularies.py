"""Shared tokenizer utilities: file paths, the byte-level alphabet and token id serialisation.

Token ids are packed into a single binary value of little-endian unsigned 32-bit integers, which a training
data loader can memory-map directly.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Sequence

ID_TYPE = "<u4"
ID_BYTES = 4


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a file in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_symbols() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary.

    Visible Latin-1 characters map to themselves. Other bytes map to consecutive characters starting at U+0100.
    """
    latin1_chars = map(chr, range(256))
    fallback_chars = map(chr, range(256, 512))
    return [
        symbol if symbol.isprintable() and symbol != " " else next(fallback_chars)
        for symbol in latin1_chars
    ]
