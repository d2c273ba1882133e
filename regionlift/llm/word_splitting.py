"""Vectorised pre-tokenization for byte-level tokenizers, using array operations instead of the tokenizer's regex.

Merges happen only within a word. A word is a run of letters, numbers or other symbols with an optional leading
space, a contraction such as 'll, or a run of whitespace (excluding its last character if more text follows).
"""

from __future__ import annotations

import re
import sys

import numpy as np
from tokenizers import Regex, normalizers

_SIGN, _LETTER, _NUMBER, _SPACE = range(4)
_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
# The first four Unicode planes, which contain all letters and numbers, excluding surrogates.
_CODE_POINT_RANGES = (range(0xD800), range(0xE000, 0x40000))
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses the tokenizers library, because its Unicode version may be older than Python's.
    """
    char_classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    characters = "".join(
        chr(code_point)
        for code_points in _CODE_POINT_RANGES
        for code_point in code_points
    )
    for char_class, pattern in _PATTERNS.items():
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        char_classes[list(map(ord, matching_chars))] = char_class
    return char_classes


def word_lengths(text: str, char_classes: np.ndarray) -> np.ndarray:
    """Return the length of each word in `text`, in UTF-8 bytes."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    text_classes = char_classes.take(code_points)
    is_boundary = np.ones(len(text) + 1, bool)
    is_boundary[1:-1] = (text_classes[1:] != text_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_boundary[:-2] |= (text_classes[:-1] == _SPACE) & (text_classes[1:] != _SPACE)
    for contraction in _CONTRACTION_PATTERN.finditer(text):
        if is_boundary[contraction.start()]:
            is_boundary[contraction.start() + 1], is_boundary[contraction.end()] = (
                False,
                True,
            )

    offsets = np.flatnonzero(is_boundary)
    if not text.isascii():
        offsets = np.flatnonzero(
            np.frombuffer(text.encode() + b" ", np.uint8) & 0xC0 != 0x80
        )[offsets]
    return (offsets[1:] - offsets[:-1]).astype(np.int32)
