"""Encode texts as arrays of 16-bit symbols: lowercased letters and marks, and zero for all other characters."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

# The surrogate and private use ranges contain no letters, so letters above U+FFFF are hashed into them.
_SPARE_SYMBOLS = range(0xD800, 0xF900)
_LETTER_CODE_POINT_LIMIT = 0x40000


def encode_letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts, each text terminated by a zero, and the text offsets."""
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return _build_symbol_table().take(code_points), lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )


@cache
def _build_symbol_table() -> np.ndarray:
    symbols = np.zeros(sys.maxunicode + 1, np.uint16)
    for code_point in range(_LETTER_CODE_POINT_LIMIT):
        if unicodedata.category(char := chr(code_point))[0] in "LM":
            lower = ord(char.lower()[0])
            symbols[code_point] = (
                lower
                if lower < 1 << 16
                else _SPARE_SYMBOLS[lower % len(_SPARE_SYMBOLS)]
            )
    return symbols
