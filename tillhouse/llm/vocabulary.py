"""Shared tokenizer utilities: size-limited vocabulary loading and a bounded cache."""

import os
from collections.abc import Callable, Hashable
from pathlib import Path
from typing import Any

# Vocabularies are broadcast, so their size is capped.
MAX_VOCABULARY_BYTES = 64 << 20


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file. A bare file name is resolved against the TOKENIZER_DIR environment variable."""
    file = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return file.read_bytes()


class BoundedCache(dict):
    """A cache of `compute` results that is cleared when full. Keys longer than `longest_key` are not cached."""

    def __init__(
        self,
        compute: Callable[[Any], Any],
        entries: int,
        longest_key: int | None = None,
    ):
        self._compute = compute
        self._entries = entries
        self._longest_key = longest_key

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(self) >= self._entries:
            self.clear()
        if self._longest_key is None or len(key) <= self._longest_key:
            self[key] = value
        return value
