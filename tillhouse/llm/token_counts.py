"""Exact token counts for every prefix of a text, for BPE vocabularies with an end-of-word suffix.

Dropping the last token from a prefix's encoding gives the encoding of a shorter prefix. All prefix encodings can
therefore be built incrementally as a linked list with one node per prefix: (token count, candidate merges, previous
node). Counts are not monotonic: one more character can complete a token that replaces several.
"""

import json
import math
import unicodedata
from array import array
from functools import cached_property
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, get, least, length, size, transform, when

from tillhouse.llm.expressions import doc_id, text_bytes
from tillhouse.llm.tasks import map_chunks, decode_strings
from tillhouse.llm.vocabulary import BoundedCache, read_vocabulary

WORD_CACHE_SIZE = 1_390_000

# The normalizers and pre-tokenizer split pattern that a vocabulary file must specify.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = {
    "Regex": "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
}
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

_CHAR_CLASS_PATTERN = regex.compile(
    r"(?P<space>\p{White_Space})|(?P<letter>\p{L})|(?P<number>\p{N})|(?P<other>.)"
)
_NO_MERGES: dict[int, tuple[int, range]] = {}

# Fields: running token count; node of the current piece, assuming it continues; character class of that piece; and,
# while matching a possible contraction, its characters so far and the token count before it.
_State = tuple[int, tuple | None, str | None, str, int]


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    max_tokens: int = 2048,
    keep_table: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens` and `fitting_chars` (longest prefix within `max_tokens`).

    With `keep_table`, `prefix_tokens` holds the token count of every prefix, from empty to the full text, for use with
    `tokens_in_prefix` and `longest_prefix_within`. No special tokens are added; one found in a text counts as one.

    Null text is treated as empty and has no tokens. Long texts are not truncated. IDs pass through unchanged, including
    nulls and duplicates. Other columns are ignored, and empty input produces empty output.
    """
    if max_tokens < 0:
        raise ValueError("a budget cannot be negative")
    counter = docs.sparkSession.sparkContext.broadcast(
        PrefixTokenCounter(read_vocabulary(vocabulary_path))
    )

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tables = [counter.value.table(text) for text in decode_strings(batch["text"])]
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": [int(table[-1]) for table in tables],
            "fitting_chars": [
                len(table) - 1 - int((table <= max_tokens)[::-1].argmax())
                for table in tables
            ],
        }
        return pa.record_batch(
            columns | ({"prefix_tokens": tables} if keep_table else {})
        )

    schema = (
        "doc_id long, n_bytes long, n_tokens long, fitting_chars long"
        + ", prefix_tokens array<int>" * keep_table
    )
    texts = docs.select(
        doc_id(), text_bytes(), length(text_bytes()).cast("long").alias("n_bytes")
    )
    return map_chunks(texts, count_batch, schema)


def tokens_in_prefix(prefix_counts: Column, n_chars: Column) -> Column:
    """Return the token count of a text truncated to `n_chars` code points."""
    return get(prefix_counts, least(n_chars, size(prefix_counts) - 1).cast("int"))


def longest_prefix_within(prefix_counts: Column, max_tokens: Column) -> Column:
    """Return the length in code points of the longest prefix with at most `max_tokens` tokens."""
    return array_max(
        transform(
            prefix_counts, lambda count, n_chars: when(count <= max_tokens, n_chars)
        )
    )


class PrefixTokenCounter:
    """Prefix token counter for a `tokenizer.json` with NFC, lowercasing, whitespace removal and per-word byte BPE."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        ids = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._merges: dict[int, list[tuple]] = {}
        for rank, (left, right) in enumerate(pairs):
            self._merges.setdefault(ids[left], []).append(
                (rank, ids[right], (ids[left + right], range(len(left))))
            )
        self._origins = {
            ids[left + right]: (rank, ids[right])
            for rank, (left, right) in enumerate(pairs)
        }
        misordered = (
            self._origins.get(ids[part], [-1])[0] > rank
            for rank, pair in enumerate(pairs)
            for part in pair
        )
        if len(self._origins) < len(pairs) or any(misordered):
            raise ValueError(
                "each token must come from one merge, of tokens that earlier merges made"
            )
        self._byte_tokens = [
            (ids[symbol], ids[symbol + word_suffix]) for symbol in _byte_symbols()
        ]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._shortest_special = min(map(len, special_tokens), default=math.inf)

    def table(self, text: str) -> np.ndarray:
        """Return the token count of every prefix, indexed by length in code points from 0 to `len(text)`."""
        deltas = b"".join(
            map(self._word_steps.__getitem__, text.replace("\n", " ").split(" "))
        )
        return np.frombuffer(deltas, np.int16).cumsum(dtype=np.int32)

    def _steps(self, word: str) -> bytes:
        """Return the token count deltas for the space before a word and for each of its characters."""
        counts = [0, 0]
        *parts, remainder = (
            self._special.split(word) if len(word) >= self._shortest_special else [word]
        )
        for plain_text, special_token in zip(parts[::2], parts[1::2]):
            # A special token is counted as plain text until its last character.
            self._count_raw(plain_text + special_token[:-1], counts)
            counts.append(counts[-len(special_token)] + 1)
        self._count_raw(remainder, counts)
        return array("h", list(map(sub, counts[1:], counts))).tobytes()

    def _count_raw(self, text: str, counts: list[int]) -> None:
        """Append the token count after each character of unnormalised text.

        A combining mark can change the preceding characters, in which case their cluster is recounted from its start.
        """
        state = checkpoint = (counts[-1], None, None, "", 0)
        if unicodedata.is_normalized("NFC", text) and len(
            lowered := _lower(text)
        ) == len(text):
            self._advance(state, lowered, counts)
            return
        cluster = ""
        for char in text:
            combined = unicodedata.normalize("NFC", cluster + char)
            nfc_char = unicodedata.normalize("NFC", char)
            if combined != cluster + nfc_char:
                state = self._advance(checkpoint, _lower(combined), [])
                cluster = combined
            else:
                checkpoint, cluster = (
                    (checkpoint, combined)
                    if unicodedata.combining(nfc_char[0])
                    else (state, nfc_char)
                )
                state = self._advance(state, _lower(nfc_char), [])
            counts.append(state[0])

    def _advance(self, state: _State, text: str, counts: list[int]) -> _State:
        """Append the token count after each character of normalised text and return the final state."""
        count, node, piece_class, contraction, base_count = state
        char_cache = self._characters
        merge_cache = self._open_merges
        for char in text:
            char_class, leading_tokens, token, word_end_token = char_cache[char]
            if contraction:
                contraction = contraction + char if len(contraction) < 3 else ""
                if contraction in _CONTRACTIONS:
                    count = base_count + self._count_piece(contraction)
                    char_class = "space"
            if char_class != "space":
                if char_class != piece_class or char_class == "number":
                    node = (count, _NO_MERGES, None)
                    if char == "'":
                        contraction, base_count = char, count
                for leading_token in leading_tokens:
                    node = _extend_prefix(node, leading_token, merge_cache)
                prev_node = node
                while merge := prev_node[1].get(word_end_token):
                    word_end_token, consumed_bytes = merge
                    for _ in consumed_bytes:
                        prev_node = prev_node[2]
                count = prev_node[0] + 1
                node = _extend_prefix(node, token, merge_cache)
            piece_class = char_class
            counts.append(count)
        return count, node, piece_class, contraction, base_count

    def _count_piece(self, piece: str) -> int:
        node = (0, _NO_MERGES, None)
        for position, byte in enumerate(piece.encode(), start=1):
            node = _extend_prefix(
                node, self._byte_tokens[byte][position == len(piece)], self._open_merges
            )
        return node[0]

    def _merges_after(self, last_token: int | None) -> dict[int, tuple[int, range]]:
        """Map each token that can merge after `last_token` to the merged token and the prefix bytes it consumes.

        While `last_token` was being built, the prefix ended in each of its right-hand subtokens in turn. The next
        token merges with the earliest such subtoken whose merge with it ranks ahead of that subtoken's own merge.
        """
        merges, rank_limit = {}, math.inf
        while last_token is not None:
            merges |= {
                token: merge
                for rank, token, merge in self._merges.get(last_token, ())
                if rank < rank_limit
            }
            rank_limit, last_token = self._origins.get(last_token, (0, None))
        return merges

    def _describe(self, char: str) -> tuple[str, list[int], int, int]:
        *leading, last = (self._byte_tokens[byte] for byte in char.encode())
        return (
            _CHAR_CLASS_PATTERN.match(char).lastgroup,
            [token for token, _ in leading],
            *last,
        )

    @cached_property
    def _word_steps(self) -> BoundedCache:
        return BoundedCache(self._steps, WORD_CACHE_SIZE, longest_key=32)

    @cached_property
    def _open_merges(self) -> BoundedCache:
        return BoundedCache(self._merges_after, 1 << 16)

    @cached_property
    def _characters(self) -> BoundedCache:
        return BoundedCache(self._describe, 1 << 16)


def _extend_prefix(node: tuple, token: int, merge_cache: BoundedCache) -> tuple:
    """Return the node for the prefix extended by one byte."""
    prev_node = node
    while merge := prev_node[1].get(token):
        token, consumed_bytes = merge
        for _ in consumed_bytes:
            prev_node = prev_node[2]
    return prev_node[0] + 1, merge_cache[token], node


def _lower(text: str) -> str:
    """Lowercase each character independently, ignoring the Greek final sigma rule."""
    return text.replace("Σ", "σ").lower()


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: its own character if visible, else the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _validate_tokenizer_config(config: dict) -> None:
    normalizers = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    patterns = [
        step.get("pattern")
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    if (
        normalizers != _NORMALIZERS
        or _SPLIT_PATTERN not in patterns
        or not config["model"].get("end_of_word_suffix")
    ):
        raise ValueError(
            "only lower-casing BPE vocabularies that split words and mark their ends are supported"
        )
