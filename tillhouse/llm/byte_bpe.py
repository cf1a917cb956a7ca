"""Byte-level BPE tokenisation from a rank file, with a finite-state transducer encoder and a streaming decoder."""

import base64
from array import array
from functools import cached_property, reduce
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillhouse.llm.expressions import doc_id, text_bytes
from tillhouse.llm.tasks import (
    to_list_column,
    map_chunks,
    map_partitions,
    decode_strings,
)
from tillhouse.llm.vocabulary import BoundedCache, read_vocabulary

# The pre-tokenisation pattern that the common rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHE_SIZE = 340_000
DECODE_CHUNK_SIZE = 4096

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_NO_RANK = 1 << 31
_BYTES = [bytes([byte]) for byte in range(256)]


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, encoding each `pattern` match independently.

    No special tokens are used. Null or empty text yields no ids, and runtime is linear even for very long words.
    `doc_id` is passed through, including nulls and duplicates. Other columns are ignored; empty input yields no rows.
    """
    codec = _broadcast_codec(docs, ranks_path, pattern)
    return map_chunks(
        docs.select(doc_id(), text_bytes()),
        lambda batch: codec.value.encode_rows(batch),
        _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return each row's `doc_id`, `ids` and decoded `text`.

    A null array is treated as empty. Null or unknown ids and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = _broadcast_codec(encoded, ranks_path, SPLIT_PATTERN)
    ids_df = encoded.select(
        doc_id(), coalesce("ids", F.array()).cast("array<int>").alias("ids")
    )
    return map_partitions(
        ids_df,
        lambda batches: map(codec.value.decode_rows, batches),
        f"{_ENCODED_SCHEMA}, text string",
    )


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in one pass, returning the ids and decoded text so the encoding can be verified as lossless."""
    codec = _broadcast_codec(docs, ranks_path, pattern)

    def encode_and_decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        return codec.value.decode_rows(codec.value.encode_rows(batch))

    return map_chunks(
        docs.select(doc_id(), text_bytes()),
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, text string",
    )


class MergeTransducer:
    """Finite-state transducer that reads a piece byte by byte and emits each token once no later byte can change it.

    A state holds the bytes read but not yet emitted. It represents all candidate start positions of the incomplete
    token, and a transition emits the tokens common to all candidates. Lookahead is therefore bounded by the
    vocabulary, not the piece length. States and transitions are built lazily.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._beginnings = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self._final_outputs = BoundedCache(self._merge, MAX_CACHE_SIZE)
        self.transitions = BoundedCache(self._determinise, 2 * MAX_CACHE_SIZE)

    def run(self, piece: bytes) -> bytes:
        """Encode a piece as packed int32 ids. An exact vocabulary match takes precedence over merging."""
        if piece in self._ranks:
            return array("i", [self._ranks[piece]]).tobytes()
        transitions = self.transitions
        state = b""
        output = []
        for byte in piece:
            state += _BYTES[byte]
            if emission := transitions[state]:
                ids, state = emission
                output.append(ids)
        output.append(self._final_outputs[state])
        return b"".join(output)

    def _determinise(self, pending: bytes) -> tuple[bytes, bytes] | None:
        """Return the ids to emit and the next state for a state plus its next byte, or None if no id is final yet."""
        if pending in self._beginnings:
            return None
        split_points = [
            pos for pos in range(1, len(pending)) if pending[pos:] in self._beginnings
        ]
        shared_prefix = commonprefix(
            [
                self._final_outputs[pending[:pos]]
                for pos in (*split_points, len(pending))
            ]
        )
        ids = shared_prefix[: len(shared_prefix) // 4 * 4]
        return (
            (
                ids,
                pending[sum(self._lengths[token_id] for token_id in array("i", ids)) :],
            )
            if ids
            else None
        )

    def _merge(self, pending: bytes) -> bytes:
        """Return a state's output at the end of a piece. Merges the lowest-ranked pair first, leftmost on ties."""
        get_rank = self._ranks.get
        parts = [_BYTES[byte] for byte in pending]
        pair_ranks = [
            get_rank(pending[pos : pos + 2], _NO_RANK)
            for pos in range(len(pending) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < _NO_RANK:
            pos = pair_ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del pair_ranks[pos]
            if pos < len(pair_ranks):
                pair_ranks[pos] = get_rank(parts[pos] + parts[pos + 1], _NO_RANK)
            if pos:
                pair_ranks[pos - 1] = get_rank(parts[pos - 1] + parts[pos], _NO_RANK)
        return array("i", map(get_rank, parts)).tobytes()

    @cached_property
    def _lengths(self) -> dict[int, int]:
        return {rank: len(token) for token, rank in self._ranks.items()}


class Codec:
    """BPE codec built from a rank file (one base64 token and its id per line) and a pre-tokenisation pattern."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        fields = rank_file.split()
        self.ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        self._pattern = regex.compile(pattern)
        if not all(byte in self.ranks for byte in _BYTES) or self._pattern.groups:
            raise ValueError(
                "every byte needs a rank, and the pattern must not capture groups"
            )

    def encode_rows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Encode a batch's binary `text` column, returning `doc_id` and `ids`."""
        encode_piece = self._piece_ids.__getitem__
        pieces_per_doc = (
            self._pattern.findall(text, concurrent=False)
            for text in decode_strings(batch["text"])
        )
        packed = [b"".join(map(encode_piece, pieces)) for pieces in pieces_per_doc]
        ids = to_list_column(
            np.frombuffer(b"".join(packed), np.int32),
            np.array([len(row) // 4 for row in packed]),
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    def decode_rows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Append a `text` column decoded from the batch's `ids`."""
        decoder, texts = StreamDecoder(self), []
        for ids in batch["ids"]:
            chunks = (
                ids.values.slice(start, DECODE_CHUNK_SIZE)
                for start in range(0, len(ids), DECODE_CHUNK_SIZE)
            )
            texts.append("".join(map(decoder.feed, chunks)) + decoder.finish())
        return batch.append_column("text", pa.array(texts, pa.string()))

    def spell(self, ids: pa.Array) -> bytes:
        """Return the concatenated token bytes for the given ids."""
        unknown_id = len(self._spellings) - 1
        indices = (
            (ids.fill_null(unknown_id) if ids.null_count else ids)
            .to_numpy()
            .astype(np.uint64)
        )
        _, offsets, data = self._spellings.take(
            np.minimum(indices, unknown_id)
        ).buffers()
        return data[: np.frombuffer(offsets, np.int32)[len(ids)]].to_pybytes()

    @cached_property
    def _piece_ids(self) -> BoundedCache:
        transducer = MergeTransducer(self.ranks)
        return BoundedCache(
            lambda piece: transducer.run(piece.encode()), MAX_CACHE_SIZE, longest_key=32
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        return pa.array(
            [
                tokens_by_rank.get(rank, replacement)
                for rank in range(max(tokens_by_rank) + 2)
            ],
            pa.binary(),
        )


class StreamDecoder:
    """Incremental token decoder that buffers a partial UTF-8 sequence until a later token completes it."""

    def __init__(self, codec: Codec):
        self._codec = codec
        self._state = _INITIAL_UTF8_STATE
        self._held = b""

    def feed(self, ids: pa.Array) -> str:
        """Decode the next chunk of ids and return the completed characters."""
        new_bytes = self._codec.spell(ids)
        # UTF-8 characters are at most four bytes long, so the last four bytes fully determine the state.
        self._state = reduce(_next_state, new_bytes[-4:], self._state)
        data = self._held + new_bytes
        complete_length = len(data) - self._state.read
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder for reuse, returning U+FFFD if the stream ended mid-character."""
        buffered, self._held, self._state = self._held, b"", _INITIAL_UTF8_STATE
        return buffered.decode(errors="replace")


class _Utf8State(NamedTuple):
    read: int
    missing: int
    next_byte: range


_CONTINUATION_BYTES = range(0x80, 0xC0)
_INITIAL_UTF8_STATE = _Utf8State(0, 0, range(0))
# Well-formed UTF-8 byte sequences from the Unicode Standard, keyed by lead byte.
_STATE_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), _Utf8State(1, 1, _CONTINUATION_BYTES)),
    **dict.fromkeys(range(0xE1, 0xF0), _Utf8State(1, 2, _CONTINUATION_BYTES)),
    **dict.fromkeys(range(0xF1, 0xF4), _Utf8State(1, 3, _CONTINUATION_BYTES)),
    0xE0: _Utf8State(1, 2, range(0xA0, 0xC0)),
    0xED: _Utf8State(1, 2, range(0x80, 0xA0)),
    0xF0: _Utf8State(1, 3, range(0x90, 0xC0)),
    0xF4: _Utf8State(1, 3, range(0x80, 0x90)),
}


def _next_state(state: _Utf8State, byte: int) -> _Utf8State:
    if byte not in state.next_byte:
        return _STATE_BY_LEAD_BYTE.get(byte, _INITIAL_UTF8_STATE)
    return (
        _Utf8State(state.read + 1, state.missing - 1, _CONTINUATION_BYTES)
        if state.missing > 1
        else _INITIAL_UTF8_STATE
    )


def _broadcast_codec(df: DataFrame, ranks_path: str, pattern: str) -> Broadcast[Codec]:
    return df.sparkSession.sparkContext.broadcast(
        Codec(read_vocabulary(ranks_path), pattern)
    )
