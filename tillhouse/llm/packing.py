"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing with conflicts."""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    xxhash64,
)

from tillhouse.llm.expressions import (
    WORD_PATTERN,
    doc_id,
    text_or_empty,
    remove_whitespace,
)
from tillhouse.llm.tasks import map_groups
from tillhouse.sources.scratch import materialize

# Pieces are sharded by hash, not grouped by source or cluster. Each shard leaves a few bins partially filled.
PIECES_PER_SHARD = 10_000

_PIECE_SCHEMA = (
    "doc_id long, source string, cluster long, piece long, start long, n_tokens long"
)


def pack_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 4,
    tokens: Column | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """Pack all documents into bins of `capacity` tokens using best-fit decreasing.

    A bin holds at most one piece per duplicate `cluster` and at most `max_per_source` pieces per `source`. `tokens`
    and `cluster` are integer expressions over `docs`, such as a token count and a component id. By default, tokens are
    words and a cluster is a group of texts that are identical ignoring whitespace.

    Returns one row per piece: `doc_id`, `source`, `cluster`, the `piece` index, its `start` in the document,
    `n_tokens`, `bin_id` and its `offset` in the bin. Only documents longer than `capacity` are split.

    A document with no tokens, a null text or a null count yields one empty piece with no bin. A null source or cluster
    never conflicts. Duplicate rows are all packed and share a cluster. Size ties are broken by id, nulls last.
    Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or max_per_source < 1:
        raise ValueError(
            "a bin must take at least one token, and one piece of a source"
        )
    tokens = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if tokens is None
        else greatest(tokens, lit(0))
    )
    cluster = (
        xxhash64(remove_whitespace(text_or_empty())) if cluster is None else cluster
    )
    packing_cols = (
        cluster.cast("long").alias("cluster"),
        tokens.cast("long").alias("tokens"),
    )
    sizes = materialize(
        docs.select(doc_id(), col("source").cast("string"), *packing_cols)
    )

    last_piece = floor(greatest(col("tokens") - 1, lit(0)) / capacity)
    start = col("piece") * capacity
    pieces = sizes.withColumn("piece", explode(sequence(lit(0), last_piece)))
    pieces = pieces.withColumns(
        {"start": start, "n_tokens": least(col("tokens") - start, lit(capacity))}
    )
    n_shards = max(math.ceil(pieces.count() / PIECES_PER_SHARD), 1)
    sharded = pieces.drop("tokens").withColumn(
        "shard", pmod(xxhash64("doc_id", "cluster", "piece"), n_shards)
    )
    schema = f"{_PIECE_SCHEMA}, bin_id long, offset long"
    return map_groups(
        sharded,
        ["shard"],
        lambda shard: _pack_shard(shard, capacity, max_per_source, n_shards),
        schema,
    )


@dataclass(slots=True)
class _Bin:
    """A bin with `room` free tokens and bitmasks of the `sources` at their limit and the `clusters` it contains."""

    number: int
    room: int
    sources: int = 0
    clusters: int = 0
    pieces_by_source: dict[int, int] = field(default_factory=dict)


class _OpenBins:
    """Open bins, bucketed by remaining capacity."""

    def __init__(self):
        self._by_room: dict[int, list[_Bin]] = {}
        # Bit n is set if some bin has exactly n free tokens.
        self._rooms = 0
        # Sources and clusters that conflict with every bin in a bucket, so a dominant one can skip the whole bucket.
        self._refused: dict[int, tuple[int, int]] = {}

    def add(self, open_bin: _Bin) -> None:
        sources, clusters = self._refused.get(open_bin.room, (-1, -1))
        self._refused[open_bin.room] = (
            sources & open_bin.sources,
            clusters & open_bin.clusters,
        )
        self._by_room.setdefault(open_bin.room, []).append(open_bin)
        self._rooms |= 1 << open_bin.room

    def take_tightest(self, size: int, source: int, cluster: int) -> _Bin | None:
        """Remove and return the best-fit bin for `size` that has neither the `source` nor the `cluster` bit set."""
        remaining = size
        while bucket_mask := self._rooms >> remaining:
            remaining += (bucket_mask & -bucket_mask).bit_length() - 1
            sources, clusters = self._refused[remaining]
            if not (sources & source or clusters & cluster) and (
                best_bin := self._take(remaining, source, cluster)
            ):
                return best_bin
            remaining += 1
        return None

    def _take(self, remaining: int, source: int, cluster: int) -> _Bin | None:
        bins = self._by_room[remaining]
        sources = -1
        clusters = -1
        for i in reversed(range(len(bins))):
            candidate = bins[i]
            if not (candidate.sources & source or candidate.clusters & cluster):
                if len(bins) == 1:
                    self._rooms ^= 1 << remaining
                    del self._refused[remaining]
                return bins.pop(i)
            sources = sources & candidate.sources
            clusters = clusters & candidate.clusters
        self._refused[remaining] = sources, clusters
        return None


def _pack_shard(
    pieces: pa.Table, capacity: int, max_per_source: int, n_shards: int
) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "piece", "cluster", "source")
    ]
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), *tie_breakers]
    ).combine_chunks()
    sizes = pieces["n_tokens"].to_numpy()
    bin_numbers, offsets = np.zeros((2, len(sizes)), np.int64)
    open_bins, n_bins = _OpenBins(), 0
    items = zip(
        sizes[sizes > 0].tolist(),
        _conflict_bits(pieces["source"]),
        _conflict_bits(pieces["cluster"]),
    )
    for row, (size, source, cluster) in enumerate(items):
        if not (target_bin := open_bins.take_tightest(size, source, cluster)):
            target_bin = _Bin(n_bins, capacity)
            n_bins = n_bins + 1
        bin_numbers[row], offsets[row] = target_bin.number, capacity - target_bin.room
        target_bin.room -= size
        target_bin.clusters |= cluster
        target_bin.pieces_by_source[source] = (
            target_bin.pieces_by_source.get(source, 0) + 1
        )
        if target_bin.pieces_by_source[source] == max_per_source:
            target_bin.sources |= source
        open_bins.add(target_bin)

    bin_ids = pa.array(
        bin_numbers * n_shards + pieces["shard"].to_numpy(), mask=sizes == 0
    )
    packed = pieces.drop_columns("shard").append_column("bin_id", bin_ids)
    return packed.append_column("offset", pa.array(offsets, mask=sizes == 0))


def _conflict_bits(column: pa.ChunkedArray) -> list[int]:
    """Return a bitmask per row: a distinct bit for each value repeated in the shard, 0 for unique values and nulls."""
    value_counts = column.drop_null().value_counts().to_pylist()
    bits = {
        value: 1 << i
        for i, value in enumerate(
            row["values"] for row in value_counts if row["counts"] > 1
        )
    }
    return [bits.get(value, 0) for value in column.to_pylist()]
