"""Reduce each document's set of word shingles to those shared with other documents.

A shingle unique to one document contributes only to that document's set size. Shingles that occur in exactly the same
documents are interchangeable, and are collapsed into one *token* whose *weight* is the shingle count. Set
intersections can still be computed exactly from the tokens, and even a long document usually has only a few.

This takes two shuffles. The first partitions the postings from each block of documents into buckets by shingle, so a
bucket sees every occurrence of its shingles. The second returns the resulting tokens to each block. A block emits one
posting per distinct shingle, tagged with the ID of the *document group* (the block's rows that contain it), so
boilerplate that appears in a third of the corpus does not skew its bucket.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
    find_word_spans,
)
from tillhouse.llm.expressions import doc_id, text_bytes, text_hash
from tillhouse.llm.tasks import (
    CHUNK_ROWS,
    to_binary_column,
    iter_chunks,
    flatten_binary_column,
    to_list_column,
    map_groups,
    map_partitions,
    pack_records,
)

# A block of this size has fewer than 2**32 / CHUNK_ROWS shingles shared between its rows, so group IDs fit in 32 bits.
BLOCK_BYTES = 3 << 20
TEXT_BYTES_PER_BUCKET = 8 << 20

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IN_WORD = np.array([not bytes([byte]).isspace() for byte in range(256)])

# `roster` is block metadata listing the block's rows and their document groups. It is passed through both shuffles.
_BLOCK_DOCS_FIELD = "roster array<struct<doc_id: long, text_hash: long, size: long, groups: array<long>>>"
_POSTINGS_SCHEMA = f"address long, shingles binary, groups binary, holders binary, block long, {_BLOCK_DOCS_FIELD}"
_GROUP_TOKENS_SCHEMA = f"address long, groups binary, tokens binary, weights binary, frequencies binary, homes binary, {_BLOCK_DOCS_FIELD}"
_SETS_SCHEMA = (
    "doc_id long, text_hash long, size long, shared long, profile binary, tokens binary, weights binary, "
    "prefix array<struct<token: long, weight: int, frequency: long, home: long>>"
)


def build_reduced_sets(
    docs_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, shingle set `size`, and number of `shared` shingles.

    Rows with enough shared shingles to reach the similarity `threshold` with another row also include:

    - `tokens` (packed int64) and their `weights` (packed int32), in ascending order of document frequency;
    - `profile`, a fingerprint that is equal for rows with the same size and tokens, and null for ineligible rows;
    - `prefix`, the leading tokens, which cover the two rarest shingles shared with any similar row. Each entry
      includes its document `frequency` and `home`, an ID for the first row that contains the token.
    """
    texts_df = docs_df.select(doc_id(), text_hash(), text_bytes())
    total_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 1
    buckets = math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET)
    # Sort so that a retried task builds the same blocks regardless of input row order.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text_hash")
    postings_df = map_partitions(
        sorted_df,
        lambda batches: _build_postings(batches, width, buckets),
        _POSTINGS_SCHEMA,
    )
    group_tokens_df = map_groups(
        postings_df, ["address"], _assign_group_tokens, _GROUP_TOKENS_SCHEMA
    )
    return map_groups(
        group_tokens_df,
        ["address"],
        lambda block: _assemble_sets(block, threshold),
        _SETS_SCHEMA,
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and the count per text. A shorter text forms a single shingle."""
    data, offsets = flatten_binary_column(texts)
    starts, lengths, word_counts = find_word_spans(_IN_WORD.take(data), offsets)
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        _LOWER_CASE.take(data), starts, lengths
    )
    hashes = mix64(padded_hashes)
    for shift in range(1, width):
        hashes = mix64(hashes[:-1] + padded_hashes[shift:])
    counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    return hashes[concat_ranges(padded_offsets[:-1], counts)], counts


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for block, rows in enumerate(
        iter_chunks(batches, BLOCK_BYTES), start=TaskContext.get().partitionId() << 24
    ):
        yield from _build_block_postings(
            rows, block, width, buckets
        ).combine_chunks().to_batches()


def _build_block_postings(
    rows: pa.RecordBatch, block: int, width: int, buckets: int
) -> pa.Table:
    """Return a block's distinct shingles with their group IDs. An ID modulo `CHUNK_ROWS` is the group's first row."""
    hashes, counts = shingle_hashes(rows["text"], width)
    shingles, shingle_ids = np.unique(hashes, return_inverse=True)
    shingle_row_pairs = np.sort(shingle_ids * CHUNK_ROWS + parent_indices(counts))
    shingle_ids, row_idx = np.divmod(
        shingle_row_pairs[find_runs(shingle_row_pairs)[0]], CHUNK_ROWS
    )
    starts, doc_counts = find_runs(shingle_ids)

    shared_idx = np.flatnonzero(doc_counts > 1)
    row_set_hashes = np.add.reduceat(mix64(np.arange(rows.num_rows))[row_idx], starts)[
        shared_idx
    ]
    _, unique_idx, group_idx = np.unique(
        row_set_hashes, return_index=True, return_inverse=True
    )
    group_ids = row_idx[starts]
    group_ids[shared_idx] += (group_idx + 1) * CHUNK_ROWS

    unique_idx = shared_idx[unique_idx]
    singleton_ids = np.arange(rows.num_rows)
    member_rows = np.concatenate(
        [
            singleton_ids,
            row_idx[concat_ranges(starts[unique_idx], doc_counts[unique_idx])],
        ]
    )
    member_groups = np.concatenate(
        [singleton_ids, np.repeat(group_ids[unique_idx], doc_counts[unique_idx])]
    )
    block_docs = rows.select(["doc_id", "text_hash"])
    block_docs = block_docs.append_column(
        "size", pa.array(np.bincount(row_idx, minlength=rows.num_rows))
    )
    block_docs = block_docs.append_column(
        "groups",
        to_list_column(
            member_groups[np.argsort(member_rows)], np.bincount(member_rows)
        ),
    )

    # Sort postings by row so they compress well.
    order = np.argsort(row_idx[starts].astype(np.uint16), kind="stable")
    shingles = shingles[order]
    group_ids = group_ids[order].astype(np.uint32)
    doc_counts = doc_counts[order].astype(np.uint16)
    postings = pack_records(
        shingles % np.uint64(buckets),
        shingles=shingles,
        groups=group_ids,
        holders=doc_counts,
    )
    postings = postings.append_column(
        "block", pa.array(np.full(postings.num_rows, block))
    )
    metadata_row = {
        "address": (mix64(np.array([block])) % np.uint64(buckets)).astype(np.int64),
        "block": [block],
        "roster": to_list_column(
            block_docs.to_struct_array(), np.array([rows.num_rows])
        ),
    }
    return pa.concat_tables(
        [postings, pa.table(metadata_row)], promote_options="default"
    )


def _assign_group_tokens(bucket: pa.Table) -> pa.Table:
    """Assign each document group the tokens for its shared shingles. A token is a hash of all groups containing it."""
    shingles, offsets = flatten_binary_column(bucket["shingles"], np.uint64)
    order = np.argsort(shingles)
    starts, lengths = find_runs(shingles[order])
    frequencies = np.add.reduceat(
        flatten_binary_column(bucket["holders"], np.uint16)[0][order],
        starts,
        dtype=np.int64,
    )
    is_shared = frequencies > 1
    order = order[np.repeat(is_shared, lengths)]
    lengths = lengths[is_shared]
    frequencies = frequencies[is_shared]

    starts = lengths_to_offsets(lengths)[:-1]
    block_ids = np.repeat(bucket["block"].to_numpy(), np.diff(offsets))[order]
    group_ids = flatten_binary_column(bucket["groups"], np.uint32)[0][order]
    first_row_ids = np.minimum.reduceat(
        block_ids * CHUNK_ROWS + group_ids % CHUNK_ROWS, starts
    )
    tokens = np.add.reduceat(mix64(mix64(block_ids) + group_ids), starts).view(np.int64)
    _, unique_idx, weights = np.unique(tokens, return_index=True, return_counts=True)

    posting_idx = concat_ranges(starts[unique_idx], lengths[unique_idx])
    shingle_idx = np.repeat(unique_idx, lengths[unique_idx])
    group_tokens = pack_records(
        block_ids[posting_idx],
        groups=group_ids[posting_idx],
        tokens=tokens[shingle_idx],
        weights=np.repeat(weights, lengths[unique_idx]).astype(np.int32),
        frequencies=frequencies[shingle_idx],
        homes=first_row_ids[shingle_idx],
    )
    metadata_rows = (
        bucket.select(["block", "roster"])
        .drop_null()
        .rename_columns(["address", "roster"])
    )
    return pa.concat_tables(
        [group_tokens, metadata_rows], promote_options="default"
    ).combine_chunks()


def _assemble_sets(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Expand a block's group tokens into per-row sets, for rows with enough shared shingles to reach `threshold`."""
    block_docs = block["roster"].combine_chunks().flatten()
    sizes = block_docs.field("size").to_numpy()
    member_rows = parent_indices(block_docs.field("groups").value_lengths().to_numpy())
    member_groups = block_docs.field("groups").flatten().to_numpy()

    group_tokens = _merge_group_tokens(block)
    starts, ends = (
        np.searchsorted(group_tokens["group"].to_numpy(), member_groups, side)
        for side in ("left", "right")
    )
    cumulative_weights = lengths_to_offsets(group_tokens["weight"].to_numpy())
    shared_counts = np.bincount(
        member_rows, cumulative_weights[ends] - cumulative_weights[starts]
    ).astype(np.int64)
    overlap_slack = shared_counts - np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )

    tokens_per_member = np.where(overlap_slack[member_rows] >= 0, ends - starts, 0)
    row_idx = np.repeat(member_rows, tokens_per_member)
    entries = group_tokens.take(concat_ranges(starts, tokens_per_member)).append_column(
        "row", pa.array(row_idx)
    )
    entries = entries.sort_by(
        [(name, "ascending") for name in ("row", "frequency", "token")]
    )
    counts = np.bincount(row_idx, minlength=len(sizes))
    weights = entries["weight"].to_numpy()
    cumulative_weights = lengths_to_offsets(weights)
    in_prefix = (
        cumulative_weights[:-1]
        - cumulative_weights[lengths_to_offsets(counts)[row_idx]]
        <= overlap_slack[row_idx] + 1
    )
    prefix = [
        entries[name].to_numpy()[in_prefix]
        for name in ("token", "weight", "frequency", "home")
    ]

    tokens = to_binary_column(entries["token"].to_numpy(), counts)
    fingerprints = [
        xxhash.xxh3_128_digest(packed + size.tobytes()) if packed else None
        for packed, size in zip(tokens.to_pylist(), sizes)
    ]
    return pa.table(
        {
            "doc_id": block_docs.field("doc_id"),
            "text_hash": block_docs.field("text_hash"),
            "size": sizes,
            "shared": shared_counts,
            "profile": pa.array(fingerprints, pa.binary()),
            "tokens": tokens,
            "weights": to_binary_column(weights, counts),
            "prefix": to_list_column(
                pa.StructArray.from_arrays(
                    prefix, ["token", "weight", "frequency", "home"]
                ),
                np.bincount(row_idx[in_prefix], minlength=len(sizes)),
            ),
        }
    )


def _merge_group_tokens(block: pa.Table) -> pa.Table:
    """Merge the tokens from all buckets, summing weights per group and token. The result is sorted by group."""
    group_ids = flatten_binary_column(block["groups"], np.uint32)[0]
    tokens = flatten_binary_column(block["tokens"], np.int64)[0]
    order = np.lexsort((tokens, group_ids))
    starts, _ = find_runs(group_ids[order], tokens[order])
    unique_idx = order[starts]
    return pa.table(
        {
            "group": group_ids[unique_idx].astype(np.int64),
            "token": tokens[unique_idx],
            "weight": np.add.reduceat(
                flatten_binary_column(block["weights"], np.int32)[0][order],
                starts,
                dtype=np.int32,
            ),
            "frequency": flatten_binary_column(block["frequencies"], np.int64)[0][
                unique_idx
            ],
            "home": flatten_binary_column(block["homes"], np.int64)[0][unique_idx],
        }
    )
