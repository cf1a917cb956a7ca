"""Exact substring deduplication: remove long passages that occur more than once, using sharded suffix arrays.

A *window* is a substring of the minimum duplicate length. Equal windows must be assigned to the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length substrings, so equal windows have equal
   anchors. Adjacent windows usually share an anchor. A window whose anchor occurs only once cannot be a duplicate.
2. The remaining windows go to the shard of one document containing their anchor, which keeps a copied passage together.
3. Each shard builds a suffix array. Adjacent suffixes with a common prefix of at least one window are duplicates.
4. A shard too large for one task is split into slices, whose distinct windows are then compared by digest.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from tillhouse.llm.arrays import (
    hash_windows,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
)
from tillhouse.llm.expressions import bind_once, doc_id, text_bytes, text_hash
from tillhouse.llm.suffix_array import build_lcp_array, build_suffix_array
from tillhouse.llm.tasks import (
    flatten_binary_column,
    to_list_column,
    map_chunks,
    map_groups,
    pack_records,
)
from tillhouse.sources.scratch import loop_storage, materialize

# All windows of a passage start in the same page of the text, which bounds passage size even for huge texts.
PAGE_BYTES = 1 << 12
# Each region of a long text is assigned to a shard independently.
REGION_BYTES = 1 << 14
SHARD_BYTES = 1 << 17
SLICE_BYTES = 1 << 20
# Hashing every position is fastest on chunks that fit in the CPU cache.
ANCHOR_CHUNK_BYTES = 1 << 16

_KEY = ["id", "text_hash"]
_ANCHOR_RUNS_SCHEMA = (
    "id long, text_hash long, anchor long, first long, last long, times long"
)
_CANDIDATE_FIELDS = ("id", "text_hash", "start", "end", "high", "low")
_CANDIDATES_SCHEMA = ", ".join(
    ["address long", *(f"{name} binary" for name in _CANDIDATE_FIELDS)]
)
_SPANS_SCHEMA = "id long, text_hash long, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(docs_df: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a text. Matches never cross document boundaries.

    Returns one row per input row with its `doc_id`, UTF-8 length `n_bytes`, the maximal `removed` spans (`start`,
    exclusive `end`), and the `kept` bytes, which may begin or end inside a multi-byte character.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Long texts are not truncated.
    Identical rows count as duplicates of each other. IDs may be null or non-unique. Other columns are ignored, and
    empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    texts_df = docs_df.select(
        doc_id(), coalesce(doc_id(), lit(-1)).alias("id"), text_hash(), text_bytes()
    )
    locations_df = _find_candidate_passages(texts_df, min_bytes)

    def extract_passages(text: Column) -> Column:
        return transform(
            "places",
            lambda loc: loc.withField(
                "text", substr(text, loc.start + 1, loc.end - loc.start)
            ),
        )

    # Both joins read the same columns of texts_df, so Spark shuffles it only once.
    doc_locations_df = locations_df.groupBy(_KEY).agg(
        collect_list(struct("shard", "slices", "start", "end")).alias("places")
    )
    passages_df = texts_df.join(doc_locations_df, _KEY).select(
        "doc_id", *_KEY, inline(bind_once(col("text"), extract_passages))
    )
    passages_df = passages_df.withColumn(
        "slice", pmod(xxhash64("doc_id", "text_hash", "start"), "slices")
    )
    candidates_df = map_groups(
        passages_df,
        ["shard", "slice"],
        lambda group: _find_shard_candidates(group, min_bytes),
        _CANDIDATES_SCHEMA,
    )
    spans_df = map_groups(
        candidates_df, ["address"], _confirm_candidates, _SPANS_SCHEMA
    )

    # Spans that start within one window length of each other overlap, so merging them bounds the list size per text.
    start_bucket = floor(col("start") / min_bytes)
    spans_df = spans_df.groupBy(*_KEY, start_bucket).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans_df = spans_df.groupBy(_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return map_chunks(
        texts_df.join(spans_df, _KEY, "left").select("doc_id", "text", "spans"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _find_candidate_passages(texts_df: DataFrame, width: int) -> DataFrame:
    """Return the `start` and `end` offsets of passages that cover all windows with a repeated anchor.

    Each row also includes the passage's `shard` and the number of `slices` in that shard.
    """
    anchor_runs_df = map_chunks(
        texts_df.drop("doc_id"),
        lambda rows: _find_anchor_runs(rows, width),
        _ANCHOR_RUNS_SCHEMA,
        ANCHOR_CHUNK_BYTES,
    )
    region = shiftright("text_hash", 1) + floor(col("first") / REGION_BYTES)
    with loop_storage(texts_df.sparkSession) as materialize_temp:
        anchor_runs_df = materialize_temp(anchor_runs_df)
        anchors_df = anchor_runs_df.groupBy("anchor").agg(
            F.sum("times").alias("times"), F.min(region).alias("home")
        )
        repeated_anchors_df = materialize(anchors_df.filter(col("times") > 1))
        windows_per_anchor = width / 4 + 1
        num_shards = math.ceil(
            (repeated_anchors_df.agg(F.sum("times")).first()[0] or 1)
            * windows_per_anchor
            / SHARD_BYTES
        )
        anchor_shards_df = repeated_anchors_df.select(
            "anchor", pmod(xxhash64("home"), num_shards).alias("shard")
        )
        locations_df = materialize(
            anchor_runs_df.join(anchor_shards_df.hint("shuffle_hash"), "anchor")
            .groupBy(*_KEY, "shard", floor(col("first") / PAGE_BYTES).alias("page"))
            .agg(F.min("first").alias("start"), (F.max("last") + width).alias("end"))
        )
    slice_counts_df = locations_df.groupBy("shard").agg(
        ceil(F.sum(col("end") - col("start")) / SLICE_BYTES).alias("slices")
    )
    return locations_df.join(materialize(slice_counts_df), "shard")


def _find_anchor_runs(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the `first` and `last` window of each run sharing an `anchor`, and the anchor's count in it (`times`)."""
    data, offsets = flatten_binary_column(rows["text"])
    anchor_bytes = (width + 1) // 2
    hashes = hash_windows(data, anchor_bytes)
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    hashes_per_window = width - anchor_bytes + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    page_counts = -(-window_counts // PAGE_BYTES)
    is_run_start = np.ones(len(minimizers), bool)
    is_run_start[1:] = minimizers[1:] != minimizers[:-1]
    is_run_start[
        np.repeat(offsets[:-1], page_counts)
        + PAGE_BYTES * concat_ranges(0, page_counts)
    ] = True
    starts = np.flatnonzero(is_run_start)
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    first = starts - offsets[row_idx]
    last = (
        np.minimum(
            np.append(starts, len(minimizers))[1:] - offsets[row_idx],
            window_counts[row_idx],
        )
        - 1
    )
    in_bounds = first <= last
    row_idx, first, last, anchors = (
        row_idx[in_bounds],
        first[in_bounds],
        last[in_bounds],
        hashes[minimizers[starts[in_bounds]] & 0xFFFFFFFF],
    )

    # Merge consecutive runs with the same anchor, which are common in periodic text.
    starts, counts = find_runs(row_idx, first // PAGE_BYTES, anchors)
    keys = {name: rows[name].take(row_idx[starts]) for name in _KEY}
    run_columns = {
        "first": first[starts],
        "last": last[starts + counts - 1],
        "times": counts,
    }
    return pa.record_batch(
        {**keys, "anchor": anchors[starts].view(np.int64), **run_columns}
    )


def _find_shard_candidates(passages: pa.Table, width: int) -> pa.Table:
    """Return the candidate duplicate spans in one slice of a shard, each with a 128-bit digest in `high` and `low`.

    A zero digest marks a confirmed duplicate. If the shard has multiple slices, each distinct window is also emitted,
    and is a duplicate if another slice has the same digest. Windows already confirmed are emitted as empty spans.
    """
    # Deduplicate passages before sorting. All windows of identical passages repeat, so extra copies become whole spans.
    passage_codes = passages["text"].combine_chunks().dictionary_encode().indices
    _, unique_idx, passage_counts = np.unique(
        passage_codes, return_index=True, return_counts=True
    )
    passages = passages.take(
        np.append(unique_idx, np.setdiff1d(np.arange(passages.num_rows), unique_idx))
    )
    data, offsets = flatten_binary_column(passages["text"])
    copy_offsets = offsets[len(unique_idx) :]
    passage_idx, data = parent_indices(np.diff(offsets)), data[: copy_offsets[0]]

    suffix_array = build_suffix_array(data)
    window_ids = np.cumsum(build_lcp_array(data, suffix_array) < width)
    full_window_idx = np.flatnonzero(
        (np.arange(len(data)) + width <= offsets[1:][passage_idx[: len(data)]])[
            suffix_array
        ]
    )
    suffix_array = suffix_array[full_window_idx]
    run_starts, run_lengths = find_runs(window_ids[full_window_idx])
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_array] = (
        np.repeat(run_lengths > 1, run_lengths)
        | (passage_counts > 1)[passage_idx[suffix_array]]
    )

    duplicate_positions = np.flatnonzero(is_duplicate)
    span_start_idx, lengths = find_runs(
        duplicate_positions - np.arange(len(duplicate_positions)),
        passage_idx[duplicate_positions],
    )
    positions = np.append(duplicate_positions[span_start_idx], copy_offsets[:-1])
    lengths = np.append(lengths - 1 + width, np.diff(copy_offsets))
    shard = passages["shard"][0].as_py()
    digests = np.zeros((2, len(positions)), np.uint64)
    shuffle_keys = np.full(len(positions), shard)
    if (num_slices := passages["slices"][0].as_py()) > 1:
        window_digests = np.array(
            [
                hash_windows(data, width, 2 * shard + half)[suffix_array[run_starts]]
                | 1
                for half in range(2)
            ]
        )
        positions = np.append(positions, suffix_array[run_starts])
        lengths = np.append(
            lengths, np.where(is_duplicate[suffix_array[run_starts]], 0, width)
        )
        digests = np.hstack([digests, window_digests])
        window_shuffle_keys = (
            mix64(mix64(window_digests[0]) % np.uint64(num_slices), seed=shard) >> 1
        )
        shuffle_keys = np.append(shuffle_keys, window_shuffle_keys.astype(np.int64))

    source_idx = passage_idx[positions]
    start = passages["start"].to_numpy()[source_idx] + positions - offsets[source_idx]
    keys = {name: passages[name].to_numpy()[source_idx] for name in _KEY}
    return pack_records(
        shuffle_keys,
        **keys,
        start=start,
        end=start + lengths,
        high=digests[0],
        low=digests[1],
    )


def _confirm_candidates(findings: pa.Table) -> pa.Table:
    fields = {
        name: flatten_binary_column(findings[name], np.int64)[0]
        for name in _CANDIDATE_FIELDS
    }
    high, low = fields.pop("high"), fields.pop("low")
    order = np.lexsort((low, high))
    _, digest_counts = find_runs(high[order], low[order])
    is_duplicate = high == 0
    is_duplicate[order[np.repeat(digest_counts > 1, digest_counts)]] = True
    return pa.table(fields).filter(is_duplicate & (fields["end"] > fields["start"]))


def _remove_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's sorted `spans` where they overlap or are adjacent, and remove them from the text."""
    texts = rows["text"].to_pylist()
    sizes = [len(text) for text in texts]
    starts = []
    ends = []
    counts = np.zeros(len(texts), np.int64)
    for row_idx, spans in enumerate(rows["spans"].to_pylist()):
        segments, cursor = [], 0
        for span in spans or ():
            if not segments or span["start"] > cursor:
                segments.append(texts[row_idx][cursor : span["start"]])
                starts.append(span["start"])
                ends.append(0)
            ends[-1] = cursor = max(cursor, span["end"])
        texts[row_idx], counts[row_idx] = b"".join(
            [*segments, texts[row_idx][cursor:]]
        ), len(segments)
    removed = pa.StructArray.from_arrays(
        [pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": sizes,
            "removed": to_list_column(removed, counts),
            "kept": texts,
        }
    )
