"""Two-stage suffix sorting for a single shard under 16 MB, based on Itoh and Tanaka (1999) and Ko and Aluru (2003)."""

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    concat_ranges,
    find_runs,
)

_HEAD_BYTES = 5
_TAIL_RANKS = (1 << 8 * (8 - _HEAD_BYTES)) - 1
_PADDING = np.array(
    [(1 << 8 * (8 - length)) - 1 for length in range(_HEAD_BYTES + 1)], np.uint64
)


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a non-empty byte array, in lexicographic suffix order."""
    if len(data) >= _TAIL_RANKS:
        raise ValueError(
            f"a shard of {len(data)} bytes is too large to sort in one piece"
        )
    starts, lengths = find_runs(data)
    is_s_type_run = np.append(data[starts[:-1]] < data[starts[1:]], False)
    s_type_positions = np.flatnonzero(np.repeat(is_s_type_run, lengths))
    run_length_by_end = np.zeros(len(data), np.int32)
    run_length_by_end[starts + lengths - 1] = lengths
    return _induced_sort(
        data, _sort_s_type_suffixes(data, s_type_positions), run_length_by_end
    )


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in `suffix_array` and its predecessor.

    If two adjacent suffixes are preceded by the same byte, their LCP is that of the longer suffixes minus one, so only
    the other pairs are compared (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    size, words = len(data), sliding_uint64(data)
    preceding_bytes = np.where(suffix_array > 0, data[suffix_array - 1], np.int16(-1))
    irreducible_idx = np.flatnonzero(preceding_bytes[1:] != preceding_bytes[:-1])
    start = suffix_array[irreducible_idx + 1]
    shift = suffix_array[irreducible_idx] - suffix_array[irreducible_idx + 1]
    match_ends = np.arange(size)
    cursor = start
    num_words = 1
    while len(start):
        positions = cursor[:, None] + 8 * np.arange(num_words)
        diffs = (
            words[np.minimum(positions, size)]
            ^ words[np.minimum(positions + shift[:, None], size)]
        )
        mismatch_idx = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(mismatch_idx)), mismatch_idx]
        equal_bytes = np.bitwise_count((first_diff - 1) & ~first_diff) >> 3
        limit = size - np.maximum(shift, 0)
        cursor = np.minimum(
            cursor
            + np.where(first_diff != 0, 8 * mismatch_idx + equal_bytes, 8 * num_words),
            limit,
        )
        match_ends[start] = cursor
        active_idx = np.flatnonzero((first_diff == 0) & (cursor < limit))
        start = start[active_idx]
        shift = shift[active_idx]
        cursor = cursor[active_idx]
        num_words = min(2 * num_words, max(size // (4 * len(start) + 1), 1))
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _sort_s_type_suffixes(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Stage one: sort the S-type suffixes (those smaller than their successors).

    Each is ranked by its bytes up to the next S-type suffix, then ties are broken by prefix doubling on those ranks.
    """
    if not len(positions):
        return positions
    keys = _substring_keys(data, positions)
    tied = np.argsort(keys)
    keys = keys[tied]
    slots = np.arange(len(tied))
    ranks = np.empty(len(tied), np.int64)
    step = 1
    while len(tied):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[tied] = np.maximum.accumulate(slots * is_boundary[:-1])
        unresolved_idx = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[unresolved_idx]
        slots = slots[unresolved_idx]
        keys = ranks[tied] << 32 | ranks[tied + step]
        order = np.argsort(keys, kind="stable")
        tied = tied[order]
        keys = keys[order]
        step = 2 * step
    sorted_positions = np.empty_like(positions)
    sorted_positions[ranks] = positions
    return sorted_positions


def _substring_keys(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return integer sort keys for the substrings between consecutive positions, inclusive of both ends.

    A substring that is a prefix of another sorts after it, so short substrings are padded with one bits. For the few
    long substrings and the last one, which extends to the end of the data, the key is the leading bytes followed by
    the substring's rank within that group.
    """
    lengths = np.diff(positions, append=len(data) + _HEAD_BYTES) + 1
    keys = (
        sliding_uint64(data, ">")[positions]
        | _PADDING[np.minimum(lengths, _HEAD_BYTES)]
    )
    long_idx = np.flatnonzero(lengths > _HEAD_BYTES)
    raw_bytes = data.tobytes()
    spans = zip(positions[long_idx[:-1]].tolist(), lengths[long_idx[:-1]].tolist())
    substrings = [
        *(raw_bytes[start : start + length] + b"\xff" for start, length in spans),
        raw_bytes[positions[-1] :],
    ]
    descending_ranks = {
        substring: rank
        for rank, substring in enumerate(sorted(set(substrings), reverse=True), start=1)
    }
    keys[long_idx] -= np.array(
        [descending_ranks[substring] for substring in substrings], np.uint64
    )
    return keys


def _induced_sort(
    data: np.ndarray, s_type_positions: np.ndarray, run_length_by_end: np.ndarray
) -> np.ndarray:
    """Stage two: induce the order of the L-type suffixes by scanning the first-byte buckets in ascending order.

    The sorted S-type suffixes fill the end of each bucket. For each scanned suffix, the suffix one position earlier is
    written to the next free slot of its own bucket if it starts with a greater byte. Runs of a single byte are expanded
    when the scan reaches their bucket.
    """
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_type_counts = np.bincount(data[s_type_positions], minlength=256)
    suffix_array = np.empty(len(data), np.int64)
    next_free = bucket_offsets[:-1].copy()
    suffix_array[concat_ranges(bucket_offsets[1:] - s_type_counts, s_type_counts)] = (
        s_type_positions
    )
    suffix_array[next_free[data[-1]]] = len(data) - 1
    next_free[data[-1]] += 1

    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        run_ends = suffix_array[bucket_offsets[byte] : next_free[byte]]
        if len(run_ends := run_ends[run_length_by_end[run_ends] > 1]):
            remaining = run_length_by_end[run_ends] - 1
            depths = concat_ranges(1, remaining)
            run_positions = (np.repeat(run_ends, remaining) - depths)[
                np.argsort(depths, kind="stable")
            ]
            suffix_array[next_free[byte] : next_free[byte] + len(run_positions)] = (
                run_positions
            )

        predecessors = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        predecessors = predecessors[
            np.flatnonzero((predecessors >= 0) & (data[predecessors] > byte))
        ]
        counts = np.bincount(data[predecessors], minlength=256)
        suffix_array[concat_ranges(next_free, counts)] = predecessors[
            np.argsort(data[predecessors], kind="stable")
        ]
        next_free += counts
    return suffix_array
