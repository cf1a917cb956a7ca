"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join is size-aware, following Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018).
Small sets have few subsets, so each two-shingle subset of their prefix is a blocking key. Large sets have too many, so
they are blocked on the inverted lists of their prefix. The size boundary between the two minimizes the estimated cost.

Sets that share a blocking key form a block (the `meeting` column), which is split into shards (the `side` column).
Candidate pairs are never materialized as rows. Instead, each pair of shards is compared as a tile of bounded size,
which emits only each set's link count and one edge to its connected component.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    first,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from tillhouse.llm.expressions import doc_id, text_hash, total
from tillhouse.llm.shingles import build_reduced_sets
from tillhouse.llm.tasks import flatten_binary_column, map_groups
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.graph import component_roots
from tillhouse.sources.scratch import materialize

# Approximate number of sets per shard (one side of a tile). A shard holds fewer if the sets are large.
SETS_PER_SIDE = 1024
TOKENS_PER_BLOCK = 500_000
# Replicating a set to one more block costs about as much as this many set comparisons.
REPLICATION_COST = 200
# The number of subsets is quadratic in prefix length, so a set with a longer prefix is never treated as small.
MAX_SMALL_PREFIX_LENGTH = 24
# A matrix product computes about this many cells in the time it takes to scan one inverted list entry.
CELLS_PER_LIST_ENTRY = 256
CELLS_PER_BATCH = 1 << 20


def find_similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Find connected components, linking documents whose shingle sets have Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than `shingle_words` words forms a
    single shingle. Shingles are compared by 64-bit hash. Sets with fewer than `boundary` shingles are treated as
    small; the boundary defaults to a cost-based choice and never affects the result.

    Returns for each input row its `doc_id`, `n_shingles`, `component_id` (the lowest id in its component),
    `n_links` (the number of other rows linked to it), `text_hash`, and `is_first` (whether it sorts first in its
    component). If `count_links` is false, `n_links` is omitted and variants known to be connected are not compared again.

    A null or blank text has no shingles and no links. Long texts are not truncated. Identical rows link to each other
    and get the same result. Rows with duplicate or null ids are separate documents; null ids sort last, and the text
    hash breaks ties. Other columns are ignored. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    similarity = Fraction(threshold).limit_denominator(10**6)
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash")
    rows = materialize(build_reduced_sets(docs, shingle_words, similarity)).withColumn(
        "rank", sort_key
    )
    candidates = rows.filter(isnotnull("profile"))
    pruned = rows.filter(isnull("profile"))

    # Rows with the same profile, such as duplicates or pages that differ by a timestamp, link to the same other rows.
    set_cols = (
        first(name).alias(name)
        for name in ("size", "shared", "tokens", "weights", "prefix")
    )
    sets = candidates.groupBy("profile").agg(
        F.count(lit(1)).alias("rows"), F.min("rank").alias("first"), *set_cols
    )
    sets = materialize(sets.withColumn("node", monotonically_increasing_id()))
    if boundary is None:
        boundary = choose_size_boundary(_estimate_costs_by_size(sets))
    if boundary * (1 - similarity) > MAX_SMALL_PREFIX_LENGTH:
        boundary = math.floor(MAX_SMALL_PREFIX_LENGTH / (1 - similarity))
    links = _find_links(
        sets.withColumn("meetings", _blocking_keys(boundary, similarity)),
        similarity,
        count_links,
    )

    with_components = candidates.join(
        _get_linked_profiles(sets, links, similarity), "profile", "left"
    )
    representative = coalesce("first", "rank")
    result = with_components.unionByName(pruned, allowMissingColumns=True).select(
        "doc_id",
        col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "text_hash",
        (representative == col("rank")).alias("is_first"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each similarity component, with all its columns. Identical rows are kept only once."""
    first_rows = find_similarity_components(
        docs, shingle_words, threshold, count_links=False
    ).filter("is_first")
    keyed = docs.select(
        struct(doc_id(), text_hash()).alias("key"), struct("*").alias("row")
    )
    retained = keyed.join(
        first_rows.select(struct("doc_id", "text_hash").alias("key")),
        "key",
        "left_semi",
    )
    return retained.dropDuplicates(["key"]).select("row.*")


def choose_size_boundary(costs: Sequence[tuple[int, float, float]]) -> int:
    """Return the set size below which subset enumeration should be used.

    `costs` holds one tuple per size class: its upper bound, its total subset cost and its total inverted list cost.
    """
    boundary, saving, best_saving = 0, 0.0, 0.0
    for upper_bound, subset_cost, list_cost in sorted(costs):
        saving += list_cost - subset_cost
        if saving >= best_saving:
            boundary, best_saving = upper_bound, saving
    return boundary


def _estimate_costs_by_size(sets: DataFrame) -> list[tuple[int, float, float]]:
    """Estimate both strategies' total cost per power-of-two size class: replication to blocks plus comparisons."""
    prefix = col("prefix")

    def entry_cost(entry: Column, i: Column) -> Column:
        # Assume that distinct tokens rarely co-occur. Two shingles of the same token have that token's frequency.
        return when(entry.weight > 1, REPLICATION_COST + entry.frequency).otherwise(
            REPLICATION_COST * (F.size(prefix) - i)
        )

    subset_cost = total(transform(prefix, entry_cost))
    list_cost = F.size(array_distinct(prefix.home)) * (
        REPLICATION_COST + total(prefix.frequency) / F.size(prefix)
    )
    upper_bound = F.pow(2, floor(log2("size")) + 1).cast("long")
    return [
        tuple(row)
        for row in sets.groupBy(upper_bound)
        .agg(F.sum(subset_cost), F.sum(list_cost))
        .collect()
    ]


def _blocking_keys(boundary: int, similarity: Fraction) -> Column:
    """Return a set's blocking keys. Any two similar sets share at least one key.

    Small sets that could be similar to a large one are also added to the inverted lists. Lists that start with the same
    document share a key, so the thousands of lists for a long text and its variants produce only a few blocks.
    """
    prefix, size = col("prefix"), col("size")
    one_shingle_suffices = size * similarity.numerator <= similarity.denominator

    def pair_keys(entry: Column, i: Column) -> Column:
        def can_pair(_: Column, j: Column) -> Column:
            within_token = (j == i) & ((entry.weight > 1) | one_shingle_suffices)
            return within_token | ((j > i) & (entry.weight == 1))

        return transform(
            F.filter(prefix, can_pair),
            lambda second: xxhash64(entry.token, second.token),
        )

    empty_array = array().cast("array<long>")
    subset_keys = when(
        size < boundary, flatten(transform(prefix, pair_keys))
    ).otherwise(empty_array)
    list_keys = when(size >= math.ceil(boundary * similarity), prefix.home).otherwise(
        empty_array
    )
    return array_union(subset_keys, list_keys)


def _find_links(sets: DataFrame, similarity: Fraction, count_links: bool) -> DataFrame:
    """Find the links within every block. Large blocks are split into shards, and each pair of shards forms a tile.

    If only components are needed, one shard is first compared with all the others. This connects most variants of a
    text, so only sets outside the block's largest component still need to be compared with the whole block.
    """
    members = sets.withColumn("meeting", explode("meetings"))
    load = greatest(
        lit(1 / SETS_PER_SIDE),
        (F.length("tokens") / 8 + F.size("meetings")) / TOKENS_PER_BLOCK,
    )
    blocks = members.groupBy("meeting").agg(
        F.count(lit(1)).alias("sets"), ceil(F.sum(load)).alias("sides")
    )
    blocks = materialize(blocks.filter(col("sets") > 1).select("meeting", "sides"))
    node_hash = xxhash64("node")
    num_shards = col("sides")
    shard_cols = {
        "side": pmod(node_hash, num_shards),
        "probing_sides": num_shards if count_links else lit(1),
    }
    links = _compare_blocks(
        members.join(blocks, "meeting").withColumns(shard_cols), similarity
    )
    if count_links or (large_blocks := blocks.filter(num_shards > 1)).isEmpty():
        return links

    roots = component_roots(_links_to_edges(links))
    with_roots = (
        members.join(large_blocks, "meeting")
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    with_roots = materialize(with_roots)
    components = with_roots.groupBy("meeting", col("root").alias("largest")).agg(
        F.sum(load).alias("inside")
    )
    largest = materialize(
        first_per_key(components, ["meeting"], [desc("inside"), "largest"])
    )
    probe_shards = greatest(ceil(num_shards - col("inside")), lit(1))
    component_shards = ceil("inside")
    shard = when(
        col("root") == col("largest"), probe_shards + pmod(node_hash, component_shards)
    ).otherwise(pmod(node_hash, probe_shards))
    shard_cols = {
        "side": shard,
        "probing_sides": probe_shards,
        "sides": probe_shards + component_shards,
    }
    return links.union(
        _compare_blocks(
            with_roots.join(largest, "meeting").withColumns(shard_cols), similarity
        )
    )


def _compare_blocks(sharded_sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Compare the first `probing_sides` shards of each block with all of its shards, one tile per pair."""
    num_tiles = when(col("side") < col("probing_sides"), col("sides")).otherwise(
        col("probing_sides")
    )
    tiles = sharded_sets.select(
        *("meeting", "node", "rows", "size", "tokens", "weights", "side"),
        F.filter("meetings", lambda block_key: block_key < col("meeting")).alias(
            "earlier_meetings"
        ),
        explode(sequence(lit(0), num_tiles - 1)).alias("facing"),
    ).withColumns(
        {"low_side": least("side", "facing"), "high_side": greatest("side", "facing")}
    )
    keys = ["meeting", "low_side", "high_side"]
    schema = "node long, root long, links long"
    return materialize(
        map_groups(tiles, keys, lambda tile: _join_tile(tile, similarity), schema)
    )


def _links_to_edges(links: DataFrame) -> DataFrame:
    edges = links.select(col("root").alias("low"), col("node").alias("high"))
    return edges.filter(col("low") < col("high")).distinct()


def _get_linked_profiles(
    sets: DataFrame, links: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the profiles whose rows have links, with their link count and the `first` row of their component."""
    external_links = links.groupBy("node").agg(F.sum("links").alias("links"))
    internal_links = when(
        _is_similar(col("shared"), 2 * col("size"), similarity), col("rows") - 1
    ).otherwise(0)
    linked = materialize(
        sets.join(external_links, "node", "left")
        .filter(isnotnull("links") | (internal_links > 0))
        .join(component_roots(_links_to_edges(links)), "node", "left")
        .withColumns(
            {
                "n_links": coalesce("links", lit(0)) + internal_links,
                "root": coalesce("root", "node"),
            }
        )
        .select("profile", "first", "n_links", "root")
    )
    first_rows = materialize(linked.groupBy("root").agg(F.min("first").alias("first")))
    return linked.drop("first").join(first_rows, "root").drop("root")


def _is_similar(overlap, total_size, similarity: Fraction):
    return (
        overlap * (similarity.numerator + similarity.denominator)
        >= total_size * similarity.numerator
    )


def _join_tile(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Return each linked set's `root` (lowest node reachable within the tile) and `links` (number of linked rows).

    Two sets may share several blocks; their link is counted only in the block with the lowest key.
    """
    tile = tile.sort_by("node").combine_chunks()
    nodes, row_counts, sizes, shards = (
        tile[name].to_numpy() for name in ("node", "rows", "size", "side")
    )
    left, right = (
        np.flatnonzero(shards == tile[name][0].as_py())
        for name in ("low_side", "high_side")
    )

    tokens, offsets = flatten_binary_column(tile["tokens"], np.int64)
    overlaps = _compute_overlaps(
        tokens,
        flatten_binary_column(tile["weights"], np.int32)[0],
        offsets,
        left,
        right,
    )
    is_linked = _is_similar(overlaps, sizes[left, None] + sizes[right], similarity)
    if tile["low_side"][0] == tile["high_side"][0]:
        is_linked = np.triu(is_linked, 1)
    left_matches, right_matches = np.nonzero(is_linked)
    roots = _label_components(len(nodes), left[left_matches], right[right_matches])

    earlier_blocks = tile["earlier_meetings"].chunk(0)
    if len(block_keys := earlier_blocks.flatten().to_numpy()):
        offsets = lengths_to_offsets(earlier_blocks.value_lengths().to_numpy())
        is_linked &= (
            _compute_overlaps(
                block_keys, np.ones(len(block_keys)), offsets, left, right
            )
            == 0
        )
    links = np.zeros(len(nodes), np.int64)
    links[left] += is_linked @ row_counts[right]
    links[right] += row_counts[left] @ is_linked
    has_link = np.bincount(roots, minlength=len(nodes))[roots] > 1
    return pa.table(
        {
            "node": nodes[has_link],
            "root": nodes[roots[has_link]],
            "links": links[has_link],
        }
    )


def _compute_overlaps(
    tokens: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute the weighted overlap of each left set with each right set by scanning the right side's inverted lists.

    Dense lists, which cover much of the tile, are processed in batches as a matrix product.
    """
    _, first_indices, token_ids = np.unique(
        tokens, return_index=True, return_inverse=True
    )
    weights, shape = weights[first_indices], (len(left), len(right))
    (left_sets, left_offsets), (right_sets, right_offsets) = indexes = [
        _build_inverted_index(token_ids, offsets, side, len(weights))
        for side in (left, right)
    ]
    left_lengths = np.diff(left_offsets)
    right_lengths = np.diff(right_offsets)
    pair_counts = left_lengths * right_lengths
    is_dense = pair_counts * CELLS_PER_LIST_ENTRY > math.prod(shape)
    overlaps = np.zeros(shape)

    dense_tokens = np.flatnonzero(is_dense)
    for batch in _split_into_batches(
        dense_tokens, np.full(len(dense_tokens), max(shape))
    ):
        left_matrix, right_matrix = (
            _build_incidence_matrix(*index, batch, count)
            for index, count in zip(indexes, shape)
        )
        overlaps += (left_matrix.T * weights[batch]) @ right_matrix

    sparse_tokens = np.flatnonzero(~is_dense & (pair_counts > 0))
    for batch in _split_into_batches(sparse_tokens, pair_counts[sparse_tokens]):
        probe_sets = left_sets[concat_ranges(left_offsets[batch], left_lengths[batch])]
        probe_tokens = np.repeat(batch, left_lengths[batch])
        matched_sets = right_sets[
            concat_ranges(right_offsets[probe_tokens], right_lengths[probe_tokens])
        ]
        cells = (
            np.repeat(probe_sets, right_lengths[probe_tokens]) * len(right)
            + matched_sets
        )
        overlaps += np.bincount(
            cells, np.repeat(weights[batch], pair_counts[batch]), overlaps.size
        ).reshape(shape)
    return overlaps


def _build_inverted_index(
    token_ids: np.ndarray, offsets: np.ndarray, sets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each of `count` token ids to the positions in `sets` that contain it. Return flattened lists and offsets."""
    lengths = np.diff(offsets)[sets]
    set_tokens = token_ids[concat_ranges(offsets[sets], lengths)]
    return parent_indices(lengths)[np.argsort(set_tokens)], lengths_to_offsets(
        np.bincount(set_tokens, minlength=count)
    )


def _build_incidence_matrix(
    entries: np.ndarray, offsets: np.ndarray, token_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    lengths = offsets[token_ids + 1] - offsets[token_ids]
    matrix = np.zeros((len(token_ids), num_sets))
    matrix[
        parent_indices(lengths), entries[concat_ranges(offsets[token_ids], lengths)]
    ] = 1
    return matrix


def _split_into_batches(items: np.ndarray, cell_counts: np.ndarray) -> list[np.ndarray]:
    starts, lengths = find_runs(np.cumsum(cell_counts) // CELLS_PER_BATCH)
    return [items[start : start + length] for start, length in zip(starts, lengths)]


def _label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of `count` nodes with the lowest node in its connected component, given edges from `src` to `dst`."""
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
