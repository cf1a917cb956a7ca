"""Iterative graph algorithms. Intermediate state is checkpointed to shared storage to survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.sizing import fits_in_memory, shuffle_partitions
from tillhouse.operators.skew import SALT_COLUMN, find_hot_keys
from tillhouse.session import cached
from tillhouse.sources.scratch import loop_storage, materialize

ITERATIONS_PER_WRITE = 5
_DIRECTIONS = (("low", "high"), ("high", "low"))


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Edges are undirected and must satisfy `low` < `high`. Alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which converge in a few iterations even on long
    chains and never collect a node's adjacency list.
    """
    with loop_storage(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.select("high", "low"))
        while not _is_forest_of_stars(edges):
            edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
        return materialize(
            edges.select(col("high").alias("node"), col("low").alias("root"))
        )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over undirected edges (`low`, `high`, `weight`).

    Returns each `node` with its degree (`links`) and `score`.
    """
    both_directions = array(
        *(struct(col(a).alias("node"), col(b).alias("target")) for a, b in _DIRECTIONS)
    )
    arcs = materialize(edges.select("low", "high", "weight")).select(
        inline(both_directions), "weight"
    )
    degree_aggs = [count(lit(1)).alias("links"), F.sum("weight").alias("strength")]
    nodes = materialize(arcs.groupBy("node").agg(*degree_aggs))
    uniform_score = 1 / max(nodes.count(), 1)

    score_per_weight = (col("score") / col("strength")).alias("per_weight")
    score = (
        (1 - damping) * uniform_score
        + damping * F.sum(col("per_weight") * col("weight"))
    ).alias("score")
    scores = nodes.withColumn("score", lit(uniform_score))
    with _reusable_arc_join(arcs, nodes) as join_to_arcs:
        for iteration in range(1, iterations + 1):
            contributions = join_to_arcs(scores.select("node", score_per_weight))
            # The graph is symmetric, so a node's incoming arcs also give its degree and weighted degree.
            scores = contributions.groupBy(col("target").alias("node")).agg(
                *degree_aggs, score
            )
            if iteration % ITERATIONS_PER_WRITE == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores.select("node", "links", "score")


@contextmanager
def _reusable_arc_join(
    arcs: DataFrame, nodes: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins one row per node to `arcs` without reshuffling the arcs on each call.

    If the node rows can be broadcast, the arcs are partitioned by target, so summing contributions needs no shuffle.
    """
    if fits_in_memory(nodes.select("node", "strength")):
        with cached(
            arcs.repartition(
                arcs.sparkSession.sparkContext.defaultParallelism, "target"
            )
        ) as arcs_by_target:
            yield lambda values: arcs_by_target.join(broadcast(values), "node")
        return
    hot_keys = find_hot_keys(arcs, ["node"])
    keys = ["node", SALT_COLUMN] if hot_keys else ["node"]
    partitioned = (hot_keys.spread(arcs) if hot_keys else arcs).repartition(
        shuffle_partitions(arcs.sparkSession), *keys
    )
    with cached(partitioned.sortWithinPartitions(*keys)) as sorted_arcs:
        yield lambda values: sorted_arcs.join(
            hot_keys.copy(values) if hot_keys else values, keys
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = lookup(edges, _min_neighbours(edges), "high")
    return joined.select(node.alias("high"), col("least").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), count(lit(1)).alias("degree")
    )
    return degrees.filter((col("has_lower") == 1) & (col("degree") > 1)).isEmpty()
