"""Streaming ranking of the product pairs most often bought by the same customer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.affinity import companions
from tillhouse.affinity.baskets import (
    build_customer_baskets,
    generate_narrow_pairs,
    pair_keys,
)
from tillhouse.reports.standard import TOP_K
from tillhouse.session import run_concurrently
from tillhouse.sources.revise import revise_keys
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import ChangeSet
from tillhouse.streaming.totals import sum_by_key, merge_with_stored_totals

TOP_PAIRS = "live_top_pairs"
BASKETS = "live_baskets"
LEADER_PAIRS = "live_leader_pairs"
PRODUCT_WEIGHTS = "live_product_weights"


def update_top_pairs(
    change: ChangeSet,
    sales: DataFrame,
    k: int = TOP_K,
    leader_count: int = companions.LEADER_COUNT,
) -> None:
    """Incrementally update the exact top `k` product pairs with new sales.

    The state holds each customer's basket, each product's weight and the pair frequencies among a few leading products.
    A batch updates it using only the customers in that batch. The weights bound whether a non-leader could appear in a
    top pair. Only in that case, and on the first batch, are all baskets scanned and new leaders selected.
    """
    added = materialize(build_customer_baskets(sales))
    basket_keys = added.select("basket").distinct()
    updated_baskets = revise_keys(
        change, BASKETS, basket_keys, partial(_build_updated_baskets, added)
    )
    leader_ids = change.progress.get(LEADER_PAIRS)
    if leader_ids is not None:
        _apply_basket_deltas(change, updated_baskets, added, leader_ids)
        if _try_rank_leader_pairs(change, k):
            return

    baskets = change.read(BASKETS)
    weights = change.replace(
        PRODUCT_WEIGHTS, companions.compute_product_weights(baskets)
    )
    leader_ids = change.progress[LEADER_PAIRS] = companions.Leaders.of(
        weights, leader_count
    ).product_ids
    change.replace(
        LEADER_PAIRS,
        companions.compute_pair_frequencies(
            baskets.filter(col("product_id").isin(leader_ids))
        ),
    )
    if not _try_rank_leader_pairs(change, k):
        change.replace(TOP_PAIRS, companions.top_pairs(baskets, k, leader_count))


def _build_updated_baskets(added: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Merge new sales into the stored baskets. Repartition by basket so later batches find each one in a single file."""
    rows = added if stored is None else added.unionByName(stored)
    return sum_by_key(rows.repartition("basket"), None, ["basket", "product_id"])


def _apply_basket_deltas(
    change: ChangeSet,
    updated_baskets: DataFrame,
    added: DataFrame,
    leader_ids: list[int],
) -> None:
    """Update product weights and leader pair frequencies by comparing baskets before and after the `added` sales."""
    joined = updated_baskets.join(
        added.withColumnRenamed("sales", "new"), ["basket", "product_id"], "left"
    ).fillna(0, "new")
    baskets = joined.withColumn("earlier", col("sales") - col("new"))
    weight_deltas = baskets.groupBy("product_id").agg(
        F.sum(F.pow("sales", 2) - F.pow("earlier", 2)).alias("weight")
    )
    frequency_delta = col("a.sales") * col("b.sales") - col("a.earlier") * col(
        "b.earlier"
    )
    leader_pairs = generate_narrow_pairs(
        materialize(baskets.filter(col("product_id").isin(leader_ids)))
    )
    pair_deltas = leader_pairs.groupBy(*pair_keys()).agg(
        F.sum(frequency_delta).alias("frequency")
    )

    def merge_deltas(table: str, deltas: DataFrame, *keys: str) -> None:
        change.replace(table, merge_with_stored_totals(change, table, deltas, keys))

    run_concurrently(
        change.spark,
        partial(merge_deltas, PRODUCT_WEIGHTS, weight_deltas, "product_id"),
        partial(merge_deltas, LEADER_PAIRS, pair_deltas, "product_a", "product_b"),
    )


def _try_rank_leader_pairs(change: ChangeSet, k: int) -> bool:
    """Write the top `k` leader pairs as the ranking, and return True if no non-leader product could enter it."""
    top_pairs = change.replace(
        TOP_PAIRS, companions.select_top_k_pairs(change.read(LEADER_PAIRS), k)
    )
    non_leader_weight = when(
        ~col("product_id").isin(change.progress[LEADER_PAIRS]), col("weight")
    )
    next_weight, top_weight = (
        change.read(PRODUCT_WEIGHTS)
        .agg(F.max(non_leader_weight), F.max("weight"))
        .first()
    )
    threshold = companions.get_top_k_threshold(top_pairs, k)
    return next_weight is None or not companions.can_reach_frequency(
        next_weight, top_weight, threshold
    )
