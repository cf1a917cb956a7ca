"""Level-wise frequent itemset mining over product baskets.

MLlib's FP-growth is not used: it serialises its trees recursively, and a single basket with a few hundred frequent
products overflows an executor's stack.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    element_at,
    lit,
    size,
    when,
)

from tillhouse.affinity.overlap import count_shared_baskets
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import loop_storage, materialize


def find_frequent_itemsets(rows: DataFrame, min_baskets: int) -> DataFrame:
    """Return itemsets of two or more `items` found in at least `min_baskets` baskets, with their support (`baskets`).

    Items are ordered by ascending frequency. An itemset is extended only by the last item of a frequent itemset with
    the same prefix, and only if the two last items are a frequent pair (Zaki, "Scalable Algorithms for Association
    Mining", 2000). Occurrences are kept as (basket, itemset) rows, so no basket is collected or exploded in one task.
    `rows` is read several times, so it should be materialized.
    """
    a_first = array("product_a", "product_b")
    b_first = array("product_b", "product_a")
    items = (
        when(col("baskets_a") <= col("baskets_b"), a_first)
        .otherwise(b_first)
        .alias("items")
    )
    levels = [
        pairs := materialize(
            count_shared_baskets(rows, min_baskets).select(
                items, col("shared").alias("baskets")
            )
        )
    ]
    basket_items = rows.select("basket", "product_id")

    def extend_occurrences(occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
        matched = lookup(occurrences, candidates, "items").join(
            basket_items, basket_items.columns, "left_semi"
        )
        return matched.select(
            "basket", array_append("items", col("product_id")).alias("items")
        )

    with loop_storage(rows.sparkSession) as store:
        singletons = basket_items.select("basket", array("product_id").alias("items"))
        occurrences = extend_occurrences(
            singletons,
            pairs.select(
                _itemset_prefix().alias("items"), _last_item().alias("product_id")
            ),
        )
        while not (
            candidates := materialize(_generate_candidates(levels[-1], pairs))
        ).isEmpty():
            occurrences = store(extend_occurrences(occurrences, candidates))
            counts = occurrences.groupBy("items").agg(count(lit(1)).alias("baskets"))
            levels.append(materialize(counts.filter(col("baskets") >= min_baskets)))
    return reduce(DataFrame.union, levels)


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair each frequent itemset (`items`) with every `product_id` that could extend it to a larger frequent one."""
    suffixes = itemsets.select(
        _itemset_prefix().alias("prefix"), _last_item().alias("product_id")
    )
    candidates = lookup(
        itemsets.select("items", _itemset_prefix().alias("prefix")), suffixes, "prefix"
    )
    candidates = candidates.withColumn("ending", array(_last_item(), "product_id"))
    return candidates.join(pairs.select(col("items").alias("ending")), "ending").select(
        "items", "product_id"
    )


def _itemset_prefix() -> Column:
    return F.slice("items", 1, size("items") - 1)


def _last_item() -> Column:
    return element_at("items", -1)
