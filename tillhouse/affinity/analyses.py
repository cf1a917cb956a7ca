"""Market-basket analyses of the sales fact table."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
)

from tillhouse.affinity.baskets import build_daily_baskets, materialize_customer_baskets
from tillhouse.affinity.companions import top_companions
from tillhouse.affinity.itemsets import find_frequent_itemsets
from tillhouse.affinity.overlap import basket_union_size, count_shared_baskets
from tillhouse.operators.graph import component_roots, page_rank
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

MIN_SHARED = 3


def product_companions(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return, for each product, the `k` products most often bought by the same customers."""
    return top_companions(materialize_customer_baskets(sales), k)


def same_day_affinity(sales: DataFrame, min_baskets: int = MIN_SHARED) -> DataFrame:
    """Return pairs in at least `min_baskets` customer-day baskets, with lift and confidence in both directions."""
    basket_items = materialize(build_daily_baskets(sales))
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    count_ab, count_a, count_b = (
        col(name).cast("double") for name in ("shared", "baskets_a", "baskets_b")
    )
    return count_shared_baskets(basket_items, min_baskets).select(
        "product_a",
        "product_b",
        col("shared").alias("baskets"),
        (count_ab / count_a).alias("confidence_ab"),
        (count_ab / count_b).alias("confidence_ba"),
        (count_ab * total_baskets / (count_a * count_b)).alias("lift"),
    )


def similar_products(
    sales: DataFrame, min_similarity: Fraction = Fraction(3, 10), min_buyers: int = 10
) -> DataFrame:
    """Return pairs whose buyer sets have a Jaccard similarity of at least `min_similarity`. The search is exact."""
    min_shared = max(ceil(2 * min_buyers * min_similarity / (1 + min_similarity)), 1)
    pairs = count_shared_baskets(
        materialize_customer_baskets(sales), min_shared, min_similarity, min_buyers
    )
    return pairs.select(
        "product_a",
        "product_b",
        (col("shared") / basket_union_size()).alias("similarity"),
    )


def product_groups(
    sales: DataFrame,
    min_shared: int = MIN_SHARED,
    min_similarity: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Return the connected components of the co-purchase graph, each identified by its smallest product id."""
    basket_items = materialize_customer_baskets(sales)
    roots = component_roots(
        _as_edges(count_shared_baskets(basket_items, min_shared, min_similarity))
    )
    members = (
        basket_items.select(col("product_id").alias("node"))
        .distinct()
        .join(roots, "node", "left")
        .select(
            col("node").alias("product_id"), coalesce("root", "node").alias("group_id")
        )
    )
    sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (count(lit(1)) + 1).alias("group_size")
    )
    return (
        lookup(members, sizes, "group_id", "left")
        .fillna(1, "group_size")
        .select(*members.columns, "group_size")
    )


def product_rank(
    sales: DataFrame,
    min_shared: int = MIN_SHARED,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared buyer count."""
    pairs = count_shared_baskets(materialize_customer_baskets(sales), min_shared)
    return page_rank(_as_edges(pairs), iterations, damping).withColumnRenamed(
        "node", "product_id"
    )


def frequent_product_sets(
    sales: DataFrame, min_buyers: int = 10, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return itemsets of two or more products bought by at least `min_buyers` and `min_share` of all buyers."""
    basket_items = materialize_customer_baskets(sales)
    min_support = max(
        min_buyers,
        ceil(basket_items.agg(count_distinct("basket")).first()[0] * min_share),
    )
    return find_frequent_itemsets(basket_items, min_support).select(
        sort_array("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("buyers"),
    )


def _as_edges(pairs: DataFrame) -> DataFrame:
    return pairs.withColumnsRenamed(
        {"product_a": "low", "product_b": "high", "shared": "weight"}
    )
