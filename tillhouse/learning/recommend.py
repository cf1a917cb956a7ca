"""Item-to-item collaborative filtering to recommend products that a customer has not purchased yet."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
)

from tillhouse.affinity.baskets import build_customer_baskets
from tillhouse.affinity.overlap import count_shared_baskets
from tillhouse.model.star import sales_between
from tillhouse.operators.joins import lookup, materialized_lookup
from tillhouse.operators.ranking import running_totals, top_per_group
from tillhouse.operators.sizing import shuffle_partitions
from tillhouse.operators.skew import SALT_COLUMN, find_hot_keys, estimate_partitions
from tillhouse.sources.scratch import materialize

CUTOFF = date(2020, 7, 1)
OFFERS_PER_CUSTOMER = 5
MIN_SHARED_BUYERS = 3
# Product B is a neighbour of A if B's share among A's buyers exceeds its overall share by at least this much.
# Tuned with `tune_min_excess`.
MIN_EXCESS = 0.1
# Added to a product's buyer count when weighting its neighbours, to shrink estimates based on few buyers.
SHRINKAGE = 5
RANKS_PER_ROW = 1_000
NEIGHBOURS_PER_ROW = 1_000


def recommend(
    sales: DataFrame,
    cutoff: date = CUTOFF,
    k: int = OFFERS_PER_CUSTOMER,
    min_excess: float = MIN_EXCESS,
) -> DataFrame:
    """Return the top `k` unpurchased products for each customer with sales before `cutoff`, using only that period.

    A product's score is the share of all customers who bought it, plus its excess share for each purchased product
    that has it as a neighbour. A non-neighbour can only reach the top `k` on popularity, so the result is exact
    even though the candidate set scales with purchases rather than catalogue size.
    """
    purchases = materialize(build_customer_baskets(sales_between(sales, end=cutoff)))
    customers = materialize(
        purchases.groupBy("basket").agg(count(lit(1)).alias("products"))
    )
    num_customers = max(customers.count(), 1)
    popularity = materialize(
        purchases.groupBy("product_id").agg(
            (count(lit(1)) / num_customers).alias("share")
        )
    )

    neighbours = _find_neighbours(purchases, num_customers, min_excess)
    neighbour_shares = popularity.withColumnRenamed("product_id", "neighbour_id")
    candidate = _candidate_struct(col("neighbour_id"), col("share"), col("excess"))
    neighbour_chunks = materialized_lookup(
        neighbours, neighbour_shares, "neighbour_id"
    ).withColumn("list", _neighbour_chunk_id())
    neighbour_chunks = materialize(
        neighbour_chunks.groupBy("product_id", "list").agg(
            collect_list(candidate).alias("offers")
        )
    )
    candidates = (
        lookup(purchases, neighbour_chunks.drop("list"), "product_id")
        .select("basket", "sales", "offers")
        .union(
            _as_singleton_candidates(
                _get_popular_candidates(customers, popularity, k), col("share")
            )
        )
        .union(_as_singleton_candidates(purchases, lit(None)))
    )
    # Aggregation and ranking share one shuffle. Skewed customers are salted and ranked per salt bucket first.
    hot_keys = find_hot_keys(purchases, ["basket"])
    partition_cols = ["basket"]
    if hot_keys:
        unskewed, skewed = hot_keys.split(candidates)
        exploded = skewed.withColumn("offers", explode("offers")).withColumn(
            "offers", array("offers")
        )
        candidates = hot_keys.spread(unskewed.union(exploded), col("offers.product_id"))
        partition_cols = ["basket", SALT_COLUMN]
    avg_neighbours = (
        neighbour_chunks.join(popularity, "product_id")
        .agg(F.sum(size("offers") * col("share")))
        .first()[0]
        or 0
    )
    num_partitions = estimate_partitions(
        sales.sparkSession,
        round((avg_neighbours + k) * num_customers) + 2 * purchases.count(),
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(F.max("share") + F.sum(col("excess") * sqrt("sales")), 12)
    scored = (
        candidates.repartition(num_partitions, *partition_cols)
        .select(*partition_cols, "sales", inline("offers"))
        .groupBy(*partition_cols, "product_id")
        .agg(score.alias("score"), bool_or(isnull("share")).alias("owned"))
        .filter(~col("owned"))
    )
    order_by = [desc("score"), "product_id"]
    top_k = top_per_group(
        top_per_group(scored, partition_cols, order_by, k) if hot_keys else scored,
        ["basket"],
        order_by,
        k,
    )
    return top_k.select(
        col("basket").alias("customer_id"), "position", "product_id", "score"
    )


def count_recommendation_hits(
    recommendations: DataFrame, sales: DataFrame, cutoff: date = CUTOFF
) -> dict[str, int]:
    """Count all recommendations and the hits: those the customer purchased on or after `cutoff`."""
    join_keys = ["customer_id", "product_id"]
    holdout = (
        sales_between(sales, start=cutoff)
        .select(*join_keys, lit(True).alias("hit"))
        .distinct()
    )
    counts = recommendations.join(holdout, join_keys, "left").agg(
        count(lit(1)).alias("offers"), count("hit").alias("hits")
    )
    return counts.first().asDict()


def tune_min_excess(
    sales: DataFrame,
    split_date: date,
    cutoff: date = CUTOFF,
    thresholds: Sequence[float] = (0.02, 0.05, 0.1, 0.2),
) -> float:
    """Return the threshold with the most hits in [`split_date`, `cutoff`) when trained on earlier sales."""
    history = materialize(sales_between(sales, end=cutoff))

    def count_hits(threshold: float) -> int:
        return count_recommendation_hits(
            recommend(history, split_date, min_excess=threshold), history, split_date
        )["hits"]

    return max(thresholds, key=count_hits)


def _candidate_struct(product_id: Column, share: Column, excess: Column) -> Column:
    """Build a candidate struct with one score contribution. A null `share` marks an already purchased product."""
    return struct(
        product_id.alias("product_id"),
        share.cast("double").alias("share"),
        excess.alias("excess"),
    )


def _as_singleton_candidates(df: DataFrame, share: Column) -> DataFrame:
    return df.select(
        "basket", lit(0), array(_candidate_struct(col("product_id"), share, lit(0.0)))
    )


def _neighbour_chunk_id() -> Column:
    """Assign a product's neighbours to chunks of bounded size, each of which is shuffled as one row."""
    return floor(
        row_number().over(Window.partitionBy("product_id").orderBy("neighbour_id"))
        / NEIGHBOURS_PER_ROW
    )


def _find_neighbours(
    purchases: DataFrame, num_customers: int, min_excess: float
) -> DataFrame:
    """Return each product's neighbours and their `excess` share among its buyers."""

    def build_directed_pair(source: str, target: str) -> Column:
        expected_shared = (
            col(f"baskets_{target}") / num_customers * col(f"baskets_{source}")
        )
        return struct(
            col(f"product_{source}").alias("product_id"),
            col(f"product_{target}").alias("neighbour_id"),
            (
                (col("shared") - expected_shared)
                / (col(f"baskets_{source}") + SHRINKAGE)
            ).alias("excess"),
        )

    directed_pairs = inline(
        array(build_directed_pair("a", "b"), build_directed_pair("b", "a"))
    )
    return (
        count_shared_baskets(purchases, MIN_SHARED_BUYERS)
        .select(directed_pairs)
        .filter(col("excess") >= min_excess)
    )


def _get_popular_candidates(
    customers: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return enough of the most popular products per customer to leave `k` after excluding their purchases."""
    ranked = running_totals(
        popularity, [], [desc("share"), "product_id"], {"rank": lit(1)}
    )
    max_rank = col("products") + k
    # Explode ranks in two stages, so a customer who bought most of the catalogue is distributed across tasks.
    customer_ranks = (
        customers.withColumn(
            "from", explode(sequence(lit(1), max_rank, lit(RANKS_PER_ROW)))
        )
        .repartition(shuffle_partitions(customers.sparkSession), "basket", "from")
        .withColumn("until", least(col("from") + RANKS_PER_ROW - 1, max_rank))
        .withColumn("running_rank", explode(sequence("from", "until")))
    )
    top_products = ranked.filter(
        col("running_rank") <= customers.agg(F.max(max_rank)).first()[0]
    )
    products_by_rank = materialize(
        top_products.select("running_rank", "product_id", "share")
    )
    return lookup(customer_ranks, products_by_rank, "running_rank").select(
        "basket", "product_id", "share"
    )
