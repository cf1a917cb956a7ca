"""Exact top-k product pairs, overall and per product.

A pair's frequency is the dot product of the two products' per-basket sales counts.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.affinity.baskets import (
    MAX_NARROW_SIZE,
    Baskets,
    explode_partners_by_product,
    generate_narrow_pairs,
    pair_keys,
    split_by_size,
    generate_wide_pairs,
    with_basket_contents,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_per_group
from tillhouse.sources.scratch import materialize

LEADER_COUNT = 32
DEPTH_GROWTH_FACTOR = 8
# Weights are floating-point sums. This margin prevents rounding errors from pruning a valid candidate.
ROUNDING_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class Leaders:
    """The top products by weight, defined as the sum of a product's squared per-basket sales counts.

    By the Cauchy-Schwarz inequality, a pair's squared frequency is at most the product of its two weights.
    """

    product_ids: list[int]
    top_weight: float
    next_weight: float

    @classmethod
    def of(cls, weights: DataFrame, count: int = LEADER_COUNT) -> "Leaders":
        """Select the top `count` products by weight, recording the highest weight and the highest excluded weight."""
        ranked = weights.orderBy(desc("weight"), "product_id").take(count + 1)
        return cls(
            [row.product_id for row in ranked[:count]],
            ranked[0].weight if ranked else 0.0,
            ranked[count].weight if len(ranked) > count else 0.0,
        )


def compute_product_weights(basket_items: DataFrame) -> DataFrame:
    """Compute each product's `weight`: the sum of its squared per-basket sales counts."""
    return basket_items.groupBy("product_id").agg(
        F.sum(F.pow("sales", 2)).alias("weight")
    )


def can_reach_frequency(
    weight: Column | float, top_weight: float, frequency: int
) -> Column | bool:
    """Check whether the Cauchy-Schwarz bound allows a product with `weight` to be in a pair with `frequency`."""
    return weight * top_weight * ROUNDING_MARGIN >= float(frequency) ** 2


def compute_pair_frequencies(basket_items: DataFrame) -> DataFrame:
    """Compute the frequency of each pair (product_a < product_b). Baskets must be of bounded size."""
    return (
        generate_narrow_pairs(basket_items)
        .groupBy(*pair_keys())
        .agg(F.sum(_joint_sales()).alias("frequency"))
    )


def select_top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top `k` pairs by descending frequency, breaking ties by ascending product ids."""
    return pairs.orderBy(desc("frequency"), "product_a", "product_b").limit(k)


def get_top_k_threshold(top_k_pairs: DataFrame, k: int) -> int:
    """Return the minimum frequency at which another pair could enter the current top `k`."""
    frequencies = [row.frequency for row in top_k_pairs.take(k)]
    return min(frequencies) if len(frequencies) == k else 1


def top_pairs(
    basket_items: DataFrame, k: int, leader_count: int = LEADER_COUNT
) -> DataFrame:
    """Return the `k` most frequent pairs overall.

    Pairs among the highest-weight products are counted first. Their frequencies set a threshold that usually prunes
    all other products by weight. Any remaining candidates, including leaders, go through `top_companions`.
    """
    basket_items = materialize(basket_items)
    weights = compute_product_weights(basket_items)
    leaders = Leaders.of(weights, leader_count)
    leader_pairs = materialize(
        select_top_k_pairs(
            compute_pair_frequencies(
                basket_items.filter(col("product_id").isin(leaders.product_ids))
            ),
            k,
        )
    )
    threshold = get_top_k_threshold(leader_pairs, k)
    if not can_reach_frequency(leaders.next_weight, leaders.top_weight, threshold):
        return select_top_k_pairs(leader_pairs, k)

    candidates = weights.filter(
        can_reach_frequency(col("weight"), leaders.top_weight, threshold)
    )
    companions = top_companions(
        materialize(lookup(basket_items, candidates, "product_id", "left_semi")), k
    )
    # A pair in the overall top k is also in the top k of the product with the smaller id.
    pairs = companions.select(
        col("product_id").alias("product_a"),
        col("companion_id").alias("product_b"),
        "frequency",
    )
    return select_top_k_pairs(pairs.filter(col("product_a") < col("product_b")), k)


def top_companions(
    basket_items: DataFrame, k: int, max_narrow_size: int = MAX_NARROW_SIZE
) -> DataFrame:
    """Return each product's `k` most frequent companions, ranked in `position`, breaking ties by ascending id.

    `basket_items` is scanned several times, so it should be materialized.
    """
    baskets = split_by_size(basket_items, max_narrow_size)
    narrow_pairs = _rank_narrow_companions(baskets, basket_items, k)
    if baskets.wide is None:
        return narrow_pairs

    narrow_pairs, pending_items, depth, resolved = (
        materialize(narrow_pairs.drop("position")),
        baskets.wide,
        2 * k + 1,
        [],
    )
    while True:
        search = _WideBasketSearch(narrow_pairs, baskets.wide, k, depth)
        ranked, truncated = search.run(pending_items)
        unresolved = materialize(search.unsettled(ranked, truncated))
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved, ranked)
        resolved.append(ranked.join(unresolved, "product_id", "left_anti"))
        narrow_pairs, pending_items = (
            materialize(df.join(unresolved, "product_id"))
            for df in (narrow_pairs, pending_items)
        )
        depth *= DEPTH_GROWTH_FACTOR


class _WideBasketSearch:
    """Ranks companions by scanning each product's wide baskets, in descending sales order, to a limited depth.

    Every candidate found gets its exact frequency. An unseen companion co-occurs with the product only in the
    unscanned tails of truncated baskets. If only one basket was truncated, its top items outrank its tail, so the
    ranking is exact. If several were, `unsettled` checks whether their combined tails could change the top k (the
    threshold algorithm of Fagin, Lotem and Naor, 2001). A basket is scanned in full when looking up its candidates
    would cost as much.
    """

    def __init__(
        self, narrow_pairs: DataFrame, wide_items: DataFrame, k: int, depth: int
    ):
        self._ordinary = narrow_pairs
        self._wide = wide_items
        self._k = k
        self._depth = depth
        self._heads = materialize(
            top_per_group(wide_items, ["basket"], [desc("sales"), "product_id"], depth)
        )

    def run(self, pending_items: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return rankings for the products in the wide rows `pending_items`, and the rows whose scan was truncated."""
        size_rank = row_number().over(
            Window.partitionBy("product_id").orderBy(desc("size"), "basket")
        )
        should_truncate = (col("place") == 1) | (
            col("place") <= col("size") / (2 * self._depth)
        )
        truncated = materialize(
            pending_items.withColumn("place", size_rank).filter(should_truncate)
        )
        full_scan_pairs = generate_wide_pairs(
            pending_items.join(truncated, ["basket", "product_id"], "left_anti"),
            self._wide,
        ).select(
            inline(array(_directed_pair("a.product_id", "b.product_id"))),
            _joint_sales().alias("frequency"),
        )
        top_items = self._heads.select(
            "basket", col("product_id").alias("companion_id")
        )
        top_item_pairs = lookup(truncated, top_items, "basket")
        candidates = materialize(
            _sum_frequencies(
                self._ordinary.union(full_scan_pairs)
                .union(top_item_pairs.select("product_id", "companion_id", lit(0)))
                .filter(col("product_id") != col("companion_id"))
            )
        )
        companion_sales = self._wide.select(
            "basket",
            col("product_id").alias("companion_id"),
            col("sales").alias("theirs"),
        )
        remaining_frequencies = (
            lookup(
                candidates,
                truncated.select("product_id", "basket", "sales"),
                "product_id",
            )
            .join(companion_sales, ["basket", "companion_id"])
            .select("product_id", "companion_id", col("sales") * col("theirs"))
        )
        return (
            materialize(
                _rank_companions(
                    _sum_frequencies(candidates.union(remaining_frequencies)), self._k
                )
            ),
            truncated,
        )

    def unsettled(self, ranked: DataFrame, truncated: DataFrame) -> DataFrame:
        """Return the products for which an unseen companion could still enter the top k."""
        cutoff_items = self._heads.filter(col("position") == self._depth)
        tail_bounds = cutoff_items.select(
            "basket", col("sales").alias("tail"), col("product_id").alias("last_read")
        )
        upper_bound = F.sum(col("sales") * col("tail")).alias("bound")
        bounds = (
            lookup(truncated, tail_bounds, "basket", "left")
            .groupBy("product_id")
            .agg(
                upper_bound,
                F.max("last_read").alias("last_read"),
                F.count(lit(1)).alias("skips"),
            )
        )
        kth_companions = ranked.filter(col("position") == self._k)
        # Items with equal sales are scanned in id order, so an unseen companion at the bound has an id above last_read.
        can_win_tie = (col("bound") == col("frequency")) & (
            col("last_read") < col("companion_id")
        )
        is_unresolved = (col("skips") > 1) & (
            (col("bound") > coalesce("frequency", lit(0))) | can_win_tie
        )
        return (
            bounds.join(kth_companions, "product_id", "left")
            .filter(is_unresolved)
            .select("product_id")
        )


def _joint_sales() -> Column:
    return col("a.sales") * col("b.sales")


def _directed_pair(product_col: str, companion_col: str) -> Column:
    return struct(
        col(product_col).alias("product_id"), col(companion_col).alias("companion_id")
    )


def _rank_narrow_companions(
    baskets: Baskets, basket_items: DataFrame, k: int
) -> DataFrame:
    """Sum and rank companion frequencies from narrow baskets within each product's partition.

    A pair that cannot share a wide basket already has its final frequency, so only the top `k` per product are kept.
    Every other pair is ranked in its own group so that it is never filtered out.
    """
    # Contents are sorted by these columns. The id comes last, so that the others form runs that compress well.
    partner_aliases, open_pair_cols = {
        "sales": "their_sales",
        "product_id": "companion_id",
    }, {}
    if baskets.wide is not None:
        partner_aliases = {"in_wide": "their_in_wide", **partner_aliases}
        open_pair_cols["open_pair"] = when(
            least("in_wide", "their_in_wide") > 0, col("companion_id")
        )
    partners = struct(
        *(col("contents")[field].alias(name) for field, name in partner_aliases.items())
    ).alias("partners")
    partner_lists = with_basket_contents(
        baskets.ordinary, list(partner_aliases), 2 * baskets.pairs
    ).select(*partner_aliases, partners)

    def aggregate_and_rank(cooccurrences: DataFrame) -> DataFrame:
        pairs = cooccurrences.filter(
            col("product_id") != col("companion_id")
        ).withColumns(open_pair_cols)
        frequency = F.sum(col("sales") * col("their_sales")).alias("frequency")
        return _rank_companions(
            pairs.groupBy("product_id", "companion_id", *open_pair_cols).agg(frequency),
            k,
            *open_pair_cols
        )

    return reduce(
        DataFrame.union,
        map(
            aggregate_and_rank,
            explode_partners_by_product(partner_lists, 2 * baskets.pairs, basket_items),
        ),
    )


def _sum_frequencies(partial_frequencies: DataFrame) -> DataFrame:
    return partial_frequencies.groupBy("product_id", "companion_id").agg(
        F.sum("frequency").alias("frequency")
    )


def _rank_companions(frequencies: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    ranked = top_per_group(
        frequencies, ["product_id", *extra_keys], [desc("frequency"), "companion_id"], k
    )
    return ranked.select("product_id", "position", "companion_id", "frequency")
