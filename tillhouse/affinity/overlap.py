"""Exact co-occurrence counts for product pairs that share a minimum number of baskets."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
    size,
    struct,
)

from tillhouse.affinity.baskets import (
    MAX_NARROW_SIZE,
    Baskets,
    explode_partners_by_product,
    pair_keys,
    split_by_size,
    wide_at_most,
    generate_wide_pairs,
    with_basket_contents,
)
from tillhouse.operators.joins import lookup, materialized_lookup
from tillhouse.sources.scratch import materialize

PAIR_COLUMNS = ("product_a", "product_b", "baskets_a", "baskets_b")


def count_shared_baskets(
    rows: DataFrame,
    min_shared: int,
    min_similarity: Fraction = Fraction(0),
    min_baskets: int = 1,
    max_narrow_size: int = MAX_NARROW_SIZE,
) -> DataFrame:
    """Return pairs product_a < product_b with basket counts for each (baskets_a, baskets_b) and for both (`shared`).

    A pair must share at least `min_shared` baskets and have a Jaccard similarity of at least `min_similarity`, with
    each product in at least `min_baskets` baskets. `rows` is read several times, so it should be materialized.

    Three exact filters prune the candidates. Infrequent products are dropped first. Products with very different
    frequencies cannot be similar. A product that must share n baskets, by count or by similarity, skips its n - 1
    widest ones, since any qualifying pair also co-occurs in another (prefix filtering; Chaudhuri et al., ICDE 2006).
    """
    frequencies = rows.groupBy("product_id").agg(count(lit(1)).alias("baskets"))
    frequent = materialize(
        frequencies.filter(col("baskets") >= max(min_shared, min_baskets))
    )
    basket_items = materialize(
        lookup(rows.select("basket", "product_id"), frequent, "product_id")
    )
    baskets = split_by_size(basket_items, max_narrow_size)

    partners = frequent.select(
        col("product_id").alias("partner_id"), col("baskets").alias("partner_baskets")
    )
    pair_counts = _count_narrow_overlaps(
        baskets, basket_items, min_shared, min_similarity
    )
    pair_counts = _canonicalize_pairs(
        materialized_lookup(pair_counts, partners, "partner_id")
    )
    if baskets.wide is None:
        pair_counts = pair_counts.drop("wide_at_most")
    else:
        # Each wide basket has hundreds of rows, so one product's window partition is a small share of the data.
        size_rank = row_number().over(
            Window.partitionBy("product_id").orderBy(desc("size"), "basket")
        )
        can_skip = (col("place") < min_shared) | ~_meets_min_ratio(
            col("place"), min_similarity, col("baskets")
        )
        skipped = materialize(
            baskets.wide.withColumn("place", size_rank).filter(can_skip)
        )
        prefix = baskets.wide.join(skipped, ["basket", "product_id"], "left_anti")
        wide_pairs = generate_wide_pairs(prefix, prefix).filter(
            col("a.product_id") < col("b.product_id")
        )
        partial_counts = pair_counts.unionByName(
            _count(_filter_by_size_ratio(wide_pairs, min_similarity, wide_at_most()))
        )
        totals = partial_counts.groupBy(*PAIR_COLUMNS).agg(
            F.sum("shared").alias("shared"), F.min("wide_at_most").alias("at_most")
        )
        candidates = materialize(
            totals.filter(col("shared") + col("at_most") >= min_shared).drop("at_most")
        )
        pair_counts = _add_skipped_baskets(candidates, skipped, baskets.wide)
    return pair_counts.filter(
        (col("shared") >= min_shared)
        & _meets_min_ratio(col("shared"), min_similarity, basket_union_size())
    )


def basket_union_size() -> Column:
    """Return the number of baskets containing either product, for a row of `count_shared_baskets`."""
    return col("baskets_a") + col("baskets_b") - col("shared")


def _meets_min_ratio(part: Column, min_ratio: Fraction, total: Column) -> Column:
    return part * min_ratio.denominator >= total * min_ratio.numerator


def _count_narrow_overlaps(
    baskets: Baskets, basket_items: DataFrame, min_shared: int, min_similarity: Fraction
) -> DataFrame:
    """Count the narrow baskets `shared` by each candidate pair, keyed by its less frequent product.

    This leaves best sellers with the fewest pairs to count, and the many chance co-occurrences are never shuffled.
    """
    narrow_rows = (
        baskets.ordinary.withColumn("in_wide", lit(0))
        if baskets.wide is None
        else baskets.ordinary
    )
    product_cols = ["baskets", "product_id", "in_wide"]
    later_items = F.slice("contents", col("place") + 2, size("contents"))
    if min_similarity:
        later_items = F.filter(
            later_items,
            lambda item: _meets_min_ratio(
                col("baskets"), min_similarity, item["baskets"]
            ),
        )
    partners = struct(later_items["product_id"].alias("partner_id")).alias("partners")
    with_contents = with_basket_contents(
        narrow_rows, product_cols, baskets.pairs
    ).filter(col("place") + 1 < size("contents"))
    pair_dfs = explode_partners_by_product(
        with_contents.select(*product_cols, partners), baskets.pairs, basket_items
    )
    max_shared = col("shared") + col("in_wide")
    is_candidate = (max_shared >= min_shared) & _meets_min_ratio(
        max_shared, min_similarity, col("baskets")
    )
    return reduce(DataFrame.union, map(_count, pair_dfs)).filter(is_candidate)


def _canonicalize_pairs(counts: DataFrame) -> DataFrame:
    product = struct("product_id", "baskets")
    partner = struct(
        col("partner_id").alias("product_id"), col("partner_baskets").alias("baskets")
    )
    sides = (least(product, partner), greatest(product, partner))
    values = [side[field] for field in ("product_id", "baskets") for side in sides]
    pair_cols = (
        value.alias(name) for value, name in zip(values, PAIR_COLUMNS, strict=True)
    )
    return counts.select(*pair_cols, "shared", col("in_wide").alias("wide_at_most"))


def _filter_by_size_ratio(
    pairs: DataFrame, min_similarity: Fraction, *extra_cols: Column
) -> DataFrame:
    sizes = [col("a.baskets").alias("baskets_a"), col("b.baskets").alias("baskets_b")]
    has_similar_size = _meets_min_ratio(least(*sizes), min_similarity, greatest(*sizes))
    return pairs.filter(has_similar_size).select(*pair_keys(), *sizes, *extra_cols)


def _count(meetings: DataFrame) -> DataFrame:
    return meetings.groupBy(*meetings.columns).agg(count(lit(1)).alias("shared"))


def _add_skipped_baskets(
    candidates: DataFrame, skipped: DataFrame, wide_rows: DataFrame
) -> DataFrame:
    """Add to each pair's count the shared baskets that prefix filtering skipped for either product."""

    def find_skipped_overlaps(product_col: str, partner_col: str) -> DataFrame:
        probes = lookup(
            candidates,
            skipped.select(col("product_id").alias(product_col), "basket"),
            product_col,
        )
        partner_baskets = wide_rows.select(
            col("product_id").alias(partner_col), "basket"
        )
        return probes.join(
            partner_baskets, [partner_col, "basket"], "left_semi"
        ).select(*PAIR_COLUMNS, "basket")

    overlaps = find_skipped_overlaps("product_a", "product_b").union(
        find_skipped_overlaps("product_b", "product_a")
    )
    # Deduplicate: a basket skipped for both products appears twice.
    total = F.sum("shared") + size(collect_set("basket"))
    return (
        candidates.unionByName(overlaps, allowMissingColumns=True)
        .groupBy(*PAIR_COLUMNS)
        .agg(total.alias("shared"))
    )
