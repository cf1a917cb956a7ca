"""Basket construction and product pair generation.

A basket is a set of products treated as bought together, either per customer or per customer and day. Baskets are
represented as rows of `basket`, `product_id` and `sales`; only those of bounded size are collected into arrays.

A narrow basket has at most `MAX_NARROW_SIZE` products, so pair generation is linear in the input size. A wide basket,
such as a wholesaler's, may contain most of the catalogue. `overlap` and `companions` avoid generating all pairs for
wide baskets: they use exact bounds to prune to a few candidate pairs, then look up each candidate's remaining count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import (
    count_occurrences,
    find_hot_keys,
    estimate_partitions,
)
from tillhouse.sources.scratch import materialize

MAX_NARROW_SIZE = 512


@dataclass(frozen=True)
class Baskets:
    """Basket rows split into narrow (`ordinary`) and `wide`. `wide` is None if there are no wide baskets.

    Otherwise, wide rows include their basket's `size`, and all rows include `in_wide`: the number of wide baskets
    containing the product. `pairs` is the total number of product pairs in the narrow baskets.
    """

    ordinary: DataFrame
    wide: DataFrame | None
    pairs: int


def build_customer_baskets(sales: DataFrame) -> DataFrame:
    """Build one basket per customer, with the all-time sales count for each product."""
    return _count_sales(sales, col("customer_id"))


def materialize_customer_baskets(sales: DataFrame) -> DataFrame:
    """Materialize the rows of `build_customer_baskets` using bounded partitions. Scans `sales` several times."""
    purchases = sales.select(col("customer_id").alias("basket"), "product_id").dropna()
    return materialize(
        count_occurrences(purchases, "basket").withColumnRenamed("count", "sales")
    )


def build_daily_baskets(sales: DataFrame) -> DataFrame:
    """Build one basket per customer and calendar day."""
    return _count_sales(
        sales, struct("customer_id", to_date("order_date").alias("day"))
    )


def split_by_size(rows: DataFrame, max_narrow_size: int = MAX_NARROW_SIZE) -> Baskets:
    """Split baskets into narrow and wide. `rows` is scanned several times, so it should be materialized."""
    sizes = materialize(rows.groupBy("basket").agg(count(lit(1)).alias("size")))
    size = col("size")
    directed_pair_count, max_size = sizes.agg(
        F.sum(when(size <= max_narrow_size, size * (size - 1))), F.max(size)
    ).first()
    pair_count = (directed_pair_count or 0) // 2
    wide_sizes = sizes.filter(size > max_narrow_size)
    if (max_size or 0) <= max_narrow_size:
        return Baskets(rows, None, pair_count)
    wide_rows = lookup(rows, wide_sizes, "basket")
    wide_counts = materialize(
        wide_rows.groupBy("product_id").agg(count(lit(1)).alias("in_wide"))
    )
    narrow_rows = lookup(
        lookup(rows, wide_sizes, "basket", "left_anti"),
        wide_counts,
        "product_id",
        "left",
        keys_from=rows,
    )
    wide_rows = materialize(
        lookup(wide_rows, wide_counts, "product_id", keys_from=rows)
    )
    return Baskets(narrow_rows.fillna(0, "in_wide"), wide_rows, pair_count)


def with_basket_contents(
    rows: DataFrame, columns: Sequence[str], pairs: int
) -> DataFrame:
    """Return `columns` of each narrow basket row, with the basket's sorted `contents` and the row's index, `place`."""
    contents = sort_array(collect_list(struct(*columns))).alias("contents")
    baskets = (
        rows.repartition(estimate_partitions(rows.sparkSession, pairs), "basket")
        .groupBy("basket")
        .agg(contents)
    )
    exploded = baskets.select("contents", posexplode("contents").alias("place", "own"))
    return exploded.select("own.*", "contents", "place")


def explode_partners_by_product(
    partner_lists: DataFrame, pairs: int, keys_from: DataFrame
) -> list[DataFrame]:
    """Explode each product's `partners`, a struct of equal-length arrays, into one row per partner.

    Rows are repartitioned by product_id before exploding, so grouping by product and partner needs no further shuffle.
    Hot products are exploded without repartitioning, to avoid skew, and returned as a second DataFrame.
    """
    hot_keys = find_hot_keys(keys_from, ["product_id"])
    regular, *skewed = hot_keys.split(partner_lists) if hot_keys else [partner_lists]
    repartitioned = regular.repartition(
        estimate_partitions(partner_lists.sparkSession, pairs), "product_id"
    )
    arrays = [
        col("partners")[name].alias(name)
        for name in partner_lists.schema["partners"].dataType.names
    ]
    return [
        df.select("*", inline(arrays_zip(*arrays))).drop("partners")
        for df in (repartitioned, *skewed)
    ]


def generate_narrow_pairs(rows: DataFrame) -> DataFrame:
    """Self-join baskets of bounded size into pairs of row structs `a` and `b`, with the smaller product id in `a`."""
    pairs = _as_join_side(rows, "a").join(
        _as_join_side(rows, "b").hint("merge"), "basket"
    )
    return pairs.filter(col("a.product_id") < col("b.product_id"))


def generate_wide_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join selected rows of wide baskets into pairs, with `a` from `left` and `b` from `right`.

    Salts the join to spread each basket across tasks: `right` is hashed into chunks and `left` is replicated per chunk.
    """
    all_salts = explode(sequence(lit(0), ceil(col("a.size") / MAX_NARROW_SIZE) - 1))
    salt = pmod(xxhash64("b.product_id"), ceil(col("b.size") / MAX_NARROW_SIZE))
    replicated = _as_join_side(left, "a").withColumn("chunk", all_salts)
    return replicated.join(
        _as_join_side(right, "b").withColumn("chunk", salt).hint("merge"),
        ["basket", "chunk"],
    )


def pair_keys() -> list[Column]:
    """Return the product ids of `a` and `b`, aliased as product_a and product_b."""
    return [
        col("a.product_id").alias("product_a"),
        col("b.product_id").alias("product_b"),
    ]


def wide_at_most() -> Column:
    """Return an upper bound on the number of wide baskets shared by `a` and `b`."""
    return least("a.in_wide", "b.in_wide").alias("wide_at_most")


def _count_sales(sales: DataFrame, basket_key: Column) -> DataFrame:
    valid_sales = sales.filter(isnotnull("customer_id") & isnotnull("product_id"))
    return valid_sales.groupBy(basket_key.alias("basket"), "product_id").agg(
        count(lit(1)).alias("sales")
    )


def _as_join_side(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(
        "basket",
        struct(*(column for column in rows.columns if column != "basket")).alias(name),
    )
