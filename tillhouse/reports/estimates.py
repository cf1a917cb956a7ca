"""Approximate reports built on mergeable sketches, which keep aggregation state small regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    year,
)

from tillhouse.model.star import Star
from tillhouse.operators.joins import materialized_lookup
from tillhouse.schemas import MONEY

# HyperLogLog with 2**14 registers has a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyers_rollup(star: Star) -> DataFrame:
    """Return exact order counts and approximate distinct buyers by year, store and supplier, with subtotals.

    Sketches are built once at the finest grain and then merged for the subtotals.
    """
    rollup_keys = ["year", "store_id", "supplier_id"]
    product_suppliers = star.products.filter(isnotnull("supplier_id")).select(
        "product_id", "supplier_id"
    )
    return (
        materialized_lookup(
            star.sales.filter(isnotnull("store_id")), product_suppliers, "product_id"
        )
        .withColumn("year", year("order_date"))
        .groupBy(*rollup_keys)
        .agg(
            count(lit(1)).alias("orders"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
        .rollup(*rollup_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def sale_quantiles(star: Star) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per store and year. Each is an observed value, not interpolated."""
    cents = (col("total_sale") * 100).cast("long")
    estimates = percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY)
    amounts = {
        name: (col("cents")[i].cast("decimal(12)") / 100).cast(MONEY)
        for i, name in enumerate(QUANTILES)
    }
    return (
        star.sales.groupBy("store_id", year("order_date").alias("year"))
        .agg(count(lit(1)).alias("order_count"), estimates.alias("cents"))
        .withColumns(amounts)
        .drop("cents")
    )
