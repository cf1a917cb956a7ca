"""Anomaly detection on daily product revenue.

Daily revenue is modelled as a Poisson number of purchases with exponentially distributed amounts (a Tweedie model with
power 1.5). A customer's orders for a product on one day count as a single purchase, since they are not independent.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    sqrt,
    to_date,
    when,
)

from tillhouse.functions.money import coalesce_to_zero, revenue_sum
from tillhouse.learning.demand import fit_demand
from tillhouse.model.star import product_sales
from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import find_hot_keys, estimate_partitions
from tillhouse.sources.scratch import materialize

PRIOR_ORDERS = 30
# Small-sample correction: a variance estimated from this many orders on other days is doubled.
DISPERSION_PRIOR_ORDERS = 20


def unusual_product_days(sales: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return product days with a revenue 'spike' or 'dip' across the full history, with their expected revenue.

    Expected revenue accounts for weekday, seasonality and trend. `score` is comparable to a z-score, but does not
    over-flag low-volume products, where any sale is many standard deviations above a near-zero mean. Every
    trading day of the chain from a product's first sale onwards is evaluated, whether or not the product sold.
    `sales` is scanned multiple times.
    """
    daily_sales = materialize(_aggregate_product_days(sales))
    product_totals = materialize(
        daily_sales.groupBy("product_id").agg(
            F.min("sale_date").alias("first_day"),
            *(
                F.sum(name).cast("double").alias(f"all_{name}")
                for name in ("orders", "revenue", "squares")
            ),
        )
    )
    demand_model = fit_demand(daily_sales, "product_id", PRIOR_ORDERS)
    # Zero-sales rows are only needed for products where no sales on their peak demand day would count as a dip.
    zero_metrics = dict.fromkeys(["orders", "revenue", "squares"], lit(0))
    peak_demand = product_totals.join(demand_model.peaks(), "product_id").withColumn(
        "expected_orders", col("peak_orders")
    )
    trading_days = demand_model.calendar.agg(collect_list("sale_date")).scalar()
    high_volume_products = materialize(
        peak_demand.withColumns(
            zero_metrics | {"expected_revenue": _expected_revenue()}
        )
        .filter(_deviance_residual() <= -threshold)
        .select("product_id", "first_day")
    )
    days_with_sales = lookup(
        daily_sales,
        high_volume_products.select("product_id"),
        "product_id",
        "left_semi",
    )
    days_without_sales = (
        high_volume_products.select(
            "product_id", "first_day", trading_days.alias("trading_days")
        )
        .select("product_id", "first_day", explode("trading_days").alias("sale_date"))
        .filter(col("sale_date") >= col("first_day"))
        .drop("first_day")
        .join(days_with_sales, ["product_id", "sale_date"], "left_anti")
    )
    product_days = daily_sales.unionByName(
        days_without_sales, allowMissingColumns=True
    ).fillna(0, ["orders", "squares"])
    return (
        demand_model.predict(
            product_days.withColumn("revenue", coalesce_to_zero("revenue"))
        )
        .join(product_totals, "product_id")
        .withColumn("expected_revenue", _expected_revenue())
        .withColumns({"order_count": col("orders"), "score": _deviance_residual()})
        .select(
            "product_id",
            "sale_date",
            "order_count",
            "revenue",
            "expected_revenue",
            "score",
        )
        .filter(F.abs("score") >= threshold)
        .withColumn("direction", when(col("score") > 0, "spike").otherwise("dip"))
    )


def _aggregate_product_days(sales: DataFrame) -> DataFrame:
    """Aggregate order count, revenue and the sum of squared purchase amounts per product and day.

    Both aggregations share one shuffle by product. This also co-locates each product's days, so later per-product
    aggregations are reduced map-side before they shuffle. Hot keys bypass the repartition to avoid skew.
    """

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("product_id", "sale_date", "customer_id")
            .agg(count(lit(1)).alias("orders"), revenue_sum().alias("spent"))
            .groupBy("product_id", "sale_date")
            .agg(
                F.sum("orders").alias("orders"),
                revenue_sum("spent").alias("revenue"),
                F.sum(F.pow("spent", 2)).alias("squares"),
            )
        )

    sale_date = to_date("order_date").alias("sale_date")
    orders = product_sales(sales).select(
        "product_id", sale_date, "customer_id", "total_sale"
    )
    hot_keys = find_hot_keys(orders, ["product_id"])
    unskewed, *skewed = hot_keys.split(orders) if hot_keys else [orders]
    # Size for 4x the rows: each of the two aggregations holds a task's rows twice, as partial and final aggregates.
    repartitioned = unskewed.repartition(
        estimate_partitions(orders.sparkSession, 4 * orders.count()), "product_id"
    )
    return reduce(DataFrame.union, map(aggregate_daily, [repartitioned, *skewed]))


def _expected_revenue() -> Column:
    return col("expected_orders") * col("all_revenue") / col("all_orders")


def _deviance_residual() -> Column:
    """Return the deviance residual, or null if the product's total revenue on other days is not positive.

    Dispersion is a leave-one-out estimate from those other days, so a very large purchase cannot mask its own anomaly.
    """
    orders, revenue, squares = (
        col(f"all_{name}") - col(name) for name in ("orders", "revenue", "squares")
    )
    dispersion = when(
        (orders > 0) & (revenue > 0) & (squares > 0),
        squares / revenue * (1 + DISPERSION_PRIOR_ORDERS / orders),
    )
    sqrt_observed, sqrt_expected = (
        sqrt(greatest(name, lit(0.0))) for name in ("revenue", "expected_revenue")
    )
    return 2 * (sqrt_observed - sqrt_expected) / sqrt(dispersion)
