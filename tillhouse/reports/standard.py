"""The ten standard reports.

Reports that group by name use exact matching, so different ids with the same name are aggregated together.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    ifnull,
    lag,
    lit,
    quarter,
    to_date,
    trunc,
    when,
)
from pyspark.sql.types import DecimalType

from tillhouse.affinity.baskets import build_customer_baskets
from tillhouse.affinity.companions import top_pairs
from tillhouse.functions.calendar import (
    day_type,
    half_year,
    month_label,
    season,
    year_label,
)
from tillhouse.functions.money import percent_change, revenue_sum, rounded_ratio
from tillhouse.model.star import (
    Star,
    product_revenue,
    product_sales,
    sales_between,
    supplier_revenue,
    with_product,
)
from tillhouse.operators.joins import materialized_lookup
from tillhouse.sources.scratch import materialize

REPORT_YEAR = 2019
TOP_K = 5
SPIKE_FACTOR = 2
QUARTERLY_VIEW = "store_quarterly_sales"
QUARTER_KEYS = ("store_name", "year", "quarter")
NAME_HIERARCHY = ("store_name", "supplier_name", "product_name")


def top_products(star: Star, k: int = TOP_K) -> DataFrame:
    """Return the top `k` combinations of month, day type and product by revenue, across all years."""
    return (
        day_type_revenue(star.sales)
        .orderBy(desc("revenue"), "month", "day_type", "product_id")
        .limit(k)
    )


def quarterly_growth(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Return each store's quarterly revenue in `year` and its percent growth over the previous quarter with sales.

    Growth is null for a store's first quarter of the year, and after a quarter with zero revenue.
    """
    revenue = (
        sales_between(star.sales, date(year, 1, 1), date(year + 1, 1, 1))
        .groupBy("store_id", quarter("order_date").alias("quarter"))
        .agg(revenue_sum().alias("total_revenue"))
        .withColumn(
            "previous",
            lag("total_revenue").over(
                Window.partitionBy("store_id").orderBy("quarter")
            ),
        )
    )
    return revenue.withColumn(
        "growth_rate", percent_change(col("total_revenue"), col("previous"))
    ).drop("previous")


def supplier_contribution(star: Star) -> DataFrame:
    """Return revenue by store, supplier and product name. The product name is used as the category."""
    return (
        product_revenue(star)
        .groupBy(
            "store_name", "supplier_name", col("product_name").alias("product_category")
        )
        .agg(revenue_sum("revenue").alias("total_contribution"))
        .orderBy("store_name", desc("total_contribution"))
    )


def seasonal_sales(star: Star) -> DataFrame:
    """Return revenue by season and product name, aggregated across all years."""
    revenue = star.sales.groupBy(
        "product_id", season("order_date").alias("season")
    ).agg(revenue_sum().alias("revenue"))
    return (
        with_product(revenue, star, "product_name")
        .groupBy("season", "product_name")
        .agg(revenue_sum("revenue").alias("total_sales"))
        .orderBy("season", desc("total_sales"))
    )


def monthly_volatility(star: Star) -> DataFrame:
    """Return the signed percent change in revenue from the previous month with sales, per store and supplier.

    The change is 0 for the first month, and after a month with zero revenue.
    """
    month_window = Window.partitionBy("store_name", "supplier_name").orderBy("month")
    volatility = ifnull(
        percent_change(col("revenue"), col("previous"), places=4), lit(0)
    )
    return (
        supplier_revenue(star, month=month_label("order_date"))
        .groupBy("store_name", "supplier_name", "month")
        .agg(revenue_sum("revenue").alias("revenue"))
        .withColumn("previous", lag("revenue").over(month_window))
        .select("store_name", "supplier_name", "month", volatility.alias("volatility"))
        .orderBy("store_name", "month", "supplier_name")
    )


def product_affinity(star: Star, k: int = TOP_K) -> DataFrame:
    """Return the `k` product pairs most often bought by the same customer.

    Every pair of a customer's sales counts, regardless of the time between them.
    """
    return top_pairs(build_customer_baskets(star.sales), k)


def yearly_rollup(star: Star) -> DataFrame:
    """Return revenue by year, store, supplier and product, with each subtotal sorted before its detail rows.

    Rolled-up names are labeled 'Total', and the grand total has a null year. Labels are applied after sorting, so an
    entity actually named 'Total' keeps its own row and sort position.
    """
    return (
        product_revenue(star, year=F.year("order_date"))
        .rollup("year", *NAME_HIERARCHY)
        .agg(revenue_sum("revenue").alias("total_revenue"))
        .orderBy("year", *NAME_HIERARCHY)
        .withColumns({name: coalesce(name, lit("Total")) for name in NAME_HIERARCHY})
    )


def half_year_sales(star: Star) -> DataFrame:
    """Return revenue and units by product name and half-year, aggregated across all years."""
    totals = star.sales.groupBy(
        "product_id", half_year("order_date").alias("half_year")
    ).agg(revenue_sum().alias("revenue"), F.sum("quantity").alias("units"))
    return (
        with_product(totals, star, "product_name")
        .groupBy("product_name", "half_year")
        .agg(
            revenue_sum("revenue").alias("total_revenue"),
            F.sum("units").alias("total_quantity"),
        )
        .orderBy("product_name", "half_year")
    )


def revenue_spikes(
    star: Star, factor: int = SPIKE_FACTOR, weighted: bool = True
) -> DataFrame:
    """Label each daily product total 'Outlier' if it exceeds `factor` times the product's average sale, else 'Normal'.

    By default, daily revenue is weighted by the daily order count, matching the report's original definition.
    `weighted=False` uses actual daily totals. Products are combined only if both name and average sale match.
    """
    sales = product_sales(star.sales)
    averages = materialize(_mean_sales(sales, star))
    daily_total = revenue_sum() * count(lit(1)) if weighted else revenue_sum()
    daily_sales = sales.groupBy(
        "product_id", to_date("order_date").alias("sale_date")
    ).agg(daily_total.alias("total_sale"))
    enriched = materialized_lookup(daily_sales, averages, "product_id")
    group_keys = ["product_name", "sale_date", "avg_sale"]
    merged = enriched.filter("merges").groupBy(*group_keys).agg(F.sum("total_sale"))
    return (
        enriched.filter(~col("merges"))
        .select(*group_keys, "total_sale")
        .union(merged)
        .withColumn("total_sale", col("total_sale").cast("decimal(30,2)"))
        .withColumn(
            "is_spike",
            coalesce(col("total_sale") > factor * col("avg_sale"), lit(False)),
        )
        .orderBy("sale_date", desc("is_spike"), "product_name")
        .select(
            *group_keys,
            "total_sale",
            when(col("is_spike"), "Outlier").otherwise("Normal").alias("spike_status")
        )
    )


def store_quarterly_sales(star: Star) -> DataFrame:
    """Return revenue by store name, year and quarter."""
    return (
        quarterly_store_totals(star.sales, star.stores)
        .drop("order_count")
        .orderBy(*QUARTER_KEYS)
    )


def day_type_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue by month (as a string), day type (weekday or weekend) and product."""
    keys = [
        trunc("order_date", "month").alias("month"),
        day_type("order_date").alias("day_type"),
        "product_id",
    ]
    return (
        sales.groupBy(*keys)
        .agg(revenue_sum().alias("revenue"))
        .withColumn("month", month_label("month"))
    )


def quarterly_store_totals(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return order count and revenue by store name, year (as a string) and quarter, excluding sales with no store."""
    return (
        sales.groupBy("store_id", trunc("order_date", "quarter").alias("first_day"))
        .agg(count(lit(1)).alias("order_count"), revenue_sum().alias("revenue"))
        .join(stores, "store_id")
        .groupBy(
            "store_name",
            year_label("first_day").alias("year"),
            quarter("first_day").alias("quarter"),
        )
        .agg(
            F.sum("order_count").alias("order_count"),
            revenue_sum("revenue").alias("total_sales"),
        )
    )


def _mean_sales(sales: DataFrame, star: Star) -> DataFrame:
    """Return each sold product's name and `avg_sale`, with `merges` set if another product shares both values."""
    avg_sale = rounded_ratio(col("revenue"), col("orders"), DecimalType(14, 6))
    totals = sales.groupBy("product_id").agg(
        revenue_sum().alias("revenue"), count(lit(1)).alias("orders")
    )
    averages = with_product(
        totals.select("product_id", avg_sale.alias("avg_sale")), star, "product_name"
    )
    return averages.withColumn(
        "merges", count(lit(1)).over(Window.partitionBy("product_name", "avg_sale")) > 1
    )
