"""Product performance reports: rankings, seasonality, half-year comparisons and ABC classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, lit, when, year

from tillhouse.functions.calendar import SEASONS, half_year, season
from tillhouse.functions.money import coalesce_to_zero, percent_change, revenue_sum
from tillhouse.model.star import Star, product_sales
from tillhouse.operators.ranking import running_totals, top_per_group
from tillhouse.reports.standard import TOP_K, day_type_revenue
from tillhouse.schemas import REVENUE

# Thresholds in percent of total revenue. A product gets the first class whose threshold exceeds the cumulative share
# of all higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def monthly_top_products(star: Star, k: int = TOP_K) -> DataFrame:
    """Return the top `k` products by revenue for each month and day type (weekday or weekend)."""
    revenue = day_type_revenue(product_sales(star.sales))
    ranked = top_per_group(
        revenue, ["month", "day_type"], [desc("revenue"), "product_id"], k
    )
    return ranked.select("month", "day_type", "position", "product_id", "revenue")


def season_profiles(star: Star) -> DataFrame:
    """Return each product's revenue per season and its peak among seasons with sales. Unsold products are included."""
    by_product = product_sales(star.sales).groupBy("product_id")
    seasonal_revenue = by_product.agg(
        *(
            revenue_sum(when(season("order_date") == name, col("total_sale"))).alias(
                name
            )
            for name in SEASONS
        )
    )
    peak_season = coalesce(
        *(when(col(name) == greatest(*SEASONS), name) for name in SEASONS)
    )
    return star.products.join(seasonal_revenue, "product_id", "left").select(
        "product_id",
        *(coalesce_to_zero(name).alias(name.lower()) for name in SEASONS),
        peak_season.alias("peak_season"),
    )


def half_year_change(star: Star) -> DataFrame:
    """Return H1, H2 and full-year revenue and units per product and year, with the H1 to H2 percent revenue change."""
    periods = {
        "h1": half_year("order_date") == "H1",
        "h2": half_year("order_date") == "H2",
        "year": lit(True),
    }
    amount = col("total_sale")
    units = col("quantity")
    return (
        product_sales(star.sales)
        .groupBy("product_id", year("order_date").alias("year"))
        .agg(
            *(
                coalesce_to_zero(F.sum(when(in_period, amount))).alias(
                    f"{period}_revenue"
                )
                for period, in_period in periods.items()
            ),
            *(
                F.sum(when(in_period, units).otherwise(0)).alias(f"{period}_quantity")
                for period, in_period in periods.items()
            ),
        )
        .withColumn("change_pct", percent_change(col("h2_revenue"), col("h1_revenue")))
    )


def revenue_classes(star: Star) -> DataFrame:
    """Rank all products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = (
        product_sales(star.sales)
        .groupBy("product_id")
        .agg(revenue_sum().alias("revenue"))
    )
    measures = {"products": lit(1), "revenue": col("revenue")}
    ranked = running_totals(
        revenue.filter(col("revenue") > 0),
        [],
        [desc("revenue"), "product_id"],
        measures,
    )

    cumulative = col("running_revenue").cast(REVENUE)
    total = col("total_revenue").cast(REVENUE)
    preceding_revenue = cumulative - col("revenue")
    classes = (
        when(preceding_revenue * 100 < total * threshold, name)
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    )
    return ranked.select(
        "product_id",
        "revenue",
        col("running_products").alias("position"),
        cumulative.alias("cumulative_revenue"),
        coalesce(*classes, lit(DEFAULT_ABC_CLASS)).alias("revenue_class"),
    )
