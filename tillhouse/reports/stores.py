"""Reports on store and supplier performance over time."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    quarter,
    sequence,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    when,
)

from tillhouse.functions.calendar import month_index
from tillhouse.functions.money import (
    coalesce_to_zero,
    percent,
    percent_change,
    revenue_sum,
)
from tillhouse.functions.text import collate_ci_ai
from tillhouse.model.star import Star, product_revenue, sales_between
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.reports.standard import NAME_HIERARCHY, REPORT_YEAR
from tillhouse.schemas import REVENUE
from tillhouse.sources.scratch import materialize

DAYS_PER_WEEK = 7


def store_growth(star: Star) -> DataFrame:
    """Return each store's quarterly revenue with quarter-over-quarter and year-over-year growth.

    Growth is null if the comparison quarter has no sales or zero revenue; there is no fallback to an earlier quarter.
    """
    quarter_window = Window.partitionBy("store_id").orderBy(
        col("year") * 4 + col("quarter")
    )
    lags = {"quarter_growth": 1, "year_growth": 4}
    return (
        star.sales.groupBy("store_id", *_year_and_quarter())
        .agg(revenue_sum().alias("revenue"))
        .withColumns(
            {
                name: F.max("revenue").over(quarter_window.rangeBetween(-n, -n))
                for name, n in lags.items()
            }
        )
        .withColumns({name: percent_change(col("revenue"), col(name)) for name in lags})
    )


def store_daily_trend(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Return daily, rolling 7-day and year-to-date revenue for every store and every day of `year`."""
    year_start = date(year, 1, 1)
    next_year_start = date(year + 1, 1, 1)
    lookback_start = year_start - timedelta(days=DAYS_PER_WEEK - 1)
    date_spine = explode(
        sequence(lit(lookback_start), lit(next_year_start - timedelta(days=1)))
    )
    daily_revenue = (
        sales_between(star.sales, lookback_start, next_year_start)
        .groupBy("store_id", to_date("order_date").alias("sale_date"))
        .agg(revenue_sum().alias("sold"))
    )
    date_window = Window.partitionBy("store_id").orderBy("sale_date")
    in_year = col("sale_date") >= year_start
    return (
        star.stores.select("store_id", date_spine.alias("sale_date"))
        .join(daily_revenue, ["store_id", "sale_date"], "left")
        .select(
            "store_id",
            "sale_date",
            coalesce_to_zero("sold").alias("revenue"),
            coalesce_to_zero(
                F.sum("sold").over(date_window.rowsBetween(1 - DAYS_PER_WEEK, 0))
            ).alias("week_revenue"),
            coalesce_to_zero(F.sum(when(in_year, col("sold"))).over(date_window)).alias(
                "ytd_revenue"
            ),
        )
        .filter(in_year)
    )


def supplier_shares(star: Star) -> DataFrame:
    """Return each supplier's revenue, percent share and rank per store and year. Ties get the same rank.

    Supplier cardinality grows with the data while store cardinality stays nearly constant, so the ranking for each
    store and year is distributed across tasks.
    """
    partition_keys = ["store_id", "year"]
    revenue = materialize(
        product_revenue(star, year=F.year("order_date"))
        .groupBy(*partition_keys, "supplier_id")
        .agg(revenue_sum("revenue").alias("revenue"))
    )
    tie_groups = revenue.groupBy(*partition_keys, "revenue").agg(
        count(lit(1)).alias("tied"), revenue_sum("revenue").alias("earned")
    )
    ranked = running_totals(
        tie_groups,
        partition_keys,
        [desc("revenue")],
        {"tied": col("tied"), "earned": col("earned")},
    )
    return lookup(revenue, ranked, [*partition_keys, "revenue"]).select(
        *revenue.columns,
        percent(col("revenue"), col("total_earned").cast(REVENUE)).alias("share_pct"),
        (col("running_tied") - col("tied") + 1).cast("int").alias("supplier_rank"),
    )


def revenue_variability(star: Star) -> DataFrame:
    """Return the mean, sample standard deviation and coefficient of variation of monthly revenue.

    Statistics are computed per store and supplier, over months with sales only.
    """
    return (
        product_revenue(star, month=month_index("order_date"))
        .groupBy("store_id", "supplier_id", "month")
        .agg(revenue_sum("revenue").alias("revenue"))
        .groupBy("store_id", "supplier_id")
        .agg(
            count("revenue").cast("int").alias("months"),
            (F.sum("revenue").cast("double") / count("revenue")).alias("mean_revenue"),
            stddev_samp("revenue").alias("stddev_revenue"),
        )
        .withColumn("variation", try_divide("stddev_revenue", F.abs("mean_revenue")))
    )


def folded_supplier_contribution(star: Star) -> DataFrame:
    """Return revenue by store, supplier and product name, using case- and accent-insensitive name matching.

    Each group is labeled with the spellings that sort first by code point.
    """
    return (
        product_revenue(star)
        .groupBy(
            *(collate_ci_ai(name).alias(f"folded_{name}") for name in NAME_HIERARCHY)
        )
        .agg(
            *(F.min(name).alias(name) for name in NAME_HIERARCHY),
            revenue_sum("revenue").alias("total_contribution"),
        )
        .select(
            "store_name",
            "supplier_name",
            col("product_name").alias("product_category"),
            "total_contribution",
        )
    )


def quarterly_restatement(star: Star, new_products: DataFrame) -> DataFrame:
    """Return quarterly revenue per store, both as booked and with all historical sales repriced from `new_products`.

    If a product changed stores, its restated revenue is attributed to the new store. Units are summed before the
    join, since the same price applies to every sale of a product.
    """
    amount_type = "decimal(32,2)"
    quarterly_sales = star.sales.groupBy(
        "product_id", "store_id", *_year_and_quarter()
    ).agg(F.sum("total_sale").alias("booked"), F.sum("quantity").alias("units"))
    prices = new_products.select(
        "product_id", "product_price", col("store_id").alias("new_store_id")
    )
    repriced = coalesce(col("units") * col("product_price"), lit(0))

    def build_entry(store_column: str, before: Column, after: Column) -> Column:
        amounts = [
            before.cast(amount_type).alias("was"),
            after.cast(amount_type).alias("now"),
        ]
        return struct(col(store_column).alias("store_id"), *amounts)

    entries = array(
        build_entry("store_id", col("booked"), lit(0)),
        build_entry("new_store_id", lit(0), repriced),
    )
    return (
        quarterly_sales.join(prices, "product_id", "left")
        .select("year", "quarter", inline(entries))
        .groupBy("store_id", "year", "quarter")
        .agg(
            F.sum("was").cast(amount_type).alias("revenue_before"),
            F.sum("now").cast(amount_type).alias("revenue_after"),
        )
        .withColumn(
            "difference",
            (col("revenue_after") - col("revenue_before")).cast(amount_type),
        )
    )


def _year_and_quarter() -> list[Column]:
    return [F.year("order_date").alias("year"), quarter("order_date").alias("quarter")]
