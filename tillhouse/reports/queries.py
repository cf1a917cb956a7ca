"""Entry points that run each report directly on a landing directory, for ad hoc analysis without a warehouse load."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.dimensions import (
    apply_updates,
    build_dimensions,
    validate_product_updates,
)
from tillhouse.model.facts import build_wide_sales
from tillhouse.model.star import build_star_from_landing, named_sales
from tillhouse.reports import customers, estimates, products, standard, stores
from tillhouse.sources.landing import read_landing_table, read_staging


def sales_with_names(spark: SparkSession, landing: str) -> DataFrame:
    """Return the individual sales behind the store, supplier and product reports, for drill-down."""
    return named_sales(build_star_from_landing(spark, landing))


def top_products(spark: SparkSession, landing: str) -> DataFrame:
    """Return the top five combinations of month, day type and product by revenue."""
    return standard.top_products(build_star_from_landing(spark, landing))


def quarterly_growth(spark: SparkSession, landing: str) -> DataFrame:
    """Return each store's quarterly revenue and growth in the report year."""
    return standard.quarterly_growth(build_star_from_landing(spark, landing))


def supplier_contribution(spark: SparkSession, landing: str) -> DataFrame:
    """Return revenue by store, supplier and product name."""
    return standard.supplier_contribution(build_star_from_landing(spark, landing))


def seasonal_sales(spark: SparkSession, landing: str) -> DataFrame:
    """Return revenue by season and product name."""
    return standard.seasonal_sales(build_star_from_landing(spark, landing))


def monthly_volatility(spark: SparkSession, landing: str) -> DataFrame:
    """Return the month-over-month revenue change per store and supplier."""
    return standard.monthly_volatility(build_star_from_landing(spark, landing))


def product_affinity(spark: SparkSession, landing: str) -> DataFrame:
    """Return the five product pairs most often bought by the same customer."""
    return standard.product_affinity(build_star_from_landing(spark, landing))


def yearly_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """Return revenue by year, store, supplier and product, with subtotals."""
    return standard.yearly_rollup(build_star_from_landing(spark, landing))


def half_year_sales(spark: SparkSession, landing: str) -> DataFrame:
    """Return revenue and units by product name and half-year."""
    return standard.half_year_sales(build_star_from_landing(spark, landing))


def revenue_spikes(spark: SparkSession, landing: str) -> DataFrame:
    """Flag outliers in daily product revenue, weighted by the daily order count."""
    return standard.revenue_spikes(build_star_from_landing(spark, landing))


def true_revenue_spikes(spark: SparkSession, landing: str) -> DataFrame:
    """Flag outliers in unweighted daily product revenue."""
    return standard.revenue_spikes(
        build_star_from_landing(spark, landing), weighted=False
    )


def store_quarterly_sales(spark: SparkSession, landing: str) -> DataFrame:
    """Create or replace the temp view of quarterly revenue per store name, and return it as a DataFrame."""
    standard.store_quarterly_sales(
        build_star_from_landing(spark, landing)
    ).createOrReplaceTempView(standard.QUARTERLY_VIEW)
    return spark.table(standard.QUARTERLY_VIEW)


def store_growth(spark: SparkSession, landing: str) -> DataFrame:
    """Return each store's quarter-over-quarter and year-over-year revenue growth."""
    return stores.store_growth(build_star_from_landing(spark, landing))


def store_daily_trend(spark: SparkSession, landing: str) -> DataFrame:
    """Return each store's daily revenue in the report year, zero-filling days without sales."""
    return stores.store_daily_trend(build_star_from_landing(spark, landing))


def supplier_shares(spark: SparkSession, landing: str) -> DataFrame:
    """Return each supplier's revenue share and rank per store and year."""
    return stores.supplier_shares(build_star_from_landing(spark, landing))


def revenue_variability(spark: SparkSession, landing: str) -> DataFrame:
    """Return the variability of monthly revenue per store and supplier."""
    return stores.revenue_variability(build_star_from_landing(spark, landing))


def folded_supplier_contribution(spark: SparkSession, landing: str) -> DataFrame:
    """Return supplier contribution using case- and accent-insensitive name matching."""
    return stores.folded_supplier_contribution(build_star_from_landing(spark, landing))


def quarterly_restatement(spark: SparkSession, landing: str) -> DataFrame:
    """Compare quarterly store revenue before and after repricing historical sales with the landed product updates."""
    star = build_star_from_landing(spark, landing)
    updates = validate_product_updates(
        read_landing_table(spark, landing, "product_updates")
    )
    return stores.quarterly_restatement(star, apply_updates(star.products, updates))


def monthly_top_products(spark: SparkSession, landing: str) -> DataFrame:
    """Return the top five products by revenue for each month and day type."""
    return products.monthly_top_products(build_star_from_landing(spark, landing))


def season_profiles(spark: SparkSession, landing: str) -> DataFrame:
    """Return each product's revenue per season and its peak season."""
    return products.season_profiles(build_star_from_landing(spark, landing))


def half_year_change(spark: SparkSession, landing: str) -> DataFrame:
    """Compare H1 and H2 sales per product and year."""
    return products.half_year_change(build_star_from_landing(spark, landing))


def revenue_classes(spark: SparkSession, landing: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.revenue_classes(build_star_from_landing(spark, landing))


def purchase_summaries(spark: SparkSession, landing: str) -> DataFrame:
    """Return one purchase summary row per customer."""
    return customers.purchase_summaries(build_star_from_landing(spark, landing))


def cohort_revenue(spark: SparkSession, landing: str) -> DataFrame:
    """Return monthly revenue and active customers per cohort."""
    return customers.cohort_revenue(build_star_from_landing(spark, landing))


def wide_sales_cube(spark: SparkSession, landing: str) -> DataFrame:
    """Build a cube of the wide fact table over year, store and gender."""
    staging = read_staging(spark, landing)
    dimensions = build_dimensions(staging.products, staging.customers)
    return customers.wide_sales_cube(build_wide_sales(staging.transactions, dimensions))


def buyers_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate distinct buyers by year, store and supplier."""
    return estimates.buyers_rollup(build_star_from_landing(spark, landing))


def sale_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate order value quantiles per store and year."""
    return estimates.sale_quantiles(build_star_from_landing(spark, landing))
