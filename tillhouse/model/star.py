"""The star schema used by reports, built from staged rows or read from a warehouse."""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from tillhouse import schemas
from tillhouse.functions.calendar import midnight
from tillhouse.functions.money import revenue_sum
from tillhouse.functions.text import collate_ci_ai
from tillhouse.model.dimensions import (
    Dimensions,
    build_dimensions,
    get_valid_customer_ids,
)
from tillhouse.model.facts import validate_sales
from tillhouse.operators.joins import materialized_lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import Staging, read_staging
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Snapshot

DIMENSION_TABLES = ("stores", "suppliers", "products", "customers")


@dataclass(frozen=True)
class Star(Dimensions):
    """The dimension tables and a narrow or wide sales fact."""

    sales: DataFrame


def build_star(staging: Staging, reread: bool = False) -> Star:
    """Build the star schema that loading `staging` would produce. The fact DataFrame is evaluated lazily.

    Every read of the fact shuffles it by order_id. Set `reread` to deduplicate up front and avoid those shuffles.
    """
    dimensions, customer_ids = run_concurrently(
        staging.products.sparkSession,
        partial(build_dimensions, staging.products, staging.customers),
        # The fact only checks that a customer exists, so full customer rows need not be deduplicated.
        partial(materialize, get_valid_customer_ids(staging.customers)),
    )
    sales = validate_sales(
        staging.transactions, replace(dimensions, customers=customer_ids)
    )
    return Star(
        **vars(dimensions),
        sales=sales.accepted_in_place() if reread else sales.accepted()
    )


def build_star_from_landing(
    spark: SparkSession, landing_dir: str, reread: bool = False
) -> Star:
    """Build a star schema from a landing directory for ad hoc queries. For repeated queries, load a warehouse first."""
    return build_star(read_staging(spark, landing_dir), reread)


def read_dimensions(snapshot: Snapshot) -> Dimensions:
    """Read the dimension tables from a warehouse snapshot."""
    return Dimensions(**{name: snapshot.read(name) for name in DIMENSION_TABLES})


def read_star(snapshot: Snapshot, fact_table: str = "sales") -> Star:
    """Read a warehouse's star schema. A wide fact's name columns are dropped so reports treat both facts alike."""
    sales = snapshot.read(fact_table)
    core_columns = [
        name
        for name in (*schemas.SALES.names, schemas.ORDER_YEAR)
        if name in sales.columns
    ]
    return Star(**vars(read_dimensions(snapshot)), sales=sales.select(core_columns))


def with_folded_names(star: Star) -> Star:
    """Normalise names that differ only in case or accents to one spelling, the minimum by code point.

    Reports on the result group such stores, suppliers and products together. The stored dimensions are not changed.
    """

    def normalize_names(dim: DataFrame, name_col: str) -> DataFrame:
        canonical_name = F.min(name_col).over(
            Window.partitionBy(collate_ci_ai(name_col))
        )
        name_mapping = (
            dim.select(name_col).distinct().withColumn("least", canonical_name)
        )
        return materialize(
            dim.join(name_mapping, name_col)
            .withColumn(name_col, F.col("least"))
            .select(dim.columns)
        )

    name_cols = {
        "stores": "store_name",
        "suppliers": "supplier_name",
        "products": "product_name",
    }
    return replace(
        star,
        **{
            table: normalize_names(getattr(star, table), col)
            for table, col in name_cols.items()
        }
    )


def product_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a non-null product ID."""
    return sales.filter(isnotnull("product_id"))


def sales_between(
    sales: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter sales to [`start`, `end`), with predicate pushdown and, for a stored fact, partition pruning by year."""
    is_partitioned = schemas.ORDER_YEAR in sales.columns
    if start:
        sales = sales.filter(F.col("order_date") >= midnight(start))
        sales = (
            sales.filter(F.col(schemas.ORDER_YEAR) >= start.year)
            if is_partitioned
            else sales
        )
    if end:
        sales = sales.filter(F.col("order_date") < midnight(end))
        sales = (
            sales.filter(F.col(schemas.ORDER_YEAR) <= (end - timedelta(days=1)).year)
            if is_partitioned
            else sales
        )
    return sales


def with_product(product_totals: DataFrame, star: Star, *columns: str) -> DataFrame:
    """Add product columns to rows that are already aggregated by product and therefore have no hot keys."""
    return product_totals.join(
        star.products.select("product_id", *columns), "product_id"
    )


def named_sales(star: Star) -> DataFrame:
    """Inner-join sales to the product, supplier and store dimensions and add their names."""
    with_supplier = materialized_lookup(
        star.sales, _products_with_suppliers(star), "product_id"
    )
    enriched = materialized_lookup(with_supplier, star.stores, "store_id")
    return enriched.select(
        *schemas.SALES.names,
        "product_name",
        "supplier_id",
        "supplier_name",
        "store_name"
    )


def product_revenue(star: Star, **periods: Column) -> DataFrame:
    """Return the `revenue` of `named_sales` by product, store and period.

    The fact is aggregated before joining, so the joins see one row per product and period regardless of skew.
    """
    grouped = star.sales.groupBy(
        "product_id", "store_id", *(expr.alias(name) for name, expr in periods.items())
    )
    revenue = grouped.agg(revenue_sum().alias("revenue")).join(
        _products_with_suppliers(star), "product_id"
    )
    return revenue.join(star.stores, "store_id")


def supplier_revenue(star: Star, **periods: Column) -> DataFrame:
    """Return the `revenue` of `named_sales` by supplier, store and period, without shuffling per-product rows."""
    df = star.sales.select(
        "product_id",
        "store_id",
        "total_sale",
        *(expr.alias(name) for name, expr in periods.items())
    )
    with_supplier = materialized_lookup(
        df, star.products.select("product_id", "supplier_id"), "product_id"
    )
    revenue = with_supplier.groupBy("supplier_id", "store_id", *periods).agg(
        revenue_sum().alias("revenue")
    )
    return revenue.join(star.suppliers, "supplier_id").join(star.stores, "store_id")


def _products_with_suppliers(star: Star) -> DataFrame:
    return star.products.select("product_id", "product_name", "supplier_id").join(
        star.suppliers, "supplier_id"
    )
