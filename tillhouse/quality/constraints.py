"""Warehouse constraint checks on raw staging data. Each check returns its violations; an empty result is a pass."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.money import parse_price, clean_price_text
from tillhouse.functions.text import exceeds_max_length
from tillhouse.model.dimensions import Dimensions, build_dimensions
from tillhouse.model.facts import REQUIRED_COLUMNS, join_products
from tillhouse.operators.joins import lookup
from tillhouse.schemas import MONEY
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import Staging


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null and duplicate values of `key`, with their row counts."""
    counts = df.groupBy(col(key).alias("key_value")).agg(
        count(lit(1)).alias("row_count")
    )
    return counts.filter(isnull("key_value") | (col("row_count") > 1))


def find_orphans(
    df: DataFrame, id_column: str, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return the rows whose non-null `foreign_key` has no match in `parent_df`."""
    unmatched = lookup(
        df.filter(isnotnull(foreign_key)),
        parent_df.select(foreign_key),
        foreign_key,
        "left_anti",
    )
    return unmatched.select(
        col(id_column).alias("row_id"),
        lit(foreign_key).alias("column_name"),
        col(foreign_key).alias("missing_id"),
    )


def find_invalid_values(
    df: DataFrame, id_column: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per invalid value, using a single scan.

    `rules` maps each column name to an expression that gives the violation type, or null if the value is valid.
    """
    results = [
        struct(lit(name).alias("column_name"), rule.alias("problem"))
        for name, rule in rules.items()
    ]
    return (
        df.filter(coalesce(*rules.values()).isNotNull())
        .select(col(id_column).alias("row_id"), inline(array(*results)))
        .filter(isnotnull("problem"))
    )


def primary_key_violations(staging: Staging) -> DataFrame:
    """Return duplicate and null primary keys.

    A store id counts as a duplicate only if it has multiple names. Suppliers are allowed multiple names.
    """
    store_names = (
        staging.products.filter(isnotnull("store_id"))
        .select("store_id", "store_name")
        .distinct()
    )
    return _union_with_table_name(
        ("sales", find_key_violations(staging.transactions, "order_id")),
        ("products", find_key_violations(staging.products, "product_id")),
        ("customers", find_key_violations(staging.customers, "customer_id")),
        ("stores", find_key_violations(store_names, "store_id")),
    )


def foreign_key_violations(staging: Staging, dimensions: Dimensions) -> DataFrame:
    """Return staged rows that reference a customer, product, supplier or store missing from its dimension."""
    return _union_with_table_name(
        (
            "staging_transactions",
            find_orphans(
                staging.transactions, "order_id", "customer_id", dimensions.customers
            ),
        ),
        (
            "staging_transactions",
            find_orphans(
                staging.transactions, "order_id", "product_id", dimensions.products
            ),
        ),
        (
            "staging_products",
            find_orphans(
                staging.products, "product_id", "supplier_id", dimensions.suppliers
            ),
        ),
        (
            "staging_products",
            find_orphans(staging.products, "product_id", "store_id", dimensions.stores),
        ),
    )


def missing_values(staging: Staging) -> DataFrame:
    """Return NOT NULL violations. A supplier or store name is required only when its id is present."""

    def not_null_rules(columns: Iterable[str]) -> dict[str, Column]:
        return {name: when(isnull(name), "missing") for name in columns}

    product_rules = not_null_rules(["product_id", "product_name", "product_price"]) | {
        f"{parent}_name": when(
            isnotnull(f"{parent}_id") & isnull(f"{parent}_name"), "missing"
        )
        for parent in ("supplier", "store")
    }
    return _union_with_table_name(
        (
            "staging_transactions",
            find_invalid_values(
                staging.transactions, "order_id", not_null_rules(REQUIRED_COLUMNS)
            ),
        ),
        (
            "staging_customers",
            find_invalid_values(
                staging.customers,
                "customer_id",
                not_null_rules(["customer_id", "customer_name"]),
            ),
        ),
        (
            "staging_products",
            find_invalid_values(staging.products, "product_id", product_rules),
        ),
    ).drop("problem")


def domain_violations(staging: Staging, products: DataFrame) -> DataFrame:
    """Return values that do not fit the warehouse types: 'too_long', 'unparsable' or 'out_of_range'. Nulls pass."""

    def max_length_rules(*columns: str) -> dict[str, Column]:
        return {name: when(exceeds_max_length(name), "too_long") for name in columns}

    price = col("product_price")
    amount = col("total_sale")
    price_rule = (
        when(price.isNull(), None)
        .when(clean_price_text(price).isNull(), "unparsable")
        .when(parse_price(price).isNull(), "out_of_range")
    )
    product_rules = max_length_rules("product_name", "supplier_name", "store_name") | {
        "product_price": price_rule
    }
    order_rules = {
        "total_sale": when(
            amount.isNotNull() & amount.try_cast(MONEY).isNull(), "out_of_range"
        )
    }
    priced_orders = join_products(staging.transactions, products, "inner")
    return _union_with_table_name(
        (
            "staging_customers",
            find_invalid_values(
                staging.customers, "customer_id", max_length_rules("customer_name")
            ),
        ),
        (
            "staging_products",
            find_invalid_values(staging.products, "product_id", product_rules),
        ),
        (
            "staging_transactions",
            find_invalid_values(priced_orders, "order_id", order_rules),
        ),
    )


def violation_counts(staging: Staging) -> dict[str, int]:
    """Run all four checks concurrently and return the violation count for each."""
    dimensions = build_dimensions(staging.products, staging.customers)
    checks = {
        "primary key": primary_key_violations(staging),
        "foreign key": foreign_key_violations(staging, dimensions),
        "not null": missing_values(staging),
        "domain": domain_violations(staging, dimensions.products),
    }
    counts = run_concurrently(
        staging.products.sparkSession,
        *(violations.count for violations in checks.values()),
    )
    return dict(zip(checks, counts, strict=True))


def _union_with_table_name(*violations: tuple[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.select(lit(table).alias("table_name"), "*") for table, df in violations),
    )
