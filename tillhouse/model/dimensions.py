"""Build the store, supplier, product and customer dimensions from staged product and customer master data."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse import schemas
from tillhouse.functions.money import parse_price, clean_price_text
from tillhouse.functions.text import (
    collate_ci_ai,
    standard_gender,
    exceeds_max_length,
    usable_name,
)
from tillhouse.model.screening import Screened, any_null
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

# Sort order for deduplicating a product's valid rows; `price` is the parsed product_price.
PRODUCT_TIE_BREAKERS = ("product_name", "price", "supplier_id", "store_id")
# Key and name columns of the parent dimensions that products reference.
PARENT_COLUMNS = {"stores": schemas.STORES.names, "suppliers": schemas.SUPPLIERS.names}


@dataclass(frozen=True)
class Dimensions:
    """Dimension tables with one row per store, supplier, product and customer."""

    stores: DataFrame
    suppliers: DataFrame
    products: DataFrame
    customers: DataFrame


def build_dimensions(
    staged_products: DataFrame, staged_customers: DataFrame, fold_names: bool = False
) -> Dimensions:
    """Build all four dimensions without tracking rejected rows. Products are materialized for reuse across joins."""
    return Dimensions(
        stores=build_stores(staged_products, fold_names),
        suppliers=build_suppliers(staged_products, fold_names),
        products=materialize(build_products(staged_products)),
        customers=build_customers(staged_customers),
    )


def build_stores(staged_products: DataFrame, fold_names: bool = False) -> DataFrame:
    """Return each store with its minimum valid name: by code point, or ignoring case and accents if `fold_names`."""
    return _min_name_per_key(staged_products, "store_id", "store_name", fold_names)


def build_suppliers(staged_products: DataFrame, fold_names: bool = False) -> DataFrame:
    """Return each supplier with its minimum valid name, using the same ordering as `build_stores`."""
    return _min_name_per_key(
        staged_products, "supplier_id", "supplier_name", fold_names
    )


def build_products(staged_products: DataFrame) -> DataFrame:
    """Return each product's first valid row in tie-breaker order, with its price parsed as a monetary amount."""
    return validate_products(staged_products).accepted()


def build_customers(staged_customers: DataFrame) -> DataFrame:
    """Return each customer's first valid row in tie-breaker order, with gender standardised."""
    return validate_customers(staged_customers).accepted()


def get_valid_customer_ids(staged_customers: DataFrame) -> DataFrame:
    """Return the customer IDs that `build_customers` would produce."""
    valid = staged_customers.filter(
        isnotnull("customer_id") & usable_name("customer_name")
    )
    return valid.select("customer_id").distinct()


def find_rejected_stores(staged_products: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the (ID, name) pairs missing from `stores`. A second name for an ID would violate the primary key."""
    pairs = (
        staged_products.filter(isnotnull("store_id"))
        .select(schemas.STORES.names)
        .distinct()
    )
    reason = _name_rejection_reason("store_name").otherwise("conflicting_name")
    return pairs.join(stores, schemas.STORES.names, "left_anti").withColumn(
        "reason", reason
    )


def find_rejected_suppliers(
    staged_products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return suppliers with no valid name, one row per staged name. Multiple spellings are not an error."""
    invalid = staged_products.filter(
        isnotnull("supplier_id") & ~usable_name("supplier_name")
    )
    pairs = invalid.select(schemas.SUPPLIERS.names).distinct()
    return lookup(pairs, suppliers, "supplier_id", "left_anti").withColumn(
        "reason", _name_rejection_reason("supplier_name")
    )


def validate_products(staged: DataFrame) -> Screened:
    """Validate products: ID, name and price are required, and supplier and store IDs must be known or null."""
    df = staged.withColumn("price", parse_price(col("product_price")))
    for parent_dim, key in (
        (build_suppliers(staged), "supplier_id"),
        (build_stores(staged), "store_id"),
    ):
        df = df.join(
            parent_dim.select(key, lit(True).alias(f"known_{key}")), key, "left"
        )
    reason = (
        _product_rejection_reason()
        .when(
            isnotnull("supplier_id") & isnull("known_supplier_id"), "unknown_supplier"
        )
        .when(isnotnull("store_id") & isnull("known_store_id"), "unknown_store")
    )
    return Screened(
        staged,
        df.withColumn("reason", reason),
        "product_id",
        PRODUCT_TIE_BREAKERS,
        _product_columns(),
    )


def validate_product_updates(updates: DataFrame) -> Screened:
    """Validate full-row product updates, preferring the latest. Supplier and store references are not checked."""
    df = updates.withColumn("price", parse_price(col("product_price")))
    df = df.withColumn("reason", _product_rejection_reason())
    return _prefer_latest(
        Screened(updates, df, "product_id", PRODUCT_TIE_BREAKERS, _product_columns())
    )


def validate_customers(staged: DataFrame) -> Screened:
    """Validate that customers have an ID and a name, and standardise their gender."""
    reason = _name_rejection_reason("customer_name").when(
        isnull("customer_id"), "missing_value"
    )
    df = staged.withColumns(
        {"standard_gender": standard_gender("gender"), "reason": reason}
    )
    columns = ["customer_id", "customer_name", col("standard_gender").alias("gender")]
    return Screened(
        staged, df, "customer_id", ["customer_name", "standard_gender"], columns
    )


def validate_customer_updates(updates: DataFrame) -> Screened:
    """Validate full-row customer updates, preferring the latest."""
    return _prefer_latest(validate_customers(updates))


def find_new_parents(existing: DataFrame, product_updates: DataFrame) -> DataFrame:
    """Return the new stores or suppliers in valid product updates, each with its earliest name and `added_at`."""
    key, name = existing.columns
    valid = validate_product_updates(product_updates).rows.filter(isnull("reason"))
    parents = valid.filter(isnotnull(key) & usable_name(name)).select(
        key, name, col("received_at").alias("added_at")
    )
    return first_per_key(parents, [key], ["added_at", name]).join(
        existing, key, "left_anti"
    )


def get_latest_rows(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key across existing rows and updates. Rows never updated are treated as oldest."""
    candidates = updates.unionByName(existing, allowMissingColumns=True)
    return first_per_key(
        candidates, [key], [desc_nulls_last("updated_at"), *updates.columns]
    )


def apply_updates(dimension: DataFrame, updates: Screened) -> DataFrame:
    """Upsert the latest valid update for each key into the dimension.

    Rows keep their `updated_at`, so an older update never overwrites a newer one, even when applied out of order.
    Only updated keys are compared; all other rows pass through unchanged.
    """
    latest_updates = updates.accepted()
    updated_keys = latest_updates.select(updates.key)
    upserted = get_latest_rows(
        dimension.join(updated_keys, updates.key, "left_semi"),
        latest_updates,
        updates.key,
    )
    return upserted.unionByName(
        dimension.join(updated_keys, updates.key, "left_anti"), allowMissingColumns=True
    )


def _product_columns() -> list[str | Column]:
    return [
        "product_id",
        "product_name",
        col("price").alias("product_price"),
        "supplier_id",
        "store_id",
    ]


def _product_rejection_reason() -> Column:
    price_reason = when(
        clean_price_text(col("product_price")).isNull(), "unparsable"
    ).otherwise("out_of_range")
    return (
        when(any_null("product_id", "product_name", "product_price"), "missing_value")
        .when(exceeds_max_length("product_name"), "too_long")
        .when(isnull("price"), price_reason)
    )


def _prefer_latest(validated: Screened) -> Screened:
    return replace(
        validated,
        preference=[desc("received_at"), *validated.preference],
        columns=[*validated.columns, col("received_at").alias("updated_at")],
    )


def _name_rejection_reason(name_col: str) -> Column:
    return when(isnull(name_col), "missing_value").when(
        exceeds_max_length(name_col), "too_long"
    )


def _min_name_per_key(
    staged: DataFrame, key: str, name_col: str, fold_names: bool
) -> DataFrame:
    min_name = (
        min_by(name_col, struct(collate_ci_ai(name_col), name_col))
        if fold_names
        else F.min(name_col)
    )
    return (
        staged.filter(isnotnull(key) & usable_name(name_col))
        .groupBy(key)
        .agg(min_name.alias(name_col))
    )
