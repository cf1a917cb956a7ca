"""Price transactions and build the narrow and wide sales fact tables.

The narrow fact requires a known customer and allows a null product. The wide fact requires a known product, accepts
any customer, and includes dimension names. In both, each order has one product, which determines its store.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tillhouse import schemas
from tillhouse.functions.money import sale_amount
from tillhouse.model.dimensions import Dimensions
from tillhouse.model.screening import Screened, any_null
from tillhouse.operators.joins import flag_known_keys, lookup

# These columns, where present, define arrival order. Deduplication keeps each order's earliest valid row.
ARRIVAL_COLUMNS = ("joined_at", "received_at", "file_name")
TIE_BREAKERS = ("order_date", "product_id", "quantity", "customer_id")
REQUIRED_COLUMNS = ("order_id", "order_date", "quantity")
PRICED_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "product_name",
    "store_id",
    "quantity",
    "total_sale",
)
UNKNOWN_CUSTOMER = "unknown_customer"
UNKNOWN_PRODUCT = "unknown_product"
DUPLICATE_ORDER = "repeated_order"


def join_products(
    transactions: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the product columns, a `matched` flag and `total_sale`, which is not range-checked."""
    joined = lookup(transactions, products, "product_id", how)
    return joined.withColumns(
        {"matched": isnotnull("product_price"), "total_sale": sale_amount()}
    )


def price_transactions(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return transactions that match a product, with the product name, store and sale amount."""
    return join_products(transactions, products, "inner").select(*PRICED_COLUMNS)


def validate_raw_orders(transactions: DataFrame) -> Screened:
    """Validate transactions for a raw orders table. Only the order ID is required."""
    validated = transactions.withColumn(
        "reason", when(isnull("order_id"), "missing_value")
    )
    return _prefer_first_arrival(transactions, validated, transactions.columns)


def validate_sales(transactions: DataFrame, dimensions: Dimensions) -> Screened:
    """Validate transactions for the narrow fact. A sale without a product gets an amount of 0 and a null store."""
    priced = join_products(transactions, _select_prices(dimensions.products))
    flagged = flag_known_keys(
        priced,
        dimensions.customers,
        "customer_id",
        "known_customer",
        keys_from=transactions,
    )
    reason = (
        when(~col("known_customer"), UNKNOWN_CUSTOMER)
        .when(any_null(*REQUIRED_COLUMNS), "missing_value")
        .when(isnotnull("product_id") & ~col("matched"), UNKNOWN_PRODUCT)
    )
    validated = _with_checked_amount(flagged, coalesce("total_sale", lit(0)), reason)
    return _prefer_first_arrival(transactions, validated, schemas.SALES.names)


def validate_priced_orders(transactions: DataFrame, products: DataFrame) -> Screened:
    """Validate transactions for the wide fact. The output includes arrival columns but no dimension names."""
    reason = when(~col("matched"), UNKNOWN_PRODUCT).when(
        any_null(*REQUIRED_COLUMNS), "missing_value"
    )
    validated = _with_checked_amount(
        join_products(transactions, _select_prices(products)), col("total_sale"), reason
    )
    return _prefer_first_arrival(
        transactions, validated, [*schemas.SALES.names, *_arrival_columns(transactions)]
    )


def validate_joined_orders(transactions: DataFrame, priced: DataFrame) -> Screened:
    """Validate product-matched `transactions` for a fact table. `priced` holds the same rows with product prices."""
    validated = _with_checked_amount(
        priced, sale_amount(), when(any_null(*REQUIRED_COLUMNS), "missing_value")
    )
    return _prefer_first_arrival(transactions, validated, schemas.SALES.names)


def build_wide_sales(transactions: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the wide fact without tracking rejected rows."""
    orders = validate_priced_orders(transactions, dimensions.products).accepted()
    return _with_names(orders, dimensions, transactions).select(
        schemas.WIDE_SALES.names
    )


def widen_orders(orders: Screened, dimensions: Dimensions) -> Screened:
    """Convert priced orders to wide fact rows. Deduplicate them first to avoid shuffling the name columns."""
    return replace(
        orders,
        rows=_with_names(orders.rows, dimensions, orders.offered),
        columns=schemas.WIDE_SALES.names,
    )


def _with_names(
    orders: DataFrame, dimensions: Dimensions, transactions: DataFrame
) -> DataFrame:
    """Add product, supplier, store and customer names. Unmatched lookups produce nulls."""
    products = dimensions.products.select(
        "product_id", "product_name", "supplier_id", "store_id"
    )
    product_details = products.join(dimensions.suppliers, "supplier_id", "left")
    product_details = product_details.join(dimensions.stores, "store_id", "left").drop(
        "supplier_id", "store_id"
    )
    customers = dimensions.customers.select(schemas.CUSTOMERS.names)
    with_customer = lookup(
        orders, customers, "customer_id", "left", keys_from=transactions
    )
    return lookup(
        with_customer, product_details, "product_id", "left", keys_from=transactions
    )


def _select_prices(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_price", "store_id")


def _with_checked_amount(df: DataFrame, amount: Column, reason: Column) -> DataFrame:
    """Cast the amount to the fact table's money type. Overflow is the lowest-priority rejection reason."""
    with_amount = df.withColumn("total_sale", amount.try_cast(schemas.MONEY))
    return with_amount.withColumn(
        "reason", reason.when(isnull("total_sale"), "out_of_range")
    )


def _arrival_columns(transactions: DataFrame) -> list[str]:
    return [name for name in ARRIVAL_COLUMNS if name in transactions.columns]


def _prefer_first_arrival(
    transactions: DataFrame, validated: DataFrame, columns: list[str]
) -> Screened:
    order_by = [*_arrival_columns(transactions), *TIE_BREAKERS]
    return Screened(
        transactions, validated, "order_id", order_by, columns, DUPLICATE_ORDER
    )
