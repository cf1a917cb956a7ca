"""Schema definitions for the landing and warehouse tables."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
UNITS = IntegerType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(10, 2)
REVENUE = DecimalType(20, 2)

MAX_NAME_LENGTH = 255


def _build_schema(base: StructType | None = None, **columns: DataType) -> StructType:
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


STAGING_CUSTOMERS = _build_schema(customer_id=ID, customer_name=TEXT, gender=TEXT)
STAGING_PRODUCTS = _build_schema(
    product_id=ID,
    product_name=TEXT,
    product_price=TEXT,
    supplier_id=ID,
    supplier_name=TEXT,
    store_id=ID,
    store_name=TEXT,
)
STAGING_TRANSACTIONS = _build_schema(
    order_id=ID, order_date=TIMESTAMP_NTZ, product_id=ID, quantity=UNITS, customer_id=ID
)

RECEIVED_TRANSACTIONS = _build_schema(STAGING_TRANSACTIONS, received_at=TIMESTAMP_NTZ)
PRODUCT_UPDATES = _build_schema(STAGING_PRODUCTS, received_at=TIMESTAMP_NTZ)
CUSTOMER_UPDATES = _build_schema(STAGING_CUSTOMERS, received_at=TIMESTAMP_NTZ)
FEED_LINES = _build_schema(file_name=TEXT, line_no=ID, line_text=TEXT)

STORES = _build_schema(store_id=ID, store_name=TEXT)
SUPPLIERS = _build_schema(supplier_id=ID, supplier_name=TEXT)
PRODUCTS = _build_schema(
    product_id=ID, product_name=TEXT, product_price=MONEY, supplier_id=ID, store_id=ID
)
CUSTOMERS = _build_schema(customer_id=ID, customer_name=TEXT, gender=TEXT)
SALES = _build_schema(
    order_id=ID,
    order_date=TIMESTAMP_NTZ,
    customer_id=ID,
    product_id=ID,
    store_id=ID,
    quantity=UNITS,
    total_sale=MONEY,
)
WIDE_SALES = _build_schema(
    order_id=ID,
    order_date=TIMESTAMP_NTZ,
    customer_id=ID,
    customer_name=TEXT,
    gender=TEXT,
    product_id=ID,
    product_name=TEXT,
    supplier_name=TEXT,
    store_id=ID,
    store_name=TEXT,
    quantity=UNITS,
    total_sale=MONEY,
)

# Partition column of the stored fact table, derived from the year of order_date.
ORDER_YEAR = "order_year"
STORED_SALES = _build_schema(SALES, **{ORDER_YEAR: IntegerType()})

WAREHOUSE_TABLES = {
    "staging_customers": STAGING_CUSTOMERS,
    "staging_products": STAGING_PRODUCTS,
    "staging_transactions": STAGING_TRANSACTIONS,
    "stores": STORES,
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sales": STORED_SALES,
}

# Key in the warehouse's progress metadata that identifies the current build.
BUILD = "build"


def quarantine_of(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from `table`."""
    return f"rejected_{table}"
