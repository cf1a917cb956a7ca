"""Read raw inputs from the landing folder, where each is stored as a Parquet table named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas

LANDING_TABLES = {
    "staging_transactions": schemas.RECEIVED_TRANSACTIONS,
    "staging_products": schemas.STAGING_PRODUCTS,
    "staging_customers": schemas.STAGING_CUSTOMERS,
    "product_updates": schemas.PRODUCT_UPDATES,
    "customer_updates": schemas.CUSTOMER_UPDATES,
    "transactions_csv": schemas.FEED_LINES,
    "products_csv": schemas.FEED_LINES,
    "customers_csv": schemas.FEED_LINES,
}


@dataclass(frozen=True)
class Staging:
    """The three typed but unvalidated input DataFrames of a load."""

    transactions: DataFrame
    products: DataFrame
    customers: DataFrame


def read_landing_table(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(LANDING_TABLES[table]).parquet(
        f"{landing}/{table}.parquet"
    )


def read_staging(spark: SparkSession, landing: str) -> Staging:
    """Read the three staging tables from a landing folder."""
    return Staging(
        transactions=read_landing_table(spark, landing, "staging_transactions"),
        products=read_landing_table(spark, landing, "staging_products"),
        customers=read_landing_table(spark, landing, "staging_customers"),
    )
