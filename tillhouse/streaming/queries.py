"""Queries that replay a landing folder through a streaming job into a scratch warehouse and return the result.

The input rows are split into several deliveries, and the job is stopped and resumed between them.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.model.dimensions import (
    build_customers,
    build_dimensions,
    build_products,
    build_stores,
)
from tillhouse.plans.load import load_masters_from_files
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_feeds import (
    CUSTOMER_FEED,
    PARTS_OF,
    PRODUCT_FEED,
    TRANSACTION_FEED,
)
from tillhouse.sources.landing import read_landing_table, read_staging
from tillhouse.sources.replay import (
    Deliveries,
    compute_arrival_cutoffs,
    assign_files_to_deliveries,
    build_file_deliveries,
    replay,
    restore_feeds,
    restore_files,
    table_deliveries,
)
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse
from tillhouse.streaming import (
    affinity,
    files,
    frequent,
    master,
    pricing,
    totals,
    visits,
)
from tillhouse.streaming.runner import BatchStep, read_parquet_stream

log = logging.getLogger(__name__)


def priced_transactions(spark: SparkSession, landing: str) -> DataFrame:
    """Return the streamed transactions that match a product, with their prices."""
    staging = read_staging(spark, landing)
    warehouse = _replay_stream(
        staging.transactions,
        pricing.start_pricing,
        products=build_products(staging.products),
    )
    return warehouse.read(pricing.MATCHED)


def pricing_totals(spark: SparkSession, landing: str) -> DataFrame:
    """Return the total, joined and unmatched counts of streamed transactions."""
    return pricing.read_pricing_totals(_replay_pricing_with_parking(spark, landing))


def priced_at_arrival(spark: SparkSession, landing: str) -> DataFrame:
    """Return each streamed transaction priced with the product version that was current when it arrived."""
    staging = read_staging(spark, landing)
    updates = read_landing_table(spark, landing, "product_updates")
    cutoffs = compute_arrival_cutoffs(staging.transactions)
    warehouse, sale_deliveries, update_deliveries = run_concurrently(
        spark,
        partial(scratch_warehouse, spark, products=build_products(staging.products)),
        partial(table_deliveries, staging.transactions, cutoffs),
        partial(table_deliveries, updates, cutoffs),
    )
    sale_stream = read_parquet_stream(
        spark, sale_deliveries.inbox, schemas.RECEIVED_TRANSACTIONS
    )
    update_stream = read_parquet_stream(
        spark, update_deliveries.inbox, schemas.PRODUCT_UPDATES
    )
    replay(
        partial(
            pricing.start_pricing_at_arrival, sale_stream, update_stream, warehouse
        ),
        update_deliveries,
        sale_deliveries,
    )
    return warehouse.read(pricing.PRICED_AT_ARRIVAL)


def file_ledger_with_late_master(spark: SparkSession, landing: str) -> DataFrame:
    """Return the file ledger for a run where the last product file arrives after half of the transaction files."""
    warehouse, [customers] = scratch_warehouse(spark), restore_feeds(
        spark, landing, CUSTOMER_FEED
    )
    products, transactions = (
        read_landing_table(spark, landing, feed.name)
        for feed in (PRODUCT_FEED, TRANSACTION_FEED)
    )
    initial_products = products.filter(
        col("file_name") < products.agg(F.max("file_name")).first()[0]
    )
    deliveries = build_file_deliveries(transactions, TRANSACTION_FEED, count=2)
    for delivery_index, master_files in enumerate([initial_products, products]):
        load_masters_from_files(
            warehouse, customers, restore_files(master_files, PRODUCT_FEED)
        )
        deliveries.let_in(delivery_index)
        files.start_wide_sales_from_files(
            warehouse, deliveries.inbox
        ).awaitTermination()
    ledger = files.read_file_ledger(warehouse).withColumnRenamed("file_name", PARTS_OF)
    return (
        assign_files_to_deliveries(transactions)
        .drop("delivery")
        .join(ledger, PARTS_OF)
        .drop(PARTS_OF)
    )


def staged_transactions(spark: SparkSession, landing: str) -> DataFrame:
    """Return the staging table after incrementally loading the transaction CSV files."""
    warehouse = scratch_warehouse(spark)
    deliveries = _build_transaction_deliveries(spark, landing)
    replay(partial(files.start_staging, warehouse, deliveries.inbox), deliveries)
    return warehouse.read(TRANSACTION_FEED.staging_table).drop("file_name")


def upserted_products(spark: SparkSession, landing: str) -> DataFrame:
    """Return the product dimension after upserting the streamed updates."""
    products = build_products(read_landing_table(spark, landing, "staging_products"))
    updates = read_landing_table(spark, landing, "product_updates")
    return _replay_stream(
        updates, master.start_product_upserts, products=products
    ).read("products")


def upserted_customers(spark: SparkSession, landing: str) -> DataFrame:
    """Return the customer dimension after upserting the streamed updates."""
    customers = build_customers(read_landing_table(spark, landing, "staging_customers"))
    updates = read_landing_table(spark, landing, "customer_updates")
    return _replay_stream(
        updates, master.start_customer_upserts, customers=customers
    ).read("customers")


def frequent_products(spark: SparkSession, landing: str) -> DataFrame:
    """Return the most frequent products in the raw stream, with estimated counts."""
    transactions = read_landing_table(spark, landing, "staging_transactions").select(
        "product_id", "received_at"
    )
    return _replay_stream(transactions, frequent.start_frequent_products).read(
        frequent.FREQUENT_PRODUCTS
    )


def _replay_stream(
    df: DataFrame,
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
    **tables: DataFrame
) -> Warehouse:
    """Replay `df` through a streaming job into a scratch warehouse seeded with `tables`, and return the warehouse."""
    spark = df.sparkSession
    warehouse, deliveries = run_concurrently(
        spark,
        partial(scratch_warehouse, spark, **tables),
        partial(table_deliveries, df),
    )
    replay(
        partial(
            start_query,
            read_parquet_stream(spark, deliveries.inbox, df.schema),
            warehouse,
        ),
        deliveries,
    )
    return warehouse


def _build_transaction_deliveries(spark: SparkSession, landing: str) -> Deliveries:
    return build_file_deliveries(
        read_landing_table(spark, landing, TRANSACTION_FEED.name), TRANSACTION_FEED
    )


def _replay_pricing_with_parking(spark: SparkSession, landing: str) -> Warehouse:
    staging = read_staging(spark, landing)
    products = build_products(staging.products)
    return _replay_stream(
        staging.transactions, pricing.start_pricing_with_parking, products=products
    )
