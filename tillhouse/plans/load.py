"""Full loads of the four dimensions and the sales fact table from CSV files or staged data.

Rejected rows are written to each table's quarantine table, `rejected_<table>`, with a rejection reason.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from tillhouse import schemas
from tillhouse.model import dimensions as rules
from tillhouse.model.dimensions import Dimensions
from tillhouse.model.facts import UNKNOWN_CUSTOMER
from tillhouse.model.screening import Screened
from tillhouse.plans.orders import add_sales
from tillhouse.schemas import quarantine_of
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.csv_feeds import (
    CUSTOMER_FEED,
    PRODUCT_FEED,
    TRANSACTION_FEED,
    Feed,
    read_feed,
)
from tillhouse.sources.files import unique_name
from tillhouse.sources.landing import Staging
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import ChangeSet, Snapshot, WriteTarget, Warehouse


class LoadRejectedError(ValueError):
    """Raised when rows violate a constraint in a strict load. Nothing is published; `audit` has per-table counts."""

    def __init__(self, audit: DataFrame):
        super().__init__(
            "rows break the warehouse's constraints; nothing was published"
        )
        self.audit = audit


def load_from_files(
    warehouse: Warehouse,
    customers: str,
    products: str,
    transactions: str,
    fold_names: bool = False,
) -> None:
    """Drop and rebuild the warehouse from three CSV directories. Readers see the previous version until the commit.

    Streaming tables are also dropped, so a stream started afterwards reprocesses all its files.
    """
    with warehouse.change() as change:
        reset_tables(change)
        staged = stage_feeds(
            change,
            {
                TRANSACTION_FEED: transactions,
                PRODUCT_FEED: products,
                CUSTOMER_FEED: customers,
            },
        )
        load_star(change, Staging(*staged), fold_names)


def load_masters_from_files(
    warehouse: Warehouse, customers: str, products: str, fold_names: bool = False
) -> None:
    """Overwrite the four dimensions from two CSV directories, leaving the fact tables unchanged."""
    with warehouse.change() as change:
        staged = stage_feeds(change, {PRODUCT_FEED: products, CUSTOMER_FEED: customers})
        load_dimensions(change, *staged, fold_names)


def load_from_staging(
    warehouse: Warehouse, staging: Staging, fold_names: bool = False
) -> None:
    """Overwrite the dimension and fact tables from `staging`, quarantining rejected rows."""
    with warehouse.change() as change:
        load_star(change, staging, fold_names)


def load_strictly(
    warehouse: Warehouse, staging: Staging, fold_names: bool = False
) -> DataFrame:
    """Overwrite all five tables, or raise `LoadRejectedError` and change nothing if any row is rejected.

    Orders from unknown customers do not count as fact table input, so they do not fail the load. Returns the audit.
    """
    with warehouse.change() as change:
        return _load_strict(change, staging, fold_names, {})


def load_files_strictly(
    warehouse: Warehouse,
    customers: str,
    products: str,
    transactions: str,
    fold_names: bool = False,
) -> DataFrame:
    """Rebuild the warehouse from CSV files, or raise `LoadRejectedError` if any input line or row is rejected.

    Returns the audit of the three staging tables and the five star schema tables.
    """
    feed_dirs = {
        TRANSACTION_FEED: transactions,
        PRODUCT_FEED: products,
        CUSTOMER_FEED: customers,
    }
    with warehouse.change() as change:
        reset_tables(change)
        staged = stage_feeds(change, feed_dirs)
        staging_inputs = {
            feed.staging_table: df.select().union(
                change.read(quarantine_of(feed.name)).select()
            )
            for feed, df in zip(feed_dirs, staged, strict=True)
        }
        return _load_strict(change, Staging(*staged), fold_names, staging_inputs)


def reset_tables(change: ChangeSet) -> None:
    """Drop all tables and progress state, then create empty staging and star schema tables from their schemas."""
    change.drop(*change.tables, *change.progress)
    change.progress[schemas.BUILD] = unique_name("build")
    for name, schema in schemas.WAREHOUSE_TABLES.items():
        change.create(
            name,
            schema,
            schemas.ORDER_YEAR if schemas.ORDER_YEAR in schema.names else None,
        )


def stage_feeds(change: ChangeSet, feed_dirs: dict[Feed, str]) -> list[DataFrame]:
    """Overwrite each feed's staging and quarantine tables from the CSV files in its directory."""

    def stage_feed(feed: Feed) -> DataFrame:
        change.drop(feed.staging_table, quarantine_of(feed.name))
        return stage_lines(
            change, feed, read_feed(change.spark.read, feed_dirs[feed], feed)
        )

    return run_concurrently(
        change.spark, *(partial(stage_feed, feed) for feed in feed_dirs)
    )


def stage_lines(
    change: ChangeSet, feed: Feed, parsed: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Append valid parsed lines to the feed's staging table, including `passthrough_cols`, and quarantine the rest."""
    staged, _ = change.append_split(
        parsed,
        isnull("reason"),
        WriteTarget(feed.staging_table, [*feed.schema.names, *passthrough_cols]),
        WriteTarget(quarantine_of(feed.name), ["file_name", "line_text", "reason"]),
    )
    return staged


def load_star(change: ChangeSet, staging: Staging, fold_names: bool = False) -> None:
    """Load the dimensions, then the fact table that references them."""
    load_sales(
        change,
        staging.transactions,
        load_dimensions(change, staging.products, staging.customers, fold_names),
    )


def load_dimensions(
    change: ChangeSet,
    staged_products: DataFrame,
    staged_customers: DataFrame,
    fold_names: bool = False,
) -> Dimensions:
    """Load the four dimensions and their quarantine tables."""
    dimension_dfs = run_concurrently(
        change.spark,
        partial(load_stores, change, staged_products, fold_names),
        partial(load_suppliers, change, staged_products, fold_names),
        partial(load_products, change, staged_products),
        partial(load_customers, change, staged_customers),
    )
    return Dimensions(*dimension_dfs)


def load_stores(
    change: ChangeSet, staged_products: DataFrame, fold_names: bool = False
) -> DataFrame:
    """Load `stores`, quarantining rows with conflicting or invalid names."""
    stores = change.replace("stores", rules.build_stores(staged_products, fold_names))
    change.replace(
        quarantine_of("stores"), rules.find_rejected_stores(staged_products, stores)
    )
    return stores


def load_suppliers(
    change: ChangeSet, staged_products: DataFrame, fold_names: bool = False
) -> DataFrame:
    """Load `suppliers`, quarantining those without a valid name."""
    suppliers = change.replace(
        "suppliers", rules.build_suppliers(staged_products, fold_names)
    )
    change.replace(
        quarantine_of("suppliers"),
        rules.find_rejected_suppliers(staged_products, suppliers),
    )
    return suppliers


def load_products(change: ChangeSet, staged_products: DataFrame) -> DataFrame:
    """Load `products` deduplicated by ID, quarantining invalid rows and duplicates."""
    return _load_dimension(change, "products", rules.validate_products(staged_products))


def load_customers(change: ChangeSet, staged_customers: DataFrame) -> DataFrame:
    """Load `customers` deduplicated by ID, quarantining invalid rows and duplicates."""
    return _load_dimension(
        change, "customers", rules.validate_customers(staged_customers)
    )


def load_sales(
    change: ChangeSet, transactions: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Overwrite `sales`. Every transaction is either loaded or quarantined."""
    change.drop("sales", quarantine_of("sales"))
    return add_sales(change, "sales", transactions, dimensions)


def _load_dimension(change: ChangeSet, table: str, validated: Screened) -> DataFrame:
    deduplicated = validated.settled()
    with cached(deduplicated.rows):
        change.replace(quarantine_of(table), deduplicated.refused())
        return change.replace(table, deduplicated.valid())


def _load_strict(
    change: ChangeSet,
    staging: Staging,
    fold_names: bool,
    staging_inputs: dict[str, DataFrame],
) -> DataFrame:
    dimension_tables = vars(
        rules.build_dimensions(staging.products, staging.customers, fold_names)
    )
    change.drop(*map(quarantine_of, dimension_tables))
    load_sales(
        change, staging.transactions, Dimensions(*change.replace_all(dimension_tables))
    )
    audit = materialize(_build_audit(staging, change, staging_inputs))
    if not audit.filter(col("rows_refused") > 0).isEmpty():
        raise LoadRejectedError(audit)
    return audit


def _build_audit(
    staging: Staging, snapshot: Snapshot, staging_inputs: dict[str, DataFrame]
) -> DataFrame:
    """Count input, accepted and rejected rows per table. `staging_inputs` maps staging tables to their input lines."""
    rejected_orders = snapshot.read(quarantine_of("sales")).filter(
        col("reason") != UNKNOWN_CUSTOMER
    )
    inputs_by_table = staging_inputs | {
        "stores": staging.products.filter(isnotnull("store_id"))
        .select(schemas.STORES.names)
        .distinct(),
        "suppliers": staging.products.filter(isnotnull("supplier_id"))
        .select("supplier_id")
        .distinct(),
        "products": staging.products,
        "customers": staging.customers,
        "sales": snapshot.read("sales")
        .select("order_id")
        .union(rejected_orders.select("order_id")),
    }
    counts = [
        df.agg(count(lit(1)).alias("rows_offered")).select(
            lit(table).alias("table_name"),
            "rows_offered",
            snapshot.read(table).agg(count(lit(1))).scalar().alias("rows_accepted"),
        )
        for table, df in inputs_by_table.items()
    ]
    return reduce(DataFrame.union, counts).withColumn(
        "rows_refused", col("rows_offered") - col("rows_accepted")
    )
