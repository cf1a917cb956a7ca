"""Dry runs of the batch jobs: each reads a landing directory, writes to a scratch warehouse and returns the output.

Use them to preview a job's results on landed data without modifying a real warehouse.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse import schemas
from tillhouse.functions.calendar import midnight
from tillhouse.model.dimensions import build_dimensions, build_products
from tillhouse.model.facts import price_transactions
from tillhouse.model.star import build_star, read_dimensions
from tillhouse.plans import load, publish
from tillhouse.reports.standard import QUARTERLY_VIEW
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_feeds import (
    CUSTOMER_FEED,
    FEEDS,
    PRODUCT_FEED,
    TRANSACTION_FEED,
    Feed,
)
from tillhouse.sources.files import unique_name
from tillhouse.sources.landing import Staging, read_landing_table, read_staging
from tillhouse.sources.replay import restore_feeds, restore_files
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import ChangeSet, Warehouse, scratch_warehouse

DELIVERY_CUTOFFS = (date(2020, 1, 1), date(2020, 7, 1))
REFRESH_CUTOFF = date(2020, 7, 1)
# Maps each catalog table or view to the column summed for its control total, if any.
CONTROL_AMOUNT_COLUMNS = {
    "stores": None,
    "suppliers": None,
    "products": "product_price",
    "customers": None,
    "sales": "total_sale",
    QUARTERLY_VIEW: "total_sales",
}


def staged_customers(spark: SparkSession, landing: str) -> DataFrame:
    """Stage the customer CSV feed and return the staging table."""
    return _stage_feed(spark, landing, CUSTOMER_FEED)


def staged_products(spark: SparkSession, landing: str) -> DataFrame:
    """Stage the product CSV feed and return the staging table."""
    return _stage_feed(spark, landing, PRODUCT_FEED)


def staged_transactions(spark: SparkSession, landing: str) -> DataFrame:
    """Stage the transaction CSV feed and return the staging table."""
    return _stage_feed(spark, landing, TRANSACTION_FEED)


def stores(spark: SparkSession, landing: str) -> DataFrame:
    """Load and return the store dimension."""
    return _load_scratch_table(
        "stores",
        load.load_stores,
        read_landing_table(spark, landing, "staging_products"),
    )


def suppliers(spark: SparkSession, landing: str) -> DataFrame:
    """Load and return the supplier dimension."""
    return _load_scratch_table(
        "suppliers",
        load.load_suppliers,
        read_landing_table(spark, landing, "staging_products"),
    )


def products(spark: SparkSession, landing: str) -> DataFrame:
    """Load and return the product dimension."""
    return _load_scratch_table(
        "products",
        load.load_products,
        read_landing_table(spark, landing, "staging_products"),
    )


def customers(spark: SparkSession, landing: str) -> DataFrame:
    """Load and return the customer dimension."""
    return _load_scratch_table(
        "customers",
        load.load_customers,
        read_landing_table(spark, landing, "staging_customers"),
    )


def sales(spark: SparkSession, landing: str) -> DataFrame:
    """Load and return the sales fact table."""
    return (
        _warehouse_with_sales(read_staging(spark, landing))
        .read("sales")
        .select(schemas.SALES.names)
    )


def rejected_sales(spark: SparkSession, landing: str) -> DataFrame:
    """Load the sales fact table and return the quarantined transactions with their rejection reasons."""
    return _warehouse_with_sales(read_staging(spark, landing)).read(
        schemas.quarantine_of("sales")
    )


def sales_from_files(spark: SparkSession, landing: str) -> DataFrame:
    """Rebuild a warehouse from the three CSV feeds and return its sales fact table."""
    warehouse = scratch_warehouse(spark)
    load.load_from_files(warehouse, *restore_feeds(spark, landing, *FEEDS))
    return warehouse.read("sales").select(schemas.SALES.names)


def strict_load_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Run a strict (all-or-nothing) load and return its audit with a `published` flag."""
    try:
        audit = load.load_strictly(
            scratch_warehouse(spark), read_staging(spark, landing)
        )
    except load.LoadRejectedError as error:
        return error.audit.withColumn("published", lit(False))
    return audit.withColumn("published", lit(True))


def report_control_totals(spark: SparkSession, landing: str) -> DataFrame:
    """Run the scheduled load-and-publish job and return the control totals of its ten reports."""
    return publish.load_and_publish(
        scratch_warehouse(spark),
        read_staging(spark, landing),
        database=_unique_trial_name(),
    )


def folded_reports(spark: SparkSession, landing: str) -> DataFrame:
    """Write and return the six reports grouped by name and period, with case- and accent-insensitive name matching."""
    warehouse = scratch_warehouse(spark)
    reports = publish.standard_reports()
    load.load_from_staging(warehouse, read_staging(spark, landing))
    publish.write_reports(
        warehouse,
        [reports[report_id] for report_id in publish.report_periods()],
        fold_names=True,
    )
    return publish.period_figures(warehouse.snapshot())


def priced_transactions(spark: SparkSession, landing: str) -> DataFrame:
    """Price all staged transactions with a matching product in one batch, using the same logic as the streaming job."""
    staging = read_staging(spark, landing)
    return price_transactions(staging.transactions, build_products(staging.products))


def _unique_trial_name() -> str:
    return unique_name("trial").replace("-", "_")


def _summarise_catalog(spark: SparkSession, database: str, stage: str) -> DataFrame:
    """Eagerly compute the row count and control total of each catalog object, as read from a new session."""
    reader_session, totals = spark.newSession(), []
    for name, column in CONTROL_AMOUNT_COLUMNS.items():
        amount = coalesce(F.sum(column), lit(0)) if column else lit(None)
        metrics = (
            count(lit(1)).alias("row_count"),
            amount.cast("decimal(30,2)").alias("amount"),
        )
        labels = (lit(stage).alias("stage"), lit(name).alias("object_name"))
        totals.append(reader_session.table(f"{database}.{name}").agg(*labels, *metrics))
    return spark.createDataFrame(reduce(DataFrame.union, totals).toArrow())


def _stage_feed(spark: SparkSession, landing: str, feed: Feed) -> DataFrame:
    warehouse = scratch_warehouse(spark)
    with warehouse.change() as change:
        load.stage_feeds(
            change,
            {feed: restore_files(read_landing_table(spark, landing, feed.name), feed)},
        )
    return warehouse.read(feed.staging_table)


def _load_scratch_table(
    table: str,
    load_table: Callable[[ChangeSet, DataFrame], DataFrame],
    staged: DataFrame,
) -> DataFrame:
    warehouse = scratch_warehouse(staged.sparkSession)
    with warehouse.change() as change:
        load_table(change, staged)
    return warehouse.read(table)


def _warehouse_with_dimensions(staging: Staging) -> Warehouse:
    dimensions = build_dimensions(staging.products, staging.customers)
    return scratch_warehouse(staging.products.sparkSession, **vars(dimensions))


def _warehouse_with_sales(staging: Staging) -> Warehouse:
    warehouse = scratch_warehouse(staging.products.sparkSession)
    with warehouse.change() as change:
        load.load_sales(
            change,
            staging.transactions,
            build_dimensions(staging.products, staging.customers),
        )
    return warehouse


def _split_deliveries(
    transactions: DataFrame, cutoffs: Sequence[date]
) -> list[DataFrame]:
    cutoff_filters = [
        lit(True),
        *(col("received_at") >= midnight(cutoff) for cutoff in cutoffs),
        lit(False),
    ]
    return [
        transactions.filter(start & ~end) for start, end in pairwise(cutoff_filters)
    ]
