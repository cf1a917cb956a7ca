"""Entry points that run each data quality check directly on a landing directory, before a load."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.model.dimensions import build_dimensions, build_products
from tillhouse.model.facts import validate_priced_orders
from tillhouse.model.star import build_star, build_star_from_landing
from tillhouse.plans.load import load_from_staging, stage_feeds
from tillhouse.quality import constraints, inspection
from tillhouse.schemas import quarantine_of
from tillhouse.sources.csv_feeds import FEEDS
from tillhouse.sources.landing import read_landing_table, read_staging
from tillhouse.sources.replay import restore_feeds
from tillhouse.sources.warehouse import scratch_warehouse


def primary_key_violations(spark: SparkSession, landing: str) -> DataFrame:
    """Return the duplicate and null primary keys that would fail a strict load."""
    return constraints.primary_key_violations(read_staging(spark, landing))


def foreign_key_violations(spark: SparkSession, landing: str) -> DataFrame:
    """Return staged rows whose foreign key has no match in the referenced dimension."""
    staging = read_staging(spark, landing)
    return constraints.foreign_key_violations(
        staging, build_dimensions(staging.products, staging.customers)
    )


def missing_values(spark: SparkSession, landing: str) -> DataFrame:
    """Return NOT NULL violations in the staging tables."""
    return constraints.missing_values(read_staging(spark, landing))


def domain_violations(spark: SparkSession, landing: str) -> DataFrame:
    """Return staged values that do not fit the warehouse types."""
    staging = read_staging(spark, landing)
    return constraints.domain_violations(staging, build_products(staging.products))


def rejected_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Stage the three CSV feeds in a scratch warehouse and return each quarantined line with its rejection reason."""
    warehouse = scratch_warehouse(spark)
    with warehouse.change() as change:
        stage_feeds(
            change, dict(zip(FEEDS, restore_feeds(spark, landing, *FEEDS), strict=True))
        )
    quarantines = (
        warehouse.read(quarantine_of(feed.name)).withColumn("feed", lit(feed.name))
        for feed in FEEDS
    )
    return reduce(DataFrame.union, quarantines).select("feed", "line_text", "reason")


def load_refusals(spark: SparkSession, landing: str) -> DataFrame:
    """Count the rows a full load would quarantine, by table and rejection reason."""
    warehouse = scratch_warehouse(spark)
    load_from_staging(warehouse, read_staging(spark, landing))
    return inspection.rejection_counts(warehouse.snapshot())


def staging_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every staging column."""
    staging = read_staging(spark, landing)
    return inspection.profile_tables(
        {f"staging_{name}": df for name, df in vars(staging).items()}
    )


def feed_delays(spark: SparkSession, landing: str) -> DataFrame:
    """Summarize the daily ingestion latency of the transaction feed."""
    return inspection.feed_delays(
        read_landing_table(spark, landing, "staging_transactions")
    )


def warehouse_preview(spark: SparkSession, landing: str) -> DataFrame:
    """Return the first ten rows, in key order, from each of the five warehouse tables."""
    return inspection.preview(build_star_from_landing(spark, landing))


def fact_differences(spark: SparkSession, landing: str) -> DataFrame:
    """Return the orders that would change if the wide fact table replaced the narrow one."""
    staging = read_staging(spark, landing)
    star = build_star(staging)
    return inspection.fact_differences(
        star.sales,
        validate_priced_orders(staging.transactions, star.products).accepted(),
    )
