"""Streaming master data upserts. An older update never overwrites a newer one, so arrival order does not matter."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.maintain import merge_customer_updates, merge_product_updates
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_job


def start_customer_upserts(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert new and changed customers into the customer dimension, and quarantine invalid updates."""
    return start_job(updates, warehouse, "customers", merge_customer_updates, every)


def start_product_upserts(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert new and changed products into the product dimension, and quarantine invalid updates."""
    return start_job(updates, warehouse, "products", merge_product_updates, every)
