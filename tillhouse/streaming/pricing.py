"""Streaming jobs that price transactions against the product master, without validating or deduplicating them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, now
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import sale_amount
from tillhouse.model.dimensions import validate_product_updates
from tillhouse.model.facts import PRICED_COLUMNS, join_products, price_transactions
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.temporal import as_of_join
from tillhouse.schemas import quarantine_of
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import ChangeSet, WriteTarget, Warehouse
from tillhouse.streaming.runner import union_streams, select_stream_rows, start_job

MATCHED = "matched_transactions"
PRICED = "priced_transactions"
PENDING = "pending_transactions"
BATCH_COUNTS = "pricing_counts"
PRICED_AT_ARRIVAL = "priced_at_arrival"
PRODUCT_VERSIONS = "product_versions"
VERSIONED_COLUMNS = (
    "order_id",
    "received_at",
    "product_id",
    "quantity",
    "version_at",
    "product_price",
    "store_id",
)


def start_pricing(
    transactions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Price the transactions that match the product master and append them to `matched_transactions`."""

    def price_batch(change: ChangeSet, batch: DataFrame) -> None:
        change.append(MATCHED, price_transactions(batch, change.read("products")))

    return start_job(transactions, warehouse, MATCHED, price_batch, every)


def start_pricing_with_parking(
    transactions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Price a stream against the product master, parking unmatched rows in `pending_transactions` for retry.

    If the master has changed, pending rows are retried before the batch is processed. Each batch also records how many
    of its own rows matched a product.
    """

    def price_batch(change: ChangeSet, batch: DataFrame) -> None:
        _retry_if_master_changed(change)
        matched, unmatched = _price_or_park(change, batch, was_parked=False)
        match_flags = matched.select(lit(True).alias("matched")).union(
            unmatched.select(lit(False))
        )
        counts = match_flags.agg(
            now().alias("counted_at"),
            count(lit(1)).alias("total"),
            count_if("matched").alias("joined"),
            count_if(~col("matched")).alias("unmatched"),
        )
        change.append(BATCH_COUNTS, counts)

    return start_job(transactions, warehouse, PRICED, price_batch, every)


def retry_pending(warehouse: Warehouse) -> None:
    """Move pending rows that now match the product master to the priced table, without waiting for another batch."""
    with warehouse.change() as change:
        _retry_if_master_changed(change)


def read_parked_transactions(warehouse: Warehouse) -> DataFrame:
    """Return every row ever parked for retry, with status 'joined' (including its amount) or 'pending'."""
    snapshot = warehouse.snapshot()
    columns = ["order_id", "order_date", "product_id", "quantity", "customer_id"]
    joined = (
        snapshot.read(PRICED)
        .filter("was_parked")
        .select(*columns, lit("joined").alias("status"), "total_sale")
    )
    pending = snapshot.read(PENDING).select(*columns, lit("pending").alias("status"))
    return joined.unionByName(pending, allowMissingColumns=True)


def read_pricing_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row of total, joined and unmatched transaction counts across all batches, as counted on arrival."""
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("total", "joined", "unmatched")
    )
    return warehouse.read(BATCH_COUNTS).agg(*totals)


def start_pricing_at_arrival(
    transactions: DataFrame,
    product_updates: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Price each transaction with the version of its product that was current when it was received.

    Both streams share the same micro-batches, and each batch applies its product updates first. An update must therefore
    land no later than the transactions received after it. The `products` table holds the initial versions.
    """

    def price_batch(change: ChangeSet, batch: DataFrame) -> None:
        sales = select_stream_rows(batch, "sale")
        updates = validate_product_updates(select_stream_rows(batch, "update"))
        run_concurrently(
            change.spark,
            partial(change.append, PRODUCT_VERSIONS, updates.valid()),
            partial(change.append, quarantine_of(PRODUCT_VERSIONS), updates.refused()),
        )
        priced = as_of_join(
            sales,
            _get_product_versions(change, sales),
            "product_id",
            "received_at",
            "version_at",
        )
        change.append(
            PRICED_AT_ARRIVAL,
            priced.select(*VERSIONED_COLUMNS, sale_amount().alias("total_sale")),
        )

    combined_stream = union_streams(sale=transactions, update=product_updates)
    return start_job(combined_stream, warehouse, PRICED_AT_ARRIVAL, price_batch, every)


def _price_or_park(
    change: ChangeSet, transactions: DataFrame, was_parked: bool
) -> list[DataFrame]:
    joined = join_products(transactions, change.read("products")).withColumn(
        "was_parked", lit(was_parked)
    )
    priced_target = WriteTarget(PRICED, [*PRICED_COLUMNS, "was_parked"])
    pending_target = WriteTarget(PENDING, transactions.columns)
    return change.append_split(joined, col("matched"), priced_target, pending_target)


def _retry_if_master_changed(change: ChangeSet) -> None:
    master_revision = change.revision("products")
    if PENDING in change and change.progress.get(PENDING) != master_revision:
        pending = change.read(PENDING)
        change.drop(PENDING)
        _price_or_park(change, pending, was_parked=True)
    change.progress[PENDING] = master_revision


def _get_product_versions(change: ChangeSet, transactions: DataFrame) -> DataFrame:
    """Return one version per timestamp for each product in `transactions`. On ties, keep the row that sorts first."""
    all_versions = change.read("products").unionByName(
        change.read(PRODUCT_VERSIONS), allowMissingColumns=True
    )
    matching_versions = all_versions.join(
        transactions.select("product_id").distinct(), "product_id", "left_semi"
    )
    deduplicated = first_per_key(
        matching_versions, ["product_id", "updated_at"], matching_versions.columns
    )
    return deduplicated.select(
        "product_id", col("updated_at").alias("version_at"), "product_price", "store_id"
    )
