"""Detection of frequent products (heavy hitters) in the raw stream, using bounded state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import ChangeSet, Warehouse
from tillhouse.streaming.runner import start_job
from tillhouse.streaming.totals import merge_with_stored_totals

FREQUENT_PRODUCTS = "frequent_products"
PRODUCT_COUNTERS = "frequent_product_counters"


def start_frequent_products(
    transactions: DataFrame,
    warehouse: Warehouse,
    share: float = 0.005,
    counters: int = 2_000,
    every: str | None = None,
) -> StreamingQuery:
    """Report every product that accounts for at least `share` of the rows with a non-null product_id.

    The state is a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). It never overcounts, and
    undercounts by at most 1 / `counters` of all rows; products within that margin of `share` may also be reported.
    """

    def update_counts(change: ChangeSet, batch: DataFrame) -> None:
        product_rows = batch.filter(isnotnull("product_id"))
        total_rows = change.progress[FREQUENT_PRODUCTS] = (
            change.progress.get(FREQUENT_PRODUCTS, 0) + product_rows.count()
        )
        deltas = product_rows.withColumn("row_estimate", lit(1).cast("long"))
        merged = merge_with_stored_totals(
            change, PRODUCT_COUNTERS, deltas, ["product_id"]
        )
        pruned = change.replace(PRODUCT_COUNTERS, _prune_counters(merged, counters))
        change.replace(
            FREQUENT_PRODUCTS,
            pruned.filter(col("row_estimate") >= total_rows * (share - 1 / counters)),
        )

    return start_job(
        transactions.select("product_id"),
        warehouse,
        FREQUENT_PRODUCTS,
        update_counts,
        every,
    )


def _prune_counters(counts: DataFrame, counters: int) -> DataFrame:
    """Keep at most `counters` entries by subtracting the next largest count, if any, and dropping non-positive counts."""
    top_counts = materialize(
        counts.orderBy(desc("row_estimate"), "product_id").limit(counters + 1)
    )
    decrement = top_counts.agg(
        when(count(lit(1)) > counters, F.min("row_estimate")).otherwise(0)
    ).scalar()
    return top_counts.withColumn(
        "row_estimate", col("row_estimate") - decrement
    ).filter(col("row_estimate") > 0)
