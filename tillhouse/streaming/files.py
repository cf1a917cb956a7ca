"""Near-real-time ingestion of transaction CSV files into the wide fact table.

Orders with an unknown product are quarantined and retried whenever the product master has changed. A ledger accounts
for every row of every file, and is committed atomically with the rows it counts.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import coalesce_to_zero, revenue_sum
from tillhouse.model.facts import UNKNOWN_PRODUCT
from tillhouse.model.star import read_dimensions
from tillhouse.plans.enrich import MatchCounts
from tillhouse.plans.load import stage_lines
from tillhouse.plans.orders import add_wide_sales_with_rejects
from tillhouse.schemas import quarantine_of
from tillhouse.sources.csv_feeds import TRANSACTION_FEED, read_feed
from tillhouse.sources.files import escape_glob
from tillhouse.sources.warehouse import ChangeSet, Warehouse
from tillhouse.streaming.orders import WIDE_SALES
from tillhouse.streaming.runner import start_file_job

LEDGER_COUNT_COLUMNS = (
    "total",
    "joined",
    "joined_on_retry",
    "unmatched",
    "orders_stored",
)


def start_staging(
    warehouse: Warehouse,
    folder: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load transaction CSV files arriving in `folder` into staging only, tagging each row with its file name."""
    return start_file_job(
        warehouse,
        folder,
        TRANSACTION_FEED.staging_table,
        _stage_files,
        files_per_batch,
        every,
    )


def start_wide_sales_from_files(
    warehouse: Warehouse,
    folder: str,
    target: str = WIDE_SALES,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stage and enrich the transaction CSV files that arrive in `folder`.

    If an order appears in several pending files, the file whose name sorts first takes precedence, regardless of
    batching. Rows quarantined for an unknown product are retried at startup and before each batch.
    """

    def enrich_files(change: ChangeSet, files: Mapping[str, list[str]]) -> None:
        _retry_if_master_changed(change, target)
        load_results = _load_into_fact(change, target, _stage_files(change, files))
        file_names = change.spark.range(1).select(
            explode(lit(list(files))).alias("file_name")
        )
        _update_ledger(
            change,
            target,
            load_results.unionByName(file_names, allowMissingColumns=True),
            is_retry=False,
        )

    with warehouse.change() as startup_change:
        _retry_if_master_changed(startup_change, target)
    return start_file_job(
        warehouse, folder, f"{target}_from_files", enrich_files, files_per_batch, every
    )


def read_file_ledger(warehouse: Warehouse, target: str = WIDE_SALES) -> DataFrame:
    """Return each file's row counts (`total`, `joined`, `joined_on_retry`, `unmatched`), stored orders and revenue."""
    entries_by_file = warehouse.read(_ledger_table_name(target)).groupBy("file_name")
    return entries_by_file.agg(
        *(F.sum(name).alias(name) for name in LEDGER_COUNT_COLUMNS),
        revenue_sum("revenue").alias("revenue"),
    )


def match_counts(warehouse: Warehouse, target: str = WIDE_SALES) -> MatchCounts:
    """Return the ledger totals across all files processed so far."""
    snapshot = warehouse.snapshot()
    return (
        MatchCounts.sum_of(snapshot.read(_ledger_table_name(target)))
        if _ledger_table_name(target) in snapshot
        else MatchCounts(0, 0, 0)
    )


def _ledger_table_name(target: str) -> str:
    return f"ledger_{target}"


def _stage_files(change: ChangeSet, files: Mapping[str, list[str]]) -> DataFrame:
    paths = [escape_glob(path) for part_paths in files.values() for path in part_paths]
    return stage_lines(
        change,
        TRANSACTION_FEED,
        read_feed(change.spark.read, paths, TRANSACTION_FEED),
        "file_name",
    )


def _retry_if_master_changed(change: ChangeSet, target: str) -> None:
    quarantine_table = quarantine_of(target)
    master_revision = change.revision("products")
    if (
        _ledger_table_name(target) in change
        and change.progress.get(quarantine_table) != master_revision
    ):
        rejected = change.read(quarantine_table)
        is_retryable = (col("reason") == UNKNOWN_PRODUCT) & isnotnull("file_name")
        change.replace(quarantine_table, rejected.filter(~is_retryable))
        _update_ledger(
            change,
            target,
            _load_into_fact(
                change, target, rejected.filter(is_retryable).drop("reason")
            ),
            is_retry=True,
        )
    change.progress[quarantine_table] = master_revision


def _load_into_fact(change: ChangeSet, target: str, staged: DataFrame) -> DataFrame:
    """Load staged rows into the fact table. Return each row's file name with its stored amount or rejection reason."""
    inserted, rejected = add_wide_sales_with_rejects(
        change, target, staged, read_dimensions(change), ["file_name"]
    )
    inserted_amounts = inserted.select("file_name", "total_sale")
    return inserted_amounts.unionByName(
        rejected.select("file_name", "reason"), allowMissingColumns=True
    )


def _update_ledger(
    change: ChangeSet, target: str, load_results: DataFrame, is_retry: bool
) -> None:
    """Append per-file count and revenue deltas to the ledger. A retry moves rows from unmatched to joined."""
    total = F.count("total_sale") + F.count("reason")
    unmatched = count_if(col("reason") == UNKNOWN_PRODUCT)
    joined = total - unmatched
    zero = lit(0).cast("long")
    deltas = (
        (zero, joined, joined, -joined)
        if is_retry
        else (total, joined, zero, unmatched)
    )
    counts = (
        count.alias(name)
        for name, count in zip(
            LEDGER_COUNT_COLUMNS, [*deltas, F.count("total_sale")], strict=True
        )
    )
    revenue = coalesce_to_zero(revenue_sum()).alias("revenue")
    change.append(
        _ledger_table_name(target),
        load_results.groupBy("file_name").agg(*counts, revenue),
    )
