"""Append orders to a fact table. Shared by full loads, incremental loads, backfills and streams.

Every input row is written either to the fact table, partitioned by order year, or to its quarantine table with a
rejection reason. Both are written in a single pass. Writes are insert-only: existing orders are never updated.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, year

from tillhouse.model.dimensions import Dimensions
from tillhouse.model.facts import validate_priced_orders, validate_sales, widen_orders
from tillhouse.model.screening import Screened
from tillhouse.operators.joins import prune_stored_keys
from tillhouse.schemas import ORDER_YEAR, quarantine_of
from tillhouse.sources.warehouse import ChangeSet, WriteTarget


def add_orders(
    change: ChangeSet,
    table: str,
    orders: Screened,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append the first valid row of each order not already in `table`, and return the appended orders.

    `enrich` adds columns after deduplication, which keeps those columns out of the shuffle.
    """
    deduplicated = _deduplicate_orders(change, table, orders)
    return _append_orders(
        change,
        table,
        (
            replace(deduplicated, rows=enrich(deduplicated.rows))
            if enrich
            else deduplicated
        ),
    )[0]


def add_sales(
    change: ChangeSet,
    table: str,
    transactions: DataFrame,
    dimensions: Dimensions,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Append transactions to a narrow fact table. `passthrough_cols` lists extra transaction columns to retain."""
    orders = _deduplicate_orders(
        change, table, validate_sales(transactions, dimensions)
    )
    return _append_orders(
        change, table, replace(orders, columns=[*orders.columns, *passthrough_cols])
    )[0]


def add_wide_sales(
    change: ChangeSet,
    table: str,
    transactions: DataFrame,
    dimensions: Dimensions,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Append transactions to a wide fact table. `passthrough_cols` lists extra transaction columns to retain."""
    return add_wide_sales_with_rejects(
        change, table, transactions, dimensions, passthrough_cols
    )[0]


def add_wide_sales_with_rejects(
    change: ChangeSet,
    table: str,
    transactions: DataFrame,
    dimensions: Dimensions,
    passthrough_cols: Sequence[str] = (),
) -> list[DataFrame]:
    """Like `add_wide_sales`, but return both the appended orders and the rejected rows."""
    orders = widen_orders(
        _deduplicate_orders(
            change, table, validate_priced_orders(transactions, dimensions.products)
        ),
        dimensions,
    )
    return _append_orders(
        change, table, replace(orders, columns=[*orders.columns, *passthrough_cols])
    )


def _deduplicate_orders(change: ChangeSet, table: str, orders: Screened) -> Screened:
    if table not in change:
        return orders.settled_in_place()
    return orders.settled_in_place(
        taken=prune_stored_keys(change.read(table), orders.offered, orders.key)
    )


def _append_orders(
    change: ChangeSet, table: str, deduplicated: Screened
) -> list[DataFrame]:
    return change.append_split(
        deduplicated.rows.withColumn(ORDER_YEAR, year("order_date")),
        isnull("reason"),
        WriteTarget(
            table, [*deduplicated.columns, ORDER_YEAR], partition_by=ORDER_YEAR
        ),
        WriteTarget(quarantine_of(table), [*deduplicated.offered.columns, "reason"]),
    )
