"""Streaming revenue aggregates. Each update function merges one batch of new sales into its stored tables.

Tables that grow over time are partitioned by month, and a batch rewrites only the files that contain its keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, to_date, unix_date

from tillhouse.functions.calendar import (
    SECONDS_PER_DAY,
    hour_start,
    month_label,
    seconds_between,
    shift_month,
)
from tillhouse.operators.ranking import top_per_group
from tillhouse.reports.standard import (
    QUARTER_KEYS,
    SPIKE_FACTOR,
    TOP_K,
    quarterly_store_totals,
)
from tillhouse.schemas import REVENUE
from tillhouse.sources.revise import revise_keys
from tillhouse.sources.warehouse import ChangeSet

STORE_QUARTERS = "live_store_quarters"
STORE_HOURS = "live_store_hours"
PRODUCT_MONTHS = "live_product_months"
LEADERBOARD = "live_leaderboard"
PRODUCT_DAYS = "live_product_days"
SPIKE_ALERTS = "live_spike_alerts"

# No month is shorter than the baseline window, so the window extends at most into the previous month.
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7


def update_store_quarters(change: ChangeSet, sales: DataFrame) -> None:
    """Update orders and revenue per store name and quarter. Late orders count toward the quarter of their order_date."""
    deltas = quarterly_store_totals(sales, change.read("stores"))
    change.replace(
        STORE_QUARTERS,
        merge_with_stored_totals(change, STORE_QUARTERS, deltas, QUARTER_KEYS),
    )


def update_store_hours(change: ChangeSet, sales: DataFrame) -> None:
    """Update orders, units, revenue and the count of orders received over a day late, per store and hour."""
    is_late = seconds_between(col("order_date"), col("received_at")) > SECONDS_PER_DAY
    deltas = sales.select(
        _order_month(),
        "store_id",
        hour_start("order_date").alias("hour_start"),
        lit(1).cast("long").alias("order_count"),
        col("quantity").cast("long").alias("units"),
        _sale_amount("revenue"),
        is_late.cast("long").alias("late_orders"),
    )
    _upsert_monthly_totals(
        change, STORE_HOURS, deltas, ["hour_start", "store_id"], get_order_months(sales)
    )


def update_leaderboard(change: ChangeSet, sales: DataFrame, k: int = TOP_K) -> None:
    """Update the top `k` products by revenue per store and month.

    Totals are kept for all products, because returns can move any product back into the top `k`.
    """
    months = get_order_months(sales)
    deltas = sales.filter(isnotnull("store_id")).select(
        _order_month(), "store_id", "product_id", _sale_amount("revenue")
    )
    _upsert_monthly_totals(
        change, PRODUCT_MONTHS, deltas, ["store_id", "product_id"], months
    )
    totals = change.read(PRODUCT_MONTHS, months)
    leaderboard = top_per_group(
        totals, ["store_id", "month"], [desc("revenue"), "product_id"], k
    )
    if LEADERBOARD in change:
        leaderboard = leaderboard.unionByName(
            change.read(LEADERBOARD).filter(~col("month").isin(months))
        )
    change.replace(
        LEADERBOARD,
        leaderboard.select("store_id", "month", "position", "product_id", "revenue"),
    )


def update_spike_alerts(
    change: ChangeSet, sales: DataFrame, factor: int = SPIKE_FACTOR
) -> None:
    """Flag days when a product's revenue exceeds `factor` times its mean over days with sales in the prior four weeks.

    A late order can raise or clear alerts up to four weeks after its order date, so alerts for the batch's products
    are recomputed for each month in the batch and the month after it.
    """
    months = get_order_months(sales)
    sale_date = to_date("order_date").alias("sale_date")
    deltas = sales.select(
        _order_month(), "product_id", sale_date, _sale_amount("day_revenue")
    )
    _upsert_monthly_totals(
        change, PRODUCT_DAYS, deltas, ["sale_date", "product_id"], months
    )

    affected_months = months | {shift_month(month, 1) for month in months}
    product_ids = sales.select("product_id").distinct()
    daily_totals = change.read(
        PRODUCT_DAYS, affected_months | {shift_month(month, -1) for month in months}
    )
    alerts = _detect_spikes(
        daily_totals.join(product_ids, "product_id", "left_semi"), factor
    ).filter(col("month").isin(affected_months))
    revise_keys(
        change, SPIKE_ALERTS, product_ids, lambda _: alerts, "month", affected_months
    )


def get_order_months(sales: DataFrame) -> set[str]:
    """Return the distinct order months in `sales`. Months have low cardinality, so they are safe to collect."""
    return {row.month for row in sales.select(_order_month()).distinct().collect()}


def merge_with_stored_totals(
    change: ChangeSet, table: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the per-key sums of `deltas` and any existing rows in `table`."""
    return sum_by_key(deltas, change.read(table) if table in change else None, keys)


def sum_by_key(
    deltas: DataFrame, stored: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Sum `deltas` and any `stored` rows by key. All non-key columns must be additive."""
    measures = [field for field in deltas.schema if field.name not in keys]
    rows = deltas if stored is None else deltas.unionByName(stored)
    sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    )
    return rows.groupBy(*keys).agg(*sums).select(deltas.columns)


def _order_month() -> Column:
    return month_label("order_date").alias("month")


def _sale_amount(name: str) -> Column:
    return col("total_sale").cast(REVENUE).alias(name)


def _upsert_monthly_totals(
    change: ChangeSet, table: str, deltas: DataFrame, keys: list[str], months: set[str]
) -> None:
    affected_keys = deltas.select(keys).distinct()
    revise_keys(
        change,
        table,
        affected_keys,
        lambda stored: sum_by_key(deltas, stored, ["month", *keys]),
        "month",
        months,
    )


def _detect_spikes(daily_totals: DataFrame, factor: int) -> DataFrame:
    baseline_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline_days = col("baseline_days")
    baseline_revenue = col("baseline_revenue")
    return daily_totals.select(
        "*",
        count(lit(1)).over(baseline_window).cast("int").alias("baseline_days"),
        F.sum("day_revenue")
        .over(baseline_window)
        .cast(REVENUE)
        .alias("baseline_revenue"),
    ).filter(
        (baseline_days >= MIN_BASELINE_DAYS)
        & (col("day_revenue") * baseline_days > factor * baseline_revenue)
    )
