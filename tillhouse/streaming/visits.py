"""Streaming sessionization of each customer's orders into visits, split on gaps of more than 30 minutes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofmonth,
    inline,
    isnotnull,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from tillhouse.functions.calendar import month_label
from tillhouse.functions.money import revenue_sum
from tillhouse.operators.temporal import merge_spans
from tillhouse.schemas import REVENUE
from tillhouse.sources.revise import revise_keys
from tillhouse.sources.warehouse import ChangeSet
from tillhouse.streaming.totals import get_order_months

VISITS = "live_visits"
VISIT_LINES = "live_visit_lines"
VISIT_GAP = timedelta(minutes=30)
VISIT_KEY_COLUMNS = ("customer_id", "visit_start", "visit_end")
# Partition value for the few visits that an order from another month could extend.
CROSS_MONTH_PERIOD = "between"
# Sentinel `day` value for visits that an order from another day could extend.
CROSS_DAY_MARKER = 0


def update_visits(change: ChangeSet, sales: DataFrame) -> None:
    """Merge new sales into the stored visits. A late order can extend a visit or merge two visits into one.

    Visits are also stored as one row per product, so distinct products can be counted after a merge without keeping a
    set in any row. Only the batch's customers are re-sessionized, and only for the days of their orders.
    """
    sales = sales.filter(isnotnull("customer_id"))
    periods = get_order_months(sales) | {CROSS_MONTH_PERIOD}
    order_count = F.sum("order_count").alias("order_count")
    revenue = revenue_sum("revenue").alias("revenue")

    def sessionize(stored: DataFrame | None) -> DataFrame:
        lines = (
            _to_visit_lines(sales)
            if stored is None
            else _to_visit_lines(sales).unionByName(stored.drop("period", "day"))
        )
        merged = (
            merge_spans(lines, *VISIT_KEY_COLUMNS, VISIT_GAP)
            .groupBy(*VISIT_KEY_COLUMNS, "product_id")
            .agg(order_count, revenue)
        )
        return merged.withColumns(_visit_partition_columns())

    def aggregate_visits(_: DataFrame | None) -> DataFrame:
        product_count = count(lit(1)).alias("distinct_products")
        return visit_lines.groupBy(*VISIT_KEY_COLUMNS, "period", "day").agg(
            order_count, product_count, revenue
        )

    affected_keys = _get_candidate_visit_partitions(sales)
    visit_lines = revise_keys(
        change, VISIT_LINES, affected_keys, sessionize, "period", periods
    )
    revise_keys(change, VISITS, affected_keys, aggregate_visits, "period", periods)


def _get_candidate_visit_partitions(sales: DataFrame) -> DataFrame:
    """Return the (period, day, customer_id) keys of all visits that `sales` could affect."""
    month = month_label("order_date")
    cross_day = lit(CROSS_DAY_MARKER)
    candidates = [
        (month, dayofmonth("order_date")),
        (month, cross_day),
        (lit(CROSS_MONTH_PERIOD), cross_day),
    ]
    candidate_array = array(
        *(
            struct(period.alias("period"), day.alias("day"))
            for period, day in candidates
        )
    )
    return sales.select(inline(candidate_array), "customer_id").distinct()


def _to_visit_lines(sales: DataFrame) -> DataFrame:
    return sales.select(
        "customer_id",
        col("order_date").alias("visit_start"),
        col("order_date").alias("visit_end"),
        "product_id",
        lit(1).cast("long").alias("order_count"),
        col("total_sale").cast(REVENUE).alias("revenue"),
    )


def _visit_partition_columns() -> dict[str, Column]:
    """Return `period` and `day` for a visit padded by the gap on both sides, using sentinels if it crosses a boundary."""
    padded_start = col("visit_start") - lit(VISIT_GAP)
    padded_end = col("visit_end") + lit(VISIT_GAP)
    is_same_month = trunc(padded_start, "month") == trunc(padded_end, "month")
    is_same_day = to_date(padded_start) == to_date(padded_end)
    return {
        "period": when(is_same_month, month_label(padded_start)).otherwise(
            CROSS_MONTH_PERIOD
        ),
        "day": when(is_same_day, dayofmonth(padded_start)).otherwise(CROSS_DAY_MARKER),
    }
