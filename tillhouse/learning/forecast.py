"""Daily revenue forecasting per store, with error metrics for the forecast period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    nullif,
    percentile_approx,
    sequence,
    sqrt,
    to_date,
    try_divide,
    when,
)

from tillhouse.functions.money import coalesce_to_zero, revenue_sum
from tillhouse.learning.demand import DAYS_PER_YEAR, fit_demand
from tillhouse.model.star import sales_between
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

CUTOFF = date(2020, 10, 1)
HORIZON_DAYS = 92
PRIOR_ORDERS = 200
# Orders above this multiple of the store's 95th percentile order value are treated as bulk orders.
BULK_MULTIPLE = 20
# Effective number of repeat bulk orders at which a store's bulk revenue gets a credibility weight of 0.5.
PRIOR_BULK_ORDERS = 10


def forecast_revenue(
    sales: DataFrame, cutoff: date = CUTOFF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return daily `actual`, `baseline` and `forecast` revenue over the horizon for stores with sales before `cutoff`.

    The forecast is the expected order count times the store's expected order value, both fitted on all sales
    before `cutoff`. The baseline is the store's mean daily revenue over the preceding year.
    """
    end_date = cutoff + timedelta(days=horizon_days)
    store_sales = materialize(
        sales_between(sales, end=end_date)
        .filter(isnotnull("store_id"))
        .select("store_id", to_date("order_date").alias("sale_date"), "total_sale")
    )
    daily_sales = materialize(
        store_sales.groupBy("store_id", "sale_date").agg(
            count(lit(1)).alias("orders"), revenue_sum().alias("revenue")
        )
    )
    before_cutoff = col("sale_date") < cutoff
    last_year_revenue = when(
        col("sale_date") >= cutoff - timedelta(days=DAYS_PER_YEAR), col("revenue")
    )
    store_days = (
        daily_sales.filter(before_cutoff)
        .groupBy("store_id")
        .agg(
            (
                coalesce_to_zero(F.sum(last_year_revenue)).cast("double")
                / DAYS_PER_YEAR
            ).alias("baseline")
        )
        .join(_estimate_order_values(store_sales.filter(before_cutoff)), "store_id")
        .withColumn(
            "sale_date",
            explode(sequence(lit(cutoff), lit(end_date - timedelta(days=1)))),
        )
    )
    predictions = fit_demand(
        daily_sales.filter(before_cutoff),
        "store_id",
        PRIOR_ORDERS,
        ahead=(cutoff, end_date),
    ).predict(store_days)
    return predictions.join(daily_sales, ["store_id", "sale_date"], "left").select(
        "store_id",
        "sale_date",
        coalesce_to_zero("revenue").alias("actual"),
        "baseline",
        (col("expected_orders") * col("order_value")).alias("forecast"),
    )


def compute_forecast_rmse(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the root mean squared error of the forecast and the baseline."""
    squared_errors = {
        f"{name}_rmse": F.pow(col(name) - col("actual"), 2)
        for name in ("forecast", "baseline")
    }
    return (
        forecasts.agg(
            *(sqrt(avg(expr)).alias(name) for name, expr in squared_errors.items())
        )
        .first()
        .asDict()
    )


def _estimate_order_values(store_sales: DataFrame) -> DataFrame:
    """Estimate each store's expected order value as the sum of a regular and a bulk component.

    The bulk component is credibility-weighted. Recurring bulk orders get nearly full weight, while a single outlier,
    which is unlikely to recur, cannot inflate a whole quarter's forecast.
    """
    amount = col("total_sale").cast("double")
    p95_amount = percentile_approx(nullif(F.abs(amount), lit(0.0)), 0.95, 1_000)
    bulk_thresholds = store_sales.groupBy("store_id").agg(
        (p95_amount * BULK_MULTIPLE).alias("limit")
    )
    bulk_amount = when(F.abs(amount) > col("limit"), amount).otherwise(0.0)
    # Kish's effective sample size minus one, since a single order is no evidence of recurrence.
    repeat_count = coalesce(
        try_divide(F.sum(F.abs(bulk_amount)) ** 2, F.sum(bulk_amount**2)) - 1, lit(0.0)
    )
    order_value = avg(amount - bulk_amount) + avg(bulk_amount) * repeat_count / (
        repeat_count + PRIOR_BULK_ORDERS
    )
    return (
        lookup(store_sales, bulk_thresholds, "store_id")
        .groupBy("store_id")
        .agg(order_value.alias("order_value"))
    )
