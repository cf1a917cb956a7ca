"""Demand model for the expected daily orders of a store or product.

The model has two levels. A Poisson regression on chain-wide daily orders gives each day an index based on weekday,
month and trend. Each store or product then has its own base rate and its own deviations from the chain-wide pattern.
These factors are shrunk towards 1, so a store or product with few orders follows the chain.

Training uses the full history. The calendar is limited to periods when the chain was trading, so the years between
a timestamp from a reset clock and the real sales are not treated as zero demand.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import mul

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dense_rank,
    explode,
    floor,
    greatest,
    isnotnull,
    lead,
    lit,
    median,
    month,
    sequence,
    tanh,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

DAYS_PER_YEAR = 365
CALENDAR_FEATURES = ("weekday", "month", "year")
# A chain-wide gap in sales longer than this is treated as a non-trading period.
MAX_GAP_DAYS = 28
# The trend saturates over this many years from the median date, so an outlier date cannot make it overflow.
TREND_YEARS = 10


@dataclass(frozen=True)
class DemandModel:
    """A fitted demand model.

    calendar: one row per day, with the chain-wide `index`, an `observed` flag, and its weekday, month and year
    profiles: one row per `key`, with its base `rate` and its factors for each calendar feature
    """

    key: str
    calendar: DataFrame
    profiles: DataFrame

    def predict(self, days: DataFrame) -> DataFrame:
        """Add `expected_orders` to rows of `key` and sale_date. Dates outside the calendar are dropped."""
        factors = (
            col(f"{feature}_factors")[col(feature)] for feature in CALENDAR_FEATURES
        )
        expected = reduce(mul, factors, col("rate") * col("index"))
        joined = lookup(days, self.calendar, "sale_date").join(
            self.profiles, self.key, "left"
        )
        return joined.select(
            *days.columns, coalesce(expected, lit(0.0)).alias("expected_orders")
        )

    def peaks(self) -> DataFrame:
        """Return `peak_orders`, an upper bound on expected daily orders, for each `key`."""
        max_index = self.calendar.agg(F.max("index")).first()[0] or 0.0
        factors = (array_max(f"{feature}_factors") for feature in CALENDAR_FEATURES)
        return self.profiles.select(
            self.key, reduce(mul, factors, col("rate") * max_index).alias("peak_orders")
        )


def fit_demand(
    daily_orders: DataFrame,
    key: str,
    prior_orders: float,
    ahead: tuple[date, date] | None = None,
) -> DemandModel:
    """Fit on all of `daily_orders`, covering its trading days and the forecast range [`ahead[0]`, `ahead[1]`).

    `prior_orders` is the prior strength: the order count at which a deviation from the chain gets half weight.
    """
    history = daily_orders.select(key, "sale_date", "orders")
    days = materialize(
        _build_calendar(
            history.groupBy("sale_date").agg(F.sum("orders").alias("orders")), ahead
        )
    )
    calendar = materialize(
        _with_chain_index(days).select(
            "sale_date", "observed", "index", *CALENDAR_FEATURES
        )
    )
    return DemandModel(
        key, calendar, materialize(_fit_profiles(history, key, calendar, prior_orders))
    )


def _build_calendar(
    chain_orders: DataFrame, ahead: tuple[date, date] | None
) -> DataFrame:
    """Build the calendar of trading and forecast days. With one row per day, the windows need no partitioning."""
    date_window = Window.orderBy(unix_date("sale_date"))
    gap_days = datediff(lead("sale_date").over(date_window), "sale_date") - 1
    days = (
        chain_orders.withColumn(
            "quiet_days", when(gap_days <= MAX_GAP_DAYS, gap_days).otherwise(0)
        )
        .withColumn("later", explode(sequence(lit(0), "quiet_days")))
        .select(
            date_add("sale_date", "later").alias("sale_date"),
            when(col("later") == 0, col("orders")).otherwise(0).alias("orders"),
        )
    )
    if ahead:
        forecast_dates = explode(
            sequence(lit(ahead[0]), lit(ahead[1] - timedelta(days=1)))
        ).alias("sale_date")
        days = days.unionByName(
            chain_orders.sparkSession.range(1).select(forecast_dates),
            allowMissingColumns=True,
        )

    last_observed = F.max(when(isnotnull("orders"), col("sale_date"))).over(
        Window.partitionBy()
    )
    rolling_window = date_window.rangeBetween(-MAX_GAP_DAYS, MAX_GAP_DAYS)
    return days.withColumns(
        {
            "observed": isnotnull("orders"),
            "weekday": weekday("sale_date"),
            "month": month("sale_date") - 1,
            "years_ago": greatest(
                floor(datediff(last_observed, "sale_date") / DAYS_PER_YEAR), lit(0)
            ),
            # Down-weight isolated days, which carry little information about weekday, season or trend.
            "weight": count("orders").over(rolling_window) / (2 * MAX_GAP_DAYS + 1),
        }
    ).withColumn("year", dense_rank().over(Window.orderBy("years_ago")) - 1)


def _fit_profiles(
    history: DataFrame, key: str, calendar: DataFrame, prior_orders: float
) -> DataFrame:
    exposures = {feature: {0: 0.0} for feature in CALENDAR_FEATURES}
    exposure = F.sum(col("index") * col("observed").cast("int"))
    for *values, group_exposure in sorted(
        calendar.groupBy(*CALENDAR_FEATURES).agg(exposure).collect()
    ):
        for feature, value in zip(CALENDAR_FEATURES, values, strict=True):
            exposures[feature][value] = (
                exposures[feature].get(value, 0.0) + group_exposure
            )
    rate = try_divide(F.sum("orders"), lit(sum(exposures["year"].values())))

    def estimate_factor(feature: str, value: int) -> Column:
        observed_orders = F.sum(when(col(feature) == value, col("orders")).otherwise(0))
        return (observed_orders + prior_orders) / (
            rate * exposures[feature].get(value, 0.0) + prior_orders
        )

    factors = (
        array(
            *(
                estimate_factor(feature, value)
                for value in range(max(exposures[feature]) + 1)
            )
        ).alias(f"{feature}_factors")
        for feature in CALENDAR_FEATURES
    )
    return (
        lookup(history, calendar, "sale_date")
        .groupBy(key)
        .agg(rate.alias("rate"), *factors)
    )


def _with_chain_index(days: DataFrame) -> DataFrame:
    def one_hot(name: str, num_categories: int) -> list[Column]:
        return [(col(name) == value).cast("double") for value in range(num_categories)]

    num_observed, median_day = (
        days.filter("observed")
        .agg(count(lit(1)), median(unix_date("sale_date")))
        .first()
    )
    if not num_observed:
        return days.withColumn("index", lit(0.0))
    # With only a year of history, trend cannot be separated from seasonality.
    years = (unix_date("sale_date") - median_day) / DAYS_PER_YEAR
    trend = (
        [TREND_YEARS * tanh(years / TREND_YEARS)]
        if num_observed > DAYS_PER_YEAR + MAX_GAP_DAYS
        else []
    )
    days = days.withColumn(
        "features",
        array_to_vector(array(*one_hot("weekday", 7), *one_hot("month", 12), *trend)),
    )
    estimator = GeneralizedLinearRegression(
        family="poisson",
        labelCol="orders",
        weightCol="weight",
        predictionCol="index",
        regParam=0.01,
    )
    return estimator.fit(days.filter("observed")).transform(days)
