"""Entry points that run each model on a landing directory. Predictive models also log their holdout metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import backtests, segments, trend, unusual_days
from tillhouse.model.star import build_star_from_landing


def product_trends(spark: SparkSession, landing: str) -> DataFrame:
    """Fit a linear trend to each product's monthly revenue."""
    return trend.product_trends(build_star_from_landing(spark, landing).sales)


def revenue_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Forecast each store's daily revenue for the holdout quarter."""
    return backtests.revenue_forecast(build_star_from_landing(spark, landing).sales)


def recommendations(spark: SparkSession, landing: str) -> DataFrame:
    """Recommend five products to each customer that they have not purchased yet."""
    return backtests.recommendations(build_star_from_landing(spark, landing).sales)


def customer_segments(spark: SparkSession, landing: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue."""
    return segments.customer_segments(build_star_from_landing(spark, landing).sales)


def repeat_purchases(spark: SparkSession, landing: str) -> DataFrame:
    """Predict each customer's probability of a repeat purchase in the holdout quarter."""
    return backtests.repeat_purchases(build_star_from_landing(spark, landing).sales)


def unusual_product_days(spark: SparkSession, landing: str) -> DataFrame:
    """Detect anomalies in each product's daily revenue."""
    return unusual_days.unusual_product_days(
        build_star_from_landing(spark, landing, reread=True).sales
    )
