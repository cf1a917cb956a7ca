"""Backtests for the three predictors: each trains before a cutoff, materializes predictions and logs holdout metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.learning import forecast, recommend, repeat_purchase
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


def revenue_forecast(
    sales: DataFrame,
    cutoff: date = forecast.CUTOFF,
    horizon_days: int = forecast.HORIZON_DAYS,
) -> DataFrame:
    """Forecast each store's daily revenue and log the model and baseline RMSE."""
    forecasts = materialize(forecast.forecast_revenue(sales, cutoff, horizon_days))
    log.info(
        "revenue forecast from %s on: %s",
        cutoff,
        forecast.compute_forecast_rmse(forecasts),
    )
    return forecasts


def recommendations(
    sales: DataFrame,
    cutoff: date = recommend.CUTOFF,
    k: int = recommend.OFFERS_PER_CUSTOMER,
) -> DataFrame:
    """Recommend products each customer has not yet bought and log the hits in the holdout period."""
    purchases = materialize(sales.select("order_date", "customer_id", "product_id"))
    recommended = materialize(recommend.recommend(purchases, cutoff, k))
    log.info(
        "recommendations from %s on: %s",
        cutoff,
        recommend.count_recommendation_hits(recommended, purchases, cutoff),
    )
    return recommended


def repeat_purchases(
    sales: DataFrame,
    cutoff: date = repeat_purchase.CUTOFF,
    horizon_days: int = repeat_purchase.HORIZON_DAYS,
) -> DataFrame:
    """Predict each customer's repeat-purchase probability and log ranking and calibration metrics."""
    predictions = materialize(
        repeat_purchase.predict_repeat_purchase(sales, cutoff, horizon_days)
    )
    log.info(
        "repeat purchases from %s on: %s",
        cutoff,
        repeat_purchase.evaluate_predictions(predictions),
    )
    return predictions
