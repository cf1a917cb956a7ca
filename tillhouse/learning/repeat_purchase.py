"""Repeat purchase prediction for the next quarter."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    log1p,
    to_date,
    when,
)

from tillhouse.model.star import sales_between
from tillhouse.sources.scratch import materialize

CUTOFF = date(2020, 10, 1)
HORIZON_DAYS = 92
# Lookback windows before the cutoff over which distinct purchase days are counted.
LOOKBACK_DAYS = (30, 91, 182, 365)


def predict_repeat_purchase(
    sales: DataFrame, cutoff: date = CUTOFF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the `probability` of a purchase in the horizon and the `bought_again` label per pre-`cutoff` customer.

    Trains a logistic regression on examples from one horizon earlier, so even the labels predate `cutoff`. If the
    training set is empty or has only one class, every customer gets its smoothed repeat purchase rate instead.
    """
    horizon = timedelta(days=horizon_days)
    visits = materialize(
        sales_between(sales, end=cutoff + horizon)
        .filter(isnotnull("customer_id"))
        .select("customer_id", to_date("order_date").alias("day"))
        .distinct()
    )
    train_df = materialize(_build_examples(visits, cutoff - horizon, horizon_days))
    num_customers, num_repeat_customers = train_df.agg(
        count(lit(1)), count_if("bought_again")
    ).first()
    test_df = _build_examples(visits, cutoff, horizon_days)
    if num_repeat_customers in (0, num_customers):
        smoothed_rate = (num_repeat_customers + 1) / (num_customers + 2)
        return test_df.select(
            "customer_id", "bought_again", lit(smoothed_rate).alias("probability")
        )

    labelled = train_df.withColumn("label", col("bought_again").cast("double"))
    scored = (
        LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4)
        .fit(labelled)
        .transform(test_df)
    )
    return scored.select(
        "customer_id",
        "bought_again",
        vector_to_array("probability")[1].alias("probability"),
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the repeat purchase rate, the mean predicted probability and, if both classes are present, ROC AUC."""
    labelled = predictions.withColumn("label", col("bought_again").cast("double"))
    repeat_rate, mean_probability = labelled.agg(
        avg("label"), avg("probability")
    ).first()
    has_both_classes = repeat_rate not in (None, 0, 1)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(labelled)
        if has_both_classes
        else None
    )
    return {
        "share_returned": repeat_rate,
        "mean_probability": mean_probability,
        "area_under_roc": auc,
    }


def _build_examples(visits: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Build pre-`cutoff` `features` and a `bought_again` label over the horizon for customers seen before `cutoff`."""
    age_days = datediff(lit(cutoff), "day")
    past_age_days = when(age_days > 0, age_days)
    features = [
        F.min(past_age_days),
        F.max(past_age_days),
        count(past_age_days),
        *(count_if(past_age_days <= n) for n in LOOKBACK_DAYS),
    ]
    return (
        visits.filter(age_days > -horizon_days)
        .groupBy("customer_id")
        .agg(
            array(*map(log1p, features)).alias("history"),
            bool_or(age_days <= 0).alias("bought_again"),
            bool_or(age_days > 0).alias("known"),
        )
        .filter("known")
        .select(
            "customer_id", "bought_again", array_to_vector("history").alias("features")
        )
    )
