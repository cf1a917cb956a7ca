"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    max_by,
    stddev_pop,
    struct,
    to_date,
    when,
)

from tillhouse.functions.money import revenue_sum
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

MEASURES = ("recency_days", "order_count", "revenue")
FEATURES = tuple(f"scaled_{name}" for name in MEASURES)


def customer_segments(sales: DataFrame, segments: int = 5, seed: int = 7) -> DataFrame:
    """Return RFM measures and a k-means `segment` per customer with sales, clustering on standardised log measures."""
    activity = materialize(
        sales.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last"),
            count(lit(1)).alias("order_count"),
            revenue_sum().alias("revenue"),
        )
    )
    latest_date = activity.agg(to_date(F.max("last"))).first()[0]
    customers = activity.withColumn(
        "recency_days", datediff(lit(latest_date).cast("date"), "last")
    )
    if latest_date is None:
        return customers.select("customer_id", *MEASURES, lit(0).alias("segment"))

    features_df = _add_scaled_features(customers).withColumn(
        "features", array_to_vector(array(*FEATURES))
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment"
    ).fit(features_df)
    non_empty_segments = {
        segment for segment, size in enumerate(model.summary.clusterSizes) if size
    }
    assignments = model.transform(features_df).drop("features")
    for segment in sorted(set(range(segments)) - non_empty_segments):
        assignments = materialize(_reseed_empty_segment(assignments, segment))
    return assignments.select("customer_id", *MEASURES, "segment")


def _add_scaled_features(customers: DataFrame) -> DataFrame:
    """Add the z-score of ln(1 + measure) for each measure, clipping negative measures to 0 first."""
    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in MEASURES
    ]
    stats = customers.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    return customers.withColumns(
        {
            feature: (col - mean) / stddev if has_variance else lit(0.0)
            for feature, col, (mean, stddev, has_variance) in zip(
                FEATURES, log_cols, stats, strict=True
            )
        }
    )


def _reseed_empty_segment(assignments: DataFrame, empty_segment: int) -> DataFrame:
    """Reassign the point farthest from its centroid to `empty_segment`, if any segment has two distinct points."""
    point = struct(*FEATURES)
    centroids = assignments.groupBy("segment").agg(
        *(avg(name).alias(f"centre_{name}") for name in FEATURES),
        (F.min(point) < F.max(point)).alias("divisible"),
    )
    squared_distance = sum(
        F.pow(F.col(name) - F.col(f"centre_{name}"), 2) for name in FEATURES
    )
    farthest = lookup(assignments, centroids.filter("divisible"), "segment").agg(
        max_by(point, struct(squared_distance, point))
    )
    return assignments.withColumn(
        "segment",
        when(point == farthest.scalar(), empty_segment).otherwise(F.col("segment")),
    )
