"""Entry points that run each basket analysis directly on a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.affinity import analyses
from tillhouse.model.star import build_star_from_landing


def product_companions(spark: SparkSession, landing: str) -> DataFrame:
    """Return the five products most often bought with each product."""
    return analyses.product_companions(
        build_star_from_landing(spark, landing, reread=True).sales
    )


def same_day_affinity(spark: SparkSession, landing: str) -> DataFrame:
    """Return products bought together on the same day, with confidence and lift."""
    return analyses.same_day_affinity(build_star_from_landing(spark, landing).sales)


def similar_products(spark: SparkSession, landing: str) -> DataFrame:
    """Return product pairs with high buyer overlap."""
    return analyses.similar_products(
        build_star_from_landing(spark, landing, reread=True).sales
    )


def product_groups(spark: SparkSession, landing: str) -> DataFrame:
    """Return groups of products connected by shared buyers."""
    return analyses.product_groups(
        build_star_from_landing(spark, landing, reread=True).sales
    )


def product_rank(spark: SparkSession, landing: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return analyses.product_rank(
        build_star_from_landing(spark, landing, reread=True).sales
    )


def frequent_product_sets(spark: SparkSession, landing: str) -> DataFrame:
    """Return the frequent itemsets in customers' purchase histories."""
    return analyses.frequent_product_sets(
        build_star_from_landing(spark, landing, reread=True).sales
    )
