"""Customer reports: purchase summaries, cohorts, and the wide fact table sliced by gender.

Sales can be heavily skewed toward one customer, so each customer's rows are aggregated in stages rather than
collected in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from tillhouse.functions.calendar import month_label, month_index
from tillhouse.functions.money import coalesce_to_zero, revenue_sum
from tillhouse.model.star import Star
from tillhouse.operators.skew import find_hot_keys, estimate_partitions
from tillhouse.sources.scratch import materialize

# Maps each cube dimension to the bit it sets in the `rolled_up` grouping id when it is aggregated away.
CUBE_GROUPING_BITS = {"year": 4, "store_name": 2, "gender": 1}
CUBE_LEVELS = 2 ** len(CUBE_GROUPING_BITS)


def purchase_summaries(star: Star) -> DataFrame:
    """Return each customer's order count, revenue, distinct products, first and last order dates, and top product.

    Customers with no sales are included.
    """
    per_product = star.sales.groupBy("customer_id", "product_id").agg(
        count(lit(1)).alias("orders"),
        revenue_sum().alias("spent"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    product_sort_key = when(
        isnotnull("product_id"), struct(-col("spent"), "product_id")
    )
    per_customer = per_product.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        revenue_sum("spent").alias("revenue"),
        count("product_id").alias("distinct_products"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        min_by("product_id", product_sort_key).alias("top_product_id"),
    )
    return (
        star.customers.select("customer_id", "gender")
        .join(per_customer, "customer_id", "left")
        .fillna(0, ["order_count", "distinct_products"])
        .withColumn("revenue", coalesce_to_zero("revenue"))
    )


def cohort_revenue(star: Star) -> DataFrame:
    """Return active customers and revenue by cohort (month of first purchase) and months since that month."""
    customer_months = (
        star.sales.filter(isnotnull("customer_id"))
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(revenue_sum().alias("spent"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    months_since = month_index("month") - month_index("cohort")
    # Every customer in a cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy(
            month_label("cohort").alias("cohort_month"),
            months_since.alias("months_since"),
        )
        .agg(
            count(lit(1)).alias("active_customers"),
            revenue_sum("spent").alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "revenue",
        )
    )


def wide_sales_cube(wide_sales: DataFrame) -> DataFrame:
    """Build a cube of order count, distinct buyers and revenue over year, store name and gender.

    `rolled_up` is a bitmask of the aggregated dimensions (year 4, store 2, gender 1), which distinguishes a subtotal
    from a null in the data. Buyers are counted in bounded-size partitions keyed by customer, so the distinct counts
    are additive and the rows are never shuffled after the cube's eightfold expansion.
    """
    year = F.year("order_date").alias("year")
    sales = materialize(
        wide_sales.select(year, "store_name", "gender", "customer_id", "total_sale")
    )
    totals = sales.groupBy(*CUBE_GROUPING_BITS).agg(
        count(lit(1)).alias("orders"), revenue_sum().alias("spent")
    )

    purchases = sales.filter(isnotnull("customer_id")).drop("total_sale")
    if hot_keys := find_hot_keys(purchases, ["customer_id"]):
        non_skewed, skewed = hot_keys.split(purchases)
        purchases = non_skewed.union(skewed.distinct())
    num_partitions = estimate_partitions(
        sales.sparkSession, sales.count() * CUBE_LEVELS
    )
    group_keys = ["rolled_up", *CUBE_GROUPING_BITS]
    buyers = (
        _expand_grouping_sets(
            purchases.repartition(num_partitions, "customer_id").distinct()
        )
        .distinct()
        .groupBy(*group_keys)
        .count()
    )
    return (
        _expand_grouping_sets(totals)
        .unionByName(buyers, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            coalesce(F.sum("count"), lit(0)).alias("buyers"),
            revenue_sum("spent").alias("revenue"),
        )
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Emit each row once per grouping set (`rolled_up`). Unlike `cube`, this lets Spark reuse the partitioning."""
    masked_columns = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in CUBE_GROUPING_BITS.items()
    }
    return df.withColumn(
        "rolled_up", explode(lit(list(range(CUBE_LEVELS))))
    ).withColumns(masked_columns)
