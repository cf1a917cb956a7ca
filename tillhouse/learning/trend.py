"""Least-squares revenue trends per product."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DecimalType

from tillhouse.functions.calendar import month_index
from tillhouse.functions.money import revenue_sum, rounded_ratio
from tillhouse.model.star import product_sales, sales_between

COEFFICIENT_TYPE = DecimalType(24, 4)


def product_trends(
    sales: DataFrame, first_month: date = date(2018, 1, 1), months: int = 36
) -> DataFrame:
    """Fit the slope and intercept of each product's monthly revenue over `months` months, indexed from 0.

    Months without sales count as 0. All products therefore share the same x values, so the exact coefficients can be
    computed from two sums, without gap-filling the missing months.
    """
    start = first_month.replace(day=1)
    end_year, end_month = divmod(start.year * 12 + start.month - 1 + months, 12)
    sums = (
        sales_between(product_sales(sales), start, date(end_year, end_month + 1, 1))
        .groupBy(
            "product_id",
            (month_index("order_date") - month_index(lit(start))).alias("x"),
        )
        .agg(revenue_sum().alias("y"))
        .groupBy("product_id")
        .agg(
            count("y").cast("int").alias("months_sold"),
            revenue_sum("y").alias("sum_y"),
            F.sum(col("x") * col("y")).cast("decimal(24,2)").alias("sum_xy"),
        )
    )
    sum_x = sum(range(months))
    sum_xx = sum(x * x for x in range(months))
    sum_y = col("sum_y")
    sum_xy = col("sum_xy")
    denominator = lit(months * sum_xx - sum_x**2)
    return sums.select(
        "product_id",
        "months_sold",
        rounded_ratio(
            sum_xy * months - sum_y * sum_x, denominator, COEFFICIENT_TYPE
        ).alias("slope"),
        rounded_ratio(
            sum_y * sum_xx - sum_xy * sum_x, denominator, COEFFICIENT_TYPE
        ).alias("intercept"),
    )
