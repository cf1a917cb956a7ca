"""Exact decimal arithmetic on prices and revenue."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    trim,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

from tillhouse.schemas import MONEY, REVENUE

# An optional sign, ASCII digits and at most one decimal point: no thousands separator and no exponent.
DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"


def clean_price_text(price_text: Column) -> Column:
    """Strip dollar signs and surrounding spaces; return null unless the result is a plain decimal number."""
    cleaned = trim(replace(price_text, lit("$"), lit("")))
    return when(cleaned.rlike(DECIMAL_PATTERN), cleaned)


def parse_price(price_text: Column) -> Column:
    """Parse a price, rounding half away from zero to cents; return null if it is malformed or overflows."""
    return clean_price_text(price_text).try_cast(MONEY)


def sale_amount() -> Column:
    """Multiply quantity by product_price exactly, in a decimal type wide enough to avoid overflow."""
    return (col("quantity") * col("product_price")).cast("decimal(21,2)")


def revenue_sum(amount: Column | str = "total_sale") -> Column:
    """The sum of amounts or of partial sums, always as decimal(20,2)."""
    return F.sum(amount).cast(REVENUE)


def coalesce_to_zero(revenue: Column | str) -> Column:
    """Replace null revenue with 0."""
    return coalesce(revenue, lit(0)).cast(REVENUE)


def rounded_ratio(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Divide, rounding half away from zero to `result_type`'s scale (at most 6); return null for a zero denominator.

    Decimal division rounds its own result, and `avg` of small decimals goes through doubles, so rounding either
    again can be off by one in the last digit. The only division here is exact, which avoids double rounding.
    """
    divisor = F.abs(denominator) * 2
    dividend = F.abs(numerator) * (2 * 10**result_type.scale) + F.abs(denominator)
    unscaled = try_divide(dividend - try_mod(dividend, divisor), divisor)
    unit = Decimal(1).scaleb(-result_type.scale)
    return (
        unscaled * when((numerator < 0) == (denominator < 0), unit).otherwise(-unit)
    ).cast(result_type)


def percent(part: Column, total: Column, places: int = 2) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is null or zero."""
    return rounded_ratio(part * 100, total, DecimalType(30, places))


def percent_change(current: Column, base: Column, places: int = 2) -> Column:
    """Return the percentage change from `base` to `current`, dividing by the signed value of `base`."""
    return percent(current - base, base, places)
