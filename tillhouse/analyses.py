"""Registry of the reports, basket analyses and models that need only a star schema, keyed by CLI name."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame

from tillhouse.affinity import analyses as baskets
from tillhouse.learning import backtests, segments, trend, unusual_days
from tillhouse.model.star import Star
from tillhouse.quality import inspection
from tillhouse.reports import customers, estimates, products, standard, stores

# Each function takes `star` or `sales` first; all its other parameters have defaults.
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "preview": inspection.preview,
    "top-products": standard.top_products,
    "quarterly-growth": standard.quarterly_growth,
    "supplier-contribution": standard.supplier_contribution,
    "seasonal-sales": standard.seasonal_sales,
    "monthly-volatility": standard.monthly_volatility,
    "product-affinity": standard.product_affinity,
    "yearly-rollup": standard.yearly_rollup,
    "half-year-sales": standard.half_year_sales,
    "revenue-spikes": standard.revenue_spikes,
    "store-quarterly-sales": standard.store_quarterly_sales,
    "true-revenue-spikes": partial(standard.revenue_spikes, weighted=False),
    "store-growth": stores.store_growth,
    "store-daily-trend": stores.store_daily_trend,
    "supplier-shares": stores.supplier_shares,
    "revenue-variability": stores.revenue_variability,
    "folded-supplier-contribution": stores.folded_supplier_contribution,
    "monthly-top-products": products.monthly_top_products,
    "season-profiles": products.season_profiles,
    "half-year-change": products.half_year_change,
    "revenue-classes": products.revenue_classes,
    "purchase-summaries": customers.purchase_summaries,
    "cohort-revenue": customers.cohort_revenue,
    "buyers-rollup": estimates.buyers_rollup,
    "sale-quantiles": estimates.sale_quantiles,
    "product-companions": baskets.product_companions,
    "same-day-affinity": baskets.same_day_affinity,
    "similar-products": baskets.similar_products,
    "product-groups": baskets.product_groups,
    "product-rank": baskets.product_rank,
    "frequent-product-sets": baskets.frequent_product_sets,
    "product-trends": trend.product_trends,
    "revenue-forecast": backtests.revenue_forecast,
    "recommendations": backtests.recommendations,
    "customer-segments": segments.customer_segments,
    "repeat-purchases": backtests.repeat_purchases,
    "unusual-product-days": unusual_days.unusual_product_days,
}


class BadParameter(ValueError):
    """Raised when an analysis parameter is unknown or its value cannot be parsed."""


def run_analysis(
    name: str, star: Star, parameters: Mapping[str, str] | None = None
) -> DataFrame:
    """Run the named analysis, parsing each string parameter as the type of its default value."""
    input_param, *options = signature(ANALYSES[name]).parameters.values()
    param_types = {option.name: type(option.default) for option in options}
    kwargs = {}
    for parameter, text in (parameters or {}).items():
        if parameter not in param_types:
            raise BadParameter(
                f"{name} has no parameter {parameter!r}; it has: {', '.join(param_types) or 'none'}"
            )
        kwargs[parameter] = _parse_parameter(text, param_types[parameter])
    return ANALYSES[name](star.sales if input_param.name == "sales" else star, **kwargs)


def _parse_parameter(text: str, param_type: type) -> object:
    parsers = {
        date: date.fromisoformat,
        bool: lambda value: bool(["false", "true"].index(value)),
    }
    try:
        return parsers.get(param_type, param_type)(text)
    except ValueError:
        raise BadParameter(f"cannot read {text!r} as {param_type.__name__}") from None
