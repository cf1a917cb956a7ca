"""Verify that every job and report returns exactly the same rows as its reference SQL definition.

Each query runs on three landing datasets: sample, empty and edge-case. The edge-case run disables broadcast joins
and splits hot keys to exercise the query plans intended for large, skewed data.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.support import assert_tables_equal, run_sql
from tillhouse.affinity import queries as affinity
from tillhouse.definitions import load_definition
from tillhouse.learning import queries as learning
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streaming

MAX_CONCURRENT_QUERIES = 6

DEFINITIONS = {
    plans.sales_from_files: "plans/sales_from_files",
    plans.strict_load_audit: "plans/strict_load_audit",
    plans.report_control_totals: "plans/report_control_totals",
    plans.staged_customers: "sources/staging_customers",
    plans.staged_products: "sources/staging_products",
    plans.staged_transactions: "sources/staged_transactions",
    plans.stores: "model/stores",
    plans.suppliers: "model/suppliers",
    plans.products: "model/products",
    plans.customers: "model/customers",
    plans.sales: "model/sales",
    plans.rejected_sales: "plans/rejected_sales",
    plans.priced_transactions: "model/priced_transactions",
    streaming.staged_transactions: "sources/staged_transactions",
    streaming.priced_transactions: "model/priced_transactions",
    streaming.pricing_totals: "streaming/pricing_totals",
    streaming.upserted_customers: "model/updated_customers",
    streaming.upserted_products: "model/latest_product_versions",
    streaming.priced_at_arrival: "streaming/priced_at_arrival",
    affinity.product_companions: "affinity/product_companions",
    affinity.same_day_affinity: "affinity/same_day_affinity",
    affinity.frequent_product_sets: "affinity/frequent_product_sets",
    affinity.product_groups: "affinity/product_groups",
    affinity.product_rank: "affinity/product_rank",
    affinity.similar_products: "affinity/similar_products",
    reports.sales_with_names: "model/named_sales",
    reports.top_products: "reports/top_products",
    reports.quarterly_growth: "reports/quarterly_growth",
    reports.supplier_contribution: "reports/supplier_contribution",
    reports.seasonal_sales: "reports/seasonal_sales",
    reports.monthly_volatility: "reports/monthly_volatility",
    reports.product_affinity: "reports/product_affinity",
    reports.yearly_rollup: "reports/yearly_rollup",
    reports.half_year_sales: "reports/half_year_sales",
    reports.revenue_spikes: "reports/revenue_spikes",
    reports.store_quarterly_sales: "reports/store_quarterly_sales",
    reports.true_revenue_spikes: "reports/true_revenue_spikes",
    reports.quarterly_restatement: "reports/quarterly_restatement",
    reports.monthly_top_products: "reports/monthly_top_products",
    reports.store_growth: "reports/store_growth",
    reports.supplier_shares: "reports/supplier_shares",
    reports.season_profiles: "reports/season_profiles",
    reports.revenue_variability: "reports/revenue_variability",
    reports.half_year_change: "reports/half_year_change",
    reports.store_daily_trend: "reports/store_daily_trend",
    reports.wide_sales_cube: "reports/wide_sales_cube",
    reports.revenue_classes: "reports/revenue_classes",
    reports.purchase_summaries: "reports/purchase_summaries",
    reports.cohort_revenue: "reports/cohort_revenue",
    quality.primary_key_violations: "quality/primary_key_violations",
    quality.foreign_key_violations: "quality/foreign_key_violations",
    quality.missing_values: "quality/missing_values",
    quality.domain_violations: "quality/domain_violations",
    quality.rejected_lines: "quality/rejected_lines",
    quality.load_refusals: "quality/load_refusals",
    quality.fact_differences: "quality/fact_differences",
    quality.warehouse_preview: "quality/warehouse_preview",
    quality.feed_delays: "quality/feed_delays",
    learning.product_trends: "learning/product_trends",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def setting(
    request, spark, unbroadcast, tiny_slices, samples, awkward_landing, empty_landing
):
    """Return the SparkSession and landing directory for the current scenario."""
    return {
        "sample": (spark, str(samples / "sf0.001")),
        "awkward": (unbroadcast, awkward_landing),
        "empty": (spark, empty_landing),
    }[request.param]


@pytest.fixture(scope="module")
def results(request, setting):
    """Yield a future per selected query. Queries run concurrently because a single query leaves most cores idle."""
    session, landing_dir = setting
    selected_queries = (
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )

    def run_query(query):
        return query(session, landing_dir).toArrow()

    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        query: pool.submit(inheritable_thread_target(session)(run_query), query)
        for query in dict.fromkeys(selected_queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query",
    DEFINITIONS,
    ids=lambda query: f"{query.__module__.split('.')[1]}.{query.__name__}",
)
def test_query_matches_sql_definition(setting, results, query):
    _, landing_dir = setting
    assert_tables_equal(
        results[query].result(),
        run_sql(landing_dir, load_definition(DEFINITIONS[query])),
    )
