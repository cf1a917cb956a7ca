"""Verify that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import collect_tuples, run_sql
from tillhouse.definitions import load_definition
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streaming


@pytest.fixture(params=["sample", "awkward", "empty"])
def landing(request, samples, awkward_landing, empty_landing):
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward_landing,
        "empty": empty_landing,
    }[request.param]


def test_approx_distinct_buyers_are_within_tolerance_at_every_rollup_level(
    spark, landing
):
    buyers = defaultdict(list)
    sales = run_sql(landing, load_definition("model/named_sales"))
    for order_date, store, supplier, customer in collect_tuples(
        sales, "order_date", "store_id", "supplier_id", "customer_id"
    ):
        for depth in range(4):
            buyers[
                (order_date.year, store, supplier)[:depth] + (None,) * (3 - depth)
            ].append(customer)
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(reports.buyers_rollup(spark, landing))
    }
    assert actual == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for key, ids in buyers.items()
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, landing):
    amounts = defaultdict(list)
    sales = run_sql(landing, load_definition("model/sales"))
    for store, order_date, amount in collect_tuples(
        sales, "store_id", "order_date", "total_sale"
    ):
        amounts[store, order_date.year].append(amount)
    for store, year, order_count, *estimates in collect_tuples(
        reports.sale_quantiles(spark, landing)
    ):
        sorted_amounts = sorted(amounts.pop((store, year)))
        rank_tolerance = 0.002 * order_count + 1
        assert order_count == len(sorted_amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * order_count
                <= max_rank + rank_tolerance
            )
    assert not amounts


def test_profile_has_exact_null_counts_and_approx_distinct_counts(spark, landing):
    expected = {}
    for table in ("staging_transactions", "staging_products", "staging_customers"):
        for column, values in (
            run_sql(landing, f"SELECT * FROM {table}").to_pydict().items()
        ):
            distinct_count = pytest.approx(len(set(values) - {None}), rel=0.05)
            expected[table, column] = (len(values), values.count(None), distinct_count)
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(quality.staging_profile(spark, landing))
    } == expected


def test_heavy_hitters_are_reported_with_counts_within_tolerance(spark, landing):
    product_ids = run_sql(
        landing,
        "SELECT product_id FROM staging_transactions WHERE product_id IS NOT NULL",
    )
    counts = Counter(product_ids["product_id"].to_pylist())
    total = product_ids.num_rows
    estimates = dict(collect_tuples(streaming.frequent_products(spark, landing)))
    assert {
        product for product, count in counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for product, estimate in estimates.items():
        assert counts[product] >= 0.004 * total
        assert abs(estimate - counts[product]) <= 0.001 * total
