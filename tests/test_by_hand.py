"""Test the additional reports against hand-computed values, covering ties, nulls, gaps and zero baselines."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import (
    ts,
    make_df,
    make_order,
    rows,
    make_sales_df,
    texts,
    transactions,
)
from tillhouse import schemas
from tillhouse.affinity.analyses import same_day_affinity
from tillhouse.plans import publish
from tillhouse.quality.inspection import feed_delays
from tillhouse.reports import customers, products, stores

# Date, customer, product, store, quantity and amount. Products 10 and 11 have supplier 100, and 12 has supplier 200.
SALES = [
    ("2019-10-05", 1, 10, 1, 1, 30),
    ("2019-10-06", 1, 12, 1, 2, 30),
    ("2019-10-07", 2, 11, 2, 0, 0),
    ("2020-01-06", 1, 10, 1, 3, 20),
    ("2020-01-07", 2, 11, 2, -1, -5),
    ("2020-10-05", 1, 12, 1, 1, 20),
    ("2020-10-05", 2, 10, 1, 1, 25),
    ("2020-10-05", 3, None, None, 1, 0),
]


def with_sales(star, sales):
    fact_rows = [
        (order_id, ts(day), *fields, Decimal(amount))
        for order_id, (day, *fields, amount) in enumerate(sales)
    ]
    return replace(
        star, sales=make_df(star.sales.sparkSession, schemas.SALES, fact_rows)
    )


@pytest.fixture(scope="module")
def star(shop_star):
    return with_sales(shop_star, SALES)


def test_monthly_top_products_breaks_ties_by_lowest_id(star):
    assert texts(rows(products.monthly_top_products(star, k=1))) == [
        "2019-10 | Weekday | 1 | 11 | 0.00",
        "2019-10 | Weekend | 1 | 10 | 30.00",
        "2020-01 | Weekday | 1 | 10 | 20.00",
        "2020-10 | Weekday | 1 | 10 | 25.00",
    ]


def test_growth_spans_year_boundaries_and_is_null_for_gaps_or_zero_baselines(star):
    assert texts(rows(stores.store_growth(star))) == [
        "None | 2020 | 4 | 0.00 | None | None",
        "1 | 2019 | 4 | 60.00 | None | None",
        "1 | 2020 | 1 | 20.00 | -66.67 | None",
        "1 | 2020 | 4 | 45.00 | None | -25.00",
        "2 | 2019 | 4 | 0.00 | None | None",
        "2 | 2020 | 1 | -5.00 | None | None",
    ]


def test_tied_suppliers_rank_equally_and_share_is_null_for_zero_total(star):
    assert texts(rows(stores.supplier_shares(star))) == [
        "1 | 2019 | 100 | 30.00 | 50.00 | 1",
        "1 | 2019 | 200 | 30.00 | 50.00 | 1",
        "1 | 2020 | 100 | 45.00 | 69.23 | 1",
        "1 | 2020 | 200 | 20.00 | 30.77 | 2",
        "2 | 2019 | 100 | 0.00 | None | 1",
        "2 | 2020 | 100 | -5.00 | 100.00 | 1",
    ]


def test_peak_season_requires_a_sale_and_breaks_ties_by_earliest_season(star):
    assert texts(
        rows(
            products.season_profiles(
                with_sales(star, [*SALES, ("2019-03-01", 1, 12, 1, 1, 50)])
            )
        )
    ) == [
        "10 | 20.00 | 0.00 | 0.00 | 55.00 | Fall",
        "11 | -5.00 | 0.00 | 0.00 | 0.00 | Fall",
        "12 | 0.00 | 50.00 | 0.00 | 50.00 | Spring",
        "13 | 0.00 | 0.00 | 0.00 | 0.00 | None",
    ]


def test_coefficient_of_variation_requires_two_months_and_nonzero_mean(star):
    extra_sales = [("2019-01-01", 1, 12, 2, 1, 7), ("2020-02-01", 1, 11, 2, 1, 5)]
    expected = [
        (1, 100, 3, 25, 5, 0.2),
        (1, 200, 2, 25, 50**0.5, 50**0.5 / 25),
        (2, 100, 3, 0, 5, None),
        (2, 200, 1, 7, None, None),
    ]
    assert rows(
        stores.revenue_variability(with_sales(star, SALES + extra_sales))
    ) == list(map(pytest.approx, expected))


def test_half_year_without_sales_is_zero_filled_and_yields_null_change(star):
    assert texts(rows(products.half_year_change(star).filter("product_id < 12"))) == [
        "10 | 2019 | 0.00 | 30.00 | 30.00 | 0 | 1 | 1 | None",
        "10 | 2020 | 20.00 | 25.00 | 45.00 | 3 | 1 | 4 | 25.00",
        "11 | 2019 | 0.00 | 0.00 | 0.00 | 0 | 0 | 0 | None",
        "11 | 2020 | -5.00 | 0.00 | -5.00 | -1 | 0 | -1 | -100.00",
    ]


def test_rolling_week_spans_year_boundary_but_running_total_resets(star):
    trend = stores.store_daily_trend(
        with_sales(star, [*SALES, ("2019-12-31", 1, 10, 1, 1, 4)]), 2020
    )
    assert trend.count() == 2 * 366
    assert texts(
        rows(
            trend.filter("store_id = 1 AND dayofyear(sale_date) IN (1, 6, 7, 13, 366)")
        )
    ) == [
        "1 | 2020-01-01 | 0.00 | 4.00 | 0.00",
        "1 | 2020-01-06 | 20.00 | 24.00 | 20.00",
        "1 | 2020-01-07 | 0.00 | 20.00 | 20.00",
        "1 | 2020-01-13 | 0.00 | 0.00 | 20.00",
        "1 | 2020-12-31 | 0.00 | 0.00 | 65.00",
    ]


def test_cube_distinguishes_null_values_from_subtotals(spark):
    buyers = [(1, "Unknown"), (1, "Unknown"), (None, None)]
    purchase = (10, "", "", None, None, 1, Decimal(5))
    wide_rows = [
        (order_id, ts("2019-01-01"), customer_id, None, gender, *purchase)
        for order_id, (customer_id, gender) in enumerate(buyers)
    ]
    cube = customers.wide_sales_cube(make_df(spark, schemas.WIDE_SALES, wide_rows))
    assert cube.count() == 12
    assert texts(rows(cube.filter("rolled_up IN (0, 1, 7)"))) == [
        "0 | 2019 | None | None | 1 | 0 | 5.00",
        "0 | 2019 | None | Unknown | 2 | 1 | 10.00",
        "1 | 2019 | None | None | 3 | 1 | 15.00",
        "7 | None | None | None | 3 | 1 | 15.00",
    ]


def test_revenue_class_upper_bounds_are_inclusive(star):
    amounts = {1: 5, 2: 80, 3: 5, 4: 10, 5: 0, 6: -9, None: 0}
    sales = [
        ("2019-01-01", 1, product, 1, 1, amount) for product, amount in amounts.items()
    ]
    classified_df = products.revenue_classes(with_sales(star, sales))
    assert texts(rows(classified_df)) == [
        "1 | 5.00 | 3 | 95.00 | B",
        "2 | 80.00 | 1 | 80.00 | A",
        "3 | 5.00 | 4 | 100.00 | C",
        "4 | 10.00 | 2 | 90.00 | B",
    ]


def test_purchase_summaries_include_customers_without_sales_or_products(star):
    assert texts(rows(customers.purchase_summaries(star))) == [
        "1 | Female | 4 | 100.00 | 2 | 2019-10-05 00:00:00 | 2020-10-05 00:00:00 | 10",
        "2 | Male | 3 | 20.00 | 2 | 2019-10-07 00:00:00 | 2020-10-05 00:00:00 | 10",
        "3 | Unknown | 1 | 0.00 | 0 | 2020-10-05 00:00:00 | 2020-10-05 00:00:00 | None",
        "4 | Unknown | 0 | 0.00 | 0 | None | None | None",
    ]


def test_cohort_revenue_uses_calendar_months_and_omits_empty_months(star):
    assert texts(
        rows(
            customers.cohort_revenue(
                with_sales(star, [*SALES, ("2019-11-01", 1, 10, 1, 1, 1)])
            )
        )
    ) == [
        "2019-10 | 0 | 2 | 2 | 60.00",
        "2019-10 | 1 | 2 | 1 | 1.00",
        "2019-10 | 3 | 2 | 2 | 15.00",
        "2019-10 | 12 | 2 | 2 | 45.00",
        "2020-10 | 0 | 1 | 1 | 0.00",
    ]


def test_restatement_reassigns_revenue_when_product_changes_store(spark, star):
    product_master = [
        (10, "", Decimal(1), None, 1),
        (11, "", Decimal(2), None, None),
        (12, "", Decimal(3), None, 2),
    ]
    restated_df = stores.quarterly_restatement(
        star, make_df(spark, schemas.PRODUCTS, product_master)
    )
    assert texts(rows(restated_df.filter("year = 2020"))) == [
        "None | 2020 | 1 | 0.00 | -2.00 | -2.00",
        "None | 2020 | 4 | 0.00 | 0.00 | 0.00",
        "1 | 2020 | 1 | 20.00 | 3.00 | -17.00",
        "1 | 2020 | 4 | 45.00 | 1.00 | -44.00",
        "2 | 2020 | 1 | -5.00 | 0.00 | 5.00",
        "2 | 2020 | 4 | 0.00 | 3.00 | 3.00",
    ]


def test_delays_are_rounded_down_and_exactly_one_day_is_not_late(spark):
    received_at = ts("2019-05-03 12:00")
    order_times = [
        str(received_at - timedelta(seconds=delay))
        for delay in (-0.5, 10, 86_400.9, 86_401)
    ]
    orders = [
        make_order(1, ordered=order_time, received=str(received_at))
        for order_time in [*order_times, None]
    ]
    assert texts(
        rows(
            feed_delays(
                transactions(
                    spark, *orders, make_order(2, ordered=None, received="2019-05-04")
                )
            )
        )
    ) == [
        "2019-05-03 | 5 | 1 | 1 | 10 | 86401 | 86401",
        "2019-05-04 | 1 | 0 | 0 | None | None | None",
    ]


def test_confidence_and_lift_count_single_product_baskets(spark):
    baskets = [[1, 2, 2], [1, 2], [1, 2, 3], [1], [2, 3], [2], [2], [4], [None]]
    purchases = [
        (ts("2019-01-01") + timedelta(day), 1, item, 1)
        for day, items in enumerate(baskets)
        for item in items
    ]
    assert rows(same_day_affinity(make_sales_df(spark, purchases))) == [
        (1, 2, 3, 3 / 4, 3 / 6, 3 * 8 / (4 * 6))
    ]


def test_name_normalization_uses_min_spelling_and_leaves_dimensions_unchanged(
    spark, shop_warehouse
):
    spellings = [(1, "north"), (2, "Nörth"), (3, "NORTH"), (4, "N orth")]
    with shop_warehouse.change() as txn:
        txn.replace("stores", make_df(spark, schemas.STORES, spellings))
    reports = publish.standard_reports()
    publish.write_reports(
        shop_warehouse, map(reports.get, publish.report_periods()), fold_names=True
    )
    metrics_df = publish.period_figures(shop_warehouse.snapshot())
    assert texts(
        rows(
            metrics_df.filter("period = '2019-Q2' OR period IS NULL"),
            "report",
            "store_name",
            "measure",
        )
    ) == [
        "q07 | Total | 237.7000",
        "q10 | NORTH | 22.0000",
    ]
    assert rows(shop_warehouse.read("stores"))[0] == (1, "north")
