"""Evaluate models on holdout periods and check for data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from itertools import islice
from math import isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, to_date

from tests.support import ts, collect_tuples, rows, make_sales_df
from tillhouse.learning import (
    forecast,
    queries,
    recommend,
    repeat_purchase,
    segments,
    trend,
    unusual_days,
)
from tillhouse.model.star import build_star_from_landing, sales_between
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

DAYS = [ts("2018-01-01 12:00") + timedelta(days=offset) for offset in range(1_096)]


@pytest.fixture(scope="module")
def sales(spark, samples):
    return materialize(build_star_from_landing(spark, str(samples / "sf0.01")).sales)


@pytest.fixture(scope="module")
def awkward_sales(spark, awkward_landing):
    return materialize(build_star_from_landing(spark, awkward_landing).sales)


def daily_order_count(day) -> int:
    """Return a synthetic daily order count that triples at weekends and doubles in December."""
    return 10 * (3 if day.weekday() >= 5 else 1) * (2 if day.month == 12 else 1)


def test_forecast_learns_weekly_and_yearly_seasonality(spark):
    rng = Random(2)
    purchases = [
        (day, 1, 1, rng.randint(5, 15))
        for day in DAYS
        for _ in range(daily_order_count(day))
    ]
    metrics = forecast.compute_forecast_rmse(
        forecast.forecast_revenue(make_sales_df(spark, purchases))
    )
    assert metrics["forecast_rmse"] < 0.25 * metrics["baseline_rmse"]


def test_forecast_error_is_within_tolerance_of_baseline_on_sparse_sales(sales):
    metrics = forecast.compute_forecast_rmse(forecast.forecast_revenue(sales))
    assert metrics["forecast_rmse"] ** 2 <= 1.2 * metrics["baseline_rmse"] ** 2


def test_forecast_outperforms_baseline_on_dense_sales(spark, samples):
    metrics = forecast.compute_forecast_rmse(
        forecast.forecast_revenue(
            build_star_from_landing(spark, str(samples / "sf0.1")).sales
        )
    )
    assert metrics["forecast_rmse"] < metrics["baseline_rmse"]


@pytest.mark.parametrize(
    ("more", "expected"),
    [
        ([(ts("2000-01-01"), 1, 1, 10)] * 300, 100),
        ([(DAYS[500], 1, 1, 1_000_000)], 100),
        ([(day, 1, 1, 3_000) for day in DAYS[::3]], 1_100),
    ],
    ids=["reset clocks", "one freak order", "regular bulk orders"],
)
def test_forecast_includes_recurring_orders_and_ignores_outliers(spark, more, expected):
    forecast_df = forecast.forecast_revenue(
        make_sales_df(spark, [(day, 1, 1, 10) for day in DAYS] * 10 + more)
    )
    assert forecast_df.agg(avg("forecast")).first()[0] == pytest.approx(
        expected, rel=0.06
    )


def test_forecast_trains_on_sales_of_any_age(spark):
    forecast_df = forecast.forecast_revenue(
        make_sales_df(spark, [(day - timedelta(2_500), 1, 1, 10) for day in DAYS])
    )
    assert forecast_df.agg(avg("forecast")).first()[0] == pytest.approx(10, rel=0.06)


def test_recommendations_exclude_purchased_products_and_outperform_popularity_baseline(
    sales,
):
    purchased_by_customer = defaultdict(set)
    holdout_pairs = set()
    for order_date, customer, product in collect_tuples(
        sales.dropna(subset="product_id"), "order_date", "customer_id", "product_id"
    ):
        if order_date.date() < recommend.CUTOFF:
            purchased_by_customer[customer].add(product)
        else:
            holdout_pairs.add((customer, product))
    buyer_counts = Counter(
        product for products in purchased_by_customer.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_pairs = {
        (customer, product)
        for customer, products in purchased_by_customer.items()
        for product in islice(
            (candidate for candidate in best_sellers if candidate not in products), 5
        )
    }

    recommendations_df = materialize(recommend.recommend(sales))
    recommended_pairs = set(
        collect_tuples(recommendations_df, "customer_id", "product_id")
    )
    assert Counter(customer for customer, _ in recommended_pairs) == dict.fromkeys(
        purchased_by_customer, 5
    )
    assert not any(
        product in purchased_by_customer[customer]
        for customer, product in recommended_pairs
    )
    assert rows(recommendations_df) == sorted(
        collect_tuples(recommendations_df), key=lambda row: (row[0], -row[3], row[1])
    )
    assert recommend.count_recommendation_hits(recommendations_df, sales) == {
        "offers": len(recommended_pairs),
        "hits": len(recommended_pairs & holdout_pairs),
    }
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


def test_recommends_all_unpurchased_products_when_fewer_than_five_remain(spark):
    purchases = [(1, 10), (1, 11), (1, 12), (2, 10), (3, None), (None, 10)]
    recommendations_df = recommend.recommend(
        make_sales_df(spark, [(DAYS[0], *purchase, 1) for purchase in purchases])
    )
    assert rows(recommendations_df, "customer_id", "position", "product_id") == [
        (2, 1, 11),
        (2, 2, 12),
    ]


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(sales):
    metrics = repeat_purchase.evaluate_predictions(
        repeat_purchase.predict_repeat_purchase(sales)
    )
    assert metrics["area_under_roc"] >= 0.7
    assert metrics["mean_probability"] == pytest.approx(
        metrics["share_returned"], abs=0.15
    )


@pytest.mark.parametrize(
    ("predict", "cutoff", "columns"),
    [
        (
            forecast.forecast_revenue,
            forecast.CUTOFF,
            ["store_id", "sale_date", "forecast"],
        ),
        (recommend.recommend, recommend.CUTOFF, ["customer_id", "product_id", "score"]),
        (
            repeat_purchase.predict_repeat_purchase,
            repeat_purchase.CUTOFF,
            ["customer_id", "probability"],
        ),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, awkward_sales, predict, cutoff, columns
):
    def collect_predictions(sales_df):
        return {
            row[:-1]: row[-1] for row in collect_tuples(predict(sales_df), *columns)
        }

    train_df = sales_between(awkward_sales, end=cutoff)
    with_holdout, without_holdout = run_concurrently(
        spark,
        partial(collect_predictions, awkward_sales),
        partial(collect_predictions, train_df),
    )
    assert with_holdout and all(map(isfinite, with_holdout.values()))
    assert with_holdout == pytest.approx(without_holdout)


@pytest.mark.parametrize("fact", ["sales", "awkward_sales"])
def test_segments_are_compact_and_assign_customers_to_nearest_centroid(request, fact):
    sales = request.getfixturevalue(fact)
    segments_df = segments.customer_segments(sales)
    reference_df = sales.groupBy("customer_id").agg(
        F.max(to_date("order_date")), count("*"), F.sum("total_sale")
    )
    max_date = max(
        last_order_date for _, last_order_date, _, _ in collect_tuples(reference_df)
    )
    expected = [
        (customer, (max_date - last_order_date).days, *measures)
        for customer, last_order_date, *measures in rows(reference_df)
    ]
    assert rows(segments_df, "customer_id", *segments.MEASURES) == expected

    matrix = np.array(
        collect_tuples(segments_df, *segments.MEASURES, "segment"), dtype=float
    )
    log_features = np.log1p(matrix[:, :3].clip(0))
    labels = matrix[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    squared_distances = np.stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.95
    assert np.choose(labels, squared_distances).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_segment_count_matches_distinct_customer_profiles_up_to_five(spark, kinds):
    amounts = [-1] * 200 + [10**exponent for exponent in range(1, kinds)]
    purchases = [
        (DAYS[0], customer, 1, amount) for customer, amount in enumerate(amounts)
    ]
    segments_df = segments.customer_segments(make_sales_df(spark, purchases))
    assert len(set(collect_tuples(segments_df, "segment"))) == kinds


def test_trend_matches_least_squares_fit_with_zero_filled_months(spark):
    purchases = [
        (ts("2018-01-01"), 1, 1, 7),
        (ts("2019-03-15"), 1, 1, -2),
        (ts("2020-12-31"), 1, 1, 90),
    ]
    out_of_range = [(ts("2021-01-01"), 1, 1, 500), (ts("2017-12-31"), 1, 2, 500)]
    [(_, months_sold, *coefficients)] = collect_tuples(
        trend.product_trends(make_sales_df(spark, purchases + out_of_range))
    )
    expected = np.polyfit(
        range(36), [{0: 7, 14: -2, 35: 90}.get(month, 0) for month in range(36)], 1
    )
    assert (months_sold, list(map(float, coefficients))) == (
        3,
        pytest.approx(list(expected), abs=5e-5),
    )


def test_unusual_days_flags_injected_anomalies_but_not_weekend_peaks_or_sparse_sales(
    spark,
):
    rng = Random(4)
    spike_day = ts("2019-05-14 12:00")
    dip_day = ts("2019-12-14 12:00")
    injected_counts = {spike_day: 45, dip_day: 0}
    buyer_counts = {
        day: injected_counts.get(day, daily_order_count(day) + rng.randint(-3, 3))
        for day in DAYS
    }
    regular_sales = [
        (day, customer, 1, 5) for day in DAYS for customer in range(buyer_counts[day])
    ]
    sparse_sales = [(day, 1, 2, 900) for day in DAYS[::100]]
    zero_revenue_sales = [(day, 1, 3, 0) for day in DAYS[::10]]
    sales_with_outlier = [
        (spike_day, 1, 4, 5_000),
        *((day, 1, 4, 5) for day in DAYS[::10]),
    ]
    anomalies_df = unusual_days.unusual_product_days(
        make_sales_df(
            spark,
            regular_sales + sparse_sales + zero_revenue_sales + sales_with_outlier,
        )
    )
    assert rows(anomalies_df, "product_id", "sale_date", "direction") == [
        (1, spike_day.date(), "spike"),
        (1, dip_day.date(), "dip"),
        (4, spike_day.date(), "spike"),
    ]


def test_unusual_days_supports_any_year_and_stops_at_last_sale_date(spark):
    days = [day + timedelta(1_096) for day in DAYS[:-61]]
    purchases = [
        (day, customer, 1, 5)
        for day in days
        for customer in range(100 if day == days[100] else 10)
    ]
    anomalies_df = unusual_days.unusual_product_days(make_sales_df(spark, purchases))
    assert rows(anomalies_df, "sale_date", "direction") == [(days[100].date(), "spike")]


def test_unusual_days_flags_seasonal_product_outage_as_dip(spark):
    outage_day = ts("2019-12-14 12:00")
    seasonal_sales = [
        (day, customer, 2, 5)
        for day in DAYS
        if day.month == 12 and day != outage_day
        for customer in range(11)
    ]
    regular_sales = [(day, customer, 1, 5) for day in DAYS for customer in range(10)]
    anomalies_df = unusual_days.unusual_product_days(
        make_sales_df(spark, seasonal_sales + regular_sales)
    )
    assert rows(anomalies_df, "product_id", "sale_date", "direction") == [
        (2, outage_day.date(), "dip")
    ]


def test_anomaly_rate_is_low_on_typical_sales(sales):
    product_day_count = (
        sales.select("product_id", to_date("order_date")).distinct().count()
    )
    assert (
        0 < unusual_days.unusual_product_days(sales).count() < 0.005 * product_day_count
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.revenue_forecast,
        queries.recommendations,
        queries.customer_segments,
        queries.repeat_purchases,
        queries.unusual_product_days,
    ],
)
def test_queries_return_no_rows_for_empty_input(spark, empty_landing, query):
    assert query(spark, empty_landing).isEmpty()
