"""Test standard reports on the small shop dataset: hand-calculated results, row order and physical plans."""

import re
import unicodedata
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal
from functools import partial

import pytest

from tests.support import (
    make_df,
    collect_tuples,
    make_order,
    physical_plan,
    rows,
    run_sql,
    texts,
    transactions,
)
from tillhouse import schemas
from tillhouse.analyses import ANALYSES, run_analysis
from tillhouse.definitions import load_definition
from tillhouse.model.star import read_star
from tillhouse.reports import queries, standard, stores
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse


def test_top_products_returns_top_five_overall(shop_star):
    assert texts(collect_tuples(standard.top_products(shop_star))) == [
        "2019-12 | Weekday | 10 | 100.00",
        "2019-01 | Weekend | 10 | 80.00",
        "2019-07 | Weekday | 12 | 24.70",
        "2019-04 | Weekday | 11 | 22.00",
        "2020-02 | Weekend | 11 | 11.00",
    ]


def test_quarterly_growth_skips_gaps_and_is_null_for_missing_or_zero_base(shop_star):
    assert texts(rows(standard.quarterly_growth(shop_star))) == [
        "None | 3 | 3.00 | None",
        "1 | 1 | 80.00 | None",
        "1 | 2 | 22.00 | -72.50",
        "1 | 4 | 100.00 | 354.55",
        "2 | 2 | 0.00 | None",
        "2 | 3 | 24.70 | None",
    ]
    assert texts(rows(standard.quarterly_growth(shop_star, 2020))) == [
        "1 | 1 | 11.00 | None"
    ]


def test_supplier_contribution_sorts_descending_within_store(shop_star):
    assert texts(collect_tuples(standard.supplier_contribution(shop_star))) == [
        "North | Acme | Kettle | 180.00",
        "North | Acme | Mug, large | 33.00",
        "South | Brite | Lamp | 24.70",
    ]


def test_seasonal_sales_aggregates_across_years_and_sorts_by_name(shop_star):
    assert texts(collect_tuples(standard.seasonal_sales(shop_star))) == [
        "Fall | Sample | 3.00",
        "Spring | Mug, large | 22.00",
        "Summer | Lamp | 24.70",
        "Winter | Kettle | 180.00",
        "Winter | Mug, large | 11.00",
    ]


def test_monthly_volatility_is_zero_for_missing_or_zero_base(shop_star):
    assert texts(collect_tuples(standard.monthly_volatility(shop_star))) == [
        "North | Acme | 2019-01 | 0.0000",
        "North | Acme | 2019-04 | -72.5000",
        "North | Acme | 2019-12 | 354.5455",
        "North | Acme | 2020-02 | -89.0000",
        "South | Brite | 2019-06 | 0.0000",
        "South | Brite | 2019-07 | 0.0000",
    ]


def test_product_affinity_counts_all_sale_pairs_per_customer(shop_star):
    assert collect_tuples(standard.product_affinity(shop_star)) == [
        (10, 11, 2),
        (10, 12, 2),
    ]


def test_yearly_rollup_sorts_subtotals_before_detail_rows(shop_star):
    assert texts(collect_tuples(standard.yearly_rollup(shop_star))) == [
        "None | Total | Total | Total | 237.70",
        "2019 | Total | Total | Total | 226.70",
        "2019 | North | Total | Total | 202.00",
        "2019 | North | Acme | Total | 202.00",
        "2019 | North | Acme | Kettle | 180.00",
        "2019 | North | Acme | Mug, large | 22.00",
        "2019 | South | Total | Total | 24.70",
        "2019 | South | Brite | Total | 24.70",
        "2019 | South | Brite | Lamp | 24.70",
        "2020 | Total | Total | Total | 11.00",
        "2020 | North | Total | Total | 11.00",
        "2020 | North | Acme | Total | 11.00",
        "2020 | North | Acme | Mug, large | 11.00",
    ]


def test_half_year_sales_aggregates_across_years(shop_star):
    assert texts(collect_tuples(standard.half_year_sales(shop_star))) == [
        "Kettle | H1 | 80.00 | 4",
        "Kettle | H2 | 100.00 | 5",
        "Lamp | H1 | 0.00 | 0",
        "Lamp | H2 | 24.70 | 2",
        "Mug, large | H1 | 33.00 | 6",
        "Sample | H2 | 3.00 | 3",
    ]


@pytest.mark.parametrize(
    ("weighted", "busy_day"), [(True, "160.00 | Outlier"), (False, "80.00 | Normal")]
)
def test_revenue_spike_must_exceed_twice_the_mean_sale(shop_star, weighted, busy_day):
    assert texts(
        collect_tuples(standard.revenue_spikes(shop_star, weighted=weighted))
    ) == [
        f"Kettle | 2019-01-05 | 60.000000 | {busy_day}",
        "Mug, large | 2019-04-01 | 16.500000 | 22.00 | Normal",
        "Lamp | 2019-06-30 | 12.350000 | 0.00 | Normal",
        "Lamp | 2019-07-01 | 12.350000 | 24.70 | Normal",
        "Sample | 2019-09-02 | 3.000000 | 3.00 | Normal",
        "Kettle | 2019-12-31 | 60.000000 | 100.00 | Normal",
        "Mug, large | 2020-02-29 | 16.500000 | 11.00 | Normal",
    ]


def test_store_quarters_are_in_calendar_order(shop_star):
    assert texts(collect_tuples(standard.store_quarterly_sales(shop_star))) == [
        "North | 2019 | 1 | 80.00",
        "North | 2019 | 2 | 22.00",
        "North | 2019 | 4 | 100.00",
        "North | 2020 | 1 | 11.00",
        "South | 2019 | 2 | 0.00",
        "South | 2019 | 3 | 24.70",
    ]


@pytest.mark.parametrize(
    ("other_name", "expected"),
    [
        ("CAFE", ["CAFE | 213.00"]),
        ("cafe\N{COMBINING ACUTE ACCENT}", ["Café | 213.00"]),
        ("Café ", ["Café | 180.00", "Café  | 33.00"]),
        ("Ca-fé", ["Ca-fé | 33.00", "Café | 180.00"]),
    ],
)
def test_folded_names_ignore_case_and_accents_but_not_spaces_or_punctuation(
    spark, shop_star, other_name, expected
):
    products_df = make_df(
        spark,
        schemas.PRODUCTS,
        [(10, "Café", Decimal(1), 100, 1), (11, other_name, Decimal(1), 100, 1)],
    )
    result_df = stores.folded_supplier_contribution(
        replace(shop_star, products=products_df)
    )
    assert texts(rows(result_df, "product_category", "total_contribution")) == expected


def test_folded_contributions_match_brute_force_on_edge_case_names(
    spark, awkward_landing
):
    def normalize_name(name):
        return "".join(
            char
            for char in unicodedata.normalize("NFD", name.lower())
            if not unicodedata.combining(char)
        )

    groups = defaultdict(list)
    for *names, amount in collect_tuples(
        run_sql(awkward_landing, load_definition("reports/supplier_contribution"))
    ):
        groups[tuple(map(normalize_name, names))].append((*names, amount))
    columns = (zip(*group, strict=True) for group in groups.values())
    expected = sorted((*map(min, names), sum(amounts)) for *names, amounts in columns)
    assert any(len(group) > 1 for group in groups.values())
    assert (
        rows(queries.folded_supplier_contribution(spark, awkward_landing)) == expected
    )


def test_single_year_report_prunes_partitions_and_columns(shop_star):
    plan = physical_plan(standard.quarterly_growth(shop_star))
    assert re.search(
        r"PartitionFilters: .*order_year#\d+ >= 2019.*order_year#\d+ <= 2019", plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date,2019-01-01", plan
    )
    assert (
        "ReadSchema: struct<order_date:timestamp_ntz,store_id:bigint,total_sale:decimal(10,2)>"
        in plan
    )


def test_report_on_landing_data_cleans_product_master_once(spark, awkward_landing):
    plan = physical_plan(queries.monthly_volatility(spark, awkward_landing))
    assert 0 < len(re.findall(r"Location: .*staging_products", plan)) <= 2


def test_dimensions_above_threshold_are_not_broadcast(unbroadcast, loaded_shop):
    star = read_star(Warehouse(unbroadcast, loaded_shop.folder.path).snapshot())
    broadcast_columns = re.findall(
        r"\) BroadcastExchange\nInput \[\d+]: \[(\w+)",
        physical_plan(standard.yearly_rollup(star)),
    )
    assert set(broadcast_columns) <= {"_key_hash"}


def test_all_analyses_run_on_stored_star_without_cross_joins_or_python_udfs(
    spark, shop_star
):
    def check_analysis(name):
        result_df = run_analysis(name, shop_star)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
        ), name
        assert result_df.toArrow().column_names == result_df.columns, name

    run_concurrently(spark, *(partial(check_analysis, name) for name in ANALYSES))
