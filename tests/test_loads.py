"""Tests for full loads and batch enrichment on the small shop dataset."""

from dataclasses import replace

import pytest

from tests.support import make_df, make_order, rows, texts, transactions
from tillhouse import schemas
from tillhouse.model.dimensions import build_suppliers
from tillhouse.model.star import read_dimensions, read_star
from tillhouse.plans import load
from tillhouse.quality.constraints import violation_counts
from tillhouse.quality.inspection import fact_differences
from tillhouse.sources.landing import Staging

KETTLE = (10, "Kettle", "$20.00", 100, "Acme", 1, "North")
ADA = (1, "Ada", "female")


def make_staging(spark, orders=(), products=(), customers=()):
    """Build staging tables with one valid order, product and customer, plus any extra rows provided."""
    return Staging(
        transactions(spark, make_order(1), *orders),
        make_df(spark, schemas.STAGING_PRODUCTS, [KETTLE, *products]),
        make_df(spark, schemas.STAGING_CUSTOMERS, [ADA, *customers]),
    )


def test_load_creates_all_tables_with_expected_schemas(loaded_shop):
    assert {
        name: loaded_shop.read(name).schema for name in schemas.WAREHOUSE_TABLES
    } == schemas.WAREHOUSE_TABLES


def test_dimensions_are_cleaned(shop_star):
    assert rows(shop_star.stores) == [(1, "North"), (2, "South")]
    assert rows(shop_star.suppliers) == [(100, "Acme"), (200, "Brite")]
    genders = dict(rows(shop_star.customers, "customer_name", "gender"))
    assert genders == {"Ada": "Female", "Bo": "Male", "Cy": "Unknown", "Di": "Unknown"}
    assert texts(rows(shop_star.products)) == [
        "10 | Kettle | 20.00 | 100 | 1",
        "11 | Mug, large | 5.50 | 100 | 1",
        "12 | Lamp | 12.35 | 200 | 2",
        "13 | Sample | 1.00 | None | None",
    ]


def test_known_customer_orders_are_enriched_with_total_and_product_store(loaded_shop):
    assert texts(
        rows(loaded_shop.read("sales"), "order_id", "store_id", "total_sale")
    ) == [
        "1 | 1 | 40.00",
        "2 | 1 | 40.00",
        "3 | 1 | 22.00",
        "4 | 1 | 100.00",
        "5 | 2 | 0.00",
        "6 | 2 | 24.70",
        "7 | 1 | 11.00",
        "8 | None | 3.00",
        "9 | None | 0.00",
    ]
    assert rows(loaded_shop.read("rejected_sales"), "order_id", "reason") == [
        (10, "unknown_customer")
    ]


def test_full_load_is_idempotent_and_drops_extra_tables(
    spark, loaded_shop, shop_warehouse, shop_files
):
    with shop_warehouse.change() as txn:
        txn.replace("left_over", spark.range(1))
    load.load_from_files(shop_warehouse, *shop_files)
    assert (
        shop_warehouse.snapshot().tables.keys() == loaded_shop.snapshot().tables.keys()
    )
    for name in schemas.WAREHOUSE_TABLES:
        assert rows(shop_warehouse.read(name)) == rows(loaded_shop.read(name))


def test_load_sales_keeps_earliest_valid_row_per_order_and_records_rejection_reasons(
    spark, shop_warehouse
):
    transactions_df = transactions(
        spark,
        make_order(1, quantity=5_000_000, received="2019-05-02"),
        make_order(1, quantity=3, received="2019-05-03"),
        make_order(1, quantity=3, received="2019-05-03"),
        make_order(1, quantity=2, received="2019-05-04"),
        make_order(2, product_id=77, quantity=None),
        make_order(3, product_id=77),
        make_order(None, customer_id=None),
    )
    with shop_warehouse.change() as txn:
        assert rows(
            load.load_sales(txn, transactions_df, read_dimensions(txn)),
            "order_id",
            "quantity",
        ) == [(1, 3)]
    assert rows(
        shop_warehouse.read("rejected_sales"), "order_id", "quantity", "reason"
    ) == [
        (None, 1, "unknown_customer"),
        (1, 2, "repeated_order"),
        (1, 3, "repeated_order"),
        (1, 5_000_000, "out_of_range"),
        (2, None, "missing_value"),
        (3, 1, "unknown_product"),
    ]


@pytest.mark.parametrize(("fold_names", "chosen"), [(False, "Zenith"), (True, "ápex")])
def test_min_supplier_name_uses_code_point_order_unless_names_are_folded(
    spark, fold_names, chosen
):
    names_df = make_df(
        spark,
        "supplier_id long, supplier_name string",
        [(1, "ápex"), (1, "Zenith"), (1, None)],
    )
    assert rows(build_suppliers(names_df, fold_names)) == [(1, chosen)]


def test_strict_load_publishes_valid_data_and_ignores_unknown_customers(
    spark, shop_warehouse
):
    audit_df = load.load_strictly(
        shop_warehouse, make_staging(spark, orders=[make_order(2, customer_id=99)])
    )
    assert (
        rows(audit_df, "rows_offered", "rows_accepted", "rows_refused")
        == [(1, 1, 0)] * 5
    )
    assert [
        table.count() for table in vars(read_star(shop_warehouse.snapshot())).values()
    ] == [1] * 5


@pytest.mark.parametrize(
    ("table", "check", "fault"),
    [
        (
            "stores",
            "primary key",
            {"products": [(11, "Mug", "$5", 100, "Acme", 1, "Nord")]},
        ),
        (
            "products",
            "domain",
            {"products": [(11, "Mug", "$1,299.00", 100, "Acme", 1, "North")]},
        ),
        ("customers", "not null", {"customers": [(2, None, "male")]}),
        ("sales", "foreign key", {"orders": [make_order(2, product_id=77)]}),
    ],
)
def test_single_constraint_violation_aborts_strict_load(
    spark, shop_warehouse, table, check, fault
):
    tables_before = shop_warehouse.snapshot().tables
    staging = make_staging(spark, **fault)
    assert {
        name: count for name, count in violation_counts(staging).items() if count
    } == {check: 1}
    with pytest.raises(load.LoadRejectedError) as exc_info:
        load.load_strictly(shop_warehouse, staging)
    assert rows(
        exc_info.value.audit.filter("rows_refused > 0"), "table_name", "rows_refused"
    ) == [(table, 1)]
    assert shop_warehouse.snapshot().tables == tables_before
    assert shop_warehouse.read("sales").count() == 9
