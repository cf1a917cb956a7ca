"""End-to-end tests that invoke each CLI command as a scheduler would."""

import pytest

from tests.support import ts, make_order, rows, texts, write_landing, write_parquet
from tillhouse import cli, schemas


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0) -> str:
        assert cli.main([str(arg) for arg in args], spark) == exit_code
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_csv_load_to_published_reports(run, warehouse, shop_files):
    root, (customers, products, transactions) = warehouse.folder.path, shop_files
    load_output = run(
        "load-files",
        root,
        "--customers",
        customers,
        "--products",
        products,
        "--transactions",
        transactions,
    )
    assert "unknown_customer" in load_output
    assert "237.7000" in run("publish", root, "--year", 2020)
    assert warehouse.read("report_quarterly_growth").count() == 1
    assert "237.70" in run(
        "sql", root, "SELECT sum(total_sales) FROM store_quarterly_sales"
    )
    run("sql", root, "SELECT no_such_column FROM sales", exit_code=cli.EXIT_FAILURE)
    run("enrich", root, "--fact", "wide")
    run("analyse", root, "revenue-classes", "--fact", "wide", "--save-as", "classes")
    assert (
        texts(rows(warehouse.read("classes"), "product_id", "revenue"))[0]
        == "10 | 200.00"
    )


def test_analyse_parses_and_validates_string_parameters(run, loaded_shop, caplog):
    root = loaded_shop.folder.path
    assert "11.00" in run("analyse", root, "quarterly-growth", "--set", "year", 2020)
    assert "Outlier" not in run(
        "analyse", root, "revenue-spikes", "--set", "weighted", "false"
    )
    run(
        "analyse",
        root,
        "repeat-purchases",
        "--set",
        "cutoff",
        "2019-07-01",
        "--set",
        "horizon_days",
        30,
    )
    assert "'share_returned': 0.5" in caplog.text
    run(
        "analyse",
        root,
        "quarterly-growth",
        "--set",
        "year",
        "last",
        exit_code=cli.EXIT_FAILURE,
    )
    run(
        "analyse",
        root,
        "quarterly-growth",
        "--set",
        "month",
        1,
        exit_code=cli.EXIT_FAILURE,
    )
    assert "it has: year" in caplog.text


def test_nightly_maintenance_workflow(run, shop_warehouse, tmp_path):
    root = shop_warehouse.folder.path
    updates_path = write_parquet(
        tmp_path / "customers",
        schemas.CUSTOMER_UPDATES,
        [(99, "Ed", "M", ts("2020-01-01"))],
    )
    run("upsert", root, "customers", updates_path)
    run(
        "append",
        root,
        write_parquet(
            tmp_path / "orders", schemas.RECEIVED_TRANSACTIONS, [make_order(20)]
        ),
        "--delivery",
        1,
    )
    run("backfill", root)
    run("compact", root, "sales")
    run("refresh", root)
    assert (
        sum(
            orders
            for (orders,) in rows(shop_warehouse.read("quarterly_sales"), "new_orders")
        )
        == 9
    )
    assert "table=sales/order_year=2019" in run("unused", root)


def test_duplicate_keys_fail_check_and_strict_load_but_not_default_load(
    run, warehouse, tmp_path
):
    root = warehouse.folder.path
    landing_dir = write_landing(
        tmp_path, staging_customers=[(1, "Ada", "F"), (1, "Ida", "F")]
    )
    assert "primary key: 1" in run("check", landing_dir, exit_code=cli.EXIT_FAILURE)
    run("load", root, landing_dir, "--strict", exit_code=cli.EXIT_FAILURE)
    run("analyse", root, "preview", exit_code=cli.EXIT_FAILURE)
    assert "repeated_id" in run("load", root, landing_dir)
    assert "Ada" in run("analyse", root, "preview")


def test_streams_process_available_files_and_stop(run, warehouse, shop_files, tmp_path):
    root, (customers, products, transactions) = warehouse.folder.path, shop_files
    run("load-files", root, "--customers", customers, "--products", products)
    run("stream-files", root, transactions)
    assert warehouse.read("sales_enriched").count() == 9

    for order_id, product_id in enumerate([10, 11]):
        write_parquet(
            tmp_path / "inbox" / f"{order_id}.parquet",
            schemas.RECEIVED_TRANSACTIONS,
            [make_order(order_id, product_id)],
        )
    run(
        "stream-summaries",
        root,
        tmp_path / "inbox",
        *cli.LIVE_SUMMARIES,
        "--files-per-batch",
        1,
    )
    assert rows(warehouse.read("live_top_pairs")) == [(10, 11, 1)]
    assert texts(rows(warehouse.read("live_visits"), "order_count", "revenue")) == [
        "2 | 25.50"
    ]
