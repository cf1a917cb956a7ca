"""Test the near-real-time file job and the strict file load with files on disk. Malformed lines are intentional."""

import os

import pytest
from tests.support import rows, texts
from tillhouse import cli
from tillhouse.plans import load
from tillhouse.streaming import files


def make_csv_line(order_id, product_id=10, quantity=1):
    return f"{order_id},2019-05-01 12:00:00,{product_id},{quantity},1,"


def test_strict_load_fails_until_invalid_line_is_corrected(
    spark, shop_warehouse, shop_files, tmp_path
):
    feed_path = tmp_path / "orders.csv"
    tables_before = shop_warehouse.snapshot().tables
    command = [
        "load-files",
        shop_warehouse.folder.path,
        "--strict",
        "--transactions",
        str(feed_path),
    ]
    command += ["--customers", shop_files[0], "--products", shop_files[1]]
    feed_path.write_text(f"header\n{make_csv_line(1)}\n{make_csv_line('two')}\n")
    assert (
        cli.main(command, spark) == cli.EXIT_FAILURE
        and shop_warehouse.snapshot().tables == tables_before
    )
    feed_path.write_text(f"header\n{make_csv_line(1)}\n{make_csv_line(2)}\n")
    assert cli.main(command, spark) == 0 and rows(
        shop_warehouse.read("sales"), "order_id"
    ) == [(1,), (2,)]
