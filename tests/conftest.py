"""Shared fixtures for Spark sessions, landing directories and warehouses."""

import os
from pathlib import Path

import pytest

from tests import awkward, shop
from tests.support import write_landing
from tillhouse.model.star import read_star
from tillhouse.operators import skew
from tillhouse.plans.load import load_from_files
from tillhouse.session import open_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            # Without its native library, Hadoop spawns a process for every checksum file, _SUCCESS marker and rename.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            # With the defaults, every sort and hash table zeroes megabytes of memory even for a few rows.
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled and a time zone that observes daylight saving time."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="module")
def tiny_slices():
    """Lower the hot-key threshold to a few dozen rows so that small datasets exercise skew handling."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SLICE", skew.SAMPLED_ROWS_PER_SLICE)
        yield


@pytest.fixture(scope="session")
def samples():
    """Return the parent directory of the sample landing datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_landing(tmp_path_factory):
    return write_landing(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_landing(tmp_path_factory):
    return write_landing(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def shop_files(tmp_path_factory):
    return shop.write_files(tmp_path_factory.mktemp("shop_files"))


@pytest.fixture(scope="session")
def loaded_shop(spark, shop_files, tmp_path_factory):
    """Load the small shop dataset into a shared warehouse. Tests that modify it must use `shop_warehouse` instead."""
    shared_warehouse = Warehouse(spark, tmp_path_factory.mktemp("shop"))
    load_from_files(shared_warehouse, *shop_files)
    return shared_warehouse


@pytest.fixture
def shop_warehouse(loaded_shop, tmp_path):
    return shop.copy_warehouse(loaded_shop, tmp_path / "shop")


@pytest.fixture(scope="session")
def shop_star(loaded_shop):
    return read_star(loaded_shop.snapshot())
