"""Shared fixtures for the Spark session and test exports."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskmart.runtime import setting
from riskmart.sources.bank import Bank
from riskmart.warehouse.layers import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        # Use a time zone with daylight saving so that time-zone-dependent results fail a test.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that plans match those for large tables on a cluster."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that keys in small shuffles span multiple partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample exports ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Return a small export (three files per table) with many ties, boundaries, nulls and duplicates."""
    return Bank(
        spark,
        write_export(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
        ),
    )


@pytest.fixture
def make_bank(spark, tmp_path_factory):
    """Return a factory that builds an export from per-table rows; omitted tables are empty."""
    return lambda **tables: Bank(
        spark, write_export(tmp_path_factory.mktemp("export"), tables)
    )


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
