"""Shared fixtures, including the Spark session and the input datasets that every query is tested against."""

import os
from pathlib import Path

import pytest

from gleanery.session import build_session, overridden
from gleanery.sources.storage import Folder
from tests.odd_tables import make_edge_case_tables
from tests.support import Tables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,handmade",
        help="comma-separated table sets to check the queries on: handmade, empty, or folders under TEST_DATA_DIR",
    )


def pytest_configure(config):
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, spark, tmp_path_factory):
    if request.param in ("handmade", "empty"):
        return write_tables(
            tmp_path_factory.mktemp("tables"),
            **(make_edge_case_tables() if request.param == "handmade" else {}),
        )
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the code paths used for large tables."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that makes the next batch write to the named folder fail, simulating an application crash."""
    original_add_lot = Folder.add_lot
    folders_to_fail = set()

    def add_lot_or_fail(folder, *args, **kwargs):
        if folder.name in folders_to_fail:
            folders_to_fail.remove(folder.name)
            raise InterruptedError(f"stopped before writing to {folder.name}")
        return original_add_lot(folder, *args, **kwargs)

    monkeypatch.setattr(Folder, "add_lot", add_lot_or_fail)
    return folders_to_fail.add
