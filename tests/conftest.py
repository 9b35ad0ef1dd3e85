"""Shared fixtures: a local SparkSession and the test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from claimstrata import build_session
from claimstrata.operators import graphs, joins, keysets
from claimstrata.session import session_options
from claimstrata.sources.table import Table
from tests.books import generate_dirty_tables, write_dataset
from tests.support import plan_of


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # On data this small, JIT-optimizing each query's generated code takes longer than running it.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_book() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_book() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), generate_dirty_tables(seed=2))


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def nothing_fits(spark, monkeypatch):
    """Force small inputs through the code paths for tables that are too large to broadcast."""
    monkeypatch.setattr(keysets, "MAX_KEY_BYTES", 0)
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each table write."""
    plans, original_save = [], Table._save
    monkeypatch.setattr(
        Table,
        "_save",
        lambda self, df, mode: (
            plans.append(plan_of(df)),
            original_save(self, df, mode),
        ),
    )
    return plans
