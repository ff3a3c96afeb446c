"""Shared fixtures for the Spark session and the datasets used in query tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from orderdock import Warehouse, build_session
from tests import awkward
from tests.support import (
    LARGE_INPUT_CONF,
    DATASETS,
    Dataset,
    settings,
    get_dataset_conf,
    write_dataset,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            # The tests run many short jobs, so favour fast JIT compilation over full optimisation.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory):
    """Return a function that loads and caches datasets by name."""
    cache = {}

    def load_dataset(name):
        if name not in cache:
            kind, _, seed = name.partition("-")
            if kind in ("awkward", "empty"):
                tables = awkward.tables(int(seed or 0)) if kind == "awkward" else {}
                num_files = spark.sparkContext.defaultParallelism if tables else 1
                cache[name] = write_dataset(
                    tmp_path_factory.mktemp(kind), tables, num_files
                )
            else:
                cache[name] = Dataset(Path(os.environ["TEST_DATA_DIR"]) / name)
        return cache[name]

    return load_dataset


@pytest.fixture(params=DATASETS)
def data(request, spark, datasets):
    """Yield each test dataset with its Spark configuration applied."""
    with settings(spark, get_dataset_conf(request.param)):
        yield datasets(request.param)


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
