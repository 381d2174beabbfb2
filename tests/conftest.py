"""Shared fixtures: a local Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tallyhouse import build_session
from tallyhouse.scratch import checkpoint
from tests.support.compare import NO_COALESCE_SETTINGS, discover_queries, settings
from tests.support.datasets import VARIANTS, write_variant


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tallyhouse-tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd", *VARIANTS])
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Parametrize over the sample dataset, its copy with edge-case rows, and generated extreme variants."""
    if request.param in VARIANTS:
        return write_variant(
            request.param, data_root / "sf0.001", tmp_path_factory.mktemp(request.param)
        )
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("this data folder has no copy with odd rows")
    return str(data_root / request.param)


@pytest.fixture(scope="session")
def result_of(spark, data_dir) -> Callable[[Callable], DataFrame]:
    """Provide cached query results for ``data_dir``. A module's queries run concurrently, as each mostly waits."""

    def run_query(query: Callable) -> DataFrame:
        return checkpoint(query(spark, data_dir))

    @cache
    def run_module(module_name: str) -> dict:
        with ThreadPoolExecutor(6) as pool:
            return {
                query: pool.submit(run_query, query)
                for query in discover_queries(module_name)
            }

    return lambda query: run_module(query.__module__)[query].result()


@pytest.fixture
def many_partitions(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        yield
