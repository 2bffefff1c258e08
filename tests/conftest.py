"""Shared fixtures: one local Spark session for all tests, and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nearpast.plans.skew import MIN_INPUT_BYTES
from nearpast.session import CHECKPOINT_DIR, build_session, default_settings
from nearpast.sources.topics import Topics
from tests.samples import write_edge_case_fleet_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """Return the directory of the fleet tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with many ties, nulls, duplicates and boundary times."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def topics(spark: SparkSession, tmp_path: Path) -> Topics:
    """Return `Topics` backed by an empty temporary directory."""
    return Topics(spark, str(tmp_path))


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Force the operators to sample and estimate skew even on small inputs."""
    with default_settings(spark, {MIN_INPUT_BYTES: "0"}):
        yield


@pytest.fixture(scope="module")
def run_ahead(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[Callable]:
    """Run a check concurrently for every selected case of a test, each in its own Spark session.

    Queries on tiny tables are dominated by planning, so running several at once adds little time.
    """

    def submit_checks(test: Callable, check: Callable) -> dict[tuple, Future]:
        cases = (
            item.callspec.params
            for item in request.session.items
            if item.function is test
        )
        return {
            tuple(case.values()): executor.submit(check, spark.newSession(), **case)
            for case in cases
        }

    with ThreadPoolExecutor(4) as executor:
        yield submit_checks
        executor.shutdown(cancel_futures=True)
