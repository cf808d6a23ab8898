import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from gridtally.operators.skew import LARGE_GROUP_SETTING
from gridtally.session import build_session
from tests.made_up import generate_edge_case_tables, write_tables
from tests.settings import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This zone has a half-hour UTC offset and a March DST change; neither may affect results.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_group_size(request, configure) -> None:
    """Run the test with default settings, then with a threshold that marks most groups as large."""
    if request.param == "sliced groups":
        configure({LARGE_GROUP_SETTING: "3"})
