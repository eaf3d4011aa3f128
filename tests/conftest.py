"""Shared pytest fixtures."""

import itertools
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from outcomelens.queries.folder import DataFolder
from outcomelens.session import build_session
from tests.rough_tables import write_dirty_tables
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny(spark) -> DataFolder:
    return DataFolder(spark, get_data_folder("sf0.001"))


@pytest.fixture(scope="session")
def rough(spark, tmp_path_factory) -> DataFolder:
    """Return a dataset ten times the size of ``tiny``, with edge-case values, duplicates and hot keys added."""
    return DataFolder(
        spark,
        write_dirty_tables(get_data_folder("sf0.01"), tmp_path_factory.mktemp("rough")),
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stored(tmp_path) -> Callable[[DataFrame], str]:
    """Return a function that writes a DataFrame to Parquet as job input and returns its location."""
    counter = itertools.count()

    def write_input(df: DataFrame) -> str:
        location = str(tmp_path / f"input-{next(counter)}")
        df.coalesce(2).write.parquet(location)
        return location

    return write_input


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that sets Spark configs, and unset them after the test."""
    modified_keys = []

    def set_conf(key: str, value: str) -> None:
        modified_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins so Spark plans small tables like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
