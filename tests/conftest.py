import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import harsh_data


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session with one task retry and a non-UTC time zone that must not affect results."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        # Share Spark's codegen cache across all tests and their streaming queries.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Directory of realistic sample tables."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Directory of realistic tables large enough to evaluate estimates and models."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def harsh(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small generated tables that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("harsh")
    harsh_data.write(data_dir)
    return str(data_dir)
