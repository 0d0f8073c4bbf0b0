import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import STRESS_TEST_SETTINGS, settings, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), awkward.make_all_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def strained(spark):
    with settings(spark, STRESS_TEST_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize over the three datasets, applying stress-test settings to the edge-case one."""
    if request.param == "awkward":
        request.getfixturevalue("strained")
    return request.getfixturevalue(f"{request.param}_dir")
